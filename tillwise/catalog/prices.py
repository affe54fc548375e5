"""Point-in-time product prices and their reconciliation with order prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import posexplode_once
from tillwise.functions.money import cast_decimals_to_double, exact
from tillwise.functions.times import instant
from tillwise.sales.orders import order_lines, read_completed_orders
from tillwise.sources.tables import read_table


def _sorted_price_history() -> Column:
    """Return the history entries with a valid timestamp and price, sorted by timestamp and then array position."""
    entries = F.transform(
        "price_history",
        lambda entry, position: F.struct(
            instant(entry["date"]).alias("since"),
            position.alias("position"),
            exact(entry["price"]).alias("price"),
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: entry["since"].isNotNull() & entry["price"].isNotNull()
    )
    return F.sort_array(valid_entries).alias("changes")


def build_validity_periods(products: DataFrame) -> DataFrame:
    """Build contiguous price validity periods. History is nested in the product row, so no shuffle is needed."""
    valid_to = F.get("changes", F.col("index") + 1)["since"]
    return (
        products.select("product_id", _sorted_price_history())
        .select("*", posexplode_once("changes").alias("index", "change"))
        .filter(~valid_to.eqNullSafe(F.col("change.since")))
        .select(
            "product_id",
            F.col("change.since").alias("valid_from"),
            valid_to.alias("valid_to"),
            "change.price",
            valid_to.isNull().alias("is_current"),
            F.get("changes", 0)["since"].alias("first_listed"),
        )
    )


def with_list_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``list_price`` in effect at each order line's ``order_time``.

    The as-of lookup runs on the joined history array, so each line joins to one product row, not one per period.
    """
    effective_entry = F.array_max(
        F.filter("changes", lambda change: change["since"] <= F.col("order_time"))
    )
    joined = lines.join(
        products.select("product_id", _sorted_price_history()), "product_id", "left"
    )
    return joined.withColumn("list_price", effective_entry["price"]).drop("changes")


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity periods (SCD Type 2).

    Each period ends where the next begins, and the open-ended one is current. Suitable for point-in-time joins.
    """
    return cast_decimals_to_double(
        build_validity_periods(read_table(spark, data_dir, "shop_products"))
    )


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose base price differs from the latest price history entry.

    Returns every product with both prices; ``is_stale`` marks the mismatches.
    """
    latest = F.try_element_at("changes", F.lit(-1))
    products = read_table(spark, data_dir, "shop_products").select(
        "product_id", "base_price", _sorted_price_history()
    )
    return products.select(
        "product_id",
        "base_price",
        latest["price"].cast("double").alias("current_price"),
        latest["since"].alias("priced_since"),
        (latest.isNotNull() & ~latest["price"].eqNullSafe(exact("base_price"))).alias(
            "is_stale"
        ),
    )


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's unit price with the list price at order time.

    Returns every completed order line with its ``list_price`` and the difference, both null if no price was in effect.
    """
    lines = order_lines(read_completed_orders(spark, data_dir))
    comparison = with_list_price(
        lines, read_table(spark, data_dir, "shop_products")
    ).select(
        "transaction_id",
        "line_position",
        "product_id",
        "unit_price",
        "list_price",
        (exact("unit_price") - F.col("list_price")).alias("price_difference"),
    )
    return cast_decimals_to_double(comparison)
