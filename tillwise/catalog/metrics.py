"""Views, cart additions and purchased units per product, derived from clickstream data only."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.catalog.products import PRODUCTS_TABLE, build_catalog, store_catalog
from tillwise.clickstream.sessions import SESSION_KEY, is_converted
from tillwise.functions.columns import is_non_empty, or_else, or_empty
from tillwise.functions.money import rounded_percent
from tillwise.functions.times import instant, utc_day
from tillwise.sources.tables import read_optional_table, read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PRODUCT_METRICS_TABLE = "product_metrics"
METRIC_KEY = ["product_id", "metric_date"]
COUNT_COLUMNS = ["views", "carts", "purchases"]

_CELL_TYPES = {
    "views": "long",
    "carts": "long",
    "purchases": "long",
    "conversion_rate": "double",
}
_KEY_DATE_FORMAT = "yyyyMMdd"


def extract_session_activity(
    sessions: DataFrame, product_id: str | None = None
) -> DataFrame:
    """Extract the start date and the ``viewed`` and ``carted`` products from each raw session row.

    Cart quantities count as purchased if the session converted; a missing quantity defaults to 1.
    """

    def matches_product(id_col: Column) -> Column:
        return F.lit(True) if product_id is None else id_col == product_id

    def to_cart_line(entry: Column) -> Column:
        purchased_units = F.when(
            is_converted(), or_else(entry["value"]["quantity"], 1)
        ).otherwise(0)
        return F.struct(
            entry["key"].alias("product_id"), purchased_units.alias("bought")
        )

    viewed = F.filter(
        "page_views.product_id",
        lambda id_col: is_non_empty(id_col) & matches_product(id_col),
    )
    carted = F.filter(
        F.map_entries("cart_contents"), lambda entry: matches_product(entry["key"])
    )
    activity = sessions.select(
        *SESSION_KEY,
        utc_day(instant("start_time")).alias("metric_date"),
        or_empty(viewed).alias("viewed"),
        or_empty(F.transform(carted, to_cart_line)).alias("carted"),
    ).dropna(subset=["metric_date"])
    return (
        activity
        if product_id is None
        else activity.filter(F.size("viewed") + F.size("carted") > 0)
    )


def aggregate_activity(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Sum deduplicated session activity by ``keys``, using one explode and one aggregation."""

    def build_counts(
        id_col: Column, views: int, carts: int, purchases: Column
    ) -> Column:
        values = [id_col, F.lit(views), F.lit(carts), purchases]
        return F.struct(
            *[
                value.alias(name)
                for value, name in zip(values, ["product_id", *COUNT_COLUMNS])
            ]
        )

    counts = F.concat(
        F.transform("viewed", lambda id_col: build_counts(id_col, 1, 0, F.lit(0))),
        F.transform(
            "carted",
            lambda line: build_counts(line["product_id"], 0, 1, line["bought"]),
        ),
    )
    grouped = activity.select("metric_date", F.inline(counts)).groupBy(*keys)
    return grouped.agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add ``conversion_rate``: purchased units as a percentage of views, which may exceed 100."""
    return counts.withColumn("conversion_rate", rounded_percent("purchases", "views"))


def compute_product_metrics(
    sessions: DataFrame, keys: list[str], product_id: str | None = None
) -> DataFrame:
    """Compute views, cart additions, purchases and conversion rate by ``keys``, optionally for a single product."""
    activity = extract_session_activity(sessions, product_id).dropDuplicates(
        SESSION_KEY
    )
    return with_conversion_rate(aggregate_activity(activity, keys))


def metrics_to_cells(daily_metrics: DataFrame) -> DataFrame:
    """Unpivot daily metrics into four string cells per row key ``<product_id>|<YYYYMMDD>``."""
    row_key = F.concat(
        "product_id", F.lit("|"), F.date_format("metric_date", _KEY_DATE_FORMAT)
    )
    string_cols = [F.col(name).cast("string") for name in _CELL_TYPES]
    wide_df = daily_metrics.select(
        row_key.alias("row_key"), F.lit("daily").alias("family"), *string_cols
    )
    # Sorting before the unpivot is cheaper and still leaves the cells in key order.
    return wide_df.sortWithinPartitions("row_key").unpivot(
        ["row_key", "family"], list(_CELL_TYPES), "qualifier", "cell_value"
    )


def cells_to_metrics(cells: DataFrame) -> DataFrame:
    """Invert :func:`metrics_to_cells`. The row key is parsed from the right because an id may contain ``|``."""
    metric_cols = [
        F.max(
            F.when(F.col("qualifier") == name, F.col("cell_value")).try_cast(data_type)
        ).alias(name)
        for name, data_type in _CELL_TYPES.items()
    ]
    date_length = F.lit(len(_KEY_DATE_FORMAT))
    return (
        cells.groupBy("row_key")
        .agg(*metric_cols)
        .select(
            F.left("row_key", F.length("row_key") - date_length - 1).alias(
                "product_id"
            ),
            F.to_date(F.right("row_key", date_length), _KEY_DATE_FORMAT).alias(
                "metric_date"
            ),
            "*",
        )
    )


def store_product_metrics(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Overwrite the wide-column table of daily metrics and return its cells."""
    cells = warehouse.write(
        PRODUCT_METRICS_TABLE,
        metrics_to_cells(compute_product_metrics(sessions, METRIC_KEY)),
    )
    product_prefix = F.left("row_key", F.length("row_key") - len(_KEY_DATE_FORMAT))
    product_count = (
        cells.filter(F.col("qualifier") == "views")
        .select(product_prefix)
        .distinct()
        .count()
    )
    log.info("Stored daily metrics of %d products", product_count)
    return cells


def merge_performance(catalog: DataFrame, sessions: DataFrame) -> DataFrame:
    """Set ``performance_metrics`` to each product's lifetime metrics, leaving other catalog columns unchanged."""
    performance = F.struct(
        or_else("views", 0).alias("total_views"),
        or_else("carts", 0).alias("total_cart_adds"),
        or_else("purchases", 0).alias("total_purchases"),
        or_else("conversion_rate", 0.0).alias("conversion_rate"),
    )
    joined = catalog.join(
        compute_product_metrics(sessions, ["product_id"]), "product_id", "left"
    )
    return joined.withColumn("performance_metrics", performance).select(
        *catalog.columns
    )


def load_product_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide-column table of daily product metrics.

    Activity is attributed to the session's start date. Returns the stored cells pivoted to one row per product and
    day.
    """
    sessions = read_table(spark, data_dir, "shop_sessions")
    return cells_to_metrics(
        store_product_metrics(Warehouse(spark, output_dir), sessions)
    )


def product_metric_series(
    spark: SparkSession, data_dir: str, product_id: str = "prod_00123"
) -> DataFrame:
    """Return the daily metrics time series for one product.

    Days with no views or cart additions are omitted; ``day_number`` numbers the remaining days chronologically.
    """
    daily_metrics = compute_product_metrics(
        read_table(spark, data_dir, "shop_sessions"), METRIC_KEY, product_id
    )
    # The window partition holds only one row per calendar day.
    day_number = (
        F.row_number()
        .over(Window.partitionBy("product_id").orderBy("metric_date"))
        .alias("day_number")
    )
    return daily_metrics.select(
        "metric_date", day_number, *COUNT_COLUMNS, "conversion_rate"
    )


def product_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each product's catalog record with its lifetime views, cart additions and purchased units.

    The catalog is loaded first if none is stored. Returns these metrics, with zeros for products with no activity.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(PRODUCTS_TABLE):
        categories = read_optional_table(spark, data_dir, "shop_categories")
        store_catalog(
            warehouse,
            build_catalog(read_table(spark, data_dir, "shop_products"), categories),
        )
    merged = merge_performance(
        warehouse.read(PRODUCTS_TABLE), read_table(spark, data_dir, "shop_sessions")
    )
    return store_catalog(warehouse, merged).select(
        "product_id", "performance_metrics.*"
    )
