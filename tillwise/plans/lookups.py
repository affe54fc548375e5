"""Point lookups of a user, product or order in the tables written by a rebuild.

Order, journey and session files are range-partitioned by lookup key, so file statistics prune all but a few,
and Bloom filters do the same for order IDs. Profiles and products are sorted within each file, which enables
row group skipping. A lookup by tag scans all profiles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.catalog.metrics import PRODUCT_METRICS_TABLE, cells_to_metrics
from tillwise.catalog.products import PRODUCTS_TABLE
from tillwise.clickstream.cell_reader import get_latest_user_rows, scan_user
from tillwise.clickstream.cell_writer import SESSION_STORE_TABLE
from tillwise.clickstream.journeys import JOURNEYS_TABLE, number_steps
from tillwise.customers.profiles import USERS_TABLE
from tillwise.operators.joins import union_tables
from tillwise.operators.ordered import ordered_scan
from tillwise.sales.orders import TRANSACTIONS, find_orders, flatten_orders
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse


def look_up_profile(spark: SparkSession, output_dir: str, user_id: str) -> DataFrame:
    """Return a user's stored profile."""
    return (
        Warehouse(spark, output_dir)
        .read(USERS_TABLE)
        .filter(F.col("user_id") == user_id)
    )


def look_up_tag(spark: SparkSession, output_dir: str, tag: str) -> DataFrame:
    """Return the stored profiles with the given segment tag."""
    return (
        Warehouse(spark, output_dir)
        .read(USERS_TABLE)
        .filter(F.array_contains("segmentation_tags", tag))
    )


def look_up_product(spark: SparkSession, output_dir: str, product_id: str) -> DataFrame:
    """Return a product's stored record."""
    return (
        Warehouse(spark, output_dir)
        .read(PRODUCTS_TABLE)
        .filter(F.col("product_id") == product_id)
    )


def look_up_order(
    spark: SparkSession, output_dir: str, transaction_id: str
) -> DataFrame:
    """Return the stored order with the given transaction ID."""
    return (
        Warehouse(spark, output_dir)
        .read(TRANSACTIONS)
        .filter(F.col("transaction_id") == transaction_id)
    )


def look_up_orders(spark: SparkSession, output_dir: str, user_id: str) -> DataFrame:
    """Return a user's stored orders with their enriched line items, newest first."""
    orders_df = flatten_orders(Warehouse(spark, output_dir).read(TRANSACTIONS))
    return find_orders(orders_df, user_id).orderBy(
        F.desc("order_time"), "transaction_id"
    )


def look_up_sessions(
    spark: SparkSession,
    output_dir: str,
    user_id: str,
    families: Sequence[str] = ("session", "device"),
) -> DataFrame:
    """Return the selected column families of a user's rows in the session store, newest first."""
    return scan_user(
        Warehouse(spark, output_dir).read(SESSION_STORE_TABLE), user_id, families
    ).orderBy("scan_position")


def look_up_newest_sessions(
    spark: SparkSession, output_dir: str, user_id: str, count: int = 5
) -> DataFrame:
    """Return a user's latest rows in the session store, with all their cells."""
    return get_latest_user_rows(
        Warehouse(spark, output_dir).read(SESSION_STORE_TABLE), user_id, count
    ).orderBy("row_key")


def look_up_product_metrics(
    spark: SparkSession, output_dir: str, product_id: str
) -> DataFrame:
    """Return a product's stored daily metrics, oldest first."""
    cells_df = (
        Warehouse(spark, output_dir)
        .read(PRODUCT_METRICS_TABLE)
        .filter(F.col("row_key").startswith(f"{product_id}|"))
    )
    return (
        cells_to_metrics(cells_df)
        .filter(F.col("product_id") == product_id)
        .orderBy("metric_date")
    )


def look_up_journey(
    spark: SparkSession, output_dir: str, transaction_id: str
) -> DataFrame:
    """Return the steps of an order's stored purchase journey."""
    journey_df = (
        Warehouse(spark, output_dir)
        .read(JOURNEYS_TABLE)
        .filter(F.col("transaction_id") == transaction_id)
    )
    return number_steps(journey_df).orderBy("step")


def stored_lookups(
    spark: SparkSession,
    output_dir: str,
    transaction_id: str | None = None,
    tag: str = "high_value",
    product_id: str = "prod_00123",
    user_id: str = "user_000042",
    count: int = 5,
) -> DataFrame:
    """Summarize four common lookups in one result: an order, profiles by tag, a product and a user's latest sessions.

    Each row holds a matching record's key, a descriptive field and its amount. ``transaction_id`` defaults to
    the lowest stored ID.
    """
    if transaction_id is None:
        transaction_id = (
            Warehouse(spark, output_dir)
            .read(TRANSACTIONS)
            .agg(F.min("transaction_id"))
            .first()[0]
        )

    def summarize_lookup(
        lookup_name: str,
        df: DataFrame,
        key_expr: str,
        detail_expr: str,
        amount_expr: str,
    ) -> DataFrame:
        select_exprs = [
            f"{key_expr} AS record_key",
            f"{detail_expr} AS detail",
            f"double({amount_expr}) AS amount",
        ]
        return df.selectExpr(f"'{lookup_name}' AS lookup", *select_exprs)

    order_df = look_up_order(spark, output_dir, transaction_id)
    product_df = look_up_product(spark, output_dir, product_id)
    profiles_df = look_up_tag(spark, output_dir, tag)
    sessions_df = look_up_newest_sessions(spark, output_dir, user_id, count)
    summary_dfs = [
        summarize_lookup(
            "order", order_df, "transaction_id", "user_id", "financials.total"
        ),
        summarize_lookup(
            "tag",
            profiles_df,
            "user_id",
            "array_join(segmentation_tags, ',')",
            "lifetime_summary.total_spent",
        ),
        summarize_lookup(
            "product", product_df, "product_id", "category.name", "base_price"
        ),
        summarize_lookup(
            "newest_sessions", sessions_df, "row_key", "session_id", "NULL"
        ),
    ]
    numbered_df = ordered_scan(
        materialize(union_tables(summary_dfs)),
        ["lookup"],
        ["record_key"],
        {"position": F.lit(1)},
    )
    return numbered_df.select("lookup", "record_key", "position", "detail", "amount")
