"""Orders: cleaning, enrichment, storage and lookup.

A raw row is a valid order if it has a transaction ID and a user ID. Rows that share a transaction ID are duplicates.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.catalog.products import read_catalog, with_product_details
from tillwise.functions.columns import size_or_zero
from tillwise.functions.money import exact, rounded_percent
from tillwise.functions.times import instant, utc_day
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRANSACTIONS = "transactions"
CLEAN_TRANSACTIONS = "clean_transactions"
REJECTED_TRANSACTIONS = "rejected_transactions"

_LINE_FIELDS = [
    "line.product_id",
    "product_name",
    "line.quantity",
    "line.unit_price",
    "line.subtotal",
    "category_id",
    "category_name",
    "profit_margin",
]


def is_completed() -> Column:
    """Return the predicate for orders that count as sales. Shipped, delivered and variant spellings do not match."""
    return F.col("status") == "completed"


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Filter to valid orders and parse ``timestamp`` into ``order_time``, without deduplicating."""
    valid_orders = raw_orders.filter(
        F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return valid_orders.withColumn("timestamp", instant("timestamp")).withColumnRenamed(
        "timestamp", "order_time"
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse and deduplicate valid orders. Filter ``raw_orders`` first so the predicate is pushed down to the scan."""
    return typed_orders(raw_orders).dropDuplicates(["transaction_id"])


def rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return rows missing a transaction ID or user ID, each with its rejection ``reason``."""
    missing_transaction_id = F.col("transaction_id").isNull()
    missing_user_id = F.col("user_id").isNull()
    reason = F.concat_ws(
        ", ",
        F.when(missing_transaction_id, "no transaction_id"),
        F.when(missing_user_id, "no user_id"),
    )
    return raw_orders.filter(missing_transaction_id | missing_user_id).withColumn(
        "reason", reason
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean orders of any status."""
    return clean_orders(read_table(spark, data_dir, "shop_transactions"))


def read_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean completed orders."""
    return clean_orders(
        read_table(spark, data_dir, "shop_transactions").filter(is_completed())
    )


def read_linked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean orders of any status that have a session ID."""
    return clean_orders(
        read_table(spark, data_dir, "shop_transactions").filter(
            F.col("session_id").isNotNull()
        )
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per line, with a 0-based ``line_position`` and the order's ID, user and time."""
    header_cols = ["transaction_id", "user_id", "order_time"]
    lines = orders.select(
        *header_cols, F.posexplode("items").alias("line_position", "line")
    )
    return lines.select(*header_cols, "line_position", "line.*")


def enrich_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Denormalize product details into each line item and nest the order amounts under ``financials``."""
    header = F.struct(
        "session_id",
        "user_id",
        "order_time",
        F.struct(
            "subtotal",
            "discount",
            rounded_percent(exact("discount"), exact("subtotal")).alias(
                "discount_percentage"
            ),
            F.lit(0.0).alias("tax"),
            "total",
        ).alias("financials"),
        "payment_method",
        "status",
    )
    # Keep the header on each order's first line only, to avoid joining it back after the aggregation.
    lines = (
        orders.withColumn("header", header)
        .select(
            "transaction_id",
            "header",
            F.posexplode_outer("items").alias("position", "line"),
        )
        .withColumn(
            "header", F.when(F.col("position") > 0, None).otherwise(F.col("header"))
        )
        .withColumn("product_id", F.col("line.product_id"))
    )
    indexed_item = F.when(
        F.col("position").isNotNull(),
        F.struct("position", F.struct(*_LINE_FIELDS).alias("item")),
    )
    return (
        with_product_details(lines, catalog)
        .groupBy("transaction_id")
        .agg(
            F.first("header", ignorenulls=True).alias("header"),
            F.sort_array(F.collect_list(indexed_item))["item"].alias("items"),
        )
        .select("transaction_id", "header.*", "items")
    )


def flatten_orders(enriched_orders: DataFrame) -> DataFrame:
    """Flatten ``financials`` into top-level columns so that enriched orders can be used in place of clean orders."""
    return enriched_orders.select(
        "transaction_id",
        "session_id",
        "user_id",
        "order_time",
        "items",
        "financials.*",
        "payment_method",
        "status",
    )


def store_orders(warehouse: Warehouse, table_name: str, orders: DataFrame) -> DataFrame:
    """Overwrite an order table, partitioned by month and clustered by user to serve the two common filters."""
    orders_with_month = orders.withColumn(
        "order_month", F.trunc(utc_day("order_time"), "month")
    )
    return warehouse.write_ranged(
        table_name, orders_with_month, ["user_id", "transaction_id"], ["order_month"]
    ).drop("order_month")


def quarantine_orders(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Write rejected rows to the quarantine table and log their count."""
    rejected_df = warehouse.write(REJECTED_TRANSACTIONS, rejected_orders(raw_orders))
    log.info("Set aside %d order rows without an id or a user", rejected_df.count())


def find_orders(
    orders: DataFrame, user_id: str | None = None, transaction_id: str | None = None
) -> DataFrame:
    """Filter raw, clean or stored orders by user ID, transaction ID or both."""
    if user_id is None and transaction_id is None:
        raise ValueError("Give a user_id or a transaction_id")
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == user_id)
    if transaction_id is not None:
        orders = orders.filter(F.col("transaction_id") == transaction_id)
    return orders


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store deduplicated orders with parsed timestamps for downstream jobs.

    Rows missing a transaction ID or user ID are quarantined with a rejection reason. Returns the stored orders.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_orders = read_table(spark, data_dir, "shop_transactions")
    quarantine_orders(warehouse, raw_orders)
    return store_orders(warehouse, CLEAN_TRANSACTIONS, clean_orders(raw_orders))


def load_enriched_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the order table, with product details denormalized into its line items so that reports need no join.

    Returns the stored orders of every status, with their amounts as top-level columns.
    """
    enriched_orders = enrich_orders(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )
    return flatten_orders(
        store_orders(Warehouse(spark, output_dir), TRANSACTIONS, enriched_orders)
    )


def user_order_lookup(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "user_000042",
    transaction_id: str | None = None,
) -> DataFrame:
    """Look up a customer's order history for support staff.

    If ``transaction_id`` is given, that order is returned instead and ``user_id`` is ignored.
    """
    raw_orders = read_table(spark, data_dir, "shop_transactions")
    matching_orders = find_orders(
        raw_orders, user_id if transaction_id is None else None, transaction_id
    )
    return clean_orders(matching_orders).select(
        "transaction_id",
        "session_id",
        "order_time",
        "status",
        "total",
        size_or_zero("items").alias("line_count"),
    )
