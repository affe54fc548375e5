"""Backfill of the order, user and product fields that the document load cannot populate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.catalog.metrics import merge_performance
from tillwise.catalog.products import PRODUCTS_TABLE, store_catalog
from tillwise.clickstream.journeys import session_context
from tillwise.customers.profiles import (
    USERS_TABLE,
    summarize_browsing,
    merge_into_profiles,
    get_preferred_categories,
    store_profiles,
)
from tillwise.functions.columns import size_or_zero, sum_or_zero
from tillwise.functions.money import exact
from tillwise.operators.joins import union_tables
from tillwise.parallel import run_in_parallel
from tillwise.sales.orders import TRANSACTIONS, is_completed, order_lines, store_orders
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse


def merge_session_context(orders_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Set each order's ``session_context`` to its session's referrer, device and duration, or null if unmatched."""
    contexts_df = session_context(orders_df, sessions_df)
    context = F.when(F.col("has_session"), F.struct(*contexts_df.columns[2:])).alias(
        "session_context"
    )
    return orders_df.drop("session_context").join(
        contexts_df.select("transaction_id", context), "transaction_id", "left"
    )


def backfill(warehouse: Warehouse, sessions_df: DataFrame) -> None:
    """Merge the missing fields into the order, user and product tables. No merge reads a backfilled field."""
    orders_df, users_df, products_df = (
        warehouse.read(name) for name in (TRANSACTIONS, USERS_TABLE, PRODUCTS_TABLE)
    )
    preferred_categories_df = get_preferred_categories(
        order_lines(orders_df.filter(is_completed()))
    )
    profiles_df = merge_into_profiles(
        merge_into_profiles(users_df, summarize_browsing(sessions_df)),
        preferred_categories_df,
    )
    run_in_parallel(
        warehouse.spark,
        lambda: store_orders(
            warehouse, TRANSACTIONS, merge_session_context(orders_df, sessions_df)
        ),
        lambda: store_profiles(warehouse, profiles_df),
        lambda: store_catalog(warehouse, merge_performance(products_df, sessions_df)),
    )


def audit_backfill(warehouse: Warehouse) -> DataFrame:
    """Return each backfilled field's populated count and total, plus a control total the merge must not change."""

    def audit_table(
        table: str, control_amount: Column, **fields: tuple[Column, Column]
    ) -> DataFrame:
        audit_rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("field_name"),
                F.count("*").alias("row_count"),
                F.count_if(is_populated).alias("filled"),
                total.alias("field_total"),
                sum_or_zero(control_amount).cast("double").alias("kept_amount"),
            )
            for name, (is_populated, total) in fields.items()
        ]
        return (
            warehouse.read(table)
            .agg(F.array(*audit_rows).alias("lines"))
            .select(F.inline("lines"))
        )

    def build_numeric_audit(value: Column) -> tuple[Column, Column]:
        return value != 0, sum_or_zero(value)

    context = F.col("session_context")
    summary = F.col("lifetime_summary")
    total_seconds = sum_or_zero(context["duration_seconds"])
    preferred_category = summary["preferred_category"]
    metrics = ("total_views", "total_cart_adds", "total_purchases")
    performance_fields = {
        name: build_numeric_audit(F.col("performance_metrics")[name])
        for name in metrics
    }
    return union_tables(
        [
            audit_table(
                TRANSACTIONS,
                exact("financials.total"),
                session_context=(context.isNotNull(), total_seconds),
            ),
            audit_table(
                USERS_TABLE,
                summary["total_spent"],
                total_sessions=build_numeric_audit(summary["total_sessions"]),
                recent_sessions=build_numeric_audit(size_or_zero("recent_sessions")),
                preferred_category=(
                    preferred_category.isNotNull(),
                    F.count_distinct(preferred_category),
                ),
            ),
            audit_table(PRODUCTS_TABLE, exact("base_price"), **performance_fields),
        ]
    )


def backfill_document_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Backfill an existing document store from the sessions in a data directory, without a full reload.

    Adds session context to orders, browsing summaries and preferred categories to users, and performance
    metrics to products. Each table is fully overwritten, so an interrupted job is safe to rerun. Returns an
    audit of the resulting tables.
    """
    warehouse = Warehouse(spark, output_dir)
    backfill(warehouse, read_table(spark, data_dir, "shop_sessions"))
    return audit_backfill(warehouse)
