"""Streaming jobs that maintain aggregates incrementally instead of rebuilding them.

Each micro-batch is deduplicated against previously seen rows, aggregated by the same function as in the batch job
and merged into the affected stored rows. Late-arriving data therefore updates the day it belongs to.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.catalog.metrics import (
    COUNT_COLUMNS,
    METRIC_KEY,
    aggregate_activity,
    extract_session_activity,
    with_conversion_rate,
)
from tillwise.catalog.products import read_catalog, with_product_details
from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.customers.profiles import (
    PURCHASE_FIELDS,
    build_default_profiles,
    merge_into_profiles,
)
from tillwise.customers.segments import compute_lifetime_values
from tillwise.functions.money import cast_decimals_to_double, safe_ratio
from tillwise.functions.times import utc_day
from tillwise.sales.categories import DAILY_KEY, daily_sales
from tillwise.sales.orders import is_completed, order_lines, typed_orders
from tillwise.sources.tables import read_table, stream_table
from tillwise.sources.warehouse import Warehouse, state_table
from tillwise.streaming.micro_batch import (
    BUCKET,
    MicroBatch,
    period_filter,
    run_stream,
    with_bucket,
)
from tillwise.streaming.pace import AVAILABLE_NOW, TriggerConfig

LIVE_DAILY_SALES = "live_daily_sales"
LIVE_PRODUCT_METRICS = "live_product_metrics"
LIVE_USERS = "live_users"

_PROFILE_KEY = [BUCKET, "user_id"]


def read_completed_order_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, *columns: str
) -> DataFrame:
    """Stream completed orders with their ID, user, time, day and the given columns. Duplicates are not removed."""
    raw_orders = stream_table(
        spark, data_dir, "shop_transactions", pace.files_per_batch
    )
    orders = typed_orders(raw_orders).filter(is_completed())
    return orders.select(
        "transaction_id",
        "user_id",
        "order_time",
        utc_day("order_time").alias("day"),
        *columns,
    )


def apply_sales(batch: MicroBatch, orders: DataFrame, catalog: DataFrame) -> None:
    """Deduplicate orders and upsert running sales totals per day and category."""
    new_orders = batch.first_seen(
        state_table(LIVE_DAILY_SALES, "orders"), orders, ["transaction_id"], "day"
    )
    increments = daily_sales(with_product_details(order_lines(new_orders), catalog))
    batch.upsert(
        LIVE_DAILY_SALES,
        batch.running_totals(LIVE_DAILY_SALES, increments, DAILY_KEY),
        DAILY_KEY,
    )


def apply_product_activity(batch: MicroBatch, activity: DataFrame) -> None:
    """Deduplicate sessions and upsert running metrics per day and product."""
    keys = ["metric_date", "product_id"]
    new_activity = batch.first_seen(
        state_table(LIVE_PRODUCT_METRICS, "sessions"),
        activity,
        SESSION_KEY,
        "metric_date",
    )
    totals = batch.running_totals(
        LIVE_PRODUCT_METRICS, aggregate_activity(new_activity, keys), keys
    )
    batch.upsert(LIVE_PRODUCT_METRICS, with_conversion_rate(totals), keys)


def apply_purchases(batch: MicroBatch, orders: DataFrame) -> None:
    """Deduplicate orders and merge them into stored customer profiles. Customers without a profile are skipped."""
    new_orders = batch.first_seen(
        state_table(LIVE_USERS, "orders"), orders, ["transaction_id"], "day"
    )
    affected_keys = with_bucket(new_orders.select("user_id"), "user_id")
    stored_profiles = batch.stored(
        LIVE_USERS, period_filter(affected_keys, BUCKET), affected_keys
    )
    stored_summary = F.col("lifetime_summary")
    total_spent = stored_summary["total_spent"] + F.col("total_spent")
    total_purchases = stored_summary["total_purchases"] + F.col("total_purchases")
    updates = stored_profiles.join(
        compute_lifetime_values(new_orders), "user_id"
    ).select(
        "user_id",
        total_spent.alias("total_spent"),
        total_purchases.alias("total_purchases"),
        safe_ratio(total_spent, total_purchases).alias("avg_order_value"),
        F.least(stored_summary["first_purchase_date"], "first_purchase_date").alias(
            "first_purchase_date"
        ),
        F.greatest(stored_summary["last_purchase_date"], "last_purchase_date").alias(
            "last_purchase_date"
        ),
    )
    batch.upsert(
        LIVE_USERS, merge_into_profiles(stored_profiles, updates), _PROFILE_KEY
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update sales per day and category as orders arrive, keeping today's totals up to date.

    Returns the same rows as a full rebuild of the daily view would.
    """
    orders = read_completed_order_stream(spark, data_dir, pace, "items")
    process_batch = partial(apply_sales, catalog=read_catalog(spark, data_dir))
    return cast_decimals_to_double(
        run_stream(
            orders, Warehouse(spark, output_dir), LIVE_DAILY_SALES, process_batch, pace
        )
    )


def stream_product_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each product's daily metrics as sessions arrive.

    Returns the same values as a full load of the product metrics would.
    """
    activity = extract_session_activity(
        stream_table(spark, data_dir, "shop_sessions", pace.files_per_batch)
    )
    metrics = run_stream(
        activity,
        Warehouse(spark, output_dir),
        LIVE_PRODUCT_METRICS,
        apply_product_activity,
        pace,
    )
    return metrics.select(*METRIC_KEY, *COUNT_COLUMNS, "conversion_rate")


def stream_customer_lifetime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each registered customer's lifetime spend as orders arrive.

    The first run seeds the table with default profiles. Returns every user's purchase summary.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(LIVE_USERS):
        default_profiles = build_default_profiles(
            read_table(spark, data_dir, "shop_users")
        )
        MicroBatch(warehouse, 0).upsert(
            LIVE_USERS, with_bucket(default_profiles, "user_id"), _PROFILE_KEY
        )
    orders = read_completed_order_stream(spark, data_dir, pace, "total")
    profiles = run_stream(orders, warehouse, LIVE_USERS, apply_purchases, pace)
    return cast_decimals_to_double(
        profiles.select(
            "user_id", *[f"lifetime_summary.{name}" for name in PURCHASE_FIELDS]
        )
    )
