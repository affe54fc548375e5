"""Streaming hourly metrics: the conversion funnel and trending products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.clickstream.tracker import (
    is_cart_update,
    is_checkout_view,
    is_page_view,
    is_payment,
)
from tillwise.functions.columns import is_non_empty
from tillwise.functions.times import utc_day
from tillwise.operators.ranking import top_per_key
from tillwise.sources.warehouse import Warehouse, state_table
from tillwise.streaming.events import read_event_stream, hour_start, is_on_time
from tillwise.streaming.micro_batch import MicroBatch, run_stream
from tillwise.streaming.pace import AVAILABLE_NOW, TriggerConfig

LIVE_FUNNEL = "live_hourly_funnel"
REJECTED_EVENTS = "live_set_aside_events"
LIVE_TRENDING = "live_trending_products"

TRENDING_HOURS = 6
TRENDING_COUNT = 5


def apply_funnel_events(batch: MicroBatch, events: DataFrame) -> None:
    """Count distinct sessions per hour and stage, and quarantine events that are late or have no event time."""
    reason = F.when(F.col("event_time").isNull(), "no event_time").otherwise("late")
    rejected = events.filter(~is_on_time()).withColumns(
        {"reason": reason, "received_on": utc_day("received_at")}
    )
    batch.first_seen(
        REJECTED_EVENTS, rejected.drop("hour"), ["event_id"], "received_on"
    )

    stages = {
        "active_sessions": F.lit(True),
        "cart_sessions": is_cart_update() & (F.col("quantity") > 0),
        "checkout_sessions": is_checkout_view(),
        "paying_sessions": is_payment(),
    }
    matched_stages = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in stages.items()])
    )
    session_stages = events.filter(is_on_time()).select(
        "hour", *SESSION_KEY, F.explode(matched_stages).alias("stage")
    )
    new_stages = batch.first_seen(
        state_table(LIVE_FUNNEL, "sessions"),
        session_stages,
        session_stages.columns,
        "hour",
    )
    increments = new_stages.groupBy("hour").agg(
        *[F.count_if(F.col("stage") == name).alias(name) for name in stages]
    )
    totals = batch.running_totals(LIVE_FUNNEL, increments, ["hour"])
    batch.upsert(
        LIVE_FUNNEL, totals.select(hour_start().alias("window_start"), "*"), ["hour"]
    )


def apply_product_views(batch: MicroBatch, views: DataFrame) -> None:
    """Add new views to the sliding window counts and re-rank products in the affected windows.

    Counts never decrease, so only a window's previous top products and those updated in this batch need ranking.
    """
    counts_table = state_table(LIVE_TRENDING, "counts")
    keys = ["hour", "product_id"]
    new_views = batch.first_seen(
        state_table(LIVE_TRENDING, "events"), views, ["event_id"], "hour"
    )
    # Pre-aggregate views by hour before exploding them into the windows that cover that hour.
    increments = (
        new_views.groupBy(*keys)
        .count()
        .withColumn(
            "hour", F.explode(F.sequence(F.col("hour") - (TRENDING_HOURS - 1), "hour"))
        )
        .groupBy(*keys)
        .agg(F.sum("count").alias("views"))
    )
    candidates = batch.upsert(
        counts_table, batch.running_totals(counts_table, increments, keys), keys
    )
    if batch.has_stored(LIVE_TRENDING):
        previous_top = batch.stored(
            LIVE_TRENDING, among=candidates.select("hour")
        ).select(*candidates.columns)
        candidates = (
            candidates.unionByName(previous_top)
            .groupBy(*keys)
            .agg(F.max("views").alias("views"))
        )
    ranking = top_per_key(
        candidates,
        ["hour"],
        TRENDING_COUNT,
        [F.desc("views"), "product_id"],
        "trend_rank",
    )
    batch.upsert(
        LIVE_TRENDING,
        ranking.withColumn("window_start", hour_start()),
        ["hour", "trend_rank"],
    )


def stream_hourly_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a live hourly conversion funnel to surface cart or checkout failures quickly.

    Returns hourly counts of sessions that were active, added to a cart, viewed the checkout and paid.
    """
    events = read_event_stream(spark, data_dir, pace)
    return run_stream(
        events, Warehouse(spark, output_dir), LIVE_FUNNEL, apply_funnel_events, pace
    ).drop("hour")


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a live ranking of the most viewed products.

    Returns the top five products in each six-hour window, sliding by one hour.
    """
    events = read_event_stream(spark, data_dir, pace).filter(
        is_on_time() & is_page_view() & is_non_empty("product_id")
    )
    views = events.select("event_id", "hour", "product_id")
    ranking = run_stream(
        views, Warehouse(spark, output_dir), LIVE_TRENDING, apply_product_views, pace
    )
    return ranking.select("window_start", "trend_rank", "product_id", "views")
