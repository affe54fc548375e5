"""Streaming join of completed orders to their sessions, regardless of arrival order or lateness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import SESSION_KEY, parse_sessions
from tillwise.functions.times import micros, micros_between, seconds_between, utc_day
from tillwise.operators.joins import salted_join, union_tables
from tillwise.sources.tables import stream_table
from tillwise.sources.warehouse import Warehouse, state_table
from tillwise.streaming.micro_batch import MicroBatch, period_filter, run_stream
from tillwise.streaming.pace import AVAILABLE_NOW, TriggerConfig
from tillwise.streaming.views import read_completed_order_stream

LIVE_MATCHES = "live_order_sessions"

_ORDERS = state_table(LIVE_MATCHES, "orders")
_SESSIONS = state_table(LIVE_MATCHES, "sessions")
_MAX_DELAY = timedelta(hours=24)


def match_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join orders to their sessions, keeping those placed within 24 hours of the session start."""
    joined = salted_join(orders, sessions.drop("day"), SESSION_KEY, ["transaction_id"])
    return joined.filter(
        micros_between("start_time", "order_time").between(0, micros(_MAX_DELAY))
    ).select(
        "transaction_id",
        *SESSION_KEY,
        "order_time",
        F.floor(seconds_between("start_time", "order_time")).alias(
            "seconds_to_purchase"
        ),
        "referrer",
        "total",
    )


def apply_arrivals(batch: MicroBatch, arrivals: DataFrame) -> None:
    """Store new orders and sessions, and append the matches in which at least one side is new.

    Each match is emitted exactly once, in the batch where its second side arrives.
    """
    orders = batch.first_seen(
        _ORDERS, _extract_join_side(arrivals, "order"), ["transaction_id"], "day"
    )
    sessions = batch.first_seen(
        _SESSIONS, _extract_join_side(arrivals, "session"), SESSION_KEY, "day"
    )
    if batch.has_stored(LIVE_MATCHES):
        candidate_sessions = sessions.unionByName(
            batch.stored(_SESSIONS, _adjacent_days_filter(orders, -1))
        )
        stored_orders = batch.stored(_ORDERS, _adjacent_days_filter(sessions, 1))
        matches = match_orders(orders, candidate_sessions).unionByName(
            match_orders(stored_orders, sessions)
        )
    else:
        matches = match_orders(orders, sessions)
    batch.append(LIVE_MATCHES, matches)


def _extract_join_side(arrivals: DataFrame, side: str) -> DataFrame:
    return arrivals.select(f"{side}.*").dropna(subset=["session_id", "day"])


def _adjacent_days_filter(df: DataFrame, day_offset: int) -> Column:
    """Build a filter for the days in ``df`` and the adjacent days that may hold the other side of a match."""
    return period_filter(
        df.select(
            F.explode(F.array("day", F.date_add("day", day_offset))).alias("day")
        ),
        "day",
    )


def stream_order_session_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join the order and session streams to get each order's time to purchase and referrer.

    Returns each completed order placed within 24 hours of its session's start.
    """
    orders = read_completed_order_stream(spark, data_dir, pace, "session_id", "total")
    sessions = parse_sessions(
        stream_table(spark, data_dir, "shop_sessions", pace.files_per_batch)
    ).select(*SESSION_KEY, "start_time", utc_day("start_time").alias("day"), "referrer")
    arrivals = union_tables(
        [
            orders.select(F.struct("*").alias("order")),
            sessions.select(F.struct("*").alias("session")),
        ]
    )
    return run_stream(
        arrivals, Warehouse(spark, output_dir), LIVE_MATCHES, apply_arrivals, pace
    )
