"""Attribution of a user's orders to their sessions in the preceding week.

A range join on the user would pair every order of a high-volume account with every one of its sessions. Both jobs
avoid that join, so their cost scales with the number of sessions plus orders.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import cart_items, referrer, deduplicate_sessions
from tillwise.functions.columns import or_else, sum_or_zero
from tillwise.functions.money import cast_decimals_to_double, decimal_or_zero
from tillwise.functions.times import instant, shift_timestamp, time_bucket
from tillwise.operators.joins import union_tables
from tillwise.operators.ordered import ordered_scan
from tillwise.sales.orders import (
    is_completed,
    order_lines,
    read_completed_orders,
    typed_orders,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table

# Ties on timestamp sort as window start, session, window end, so both window bounds are inclusive.
_OPENS, _TOUCH, _CLOSES = 0, 1, 2

# Shares are added to a running sum and later subtracted. Use decimals so they cancel exactly.
_SHARE_TYPE = "decimal(36,18)"

_ATTRIBUTION_COLUMNS = ["first_touch_revenue", "last_touch_revenue", "linear_revenue"]


def attribute_revenue(
    completed_orders: DataFrame, sessions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute order totals to referrers using first-touch, last-touch and linear models.

    An order's touches are its user's sessions that start within ``lookback`` before it. Once each user's
    sessions are numbered chronologically, these form a contiguous range. The order emits a positive delta at the
    start of the range and a negative one just after its end, so a running sum gives each session's credit.
    Orders without a touch are attributed to the null referrer.
    """
    timeline = materialize(_build_touch_timeline(completed_orders, sessions, lookback))
    touches = timeline.filter(F.col("kind") == _TOUCH).select(
        "user_id", "number", "referrer"
    )
    touch_ranges = (
        timeline.filter(F.col("kind") != _TOUCH)
        .groupBy("user_id", "id", "total")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    has_touches = F.col("first") <= F.col("last")

    deltas = _build_credit_deltas(touch_ranges.filter(has_touches))
    delta_sums = [sum_or_zero(name).alias(name) for name in deltas.columns[2:]]
    touch_deltas = (
        union_tables([touches, deltas])
        .groupBy("user_id", "number")
        .agg(F.max("referrer").alias("referrer"), *delta_sums)
    )
    running_sums = {"linear_revenue": F.col("share"), "open_orders": F.col("orders")}
    attributed = ordered_scan(
        touch_deltas, ["user_id"], ["number"], running_sums
    ).filter(F.col("open_orders") > 0)

    unattributed = touch_ranges.filter(~has_touches).select(
        *[F.col("total").alias(name) for name in _ATTRIBUTION_COLUMNS]
    )
    revenue = union_tables(
        [attributed.select("referrer", *_ATTRIBUTION_COLUMNS), unattributed]
    )
    return revenue.groupBy("referrer").agg(
        *[F.sum(name).alias(name) for name in _ATTRIBUTION_COLUMNS]
    )


def _build_touch_timeline(
    completed_orders: DataFrame, sessions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Union session starts with each order's window bounds, adding a running session count per user (``number``).

    An order without a timestamp has null bounds, which sort before every session and give an empty range.
    """
    session_starts = deduplicate_sessions(
        sessions, instant("start_time").alias("at"), referrer()
    ).dropna(subset=["at"])
    touches = session_starts.withColumnRenamed("session_id", "id").withColumn(
        "kind", F.lit(_TOUCH)
    )
    window_bounds = F.array(
        F.struct(
            shift_timestamp("order_time", -lookback).alias("at"),
            F.lit(_OPENS).alias("kind"),
        ),
        F.struct(F.col("order_time").alias("at"), F.lit(_CLOSES).alias("kind")),
    )
    window_events = completed_orders.select(
        "user_id",
        F.col("transaction_id").alias("id"),
        decimal_or_zero("total").alias("total"),
        F.inline(window_bounds),
    )
    is_touch = (F.col("kind") == _TOUCH).cast("int")
    return ordered_scan(
        union_tables([touches, window_events]),
        ["user_id"],
        ["at", "kind", "id"],
        {"number": is_touch},
    )


def _build_credit_deltas(touch_ranges: DataFrame) -> DataFrame:
    """Emit each order's credit deltas at its first touch, its last touch and the position after its last."""
    total = F.col("total")
    first = F.col("first")
    last = F.col("last")
    share = (total / (last - first + 1)).cast(_SHARE_TYPE)

    def make_delta(touch_number: Column, **amounts: Column) -> Column:
        names = ["first_touch_revenue", "last_touch_revenue", "share", "orders"]
        return F.struct(
            touch_number.alias("number"),
            *[amounts.get(name, F.lit(None)).alias(name) for name in names]
        )

    deltas = F.array(
        make_delta(first, first_touch_revenue=total, share=share, orders=F.lit(1)),
        make_delta(last, last_touch_revenue=total),
        make_delta(last + 1, share=-share, orders=F.lit(-1)),
    )
    return touch_ranges.select("user_id", F.inline(deltas))


def compute_cart_recovery(
    sessions: DataFrame, completed_orders: DataFrame, recovery_window: timedelta
) -> DataFrame:
    """Aggregate abandoned cart lines per product, and those the same user bought within ``recovery_window``.

    Time is bucketed by ``recovery_window``, so the window after a session spans the rest of one bucket and the
    start of the next. Two aggregates then determine whether a line was recovered: the last purchase in its bucket
    and the first in the next. Duplicate orders do not affect the result.
    """
    bucket_offsets = F.explode(F.array(F.lit(0), F.lit(1))).alias("slots_back")
    is_same_bucket = F.col("slots_back") == 0
    purchases = (
        order_lines(completed_orders.dropna(subset=["order_time"]))
        .select("user_id", "product_id", "order_time", bucket_offsets)
        .groupBy(
            "user_id",
            "product_id",
            (time_bucket("order_time", recovery_window) - F.col("slots_back")).alias(
                "slot"
            ),
        )
        .agg(
            F.max(F.when(is_same_bucket, F.col("order_time"))).alias("last_in_slot"),
            F.min(F.when(~is_same_bucket, F.col("order_time"))).alias("first_in_next"),
        )
    )
    abandoned_sessions = sessions.filter(F.col("conversion_status") == "abandoned")
    cart_lines = (
        deduplicate_sessions(
            abandoned_sessions,
            instant("end_time").alias("left_at"),
            cart_items().alias("cart"),
        )
        .dropna(subset=["left_at"])
        .select(
            "user_id",
            "left_at",
            time_bucket("left_at", recovery_window).alias("slot"),
            F.inline("cart"),
        )
    )
    line_value = or_else("quantity", 1) * decimal_or_zero("price")
    is_recovered = (F.col("last_in_slot") > F.col("left_at")) | (
        F.col("first_in_next") <= shift_timestamp("left_at", recovery_window)
    )
    # Materialize the purchases so they enter the join directly from a shuffle, letting Spark split skewed partitions.
    return (
        cart_lines.join(
            materialize(purchases), ["user_id", "product_id", "slot"], "left"
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("abandoned_lines"),
            F.sum(line_value).alias("abandoned_value"),
            F.count_if(is_recovered).alias("recovered_lines"),
            sum_or_zero(F.when(is_recovered, line_value)).alias("recovered_value"),
        )
    )


def referrer_attribution(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Attribute revenue to traffic sources using first-touch, last-touch and linear models.

    Each of the three revenue columns sums to the total revenue of completed orders.
    """
    completed_orders = read_completed_orders(spark, data_dir)
    sessions = read_table(spark, data_dir, "shop_sessions")
    return cast_decimals_to_double(
        attribute_revenue(completed_orders, sessions, timedelta(hours=hours))
    )


def abandoned_cart_recovery(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Measure abandoned cart recovery for each product.

    Returns the count and value of abandoned lines, and of those that the same user later purchased.
    """
    completed_orders = typed_orders(
        read_table(spark, data_dir, "shop_transactions")
    ).filter(is_completed())
    sessions = read_table(spark, data_dir, "shop_sessions")
    return cast_decimals_to_double(
        compute_cart_recovery(sessions, completed_orders, timedelta(hours=hours))
    )
