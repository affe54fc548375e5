"""Approximate distinct user counts and dwell times from mergeable sketches of bounded size.

Distinct users are counted with theta sketches. A theta sketch retains the smallest hashes of its input, so its
estimate depends only on the set of users, not on duplicates, row order or partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import UNKNOWN, device_type, deduplicate_sessions
from tillwise.functions.columns import is_non_empty, or_else
from tillwise.functions.times import instant, utc_day
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

VISITOR_SKETCHES_TABLE = "daily_visitor_sketches"

# 8,192 hashes, or 64 KB at most: exact up to that many users and a standard error of 1.1% beyond.
_LG_NOMINAL_ENTRIES = 13

_DWELL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1/2000.
_QUANTILE_ACCURACY = 2000


def _user_sketch() -> Column:
    # Hash the ids first because the sketch ignores empty strings.
    return F.theta_sketch_agg(F.xxhash64("user_id"), _LG_NOMINAL_ENTRIES)


def estimate_product_reach(sessions: DataFrame) -> DataFrame:
    """Estimate the number of distinct users who viewed each product."""
    views = sessions.select(
        F.explode("viewed_products").alias("product_id"), "user_id"
    ).dropna()
    return views.groupBy("product_id").agg(
        F.theta_sketch_estimate(_user_sketch()).alias("approx_viewers")
    )


def build_daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """Build a sketch of distinct visitors per category and session start date."""
    dated_sessions = sessions.select(
        "user_id",
        utc_day(instant("start_time")).alias("visit_date"),
        "page_views.category_id",
    )
    visits = dated_sessions.withColumn(
        "category_id", F.explode(F.array_distinct("category_id"))
    )
    valid_visits = visits.filter(
        is_non_empty("category_id") & F.col("visit_date").isNotNull()
    )
    return valid_visits.groupBy("category_id", "visit_date").agg(
        _user_sketch().alias("sketch")
    )


def estimate_rolling_visitors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct visitors per day and per trailing window of ``days`` calendar days, using only the sketches."""
    daily_estimate = F.when(F.col("age") == 0, F.theta_sketch_estimate("sketch"))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("category_id", F.date_add("visit_date", "age").alias("visit_date"))
        .agg(
            F.max(daily_estimate).alias("daily_visitors"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)
            ).alias("weekly_visitors"),
        )
        .dropna(subset=["daily_visitors"])
    )


def estimate_dwell_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate view duration quantiles by page type and device, ignoring null and negative durations."""
    unique_sessions = deduplicate_sessions(
        sessions, device_type(), "page_views.page_type", "page_views.view_duration"
    )
    views = unique_sessions.select(
        "device_type", F.inline(F.arrays_zip("page_type", "view_duration"))
    )
    quantiles = F.percentile_approx(
        "view_duration", list(_DWELL_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        views.filter(F.col("view_duration") >= 0)
        .groupBy(or_else("page_type", UNKNOWN).alias("page_type"), "device_type")
        .agg(
            F.count("*").alias("views"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_DWELL_QUANTILES)
            ],
        )
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers of each product using a theta sketch."""
    return estimate_product_reach(read_table(spark, data_dir, "shop_sessions"))


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each category's distinct visitors per day and per trailing week without rescanning the sessions.

    The daily sketches are stored, and the weekly estimate uses their union, so a returning user counts once.
    """
    sketches = build_daily_visitor_sketches(
        read_table(spark, data_dir, "shop_sessions")
    )
    return estimate_rolling_visitors(
        Warehouse(spark, output_dir).write(VISITOR_SKETCHES_TABLE, sketches)
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell times by page type and device type.

    Returns the exact number of views with the estimated 50th, 90th and 99th percentile in seconds.
    """
    return estimate_dwell_quantiles(read_table(spark, data_dir, "shop_sessions"))
