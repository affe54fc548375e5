"""Weekly cohort retention and cumulative revenue per buyer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.functions.money import cast_decimals_to_double, exact, safe_ratio
from tillwise.functions.times import utc_day
from tillwise.sales.orders import read_completed_orders


def compute_weekly_cohorts(completed_orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per buyer by cohort and week offset. Weeks start on Monday, UTC.

    Orders are pre-aggregated by buyer and week, so each window partition has at most one row per calendar week.
    """
    buyer_weeks = (
        completed_orders.dropna(subset=["order_time"])
        .groupBy("user_id", F.trunc(utc_day("order_time"), "week").alias("week"))
        .agg(sum_or_zero(exact("total")).alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohort_weeks = buyer_weeks.groupBy("cohort_week", week_offset).agg(
        F.count("*").alias("active_buyers"), F.sum("revenue").alias("revenue")
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    cohort_size = F.first("active_buyers").over(cumulative_window)
    return cohort_weeks.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        safe_ratio("active_buyers", cohort_size).alias("retention"),
        "revenue",
        safe_ratio(F.sum("revenue").over(cumulative_window), cohort_size).alias(
            "value_per_buyer"
        ),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention, with cohorts defined by the week of each buyer's first order.

    Returns one row per cohort and week in which that cohort placed an order.
    """
    return cast_decimals_to_double(
        compute_weekly_cohorts(read_completed_orders(spark, data_dir))
    )
