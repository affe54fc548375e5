"""Conversion funnels from session to cart to purchase, counted independently per stage or matched by session."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import (
    SESSION_KEY,
    device_type,
    has_cart,
    referrer,
    deduplicate_sessions,
)
from tillwise.functions.money import percent
from tillwise.operators.joins import cross_join_summaries
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.charts import Chart
from tillwise.sources.scratch import materialize_with_metrics
from tillwise.sources.tables import read_table
from tillwise.sources.warehouse import Warehouse

FUNNEL_CHART = Chart(
    "chart_funnel", "stage_order INT, stage STRING, volume BIGINT", ["stage_order"]
)

# Count columns in funnel order, mapped to their chart labels.
_STAGES = {
    "total_sessions": "Total Sessions",
    "sessions_with_cart": "Added to Cart",
    "completed_purchases": "Completed Purchases",
}

# Level names indexed by the grouping id of a cube over (referrer, device_type).
_GROUPING_LEVELS = ["referrer_device", "referrer", "device", "total"]


def _with_rates(
    counts: DataFrame, sessions_col: str, carts_col: str, purchases_col: str
) -> DataFrame:
    return counts.withColumns(
        {
            "view_to_cart_rate": percent(carts_col, sessions_col),
            "cart_to_purchase_rate": percent(purchases_col, carts_col),
            "overall_conversion": percent(purchases_col, sessions_col),
        }
    )


def compute_overall_funnel(
    sessions: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Compute one row of stage counts and conversion rates, or no rows if there are no sessions.

    Orders are not matched to sessions and those placed elsewhere count too, so the purchase rates are upper
    bounds and may exceed 100. :func:`compute_matched_funnel` gives the true rates.
    """
    session_counts = deduplicate_sessions(sessions, has_cart()).agg(
        F.count("*").alias("total_sessions"),
        F.count_if("has_cart").alias("sessions_with_cart"),
    )
    counts = cross_join_summaries(
        session_counts, completed_orders.agg(F.count("*").alias("completed_purchases"))
    )
    return _with_rates(counts.filter(F.col("total_sessions") > 0), *_STAGES)


def report_funnel(
    warehouse: Warehouse, sessions: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Write the three stages as chart data and return the overall funnel."""
    funnel, metrics = materialize_with_metrics(
        compute_overall_funnel(sessions, completed_orders), rows=F.count("*")
    )
    if not metrics["rows"]:
        FUNNEL_CHART.skip(warehouse, "there are no sessions", logging.ERROR)
        return funnel
    stages = [
        F.struct(
            F.lit(stage_order).alias("stage_order"),
            F.lit(label).alias("stage"),
            F.col(name).alias("volume"),
        )
        for stage_order, (name, label) in enumerate(_STAGES.items(), start=1)
    ]
    FUNNEL_CHART.write(warehouse, funnel.select(F.inline(F.array(*stages))))
    return funnel


def compute_matched_funnel(
    sessions: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Compute the funnel by referrer and device, counting sessions with a cart and a matching order as purchases."""
    order_sessions = (
        completed_orders.select(*SESSION_KEY)
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    base_counts = (
        deduplicate_sessions(sessions, referrer(), device_type(), has_cart())
        .join(order_sessions, SESSION_KEY, "left")
        .groupBy("referrer", "device_type")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("has_cart").alias("sessions_with_cart"),
            F.count_if(F.col("has_cart") & F.col("has_order")).alias(
                "sessions_with_purchase"
            ),
        )
    )
    # Cube the pre-aggregated counts to avoid replicating every session for each grouping level.
    count_cols = base_counts.columns[2:]
    cube = base_counts.cube("referrer", "device_type").agg(
        F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return _with_rates(
        cube.select("level", "referrer", "device_type", *count_cols), *count_cols
    )


def conversion_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the overall funnel from sessions to carts to purchases, and write its chart data.

    Returns one row of counts and percentages, or no rows if there are no sessions.
    """
    sessions = read_table(spark, data_dir, "shop_sessions")
    return report_funnel(
        Warehouse(spark, output_dir), sessions, read_completed_orders(spark, data_dir)
    )


def attributed_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-matched conversion funnel by traffic source, by device and by both.

    Only an order placed from the session itself counts, so no rate exceeds 100.
    """
    return compute_matched_funnel(
        read_table(spark, data_dir, "shop_sessions"),
        read_completed_orders(spark, data_dir),
    )
