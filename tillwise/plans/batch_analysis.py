"""Batch analysis that writes three CSV results: top co-viewed pairs, their random baseline and top regions."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.affinity.report import BASELINE_TABLE, TOP_PAIRS_TABLE, store_top_pairs
from tillwise.clickstream.sessions import SESSION_KEY
from tillwise.customers.profiles import parse_users
from tillwise.operators.joins import union_tables
from tillwise.parallel import run_in_parallel
from tillwise.sales.orders import clean_orders, is_completed
from tillwise.sales.regions import (
    STATE_REVENUE,
    store_top_states,
    with_spread_percentages,
)
from tillwise.sources.delivery import Delivery, filter_valid_sessions
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def analyse(
    warehouse: Warehouse,
    users_df: DataFrame,
    completed_orders_df: DataFrame,
    sessions_df: DataFrame,
) -> None:
    """Overwrite the three results and log the revenue spread across the top regions."""

    def rank_regions() -> None:
        for top_region in with_spread_percentages(
            store_top_states(warehouse, users_df, completed_orders_df)
        ).take(1):
            log.info(
                "Revenue spreads by %.1f%% across the top regions",
                top_region.revenue_spread,
            )

    run_in_parallel(
        warehouse.spark, lambda: store_top_pairs(warehouse, sessions_df), rank_regions
    )


def stored_figures(warehouse: Warehouse) -> DataFrame:
    """Return all metrics from the three results in long format: ``(result, subject, metric, metric_value)``."""

    def unpivot_metrics(table: str, subject: Column, *label_cols: str) -> DataFrame:
        df = warehouse.read(table)
        metric_cols = [
            F.col(name).cast("double") for name in df.columns if name not in label_cols
        ]
        wide_df = df.select(
            F.lit(table).alias("result"), subject.alias("subject"), *metric_cols
        )
        return wide_df.unpivot(["result", "subject"], None, "metric", "metric_value")

    pair_key = F.concat_ws("|", "product_a", "product_b")
    return union_tables(
        [
            unpivot_metrics(
                TOP_PAIRS_TABLE, pair_key, "pair_rank", "product_a", "product_b"
            ),
            unpivot_metrics(BASELINE_TABLE, F.lit("all")),
            unpivot_metrics(STATE_REVENUE, F.col("state"), "revenue_rank", "state"),
        ]
    )


def batch_analytics_run(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Produce the affinity and regional revenue CSV results directly from a delivery's JSON files.

    No existing tables are required. A corrupt user or order file fails the job; a corrupt session file is logged
    and skipped. Returns one row per metric value, read back from the CSV files.
    """
    delivery = Delivery(spark, delivery_dir)
    warehouse = Warehouse(spark, output_dir)
    session_views_df, _ = run_in_parallel(
        spark,
        lambda: materialize(
            delivery.read("shop_sessions", True).select(
                *SESSION_KEY, "viewed_products", "file"
            )
        ),
        lambda: delivery.require_whole("shop_users", "shop_transactions"),
    )
    analyse(
        warehouse,
        parse_users(delivery.read("shop_users")),
        clean_orders(delivery.read("shop_transactions").filter(is_completed())),
        filter_valid_sessions(session_views_df),
    )
    return stored_figures(warehouse)
