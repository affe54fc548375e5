"""Affinity report outputs: the top co-viewed pairs, their random baseline and labeled chart data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.affinity.coviews import (
    get_top_coviewed_pairs,
    compute_random_baseline,
    build_view_baskets,
)
from tillwise.catalog.products import UNKNOWN
from tillwise.functions.columns import or_else
from tillwise.sources.charts import Chart
from tillwise.sources.tables import read_optional_table, read_table
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TOP_PAIRS_TABLE = "product_affinity"
BASELINE_TABLE = "affinity_baseline"

AFFINITY_CHART = Chart(
    "chart_affinity",
    """pair_rank INT, product_a STRING, product_b STRING, pair_label STRING, co_occurrence_count BIGINT,
    possible_pairs DOUBLE, expected_count_per_pair DOUBLE""",
    ["pair_rank"],
)

_MAX_LABEL_LENGTH = 25
_ELLIPSIS = "..."


def store_top_pairs(warehouse: Warehouse, sessions: DataFrame) -> None:
    """Overwrite the CSV outputs for the top pairs and their random baseline."""
    baskets = build_view_baskets(sessions, min_size=2)
    pairs = warehouse.write_csv(TOP_PAIRS_TABLE, get_top_coviewed_pairs(baskets))
    warehouse.write_csv(BASELINE_TABLE, compute_random_baseline(baskets, pairs))


def label_pairs(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``pair_label`` of both product names, truncated to fit an axis. Unknown products fall back to their id."""
    truncated = F.concat(
        F.substring("name", 1, _MAX_LABEL_LENGTH - len(_ELLIPSIS)), F.lit(_ELLIPSIS)
    )
    label = or_else(
        F.when(F.length("name") > _MAX_LABEL_LENGTH, truncated).otherwise(
            F.col("name")
        ),
        UNKNOWN,
    )
    product_ids = pairs.select(
        F.explode(F.array("product_a", "product_b")).alias("product_id")
    )
    labels = products.join(product_ids, "product_id", "left_semi").select(
        "product_id", label
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            labels.toDF(f"product_{side}", f"label_{side}"), f"product_{side}", "left"
        )
    pair_label = F.concat_ws(
        "\n+\n", F.coalesce("label_a", "product_a"), F.coalesce("label_b", "product_b")
    )
    return pairs.withColumn("pair_label", pair_label).drop("label_a", "label_b")


def report_affinity(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Write the affinity chart data from the stored CSV outputs. A missing baseline leaves its columns null."""
    if not warehouse.has(TOP_PAIRS_TABLE) or warehouse.read(TOP_PAIRS_TABLE).isEmpty():
        return AFFINITY_CHART.skip(
            warehouse, "the top pairs result is missing or empty"
        )
    baseline = (
        warehouse.read(BASELINE_TABLE).first()
        if warehouse.has(BASELINE_TABLE)
        else None
    )
    if baseline is None:
        log.warning("Charting the top pairs without their baseline, which is missing")
    baseline_cols = {
        name: F.lit(baseline[name] if baseline else None).cast("double")
        for name in ("possible_pairs", "expected_count_per_pair")
    }
    return AFFINITY_CHART.write(
        warehouse,
        label_pairs(warehouse.read(TOP_PAIRS_TABLE), products).withColumns(
            baseline_cols
        ),
    )


def affinity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Chart the top five co-viewed pairs with their product names and the random baseline.

    The pairs and baseline are computed first if no pairs are stored. Returns the chart data.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has(TOP_PAIRS_TABLE):
        store_top_pairs(warehouse, read_table(spark, data_dir, "shop_sessions"))
    return report_affinity(
        warehouse, read_optional_table(spark, data_dir, "shop_products")
    )
