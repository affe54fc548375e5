"""Customer lifetime value and the value and frequency segment tags derived from it.

Segment thresholds are quantiles over all buyers, registered or not, so the segments stay populated as prices
and order values drift.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else, sum_or_zero
from tillwise.functions.money import cast_decimals_to_double, exact, safe_ratio
from tillwise.operators.quantiles import order_statistics
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table

log = logging.getLogger(__name__)

VALUE_TAGS = ("high_value", "medium_value", "low_value")
FREQUENCY_TAGS = ("frequent_buyer", "regular_buyer", "new_buyer")
TAGS = VALUE_TAGS + FREQUENCY_TAGS

_MEASURES = {"spend": "total_spent", "count": "total_purchases"}
_THRESHOLD_QUANTILES = {"high": 0.8, "mid": 0.4}

# Limits the relative rank error of an approximate threshold to 1/2000.
_SKETCH_ACCURACY = 2000


def compute_lifetime_values(completed_orders_df: DataFrame) -> DataFrame:
    """Aggregate order count, spend after discounts, average order value, and first and last purchase per buyer."""
    total_spent = sum_or_zero(exact("total"))
    purchase_count = F.count("*")
    return completed_orders_df.groupBy("user_id").agg(
        total_spent.alias("total_spent"),
        purchase_count.alias("total_purchases"),
        safe_ratio(total_spent, purchase_count).alias("avg_order_value"),
        F.min("order_time").alias("first_purchase_date"),
        F.max("order_time").alias("last_purchase_date"),
    )


def compute_exact_thresholds(lifetime_df: DataFrame) -> DataFrame:
    """Return one row with the buyer count and the four segment thresholds, all 0 if there are no buyers.

    Thresholds are observed values and are never interpolated: spends of 1 to 10 give 9 and 5.
    """
    quantiles_df = order_statistics(
        lifetime_df, list(_MEASURES.values()), list(_THRESHOLD_QUANTILES.values())
    )
    threshold_cols = []
    for name, measure in _MEASURES.items():
        for level, fraction in _THRESHOLD_QUANTILES.items():
            value = F.when(
                (F.col("measure") == measure) & (F.col("fraction") == fraction),
                F.col("value"),
            )
            threshold = or_else(F.max(value), 0).cast(
                lifetime_df.schema[measure].dataType
            )
            threshold_cols.append(threshold.alias(f"{name}_{level}"))
    return quantiles_df.agg(
        or_else(F.max("population"), 0).alias("buyers"), *threshold_cols
    )


def estimate_thresholds(lifetime_df: DataFrame) -> DataFrame:
    """Approximate :func:`compute_exact_thresholds` in a single pass using mergeable quantile sketches."""
    threshold_cols = []
    for name, measure in _MEASURES.items():
        estimates = F.percentile_approx(
            measure, list(_THRESHOLD_QUANTILES.values()), _SKETCH_ACCURACY
        )
        for index, level in enumerate(_THRESHOLD_QUANTILES):
            threshold_cols.append(
                or_else(F.get(estimates, index), 0).alias(f"{name}_{level}")
            )
    return lifetime_df.agg(F.count("*").alias("buyers"), *threshold_cols)


def tag_buyers(completed_orders_df: DataFrame) -> DataFrame:
    """Return lifetime values with ``segmentation_tags``: the value tag, if any, followed by the frequency tag."""
    lifetime_df = materialize(compute_lifetime_values(completed_orders_df))
    thresholds = compute_exact_thresholds(lifetime_df).first()
    log.info(
        "Segment thresholds: %s",
        ", ".join(f"{name} {value}" for name, value in thresholds.asDict().items()),
    )

    def assign_tag(name: str, tags: tuple[str, str, str]) -> Column:
        value, (high, medium, low) = F.col(_MEASURES[name]), tags
        return (
            F.when(value >= thresholds[f"{name}_high"], high)
            .when(value >= thresholds[f"{name}_mid"], medium)
            .when(value > 0, low)
        )

    tags = F.array_compact(
        F.array(assign_tag("spend", VALUE_TAGS), assign_tag("count", FREQUENCY_TAGS))
    )
    return lifetime_df.withColumn("segmentation_tags", tags)


def has_tag(tag: str) -> Column:
    """Return a predicate matching tagged buyers or stored profiles that have the given tag."""
    if tag not in TAGS:
        raise ValueError(f"Unknown tag {tag!r}; choose from {', '.join(TAGS)}")
    return F.array_contains("segmentation_tags", tag)


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's total spend, order count, and first and last purchase dates.

    Unlike the user table, this includes buyers who have no profile.
    """
    return cast_decimals_to_double(
        compute_lifetime_values(read_completed_orders(spark, data_dir))
    )


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend and order count thresholds for the middle and top segments.

    Returns one row with the exact 40th and 80th percentiles of both measures.
    """
    return cast_decimals_to_double(
        compute_exact_thresholds(
            compute_lifetime_values(read_completed_orders(spark, data_dir))
        )
    )


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the segment thresholds with a quantile sketch, trading exactness for a single pass.

    Each estimate is still an observed value.
    """
    return cast_decimals_to_double(
        estimate_thresholds(
            compute_lifetime_values(read_completed_orders(spark, data_dir))
        )
    )


def high_value_customers(
    spark: SparkSession, data_dir: str, tag: str = "high_value"
) -> DataFrame:
    """Build a campaign list of the registered customers who have a given tag.

    Returns each customer's state, total spend and order count.
    """
    tag_filter = has_tag(tag)
    audience_df = tag_buyers(read_completed_orders(spark, data_dir)).filter(tag_filter)
    registered_df = audience_df.join(
        read_table(spark, data_dir, "shop_users"), "user_id"
    )
    return cast_decimals_to_double(
        registered_df.select(
            "user_id", "geo_data.state", "total_spent", "total_purchases"
        )
    )
