"""Frequent itemsets and co-purchase association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.affinity.coviews import read_view_baskets
from tillwise.functions.columns import or_else
from tillwise.operators.baskets import Baskets
from tillwise.operators.graphs import both_ways
from tillwise.sales.orders import read_completed_orders
from tillwise.sources.scratch import materialize


def mine_association_rules(
    completed_orders: DataFrame, view_baskets: Baskets, min_orders: int
) -> DataFrame:
    """Build both rules for each pair in at least ``min_orders`` orders, with confidence, lift and co-view count."""
    order_baskets = Baskets.of(completed_orders, "items.product_id")
    pairs = materialize(
        order_baskets.with_supports(order_baskets.pair_counts(min_orders))
    )
    coview_counts = view_baskets.counts_of(pairs).withColumnRenamed(
        "together", "viewed"
    )

    is_a_to_b = F.col("node") < F.col("neighbour")
    antecedent_support = F.when(is_a_to_b, F.col("support_a")).otherwise(
        F.col("support_b")
    )
    consequent_support = F.when(is_a_to_b, F.col("support_b")).otherwise(
        F.col("support_a")
    )
    confidence = F.col("together") / antecedent_support
    return both_ways(pairs.join(coview_counts, ["a", "b"], "left")).select(
        F.col("node").alias("antecedent"),
        F.col("neighbour").alias("consequent"),
        F.col("together").alias("orders_both"),
        confidence.alias("confidence"),
        (confidence * order_baskets.basket_count / consequent_support).alias("lift"),
        or_else("viewed", 0).alias("co_view_sessions"),
    )


def frequent_view_sets(
    spark: SparkSession, data_dir: str, min_sessions: int = 10, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of co-viewed products as bundle candidates.

    ``support`` is the fraction of sessions that contain the itemset, among those with any product view.
    """
    baskets = read_view_baskets(spark, data_dir)
    return baskets.frequent_sets(min_sessions, max_size).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("together").alias("sessions"),
        (F.col("together") / baskets.basket_count).alias("support"),
    )


def co_purchase_rules(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Mine association rules for products bought in the same order, with co-view counts for comparison.

    Returns a rule in each direction for every pair found in at least ``min_orders`` completed orders.
    """
    view_baskets = read_view_baskets(spark, data_dir, min_size=2)
    return mine_association_rules(
        read_completed_orders(spark, data_dir), view_baskets, min_orders
    )
