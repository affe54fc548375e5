"""Session-level product co-view counts, compared with random baselines.

Each distinct non-null entry of ``viewed_products`` counts once per session. Long sessions are not truncated.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.catalog.products import is_sellable
from tillwise.clickstream.sessions import deduplicate_sessions
from tillwise.functions.columns import size_or_zero, or_else
from tillwise.functions.money import safe_ratio
from tillwise.operators.baskets import Baskets
from tillwise.operators.graphs import both_ways
from tillwise.operators.joins import cross_join_summaries
from tillwise.operators.ordered import ordered_scan
from tillwise.operators.ranking import top_per_key
from tillwise.sources.tables import read_table

PAIR_COLUMN_NAMES = {
    "a": "product_a",
    "b": "product_b",
    "together": "co_occurrence_count",
}

_LARGEST_EXACT_FACTORIAL = 20


def build_view_baskets(sessions: DataFrame, min_size: int = 1) -> Baskets:
    """Build a basket of viewed products for each distinct session with at least ``min_size`` products."""
    eligible_sessions = sessions.filter(size_or_zero("viewed_products") >= min_size)
    return Baskets.of(
        deduplicate_sessions(eligible_sessions, "viewed_products"),
        "viewed_products",
        min_size,
    )


def read_view_baskets(spark: SparkSession, data_dir: str, min_size: int = 1) -> Baskets:
    """Read sessions from ``data_dir`` and build their view baskets."""
    return build_view_baskets(read_table(spark, data_dir, "shop_sessions"), min_size)


def get_top_coviewed_pairs(baskets: Baskets, count: int = 5) -> DataFrame:
    """Return the top ``count`` pairs by co-view count, with their ``pair_rank``."""
    return baskets.top_pairs(count).withColumnsRenamed(
        {"rank": "pair_rank", **PAIR_COLUMN_NAMES}
    )


def compute_uniform_model(baskets: Baskets) -> DataFrame:
    """Return one row with the expected count per pair, assuming views are uniform over the baskets' products."""
    product_count = F.count("*")
    pair_instances = F.lit(baskets.pair_instances).cast("long")
    possible_pairs = (
        product_count.cast("double") * F.greatest(product_count - 1, F.lit(0)) / 2
    )
    return baskets.supports.agg(
        product_count.alias("distinct_products"),
        pair_instances.alias("total_pair_instances"),
        possible_pairs.alias("possible_pairs"),
        safe_ratio(pair_instances, possible_pairs).alias("expected_count_per_pair"),
    )


def compute_random_baseline(baskets: Baskets, top_pairs: DataFrame) -> DataFrame:
    """Return the uniform model together with the maximum observed co-view count."""
    observed_max = top_pairs.agg(
        or_else(F.max("co_occurrence_count"), 0).alias("observed_max_count")
    )
    return cross_join_summaries(compute_uniform_model(baskets), observed_max)


def compute_pair_lift(baskets: Baskets, min_sessions: int) -> DataFrame:
    """Compute lift and pointwise mutual information (PMI) for pairs in at least ``min_sessions`` sessions."""
    pairs = baskets.with_supports(baskets.pair_counts(min_sessions))
    support_product = F.col("support_a").cast("double") * F.col("support_b")
    lift = F.col("together").cast("double") * baskets.basket_count / support_product
    return pairs.select(
        "a",
        "b",
        "together",
        F.col("support_a").alias("sessions_a"),
        F.col("support_b").alias("sessions_b"),
        lift.alias("lift"),
        F.log2(lift).alias("pmi"),
    ).withColumnsRenamed(PAIR_COLUMN_NAMES)


def get_top_coviewed_products(
    baskets: Baskets, products: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` sellable products most often co-viewed with each viewed product."""
    sellable = products.filter(is_sellable()).select(
        F.col("product_id").alias("neighbour")
    )
    candidates = both_ways(baskets.pair_counts()).join(
        sellable, "neighbour", "left_semi"
    )
    top_candidates = top_per_key(
        candidates,
        ["node"],
        count,
        [F.desc("together"), "neighbour"],
        "recommendation_rank",
    )
    return top_candidates.join(baskets.supports.toDF("node", "support"), "node").select(
        F.col("node").alias("product_id"),
        "recommendation_rank",
        F.col("neighbour").alias("recommended_id"),
        F.col("together").alias("co_occurrence_count"),
        (F.col("together") / F.col("support")).alias("share"),
    )


def compare_with_poisson(baskets: Baskets) -> DataFrame:
    """Compare the number of pairs at each co-view count with the number expected under a uniform Poisson model.

    The expected value is reported as a base-10 logarithm because it would underflow for high counts.
    """
    model = compute_uniform_model(baskets).first()
    possible_pairs = F.lit(model.possible_pairs)
    mean = F.lit(model.expected_count_per_pair)
    count = F.col("co_occurrence_count")
    log_expected = (
        F.ln(possible_pairs) - mean + count * F.ln(mean) - _log_factorial(count)
    )
    histogram = (
        baskets.pair_counts()
        .groupBy(F.col("together").alias("co_occurrence_count"))
        .count()
    )
    with_sort_key = histogram.withColumn("negated", -count)
    return ordered_scan(
        with_sort_key, [], ["negated"], {"observed_at_least": F.col("count")}
    ).select(
        count,
        F.col("count").alias("observed_pairs"),
        "observed_at_least",
        (log_expected / math.log(10)).alias("log10_expected_pairs"),
    )


def _log_factorial(count: Column) -> Column:
    """Compute ln(count!), using Stirling's series where the factorial would overflow."""
    n = count.cast("double")
    stirling = (
        n * F.ln(n)
        - n
        + F.ln(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return F.when(
        count <= _LARGEST_EXACT_FACTORIAL, F.ln(F.factorial(count))
    ).otherwise(stirling)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in which each product pair was co-viewed, as input for cross-selling.

    Each pair appears once, smaller id first. Pairs that were never co-viewed are omitted.
    """
    return (
        read_view_baskets(spark, data_dir, min_size=2)
        .pair_counts()
        .withColumnsRenamed(PAIR_COLUMN_NAMES)
    )


def affinity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the co-view count expected by chance with the maximum observed count.

    Returns a single row, which is all zeros if no session views two products.
    """
    baskets = read_view_baskets(spark, data_dir, min_size=2)
    return compute_random_baseline(baskets, get_top_coviewed_pairs(baskets, 1))


def affinity_lift(
    spark: SparkSession, data_dir: str, min_sessions: int = 3
) -> DataFrame:
    """Compute co-view lift to distinguish associated products from those that are just individually popular.

    A lift of 1, or a ``pmi`` of 0, means that the two products are viewed independently.
    """
    return compute_pair_lift(read_view_baskets(spark, data_dir), min_sessions)


def also_viewed(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Build 'customers also viewed' recommendations for each product, limited to active, in-stock products.

    ``share`` is the fraction of the product's sessions that also viewed the recommended product.
    """
    return get_top_coviewed_products(
        read_view_baskets(spark, data_dir),
        read_table(spark, data_dir, "shop_products"),
        count,
    )


def affinity_chance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the highest co-view counts exceed what random browsing would produce.

    Returns one row per distinct co-view count, with the observed and expected number of pairs.
    """
    return compare_with_poisson(read_view_baskets(spark, data_dir, min_size=2))


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find heavy-hitter co-viewed pairs in bounded memory, when the full co-occurrence matrix is too expensive.

    Returns the pairs with at least 1 in ``one_in`` of all co-views. A second pass makes their counts exact.
    """
    baskets = read_view_baskets(spark, data_dir, min_size=2)
    heavy_hitters = baskets.heavy_pairs(one_in).toDF(
        "product_a", "product_b", "approx_count"
    )
    return heavy_hitters.withColumn(
        "total_pair_instances", F.lit(baskets.pair_instances).cast("long")
    )
