"""Weighted PageRank that partitions the edges once and shuffles only scores in each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else, sum_or_zero
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import materialize_with_metrics, release

EDGES_PER_SHARD = 100_000


def pagerank(edges_df: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of synchronous iterations, starting from uniform scores.

    ``edges_df`` has one row per ``(source, target)`` with its ``weight``; a null ``target`` only declares a
    node. Scores of dangling nodes are redistributed evenly across all nodes, so the scores sum to 1.

    To avoid skew, a high-degree node's outgoing edges are split into shards (the ``lane`` column), and its
    score is replicated to each shard.
    """
    edges_df, edge_metrics = materialize_with_metrics(edges_df, edges=F.count("*"))
    nodes_df, node_metrics = materialize_with_metrics(
        _index_nodes(edges_df), nodes=F.count("*")
    )
    num_nodes = max(node_metrics["nodes"], 1)
    num_partitions = min(
        shuffle_partitions(edges_df.sparkSession),
        edge_metrics["edges"] // EDGES_PER_SHARD + 2,
    )
    links_df = (
        _build_links(edges_df, nodes_df)
        .repartition(num_partitions, "id", "lane")
        .sortWithinPartitions("id", "lane")
        .persist()
    )

    # A node's score is the sum of its incoming contributions plus a base score shared by all nodes.
    contribs_df = nodes_df.select("id", "lanes", F.lit(0.0).alias("received")).limit(0)
    base_score = 1 / num_nodes
    try:
        for iteration in range(iterations):
            previous_df, propagated_df = contribs_df, _propagate_scores(
                links_df, contribs_df, base_score, damping
            )
            contribs_df, contrib_metrics = materialize_with_metrics(
                propagated_df, received=sum_or_zero("received")
            )
            base_score = (1 - contrib_metrics["received"]) / num_nodes
            if iteration:
                release(previous_df)
    finally:
        links_df.unpersist()
    return nodes_df.join(contribs_df, "id", "left").select(
        "node", (or_else("received", 0.0) + base_score).alias("score")
    )


def _index_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each node with an integer ID, its total outgoing weight and its number of edge shards."""
    outgoing_weight = F.when(F.col("target").isNotNull(), F.col("weight"))
    endpoints_df = edges_df.select(
        F.col("source").alias("node"), outgoing_weight.alias("outgoing")
    ).unionByName(
        edges_df.select(F.col("target").alias("node")).dropna(),
        allowMissingColumns=True,
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"),
        (F.floor(F.count("outgoing") / EDGES_PER_SHARD) + 1).alias("lanes"),
    )
    return nodes_df.withColumn("id", F.monotonically_increasing_id())


def _build_links(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Map edges to node IDs, adding each edge's shard and its fraction of the source's outgoing weight."""
    targets_df = nodes_df.select("node", "id", "lanes").toDF(
        "target", "target_id", "target_lanes"
    )
    return (
        edges_df.join(nodes_df.withColumnRenamed("node", "source"), "source")
        .join(targets_df, "target")
        .select(
            "id",
            F.pmod(F.xxhash64("target_id"), "lanes").alias("lane"),
            "target_id",
            "target_lanes",
            (F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )


def _propagate_scores(
    links_df: DataFrame, contribs_df: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Sum each node's incoming contributions for one iteration.

    The base score is applied after aggregation, so the stage that scans the edges is compiled only once.
    """
    shard = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    incoming_score = (
        sum_or_zero(F.col("received") * F.col("share")) + F.sum("share") * base_score
    )
    return (
        links_df.join(
            contribs_df.select("id", shard, "received"), ["id", "lane"], "left"
        )
        .groupBy(F.col("target_id").alias("id"), F.col("target_lanes").alias("lanes"))
        .agg((incoming_score * damping).alias("received"))
    )
