"""Modularity-based community detection using parallel local moves and graph contraction.

This is the Louvain method (Blondel et al., 2008) with all nodes moving at once (Lu et al., 2015).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import sum_or_zero
from tillwise.operators.graphs import both_ways, with_ids
from tillwise.sources.scratch import materialize, materialize_with_metrics, release

# Relative tolerance: a gain below this fraction of the compared weights is rounding error.
_TOLERANCE = 1e-12


def modularity_communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0, sweeps: int = 2
) -> tuple[DataFrame, float]:
    """Return ``(node, community)`` and the final modularity for ``nodes`` and undirected edges ``(a, b, weight)``.

    In each sweep, nodes move to the neighbouring community with the largest modularity gain. After every ``sweeps``
    sweeps (twice as many at the first level), each community is contracted into one node, until modularity stops
    improving. The original nodes are then refined with local moves until no single move increases modularity.
    A higher ``resolution`` gives smaller communities.
    """
    labels = with_ids(nodes).withColumn("community", F.col("id"))
    indexed_arcs = _build_community_graph(both_ways(edges), labels.drop("id"))
    all_arcs, metrics = materialize_with_metrics(indexed_arcs, weight=F.sum("weight"))
    total_weight = metrics["weight"] or 1
    singletons, modularity = _init_singleton_communities(
        all_arcs, resolution, total_weight
    )
    arcs = all_arcs
    level_nodes = singletons
    level_sweeps = 2 * sweeps
    while True:
        for _ in range(level_sweeps):
            proposals = _propose_moves(arcs, level_nodes, resolution / total_weight)
            level_nodes = materialize(_apply_moves(proposals, ~F.col("waits")))
        membership = level_nodes.select("node", "community")
        parallel_arcs = _build_community_graph(arcs, membership).groupBy(
            "node", "neighbour"
        )
        arcs = materialize(parallel_arcs.agg(F.sum("weight").alias("weight")))
        level_nodes, new_modularity = _init_singleton_communities(
            arcs, resolution, total_weight
        )
        if new_modularity - modularity <= _TOLERANCE:
            break
        labels = _relabel_nodes(labels, "community", membership)
        modularity = new_modularity
        level_sweeps = sweeps

    labels = materialize(labels)
    assignments = singletons.drop("community").join(
        labels.selectExpr("id AS node", "community"), "node"
    )
    refined, gain = _run_local_moves(
        all_arcs, materialize(assignments), resolution / total_weight
    )
    final_labels = labels.drop("community").join(
        refined.selectExpr("node AS id", "community"), "id"
    )
    return final_labels.drop("id"), modularity + gain / total_weight


def _run_local_moves(
    arcs: DataFrame, nodes: DataFrame, penalty: float
) -> tuple[DataFrame, float]:
    """Apply local moves until convergence, and return the nodes and the unnormalised modularity gain.

    Simultaneous moves can conflict. A sweep with no gain is rolled back and retried with half as many of the
    candidate moves. The best move is always included, and is guaranteed to improve modularity when applied alone.
    """

    def evaluate_moves(assignments: DataFrame) -> tuple[DataFrame, dict]:
        has_move = F.col("target") != F.col("community")
        return materialize_with_metrics(
            _propose_moves(arcs, assignments, penalty),
            worth=sum_or_zero("worth"),
            movers=F.count_if(has_move),
            best=F.max(F.when(has_move, F.struct("gain", "node")))["node"],
        )

    current, metrics = evaluate_moves(nodes)
    initial_score, fraction = metrics["worth"], 1.0
    for sweep in count():
        if not metrics["movers"]:
            return current, metrics["worth"] - initial_score
        best_only = fraction * metrics["movers"] < 1
        is_sampled = F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(2**40)) < (
            0 if best_only else fraction * 2**40
        )
        trial, trial_metrics = evaluate_moves(
            _apply_moves(current, is_sampled | (F.col("node") == metrics["best"]))
        )
        if best_only or trial_metrics["worth"] - metrics["worth"] > _TOLERANCE * abs(
            metrics["worth"]
        ):
            release(current)
            current = trial
            metrics = trial_metrics
            fraction = min(1.0, 1.5 * fraction)
        else:
            release(trial)
            fraction /= 2


def _init_singleton_communities(
    arcs: DataFrame, resolution: float, total_weight: float
) -> tuple[DataFrame, float]:
    """Assign each node to its own community. Return the nodes with their degrees, and the resulting modularity."""
    self_loop_weight = F.when(F.col("node") == F.col("neighbour"), F.col("weight"))
    nodes = arcs.groupBy("node").agg(
        F.sum("weight").alias("degree"), sum_or_zero(self_loop_weight).alias("inside")
    )
    contribution = (
        F.col("inside") / total_weight
        - resolution * (F.col("degree") / total_weight) ** 2
    )
    nodes, metrics = materialize_with_metrics(
        nodes.withColumn("community", F.col("node")),
        modularity=sum_or_zero(contribution),
    )
    return nodes.drop("inside"), metrics["modularity"]


def _relabel_nodes(df: DataFrame, node_col: str, membership: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their community ids."""
    return (
        df.join(membership.toDF(node_col, "label"), node_col)
        .drop(node_col)
        .withColumnRenamed("label", node_col)
    )


def _build_community_graph(arcs: DataFrame, membership: DataFrame) -> DataFrame:
    return _relabel_nodes(
        _relabel_nodes(arcs, "node", membership), "neighbour", membership
    )


def _apply_moves(proposals: DataFrame, should_move: Column) -> DataFrame:
    community = F.when(should_move, F.col("target")).otherwise(F.col("community"))
    return proposals.select("node", "degree", community.alias("community"))


def _propose_moves(arcs: DataFrame, nodes: DataFrame, penalty: float) -> DataFrame:
    """Find each node's best ``target`` community (its own unless another is strictly better) and the move's ``gain``.

    Up to a constant, ``worth`` summed over all nodes equals the current modularity times the total weight.
    """
    neighbour_communities = nodes.select(
        F.col("node").alias("neighbour"), F.col("community").alias("option")
    )
    current_communities = nodes.select(
        "node", F.col("community").alias("option"), F.lit(0).alias("weight")
    )
    link_weights = (
        arcs.filter(F.col("node") != F.col("neighbour"))
        .join(neighbour_communities, "neighbour")
        .select("node", "option", "weight")
        .unionByName(current_communities)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("tie"))
    )
    # The rebalance keeps the aggregate out of the join's stage, so a giant community's skewed partition can be split.
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = link_weights.join(nodes, "node").join(
        volumes.hint("rebalance"), "option"
    )

    is_current = F.col("option") == F.col("community")
    other_volume = F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    score = F.col("tie") - F.col("degree") * penalty * other_volume
    best_moves = candidates.groupBy("node", "degree", "community").agg(
        F.max(F.struct(score.alias("worth"), is_current, "option", "volume")).alias(
            "best"
        ),
        F.bool_or(is_current & (other_volume == 0)).alias("is_alone"),
        F.max(F.when(is_current, score)).alias("worth"),
    )
    # Two singletons that choose each other would just swap, so defer a singleton's move to a lower-volume community.
    is_deferred = F.col("is_alone") & (
        F.struct("best.volume", "best.option") < F.struct("degree", "community")
    )
    gain = F.col("best.worth") - F.col("worth")
    target = F.when(
        gain > _TOLERANCE * F.col("degree"), F.col("best.option")
    ).otherwise(F.col("community"))
    return best_moves.withColumns(
        {"target": target, "gain": gain, "waits": is_deferred}
    ).drop("best", "is_alone")
