"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graphs import both_ways
from tillwise.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of undirected edges ``(a, b)``, labelled by an arbitrary member.

    Each node merges into the node with the smallest hash among itself and its neighbours. The graph shrinks by
    a constant factor per step on average, so even a long chain needs only a logarithmic number of steps.
    """
    mappings = []
    for step in count():
        target = F.explode(F.array("node", "neighbour")).alias("component")
        candidates = both_ways(edges).select("node", target)
        priority = F.struct(F.xxhash64("component", F.lit(step)), "component")
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min(priority)["component"].alias("component")
            )
        )
        mappings.append(mapping)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mapping), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, dropping self-loops and duplicate edges."""
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
