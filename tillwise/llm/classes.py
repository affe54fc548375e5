"""Connected components of duplicates, using union-find within partitions and graph contraction across them."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import mix64
from tillwise.sources.scratch import materialize, materialize_with_metrics

_MAX_BUFFERED_EDGES = 1_000_000


def find_component_representatives(
    nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return ``(node, leader)`` for each node with an edge, where ``leader`` is the smallest name in its component.

    ``nodes_df`` has columns ``(node, name)``. ``edges_df (a, b)`` holds undirected edges between 64-bit integer
    node IDs and may contain duplicates. Joins on the component label read both sides directly from a shuffle,
    so adaptive query execution can split a skewed component.
    """
    labelled_df = materialize(nodes_df.join(_label_components(edges_df), "node"))
    representatives_df = materialize(
        labelled_df.groupBy("label").agg(F.min("name").alias("leader"))
    )
    return labelled_df.join(representatives_df, "label").select("node", "leader")


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges ``(left[i], right[i])``."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent


def _label_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, label)``, where two nodes share a label if and only if they are connected.

    Each task reduces its edges to local components, labelled by their lowest-ranked node. Components that share a
    node are merged iteratively until none overlap. Nodes are ranked by hash, so even a path graph needs only a
    logarithmic number of levels. A node collects at most one label per million edges or per task.
    """
    levels = []
    while True:
        local_df = edges_df.mapInArrow(
            partial(_find_local_components, ranked=bool(levels)),
            "node long, label long",
        )
        label_sets_df = local_df.groupBy("node").agg(
            F.sort_array(F.collect_set("label")).alias("labels")
        )
        level_df, metrics = materialize_with_metrics(
            label_sets_df, open=F.count_if(F.size("labels") > 1)
        )
        min_label = F.col("labels")[0]
        levels.append(level_df.select("node", min_label.alias("label")))
        if not metrics["open"]:
            break
        edges_df = level_df.select(
            min_label.alias("a"), F.explode("labels").alias("b")
        ).filter("a != b")

    labels_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = level_df.join(labels_df.toDF("label", "final"), "label", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels_df


def _find_local_components(
    batches: Iterator[pa.RecordBatch], ranked: bool
) -> Iterator[pa.RecordBatch]:
    def label_nodes(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = np.concatenate(
            [batch[side].to_numpy() for side in "ab" for batch in buffer]
        )
        sort_keys = nodes if ranked else mix64(nodes).view(np.int64)
        ranks, indices, inverse = np.unique(
            sort_keys, return_index=True, return_inverse=True
        )
        return pa.record_batch(
            {
                "node": nodes[indices],
                "label": ranks[union_find(len(ranks), *inverse.reshape(2, -1))],
            }
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield label_nodes(buffer)
            buffer = []
    if buffer:
        yield label_nodes(buffer)
