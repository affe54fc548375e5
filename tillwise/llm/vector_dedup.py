"""Near-duplicate embedding detection with a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane go to both children.
Vectors are compared only within leaves. The planes are determined by a seed and a centre, so any task can recompute
a vector's leaves and count a pair only in its first shared leaf. Pairs are therefore never shuffled: each leaf
emits only a link count and one union-find representative per vector.

The leaves of a small branch are searched by one task, which receives each vector once even if it spills into
several of them. Trees are searched in small batches, so disk usage does not grow with the number of trees.

Embeddings are often concentrated in a narrow cone, which planes through the origin rarely split. The centre is
therefore shifted towards the mean, trading smaller leaves against the extra trees needed to maintain recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.llm.classes import find_component_representatives, union_find
from tillwise.llm.matrices import sum_matrices
from tillwise.llm.tables import read_corpus_table, releasing_shuffles
from tillwise.llm.text import mix64
from tillwise.operators.joins import salted_join, union_tables
from tillwise.sources.scratch import materialize, materialize_with_metrics

_NUM_DIRECTIONS = 2048
_COMPONENTS_PER_BATCH = 1 << 15
_MIN_TREES = 8
_BRANCH_LEVELS = 5
# Sending a vector to a leaf costs about as much as comparing this many pairs.
_PAIRS_PER_VISIT = 2000


class Cone(NamedTuple):
    """The mean of a set of unit vectors, and the maximum inner product of any of them with that mean."""

    mean: np.ndarray = np.zeros(0)
    closest: float = 0.0


@dataclass(frozen=True)
class Forest:
    """Random-projection trees of equal depth. ``spill`` is the half-width of the overlap around each hyperplane.

    The hyperplanes pass through ``centre``, or through the origin for vectors of a different dimension.
    """

    trees: int
    depth: int
    spill: float
    seed: int
    centre: tuple[float, ...] = ()

    @classmethod
    def sized(
        cls,
        num_vectors: int,
        leaf_size: int,
        min_cosine: float,
        recall: float,
        spill: float,
        seed: int,
        cone: Cone = Cone(),
    ) -> "Forest":
        """Build the cheapest forest that splits ``num_vectors`` into leaves of about ``leaf_size`` and meets ``recall``.

        The recall target holds in the worst case: a pair at ``min_cosine`` located nearest to the centre. Here
        ``spill`` is given in standard deviations of a projection.
        """
        child_fraction = NormalDist().cdf(spill)
        depth = round(math.log(max(1, num_vectors / leaf_size), 1 / child_fraction))
        if not depth:
            return cls(1, 0, spill, seed)
        mean_norm_sq = float(cone.mean @ cone.mean)
        leaves_per_vector = (2 * child_fraction) ** depth

        def build_candidate(shift: float) -> tuple[float, "Forest"]:
            variance = max(1 - shift * (2 - shift) * mean_norm_sq, 1e-12)
            min_distance_sq = max(
                (1 + min_cosine) / 2
                - 2 * shift * cone.closest
                + shift**2 * mean_norm_sq,
                1e-12,
            )
            overlap = spill * math.sqrt(variance)
            tree_recall = (
                1
                - _split_probability_bound(
                    min_cosine, overlap, math.sqrt(min_distance_sq)
                )
            ) ** depth
            num_trees = max(
                _MIN_TREES,
                math.ceil(
                    math.log(1 - recall)
                    / math.log1p(-np.clip(tree_recall, 1e-30, 1 - 1e-12))
                ),
            )
            same_side_prob = (
                1
                - math.acos(min(1, (1 - shift) ** 2 * mean_norm_sq / variance))
                / math.pi
            )
            cost = num_trees * (
                _PAIRS_PER_VISIT
                + num_vectors * leaves_per_vector * same_side_prob**depth
            )
            return cost, cls(
                num_trees, depth, overlap, seed, tuple((shift * cone.mean).tolist())
            )

        return min(
            (build_candidate(tenths / 10) for tenths in range(11)),
            key=lambda candidate: candidate[0],
        )[1]

    def leaves(
        self, unit_vectors: np.ndarray, tree_slice: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors to leaves and return row indices and leaf ids. Node ``n`` has children ``2n`` and ``2n + 1``."""
        roots = np.arange(self.trees, 2 * self.trees)[tree_slice]
        directions = _random_directions(unit_vectors.shape[1], self.seed)
        unit_vectors = (
            unit_vectors - self.centre
            if len(self.centre) == unit_vectors.shape[1]
            else unit_vectors
        )
        assignments = []
        for batch in np.array_split(
            np.arange(len(unit_vectors)), 1 + unit_vectors.size // _COMPONENTS_PER_BATCH
        ):
            rows = np.repeat(batch, len(roots))
            nodes = np.tile(roots, len(batch))
            for _ in range(self.depth):
                projections = np.einsum(
                    "ij,ij->i",
                    unit_vectors[rows],
                    directions[mix64(nodes) % np.uint64(_NUM_DIRECTIONS)],
                )
                left = projections < self.spill
                right = projections >= -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            assignments.append([rows, nodes])
        return tuple(np.hstack(assignments))

    def route(self, vector: Column, tree_slice: slice = slice(None)) -> Column:
        """Return an array of the leaf ids that ``vector`` is routed to."""

        @F.arrow_udf("array<long>")
        def leaf_ids(vectors: pa.Array) -> pa.Array:
            widths = pc.list_value_length(vectors).to_numpy()
            assignments = [np.zeros((2, 0), np.int64)]
            for width in np.unique(widths):
                matching_rows = np.flatnonzero(widths == width)
                rows, leaves = self.leaves(
                    _l2_normalise(vectors.take(matching_rows)), tree_slice
                )
                assignments.append([matching_rows[rows], leaves])
            rows, leaves = np.hstack(assignments)
            order = np.argsort(rows, kind="stable")
            return pa.ListArray.from_arrays(
                rows[order].searchsorted(np.arange(len(vectors) + 1)), leaves[order]
            )

        return leaf_ids(vector)

    def branch(self, leaf: Column) -> Column:
        """Return the ancestor ``_BRANCH_LEVELS`` levels above ``leaf``, or the root if the tree is shallower."""
        return F.shiftright(leaf, min(self.depth, _BRANCH_LEVELS))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag one per cluster to keep."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    leaf_size: int = 128,
    spill: float = 0.1,
    block_size: int = 512,
    seed: int = 0,
    trees_at_once: int = 2,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding)``.

    Linked pairs have a double-precision cosine similarity of at least ``min_cosine``. A pair at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. Identical vectors, including
    duplicate rows, are searched once and always linked. Leaves with more than ``block_size`` vectors are compared
    exhaustively, with block pairs split across tasks.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked; nor are vectors
    of different dimensions. Different vectors that share an id are evaluated independently. A null id identifies a
    cluster only if it has no non-null id, and is never kept. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and trees_at_once > 0):
        raise ValueError(
            "min_cosine and recall must lie between 0 and 1, and trees_at_once must be positive"
        )
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.when(
        is_valid,
        F.struct(
            F.xxhash64(vector).alias("hash"),
            F.xxhash64(F.lit(1), vector).alias("check"),
        ),
    )
    keyed = vectors.select(F.col("vec_id").cast("long"), vector, digest.alias("digest"))
    grouped = keyed.filter(F.isnotnull("digest")).groupBy("digest")
    grouped = grouped.agg(
        F.min("vec_id").alias("name"),
        F.count("*").alias("copies"),
        F.first(vector).alias("embedding"),
    )
    with_node_ids = grouped.withColumn("node", F.monotonically_increasing_id())

    with releasing_shuffles(vectors.sparkSession):
        unique_vectors, metrics = materialize_with_metrics(
            with_node_ids, n=F.count("*"), width=F.mode(F.size(vector), True)
        )
        forest = Forest.sized(
            metrics["n"],
            leaf_size,
            min_cosine,
            recall,
            spill,
            seed,
            _compute_cone(unique_vectors, metrics["width"]),
        )
        tile_results = _search_forest(
            unique_vectors, forest, min_cosine, block_size, trees_at_once
        )
    edges = tile_results.selectExpr("node AS a", "representative AS b").filter("a != b")
    clusters = (
        unique_vectors.drop("embedding")
        .join(
            tile_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            find_component_representatives(
                unique_vectors.select("node", "name"), edges
            ),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(leader, name) AS leader",
        )
    )
    clustered = salted_join(
        materialize(keyed.drop("embedding")),
        materialize(clusters),
        ["digest"],
        ["vec_id"],
        "left",
    )
    component_id = F.coalesce("leader", "vec_id")
    return clustered.select(
        "vec_id",
        or_else("n_links", 0).alias("n_links"),
        component_id.alias("component_id"),
        or_else(F.col("vec_id") == component_id, False).alias("kept"),
    )


def _compute_cone(unique_vectors: DataFrame, width: int | None) -> Cone:
    """Compute the cone of all vectors of dimension ``width``, or return an empty cone if ``width`` is None."""
    if width is None:
        return Cone()
    embeddings = unique_vectors.select("embedding").filter(F.size("embedding") == width)

    def sum_and_count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.append(_l2_normalise(batch["embedding"]).sum(axis=0), len(batch))

    total = sum_matrices(embeddings, sum_and_count, (width + 1,))
    # Round so that the hyperplanes do not depend on summation order, which varies with partitioning.
    mean = np.round(total[:-1] / total[-1], 4)

    def compute_max_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"product": [(_l2_normalise(batch["embedding"]) @ mean).max()]}
            )

    return Cone(
        mean,
        embeddings.mapInArrow(compute_max_products, "product double")
        .agg(F.max("product"))
        .first()[0],
    )


def _split_probability_bound(
    cosine: float, overlap: float, centre_distance: float
) -> float:
    """Return an upper bound on the probability that two unit vectors fall on opposite sides of a plane's overlap.

    ``centre_distance`` is the distance from their midpoint to the point that the hyperplanes pass through.
    """
    normal = NormalDist()
    pair_distance = math.sqrt(max(2 - 2 * cosine, 1e-12))
    margin = 2 * overlap / pair_distance
    excess = 2 * pair_distance * (normal.pdf(margin) - margin * normal.cdf(-margin))
    return min(1.0, excess * normal.pdf(0) / centre_distance)


def _search_forest(
    unique_vectors: DataFrame,
    forest: Forest,
    min_cosine: float,
    block_size: int,
    trees_at_once: int,
) -> DataFrame:
    """Search every tile of every tree and return ``(node, links, representative)`` rows.

    Oversized leaves are materialized first so that they are broadcast only if there are few of them. Otherwise,
    adaptive query execution splits the join partitions of skewed branches.
    """
    vectors = unique_vectors.select(
        "node", "copies", "embedding", F.size("embedding").alias("width")
    )
    by_leaf = vectors.select(
        "width", F.explode(forest.route(F.col("embedding"))).alias("leaf")
    ).groupBy("width", "leaf")
    oversized_leaves = (
        by_leaf.count()
        .filter(F.col("count") > block_size)
        .withColumn("branch", forest.branch(F.col("leaf")))
    )
    blocks_per_leaf = F.map_from_entries(
        F.collect_list(F.struct("leaf", F.ceil(F.col("count") / block_size)))
    )
    skewed_branches = materialize(
        oversized_leaves.groupBy("width", "branch").agg(blocks_per_leaf.alias("blocks"))
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, forest, min_cosine)

    def search_trees(tree_slice: slice) -> DataFrame:
        routed = vectors.withColumn(
            "leaves", forest.route(F.col("embedding"), tree_slice)
        )
        tiles = _assign_tiles(routed, skewed_branches, forest).groupBy(
            "width", "home", "low", "high"
        )
        return materialize(
            tiles.applyInArrow(compare, "node long, links long, representative long")
        )

    return union_tables(
        [
            search_trees(slice(start, start + trees_at_once))
            for start in range(0, forest.trees, trees_at_once)
        ]
    )


def _assign_tiles(
    routed: DataFrame, skewed_branches: DataFrame, forest: Forest
) -> DataFrame:
    """Explode each vector to one row per tile it is compared in, with its ``leaves`` in that tile.

    A tile holds either the regular-sized leaves of a branch, or the blocks ``low`` and ``high`` of one oversized leaf.
    """

    def get_tile_node(leaf: Column) -> Column:
        return F.when(F.map_contains_key("blocks", leaf), leaf).otherwise(
            F.col("branch")
        )

    num_blocks = or_else(F.try_element_at("blocks", "home"), 1)
    return (
        routed.withColumn(
            "branch", F.explode(F.array_distinct(F.transform("leaves", forest.branch)))
        )
        .withColumn(
            "leaves",
            F.filter("leaves", lambda leaf: forest.branch(leaf) == F.col("branch")),
        )
        .join(skewed_branches, ["width", "branch"], "left")
        .withColumn(
            "home", F.explode(F.array_distinct(F.transform("leaves", get_tile_node)))
        )
        .withColumn(
            "leaves",
            F.filter("leaves", lambda leaf: get_tile_node(leaf) == F.col("home")),
        )
        .withColumn("block", F.pmod(F.xxhash64("node", "home"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("branch", "blocks", "other")
    )


def _compare_tile(tile: pa.Table, forest: Forest, min_cosine: float) -> pa.Table:
    """Count a tile's links and merge them with union-find, skipping pairs that also share a leaf with a lower id."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _l2_normalise(tile["embedding"])
    similar_pairs = list(_find_similar_pairs(tile, unit_vectors, min_cosine))
    is_linked = np.zeros(len(nodes), bool)
    for _, members, _, _ in similar_pairs:
        is_linked[members] = True
    rows, leaves = forest.leaves(unit_vectors[is_linked])
    rows = np.flatnonzero(is_linked)[rows]

    unique_pairs = [np.zeros((2, 0), np.int64)]
    for leaf, members, left, right in similar_pairs:
        is_earlier = np.isin(rows, members) & (leaves < leaf)
        earlier_leaves, columns = np.unique(leaves[is_earlier], return_inverse=True)
        membership = np.zeros((len(members), len(earlier_leaves)), np.float32)
        membership[members.searchsorted(rows[is_earlier]), columns] = 1
        is_first_shared_leaf = (membership @ membership.T)[left, right] == 0
        unique_pairs.append(
            [members[left[is_first_shared_leaf]], members[right[is_first_shared_leaf]]]
        )

    left, right = np.hstack(unique_pairs)
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    representatives = nodes[union_find(len(nodes), left, right)]
    return pa.table(
        {
            "node": nodes,
            "links": link_counts.astype("i8"),
            "representative": representatives,
        }
    ).filter(link_counts > 0)


def _find_similar_pairs(
    tile: pa.Table, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """For each leaf with links, yield its id, its sorted linked rows, and each pair's two indices into those rows."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    block = tile["block"].to_numpy()
    leaf_lists = tile["leaves"].combine_chunks()
    rows = pc.list_parent_indices(leaf_lists).to_numpy()
    leaves = pc.list_flatten(leaf_lists).to_numpy()
    for leaf in np.unique(leaves):
        leaf_rows = rows[leaves == leaf]
        low_rows = leaf_rows[block[leaf_rows] == low]
        high_rows = leaf_rows[block[leaf_rows] == high]
        left, right = np.divmod(
            np.flatnonzero(
                unit_vectors[low_rows] @ unit_vectors[high_rows].T >= min_cosine
            ),
            len(high_rows),
        )
        pairs = np.array([low_rows[left], high_rows[right]])[
            :, (left < right) | (low != high)
        ]
        if pairs.size:
            is_linked = np.bincount(pairs.ravel()) > 0
            yield leaf, np.flatnonzero(is_linked), *(np.cumsum(is_linked) - 1)[pairs]


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_directions(width: int, seed: int) -> np.ndarray:
    """Generate the pool of random hyperplane normals shared by all tree nodes."""
    return np.random.default_rng(seed).standard_normal((_NUM_DIRECTIONS, width))
