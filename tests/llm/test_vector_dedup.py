"""Tests for embedding near-duplicate detection against a brute-force reference."""

import numpy as np

from tillwise.llm.vector_dedup import Cone, Forest, find_near_duplicate_vectors


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_links_and_clusters_match_brute_force_on_skewed_data(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(np.tile(base_vectors[0], (350, 1)), 0.975, rng)
    neighbours = [
        rotate_vectors(base_vectors[1:101], 0.97, rng),
        rotate_vectors(base_vectors[101:201], 0.9499, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, *neighbours, np.tile(base_vectors[1], (50, 1))]
        )
    )
    adjacency = vectors @ vectors.T >= 0.95
    cluster_ids = np.arange(len(vectors))
    for _ in range(20):
        cluster_ids = np.where(adjacency, cluster_ids, len(vectors)).min(axis=1)

    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    actual = sorted(find_near_duplicate_vectors(df, block_size=100).collect())
    assert actual == [
        (i, adjacency[i].sum() - 1, cluster_ids[i], cluster_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_forest_sized_for_billion_vectors_maintains_recall_at_threshold():
    rng = np.random.default_rng(3)
    forest = Forest.sized(10**9, 128, 0.95, 0.95, 0.1, 0)
    vectors = normalize_rows(rng.normal(size=(600, 64)))
    leaf_assignments = [
        set(zip(*map(list, forest.leaves(batch))))
        for batch in (vectors, rotate_vectors(vectors, 0.95, rng))
    ]
    assert len(
        {row for row, _ in leaf_assignments[0] & leaf_assignments[1]}
    ) >= 0.92 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-200, 1e-200]),
        (21, [1e200, 1e200]),
        (21, [1e200, 1e200]),
        (None, [3.0, 3.0]),
    ]
    df = spark.createDataFrame(
        [*rows, (22, [1.0, 1.0, 0.0])], "vec_id long, embedding array<double>"
    )
    actual = (
        find_near_duplicate_vectors(df.selectExpr("*", "1 AS digest"))
        .orderBy("vec_id")
        .collect()
    )
    linked_rows = [(20, 3, 20, True), (21, 3, 20, False), (21, 3, 20, False)]
    assert actual == [
        (None, 3, 20, False),
        *((i, 0, i, True) for i in range(12)),
        *linked_rows,
        (22, 0, 22, True),
    ]
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []


def test_distinct_vectors_with_same_id_are_clustered_independently(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (3, [1.0, 0.1]), (9, [-1.0, 0.0])]
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ).collect()
    assert sorted(actual) == [
        (3, 1, 3, True),
        (5, 0, 5, True),
        (5, 1, 3, False),
        (9, 0, 9, True),
    ]


def make_anisotropic_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """Generate non-duplicate vectors with a pairwise cosine similarity of about 0.7."""
    return rotate_vectors(
        np.tile(normalize_rows(rng.normal(size=(1, 64))), (count, 1)), 0.84, rng
    )


def test_centred_forest_reduces_comparisons_and_maintains_recall_on_anisotropic_vectors():
    rng = np.random.default_rng(4)
    vectors = make_anisotropic_vectors(600, rng)
    mean = vectors.mean(axis=0)
    uncentred_forest = Forest.sized(10**7, 128, 0.95, 0.95, 0.1, 0)
    centred_forest = Forest.sized(
        10**7, 128, 0.95, 0.95, 0.1, 0, Cone(mean, (vectors @ mean).max())
    )

    def count_candidate_pairs(forest: Forest) -> int:
        leaf_sizes = np.unique(forest.leaves(vectors)[1], return_counts=True)[1]
        return (leaf_sizes * (leaf_sizes - 1)).sum()

    assert (
        count_candidate_pairs(centred_forest)
        < count_candidate_pairs(uncentred_forest) / 20
    )
    leaf_assignments = [
        set(zip(*map(list, centred_forest.leaves(batch))))
        for batch in (vectors, rotate_vectors(vectors, 0.95, rng))
    ]
    assert len(
        {row for row, _ in leaf_assignments[0] & leaf_assignments[1]}
    ) >= 0.92 * len(vectors)


def test_finds_near_duplicates_among_anisotropic_vectors(spark):
    rng = np.random.default_rng(5)
    base_vectors = make_anisotropic_vectors(400, rng)
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors[:100], 0.97, rng)])
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    actual = sorted(find_near_duplicate_vectors(df).collect())
    assert actual == [(i, int(i % 400 < 100), i % 400, i < 400) for i in range(500)]


def test_leaf_size_stays_near_target_despite_spill():
    forest = Forest.sized(10**9, 128, 0.95, 0.95, 0.1, 0)
    vectors = normalize_rows(np.random.default_rng(6).normal(size=(300, 64)))
    leaves_per_vector = len(forest.leaves(vectors)[0]) / len(vectors) / forest.trees
    assert 50 < 10**9 * leaves_per_vector / 2**forest.depth < 150


def test_result_is_independent_of_partitioning(spark, like_a_cluster):
    rng = np.random.default_rng(7)
    base_vectors = normalize_rows(rng.normal(size=(300, 16)))
    vectors = np.vstack(
        [base_vectors, rotate_vectors(np.tile(base_vectors[0], (150, 1)), 0.99, rng)]
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    actual = sorted(
        find_near_duplicate_vectors(
            df, leaf_size=4, block_size=40, trees_at_once=5
        ).collect()
    )
    assert [row.n_links for row in actual] == (
        (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    ).tolist()
