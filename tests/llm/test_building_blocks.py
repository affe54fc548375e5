"""Test word hashing, sparse matrix products and connected components against simple reference results."""

from random import Random

import numpy as np

from tillwise.llm.classes import find_component_representatives
from tillwise.llm.matrices import SparseRows, sum_matrices
from tillwise.llm.text import ngram_hashes, split_words


def test_split_words_ignores_case_and_punctuation_and_preserves_offsets():
    texts = ["Über—den “Fluss”, 42 😀 mal", "", "über den fluss 42 MAL", "漢字 ok"]
    words = split_words(texts)
    assert words.bounds.tolist() == [0, 5, 5, 10, 13]
    assert words.hashes[:5].tolist() == words.hashes[5:10].tolist()
    tokens = [
        texts[text_index][start:end]
        for text_index, start, end in zip(words.owners(), words.starts, words.ends)
    ]
    assert tokens[:5] + tokens[10:] == [
        "Über",
        "den",
        "Fluss",
        "42",
        "mal",
        "漢",
        "字",
        "ok",
    ]


def test_ngram_hashes_are_position_independent():
    hashes = split_words(["a b c " * 20_000]).hashes
    assert len(set(ngram_hashes(hashes, 50).tolist())) == 3
    assert len(ngram_hashes(hashes[:4], 5)) == 0


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 40)) * (
        rng.random((300, 40)) < np.geomspace(0.6, 0.001, 40)
    )
    rows, columns = np.nonzero(matrix)
    sparse = SparseRows(
        np.searchsorted(rows, np.arange(301)), columns, matrix[rows, columns]
    )
    right = rng.random((40, 5))
    left = rng.random((300, 5))
    dense_columns, dense_part, sparse_part = sparse.split_dense()
    nonzero_columns, transposed = sparse.transposed()
    assert 0 < len(dense_columns) < len(nonzero_columns)
    assert np.allclose(
        dense_part @ right[dense_columns] + sparse_part.times(right), matrix @ right
    )
    assert np.allclose(transposed.times(left), (matrix.T @ left)[nonzero_columns])


def test_matrices_are_summed_across_tasks(spark):
    def generate_matrices(batch):
        return (
            row_id * np.arange(70.0).reshape(7, 10)
            for row_id in batch["id"].to_pylist()
        )

    assert np.allclose(
        sum_matrices(spark.range(10), generate_matrices, (7, 10)),
        45 * np.arange(70).reshape(7, 10),
    )


def test_component_representative_is_min_name_for_long_chain_and_large_star(spark):
    edges = [(node, node + 1) for node in range(1500)] + [
        (9000, leaf) for leaf in range(2000, 3500)
    ]
    Random(0).shuffle(edges)
    nodes_df = spark.range(10_000).selectExpr("id AS node", "id + 5 AS name")
    representatives = dict(
        find_component_representatives(
            nodes_df, spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert representatives == dict.fromkeys(range(1501), 5) | dict.fromkeys(
        [9000, *range(2000, 3500)], 2005
    )
