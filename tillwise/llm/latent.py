"""Latent semantic analysis (LSA) of TF-IDF passage vectors using a distributed randomised SVD.

Terms are unigrams and bigrams. The vocabulary is limited to terms in the query texts, since no other term can
contribute to the cosine similarity with a query. Feature hashing bounds the dimensionality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.matrices import SparseRows, sum_matrices
from tillwise.llm.text import Words, chunk_texts, split_words
from tillwise.sources.scratch import materialize, temporary_space

# Approximate bytes of text per row block, chosen to amortise the fixed cost of each matrix multiplication.
BLOCK_BYTES = 1 << 20

_HASH_BITS = 22
_MAX_COLUMNS = (1 << 15) - 1
_OVERSAMPLING = 16
_BLOCK_TYPES = {"bounds": np.int32, "columns": np.int16, "counts": np.uint16}


class Passages(NamedTuple):
    """Sliding windows over a batch of texts, with each window's term counts, text index and word range."""

    counts: SparseRows
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PassageEmbeddings(NamedTuple):
    """Each passage's projected unit TF-IDF vector and its weight, the L2 norm before normalisation."""

    coordinates: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Splits texts into passages of ``2 * stride`` words, ``stride`` words apart, and counts their terms."""

    stride: int
    column_of_slot: np.ndarray
    width: int

    def passages(self, words: Words) -> Passages:
        """Split whole texts into passages. A text's last passage may be shorter; a text without words has none."""
        sizes = np.maximum(
            -(-np.diff(words.bounds) // self.stride) - 1, np.diff(words.bounds) > 0
        )
        text_ids = np.repeat(np.arange(len(sizes)), sizes)
        starts = (
            words.bounds[text_ids]
            + (np.arange(len(text_ids)) - (np.cumsum(sizes) - sizes)[text_ids])
            * self.stride
        )
        ends = np.minimum(starts + 2 * self.stride, words.bounds[text_ids + 1])

        # Each grid row holds the column indices of a passage's interleaved unigrams and bigrams, or -1 for no column.
        n_terms = 4 * self.stride - 1
        columns = np.concatenate(
            [self.column_of_slot.take(_hash_terms(words)), np.full(n_terms, -1)],
            dtype=np.int32,
        )
        grid = np.lib.stride_tricks.sliding_window_view(columns, n_terms)[2 * starts]
        short = np.flatnonzero(ends - starts < 2 * self.stride)
        grid[short] = np.where(
            np.arange(n_terms) < 2 * (ends - starts)[short, None] - 1, grid[short], -1
        )
        grid.sort(axis=1)
        is_run_start = np.ones(grid.shape, bool)
        np.not_equal(grid[:, 1:], grid[:, :-1], out=is_run_start[:, 1:])
        run_starts = np.flatnonzero(is_run_start)
        term_ids = grid.take(run_starts).astype(np.int16)
        counts = np.diff(run_starts, append=grid.size)
        in_vocab = term_ids >= 0
        bounds = np.searchsorted(
            run_starts[in_vocab], np.arange(len(text_ids) + 1) * n_terms
        )
        return Passages(
            SparseRows(bounds, term_ids[in_vocab], counts[in_vocab]),
            text_ids,
            starts,
            ends,
        )


@dataclass(frozen=True)
class LatentSpace:
    """The vocabulary, IDF weights and top right singular vectors (as columns) of the passage matrix."""

    vocabulary: Vocabulary
    idf: np.ndarray
    basis: np.ndarray

    def project(self, passages: Passages) -> PassageEmbeddings:
        """Project passages into the latent space."""
        tfidf = _apply_tfidf(passages.counts, self.idf)
        dense_cols, dense, sparse = tfidf.normalised().split_dense()
        return PassageEmbeddings(
            dense @ self.basis[dense_cols] + sparse.times(self.basis), tfidf.norms()
        )


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, stride: int, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit a latent space to the matrix A of all passages in the ``text`` column of the corpus and queries.

    IDF is computed over the corpus passages. The two parts of A are weighted equally so that a large corpus does
    not dominate the components that distinguish queries. Each task adds its rows' contribution to the sketch
    ``A'A P``, where P is a random test matrix. The Nystroem approximation then gives the singular vectors in a
    single pass (Tropp et al., 2017). One power iteration on the queries alone first biases P towards them.
    """
    vocabulary = _fit_vocabulary(queries, stride)
    width = vocabulary.width

    def count_doc_freqs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in _decode_blocks(batch):
            yield np.append(
                np.bincount(block.columns, minlength=width), len(block.bounds) - 1
            )

    with temporary_space(corpus.sparkSession):
        matrices = [_count_matrix(texts, vocabulary) for texts in (corpus, queries)]
        *doc_freqs, n_passages = sum_matrices(
            matrices[0], count_doc_freqs, (width + 1,)
        )
        idf = np.log1p((1 + n_passages) / (1 + np.array(doc_freqs))).astype(np.float32)
        gaussian = np.random.default_rng(seed).standard_normal(
            (width, min(width, rank + _OVERSAMPLING))
        )
        test_matrix = np.linalg.qr(
            _mean_gram_product(matrices[1], idf, gaussian) + 1e-6 * gaussian
        )[0]
        sketch = sum(
            _mean_gram_product(matrix, idf, test_matrix) for matrix in matrices
        )

    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    basis = np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
    return LatentSpace(vocabulary, idf, np.ascontiguousarray(basis, np.float32))


def _fit_vocabulary(queries: DataFrame, stride: int) -> Vocabulary:
    def extract_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunk_texts(batch["text"]):
                words = split_words(texts)
                boundary_bigrams = 2 * words.bounds[words.bounds > 0] - 1
                yield pa.record_batch(
                    {"slot": np.unique(np.delete(_hash_terms(words), boundary_bigrams))}
                )

    slots = np.sort(
        queries.select("text")
        .mapInArrow(extract_slots, "slot long")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
    column_of_slot = np.full(1 << _HASH_BITS, -1, np.int16)
    column_of_slot[slots] = np.arange(len(slots)) % _MAX_COLUMNS
    return Vocabulary(stride, column_of_slot, min(max(len(slots), 1), _MAX_COLUMNS))


def _count_matrix(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize the term counts of all passages as blocks of sparse rows."""
    vocab_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in chunk_texts(batch["text"], BLOCK_BYTES):
                fields = zip(
                    _BLOCK_TYPES.items(),
                    vocab_bc.value.passages(split_words(chunk)).counts,
                )
                yield pa.record_batch(
                    {
                        name: [array.astype(dtype).tobytes()]
                        for (name, dtype), array in fields
                    }
                )

    matrix = materialize(
        texts.select("text").mapInArrow(
            encode_blocks, "bounds binary, columns binary, counts binary"
        )
    )
    vocab_bc.destroy()
    return matrix


def _decode_blocks(batch: pa.RecordBatch) -> Iterator[SparseRows]:
    for row in range(len(batch)):
        yield SparseRows(
            *(
                np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in _BLOCK_TYPES.items()
            )
        )


def _apply_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts._replace(
        values=np.sqrt(counts.values, dtype=np.float32) * idf.take(counts.columns)
    )


def _mean_gram_product(
    matrix: DataFrame, idf: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A'A @ test_matrix`` divided by the row count of A, the row-normalised TF-IDF matrix."""
    test_matrix_bc = matrix.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(test_matrix, np.float32)
    )
    width = len(test_matrix)

    def multiply_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        total = np.zeros((width + 1, test_matrix_bc.value.shape[1]), np.float32)
        for block in _decode_blocks(batch):
            dense_cols, dense, sparse = (
                _apply_tfidf(block, idf).normalised().split_dense()
            )
            projected = dense @ test_matrix_bc.value[dense_cols] + sparse.times(
                test_matrix_bc.value
            )
            sparse_cols, transposed = sparse.transposed()
            total[dense_cols] += dense.T @ projected
            total[sparse_cols] += transposed.times(projected)
            total[width, 0] += len(projected)
        yield total

    sums = sum_matrices(matrix, multiply_batch, (width + 1, test_matrix.shape[1]))
    test_matrix_bc.destroy()
    return sums[:width] / max(sums[width, 0], 1)


def _hash_terms(words: Words) -> np.ndarray:
    """Return interleaved hash slots: each word's unigram, followed by the bigram starting at that word."""
    hashes = np.repeat(words.hashes, 2)
    hashes[1:-1:2] = (
        words.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[1:]
    )
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
