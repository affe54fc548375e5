"""Task-local sparse matrix multiplication and distributed summation of dense matrices."""

from collections.abc import Callable, Iterator
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_STRIP_SIZE = 64
_MAX_GATHER_CELLS = 1 << 16
# Approximate cost of multiplying a sparse entry relative to a dense one.
_DENSE_SPEEDUP = 48


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row ``i`` holds the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        is_non_empty = np.diff(self.bounds) > 0
        squared_norms = np.zeros(len(is_non_empty), self.values.dtype)
        squared_norms[is_non_empty] = np.add.reduceat(
            self.values**2, self.bounds[:-1][is_non_empty]
        )
        return np.sqrt(squared_norms)

    def normalised(self) -> "SparseRows":
        """Return the matrix with each non-empty row scaled to unit L2 norm."""
        return self._replace(
            values=self.values / np.repeat(self.norms(), np.diff(self.bounds))
        )

    def transposed(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of the non-empty columns and the transpose of those columns."""
        order = np.argsort(self.columns, kind="stable")
        nnz = np.bincount(self.columns)
        non_empty = np.flatnonzero(nnz)
        return non_empty, SparseRows(
            np.append(0, np.cumsum(nnz[non_empty])),
            self.rows()[order],
            self.values[order],
        )

    def split_dense(self) -> tuple[np.ndarray, np.ndarray, "SparseRows"]:
        """Return the indices of high-density columns, those columns as a dense matrix, and the sparse remainder."""
        n_rows = len(self.bounds) - 1
        is_dense = np.bincount(self.columns) * _DENSE_SPEEDUP > n_rows
        dense_cols = np.flatnonzero(is_dense)
        target_cols = np.where(is_dense, np.cumsum(is_dense) - 1, len(dense_cols)).take(
            self.columns
        )
        dense = np.zeros((n_rows, len(dense_cols) + 1), self.values.dtype)
        dense.put(self.rows() * dense.shape[1] + target_cols, self.values)
        rest = np.flatnonzero(target_cols == len(dense_cols))
        return (
            dense_cols,
            dense[:, :-1],
            SparseRows(
                rest.searchsorted(self.bounds), self.columns[rest], self.values[rest]
            ),
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of stored entries."""
        row_nnz = np.diff(self.bounds)
        result = np.zeros((len(row_nnz), dense.shape[1]), dense.dtype)
        for nnz in np.unique(row_nnz[row_nnz > 0]).tolist():
            matching_rows = np.flatnonzero(row_nnz == nnz)
            batch_size = 1 + _MAX_GATHER_CELLS // (1 + nnz * dense.shape[1])
            for start in range(0, len(matching_rows), batch_size):
                rows = matching_rows[start : start + batch_size]
                entries = self.bounds[rows, None] + np.arange(nnz)
                result[rows] = (
                    self.values[entries][:, None]
                    @ dense.take(self.columns[entries], axis=0)
                )[:, 0]
        return result


def sum_matrices(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all matrices that ``map_batch`` yields for the record batches of ``df``.

    Each task computes a partial sum, and a shuffle aggregates the partial sums in fixed-size strips. The driver
    collects only one matrix of the given shape, regardless of the number of tasks.
    """
    n_cells = prod(shape)
    n_strips = -(-n_cells // _STRIP_SIZE)
    cell_cols = [f"cell_{i}" for i in range(_STRIP_SIZE)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.zeros((n_strips, _STRIP_SIZE))
        total = padded.reshape(-1)[:n_cells].reshape(shape)
        for batch in batches:
            for matrix in map_batch(batch):
                total += matrix
        nonzero_strips = np.flatnonzero(padded.any(axis=1))
        yield pa.record_batch(
            [nonzero_strips, *np.ascontiguousarray(padded[nonzero_strips].T)],
            ["strip", *cell_cols],
        )

    schema = ", ".join(["strip long", *(f"{name} double" for name in cell_cols)])
    strip_ids, *sums = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("strip")
        .sum(*cell_cols)
        .toArrow()
        .columns
    )
    result = np.zeros((n_strips, _STRIP_SIZE))
    result[strip_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return result.reshape(-1)[:n_cells].reshape(shape)
