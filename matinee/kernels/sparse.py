"""A batch of sparse rows in compressed sparse row (CSR) format."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from matinee.kernels.arrays import lengths_to_offsets

# Entries per step of a matrix product, small enough that the gathered dense rows fit in the CPU cache.
GATHER_SIZE = 512
# The equivalent limit for matrix-vector products.
COLUMN_GATHER_SIZE = 1 << 13


class SparseRows(NamedTuple):
    """A CSR matrix: row i holds `values[offsets[i]:offsets[i + 1]]` in the matching `columns`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_entries(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
    ) -> "SparseRows":
        order = np.argsort(rows, kind="stable")
        return cls(
            lengths_to_offsets(np.bincount(rows, minlength=n_rows)),
            columns[order],
            values[order],
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def transposed(self, n_columns: int) -> "SparseRows":
        return self.from_entries(
            self.columns, self.entry_rows(), self.values, n_columns
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        offsets = lengths_to_offsets(lengths)
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        )
        return SparseRows(offsets, self.columns[entries], self.values[entries])

    def keeping(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            lengths_to_offsets(mask)[self.offsets],
            self.columns[mask],
            self.values[mask],
        )

    def to_dense(self, n_columns: int) -> np.ndarray:
        dense = np.zeros((len(self.offsets) - 1, n_columns))
        dense[self.entry_rows(), self.columns] = self.values
        return dense

    def times(self, dense: np.ndarray, add_to: np.ndarray | None = None) -> np.ndarray:
        """Multiply by a dense matrix, accumulating into `add_to` if provided."""
        product = (
            np.zeros((len(self.offsets) - 1, dense.shape[1]))
            if add_to is None
            else add_to
        )
        for rows, entries in self._stacks():
            product[rows] += (
                self.values[entries][:, None, :] @ dense[self.columns[entries]]
            )[:, 0]
        return product

    def times_column(self, vector: np.ndarray) -> np.ndarray:
        """Multiply by a dense column vector. All rows must be non-empty."""
        terms = vector.take(self.columns)
        terms *= self.values
        return np.add.reduceat(terms, self.offsets[:-1])

    def add_weighted(self, weights: np.ndarray, total: np.ndarray) -> None:
        """Add the weighted sum of the rows to the dense vector `total` in place."""
        terms = weights.repeat(self.lengths())
        terms *= self.values
        np.add.at(total, self.columns, terms)

    def steps(self) -> list["SparseRows"]:
        """Split the rows into consecutive chunks of about `COLUMN_GATHER_SIZE` entries."""
        starts = np.searchsorted(
            self.offsets, np.arange(0, self.offsets[-1], COLUMN_GATHER_SIZE)
        )
        boundaries = np.union1d(starts, [len(self.offsets) - 1])
        indptrs = (
            self.offsets[start : stop + 1] for start, stop in pairwise(boundaries)
        )
        return [
            SparseRows(
                ptr - ptr[0],
                self.columns[ptr[0] : ptr[-1]],
                self.values[ptr[0] : ptr[-1]],
            )
            for ptr in indptrs
        ]

    def gram_matrices(self, dense: np.ndarray) -> np.ndarray:
        """For each sparse row, sum the outer products of the `dense` rows selected by its column indices."""
        grams = np.zeros((len(self.offsets) - 1, dense.shape[1], dense.shape[1]))
        for rows, entries in self._stacks():
            gathered = dense[self.columns[entries]]
            grams[rows] += gathered.transpose(0, 2, 1) @ gathered
        return grams

    def _stacks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, entry index matrix) batches of equal-length rows. Long rows span several batches."""
        lengths = self.lengths()
        by_length = np.argsort(lengths)
        unique_lengths, starts = np.unique(lengths[by_length], return_index=True)
        for length, rows in zip(unique_lengths, np.split(by_length, starts[1:])):
            for entry_start in range(0, length, GATHER_SIZE):
                span = np.arange(entry_start, min(entry_start + GATHER_SIZE, length))
                batch_size = GATHER_SIZE // len(span)
                for row_start in range(0, len(rows), batch_size):
                    batch = rows[row_start : row_start + batch_size]
                    yield batch, self.offsets[batch, None] + span
