"""Conversions between Arrow columns and numpy arrays, and row-wise top-N selection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions.columns import RANKING_DECIMALS

# Sentinel lower than any real score; marks a cell that must not be selected.
EXCLUDED_SCORE = -1.0
# The ranking key of a score below 8 uses 33 of a double's 53 significand bits, leaving 20 for the column index.
COLUMN_STEP = 2.0**-20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def chunk_rows(rows: pa.RecordBatch | pa.Table, size: int) -> list:
    """Split a batch or table into consecutive chunks of at most `size` rows."""
    return [rows.slice(start, size) for start in range(0, len(rows), size)]


def unnest(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list column. Null lists are treated as empty."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    return lengths_to_offsets(lengths), np.asarray(pc.list_flatten(lists))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, packed_dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists, or of binary vectors from `pack_vectors`, to a matrix."""
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        values = np.frombuffer(b"".join(vectors.to_pylist()), packed_dtype).astype(
            np.float64, copy=False
        )
    else:
        values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialise matrix rows to a binary column, preserving their dtype."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def to_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, optionally keeping only the cells where `mask` is true."""
    lengths = (
        np.full(len(matrix), matrix.shape[1]) if mask is None else mask.sum(axis=1)
    )
    values = matrix.ravel() if mask is None else matrix[mask]
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == targets, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hashed_noise(ids: np.ndarray, n_dims: int, seed: int) -> np.ndarray:
    """Generate a random vector per id with mean 0 and variance 1, determined only by the id and the seed."""
    states = (
        mix64(mix64(ids.astype(np.uint64)) + seed % 2**64)[:, None]
        + np.arange(1, n_dims + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return mix64(states).view(np.int64) * (np.sqrt(3) / 2**63)


def ranking_keys(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores to the precision used for ranking."""
    keys = scores * 10.0**RANKING_DECIMALS
    return np.rint(keys, out=keys)


def top_n_columns(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's top `n` scores, highest first, breaking ties by lower index.

    The column index is encoded in the ranking key's fractional part, so one partial sort handles both scores and ties.
    """
    n_columns = scores.shape[1]
    keys = ranking_keys(scores)
    keys += np.arange(n_columns, 0, -1) * COLUMN_STEP
    if n < n_columns:
        keys.partition(n_columns - n, axis=1)
    top_keys = np.sort(keys[:, -n:], axis=1)[:, ::-1]
    return n_columns - ((top_keys - np.floor(top_keys)) / COLUMN_STEP).astype(np.int64)
