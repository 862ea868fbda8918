"""An LSH forest over one shard of vectors (Bawa, Condie and Ganesan, 2005)."""

from collections.abc import Callable

import numpy as np

from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.kernels.segments import split_by_weight, concat_ranges

HASH_BITS = 32
# A lookup table stores the start offset of each prefix without these low bits, which avoids most binary searches.
UNLISTED_BITS = 17
ROWS_PER_PRODUCT = 1 << 10
MARKS_PER_BATCH = 1 << 20


class LshForest:
    """Stores each tree as the sorted hash codes of all rows, so rows that share a prefix are contiguous.

    Each bit is the sign of a random projection. An extra coordinate gives all rows the same norm, so that a small
    angle to a query means a large inner product (Neyshabur and Srebro, 2015). Codes are prefixed with their tree
    index, so all trees share one array.
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self._n_rows = len(vectors)
        self._n_trees = n_trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, n_trees * HASH_BITS), "f4"
        )
        scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        codes = self._hash(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        ).T.copy()
        self._rows = np.concatenate(
            [np.argsort(tree_codes).astype(np.int32) for tree_codes in codes]
        )
        codes.sort()
        self._strings = codes.ravel()
        n_prefixes = n_trees << (HASH_BITS - UNLISTED_BITS)
        self._prefix_starts = lengths_to_offsets(
            np.bincount(self._strings >> UNLISTED_BITS, minlength=n_prefixes)
        )

    def candidates(
        self, queries: np.ndarray, needs_more: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return a boolean candidate mask of shape (queries, rows).

        Each query starts at its longest matching prefix in each tree. The prefix is then shortened one bit at a time,
        in sync across trees, while `needs_more(mask)` is true for that query.
        """
        scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        codes = self._hash(np.pad(scaled, ((0, 0), (0, 1))))
        pos = np.searchsorted(self._strings, codes)
        mismatch = np.minimum(
            *(
                codes ^ self._strings.take(neighbour, mode="clip")
                for neighbour in (pos - 1, pos)
            )
        )

        bounds = np.stack([pos, pos])
        mask = np.zeros((len(queries), self._n_rows), bool)
        is_active = np.ones(len(queries), bool)
        for shift in range(HASH_BITS + 1):
            query, tree = np.nonzero(is_active[:, None] & (mismatch >> shift == 0))
            # Dropping a 0 bit extends the range's upper bound, and dropping a 1 bit extends its lower bound.
            side = 1 - (codes[query, tree] << 1 >> shift & 1)
            old = bounds[side, query, tree]
            new = self._starts_of((codes[query, tree] >> shift) + side, shift)
            bounds[side, query, tree] = new
            if len(query):
                self._mark(mask, query, np.minimum(old, new), np.maximum(old, new))
                is_active &= needs_more(mask)
        return mask

    def _starts_of(self, prefixes: np.ndarray, shift: int) -> np.ndarray:
        if shift >= UNLISTED_BITS:
            return self._prefix_starts[prefixes << (shift - UNLISTED_BITS)]
        return np.searchsorted(self._strings, prefixes << shift)

    def _mark(
        self,
        mask: np.ndarray,
        query_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        lengths = ends - starts
        for batch in split_by_weight(lengths, MARKS_PER_BATCH):
            mask[
                np.repeat(query_ids[batch], lengths[batch]),
                self._rows[concat_ranges(starts[batch], lengths[batch])],
            ] = True

    def _hash(self, points: np.ndarray) -> np.ndarray:
        """Compute a hash code for each point and tree."""
        blocks = np.split(
            points, range(ROWS_PER_PRODUCT, len(points), ROWS_PER_PRODUCT)
        )
        bits = np.concatenate(
            [np.packbits(block @ self._planes > 0, axis=1) for block in blocks]
        )
        return np.arange(self._n_trees) << HASH_BITS | bits.view(f">u{HASH_BITS // 8}")
