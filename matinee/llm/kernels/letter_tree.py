"""K-d trees over the letter counts of words, for finding candidate pairs at edit distance 1.

Each count vector is unary-encoded in two 64-bit integers: each bit indicates that an axis has a count of at least one,
two, three or four. A bounding box is then the AND and the OR of its points, and L1 distance is a popcount. Mapping
several letters to one axis and capping counts at four can only reduce distances, so there are no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import GOLDEN_GAMMA
from matinee.llm.kernels.segments import split_by_weight, concat_ranges

AXES = 32
LEVELS = 4
# Approximate limits on the query-node pairs and word pairs held in memory at once.
PAIRS_PER_BATCH = 1 << 16
LETTERS_PER_BATCH = 1 << 21


def code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    return np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    ).reshape(len(words), -1)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """Encode each row of code points as a unary count vector, with the 'at least one' bits most significant."""
    flat_indices = np.arange(len(words))[:, None] * AXES + words % AXES
    counts = np.bincount(flat_indices.ravel(), minlength=len(words) * AXES).reshape(
        -1, 1, AXES
    )
    bits = (counts > np.arange(LEVELS)[:, None]).reshape(len(words), -1)
    return np.packbits(bits, axis=1).view(">u8").astype(np.uint64)


class KdTree:
    """A balanced k-d tree over boxes or points (zero-size boxes). Each node splits on its most balanced threshold.

    `levels` holds the bounding boxes from the root down; node `i` has children `2i` and `2i + 1` on the next level.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        depth = (len(lows) - 1).bit_length()
        bits = np.unpackbits(lows.view(np.uint8), axis=1)
        self.order = np.arange(len(lows))
        for size in 2 ** np.arange(depth, 1, -1):
            starts = np.arange(0, len(lows), size)
            nodes = np.arange(len(lows)) // size
            n_below = np.add.reduceat(1 - bits[self.order], starts, dtype=np.int32)
            thresholds = np.abs(n_below - size // 2).argmin(axis=1)
            self.order = self.order[
                np.lexsort((bits[self.order, thresholds[nodes]], nodes))
            ]

        # Pad the leaf level with empty boxes, which are out of range for every query.
        padding = np.zeros((2**depth - len(lows), 2), np.uint64)
        self.levels = [
            (
                np.vstack([lows[self.order], ~padding]).T.copy(),
                np.vstack([highs[self.order], padding]).T.copy(),
            )
        ]
        for _ in range(depth):
            lows, highs = self.levels[0]
            self.levels.insert(
                0, (lows[:, ::2] & lows[:, 1::2], highs[:, ::2] | highs[:, 1::2])
            )

    def within_reach(
        self, points: np.ndarray, max_deletions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point, box) index pairs within one letter insertion and `max_deletions` deletions."""
        halves = points.T.copy()
        stack = [(0, np.arange(len(points)), np.zeros(len(points), np.int64))]
        while stack:
            level, queries, nodes = stack.pop()
            n_insertions = n_deletions = 0
            for half, lows, highs in zip(halves, *self.levels[level]):
                query_bits = half[queries]
                n_insertions += np.bitwise_count(lows[nodes] & ~query_bits)
                n_deletions += np.bitwise_count(query_bits & ~highs[nodes])
            matches = np.flatnonzero(
                (n_insertions <= 1) & (n_deletions <= max_deletions)
            )
            if level == len(self.levels) - 1:
                yield queries[matches], self.order[nodes[matches]]
                continue
            for start in range(0, len(matches), PAIRS_PER_BATCH):
                batch = matches[start : start + PAIRS_PER_BATCH]
                stack.append(
                    (
                        level + 1,
                        np.repeat(queries[batch], 2),
                        (2 * nodes[batch, None] + [0, 1]).ravel(),
                    )
                )


class WordTree:
    """Indexes equal-length words in a k-d tree of distinct count vectors. `n_verified` counts candidates checked."""

    def __init__(self, words: np.ndarray):
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T)
        self.words, counts, self.n_verified = words[self.order], counts[self.order], 0
        self.starts = np.flatnonzero(
            np.append(True, (counts[1:] != counts[:-1]).any(axis=1))
        )
        self.n_anagrams = np.diff(self.starts, append=len(words))
        self.tree = KdTree(counts[self.starts], counts[self.starts])

    def one_edit_from(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, word) index pairs that differ by one substitution, or one insertion for shorter queries."""
        length = queries.shape[1]
        pairs = [(np.zeros(0, np.int64),) * 2]
        (query_prefixes, query_suffixes), (prefixes, suffixes) = _hash_halves(
            queries, length
        ), _hash_halves(self.words, length)
        for query_ids, points in self.tree.within_reach(
            letter_counts(queries), int(length == self.words.shape[1])
        ):
            sizes = self.n_anagrams[points]
            for batch in split_by_weight(sizes * (length + 1), LETTERS_PER_BATCH):
                left = np.repeat(query_ids[batch], sizes[batch])
                right = concat_ranges(self.starts[points[batch]], sizes[batch])
                self.n_verified += len(left)
                candidates = np.flatnonzero(
                    (query_prefixes[left] == prefixes[right])
                    | (query_suffixes[left] == suffixes[right])
                )
                matches = candidates[
                    _differ_by_one_edit(
                        queries[left[candidates]], self.words[right[candidates]]
                    )
                ]
                pairs.append((left[matches], self.order[right[matches]]))
        return tuple(map(np.concatenate, zip(*pairs)))


def _hash_halves(words: np.ndarray, length: int) -> list[np.ndarray]:
    """Hash each word's prefix and suffix, which total `length` letters. A single edit leaves one of them unchanged."""
    halves = words[:, : length // 2], words[:, words.shape[1] - (length + 1) // 2 :]
    return [
        half @ np.full(half.shape[1], GOLDEN_GAMMA, np.uint64).cumprod()
        for half in halves
    ]


def _differ_by_one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    if shorter.shape == longer.shape:
        return (shorter != longer).sum(axis=1) == 1
    is_past_insertion = np.logical_or.accumulate(shorter != longer[:, :-1], axis=1)
    return ~(is_past_insertion & (shorter != longer[:, 1:])).any(axis=1)
