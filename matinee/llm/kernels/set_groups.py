"""A bounded group of token sets, dictionary-encoded as their union and each set's indices into it."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import find_positions, lengths_to_offsets, unnest
from matinee.llm.kernels.segments import list_column, segment_ids, segment_reduce

CELLS_PER_STRIP = 1 << 21
UNLINKED = np.iinfo(np.int64).max


class Group(NamedTuple):
    """Set `i` has id `set_ids[i]`, occurs in `copies[i]` documents and spans the next `sizes[i]` items of `places`."""

    tokens: np.ndarray
    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    places: np.ndarray

    def probes(self, group_counts: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the tokens to probe other groups with, given the number of groups containing each token.

        Uses prefix filtering: if two sets match, their rarest common token is in the prefix of both. A set's prefix
        is the rarest `1 - threshold` fraction of its tokens, plus one more token.
        """
        rarest_first = np.argsort(group_counts, kind="stable")
        token_ranks = np.empty_like(rarest_first)
        token_ranks[rarest_first] = np.arange(len(token_ranks))
        offsets = lengths_to_offsets(self.sizes)
        set_idx = segment_ids(offsets)
        sorted_ranks = np.sort(set_idx << 32 | token_ranks[self.places]) & 0xFFFFFFFF
        max_missing = (
            self.sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        is_probe = np.zeros(len(self.tokens), bool)
        is_probe[
            rarest_first[
                sorted_ranks[
                    np.arange(len(sorted_ranks))
                    <= (offsets[:-1] + max_missing)[set_idx]
                ]
            ]
        ] = True
        return self.tokens[is_probe & (group_counts > 1)]

    def inner_links(self, threshold: Fraction) -> np.ndarray:
        """Return the adjacency matrix of sets in this group that meet the Jaccard threshold, excluding self-matches."""
        is_shared = np.bincount(self.places) > 1
        incidence = self._cells(np.where(is_shared, np.cumsum(is_shared) - 1, -1))
        matches = _meets_jaccard_threshold(
            _intersection_sizes(incidence, incidence, is_shared.sum()),
            self.sizes[:, None],
            self.sizes,
            threshold,
        )
        np.fill_diagonal(matches, False)
        return matches

    def links_to(self, other: "Group", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of Jaccard matches between this group's sets and those of `other`.

        A set's overlap with the other group's union is an upper bound on its overlap with any set in that group.
        Exact intersections are computed only for sets whose upper bound meets the threshold.
        """
        other_idx = find_positions(other.tokens, self.tokens)
        upper_bounds = segment_reduce(
            other_idx[self.places] >= 0, lengths_to_offsets(self.sizes)
        )
        is_candidate = _meets_jaccard_threshold(
            upper_bounds,
            self.sizes,
            np.maximum(upper_bounds, other.sizes.min()),
            threshold,
        )
        matches = np.zeros((len(self.sizes), len(other.sizes)), bool)
        if is_candidate.any():
            common = np.flatnonzero(other_idx >= 0)
            own_columns = np.full(len(self.tokens), -1)
            other_columns = np.full(len(other.tokens), -1)
            own_columns[common] = other_columns[other_idx[common]] = np.arange(
                len(common)
            )
            candidates = self._replace(
                sizes=self.sizes[is_candidate],
                places=self.places[np.repeat(is_candidate, self.sizes)],
            )
            overlaps = _intersection_sizes(
                candidates._cells(own_columns), other._cells(other_columns), len(common)
            )
            matches[is_candidate] = _meets_jaccard_threshold(
                overlaps, candidates.sizes[:, None], other.sizes, threshold
            )
        return matches

    def _cells(self, token_to_column: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the sparse set-by-token incidence matrix as (n_rows, rows, columns), omitting tokens mapped to -1."""
        columns = token_to_column[self.places]
        return (
            len(self.sizes),
            segment_ids(lengths_to_offsets(self.sizes))[columns >= 0],
            columns[columns >= 0],
        )


def from_column(groups: pa.StructArray) -> list[Group]:
    fields = (unnest(groups.field(name)) for name in Group._fields)
    return list(
        map(Group, *(np.split(values, offsets[1:])[:-1] for offsets, values in fields))
    )


def to_column(groups: list[Group]) -> pa.StructArray:
    fields = [
        list_column(lengths_to_offsets(list(map(len, arrays))), np.concatenate(arrays))
        for arrays in zip(*groups)
    ]
    return pa.StructArray.from_arrays(fields, Group._fields)


def summarise_links(matches: np.ndarray, left: Group, right: Group) -> np.ndarray:
    """Return (set id, matching document count, smallest reachable set id) for each set that has a match.

    The result preserves the connected components of `matches` using one row per set instead of one per pair.
    """
    adjacency = matches | np.eye(len(matches), dtype=bool) if left is right else matches
    left_labels = left.set_ids
    right_labels = right.set_ids
    prev_labels = None
    while not np.array_equal(left_labels, prev_labels):
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], UNLINKED).min(axis=0),
        )
        left_labels, prev_labels = (
            np.minimum(
                left_labels, np.where(adjacency, right_labels, UNLINKED).min(axis=1)
            ),
            left_labels,
        )
    rows = np.column_stack([left.set_ids, matches @ right.copies, left_labels])
    if left is not right:
        rows = np.concatenate(
            [
                rows,
                np.column_stack([right.set_ids, left.copies @ matches, right_labels]),
            ]
        )
    return rows[rows[:, 1] > 0]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _intersection_sizes(left: tuple, right: tuple, n_columns: int) -> np.ndarray:
    """Count the common tokens of each pair of sets by multiplying their incidence matrices in column blocks."""
    block_width = CELLS_PER_STRIP // max(left[0], right[0])

    def build_block(
        start: int, n_rows: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        block = np.zeros((n_rows, min(block_width, n_columns - start)), np.float32)
        in_block = (columns >= start) & (columns < start + block_width)
        block[rows[in_block], columns[in_block] - start] = 1
        return block

    overlaps = np.zeros((left[0], right[0]), np.int64)
    for start in range(0, n_columns, block_width):
        block = build_block(start, *left)
        overlaps += (
            block @ (block if right is left else build_block(start, *right)).T
        ).astype(np.int64)
    return overlaps
