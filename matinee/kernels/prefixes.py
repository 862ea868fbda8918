"""Prefix-filtered nearest-neighbour search within one block of movies, for seeds with a known cosine threshold.

A vector's *prefix norm* at a term is its L2 norm over that term and all more frequent ones, which have lower ids.
Those terms contribute at most the product of two vectors' prefix norms to their cosine (Anastasiu and Karypis, 2014).
Posting lists are therefore sorted by descending prefix norm, and a seed scans only the head of each: the whole list
for a rare word, and almost none of it for a genre.

Seeds, movies and results use the same schemas as `matinee.kernels.cosine`.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    find_positions,
    lengths_to_offsets,
    ranking_keys,
    chunk_rows,
    unnest,
)
from matinee.kernels.cosine import CELLS_PER_STEP, CosineBlock
from matinee.kernels.sparse import SparseRows

# Skipped postings contribute less than this fraction of a seed's threshold. Scanned postings must supply the rest.
UNREAD_SHARE = 0.75
# Seeds that would scan more postings than this per movie in the block fall back to clustered search.
MAX_HITS_PER_MOVIE = 1.0
ENTRIES_PER_STEP = 1 << 16
# A *sketch* holds a vector's norms over a few groups of the most frequent terms.
SKETCHED_TERMS, SKETCH_WIDTH = 128, 32
# Tolerance for bounds computed in single precision and from cumulative sums, whose errors stay well below this.
BOUND_MARGIN = 1e-4
# A posting packs the movie index into the high bits and its quantized weight, rounded up, into the low bits.
# The low bits are also wide enough to hold any sum of products.
WEIGHT_UNITS, SUM_BITS = 1 << 15, 32
SUM_MASK = (1 << SUM_BITS) - 1


class PrefixBlock:
    """An inverted index that returns the same results as `CosineBlock`, scoring only movies in a seed's postings.

    `n_hits` counts the postings scanned, and `n_scored` the exact cosines computed from them.
    """

    def __init__(self, movies: pa.Table):
        self.movies = movies.sort_by("movie_id")
        self.n_hits = 0
        self.n_scored = 0
        self.ids, vectors = np.asarray(self.movies["movie_id"]), _to_sorted_sparse_rows(
            self.movies
        )
        self.terms, (self.sketches, self.sketch_lengths) = np.unique(
            vectors.columns
        ), _compute_sketches(vectors)
        self.vectors = vectors._replace(
            columns=self.terms.searchsorted(vectors.columns).astype(np.int32)
        )
        keys = _posting_keys(self.vectors.columns, _prefix_norms(vectors))
        order = np.argsort(keys)
        self.keys, self.starts = keys[order], lengths_to_offsets(
            np.bincount(self.vectors.columns)
        )
        self.postings = (
            vectors.entry_rows() << SUM_BITS | _quantize_up(vectors.values)
        )[order]

    @cached_property
    def clustered(self) -> CosineBlock:
        return CosineBlock(self.movies)

    def nearest(self, seeds: pa.Table, n: int) -> pa.Table:
        """Return each seed's `n` most similar movies that meet its `threshold`. Seed order is not preserved."""
        batch_size = 1 + CELLS_PER_STEP // max(len(self.terms), len(self.ids) // 8, 1)
        buffer = np.zeros((min(batch_size, len(seeds)), len(self.terms)))
        results, fallback = zip(
            *(
                self._nearest(batch, n, buffer)
                for batch in chunk_rows(seeds.sort_by("threshold"), batch_size)
            )
        )
        if len(fallback := pa.concat_tables(fallback)):
            results += (self.clustered.nearest(fallback.combine_chunks(), n),)
        return pa.concat_tables(results).combine_chunks()

    def _nearest(
        self, seeds: pa.Table, n: int, buffer: np.ndarray
    ) -> tuple[pa.Table, pa.Table]:
        """Return the results for seeds suited to the inverted index, and the seeds that need the fallback search.

        `buffer` is reusable scratch space. It must be all zeros on entry and is zeroed again before returning.
        """
        vectors = _to_sorted_sparse_rows(seeds)
        threshold = np.asarray(seeds["threshold"])
        seed_ids = np.asarray(seeds["movie_id"])
        terms = find_positions(self.terms, vectors.columns)
        unread_bound = UNREAD_SHARE * threshold
        shared = vectors._replace(columns=terms).keeping(terms >= 0)
        seed_rows = shared.entry_rows()
        min_prefix_norm = np.clip(
            unread_bound[seed_rows] / (_prefix_norms(shared) + BOUND_MARGIN)
            - BOUND_MARGIN,
            0,
            1.5,
        )
        ends = self.keys.searchsorted(
            _posting_keys(shared.columns, min_prefix_norm), "right"
        )
        counts = ends - self.starts[shared.columns]
        use_index = (threshold > 0) & (
            np.bincount(seed_rows, counts, len(seeds))
            <= MAX_HITS_PER_MOVIE * len(self.ids)
        )
        counts *= use_index[seed_rows]

        # A seed's prefix norms exclude terms missing from the block, so its sketch must exclude them too.
        (sketches, sketch_norms), matches = (
            _compute_sketches(vectors.keeping(terms >= 0)),
            [],
        )
        buffer[seed_rows, shared.columns] = shared.values
        for start, stop in _steps(lengths_to_offsets(counts)[shared.offsets]):
            chunk = slice(shared.offsets[start], shared.offsets[stop])
            entries = (
                seed_rows[chunk],
                shared.columns[chunk],
                shared.values[chunk],
                counts[chunk],
            )
            rows, movies, partials = self._partial_cosines(
                *entries, (threshold - unread_bound)[start:stop].min() - BOUND_MARGIN
            )
            deficit = threshold.take(rows) - BOUND_MARGIN - partials
            # Tighten the unread bound by the gap between the sketches' dot product and the product of their norms.
            sketch_bound = np.einsum(
                "ij,ij->i",
                sketches.take(rows, axis=0),
                self.sketches.take(movies, axis=0),
            )
            residual_bound = np.maximum(
                unread_bound.take(rows)
                - sketch_norms.take(rows) * self.sketch_lengths.take(movies),
                0,
            )
            rows, movies = _filter_columns(
                deficit <= sketch_bound + residual_bound, rows, movies
            )
            cosines = self._cosines(buffer, rows, movies)
            is_match = (cosines >= threshold[rows]) & (
                self.ids[movies] != seed_ids[rows]
            )
            matches.append(_filter_columns(is_match, rows, movies, cosines))
        buffer[seed_rows, shared.columns] = 0

        rows, movies, cosines = map(np.concatenate, zip(*matches))
        order = np.lexsort((movies, -ranking_keys(cosines), rows))
        n_matches = np.bincount(rows, minlength=len(seeds))
        top_n = order[
            np.arange(len(order)) - lengths_to_offsets(n_matches)[rows[order]] < n
        ]
        offsets = pa.array(
            lengths_to_offsets(np.minimum(n_matches[use_index], n)), pa.int32()
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.ids[movies[top_n]], cosines[top_n])
        ]
        results = pa.table(
            [seed_ids[use_index], *lists], ["seed_movie_id", "movie_ids", "scores"]
        )
        return results, seeds.filter(~use_index)

    def _partial_cosines(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan each term's first `counts` postings and return (seed, movie, partial cosine) of at least `min_score`.

        Each hit packs its seed, movie and product into one integer, high bits to low, so one sort groups hits by pair.
        """
        offsets = lengths_to_offsets(counts)
        bits = len(self.ids).bit_length()
        hits = self.postings.take(
            np.arange(offsets[-1])
            + np.repeat(self.starts[terms] - offsets[:-1], counts)
        )
        hits += (hits & SUM_MASK) * np.repeat(_quantize_up(weights) - 1, counts)
        hits += np.repeat(rows << (bits + SUM_BITS), counts)
        hits.sort()
        pairs = hits >> SUM_BITS
        is_last = np.ones(len(hits), bool)
        np.not_equal(pairs[1:], pairs[:-1], out=is_last[:-1])
        group_ends = np.flatnonzero(is_last)
        # The cumulative sum may overflow, but its low bits remain correct.
        sums = np.diff(np.cumsum(hits, out=hits).take(group_ends), prepend=0) & SUM_MASK
        group_ends, sums = _filter_columns(
            sums >= int(min_score * WEIGHT_UNITS**2), group_ends, sums
        )
        self.n_hits, pairs = self.n_hits + len(hits), pairs.take(group_ends)
        return pairs >> bits, pairs & (2**bits - 1), sums / WEIGHT_UNITS**2

    def _cosines(
        self, dense: np.ndarray, rows: np.ndarray, movies: np.ndarray
    ) -> np.ndarray:
        """Compute exact dot products of `dense` rows with their paired movies. Each movie needs at least one term."""
        lengths = self.vectors.offsets[movies + 1] - self.vectors.offsets[movies]
        cosines = np.empty(len(rows))
        for start, stop in _steps(lengths_to_offsets(lengths)):
            chunk = slice(start, stop)
            offsets = lengths_to_offsets(lengths[start:stop])
            idx = np.arange(offsets[-1]) + np.repeat(
                self.vectors.offsets[movies[chunk]] - offsets[:-1], lengths[chunk]
            )
            cells = np.repeat(
                rows[chunk] * dense.shape[1], lengths[chunk]
            ) + self.vectors.columns.take(idx)
            cosines[chunk] = np.add.reduceat(
                dense.take(cells) * self.vectors.values.take(idx), offsets[:-1]
            )
        self.n_scored += len(cosines)
        return cosines


def _to_sorted_sparse_rows(movies: pa.Table) -> SparseRows:
    """Convert movie vectors to sparse rows, each sorted by term id."""
    vectors = SparseRows(*unnest(movies["term_ids"]), unnest(movies["weights"])[1])
    rows = vectors.entry_rows()
    if np.all((np.diff(vectors.columns) > 0) | (np.diff(rows) > 0)):
        return vectors
    order = np.lexsort((vectors.columns, rows))
    return SparseRows(vectors.offsets, vectors.columns[order], vectors.values[order])


def _prefix_norms(vectors: SparseRows) -> np.ndarray:
    squares = np.append(0, np.cumsum(vectors.values**2))
    return np.sqrt(
        squares[1:] - np.repeat(squares[vectors.offsets[:-1]], vectors.lengths())
    )


def _quantize_up(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights * WEIGHT_UNITS).astype(np.int64)


def _posting_keys(terms: np.ndarray, prefix_norms: np.ndarray) -> np.ndarray:
    """Return sort keys that order postings by term, then by descending prefix norm."""
    return 2.0 * terms - prefix_norms


def _compute_sketches(vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketches and their norms. Sketch dot products bound the true ones over the sketched terms."""
    frequent = vectors.keeping(vectors.columns < SKETCHED_TERMS)
    n_rows = len(vectors.offsets) - 1
    cells = frequent.entry_rows() * SKETCH_WIDTH + frequent.columns % SKETCH_WIDTH
    squares = np.bincount(cells, frequent.values**2, n_rows * SKETCH_WIDTH).reshape(
        n_rows, SKETCH_WIDTH
    )
    return np.sqrt(squares).astype(np.float32), np.sqrt(squares.sum(axis=1))


def _steps(offsets: np.ndarray) -> pairwise:
    """Return consecutive (start, stop) row ranges of about `ENTRIES_PER_STEP` entries each."""
    starts = offsets.searchsorted(np.arange(0, offsets[-1], ENTRIES_PER_STEP))
    return pairwise(sorted({0, *starts.tolist(), len(offsets) - 1}))


def _filter_columns(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column.take(indices) for column in columns]
