"""Cosine nearest-neighbour search for a batch of seed movies within one block of movies.

Seeds and movies are (movie_id, term_ids, weights) unit vectors. Results are (seed_movie_id, movie_ids, scores) lists,
sorted by score descending, then id ascending, and excluding the seed itself.
"""

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    EXCLUDED_SCORE,
    top_n_columns,
    find_positions,
    lengths_to_offsets,
    ranking_keys,
    chunk_rows,
    to_lists,
    unnest,
)
from matinee.kernels.sparse import SparseRows

# Seeds are chunked so that each seed-by-movie score matrix has about this many cells.
CELLS_PER_STEP = 1 << 20
# For a term in at least this fraction of movies, such as a genre, a dense product is cheaper than scanning postings.
DENSE_TERM_SHARE = 0.05
MAX_DENSE_TERMS = 96

# Sorting movies by their most frequent terms, mostly genres, groups similar movies together.
CLUSTERING_TERMS = 6
MOVIES_PER_CLUSTER = 32
# Upper bounds and cosines are quantised into this many buckets, so histogram counts can replace sorting.
SCORE_BUCKETS = 128
# Larger than the ranking precision, so a movie that ties with the last top-N result is not pruned.
THRESHOLD_MARGIN = 2e-9


class TermIndex:
    """Index of sparse vectors that uses a dense matrix for the most common terms and posting lists for the rest."""

    def __init__(self, vectors: SparseRows, dense_share: float = DENSE_TERM_SHARE):
        self.size = len(vectors.offsets) - 1
        self.terms, columns = np.unique(vectors.columns, return_inverse=True)
        self.postings = vectors._replace(columns=columns).transposed(len(self.terms))

        frequencies = self.postings.lengths()
        common = np.argsort(-frequencies, kind="stable")[:MAX_DENSE_TERMS]
        self.dense_terms = np.sort(
            common[frequencies[common] >= dense_share * self.size]
        )
        self.dense = self.postings.take(self.dense_terms).to_dense(self.size)

    def split(self, seeds: SparseRows) -> tuple[SparseRows, SparseRows]:
        """Split seed vectors into common terms, indexed by `dense` row, and rare terms, indexed by `postings` row."""
        term_indices = find_positions(self.terms, seeds.columns)
        dense_indices = find_positions(self.dense_terms, term_indices)
        is_rare = (dense_indices < 0) & (term_indices >= 0)
        return seeds._replace(columns=dense_indices).keeping(
            dense_indices >= 0
        ), seeds._replace(columns=term_indices).keeping(is_rare)

    def rare_products(self, rare: SparseRows) -> np.ndarray:
        """Compute seed-by-vector dot products over the rare terms. Only pairs that share a rare term are evaluated."""
        matches = self.postings.take(rare.columns)
        products = np.zeros((len(rare.offsets) - 1, self.size))
        flat_indices = (
            np.repeat(rare.entry_rows() * self.size, matches.lengths())
            + matches.columns
        )
        np.add.at(
            products.reshape(-1),
            flat_indices,
            np.repeat(rare.values, matches.lengths()) * matches.values,
        )
        return products

    def common_products(
        self, common: SparseRows, segments: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute common-term dot products for the given `length`-cell segments of the flattened score matrix."""
        rows, segment_positions = np.divmod(segments, self.size // length)
        entries = common.take(rows)
        lengths = entries.lengths()
        products = np.zeros((len(segments), length))
        weights = self.dense.reshape(-1, length)[
            entries.columns * (self.size // length)
            + np.repeat(segment_positions, lengths)
        ]
        weights *= entries.values[:, None]
        products[lengths > 0] = np.add.reduceat(
            weights, entries.offsets[:-1][lengths > 0]
        )
        return products


class BruteForceBlock:
    """Exhaustive search over a small block of movies. `n_scored` counts the seed-movie pairs scored."""

    def __init__(self, movies: pa.Table):
        movies = movies.sort_by("movie_id")
        self.ids = np.asarray(movies["movie_id"])
        self.index = TermIndex(_to_sparse_rows(movies))
        self.n_scored = 0

    def nearest(self, seeds: pa.RecordBatch | pa.Table, n: int) -> pa.Table:
        """Return each seed's `n` most similar movies."""
        chunks = chunk_rows(seeds, 1 + CELLS_PER_STEP // len(self.ids))
        return pa.concat_tables(
            self._nearest(chunk, n) for chunk in chunks
        ).combine_chunks()

    def _nearest(self, seeds: pa.RecordBatch | pa.Table, n: int) -> pa.Table:
        common, rare = self.index.split(_to_sparse_rows(seeds))
        cosines = self.index.rare_products(rare)
        cosines += common.to_dense(len(self.index.dense)) @ self.index.dense
        cosines[np.asarray(seeds["movie_id"])[:, None] == self.ids] = EXCLUDED_SCORE
        self.n_scored += cosines.size
        top_indices = top_n_columns(cosines, n)
        scores = np.take_along_axis(cosines, top_indices, axis=1)
        list_columns = {
            "movie_ids": to_lists(self.ids[top_indices], scores >= 0),
            "scores": to_lists(scores, scores >= 0),
        }
        return pa.table({"seed_movie_id": seeds["movie_id"], **list_columns})


class CosineBlock:
    """Search over a large block of movies, using upper bounds to prune small clusters of similar movies.

    The rare-term contribution to a cosine is computed exactly from posting lists. The common-term contribution is
    bounded by the cluster's *envelope*: the maximum weight of each common term across its members. Including rare terms
    would make an envelope match almost any seed; excluding them keeps the bound tight even for the low cosines at the
    end of a long result list.

    `n_scored` counts seed-envelope products and full or partial seed-movie products, excluding those pruned up front
    by the seed's `threshold`.
    """

    def __init__(self, movies: pa.Table):
        movies = movies.sort_by("movie_id")
        self.ids = np.asarray(movies["movie_id"])
        vectors = _to_sparse_rows(movies)
        self.n_scored = 0
        first_entries = np.minimum(
            vectors.offsets[:-1] + np.arange(CLUSTERING_TERMS)[:, None],
            vectors.offsets[1:] - 1,
        )
        self.by_likeness = np.lexsort(
            np.append(vectors.columns, -1)[first_entries][::-1]
        )
        self.places, vectors = np.argsort(self.by_likeness), vectors.take(
            self.by_likeness
        )
        padded_offsets = np.pad(
            vectors.offsets, (0, -len(self.ids) % MOVIES_PER_CLUSTER), "edge"
        )
        self.index = TermIndex(vectors._replace(offsets=padded_offsets), dense_share=0)
        self.envelopes = np.maximum.reduceat(
            self.index.dense, np.arange(0, len(self.ids), MOVIES_PER_CLUSTER), axis=1
        )

    def nearest(self, seeds: pa.RecordBatch | pa.Table, n: int) -> pa.Table:
        """Return each seed's `n` most similar movies among those that meet its `threshold`."""
        chunks = chunk_rows(
            seeds, 1 + CELLS_PER_STEP // max(self.index.size, SCORE_BUCKETS)
        )
        return pa.concat_tables(
            self._nearest(chunk, n) for chunk in chunks
        ).combine_chunks()

    def _nearest(self, seeds: pa.RecordBatch | pa.Table, n: int) -> pa.Table:
        threshold = np.asarray(seeds["threshold"])
        seed_positions = find_positions(self.ids, np.asarray(seeds["movie_id"]))
        rows, movies, cosines = self._contenders(
            _to_sparse_rows(seeds), seed_positions, _grade(threshold), n
        )
        # The ranking key uses 30 bits; the seed and movie indices together use about log2(`CELLS_PER_STEP`) bits.
        order = np.argsort(
            ((rows << 31) - ranking_keys(cosines).astype(np.int64)) * len(self.ids)
            + movies
        )
        order = order[cosines[order] >= threshold[rows[order]]]
        counts = np.bincount(rows[order], minlength=len(seeds))
        top_indices = order[
            np.arange(len(order)) - lengths_to_offsets(counts)[rows[order]] < n
        ]
        offsets = pa.array(lengths_to_offsets(np.minimum(counts, n)), pa.int32())
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.ids[movies[top_indices]], cosines[top_indices])
        ]
        return pa.table(
            [seeds["movie_id"], *list_columns], ["seed_movie_id", "movie_ids", "scores"]
        )

    def _contenders(
        self,
        seeds: SparseRows,
        seed_positions: np.ndarray,
        min_buckets: np.ndarray,
        n: int,
    ) -> list[np.ndarray]:
        """Return seed indices, movie indices and cosines of top-N candidates, scoring the highest upper bounds first."""
        n_columns, (common, rare) = self.index.size, self.index.split(seeds)
        rare_scores = self.index.rare_products(rare).reshape(-1)
        cluster_bounds = (
            common.to_dense(len(self.envelopes)) @ self.envelopes
        ).reshape(-1)
        # Pairs that share a rare term get their own upper bound. All other pairs use their cluster's bound.
        min_scores = np.repeat(
            min_buckets / SCORE_BUCKETS - THRESHOLD_MARGIN, self.envelopes.shape[1]
        )
        pairs = np.flatnonzero(
            rare_scores.reshape(-1, MOVIES_PER_CLUSTER)
            > np.maximum(min_scores - cluster_bounds, 0)[:, None]
        )
        clusters = np.flatnonzero(cluster_bounds > np.maximum(min_scores, 0))
        self.n_scored += len(pairs) + len(cluster_bounds)
        pair_bounds = rare_scores[pairs] + cluster_bounds[pairs // MOVIES_PER_CLUSTER]
        pair_bins = pairs // n_columns * SCORE_BUCKETS + _grade(
            pair_bounds + THRESHOLD_MARGIN
        )
        cluster_bins = clusters // self.envelopes.shape[1] * SCORE_BUCKETS + _grade(
            cluster_bounds[clusters] + THRESHOLD_MARGIN
        )
        bound_counts = _reverse_cumulative_counts(
            pair_bins, len(seed_positions)
        ) + MOVIES_PER_CLUSTER * _reverse_cumulative_counts(
            cluster_bins, len(seed_positions)
        )

        def drop_self_and_padding(
            flat_indices: np.ndarray, cosines: np.ndarray
        ) -> list[np.ndarray]:
            rows, columns = np.divmod(flat_indices, n_columns)
            movies = self.by_likeness.take(columns, mode="clip")
            is_valid = (columns < len(self.ids)) & (movies != seed_positions[rows])
            return [rows[is_valid], movies[is_valid], cosines[is_valid]]

        candidates = []
        candidate_counts = 0
        lowest_scanned = np.full(len(seed_positions), SCORE_BUCKETS)
        n_to_score = 2 * n
        while (lowest_scanned > min_buckets).any():
            cutoff_buckets = np.maximum(
                _threshold_bucket(bound_counts, n_to_score), min_buckets
            )
            should_score = (
                (cutoff_buckets[:, None] <= np.arange(SCORE_BUCKETS))
                & (np.arange(SCORE_BUCKETS) < lowest_scanned[:, None])
            ).reshape(-1)
            active_pairs = pairs[should_score[pair_bins]]
            active_clusters = clusters[should_score[cluster_bins]]
            candidates.append(
                drop_self_and_padding(
                    active_pairs,
                    rare_scores[active_pairs]
                    + self.index.common_products(common, active_pairs, 1)[:, 0],
                )
            )

            cosines = self.index.common_products(
                common, active_clusters, MOVIES_PER_CLUSTER
            )
            self.n_scored += cosines.size
            active_min_scores = (
                min_buckets[active_clusters // self.envelopes.shape[1], None]
                / SCORE_BUCKETS
                - THRESHOLD_MARGIN
            )
            cluster_indices, members = np.nonzero(
                (cosines >= active_min_scores)
                & (rare_scores.reshape(-1, MOVIES_PER_CLUSTER)[active_clusters] == 0)
            )
            candidates.append(
                drop_self_and_padding(
                    active_clusters[cluster_indices] * MOVIES_PER_CLUSTER + members,
                    cosines[cluster_indices, members],
                )
            )

            for rows, _, cosines in candidates[-2:]:
                candidate_counts += _reverse_cumulative_counts(
                    rows * SCORE_BUCKETS + _grade(cosines), len(seed_positions)
                )
            min_buckets = np.maximum(
                min_buckets, _threshold_bucket(candidate_counts, n)
            )
            lowest_scanned = np.minimum(lowest_scanned, cutoff_buckets)
            n_to_score = 4 * n_to_score

        # Backfill short result lists with the lowest movie ids, even if they share no terms with the seed.
        backfill = (
            np.flatnonzero(min_buckets == 0)[:, None] * n_columns + self.places[: n + 1]
        )
        backfill = backfill[
            rare_scores[backfill] + cluster_bounds[backfill // MOVIES_PER_CLUSTER] == 0
        ]
        rows, movies, cosines = map(
            np.concatenate,
            zip(*candidates, drop_self_and_padding(backfill, np.zeros(len(backfill)))),
        )
        is_candidate = _grade(cosines + THRESHOLD_MARGIN) >= min_buckets[rows]
        return [rows[is_candidate], movies[is_candidate], cosines[is_candidate]]


def _to_sparse_rows(movies: pa.RecordBatch | pa.Table) -> SparseRows:
    return SparseRows(*unnest(movies["term_ids"]), unnest(movies["weights"])[1])


def _grade(cosines: np.ndarray) -> np.ndarray:
    return np.minimum((cosines * SCORE_BUCKETS).astype(np.int64), SCORE_BUCKETS - 1)


def _reverse_cumulative_counts(bins: np.ndarray, n_seeds: int) -> np.ndarray:
    """Count each seed's entries at or above each score bucket. `bins` holds `seed * SCORE_BUCKETS + bucket`."""
    counts = np.bincount(bins, minlength=n_seeds * SCORE_BUCKETS).reshape(
        n_seeds, SCORE_BUCKETS
    )
    return counts[:, ::-1].cumsum(axis=1)[:, ::-1]


def _threshold_bucket(cumulative_counts: np.ndarray, count: int) -> np.ndarray:
    return (cumulative_counts[:, 1:] >= count).sum(axis=1)
