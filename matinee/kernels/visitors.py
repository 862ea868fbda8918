"""Accumulate each seed's top-N neighbours across blocks of movies."""

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import lengths_to_offsets, ranking_keys, unnest
from matinee.kernels.cosine import THRESHOLD_MARGIN
from matinee.kernels.prefixes import PrefixBlock


class TopNAccumulator:
    """Running top `n` movies for (movie_id, term_ids, weights, threshold) seeds. Each block tightens the thresholds."""

    def __init__(self, seeds: pa.Table, n: int):
        seeds = seeds.sort_by("movie_id")
        self.n = n
        self.vectors = seeds.drop_columns("threshold")
        self.ids = np.asarray(seeds["movie_id"])
        self.thresholds = np.asarray(seeds["threshold"])
        self.highest = np.zeros((len(seeds), n))
        self.rows = np.empty(0, np.int32)
        self.movie_ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def visit(self, block: PrefixBlock) -> None:
        top_n = block.nearest(
            self.vectors.append_column("threshold", [self.thresholds]), self.n
        )
        offsets, scores = unnest(top_n["scores"])
        rows = np.repeat(
            self.ids.searchsorted(np.asarray(top_n["seed_movie_id"])).astype(np.int32),
            np.diff(offsets),
        )
        merged_scores = np.pad(self.highest, ((0, 0), (self.n, 0)))
        merged_scores[
            rows, np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets))
        ] = scores
        merged_scores.partition(self.n, axis=1)
        self.highest[:] = merged_scores[:, self.n :]
        self.thresholds = np.maximum(
            self.thresholds, merged_scores[:, self.n] - THRESHOLD_MARGIN
        )

        self.rows, self.scores = np.append(self.rows, rows), np.append(
            self.scores, scores
        )
        self.movie_ids = np.append(self.movie_ids, unnest(top_n["movie_ids"])[1])
        self._keep(np.flatnonzero(self.scores >= self.thresholds[self.rows]))
        # Only ties can accumulate beyond the top N, and breaking them requires a sort.
        if len(self.rows) > 2 * self.highest.size:
            self._shorten()

    def lists(self) -> pa.RecordBatch:
        """Return (seed_movie_id, movie_ids, scores), ranked by descending score with ties broken by lowest id."""
        self._shorten()
        offsets = pa.array(
            lengths_to_offsets(np.bincount(self.rows, minlength=len(self.ids))),
            pa.int32(),
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.movie_ids, self.scores)
        ]
        return pa.record_batch(
            [self.ids.astype(np.int64), *lists],
            ["seed_movie_id", "movie_ids", "scores"],
        )

    def _shorten(self) -> None:
        order = np.lexsort((self.movie_ids, -ranking_keys(self.scores), self.rows))
        self._keep(
            order[
                np.arange(len(order))
                - lengths_to_offsets(np.bincount(self.rows))[self.rows[order]]
                < self.n
            ]
        )

    def _keep(self, indices: np.ndarray) -> None:
        self.rows, self.movie_ids, self.scores = (
            self.rows[indices],
            self.movie_ids[indices],
            self.scores[indices],
        )
