"""Top-N predicted ratings for a batch of users within one block of movies."""

import numpy as np
import pyarrow as pa

from matinee.functions.ratings import MAX_RATING, MIN_RATING
from matinee.kernels.arrays import (
    EXCLUDED_SCORE,
    top_n_columns,
    find_positions,
    ranking_keys,
    chunk_rows,
    to_lists,
    to_matrix,
    unnest,
)

USERS_PER_BATCH = 256
MOVIES_PER_STEP = 1024
# Inflates norms so that rounding error cannot push a norm bound below the computed dot product.
LENGTH_MARGIN = 1 + 1e-12
# Number of lowest movie ids to score first. They determine the top N for users whose predictions all tie.
TIE_BREAKERS = 256

MOVIES_PER_CLUSTER = 64
# Clusters are small, so an efficient matrix multiplication needs more users per batch.
USERS_PER_CLUSTER_BATCH = 2048
# Clusters are split by norm until their norms are within this ratio, then by direction.
MAX_NORM_RATIO = 2
# Scale factor applied to the ellipsoid inscribed in a cluster's bounding box.
ELLIPSOID_SCALE = 1.25
# Approximate search prunes candidates whose potential rating improvement is below this many stars.
SCORE_MARGIN = 0.015


class Clusters:
    """Small clusters of vectors with similar norm and direction, each approximated by an ellipsoid.

    In high dimensions the corners of a bounding box are empty and few vectors align with a user's, so box and norm
    bounds both overestimate a cluster's scores several times over. The ellipsoid is tighter but not a strict bound.
    """

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        self.members = _bisect_clusters(np.arange(len(vectors)), vectors, norms)
        mins, maxs = (
            np.array([agg(vectors[rows], axis=0) for rows in self.members]).T
            for agg in (np.min, np.max)
        )
        self.centres = (mins + maxs) / 2
        self.squared_axes = (ELLIPSOID_SCALE * (maxs - mins) / 2) ** 2

    def reach(self, users: np.ndarray) -> np.ndarray:
        """Return each user's maximum inner product over each cluster's ellipsoid."""
        return users @ self.centres + np.sqrt(users**2 @ self.squared_axes)


class FactorBlock:
    """A block of (movie_id, factors) rows, searched in steps by descending vector norm.

    A prediction is bounded by the user's mean plus the product of the two vector norms, so steps that cannot improve
    a user's current top N are pruned. An `approximate` search also prunes `Clusters` within a step by direction.
    Extra movie columns are returned as additional list columns. `n_scored` counts the inner products computed.
    """

    def __init__(self, movies: pa.Table, n: int, approximate: bool = False):
        movies = movies.sort_by("movie_id")
        self.n = n
        self.approximate = approximate
        self.details = movies.drop_columns(["movie_id", "factors"])
        self.ids = np.asarray(movies["movie_id"])
        self.vectors = to_matrix(movies["factors"])
        self.lengths = np.linalg.norm(self.vectors, axis=1) * LENGTH_MARGIN
        order = np.lexsort((-self.lengths, np.arange(len(self.ids)) >= TIE_BREAKERS))
        self.steps = [
            np.sort(order[i : i + MOVIES_PER_STEP])
            for i in range(0, len(order), MOVIES_PER_STEP)
        ]
        self.step_of = np.argsort(order) // MOVIES_PER_STEP
        # Maximum norm and minimum movie index (in id order) over each step and all later steps.
        self._longest_left = np.maximum.accumulate(self.lengths[order][::-1])[::-1][
            ::MOVIES_PER_STEP
        ]
        self._lowest_left = np.minimum.accumulate(order[::-1])[::-1][::MOVIES_PER_STEP]
        self.n_scored, self._clusters = 0, {}

    def best_unrated(self, users: pa.RecordBatch | pa.Table) -> pa.Table:
        """Rank unrated movies for (user_id, user_mean, factors, rated) rows.

        Returns each user's top N as (user_id, movie_ids, scores), in descending score order.
        """
        batches = chunk_rows(
            users, USERS_PER_CLUSTER_BATCH if self.approximate else USERS_PER_BATCH
        )
        return pa.concat_tables(map(self._best_unrated, batches)).combine_chunks()

    def _best_unrated(self, users: pa.RecordBatch | pa.Table) -> pa.Table:
        means = np.asarray(users["user_mean"])
        vectors = to_matrix(users["factors"])
        norms = np.linalg.norm(vectors, axis=1)
        offsets, rated_ids = unnest(users["rated"])
        raters = np.repeat(np.arange(len(users)), np.diff(offsets))
        rated = find_positions(self.ids, rated_ids)
        rated_steps = np.where(rated >= 0, self.step_of[rated], -1)
        top_movies = np.zeros((len(users), self.n), dtype=np.int64)
        top_scores = np.full((len(users), self.n), EXCLUDED_SCORE)

        def filter_by_bound(
            rows: np.ndarray, product_bound: np.ndarray, movies: np.ndarray
        ) -> np.ndarray:
            upper_bound = np.clip(means[rows] + product_bound, MIN_RATING, MAX_RATING)
            cutoff = top_scores[rows, -1]
            if self.approximate:
                return rows[upper_bound > cutoff + SCORE_MARGIN]
            gain = ranking_keys(upper_bound) - ranking_keys(cutoff)
            return rows[(gain > 0) | ((gain == 0) & (movies[0] < top_movies[rows, -1]))]

        def update_top_n(
            rows: np.ndarray, movies: np.ndarray, is_rated: np.ndarray
        ) -> None:
            scores = vectors[rows] @ self.vectors[movies].T
            self.n_scored += scores.size
            # Most calls find no improvement, so check each row's maximum before doing any further work.
            max_scores = np.clip(
                scores.max(axis=1) + means[rows], MIN_RATING, MAX_RATING
            )
            may_improve = ranking_keys(max_scores) >= ranking_keys(top_scores[rows, -1])
            if not may_improve.any():
                return
            rows = rows[may_improve]
            scores = scores[may_improve]
            scores += means[rows, None]
            np.clip(scores, MIN_RATING, MAX_RATING, out=scores)
            scores[is_rated[may_improve]] = EXCLUDED_SCORE
            improves = ranking_keys(scores.max(axis=1)) >= ranking_keys(
                top_scores[rows, -1]
            )
            rows, scores = rows[improves], scores[improves]
            columns = top_n_columns(scores, self.n)
            top_movies[rows], top_scores[rows] = self._merge(
                np.hstack([top_movies[rows], movies[columns]]),
                np.hstack(
                    [top_scores[rows], np.take_along_axis(scores, columns, axis=1)]
                ),
            )

        all_rows = np.arange(len(users))
        for step_idx, step in enumerate(self.steps):
            rows = filter_by_bound(all_rows, norms * self.lengths[step].max(), step)
            if not len(rows):
                if len(
                    filter_by_bound(
                        all_rows,
                        norms * self._longest_left[step_idx],
                        self._lowest_left[step_idx:],
                    )
                ):
                    continue
                break
            is_rated, in_step = (
                np.zeros((len(users), len(step)), bool),
                rated_steps == step_idx,
            )
            is_rated[raters[in_step], np.searchsorted(step, rated[in_step])] = True
            if not self.approximate:
                update_top_n(rows, step, is_rated[rows])
                continue
            if step_idx not in self._clusters:
                self._clusters[step_idx] = Clusters(self.vectors[step])
            product_bounds = self._clusters[step_idx].reach(vectors[rows])
            self.n_scored += 2 * product_bounds.size
            for members, product_bound in zip(
                self._clusters[step_idx].members, product_bounds.T
            ):
                if len(
                    candidate_rows := filter_by_bound(
                        rows, product_bound, step[members]
                    )
                ):
                    update_top_n(
                        candidate_rows,
                        step[members],
                        is_rated[candidate_rows[:, None], members],
                    )

        valid = top_scores != EXCLUDED_SCORE
        lists = {
            "movie_ids": to_lists(self.ids[top_movies], valid),
            "scores": to_lists(top_scores, valid),
        }
        for name, col in zip(self.details.column_names, self.details.columns):
            lists[name] = pa.ListArray.from_arrays(
                lists["scores"].offsets, col.take(top_movies[valid]).combine_chunks()
            )
        return pa.table({"user_id": users["user_id"], **lists})

    def _merge(
        self, movies: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = movies - ranking_keys(scores).astype(np.int64) * len(self.ids)
        order = np.argsort(keys, axis=1, kind="stable")[:, : self.n]
        return np.take_along_axis(movies, order, axis=1), np.take_along_axis(
            scores, order, axis=1
        )


def candidate_block_mask(
    users: pa.RecordBatch, top_n: pa.Table, bounds: pa.Table, n: int, approximate: bool
) -> np.ndarray:
    """Return a mask of the blocks that could improve each user's top N, given their (longest, lowest_id) `bounds`."""
    (offsets, scores), movie_ids = (
        unnest(top_n["scores"]),
        unnest(top_n["movie_ids"])[1],
    )
    cutoff_idx = np.where(np.diff(offsets) == n, offsets[1:] - 1, -1)[:, None]
    cutoff_scores = np.append(scores, EXCLUDED_SCORE)[cutoff_idx]
    cutoff_ids = np.append(movie_ids, 0)[cutoff_idx]
    product_bounds = np.outer(
        np.linalg.norm(to_matrix(users["factors"]), axis=1), bounds["longest"]
    )
    upper_bounds = np.clip(
        np.asarray(users["user_mean"])[:, None] + product_bounds, MIN_RATING, MAX_RATING
    )
    if approximate:
        return upper_bounds > cutoff_scores + SCORE_MARGIN
    gains = ranking_keys(upper_bounds) - ranking_keys(cutoff_scores)
    return (gains > 0) | ((gains == 0) & (np.asarray(bounds["lowest_id"]) < cutoff_ids))


def _bisect_clusters(
    rows: np.ndarray, vectors: np.ndarray, norms: np.ndarray
) -> list[np.ndarray]:
    """Recursively bisect rows by descending norm, or along the first principal component once norms are similar."""
    if len(rows) <= MOVIES_PER_CLUSTER:
        return [np.sort(rows)]
    if norms[rows].max() >= MAX_NORM_RATIO * norms[rows].min():
        keys = -norms[rows]
    else:
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        keys = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    halves = np.array_split(rows[np.argsort(keys, kind="stable")], 2)
    return [
        cluster for half in halves for cluster in _bisect_clusters(half, vectors, norms)
    ]
