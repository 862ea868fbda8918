"""Brute-force, single-machine reference implementations of the models, used to validate the Spark jobs."""

import math
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd

from matinee.queries.content import CLEAN_CATALOGUE_SQL
from matinee.queries.interactions import MIN_SUPPORT_FILTER_SQL, TRAIN_TEST_SPLIT_SQL
from matinee.queries.segments import STANDARDISED_PROFILE_SQL


def best(scores: dict[int, float], n: int) -> list[int]:
    return sorted(scores, key=lambda movie: (-round(scores[movie], 9), movie))[:n]


def group_ratings_by_user(ratings: pd.DataFrame) -> dict[int, dict[int, float]]:
    ratings_by_user = defaultdict(dict)
    for user, movie, rating in zip(ratings.user_id, ratings.movie_id, ratings.rating):
        ratings_by_user[user][movie] = rating
    return ratings_by_user


def rms(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


class DenseSVD:
    """Exact truncated SVD of the full mean-centred rating matrix."""

    def __init__(self, train: pd.DataFrame, rank: int = 100):
        matrix = train.pivot(index="user_id", columns="movie_id", values="rating")
        self.users = {user: row for row, user in enumerate(matrix.index)}
        self.movies = {movie: column for column, movie in enumerate(matrix.columns)}
        means = matrix.mean(axis=1).to_numpy()[:, None]
        centred = np.nan_to_num(matrix.to_numpy() - means)
        _, sigma, vt = np.linalg.svd(centred, full_matrices=False)
        self.sigma = sigma[:rank][sigma[:rank] > 1e-6 * sigma[0]]
        self.right = vt[: len(self.sigma)]
        self.cells = means + centred @ self.right.T @ self.right

    def knows(self, user: int, movie: int) -> bool:
        return user in self.users and movie in self.movies

    def cell(self, user: int, movie: int) -> float:
        return self.cells[self.users[user], self.movies[movie]]

    def predict(self, pairs: pd.DataFrame) -> np.ndarray:
        predictions = [
            self.cell(*pair) if self.knows(*pair) else 3.5
            for pair in zip(pairs.user_id, pairs.movie_id)
        ]
        return np.clip(predictions, 0.5, 5)

    def top(self, user: int, rated_movies, n: int) -> dict[int, float]:
        return (
            self.top_of_row(self.cells[self.users[user]], rated_movies, n)
            if user in self.users
            else {}
        )

    def top_of_row(self, row: np.ndarray, rated_movies, n: int) -> dict[int, float]:
        clipped = np.clip(row, 0.5, 5).tolist()
        scores = {
            movie: score
            for movie, score in zip(self.movies, clipped)
            if movie not in rated_movies
        }
        return {movie: scores[movie] for movie in best(scores, n)}


def sigmoid_normalise(scores: np.ndarray) -> np.ndarray:
    if len(set(scores.round(9))) <= 1:
        return np.full(len(scores), 0.5)
    return 1 / (1 + np.exp(-(scores - scores.mean()) / (2 * scores.std())))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia from ten k-means++ restarts, each run to convergence."""
    inertias = []
    for rng in map(np.random.default_rng, range(10)):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = squared_distances(points, centroids).min(axis=1).clip(0)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value using the finite series for integer degrees of freedom."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    term, series = math.cos(angle) ** (dof % 2), 0.0
    for power in range(dof % 2, dof - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    scaled_series = math.sin(angle) * series
    return 1 - (2 / math.pi * (angle + scaled_series) if dof % 2 else scaled_series)


def t_test(a: np.ndarray, b: np.ndarray) -> dict:
    stats = {"n_a": len(a), "n_b": len(b)}
    for name, stat_fn in (("mean", np.mean), ("std", np.std)):
        for arm, scores in (("a", a), ("b", b)):
            stats[f"{name}_{arm}"] = stat_fn(scores) if len(scores) else math.nan
    delta = stats["mean_b"] - stats["mean_a"]
    t = math.nan
    p = math.nan
    if len(a) and len(b) and np.ptp(a) + np.ptp(b) > 0:
        dof = len(a) + len(b) - 2
        pooled_variance = (
            ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
        ) / dof
        t = -delta / math.sqrt(pooled_variance * (1 / len(a) + 1 / len(b)))
        p = student_t_p_value(t, dof)
    result = {
        "p_value": round(p, 6),
        "significant": p < 0.05,
        "winner": "B" if delta > 1e-9 else "A",
    }
    return {**stats, "delta": delta, "t_statistic": t, **result}
