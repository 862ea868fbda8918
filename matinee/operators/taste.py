"""Taste profiles: each user's mean rating per genre, as rows or as a sparse vector in genre space.

Genres come from the catalogue, with no limit on their number. The cost per user scales with the genres they have rated.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, nvl, row_number, zeroifnull

from matinee.functions.columns import ranking_order, parse_exprs
from matinee.functions.hashing import DEFAULT_SEED
from matinee.functions.text import NO_GENRES, split_genres
from matinee.kernels.arrays import hashed_noise, ranking_keys
from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.joins import with_totals
from matinee.operators.kmeans import map_points, to_sparse_rows
from matinee.operators.movie_space import ArraySpace
from matinee.operators.ranking import with_row_number
from matinee.operators.svd import leading_eigenvectors
from matinee.operators.tasks import NARROW_ROWS_PER_TASK, sum_over_batches, task_count
from matinee.sources.scratch import materialise

# Differences in means and standard deviations below this are treated as floating-point summation error.
EPSILON = 1e-9
DIRECTION_TOLERANCE = 1e-10

Z_SCORE_SQL = f"IF(abs(mean_rating - genre_mean) < {EPSILON}, 0D, (mean_rating - genre_mean) / IF(genre_std = 0, 1, genre_std))"


@dataclass(frozen=True)
class Tastes:
    """Per-user genre profiles and the statistics used to standardise them.

    `rated` is (user_id, genre, n_ratings, mean_rating), with no rows for genres that a user has not rated.
    `scale` is (genre, genre_mean, genre_std, axis): each genre's mean and population standard deviation across all
    profiles, and its index in code point order.
    """

    rated: DataFrame
    scale: DataFrame

    @classmethod
    def measure(
        cls, ratings: DataFrame, movies: DataFrame, n_ratings: int | None = None
    ) -> "Tastes":
        """Compute profiles for all users who rated a movie with genres. A rating counts once for each of its genres.

        `n_ratings` sizes the tasks and may be an estimate. Passing it avoids evaluating `ratings` just to count rows.
        """
        n_tasks = task_count(
            ratings.sparkSession, n_ratings or ratings.count(), *NARROW_ROWS_PER_TASK
        )
        genres = movies.filter(col("genres") != NO_GENRES).select(
            "movie_id", explode(split_genres("genres")).alias("genre")
        )
        profiles = materialise(
            ratings.select(*USER_MOVIE_KEYS, "rating")
            .join(genres, "movie_id")
            .repartition(n_tasks, "user_id", "genre")
            .groupBy("user_id", "genre")
            .agg(*parse_exprs("count(*) AS n_ratings", "avg(rating) AS mean_rating"))
        )
        return cls(profiles, _genre_scaling_stats(profiles))

    @cached_property
    def n_genres(self) -> int:
        return self.scale.count()

    def rows(self) -> DataFrame:
        """Return one row per user and genre. Unrated genres are imputed with their raters' mean, so their `z` is 0."""
        axis_expr = f"explode(sequence(0L, {self.n_genres - 1})) AS axis"
        return (
            self.rated.select("user_id")
            .distinct()
            .selectExpr("user_id", axis_expr)
            .join(self.scale, "axis")
            .join(self.rated, ["user_id", "genre"], "left")
            .withColumns(
                {
                    "n_ratings": zeroifnull("n_ratings"),
                    "mean_rating": nvl("mean_rating", "genre_mean"),
                }
            )
            .selectExpr("*", f"IF(genre_std = 0, 0D, {Z_SCORE_SQL}) AS z")
        )

    @cached_property
    def points(self) -> DataFrame:
        """Sparse (user_id, axes, values) vectors of each user's non-zero z-scores, computed once."""
        return materialise(self.points_on(self.scale))

    def points_on(self, scale: DataFrame) -> DataFrame:
        """Return `points` using the axes and standard deviations of `scale`, still centred on this instance's means."""
        scaling_stats = self.scale.select("genre", "genre_mean").join(
            scale.drop("genre_mean"), "genre"
        )
        return (
            self.rated.join(scaling_stats.hint("rebalance"), "genre", "left")
            .selectExpr("user_id", "int(axis) AS axis", f"{Z_SCORE_SQL} AS z")
            .groupBy("user_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(axis, z)) FILTER (WHERE z != 0)) AS cells"
                )
            )
            .selectExpr("user_id", "cells.axis AS axes", "cells.z AS values")
        )

    def mean_point_on(self, scale: DataFrame) -> np.ndarray:
        """Return this instance's genre means, which are the imputed values, as z-scores on `scale`."""
        means = scale.join(
            self.scale.selectExpr("genre", "genre_mean AS mean_rating"), "genre", "left"
        )
        return np.asarray(
            means.selectExpr("axis", f"coalesce({Z_SCORE_SQL}, 0) AS z")
            .toArrow()
            .sort_by("axis")["z"]
        )


def _genre_scaling_stats(profiles: DataFrame) -> DataFrame:
    # Imputed values equal the mean, so they count towards `n_users` but add nothing to the sum of squares.
    per_genre = profiles.groupBy("genre").agg(
        *parse_exprs(
            "avg(mean_rating) AS genre_mean",
            "var_pop(mean_rating) * count(*) AS squares",
        )
    )
    stddev_expr = "sqrt(squares / n_users)"
    stats = with_totals(
        per_genre, profiles.selectExpr("count(DISTINCT user_id) AS n_users")
    ).selectExpr(
        "genre",
        "genre_mean",
        f"IF({stddev_expr} < {EPSILON}, 0D, {stddev_expr}) AS genre_std",
    )
    return with_row_number(stats, ["genre"], "axis")


def describe_segments(
    tastes: Tastes, segments: DataFrame, n_top_genres: int = 3
) -> DataFrame:
    """Rank each segment's genres by how far the segment's mean rating exceeds the overall mean."""
    segment_stats = (
        tastes.rated.join(segments.select("user_id", "segment"), "user_id")
        .groupBy("segment", "genre")
        .agg(*parse_exprs("count(*) AS n_raters", "avg(mean_rating) AS raters_mean"))
    )
    sizes = (
        segments.groupBy("segment")
        .count()
        .selectExpr("collect_list(struct(segment, count AS n_users)) AS sizes")
    )
    return (
        with_totals(tastes.scale, sizes)
        .selectExpr("genre", "genre_mean AS overall_mean", "inline(sizes)")
        .join(segment_stats, ["segment", "genre"], "left")
        .selectExpr(
            "*",
            "coalesce((raters_mean - overall_mean) * n_raters / n_users, 0) AS delta",
        )
        .selectExpr(
            "segment",
            "genre",
            "n_users",
            "overall_mean + delta AS segment_mean",
            "overall_mean",
            "delta",
        )
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("segment").orderBy(*ranking_order("delta", "genre"))
            ),
        )
        .selectExpr("*", f"rank <= {n_top_genres} AS is_leading")
    )


@dataclass(frozen=True)
class _GenreSpace(ArraySpace):
    """A space with one block row per genre. Points are centred, so the Gram matrix is proportional to the covariance."""

    tastes: Tastes

    def start(self, width: int, seed: int) -> np.ndarray:
        return hashed_noise(np.arange(self.tastes.n_genres), width, seed)

    def gram_product(self, block: np.ndarray) -> np.ndarray:
        def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            rows = to_sparse_rows(batch)
            rows.transposed(len(block)).times(rows.times(block), add_to=total)

        return sum_over_batches(self.tastes.points, accumulate_batch, block.shape)


def taste_projection(tastes: Tastes, n_components: int = 2) -> DataFrame:
    """Project each user's profile onto the principal components (PCA), returning (user_id, pc1, pc2...).

    Each component's sign is chosen so that its largest-magnitude entry is positive. Zero-variance components give 0.
    """
    components = np.zeros((tastes.n_genres, n_components))
    _, eigvecs = leading_eigenvectors(
        _GenreSpace(tastes), n_components, DIRECTION_TOLERANCE, DEFAULT_SEED
    )
    for component, eigvec in zip(components.T, eigvecs.T):
        component[:] = eigvec * np.sign(eigvec[np.argmax(ranking_keys(np.abs(eigvec)))])
    schema = ", ".join(f"pc{index + 1} double" for index in range(n_components))
    return map_points(tastes.points, lambda rows: rows.times(components).T, schema)
