"""Prepare ratings for modelling: minimum-support filters, train/test splits and the user-movie matrix."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, count, desc, expr, when

from matinee.functions.columns import parse_exprs
from matinee.functions.hashing import DEFAULT_SEED, shuffle_key, uniform_draw
from matinee.functions.ratings import LIKED_RATING, is_liked
from matinee.operators.joins import skew_join, with_totals
from matinee.operators.profiling import activity_counts
from matinee.operators.ranking import top_overall, top_per_group, with_row_number
from matinee.operators.tasks import NARROW_ROWS_PER_TASK, task_count
from matinee.session import run_concurrently
from matinee.sources.scratch import materialise

USER_MOVIE_KEYS = ["user_id", "movie_id"]
MIN_USER_RATINGS = 20
MIN_MOVIE_RATINGS = 10
TEST_FRACTION = 0.2
# If all of a user's ratings are equal, use that value directly to avoid floating-point summation error.
USER_MEAN = "IF(min(rating) = max(rating), min(rating), avg(rating)) AS user_mean"


class InteractionMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with contiguous user and movie indices."""

    entries: DataFrame
    user_index: DataFrame
    movie_index: DataFrame


def min_support_filter(
    ratings: DataFrame,
    min_user_ratings: int = MIN_USER_RATINGS,
    min_movie_ratings: int = MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Keep ratings whose user and movie both meet their minimum rating count in the unfiltered input."""

    def get_frequent_ids(key: str, min_count: int) -> DataFrame:
        return materialise(
            ratings.groupBy(key).count().filter(f"count >= {min_count}").select(key)
        )

    min_counts = {"user_id": min_user_ratings, "movie_id": min_movie_ratings}
    count_jobs = [
        partial(get_frequent_ids, key, min_count)
        for key, min_count in min_counts.items()
        if min_count > 1
    ]
    filtered = ratings
    for ids in run_concurrently(ratings.sparkSession, *count_jobs):
        filtered = filtered.join(ids, ids.columns, "left_semi")
    return filtered.select(*ratings.columns)


def filter_k_core(
    ratings: DataFrame,
    min_user_ratings: int = MIN_USER_RATINGS,
    min_movie_ratings: int = MIN_MOVIE_RATINGS,
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum rating count.

    The result includes the user and movie counts within that subset. Users and movies below their threshold are
    removed iteratively until none remain. Each iteration materialises only the counts per id; the ratings are
    scanned but never rewritten.
    """
    has_support = expr(
        f"n_ratings >= IF(side = 'user', {min_user_ratings}, {min_movie_ratings})"
    )

    def join_counts(counts: DataFrame) -> DataFrame:
        users = counts.filter("side = 'user'").selectExpr(
            "id AS user_id", "n_ratings AS user_ratings"
        )
        movies = counts.filter("side = 'movie'").selectExpr(
            "id AS movie_id", "n_ratings AS movie_ratings"
        )
        return ratings.join(users, "user_id").join(movies, "movie_id")

    counts = materialise(activity_counts(ratings))
    while not counts.filter(~has_support).isEmpty():
        counts = materialise(activity_counts(join_counts(counts.filter(has_support))))
    return join_counts(counts).select(
        *USER_MOVIE_KEYS, "rating", "user_ratings", "movie_ratings"
    )


def train_test_split(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split` ('train' or 'test') by hashing the user and movie ids, so assignments are stable as data grows."""
    return ratings.withColumn(
        "split",
        when(uniform_draw(seed, *USER_MOVIE_KEYS) < test_fraction, "test").otherwise(
            "train"
        ),
    )


def split_by_movie(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split` like `train_test_split`, but hold out entire movies for cold-start evaluation."""
    is_held_out = uniform_draw(f"{seed}:movie", "movie_id") < test_fraction
    return ratings.withColumn("split", when(is_held_out, "test").otherwise("train"))


def leave_n_out(
    ratings: DataFrame,
    n: int = 5,
    min_liked: int = 2,
    threshold: float = LIKED_RATING,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `held_out`, flagging up to `n` randomly sampled liked movies per user with at least `min_liked` likes."""
    liked = ratings.filter(is_liked(threshold=threshold)).select(*USER_MOVIE_KEYS)
    sampled = top_per_group(
        liked,
        ["user_id"],
        [shuffle_key(f"{seed}:holdout", *USER_MOVIE_KEYS), "movie_id"],
        max(n, min_liked),
    )
    held_out = (
        sampled.withColumn("n_drawn", count("*").over(Window.partitionBy("user_id")))
        .filter(f"n_drawn >= {min_liked} AND rank <= {n}")
        .selectExpr(*USER_MOVIE_KEYS, "true AS held_out")
    )
    return ratings.join(held_out, USER_MOVIE_KEYS, "left").fillna({"held_out": False})


def user_means(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count and mean rating as (user_id, n_ratings, user_mean)."""
    return ratings.groupBy("user_id").agg(
        *parse_exprs("count(*) AS n_ratings", USER_MEAN)
    )


def mean_centre(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Subtract each user's mean rating to remove user bias, returning (user_id, movie_id, user_mean, centred)."""
    means = user_means(ratings) if means is None else means
    return skew_join(
        ratings, means.select("user_id", "user_mean"), "user_id"
    ).selectExpr(*USER_MOVIE_KEYS, "user_mean", "rating - user_mean AS centred")


def interaction_matrix(ratings: DataFrame) -> InteractionMatrix:
    """Index users and movies from 0 in id order, and add the row and column index to each rating."""
    users = with_row_number(
        ratings.select("user_id").distinct(), ["user_id"], "user_index"
    )
    movies = with_row_number(
        ratings.select("movie_id").distinct(), ["movie_id"], "movie_index"
    )
    entries = ratings.join(users, "user_id").join(movies, "movie_id")
    return InteractionMatrix(
        entries.select(*USER_MOVIE_KEYS, "user_index", "movie_index", "rating"),
        users,
        movies,
    )


def occupancy_tiles(matrix: InteractionMatrix, size: int = 200) -> DataFrame:
    """Compute the density of each `size` by `size` tile of the matrix. Empty tiles are omitted."""
    tile_exprs = (
        f"user_index div {size} AS tile_row",
        f"movie_index div {size} AS tile_col",
    )
    cells = materialise(matrix.entries.selectExpr(*tile_exprs))
    # A large matrix has almost one tile per entry, so partial aggregation before the shuffle would only waste memory.
    n_tasks = task_count(cells.sparkSession, cells.count(), *NARROW_ROWS_PER_TASK)
    by_tile = cells.repartition(n_tasks, *cells.columns).groupBy(*cells.columns)
    shape = matrix.user_index.selectExpr(
        "count(*) AS n_users"
    ), matrix.movie_index.selectExpr("count(*) AS n_movies")
    n_cells_expr = f"least({size}, n_users - tile_row * {size}) * least({size}, n_movies - tile_col * {size})"
    return with_totals(by_tile.agg(count("*").alias("n_filled")), *shape).selectExpr(
        "tile_row",
        "tile_col",
        "n_filled",
        f"{n_cells_expr} AS n_cells",
        f"n_filled / ({n_cells_expr}) AS density",
    )


def dense_core(
    ratings: DataFrame, n_users: int = 100, n_movies: int = 500
) -> DataFrame:
    """Filter ratings to the `n_users` most active users and the `n_movies` most rated movies."""
    core = ratings
    for key, n in (("user_id", n_users), ("movie_id", n_movies)):
        core = core.join(broadcast(most_active(ratings, key, n)), key, "left_semi")
    return core.select(*ratings.columns)


def dense_core_cells(
    ratings: DataFrame, n_users: int = 100, n_movies: int = 500
) -> DataFrame:
    """Return all user-movie pairs in the dense core (at most `n_users` by `n_movies`). `rating` is null if unrated."""
    core = materialise(
        dense_core(ratings, n_users, n_movies).select(*USER_MOVIE_KEYS, "rating")
    )
    movie_ids = core.selectExpr("collect_set(movie_id) AS movie_ids")
    user_movies = with_totals(core.select("user_id").distinct(), movie_ids)
    return user_movies.selectExpr("user_id", "explode(movie_ids) AS movie_id").join(
        core, USER_MOVIE_KEYS, "left"
    )


def pivot_ratings(ratings: DataFrame, movie_ids: Sequence[int]) -> DataFrame:
    """Pivot ratings to one row per user and one column per given movie, named by its id.

    All users are included and missing ratings are filled with 0. `n_rated` counts the given movies each user rated.
    """
    masked = ratings.withColumn(
        "movie_id", when(col("movie_id").isin(list(movie_ids)), col("movie_id"))
    )
    # Expand to columns only after the final aggregation, which would otherwise buffer every column for every user.
    entries_expr = "collect_list(struct(movie_id, rating)) FILTER (WHERE movie_id IS NOT NULL AND rating IS NOT NULL)"
    pivot_exprs = (
        f"coalesce(cells[{movie_id}L], 0) AS `{movie_id}`" for movie_id in movie_ids
    )
    return (
        masked.repartition(
            task_count(ratings.sparkSession, ratings.count(), *NARROW_ROWS_PER_TASK),
            "user_id",
        )
        .groupBy(*USER_MOVIE_KEYS)
        .agg(avg("rating").alias("rating"))
        .groupBy("user_id")
        .agg(expr(f"map_from_entries({entries_expr}) AS cells"))
        .selectExpr("user_id", "size(cells) AS n_rated", *pivot_exprs)
    )


def most_active(ratings: DataFrame, key: str, n: int) -> DataFrame:
    """Return the `n` values of `key` with the most ratings, breaking ties by ascending `key`."""
    return top_overall(ratings.groupBy(key).count(), [desc("count"), key], n).select(
        key
    )


def top_rated_per_user(ratings: DataFrame, n: int) -> DataFrame:
    """Return each user's `n` highest-rated movies with their `rank`, breaking ties by ascending movie id."""
    return top_per_group(ratings, ["user_id"], [desc("rating"), "movie_id"], n)


def user_history(
    ratings: DataFrame, movies: DataFrame, n: int = 5, threshold: float = LIKED_RATING
) -> DataFrame:
    """Return each user's top `n` liked movies in the catalogue, with their titles."""
    liked = ratings.filter(is_liked(threshold=threshold)).join(
        movies.select("movie_id", "title"), "movie_id"
    )
    return top_rated_per_user(liked, n).select(
        "user_id", "rank", "movie_id", "title", "rating"
    )
