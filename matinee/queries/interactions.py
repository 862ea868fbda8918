"""Queries that prepare ratings for modelling."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import interactions
from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.tasks import repartition_small_input
from matinee.plans.training import encode_ratings, write_rating_pivot
from matinee.queries.runs import run_job
from matinee.sources.tables import Tables


def min_support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to users with at least 20 ratings and movies with at least 10."""
    return interactions.min_support_filter(Tables(spark, data_dir)["ratings"])


MIN_SUPPORT_FILTER_SQL = """
SELECT * FROM ratings
QUALIFY count(*) OVER (PARTITION BY user_id) >= 20 AND count(*) OVER (PARTITION BY movie_id) >= 10"""


def stable_support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply k-core filtering: repeat the support filter until every remaining user and movie meets its threshold."""
    return interactions.filter_k_core(Tables(spark, data_dir)["ratings"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings deterministically into about 80% train and 20% test."""
    return interactions.train_test_split(
        repartition_small_input(Tables(spark, data_dir)["ratings"], *USER_MOVIE_KEYS)
    )


TRAIN_TEST_SPLIT_SQL = """
SELECT *, IF(('0x' || left(md5('42:' || user_id || ':' || movie_id), 8))::BIGINT / 4294967296 < 0.2, 'test', 'train')
          AS split
FROM ratings"""


def leave_n_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out up to five liked movies per user as ground truth for ranking evaluation."""
    return interactions.leave_n_out(Tables(spark, data_dir)["ratings"].drop("ts"))


LEAVE_N_OUT_SQL = """
SELECT user_id, movie_id, rating,
       rating >= 4 AND count(*) OVER (PARTITION BY user_id, rating >= 4) >= 2
       AND row_number() OVER (PARTITION BY user_id, rating >= 4
                              ORDER BY md5('42:holdout:' || user_id || ':' || movie_id), movie_id) <= 5 AS held_out
FROM ratings"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ratings as a sparse matrix with contiguous row and column indices, and return its entries."""
    return run_job(encode_ratings, Tables(spark, data_dir)).read("entries")


INTERACTION_MATRIX_SQL = """
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, rating
FROM ratings"""


def matrix_occupancy_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of the user-movie matrix in 200 x 200 tiles."""
    return interactions.occupancy_tiles(
        interactions.interaction_matrix(Tables(spark, data_dir)["ratings"])
    )


MATRIX_OCCUPANCY_TILES_SQL = f"""
WITH cells AS (SELECT *, user_index // 200 AS tile_row, movie_index // 200 AS tile_col FROM ({INTERACTION_MATRIX_SQL}))
SELECT tile_row, tile_col, count(*) AS n_filled, height * width AS n_cells, count(*) / (height * width) AS density
FROM cells
JOIN (SELECT tile_row, count(DISTINCT user_id) AS height FROM cells GROUP BY 1) USING (tile_row)
JOIN (SELECT tile_col, count(DISTINCT movie_id) AS width FROM cells GROUP BY 1) USING (tile_col)
GROUP BY tile_row, tile_col, height, width"""


def mean_centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the user's mean rating from each rating."""
    return interactions.mean_centre(Tables(spark, data_dir)["ratings"])


MEAN_CENTRED_RATINGS_SQL = """
SELECT user_id, movie_id, avg(rating) OVER (PARTITION BY user_id) AS user_mean, rating - user_mean AS centred
FROM ratings"""


def dense_core_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense matrix of the 100 most active users by the 500 most rated movies, with 0 for missing ratings."""
    cells = interactions.dense_core_cells(Tables(spark, data_dir)["ratings"])
    return cells.selectExpr(
        *USER_MOVIE_KEYS, "coalesce(rating, 0) AS rating", "rating IS NOT NULL AS rated"
    )


DENSE_CORE_MATRIX_SQL = """
WITH core AS (
    SELECT * FROM ratings
    WHERE user_id IN (SELECT user_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 100)
      AND movie_id IN (SELECT movie_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, movie_id LIMIT 500))
SELECT user_id, movie_id, coalesce(core.rating, 0) AS rating, core.rating IS NOT NULL AS rated
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM core), (SELECT DISTINCT movie_id FROM core))
LEFT JOIN core USING (user_id, movie_id)"""


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five liked titles by rating."""
    tables = Tables(spark, data_dir)
    return interactions.user_history(tables["ratings"], tables["movies"])


USER_HISTORY_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INT AS rank,
       movie_id, title, rating
FROM ratings JOIN movies USING (movie_id) WHERE rating >= 4 QUALIFY rank <= 5"""


def rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pivot table of ratings for the 500 most rated movies and read it back as one array per user."""
    pivoted = run_job(write_rating_pivot, Tables(spark, data_dir)).read("pivot")
    return pivoted.selectExpr(
        "user_id",
        "n_rated",
        "CAST(array(* EXCEPT (user_id, n_rated)) AS array<double>) AS cells",
    )


RATING_PIVOT_SQL = """
SELECT user_id, count(rating)::INT AS n_rated, list(coalesce(rating, 0) ORDER BY movie_id) AS cells
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM ratings),
                    (SELECT movie_id FROM ratings GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 500))
LEFT JOIN ratings USING (user_id, movie_id) GROUP BY user_id"""
