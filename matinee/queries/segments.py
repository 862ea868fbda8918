"""Queries that segment users by genre preference."""

from pyspark.sql import DataFrame, SparkSession

from matinee.models.segments import ELBOW_RANGE, SegmentModel, elbow_curve
from matinee.operators import taste
from matinee.operators.popularity import most_popular_within
from matinee.operators.taste import Tastes
from matinee.plans.serving import SEGMENTS, segment_audience
from matinee.plans.training import train_segment_model
from matinee.queries.runs import run_job, run_serving_job
from matinee.sources.scratch import keeps_only_result, materialise
from matinee.sources.tables import Tables


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating per genre, imputing missing values with the mean across other users."""
    return (
        _build_taste_profiles(spark, data_dir)
        .rows()
        .select("user_id", "genre", "n_ratings", "mean_rating")
    )


USER_GENRE_PROFILE_SQL = """
WITH rated AS (
    SELECT user_id, genre, count(*) AS n, avg(rating) AS mean
    FROM (SELECT user_id, rating, unnest(string_split(genres, '|')) AS genre
          FROM ratings JOIN movies USING (movie_id) WHERE genres != '(no genres listed)')
    GROUP BY ALL)
SELECT user_id, genre, coalesce(n, 0) AS n_ratings, coalesce(mean, avg(mean) OVER (PARTITION BY genre)) AS mean_rating
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM rated), (SELECT DISTINCT genre FROM rated))
LEFT JOIN rated USING (user_id, genre)"""


def standardised_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the taste profiles to z-scores so that no genre dominates distance calculations."""
    return (
        _build_taste_profiles(spark, data_dir)
        .rows()
        .select("user_id", "genre", "genre_mean", "genre_std", "z")
    )


STANDARDISED_PROFILE_SQL = f"""
SELECT user_id, genre, genre_mean, IF(deviation < 1e-9, 0, deviation) AS genre_std,
       IF(genre_std = 0 OR abs(mean_rating - genre_mean) < 1e-9, 0, (mean_rating - genre_mean) / genre_std) AS z
FROM (SELECT *, avg(mean_rating) OVER (PARTITION BY genre) AS genre_mean,
             stddev_pop(mean_rating) OVER (PARTITION BY genre) AS deviation
      FROM ({USER_GENRE_PROFILE_SQL}))"""


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five taste segments, save the model, and return each user's segment."""
    return run_job(train_segment_model, Tables(spark, data_dir)).read("segments")


@keeps_only_result
def segment_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve of within-cluster dispersion for 2 to 10 segments, to choose the segment count."""
    return elbow_curve(_build_taste_profiles(spark, data_dir), ELBOW_RANGE)


@keeps_only_result
def describe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and its genre preferences relative to all users."""
    profiles = _build_taste_profiles(spark, data_dir)
    return taste.describe_segments(
        profiles, SegmentModel.fit(profiles).assign(profiles)
    )


@keeps_only_result
def segment_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies per segment, for cold-start users with little history."""
    tables = Tables(spark, data_dir)
    profiles = _build_taste_profiles(spark, data_dir)
    segments = materialise(
        SegmentModel.fit(profiles).assign(profiles).select("user_id", "segment")
    )
    top_movies = most_popular_within(
        tables["ratings"].join(segments, "user_id"), tables["movies"], "segment"
    )
    return top_movies.select(
        "segment",
        "rank",
        "movie_id",
        "title",
        "vote_count",
        "avg_rating",
        "weighted_score",
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each audience user to a saved segment, taking feed ratings into account, without refitting."""
    return run_serving_job(segment_audience, Tables(spark, data_dir), SEGMENTS).read(
        "segments"
    )


@keeps_only_result
def taste_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each user's taste profile onto two dimensions."""
    return taste.taste_projection(_build_taste_profiles(spark, data_dir))


def _build_taste_profiles(spark: SparkSession, data_dir: str) -> Tastes:
    tables = Tables(spark, data_dir)
    return Tastes.measure(tables["ratings"], tables["movies"])
