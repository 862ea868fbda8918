"""Table profiling and data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from matinee.functions.columns import parse_exprs
from matinee.functions.ratings import MAX_RATING, MIN_RATING, is_valid_rating
from matinee.functions.text import NO_GENRES
from matinee.operators.joins import union_by_name


class DataQualityError(ValueError):
    """Raised when input fails a data quality check in strict mode."""


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its data type, null count, and the table's row and duplicate counts."""
    return union_by_name(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats_sql = ", ".join(
        f"""named_struct('column_name', '{column}', 'data_type', '{data_type}',
                         'n_nulls', coalesce(sum(_copies) FILTER (WHERE `{column}` IS NULL), 0))"""
        for column, data_type in df.dtypes
    )
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS n_rows",
            "count(*) AS n_distinct",
            f"array({column_stats_sql}) AS columns",
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "inline(columns)",
            "n_rows",
            "n_rows - n_distinct AS duplicate_rows",
        )
        .select(
            "table_name",
            "column_name",
            "data_type",
            "n_rows",
            "duplicate_rows",
            "n_nulls",
        )
    )


def domain_checks(
    ratings: DataFrame,
    rating_feed: DataFrame,
    movies: DataFrame,
    user_tags: DataFrame,
    movie_links: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Count rows with an out-of-range rating, no genre, or a movie id missing from the catalogue.

    In strict mode, raise `DataQualityError` if `ratings` contains an out-of-range rating.
    """
    if strict:
        require_ratings_on_scale(ratings)
    return union_by_name(
        [
            _range_check("ratings_range", ratings),
            _range_check("feed_range", rating_feed),
            movies.agg(*_check_result_columns("no_genre", col("genres") == NO_GENRES)),
            _referential_integrity_check("ratings_unlisted", ratings, movies),
            _referential_integrity_check("tags_unlisted", user_tags, movies),
            _referential_integrity_check("links_unlisted", movie_links, movies),
        ]
    )


def require_ratings_on_scale(ratings: DataFrame) -> None:
    """Raise `DataQualityError` if any rating is out of range."""
    n_failed = ratings.filter(~is_valid_rating()).count()
    if n_failed:
        raise DataQualityError(
            f"{n_failed} ratings lie outside {MIN_RATING}..{MAX_RATING}."
        )


def _check_result_columns(check_name: str, is_invalid: Column) -> list[Column]:
    return [
        *parse_exprs(f"'{check_name}' AS check_name", "count(*) AS n_checked"),
        count_if(is_invalid).alias("n_failed"),
    ]


def _range_check(check_name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        *_check_result_columns(check_name, ~is_valid_rating()),
        *parse_exprs("min(rating) AS min_rating", "max(rating) AS max_rating"),
    )


def _referential_integrity_check(
    check_name: str, df: DataFrame, movies: DataFrame
) -> DataFrame:
    counts_by_movie = df.groupBy("movie_id").agg(count("*").alias("n"))
    return counts_by_movie.join(
        movies.selectExpr("movie_id", "true AS listed"), "movie_id", "left"
    ).selectExpr(
        f"'{check_name}' AS check_name",
        "coalesce(sum(n), 0) AS n_checked",
        "coalesce(sum(n) FILTER (WHERE listed IS NULL), 0) AS n_failed",
    )
