"""Tests for aggregating genre preferences when the input ratings are not clustered by user."""

from matinee.operators import taste
from tests.support import create_dataframe, collect_sorted_rows


def test_user_genre_group_count_per_task_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(taste, "NARROW_ROWS_PER_TASK", (100, 100))
    ratings = spark.range(1200).selectExpr(
        "id % 600 AS user_id", "id div 600 AS movie_id", "2D + id div 600 AS rating"
    )
    movies = create_dataframe(
        spark, "movies", [(0, "One", "Drama"), (1, "Other", "Drama|Farce")]
    )
    genre_stats = taste.Tastes.measure(ratings, movies).rated
    assert collect_sorted_rows(genre_stats) == [
        (user, *stats)
        for user in range(600)
        for stats in (("Drama", 2, 2.5), ("Farce", 1, 3.0))
    ]
    assert (
        max(n for _, n in genre_stats.groupBy("_metadata.file_name").count().collect())
        < 140
    )
