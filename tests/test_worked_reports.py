"""Check reports against hand-computed results to catch logic errors shared by a query and its reference SQL."""

import pytest

from matinee.queries import interactions, monitoring, profiling
from tests.support import collect_sorted_rows, write_tables

MARCH, JUNE = 60 * 86_400, 160 * 86_400


def make_impression(
    list_id: int, slot: int, user_id: int | None, movie_id: int, arm: str | None = None
) -> tuple:
    return (
        list_id,
        slot,
        None,
        user_id,
        movie_id,
        "hybrid",
        arm and "trial",
        arm,
        *[None] * 6,
    )


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """User 1 rates movies 1-7 and an uncatalogued movie in January 1970.

    User 2 rates two movies in March, and user 3 rates one in June.
    """
    titles = ["Twin", "Twin", "b", "B", "C", "D", "E", "Unrated"]
    genres = [
        "Drama|IMAX",
        " Drama |Drama",
        "(no genres listed)",
        "drama",
        "War|",
        "War",
        "War",
        "IMAX",
    ]
    ratings = [
        (1, movie, rating, 0)
        for movie, rating in zip([1, 2, 3, 4, 5, 6, 7, 0], [4, 4, 5, 4, 4.5, 4, 3.5, 5])
    ]
    impressions = [
        make_impression(10, 1, 1, 1, "A"),
        make_impression(10, 1, 1, 1, "A"),
        make_impression(10, 2, 1, 2, "A"),
        make_impression(10, 3, 1, 7, "A"),
    ]
    impressions += [
        make_impression(11, 1, 2, 1, "A"),
        make_impression(11, 2, 2, 8, "A"),
        make_impression(12, 1, 3, 1, "B"),
        make_impression(13, 1, None, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        movies=zip(range(1, 9), titles, genres),
        ratings=[*ratings, (2, 1, 1, MARCH), (2, 2, 2, MARCH), (3, 1, 4, JUNE)],
        served_cards=[
            *impressions,
            make_impression(14, 10, 1, 3),
            make_impression(14, 11, 1, 4),
        ],
    )


def test_most_rated_titles_merges_duplicates_and_breaks_ties_by_code_point(
    spark, tables
):
    expected = [
        (1, "Twin", 5, 3.0),
        (2, "B", 1, 4.0),
        (3, "C", 1, 4.5),
        (4, "D", 1, 4.0),
        (5, "E", 1, 3.5),
    ]
    assert collect_sorted_rows(profiling.most_rated_titles(spark, tables)) == [
        *expected,
        (6, "b", 1, 5.0),
    ]


def test_genre_frequency_trims_names_and_counts_every_occurrence(spark, tables):
    expected = [
        ("", 1, 4),
        ("Drama", 3, 1),
        ("IMAX", 2, 3),
        ("War", 3, 2),
        ("drama", 1, 5),
    ]
    assert collect_sorted_rows(profiling.genre_frequency(spark, tables)) == expected


def test_activity_summary_reports_user_and_movie_stats(spark, tables):
    movie_stats, user_stats = collect_sorted_rows(
        profiling.activity_summary(spark, tables)
    )
    assert movie_stats == ("movie", 8, 1, 1.0, 11 / 8, 1.25, 3, 6, 75.0, 100.0)
    assert user_stats == (
        "user",
        3,
        1,
        2.0,
        pytest.approx(11 / 3),
        5.0,
        8,
        1,
        pytest.approx(100 / 3),
        100.0,
    )


def test_activity_span_reports_first_last_and_busiest_month(spark, tables):
    assert collect_sorted_rows(profiling.activity_span(spark, tables)) == [
        ("1970-01", "1970-06", "1970-01", 8)
    ]


def test_user_history_returns_top_five_liked_catalogue_movies(spark, tables):
    actual = collect_sorted_rows(
        interactions.user_history(spark, tables), "user_id", "rank", "movie_id"
    )
    assert actual == [(1, 1, 3), (1, 2, 5), (1, 3, 1), (1, 4, 2), (1, 5, 4), (3, 1, 1)]


def test_precision_of_served_lists(spark, tables):
    actual = collect_sorted_rows(
        monitoring.served_list_precision(spark, tables),
        "list_id",
        "n_cards",
        "hits",
        "precision_at_10",
    )
    assert actual == [
        (10, 3, 2, 0.2),
        (11, 2, 0, 0.0),
        (12, 1, 1, 0.1),
        (14, 1, 1, 0.1),
    ]


def test_each_arm_is_binned_over_its_own_range(spark, tables):
    bins = collect_sorted_rows(
        monitoring.experiment_histogram(spark, tables),
        "arm",
        "bin",
        "bin_start",
        "bin_end",
        "n_users",
    )
    assert len(bins) == 40
    assert [row for row in bins if row[4]] == [
        ("A", 0, 0, 0.01, 1),
        ("A", 19, 0.19, 0.2, 1),
        ("B", 10, 0.1, 0.15, 1),
    ]
