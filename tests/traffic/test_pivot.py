"""Tests for pivoting sparse ratings into a wide table."""

from matinee.operators.interactions import pivot_ratings
from tests.support import create_ratings_dataframe, collect_sorted_rows
from tests.traffic.support import collect_shuffle_metrics


def test_pivot_does_not_shuffle_empty_cells(spark):
    pivoted = pivot_ratings(
        create_ratings_dataframe(spark, ((user, user - 5, 4.5) for user in range(100))),
        range(-5, 55),
    )
    assert collect_sorted_rows(pivoted) == [
        (user, int(user < 60), *(4.5 * (i == user) for i in range(60)))
        for user in range(100)
    ]
    assert (
        sum(shuffle.n_bytes for shuffle in collect_shuffle_metrics(pivoted)) < 100 * 60
    )
