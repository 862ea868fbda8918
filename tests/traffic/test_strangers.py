"""Tests for rating prediction for unknown (cold-start) users."""

from matinee.models import factors
from tests.support import create_dataframe, collect_sorted_rows, settings
from tests.traffic.support import NO_BROADCAST_SETTINGS, collect_shuffle_metrics


def test_movie_vectors_are_not_shuffled_for_unknown_users(spark, monkeypatch):
    monkeypatch.setattr(factors, "BROADCAST_MOVIES", 1)
    factors_expr = "array_repeat(0.125D, 64) AS factors"
    users = spark.range(2).selectExpr("id AS user_id", "3D AS user_mean", factors_expr)
    movies = spark.range(10).selectExpr(
        "id AS movie_id", "id AS n_train", "array_repeat(id / 64, 64) AS factors"
    )
    model = factors.FactorModel(
        users, movies, create_dataframe(spark, "factor int, sigma double", [])
    ).stored()
    with settings(spark, NO_BROADCAST_SETTINGS):
        predictions = model.predict(
            spark.range(1000).selectExpr("id div 10 AS user_id", "id % 10 AS movie_id")
        )
        assert (
            sum(shuffle.n_bytes for shuffle in collect_shuffle_metrics(predictions))
            < 1000 * 64 * 8 / 3
        )
    assert collect_sorted_rows(predictions) == [
        (user, movie, user < 2, 3 + movie / 8 if user < 2 else 3.5)
        for user in range(100)
        for movie in range(10)
    ]
