"""Tests for reconstructing a small block of a large rating matrix."""

from matinee.models import factors
from tests.support import create_dataframe, collect_sorted_rows, settings
from tests.traffic.support import NO_BROADCAST_SETTINGS, collect_shuffle_metrics


def test_reconstruct_shuffles_only_requested_movie_vectors(spark, monkeypatch):
    monkeypatch.setattr(factors, "BROADCAST_MOVIES", 1)
    users = spark.range(2).selectExpr(
        "id AS user_id", "3D AS user_mean", "array(id / 2) AS factors"
    )
    movies = spark.range(500).selectExpr(
        "id AS movie_id", "id AS n_train", "array(id / 8) AS factors"
    )
    model = factors.FactorModel(
        users, movies, create_dataframe(spark, "factor int, sigma double", [])
    )
    block = model.reconstruct(
        spark.range(12).selectExpr("id div 4 AS user_id", "id % 4 * 200 AS movie_id")
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            sum(
                shuffle.n_rows
                for shuffle in collect_shuffle_metrics(block)
                if "rare_factors" in shuffle.columns
            )
            <= 12 + 3
        )
    assert collect_sorted_rows(block) == [
        (user, movie, 3 + user * movie / 16)
        for user in range(2)
        for movie in (0, 200, 400)
    ]
