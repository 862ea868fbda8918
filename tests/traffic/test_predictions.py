"""Tests for rating prediction with many user-movie pairs per user."""

import numpy as np

from matinee.models import factors
from matinee.operators import movie_space, panels
from tests.support import (
    create_dataframe,
    create_ratings_dataframe,
    collect_sorted_rows,
    settings,
)
from tests.traffic.support import NO_BROADCAST_SETTINGS, collect_shuffle_metrics


def predictions(spark):
    """Predict all user-movie pairs for 20 known users and 30 known movies, plus one unknown user and movie."""
    users = spark.range(20).selectExpr(
        "id AS user_id", "1L AS n_train", "1D AS user_mean", "array(id / 16) AS factors"
    )
    movies = spark.range(30).selectExpr(
        "id AS movie_id", "id % 7 AS n_train", "array(id / 16) AS factors"
    )
    model = factors.FactorModel(
        users, movies, create_dataframe(spark, "factor int, sigma double", [(1, 1.0)])
    )
    return model.predict(
        spark.range(21 * 31).selectExpr("id div 31 AS user_id", "id % 31 AS movie_id")
    )


def test_user_vectors_are_shuffled_once_per_user(spark):
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            sum(
                shuffle.n_rows
                for shuffle in collect_shuffle_metrics(predictions(spark))
                if "user_factors" in shuffle.columns
            )
            == 20
        )


def test_predictions_are_consistent_for_broadcast_and_non_broadcast_movies(
    spark, monkeypatch
):
    monkeypatch.setattr(factors, "BROADCAST_MOVIES", 10)
    assert collect_sorted_rows(predictions(spark)) == [
        (
            (user, movie, True, 1 + user * movie / 256)
            if user < 20 and movie < 30
            else (user, movie, False, 3.5)
        )
        for user in range(21)
        for movie in range(31)
    ]


def test_large_model_predicts_without_shuffling_bucketed_user_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(panels, "RATINGS_PER_PANEL", (100, 100))
    rating_matrix = np.random.default_rng(6).integers(1, 11, (50, 6)) / 2
    ratings = create_ratings_dataframe(
        spark, ((*index, rating) for index, rating in np.ndenumerate(rating_matrix))
    )
    model = factors.FactorModel.fit(ratings).stored()
    with settings(spark, NO_BROADCAST_SETTINGS):
        predicted = model.predict(ratings)
        assert not any(
            "user_factors" in shuffle.columns
            for shuffle in collect_shuffle_metrics(predicted)
        )
    assert len(model.users.inputFiles()) == model.layout.n_buckets == 3
    np.testing.assert_allclose(
        [row[-1] for row in collect_sorted_rows(predicted)],
        rating_matrix.ravel(),
        atol=1e-9,
    )
