"""Tests for catalogues too large to broadcast. Thresholds are lowered so small test data exercises these code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from matinee.kernels import cosine, inner_product
from matinee.models.factors import FactorModel
from matinee.operators import (
    blocks,
    movie_space,
    neighbours,
    products,
    retrieval,
    svd,
    tasks,
)
from matinee.operators.blocks import explode_lists
from matinee.operators.popularity import most_popular_unrated, popularity_ranking
from matinee.operators.ranking import with_row_number, with_running_count
from matinee.queries import content
from matinee.queries.runs import build_content_model
from matinee.sources.tables import Tables
from tests.brute_force import DenseSVD, best, rms
from tests.support import (
    to_arrow_table,
    count_scored,
    to_pandas,
    create_dataframe,
    create_ratings_dataframe,
    collect_sorted_rows,
    settings,
)

MOVIE_VECTORS_SCHEMA = "movie_id bigint, factors array<double>"
USER_VECTORS_SCHEMA = "user_id bigint, user_mean double, factors array<double>"
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


def generate_low_rank_ratings(n_users: int, n_movies: int) -> pd.DataFrame:
    """Generate noisy ratings from four latent factors. One user rates every movie and every user rates the first movie."""
    rng = np.random.default_rng(1)
    true_ratings = (
        3 + rng.normal(size=(n_users, 4)) @ rng.normal(size=(4, n_movies)) / 2
    )
    is_rated = rng.random(true_ratings.shape) < 0.06
    is_rated[0] = is_rated[:, 0] = True
    users, movies = np.nonzero(is_rated)
    ratings = np.clip(
        np.round(2 * true_ratings[is_rated] + rng.normal(size=len(users))) / 2, 0.5, 5
    )
    return pd.DataFrame(
        {"user_id": users * 2**33, "movie_id": movies * 7 - 50, "rating": ratings}
    )


def assert_matches_dense_decomposition(
    spark, ratings: pd.DataFrame, rank: int, initial_factors=None
) -> np.ndarray:
    """Assert that the fitted model matches a dense SVD and return its mean-centred reconstruction."""
    expected = DenseSVD(ratings, rank)
    model = FactorModel.fit(
        create_ratings_dataframe(spark, ratings.itertuples(index=False)),
        rank,
        guess=initial_factors,
    )
    users = to_pandas(model.users).sort_values("user_id")
    movies = to_pandas(model.movies).sort_values("movie_id")
    movie_factors = np.stack(movies.factors)
    np.testing.assert_allclose(
        to_pandas(model.spectrum).sigma, expected.sigma, rtol=1e-4
    )
    np.testing.assert_allclose(
        movie_factors.T @ movie_factors, np.eye(len(expected.sigma)), atol=1e-9
    )
    assert (
        rms(
            users.user_mean.to_numpy()[:, None]
            + np.stack(users.factors) @ movie_factors.T
            - expected.cells
        )
        < 1e-3
    )
    assert users.n_train.sum() == movies.n_train.sum() == len(ratings)
    return np.stack(users.factors) @ movie_factors.T


@pytest.mark.parametrize(
    ("n_users", "rank"), [(1200, 100), (30, 100)], ids=["truncated", "rank-deficient"]
)
def test_iterative_svd_matches_dense_svd(spark, n_users, rank):
    assert_matches_dense_decomposition(
        spark, generate_low_rank_ratings(n_users, 900), rank
    )


def test_svd_with_restarts_and_shuffle_aggregation(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_BASIS_BLOCKS", 3)
    monkeypatch.setattr(tasks, "MAX_FETCHED_CELLS", 0)
    assert_matches_dense_decomposition(spark, generate_low_rank_ratings(600, 700), 12)


def test_warm_start_reduces_passes_and_still_finds_new_factor(spark, caplog):
    ratings = generate_low_rank_ratings(600, 700)
    with caplog.at_level("INFO", svd.__name__):
        initial_factors = FactorModel.fit(
            create_ratings_dataframe(spark, ratings.itertuples(index=False)), 12
        ).movies
        assert_matches_dense_decomposition(spark, ratings[:-1], 12, initial_factors)
    baseline_passes, warm_start_passes = (
        record.args[1] for record in caplog.records if record.name == svd.__name__
    )
    assert warm_start_passes < baseline_passes

    # The new users and movies are disjoint from the existing ones, so the initial factors remain singular vectors.
    new_ratings = [
        (-1 - user, -99 - movie, 1.0 + 4 * ((user + movie) % 2))
        for user, movie in np.ndindex(14, 14)
    ]
    combined_ratings = pd.concat(
        [ratings, pd.DataFrame(new_ratings, columns=ratings.columns)]
    )
    assert_matches_dense_decomposition(spark, combined_ratings, 12, initial_factors)


def test_svd_with_distributed_movie_vectors_matches_broadcast(spark, monkeypatch):
    ratings = generate_low_rank_ratings(300, 250)
    broadcast_result = assert_matches_dense_decomposition(spark, ratings, 4)
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(products, "CELLS_PER_TILE", 100)
    np.testing.assert_allclose(
        assert_matches_dense_decomposition(spark, ratings, 4),
        broadcast_result,
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "limit", [0, movie_space.MAX_BROADCAST_CELLS], ids=["tables", "broadcast"]
)
def test_model_predicts_user_means_for_zero_variance_ratings(spark, monkeypatch, limit):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", limit)
    ratings = create_ratings_dataframe(spark, [(1, 1, 4), (1, 2, 4), (2, 3, 2)])
    model = FactorModel.fit(ratings)
    assert model.spectrum.isEmpty()
    assert collect_sorted_rows(model.best_unrated(ratings, 10)) == [
        (1, [3], [4.0]),
        (2, [1, 2], [2.0, 2.0]),
    ]


@pytest.mark.parametrize(
    "limit", [0, retrieval.MAX_BROADCAST_CELLS], ids=["blocks", "broadcast"]
)
def test_retrieval_with_norm_pruning_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(retrieval, "MAX_BROADCAST_CELLS", limit)
    monkeypatch.setattr(retrieval, "MOVIES_PER_BLOCK", 60)
    monkeypatch.setattr(inner_product, "MOVIES_PER_STEP", 25)
    monkeypatch.setattr(blocks, "VISITORS_PER_LANE", 30)
    for module in (retrieval, inner_product):
        monkeypatch.setattr(module, "TIE_BREAKERS", 42)
    rng = np.random.default_rng(2)
    movie_factors = (
        rng.normal(size=(500, 3)) / (1 + rng.permutation(500))[:, None] ** 0.7
    )
    # Force ties: a zero vector scores all movies equally, and a mean of 5 causes clipping at the maximum rating.
    user_factors = rng.normal(size=(90, 3)) * rng.choice([0, 1, 8], size=(90, 1))
    user_means = rng.choice([0.5, 3.0, 5.0], size=90)
    is_rated = rng.random((90, 500)) < rng.choice([0.0, 0.1, 0.99, 1.0], size=(90, 1))

    catalogue = create_dataframe(
        spark, MOVIE_VECTORS_SCHEMA, enumerate(movie_factors)
    ).selectExpr("*", "nullif(movie_id, 3) AS detail")
    recommendations = retrieval.MovieIndex(catalogue).best_unrated(
        create_dataframe(
            spark, USER_VECTORS_SCHEMA, zip(range(90), user_means, user_factors)
        ),
        create_dataframe(spark, PAIRS_SCHEMA, np.argwhere(is_rated)),
        10,
    )
    results_by_user = {user_id: rest for user_id, *rest in recommendations.collect()}
    for user_id, predicted in enumerate(
        np.clip(user_means[:, None] + user_factors @ movie_factors.T, 0.5, 5)
    ):
        movie_ids, scores, details = results_by_user.get(user_id, ([], [], []))
        assert movie_ids == best(
            {
                movie_id: predicted[movie_id]
                for movie_id in np.flatnonzero(~is_rated[user_id])
            },
            10,
        )
        assert scores == pytest.approx(predicted[movie_ids])
        assert details == [
            None if movie_id == 3 else movie_id for movie_id in movie_ids
        ]


@pytest.mark.parametrize("n_movies", [2_000, 40_000])
def test_approximate_retrieval_scores_far_fewer_pairs_than_exact_retrieval(
    spark, monkeypatch, n_movies
):
    n_scored = count_scored(
        spark, monkeypatch, inner_product.FactorBlock, "best_unrated"
    )
    rng = np.random.default_rng(5)
    movie_factors = (
        rng.normal(size=(n_movies, 10))
        / (1 + rng.permutation(n_movies))[:, None] ** 0.5
    )
    user_factors = rng.normal(size=(200, 10)) / 3
    index = retrieval.MovieIndex(
        create_dataframe(spark, MOVIE_VECTORS_SCHEMA, enumerate(movie_factors))
    )
    users = create_dataframe(
        spark,
        USER_VECTORS_SCHEMA,
        ((user_id, 3.0, factors) for user_id, factors in enumerate(user_factors)),
    )
    rated_pairs = create_dataframe(
        spark, PAIRS_SCHEMA, ((0, movie_id) for movie_id in range(n_movies - 3))
    )
    recommendations = collect_sorted_rows(
        index.best_unrated(users, rated_pairs, 10, approximate=True)
    )
    assert sorted(recommendations[0][1]) == list(range(n_movies - 3, n_movies))
    predicted = np.clip(3 + user_factors @ movie_factors.T, 0.5, 5)
    assert all(
        scores == pytest.approx(predicted[user_id, movie_ids])
        for user_id, movie_ids, scores in recommendations
    )
    assert (
        np.mean(
            [scores for *_, scores in recommendations[1:]]
            >= np.sort(predicted)[1:, [-10]] - 0.02
        )
        >= 0.95
    )

    n_approximate_pairs = n_scored.value
    index.best_unrated(users, rated_pairs, 10).collect()
    assert 0 < n_approximate_pairs < (n_scored.value - n_approximate_pairs) / 2


def test_approximate_retrieval_prunes_equal_norm_vectors_by_direction():
    rng = np.random.default_rng(7)
    movie_factors = (
        rng.normal(size=(8, 30))[rng.integers(8, size=4096)]
        + rng.normal(size=(4096, 30)) / 10
    )
    movie_factors /= np.linalg.norm(movie_factors, axis=1, keepdims=True)
    users = to_arrow_table(
        f"{USER_VECTORS_SCHEMA}, rated array<bigint>",
        ((user_id, 3.0, movie_factors[user_id], []) for user_id in range(100)),
    )
    catalogue = to_arrow_table(MOVIE_VECTORS_SCHEMA, enumerate(movie_factors))
    indexes = [
        inner_product.FactorBlock(catalogue, 10, approximate)
        for approximate in (False, True)
    ]
    exact_scores, approximate_scores = (
        np.array(index.best_unrated(users)["scores"].to_pylist()) for index in indexes
    )
    assert np.all(exact_scores - approximate_scores <= inner_product.SCORE_MARGIN)
    assert indexes[0].n_scored == 100 * 4096 > 4 * indexes[1].n_scored


@pytest.mark.parametrize(
    "limit", [0, retrieval.MAX_BROADCAST_CELLS], ids=["blocks", "broadcast"]
)
def test_approximate_retrieval_finds_movies_in_low_norm_clusters(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(retrieval, "MAX_BROADCAST_CELLS", limit)
    monkeypatch.setattr(retrieval, "MOVIES_PER_BLOCK", 300)
    rng = np.random.default_rng(6)
    # Six orthogonal movie clusters with progressively smaller vector norms.
    cluster_ids = np.arange(3000) % 6
    movie_factors = (
        np.eye(6)[cluster_ids] * (rng.random(3000) / (1 + cluster_ids))[:, None]
    )
    user_factors = np.eye(6)[np.arange(60) % 6] * rng.choice(
        [0.01, 0.1, 1.5], size=(60, 1)
    )
    is_rated = rng.random((60, 3000)) < 0.02

    users = create_dataframe(
        spark,
        USER_VECTORS_SCHEMA,
        ((user_id, 3.0, factors) for user_id, factors in enumerate(user_factors)),
    )
    catalogue = create_dataframe(spark, MOVIE_VECTORS_SCHEMA, enumerate(movie_factors))
    rated_pairs = create_dataframe(spark, PAIRS_SCHEMA, np.argwhere(is_rated))
    recommendations = collect_sorted_rows(
        retrieval.MovieIndex(catalogue).best_unrated(
            users, rated_pairs, 10, approximate=True
        )
    )
    predicted = np.where(is_rated, 0, 3 + user_factors @ movie_factors.T)
    assert len(recommendations) == len(user_factors)
    for user_id, movie_ids, scores in recommendations:
        assert len(set(movie_ids)) == 10 and scores == pytest.approx(
            predicted[user_id, movie_ids]
        )
        assert np.all(np.sort(predicted[user_id])[:-11:-1] - scores <= 0.015)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_MOVIES", 0)
    monkeypatch.setattr(neighbours, "BLOCK_BITS", 4)
    monkeypatch.setattr(neighbours, "MIN_SPAN", 16)
    monkeypatch.setattr(neighbours, "SPAN_EFFORT", 1)
    monkeypatch.setattr(cosine, "MOVIES_PER_CLUSTER", 5)
    monkeypatch.setattr(blocks, "VISITORS_PER_LANE", 100)


def test_neighbours_of_many_duplicate_movies_break_ties_by_lowest_id(
    spark, tmp_path, small_blocks
):
    movies = create_dataframe(
        spark, "movies", [(movie_id, "Same (2000)", "Drama") for movie_id in range(600)]
    )
    neighbour_lists = build_content_model(
        Tables(spark, tmp_path, movies=movies)
    ).neighbours(3)
    expected_neighbours = [
        [movie_id for movie_id in range(4) if movie_id != seed_id][:3]
        for seed_id in range(600)
    ]
    assert collect_sorted_rows(neighbour_lists) == [
        (seed_id, movies, [1.0] * 3)
        for seed_id, movies in enumerate(expected_neighbours)
    ]
    assert explode_lists(neighbour_lists, "similarity").count() == 1800


def test_heavy_user_gets_remaining_unrated_movies(spark):
    unrated_ids = [63, 64, 320, 699]
    full_catalogue_ratings = [(1, movie_id, 3) for movie_id in range(700)]
    ratings = create_ratings_dataframe(
        spark,
        full_catalogue_ratings
        + [(2, movie_id, 3) for movie_id in range(700) if movie_id not in unrated_ids],
    )
    ranking = popularity_ranking(
        ratings,
        create_dataframe(
            spark, "movies", [(movie_id, "Title", "Drama") for movie_id in range(700)]
        ),
    )
    recommendations = most_popular_unrated(
        create_dataframe(spark, "audience", [(1,), (2,)]), ratings, ranking
    )
    assert collect_sorted_rows(recommendations, "user_id", "rank", "movie_id") == [
        (2, rank, movie_id) for rank, movie_id in enumerate(unrated_ids, 1)
    ]


def test_row_numbers_and_running_counts_continue_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 400, 0, id) AS score", "2 AS n")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_numbers = with_row_number(df, ["score", "id"], "position")
        running_counts = with_running_count(df, [desc("id")], "n", "total")
    assert row_numbers.rdd.getNumPartitions() == 8
    assert collect_sorted_rows(row_numbers, "id", "position") == [
        (row_id, row_id) for row_id in range(1000)
    ]
    assert collect_sorted_rows(running_counts, "id", "total") == [
        (row_id, 2000 - 2 * row_id) for row_id in range(1000)
    ]
