"""Tests for top-N retrieval when the catalogue is too large to broadcast."""

from matinee.kernels import inner_product
from matinee.operators import retrieval
from tests.support import to_arrow_table, create_dataframe, collect_sorted_rows
from tests.traffic.support import collect_shuffle_metrics


def test_users_are_shuffled_to_low_norm_blocks_only_if_top_n_can_improve(
    spark, monkeypatch
):
    monkeypatch.setattr(retrieval, "MAX_BROADCAST_CELLS", 1200)
    monkeypatch.setattr(retrieval, "MOVIES_PER_BLOCK", 300)
    movies = spark.range(900).selectExpr(
        "id AS movie_id", "array(1D / (id + 1)) AS factors"
    )
    users = spark.range(200).selectExpr(
        "id AS user_id", "3D AS user_mean", "array(IF(id = 0, -1D, 1D)) AS factors"
    )
    rated = create_dataframe(
        spark, "user_id bigint, movie_id bigint", [(0, 898), (1, 0)]
    )
    recommendations = retrieval.MovieIndex(movies).best_unrated(users, rated, 2)
    expected = [
        (0, [899, 897]),
        (1, [1, 2]),
        *((user, [0, 1]) for user in range(2, 200)),
    ]
    assert collect_sorted_rows(recommendations, "user_id", "movie_ids") == expected
    assert (
        sum(
            shuffle.n_rows
            for shuffle in collect_shuffle_metrics(recommendations)
            if "scores" in shuffle.columns
        )
        == 2
    )


def test_search_terminates_early_once_top_n_is_final(monkeypatch):
    monkeypatch.setattr(inner_product, "MOVIES_PER_STEP", 10)
    calls = []
    original_ranking_keys = inner_product.ranking_keys
    monkeypatch.setattr(
        inner_product,
        "ranking_keys",
        lambda scores: calls.append(1) or original_ranking_keys(scores),
    )
    schema = (
        "user_id bigint, user_mean double, factors array<double>, rated array<bigint>"
    )
    users = to_arrow_table(schema, [(1, 3.0, [1.0], [0])])

    def count_ranking_calls(n_movies: int) -> int:
        calls.clear()
        movies = to_arrow_table(
            "movie_id bigint, factors array<double>",
            ((i, [1 / (i + 1)]) for i in range(n_movies)),
        )
        assert inner_product.FactorBlock(movies, 2).best_unrated(users)[
            "movie_ids"
        ].to_pylist() == [[1, 2]]
        return len(calls)

    assert count_ranking_calls(5000) == count_ranking_calls(500)
