"""Tests for serving users in batches when processing them all at once would exceed disk capacity."""

from pathlib import Path

from matinee.models import recommenders
from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from tests.support import assert_same_rows, to_pandas, create_dataframe


def test_batched_recommendations_match_unbatched_and_clean_up_scratch_data(
    spark, monkeypatch
):
    def make_df(n_rows: int, *exprs: str):
        return spark.range(n_rows, numPartitions=1).selectExpr(*exprs)

    ratings = make_df(
        60, "id div 5 AS user_id", "id % 17 AS movie_id", "double(1 + id % 5) AS rating"
    )
    movies = make_df(30, "id AS movie_id", "array(sin(id)) AS factors")
    users = make_df(12, "id AS user_id", "3D AS user_mean", "array(cos(id)) AS factors")
    neighbour_lists = make_df(
        17,
        "id AS seed_movie_id",
        "array(id + 6, id + 9) AS movie_ids",
        "array(0.9D, 0.4D) AS scores",
    )
    content_model = ContentModel(
        movies,
        create_dataframe(spark, "term string", []),
        neighbour_lists,
        recommenders.CANDIDATES_PER_SOURCE,
    )
    factor_model = FactorModel(
        users, movies, create_dataframe(spark, "factor int, sigma double", [(1, 1.0)])
    )
    recommender = recommenders.Recommender(ratings, movies, content_model, factor_model)
    unbatched = to_pandas(recommender.hybrid_lists(users.select("user_id")))

    monkeypatch.setattr(recommenders, "USERS_PER_PORTION", 6)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert_same_rows(recommender.hybrid_lists(users.select("user_id")), unbatched)
    assert (
        len(unbatched) == 120 and len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    )
