"""Tests for the physical plan properties that jobs need to handle large, skewed input."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from matinee.operators import interactions, popularity
from matinee.operators.blocks import merge_lists
from matinee.operators.products import Tiles
from matinee.queries import monitoring
from matinee.queries.content import genome_top_tags
from matinee.session import run_concurrently
from matinee.sources.scratch import (
    materialise,
    make_scratch_path,
    get_checkpoint_folder,
    temporary_tables,
)
from tests.support import settings

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed_ratings(spark):
    """Ratings where one user accounts for a third of the rows and one movie for another third."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield spark.range(60_000, numPartitions=12).selectExpr(
            "IF(id % 3 = 0, 0, id div 3 + 1) AS user_id",
            "IF(id % 3 = 1, -1, id div 3) AS movie_id",
            "double(id % 10 + 1) / 2 AS rating",
        )


@pytest.mark.parametrize(
    "operator",
    [
        interactions.mean_centre,
        lambda ratings: interactions.min_support_filter(ratings, 2, 2),
    ],
    ids=["mean_centre", "min_support_filter"],
)
def test_join_with_aggregate_splits_skewed_partitions(
    skewed_ratings, final_plan, operator
):
    assert "skew=true" in final_plan(operator(skewed_ratings))


def test_weighted_sums_over_pinned_tiles_shuffle_only_vectors(spark, skewed_ratings):
    def get_shuffled_columns(node) -> set[str]:
        columns = (
            {*node.schema().fieldNames()} if node.nodeName() == "Exchange" else set()
        )
        return columns.union(
            *(
                get_shuffled_columns(node.children().apply(i))
                for i in range(node.children().size())
            )
        )

    vectors = spark.range(-1, 20_000).selectExpr(
        "id AS movie_id", "array(1D) AS factors"
    )
    with Tiles(skewed_ratings.withColumnRenamed("rating", "value")).pinned() as tiles:
        assert tiles.weighted_sums(vectors, "movie_id").count() == 20_001
        plan = (
            tiles.weighted_sums(vectors, "movie_id")
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
    assert get_shuffled_columns(plan) == {"movie_id", "for_tile", "user_id", "factors"}


def test_top_n_per_user_applies_partial_limit_before_shuffle(
    skewed_ratings, final_plan
):
    assert "row_number(), 5, Partial" in final_plan(
        interactions.top_rated_per_user(skewed_ratings, 5)
    )


def test_lists_are_merged_in_one_shuffle(spark):
    lists = spark.range(6).selectExpr(
        "id % 2 AS user_id", "array(id, 9L) AS movie_ids", "array(id, 3.5D) AS scores"
    )
    merged = merge_lists(lists, "user_id", 3)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {row.user_id: row.movie_ids for row in merged.collect()} == {
        0: [4, 9, 2],
        1: [5, 9, 3],
    }


def test_global_aggregates_use_subquery_instead_of_cross_join(
    spark, skewed_ratings, final_plan
):
    movies = spark.range(100).selectExpr(
        "id AS movie_id", "'Title' AS title", "'Drama' AS genres"
    )
    plan = final_plan(popularity.most_popular(skewed_ratings, movies))
    assert "Subquery" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, final_plan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(relevance,0.5)" in final_plan(
            genome_top_tags(spark, small_dir)
        )
        plan = final_plan(monitoring.most_recommended(spark, small_dir))
    assert "ReadSchema: struct<list_id:bigint,slot:int,movie_id:bigint>" in plan


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in materialise(spark.range(1)).inputFiles()[0]
    assert make_scratch_path(spark, "work").startswith(f"{checkpoint_dir}/work-")


def test_temporary_tables_deletes_only_its_own_scratch_data(spark):
    existing_df = materialise(spark.range(1))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), temporary_tables(spark) as retain:
        (temp_df,) = run_concurrently(spark, lambda: materialise(spark.range(3)))
        retained_df = retain(temp_df.union(existing_df))
        raise ZeroDivisionError
    assert retained_df.count() == 4 and existing_df.count() == 1
    assert len(set(checkpoint_dir.iterdir()) ^ paths_before) == 1


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_session)
