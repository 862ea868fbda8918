"""Tests that saved bucketed tables support shuffle-free joins and bucket pruning."""

import os
from pathlib import Path

import numpy as np
import pytest

from matinee.kernels.arrays import to_matrix
from matinee.operators import movie_space, search
from matinee.operators.documents import clean_catalogue
from matinee.plans import serving
from matinee.queries.runs import publish_models
from matinee.queries.search import TITLE_SEARCH_SQL
from matinee.sources import buckets
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.releases import get_latest_release, create_release
from matinee.sources.tables import Tables
from tests.support import create_dataframe, collect_sorted_rows, settings, corrupt_files

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def shuffles(result) -> list[set[str]]:
    """Return the column names of each shuffle exchange in a DataFrame's physical plan."""

    def find_shuffles(node) -> list[set[str]]:
        node_shuffles = (
            [{*node.schema().fieldNames()}] if node.nodeName() == "Exchange" else []
        )
        return node_shuffles + [
            columns
            for i in range(node.children().size())
            for columns in find_shuffles(node.children().apply(i))
        ]

    plan = result._jdf.queryExecution().executedPlan()
    return find_shuffles(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.fixture(scope="module")
def models(spark, sample_dir) -> str:
    return publish_models(
        Tables(spark, sample_dir), serving.CONTENT, serving.FACTORS, index_titles=True
    )


def test_publish_preserves_bucketing_and_leaves_no_catalog_tables(spark, tmp_path):
    folder = os.path.relpath(tmp_path / "it's a relative folder")
    release = create_release(spark, folder)
    release.write_for_joins("numbers", spark.range(100), BucketedLayout("id", 3))
    release.publish()
    published = get_latest_release(spark, folder)
    joined = published.read_for_joins("numbers").join(
        published.read_for_joins("numbers").hint("merge"), "id"
    )
    assert shuffles(joined) == [] and collect_sorted_rows(
        joined
    ) == collect_sorted_rows(published.read("numbers")) == collect_sorted_rows(
        spark.range(100)
    )
    assert spark.catalog.listTables() == []


def test_large_catalogue_blocks_are_multiplied_and_combined_without_shuffle(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(movie_space, "MOVIES_PER_BUCKET", (20, 20))
    captured_dfs = []
    original_write = BucketedLayout.write
    original_sum = movie_space.sum_over_batches
    with settings(spark, NO_BROADCAST_SETTINGS), movie_space.movie_space(
        Tables(spark, small_dir)["ratings"], 2
    ) as space:
        blocks = [space.start(2, 0)]
        blocks.append(space.gram_product(blocks[0]))
        monkeypatch.setattr(
            BucketedLayout,
            "write",
            lambda *args: captured_dfs.append(args[1]) or original_write(*args),
        )
        monkeypatch.setattr(
            movie_space,
            "sum_over_batches",
            lambda *args: captured_dfs.append(args[0]) or original_sum(*args),
        )
        blocks.append(space.combine(blocks, np.ones((4, 1))))
        inner_products = space.inner(blocks)
        assert list(map(shuffles, captured_dfs)) == [[], []]
    assert (
        {len(block.vectors.inputFiles()) for block in blocks}
        == {space.layout.n_buckets}
        != {1}
    )
    basis = np.hstack(
        [
            to_matrix(block.vectors.toArrow().sort_by("movie_id")["factors"])
            for block in blocks
        ]
    )
    np.testing.assert_allclose(inner_products[:, 0], basis.T @ basis[:, :4].sum(axis=1))


@pytest.mark.parametrize(
    ("prepare", "resolve"),
    [
        (search.by_phrase, search.resolve_titles),
        (search.by_substring, search.resolve_titles_by_substring),
    ],
)
def test_search_reads_only_matching_fragment_and_title_buckets(
    spark, small_dir, out, monkeypatch, prepare, resolve
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 5)
    monkeypatch.setattr(buckets, "MAX_BUCKETS", 6)
    movies = Tables(spark, small_dir)["movies"].union(
        create_dataframe(spark, "movies", [(-7, "The Zzzz (1999)", "Drama")])
    )
    release = create_release(spark, out)
    prepare(clean_catalogue(movies)).save(release, "index")
    release.publish()

    index = search.InvertedIndex.load(get_latest_release(spark, out), "index")
    keys = create_dataframe(spark, "fragment string, movie_id bigint", [("zzzz", -7)])
    for table_name, table in index._asdict().items():
        (matching_bucket,) = table.buckets.numbers_of(keys)
        pruned_files = list(
            Path(release.path(f"index/{table_name}")).glob(
                f"{buckets.BUCKET_COLUMN}=[!{matching_bucket}]/*.parquet"
            )
        )
        assert len(pruned_files) == 5
        corrupt_files(pruned_files)
    queries = create_dataframe(spark, "query_text string", [("ZZZZ",)])
    assert collect_sorted_rows(resolve(queries, index)) == [
        ("ZZZZ", -7, "The Zzzz (1999)", 1)
    ]
