import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from matinee.llm import queries
from matinee.llm.sharding import (
    TOLERANCE,
    content_hash_order,
    ordered_by,
    shard_by_bytes,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    load_texts,
    with_clashing_columns,
)


def assert_balanced(rows, n_shards, tolerance_bytes):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(sizes) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        abs(sizes[shard] - sizes.total() / n_shards) <= tolerance_bytes
        for shard in range(n_shards)
    )


def test_query_assigns_each_document_once_without_python_udfs(spark, sample_dir):
    result = queries.document_shards(spark, sample_dir)
    texts = load_texts(sample_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = result.collect()
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert_balanced(rows, 16, max(row.size for row in rows))


def test_query_shard_boundaries_match_sorted_cumulative_sum(spark, sample_dir):
    sort_keys = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", content_hash_order())
        .collect()
    )
    rows = sorted(
        queries.document_shards(spark, sample_dir).collect(),
        key=lambda row: sort_keys[row.doc_id],
    )
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    byte_offsets = np.cumsum([0, *(row.size for row in rows)])
    for shard in range(1, 16):
        errors = np.abs(byte_offsets - byte_offsets[-1] * shard / 16)
        assert errors[sum(row.shard < shard for row in rows)] <= max(
            errors.min(), TOLERANCE * byte_offsets[-1] / 16
        )


def test_splits_hot_key_but_not_small_duplicate_groups(spark):
    texts = ["the same" if i % 3 == 0 else f"no. {i // 6}" for i in range(30_000)]
    rows = shard_by_bytes(documents(spark, texts), 7, content_hash_order()).collect()
    assert_balanced(rows, 7, 0.004 * sum(row.size for row in rows) / 7)
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert shard_counts.pop("the same") > 2 and set(shard_counts.values()) == {1}


def test_shards_and_slots_follow_custom_sort_key(spark, tmp_path):
    texts = [f"https://example.org/{'long/' * 9}{i * 7919 % 1000}" for i in range(1000)]
    sharded = shard_by_bytes(documents(spark, texts), 3, col("text"), tolerance=0)
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.text for row in rows] == sorted(texts)
    assert_balanced(rows, 3, max(row.size for row in rows))

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        text
        for path in files
        for text in pq.ParquetFile(path).read()["text"].to_pylist()
    ] == sorted(texts)


def test_skewed_source_is_split_in_sort_order(spark):
    source = expr(
        "CASE doc_id % 10 WHEN 0 THEN NULL WHEN 1 THEN 'web archive' WHEN 2 THEN 'books' ELSE 'web' END"
    )
    docs = documents(spark, ["some text"] * 800).withColumn("source", source)
    rows = sorted(
        shard_by_bytes(docs, 8, ordered_by("source")).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert_balanced(rows, 8, 0)
    assert rows == sorted(rows, key=lambda row: (row.source or "", row.doc_id))


def test_edge_case_rows(spark):
    edge_cases = [(None, None), (1, ""), (2, "é"), (2, "é"), (-3, "x" * 2_000_000)]
    rows = shard_by_bytes(
        with_clashing_columns(documents(spark, edge_cases)).withColumn(
            "shard", lit("old")
        ),
        16,
    ).collect()
    assert sorted(row.size for row in rows) == [1, 1, 3, 3, 2_000_001]
    assert len({row.shard for row in rows if row.doc_id == 2}) == 1
    assert_balanced(rows, 16, 2_000_001)
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("n_shards", [1, 16])
def test_empty_table(spark, n_shards):
    assert shard_by_bytes(documents(spark, []), n_shards).collect() == []
