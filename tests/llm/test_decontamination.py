from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from matinee.llm import decontamination, queries
from matinee.llm.decontamination import cut_contamination, mark_contamination
from matinee.llm.kernels.fm_index import FMIndex, suffix_array
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    extract_words,
    load_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_sql(spark, small_dir):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = conn.sql(queries.BENCHMARK_CONTAMINATION_SQL).df()
    assert_same_rows(queries.benchmark_contamination(spark, small_dir), expected)
    assert expected.contaminated.any()


def test_query_matches_brute_force(spark, sample_dir):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist():
        words = extract_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(
                str(item["item_id"])
            )
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in load_texts(sample_dir).items():
        words = extract_words(text)
        ngrams = (
            (start, tuple(words[start : start + width]))
            for width in widths
            for start in range(len(words))
        )
        matches = [
            (start, ngram) for start, ngram in ngrams if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = sorted(
            {item for _, ngram in matches for item in item_ids_by_ngram[ngram]}
        )
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, sample_dir)
    ) == sorted(expected)


def test_blocks_share_one_index_without_materializing_text(
    spark, small_dir, monkeypatch
):
    docs, benchmark = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = collect_sorted_rows(mark_contamination(docs, benchmark))
    n_builds = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        decontamination, "FMIndex", lambda symbols: n_builds.add(1) or FMIndex(symbols)
    )
    marked = mark_contamination(
        docs,
        benchmark,
        block_bytes=benchmark.selectExpr("sum(length(text))").first()[0] // 4,
    )
    assert (
        collect_sorted_rows(marked) == expected
        and n_builds.value == 1
        and marked.inputFiles() == docs.inputFiles()
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (63, 2), (500, 1), (700, 3), (700, 70_000)]
)
def test_fm_index_matches_linear_scan(size, alphabet):
    rng = np.random.default_rng(size)
    symbols = np.tile(rng.integers(1, alphabet + 1, size), 2)
    terminated = [*symbols.tolist(), 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )

    phrases = [
        terminated[start : start + 1 + start % 6] for start in range(0, size, 9)
    ] + [[1, alphabet + 1], [2**20 + 1]]
    matches = FMIndex(symbols).occurrences(
        np.array([[0] * (6 - len(phrase)) + phrase for phrase in phrases])
    )
    assert sorted(zip(*matches)) == [
        (phrase_idx, start)
        for phrase_idx, phrase in enumerate(phrases)
        for start in range(len(terminated))
        if terminated[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_worked_example_and_edge_cases(spark, block_bytes):
    words = generate_words(30, 0)
    items = [
        (10, " ".join(words[:15])),
        (9, " ".join(words[5:20])),
        (2, "Né, 42?"),
        (2, "né 42"),
        (None, "no id"),
    ]
    edge_cases = [
        (1, ", ".join(words[2:25])),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:12])),
        (4, "é Né-42 né"),
        (4, "é Né-42 né"),
        (5, None),
        (6, ""),
        (7, "né 42 " * 50_000),
        (None, "NO ID"),
    ]
    benchmark = create_dataframe(spark, ITEMS_SCHEMA, [*items, (3, None), (4, "?!")])
    docs = with_clashing_columns(documents(spark, edge_cases))
    rows = mark_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(edge_cases)
    assert {
        row.doc_id: (row.n_words, row.n_hit, len(row.hit_spans), row.item_ids)
        for row in rows
    } == {
        1: (23, 18, 1, ["10", "9"]),
        2: (9, 0, 0, []),
        3: (3, 0, 0, []),
        4: (4, 2, 1, ["2"]),
        5: (0, 0, 0, []),
        6: (0, 0, 0, []),
        7: (100_000, 100_000, 50_000, ["2"]),
        None: (2, 2, 1, []),
    }
    assert_extra_columns_preserved(rows)


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs = documents(spark, ["É: one, TWO three four; é two three.", None])
    benchmark = [(1, "one two three four")]
    rows = (
        cut_contamination(
            docs, create_dataframe(spark, ITEMS_SCHEMA, benchmark), window_words=3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["É: ; é two three.", None]
    assert [row.hit_spans for row in rows] == [[(4, 23)], []]


def test_empty_tables(spark):
    unmarked = mark_contamination(
        documents(spark, ["a b"]), create_dataframe(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(unmarked, "n_words", "n_hit") == [(2, 0)]
    assert (
        mark_contamination(
            documents(spark, []), create_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
