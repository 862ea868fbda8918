import random

from matinee.llm import queries
from matinee.llm.line_dedup import dedup_lines
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    load_texts,
    with_clashing_columns,
)


def brute_force_line_dedup(texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip(" \t\v\f\r") for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[2] + 1))
            seen.add(window)
        result[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return result


def collect_dedup_results(df) -> dict[int, tuple[str, int]]:
    return {
        doc_id: (row.text, row.n_removed_lines)
        for doc_id, row in collect_by_doc_id(df).items()
    }


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_line_dedup(load_texts(sample_dir))
    assert (
        collect_dedup_results(queries.deduplicated_lines(spark, sample_dir)) == expected
    )
    assert any(n_removed for _, n_removed in expected.values())


def test_frequent_duplicates_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("matinee.llm.documents.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdefgh", "", " a\r"], k=rng.randint(0, 14)))
        for _ in range(200)
    ]
    assert collect_dedup_results(
        dedup_lines(documents(spark, texts))
    ) == brute_force_line_dedup(dict(enumerate(texts)))


def test_worked_example_and_edge_cases(spark):
    long_text = "\n".join(map(str, range(100_000)))
    edge_cases = [
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b\nc\nd\n\ny"),
        (3, "a\nb"),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"{long_text}\nend"),
        (8, "ab\nc\nd"),
        (None, "b\nc\nd"),
    ]
    rows = dedup_lines(with_clashing_columns(documents(spark, edge_cases))).collect()
    assert len(rows) == len(edge_cases)
    assert {row.doc_id: row.text for row in rows} == dict(edge_cases) | {
        2: "x\n\ny",
        7: "end",
        None: "",
    }
    spans = {
        row.doc_id: list(map(tuple, row.removed_spans))
        for row in rows
        if row.removed_spans
    }
    assert spans == {2: [(1, 6)], 7: [(0, 100_000)], None: [(0, 3)]}
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
