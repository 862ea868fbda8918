import random

from matinee.llm import queries
from matinee.llm.kernels.passages import MAX_EXTENSION_WORDS
from matinee.llm.passage_dedup import PARAGRAPH_WORDS, PASSAGE_WORDS, dedup_passages
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    extract_words,
    prose,
    load_texts,
    with_clashing_columns,
)


def word_ngrams(text: str, width: int) -> list[tuple]:
    words = extract_words(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def test_query_leaves_no_long_duplicates_and_preserves_unique_text(spark, small_dir):
    rows = collect_by_doc_id(queries.deduplicated_passages(spark, small_dir))
    seen_long = set()
    seen_short = set()
    for doc_id, text in sorted(load_texts(small_dir).items()):
        row, encoded = rows[doc_id], text.encode()
        offsets = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(encoded),
        ]
        retained = [
            encoded[start:end].decode()
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert "".join(retained) == row.text and row.n_removed_bytes == len(
            encoded
        ) - len(row.text.encode())
        assert all(
            seen_long.isdisjoint(word_ngrams(segment, PASSAGE_WORDS))
            for segment in retained
        )
        short_ngrams = word_ngrams(text, PARAGRAPH_WORDS)
        if seen_short.isdisjoint(short_ngrams) and len(set(short_ngrams)) == len(
            short_ngrams
        ):
            assert row.text == text
        seen_long.update(word_ngrams(text, PASSAGE_WORDS))
        seen_short.update(short_ngrams)
    assert 0 < sum(row.n_removed_bytes > 0 for row in rows.values()) < len(rows) / 2


def test_paragraph_only_dedup_matches_brute_force(spark, small_dir):
    texts, seen = load_texts(small_dir), set()
    rows = collect_by_doc_id(
        dedup_passages(
            documents(spark, texts.items()), paragraph_words=1, passage_words=None
        )
    )
    for doc_id, text in sorted(texts.items()):
        expected = ""
        for line in text.splitlines(keepends=True):
            words = tuple(extract_words(line))
            expected += "" if words and words in seen else line
            seen.add(words)
        assert rows[doc_id].text == expected


def test_removes_embedded_duplicates_and_preserves_surrounding_text(spark):
    passages = [prose(PASSAGE_WORDS, seed) for seed in range(10)]
    parts = [
        (prose(i, 100 + i), passages[i % 10], prose(40, 200 + i)) for i in range(1, 61)
    ]
    rows = collect_by_doc_id(dedup_passages(documents(spark, map(" ".join, parts))))
    expected = [
        *map(" ".join, parts[:10]),
        *(f"{prefix} {suffix}" for prefix, _, suffix in parts[10:]),
    ]
    # Texts 31 and 51 happen to have the same word before the same passage, so that word is part of the duplicate span.
    unique_prefix, shared_word = parts[51][0].rsplit(" ", 1)
    assert parts[31][0].split()[-1] == shared_word and parts[31][1] == parts[51][1]
    expected[51] = f"{unique_prefix} {parts[51][2]}"
    assert [rows[doc_id].text for doc_id in range(len(parts))] == expected


def test_removes_entire_duplicate_passage(spark):
    source = prose(400, 7).split()
    texts = []
    expected = []
    # A short excerpt precedes two copies of its source, so later excerpts extend beyond the first occurrence.
    prior_texts = [" ".join(source[100:151]), " ".join(source), " ".join(source)]
    for i in range(1, 41):
        prefix = prose(i, 300 + i)
        suffix = prose(41 - i, 400 + i)
        texts.append(
            " ".join([prefix, *source[70 + i :][: PASSAGE_WORDS + i % 17], suffix])
        )
        expected.append(f"{prefix} {suffix}")
    rows = (
        dedup_passages(documents(spark, prior_texts + texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        prior_texts[0],
        " ".join(source[:100] + source[151:]),
        "",
        *expected,
    ]


def test_removals_from_edited_copies_are_within_brute_force_bounds(spark):
    """Check that long duplicates are removed in full and that every removed word belongs to a duplicate n-gram."""
    # Build synthetic texts from edited excerpts of earlier ones.
    rng = random.Random(3)
    texts = [prose(300, seed) for seed in range(3)]
    for i in range(120):
        excerpts = [
            rng.choice(texts).split()[rng.randrange(40) :][: rng.randrange(60, 300)]
            for _ in range(2)
        ]
        words = [*excerpts[0], *excerpts[1], *prose(40, 500 + i).split()]
        for edit_idx, pos in enumerate(rng.sample(range(len(words)), i % 5)):
            words[pos] = f"edit{i}x{edit_idx}"
        texts.append(" ".join(words))

    def find_duplicate_positions(width: int) -> list[set[int]]:
        seen = set()
        positions_by_doc = [set() for _ in texts]
        for text, positions in zip(texts, positions_by_doc):
            for start, ngram in enumerate(word_ngrams(text, width)):
                positions.update(range(start, start + width) if ngram in seen else ())
                seen.add(ngram)
        return positions_by_doc

    rows = collect_by_doc_id(dedup_passages(documents(spark, texts)))
    must_remove = find_duplicate_positions(PASSAGE_WORDS)
    may_remove = find_duplicate_positions(PASSAGE_WORDS - MAX_EXTENSION_WORDS)
    for doc_id, text in enumerate(texts):
        word_spans = [
            [len(text.encode()[:offset].split()) for offset in span]
            for span in rows[doc_id].removed_spans
        ]
        assert (
            must_remove[doc_id]
            <= {idx for start, end in word_spans for idx in range(start, end)}
            <= may_remove[doc_id]
        )


def test_worked_example_and_edge_cases(spark):
    paragraph = "word " * 19 + "café"
    long_text = prose(60_000, 1)
    edge_cases = [
        (1, paragraph),
        (1, paragraph),
        (2, f"é\n  {paragraph.replace('word', 'WORD,')}!\nlast"),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, long_text),
        (7, "no " * 500),
        (None, paragraph),
    ]
    rows = dedup_passages(with_clashing_columns(documents(spark, edge_cases))).collect()
    assert len(rows) == len(edge_cases)
    assert {row.doc_id: row.text for row in rows} == dict(edge_cases) | {
        2: "é\nlast",
        6: "",
        7: "no " * 36,
        None: "",
    }
    assert [tuple(row.removed_spans[0]) for row in rows if row.doc_id == 2] == [
        (3, 126)
    ]
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
