"""Test spelling variant grouping against brute-force enumeration of single-character edits."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from matinee.llm import spelling
from matinee.llm.kernels.letter_tree import WordTree, code_points
from matinee.llm.spelling import extract_corpus_words, group_spellings
from tests.llm.support import documents, with_clashing_columns
from tests.support import create_dataframe, collect_sorted_rows, settings


def brute_force_spelling_groups(
    counts: dict[str, int], min_ratio: int = 5
) -> list[tuple]:
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    parents = {}
    for word in counts:
        splits = [
            (word[:pos], word[pos + n_deleted :])
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors[word] = {
            head + letter + tail for head, tail in splits for letter in alphabet
        } & counts.keys() - {word}
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        if most_frequent and counts[most_frequent] >= min_ratio * counts[word]:
            parents[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def collect_spelling_groups(spark, counts: dict, **options) -> list[tuple]:
    occurrences = create_dataframe(
        spark, "word string, n int", counts.items()
    ).selectExpr("*", "explode(sequence(1, n)) AS shard")
    return collect_sorted_rows(group_spellings(occurrences, **options))


def test_resolves_canonical_forms_and_breaks_ties(spark):
    counts = {
        "kitten": 625,
        "mitten": 125,
        "bitten": 125,
        "mittens": 25,
        "mittenx": 25,
        "mitzens": 5,
        "ktiten": 5,
    }
    assert collect_spelling_groups(
        spark, counts | {"kitte": 9, "kittez": 4, None: 9, "": 9}
    ) == [
        ("bitten", "kitten", "kitten", 125, 2, 625),
        ("kitten", None, "kitten", 625, 2, None),
        ("ktiten", None, "ktiten", 5, 0, None),
        ("mitten", "kitten", "kitten", 125, 4, 625),
        ("mittens", "mitten", "kitten", 25, 3, 125),
        ("mittenx", "mitten", "kitten", 25, 2, 125),
        ("mitzens", "mittens", "kitten", 5, 1, 25),
    ]
    assert collect_spelling_groups(spark, {"abcdez": 5, "abcdeé": 25, "abcdey": 25})[1][
        :2
    ] == ("abcdez", "abcdey")


def test_many_shards_with_anagrams_repeated_letters_and_shared_axes(spark, monkeypatch):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaaábcÁd𝄞", k=rng.randint(1, 8))) for _ in range(3000)
    ]
    counts = {
        word: rng.choice([1, 1, 2, 4, 9])
        for word in [*words, *map("".join, permutations("abcdef"))]
    }
    monkeypatch.setattr(spelling, "SHARD_LETTERS", 900)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        assert collect_spelling_groups(
            spark, counts, min_length=1, min_count=1, min_ratio=2
        ) == brute_force_spelling_groups(counts, 2)


def test_bounding_boxes_prune_nearly_all_pairs():
    rng = random.Random(1)
    words = code_points(
        pa.array(
            [
                "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
                for _ in range(20_000)
            ]
        )
    )
    tree = WordTree(words)
    query_indices, word_indices = tree.one_edit_from(words[:500, 1:])
    assert {(i, i) for i in range(500)} <= set(zip(query_indices, word_indices))
    assert tree.n_verified < 2 * 500


def test_extracts_words_from_edge_case_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCLAIRS short1er naïveté,Naïveté Ωmegamega"),
        *[(3, "Repeated")] * 2,
    ]
    actual = extract_corpus_words(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "'own' AS word")
    ).collect()
    assert Counter(row.word for row in actual) == {
        "Éclairs": 1,
        "naïveté": 2,
        "megamega": 1,
        "repeated": 2,
    }


def test_very_long_words(spark):
    long_word = "ab" * 200_000
    words = extract_corpus_words(
        documents(spark, [f"{long_word} " * 5, long_word[:777] + long_word[778:]])
    )
    actual = {
        row.n: (row.n_near, row.root == long_word)
        for row in group_spellings(words, min_count=1).collect()
    }
    assert actual == {5: (1, True), 1: (1, True)}


def test_empty_table_and_invalid_min_ratio(spark):
    assert collect_spelling_groups(spark, {}) == []
    with pytest.raises(ValueError, match="circle"):
        collect_spelling_groups(spark, {}, min_ratio=1)
