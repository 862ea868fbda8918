"""Property-based tests comparing RTree and WordTree with a full scan on generated data with many ties."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.kernels.letter_tree import WordTree, code_points
from matinee.llm.kernels.r_tree import FANOUT, LEAF_ROWS, Queries, RTree

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(
    seed=st.integers(0, 1000),
    n_rows=st.sampled_from([1, LEAF_ROWS, LEAF_ROWS + 1, LEAF_ROWS * FANOUT + 1]),
    width=st.integers(1, 4),
    # The largest offset produces dot products that are indistinguishable in double precision.
    offset=st.sampled_from([0, 1000, 10**9]),
    k=st.integers(1, 6),
    same_label=st.booleans(),
)
def test_r_tree_returns_top_k_per_window(seed, n_rows, width, offset, k, same_label):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_rows) - n_rows // 2
    labels = rng.integers(0, 3, n_rows)
    vectors = rng.integers(-3, 4, (n_rows, width)) + offset * rng.choice(
        [-1, 1], (n_rows, width)
    )
    query_indices = rng.integers(0, n_rows, 4)
    scores = vectors[query_indices] @ vectors.T
    # Window bounds fall exactly on actual scores, and about half of the windows are empty.
    low, high = (
        np.take_along_axis(scores, rng.integers(0, n_rows, (4, 3)), axis=1)
        for _ in range(2)
    )
    queries = Queries(
        ids[query_indices], labels[query_indices], vectors[query_indices], low, high
    )
    matches = RTree(ids, labels, vectors).best(queries, k, same_label)
    for query, window in np.ndindex(low.shape):
        mask = (low[query, window] <= scores[query]) & (
            scores[query] <= high[query, window]
        )
        mask &= ((labels == queries.labels[query]) == same_label) & (
            ids != queries.ids[query]
        )
        match_mask = (matches.queries == query) & (matches.windows == window)
        assert (
            list(zip(-matches.scores[match_mask], matches.ids[match_mask]))
            == sorted(zip(-scores[query, mask], ids[mask]))[:k]
        )


def is_within_one_edit(query: str, word: str) -> bool:
    if len(query) == len(word):
        return sum(left != right for left, right in zip(query, word)) == 1
    return any(word[:pos] + word[pos + 1 :] == query for pos in range(len(word)))


@deterministic_settings
@given(
    seed=st.integers(0, 1000),
    # Cover letter counts above the highest level, letters mapped to the same axis, and multibyte characters.
    letters=st.sampled_from(["ab", "aAá", "abcdé😀"]),
    length=st.integers(1, 9),
    inserted=st.integers(0, 1),
)
def test_word_tree_finds_each_single_edit_pair_once(seed, letters, length, inserted):
    rng = np.random.default_rng(seed)
    queries, words = (
        sorted(set(map("".join, rng.choice(list(letters), (n_words, size)))))
        for n_words, size in ((30, length), (rng.integers(1, 120), length + inserted))
    )
    query_indices, word_indices = WordTree(code_points(pa.array(words))).one_edit_from(
        code_points(pa.array(queries))
    )
    expected = [
        (query, word)
        for query in queries
        for word in words
        if is_within_one_edit(query, word)
    ]
    assert (
        sorted(
            (queries[left], words[right])
            for left, right in zip(query_indices, word_indices)
        )
        == expected
    )
