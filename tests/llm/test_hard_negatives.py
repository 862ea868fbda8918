"""Test hard negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from matinee.llm import hard_negatives
from matinee.llm.hard_negatives import mine_hard_negatives
from matinee.llm.kernels.r_tree import HIGHEST, LOWEST, Queries, RTree
from tests.support import create_dataframe, collect_sorted_rows, settings

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(
    anchor_ids, rows, n_positives=5, n_negatives=3, percent_bounds=(50, 95)
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in anchor_ids:
        scores = {
            other: sum(x * y for x, y in zip(vectors[anchor], vectors[other]))
            for other in vectors
        }
        candidates = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [
            other for other in candidates if labels[other] == labels[anchor]
        ][:n_positives]:
            low, high = (percent * scores[positive] for percent in percent_bounds)
            negatives = [
                c
                for c in candidates
                if labels[c] != labels[anchor] and low <= 100 * scores[c] <= high
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def mined(spark, rows, anchor_filter: str = "true", **options) -> list[tuple]:
    embeddings = create_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "'other' AS vector", "1 AS shard", "2 AS rank", "3 AS low"
    )
    return collect_sorted_rows(
        mine_hard_negatives(embeddings.filter(anchor_filter), embeddings, **options)
    )


def test_score_window_bounds_are_inclusive(spark):
    lengths_and_labels = [(1, 0), (100, 0), (96, 1), (95, 1), (95, 2), (50, 1), (49, 1)]
    rows = [
        (vec_id, [length / 256], label)
        for vec_id, (length, label) in enumerate(lengths_and_labels)
    ]
    expected = [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 95), (0, 1, 3, 5, 100, 50)]
    assert mined(spark, rows, "vec_id = 0", n_negatives=9) == expected


def test_many_shards_with_skewed_labels_and_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-4, 5, (1500, 6)) / 256
    labels = np.maximum(rng.integers(-20, 40, 1500), 0)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-200, 1300), vectors.tolist(), labels.tolist()))
    monkeypatch.setattr(hard_negatives, "SHARD_CELLS", (1, 1800))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = mined(
            spark,
            rows,
            "vec_id % 25 = 0",
            n_positives=4,
            n_negatives=6,
            min_percent=70,
            max_percent=100,
        )
    assert actual == brute_force_triplets(range(-200, 1300, 25), rows, 4, 6, (70, 100))


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.5], 0),
        (2, [1.0, 1.0, 9.0], 0),
        (3, [0.9], 1),
        (4, [], 1),
        (5, [0.0, 0.0], 0),
    ]
    valid_rows += [(6, [-1.0, -0.001], 0), (7, [-0.7, 0.0], 1), (8, [0.2, 0.2], 5)]
    valid_rows += [(9, [4e6, 1.01], 2), (10, [4e6, 1.03], 2), (11, [3e6, 1.07], 3)]
    invalid_rows = [
        (None, [1.0], 1),
        (20, None, 1),
        (21, [0.9, None], 1),
        (22, [math.nan], 1),
        (23, [0.9, -math.inf], 1),
    ]
    invalid_rows += [(24, [0.9], None), (25, [1e300], 1), valid_rows[2], (3, [0.8], 4)]
    assert mined(spark, valid_rows + invalid_rows) == brute_force_triplets(
        range(1, 12), valid_rows
    )


def test_empty_tables(spark):
    assert (
        mined(spark, []) == [] == mined(spark, [(1, [1.0], 0), (2, [1.0], 0)], "false")
    )


@pytest.mark.parametrize("same_label", [True, False])
def test_bounding_boxes_prune_most_rows_without_missing_matches(same_label):
    rng = np.random.default_rng(1)
    ids = rng.permutation(40_000)
    labels = rng.integers(0, 3, 40_000)
    vectors = rng.integers(-99, 99, (40_000, 3))
    window = (LOWEST, HIGHEST) if same_label else (5000, 9500)
    tree = RTree(ids, labels, vectors)
    queries = Queries(ids[:50], labels[:50], vectors[:50], *np.tile(window, (50, 1)).T)
    matches = tree.best(queries, 4, same_label)
    for query in range(50):
        scores = vectors @ vectors[query]
        mask = (
            ((labels == labels[query]) == same_label)
            & (window[0] <= scores)
            & (scores <= window[1])
        )
        mask[query] = False
        assert list(matches.ids[matches.queries == query]) == list(
            ids[mask][np.lexsort((ids[mask], -scores[mask]))][:4]
        )
    assert tree.n_scored < 0.2 * 50 * len(ids)


def test_single_traversal_searches_all_windows_of_a_query():
    rng = np.random.default_rng(2)
    ids = rng.permutation(3000)
    labels = rng.integers(0, 4, 3000)
    vectors = rng.integers(-3, 4, (3000, 32))
    windows = [(20, 40), (10, 19), (-30, -5), (7, 3), (20, 40), (500, 900)]
    low, high = (np.tile(bounds, (30, 1)) for bounds in zip(*windows))
    tree = RTree(ids, labels, vectors)
    matches = tree.best(
        Queries(ids[:30], labels[:30], vectors[:30], low, high), 3, same_label=False
    )
    for query, window in np.ndindex(low.shape):
        scores = vectors @ vectors[query]
        mask = (
            (labels != labels[query])
            & (low[query, window] <= scores)
            & (scores <= high[query, window])
        )
        expected = ids[mask][np.lexsort((ids[mask], -scores[mask]))][:3]
        assert list(
            matches.ids[(matches.queries == query) & (matches.windows == window)]
        ) == list(expected)
    assert tree.n_scored <= 30 * len(ids)
