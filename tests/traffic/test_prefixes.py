"""Tests for prefix-filtered neighbour search within one block, using per-seed similarity thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.kernels import prefixes
from matinee.kernels.arrays import to_lists
from matinee.operators.neighbours import VECTOR_COLUMNS
from tests.brute_force import best


def run_verified_search(
    threshold: float, n: int, terms: np.ndarray
) -> tuple[prefixes.PrefixBlock, int]:
    """Check a block search against brute force, then return the block and the posting count for the seeds' terms."""
    rng = np.random.default_rng(4)
    shape = (400, len(terms))
    vectors = (rng.random(shape) < 0.7 / np.arange(1, len(terms) + 1)) * rng.choice(
        [1.0, 2.0], shape
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ids = rng.permutation(400) * 2**33
    thresholds = threshold * rng.uniform(0.9, 1, 400)
    movies = pa.table(
        [
            ids,
            to_lists(np.tile(terms, (400, 1)), vectors > 0),
            to_lists(vectors, vectors > 0),
        ],
        VECTOR_COLUMNS,
    )
    block = prefixes.PrefixBlock(movies[:300])
    neighbour_lists = block.nearest(
        movies.append_column("threshold", [thresholds]), n
    ).to_pydict()
    assert sorted(
        zip(neighbour_lists["seed_movie_id"], neighbour_lists["movie_ids"])
    ) == sorted(
        (
            seed,
            best(
                {
                    candidate: score
                    for candidate, score in zip(ids, similarities)
                    if candidate != seed and score >= min_score
                },
                n,
            ),
        )
        for seed, min_score, similarities in zip(
            ids, thresholds, vectors @ vectors[:300].T
        )
    )
    return block, (vectors > 0).sum(axis=0) @ (vectors[:300] > 0).sum(axis=0)


@pytest.mark.parametrize(
    ("threshold", "n"), [(0, 5), (1e-6, 300), (0.3, 3), (0.6, 40), (1, 40)]
)
@pytest.mark.parametrize(
    "terms",
    [np.arange(300), np.arange(300)[::-1]],
    ids=["frequent first", "rare first"],
)
def test_prefix_filter_preserves_all_neighbours_and_ties(
    monkeypatch, threshold, n, terms
):
    monkeypatch.setattr(prefixes, "ENTRIES_PER_STEP", 100)
    monkeypatch.setattr(prefixes, "CELLS_PER_STEP", 10_000)
    run_verified_search(threshold, n, terms)


def test_high_threshold_prunes_most_postings():
    block, n_postings = run_verified_search(0.8, 10, np.arange(300))
    assert 0 < block.n_scored < block.n_hits < n_postings / 3


def test_frequent_term_missing_from_block_does_not_lower_score_bound():
    weights = [[0.8, 0.2, 0.32**0.5]]
    block = prefixes.PrefixBlock(
        pa.table([[1], [[1, 200, 300]], weights], VECTOR_COLUMNS)
    )
    seeds = pa.table(
        [[2], [[0, 200, 300]], weights, [0.35]], [*VECTOR_COLUMNS, "threshold"]
    )
    assert block.nearest(seeds, 1)["movie_ids"].to_pylist() == [[1]]
