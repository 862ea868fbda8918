"""Tests for the shuffle volume of per-block neighbour results when the catalogue is too large to broadcast."""

import numpy as np

from matinee.operators import neighbours
from tests.brute_force import best
from tests.support import create_dataframe
from tests.traffic.support import collect_shuffle_metrics


def test_at_most_two_lists_are_merged_per_seed_regardless_of_block_count(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_MOVIES", 0)
    monkeypatch.setattr(neighbours, "BLOCK_BITS", 5)
    monkeypatch.setattr(neighbours, "SPAN_EFFORT", 15)
    rng = np.random.default_rng(9)
    vectors = (rng.random((200, 12)) < 0.2) * rng.choice([1.0, 2.0], (200, 12))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    rows = (
        (movie, np.flatnonzero(row).tolist(), row[row > 0])
        for movie, row in enumerate(vectors)
    )
    movies = create_dataframe(
        spark, "movie_id bigint, term_ids array<int>, weights array<double>", rows
    )
    neighbour_lists = neighbours.exact_neighbours(movies, movies, 20)
    similarities = vectors @ vectors.T
    assert (
        sum(
            shuffle.n_rows
            for shuffle in collect_shuffle_metrics(neighbour_lists)
            if "scores" in shuffle.columns
        )
        <= 2 * 200
    )
    assert {
        seed: neighbour_ids for seed, neighbour_ids, _ in neighbour_lists.collect()
    } == {
        seed: best(
            {
                candidate: similarities[seed, candidate]
                for candidate in range(200)
                if candidate != seed
            },
            20,
        )
        for seed in range(200)
    }
