"""Tests for the SVD matrix products when the catalogue is too large to broadcast."""

from pathlib import Path

import numpy as np
import pytest

from matinee.kernels.arrays import to_matrix
from matinee.operators import movie_space, panels, svd
from matinee.sources.join_layout import BucketedLayout
from tests.support import create_ratings_dataframe
from tests.traffic.support import collect_shuffle_metrics


def test_gram_product_shuffle_size_is_bounded_regardless_of_user_count(
    spark, monkeypatch
):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(movie_space, "MOVIES_PER_BUCKET", (40, 40))
    rng = np.random.default_rng(3)
    is_rated = rng.random((5000, 100)) < 0.2
    is_rated[0] = is_rated[:, 0] = True
    rating_matrix = rng.integers(1, 11, is_rated.shape) / 2 * is_rated
    centred = (
        rating_matrix - (rating_matrix.sum(axis=1) / is_rated.sum(axis=1))[:, None]
    ) * is_rated
    written_dfs = []
    original_write = BucketedLayout.write
    monkeypatch.setattr(
        BucketedLayout,
        "write",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )

    def collect_matrix(vectors, sort_key="movie_id") -> np.ndarray:
        return to_matrix(vectors.toArrow().sort_by(sort_key)["factors"])

    with movie_space.movie_space(
        create_ratings_dataframe(
            spark, zip(*np.nonzero(is_rated), rating_matrix[is_rated])
        ),
        65,
    ) as space:
        block = space.start(65, 0)
        product = space.gram_product(block)
        expected_user_vectors = centred @ collect_matrix(block.vectors)
        np.testing.assert_allclose(
            collect_matrix(product.vectors),
            centred.T @ expected_user_vectors,
            atol=1e-9,
        )
        np.testing.assert_allclose(
            collect_matrix(space.vectors(block)[0], "user_id"),
            expected_user_vectors,
            atol=1e-9,
        )
        assert (
            sum(shuffle.n_bytes for shuffle in collect_shuffle_metrics(written_dfs[-1]))
            < 4 * 100 * 65 * 8
        )


def test_stored_block_count_stays_bounded_across_iterations(spark, monkeypatch):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(svd, "MAX_BASIS_BLOCKS", 2)
    rating_matrix = np.random.default_rng(5).integers(1, 11, (90, 80)) / 2
    paths = []
    stored_block_counts = []
    original_write = BucketedLayout.write

    def spy_write(layout, df, path) -> None:
        original_write(layout, df, path)
        paths.append(Path(path))
        stored_block_counts.append(sum(block_path.exists() for block_path in paths))

    monkeypatch.setattr(BucketedLayout, "write", spy_write)
    fitted = svd.truncated_svd(
        create_ratings_dataframe(
            spark, ((*index, rating) for index, rating in np.ndenumerate(rating_matrix))
        ),
        2,
    )
    assert max(stored_block_counts) == svd.MAX_BASIS_BLOCKS + 2 < len(paths)
    assert [block_path for block_path in paths if block_path.exists()] == paths[
        -1:
    ] and fitted.movies.count() == 80
    expected_sigma = np.linalg.svd(
        rating_matrix - rating_matrix.mean(axis=1, keepdims=True), compute_uv=False
    )
    np.testing.assert_allclose(fitted.sigma, expected_sigma[:2], rtol=1e-4)


def test_movie_vectors_are_sent_once_per_task_regardless_of_panel_count(
    spark, monkeypatch
):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(panels, "RATINGS_PER_PANEL", (100, 100))
    monkeypatch.setattr(panels, "CELLS_PER_STRIP", 10)
    rating_matrix = np.random.default_rng(7).integers(1, 11, (120, 10)) / 2
    centred = rating_matrix - rating_matrix.mean(axis=1, keepdims=True)
    with movie_space.movie_space(
        create_ratings_dataframe(
            spark, ((*index, rating) for index, rating in np.ndenumerate(rating_matrix))
        ),
        3,
    ) as space:
        block = space.start(3, 0)
        joined_panels = space.panels._meetings(block.vectors, 3).toArrow()
        blocks = (block, space.gram_product(block))
    assert (
        len(joined_panels) == 3 * 12
        and len(joined_panels["pieces"].drop_null()) == 3 * panels.MIN_SPLITS
    )
    vectors, product = (
        to_matrix(vector_block.vectors.toArrow().sort_by("movie_id")["factors"])
        for vector_block in blocks
    )
    np.testing.assert_allclose(product, centred.T @ centred @ vectors, atol=1e-9)


@pytest.mark.parametrize("n_users", [90, 3], ids=["truncated", "rank-deficient"])
def test_large_blocks_are_shuffled_in_single_precision_unless_rank_deficient(
    spark, monkeypatch, n_users
):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(movie_space, "MAX_UNROUNDED_CELLS", 0)
    rating_matrix = np.random.default_rng(6).integers(1, 11, (n_users, 200)) / 2
    bytes_per_column = []
    original_gram_product = panels.Panels.gram_product

    def spy_gram_product(self, vectors, width, *args):
        bytes_per_column.append(
            sum(
                shuffle.n_bytes
                for shuffle in collect_shuffle_metrics(
                    original_gram_product(self, vectors, width, *args)
                )
            )
            / width
        )
        return original_gram_product(self, vectors, width, *args)

    monkeypatch.setattr(panels.Panels, "gram_product", spy_gram_product)
    fitted = svd.truncated_svd(
        create_ratings_dataframe(
            spark, ((*index, rating) for index, rating in np.ndenumerate(rating_matrix))
        ),
        12,
    )
    assert (bytes_per_column[1] < 0.55 * bytes_per_column[0]) == (n_users >= 12)
    expected_sigma = np.linalg.svd(
        rating_matrix - rating_matrix.mean(axis=1, keepdims=True), compute_uv=False
    )[:12]
    np.testing.assert_allclose(fitted.sigma, expected_sigma, rtol=1e-6)
    vectors = to_matrix(fitted.movies.toArrow()["factors"])
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(expected_sigma)), atol=1e-9
    )


def test_rating_counts_are_joined_without_shuffling_movie_vectors(spark, monkeypatch):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(movie_space, "MOVIES_PER_BUCKET", (5, 5))
    ratings = (
        (user, movie, 1 + user * movie % 5)
        for movie in range(12)
        for user in range(movie)
    )
    movies = svd.truncated_svd(create_ratings_dataframe(spark, ratings), 2).movies
    assert not any(
        "factors" in shuffle.columns for shuffle in collect_shuffle_metrics(movies)
    )
    assert {row.movie_id: row.n_train for row in movies.collect()} == {
        movie: movie for movie in range(1, 12)
    }
