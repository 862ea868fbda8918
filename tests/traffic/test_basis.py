"""Tests for on-disk storage of the SVD basis for a large catalogue."""

import numpy as np
import pytest

from matinee.kernels.arrays import to_matrix
from matinee.operators import movie_space, svd
from tests.support import create_ratings_dataframe


@pytest.mark.parametrize("max_blocks", [8, 3], ids=["one basis", "restarted"])
def test_large_basis_is_stored_in_single_precision_and_stays_orthonormal(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(movie_space, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(movie_space, "MAX_UNROUNDED_CELLS", 0)
    monkeypatch.setattr(svd, "MAX_BASIS_BLOCKS", max_blocks)
    rating_matrix = np.random.default_rng(2).integers(1, 11, (110, 150)) / 2
    bytes_per_value = []
    original_gram_product = movie_space.PartitionedSpace.rounded_gram_product

    def spy_gram_product(space, block):
        bytes_per_value.append(len(block.vectors.first().factors) // block.width)
        return original_gram_product(space, block)

    monkeypatch.setattr(
        movie_space.PartitionedSpace, "rounded_gram_product", spy_gram_product
    )
    fitted = svd.truncated_svd(
        create_ratings_dataframe(
            spark, ((*index, rating) for index, rating in np.ndenumerate(rating_matrix))
        ),
        4,
    )
    assert bytes_per_value[1] == 4
    expected_sigma = np.linalg.svd(
        rating_matrix - rating_matrix.mean(axis=1, keepdims=True), compute_uv=False
    )[:4]
    np.testing.assert_allclose(fitted.sigma, expected_sigma, rtol=1e-6)
    vectors = to_matrix(fitted.movies.toArrow()["factors"])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), rtol=0, atol=1e-12)
