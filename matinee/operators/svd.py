"""Truncated SVD of the ratings matrix A, centred on each user's mean, with missing entries treated as zero.

The right singular vectors are the leading eigenvectors of A'A, found by block Lanczos iteration with thick restarts.
Each iteration is one Spark pass over the ratings that multiplies a whole block of vectors, so it takes about six
passes where a single-vector solver would need several hundred.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matinee.functions.hashing import DEFAULT_SEED
from matinee.operators.movie_space import ROUNDING_ERROR, Block, Space, movie_space
from matinee.sources.join_layout import BucketedLayout

log = logging.getLogger(__name__)

TOLERANCE = 1e-3
N_OVERSAMPLES = 28
MAX_BASIS_BLOCKS = 8
MAX_PASSES = 300
# A good warm start appears converged immediately. The oversampled columns need this many passes to find a missing factor.
WARM_START_PASSES = 3
# Using A'A halves the significant digits: values below these fractions of the largest are rounding noise.
NEGLIGIBLE_SIGMA = 1e-6
NEGLIGIBLE_NORM = 2e-7


class Decomposition(NamedTuple):
    """SVD result, with `sigma` in descending order. `factors` holds rows of U * sigma in `users` and of V in `movies`.

    If `user_layout` is set, `users` is already partitioned into its buckets.
    """

    sigma: list[float]
    users: DataFrame
    movies: DataFrame
    user_layout: BucketedLayout | None = None


def truncated_svd(
    ratings: DataFrame,
    rank: int,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
    guess: DataFrame | None = None,
    for_users: DataFrame | None = None,
) -> Decomposition:
    """Decompose the centred ratings. The result has fewer than `rank` factors only if A itself has a lower rank.

    `guess` is a (movie_id, factors) warm start from similar ratings; it saves passes and meets the same tolerance.
    `for_users` limits which users get a vector; the factors are still fitted on all ratings.
    """
    with movie_space(ratings, rank + N_OVERSAMPLES, guess) as space:
        eigvals, factors = leading_eigenvectors(
            space, rank, tolerance, seed, 1 if guess is None else WARM_START_PASSES
        )
        user_ids = None if for_users is None else for_users.select("user_id")
        return Decomposition(
            np.sqrt(eigvals).tolist(),
            *space.vectors(factors, user_ids),
            space.user_layout,
        )


def leading_eigenvectors(
    space: Space, rank: int, tolerance: float, seed: int, min_passes: int = 1
) -> tuple[np.ndarray, Block]:
    """Return up to `rank` of the largest non-zero eigenvalues of `space.gram_product`, and a block of their eigenvectors.

    Iteration stops once every eigenpair (e, v) satisfies |A'Av - ev| <= `tolerance` * e.
    """
    with space.temporary_blocks() as retain:
        eigvals, basis, rotation = _converged_basis(
            space, rank, tolerance, seed, min_passes
        )
        return eigvals, retain(basis, rotation)


def _converged_basis(
    space: Space, rank: int, tolerance: float, seed: int, min_passes: int
) -> tuple[np.ndarray, list[Block], np.ndarray]:
    """Iterate to convergence and return the eigenvalues, the basis, and the eigenvectors' coefficients in that basis.

    Intermediate blocks are released as early as possible.
    """
    block_size = rank + N_OVERSAMPLES
    initial_block = space.start(block_size, seed)
    basis = [
        _orthonormalise_residual(space, [], initial_block, space.inner([initial_block]))
    ]
    space.discard([initial_block])
    projected = np.zeros((0, 0))
    allow_rounding = False

    for n_passes in range(1, MAX_PASSES + 1):
        image = (
            space.rounded_gram_product(basis[-1])
            if allow_rounding
            else space.gram_product(basis[-1])
        )
        products = space.inner([*basis, image])
        projection, residual_gram = _projection_and_residual_gram(products)
        projected = _extend_symmetric_matrix(projected, projection)
        eigvals, rotation = np.linalg.eigh(projected)
        eigvals = eigvals[::-1]
        rotation = rotation[:, ::-1]
        max_eigval = eigvals.max(initial=0.0)
        # Ritz values only increase. Once the top `rank` are well above rounding error, noise cannot be taken for a factor.
        allow_rounding = (
            np.count_nonzero(tolerance * eigvals > ROUNDING_ERROR * max_eigval) >= rank
        )

        # Only the last block's image has a component outside the basis, so that block's coefficients give the residuals.
        last_coeffs = rotation[len(projected) - len(residual_gram) :, :rank]
        residuals = np.sqrt(
            np.maximum(((residual_gram @ last_coeffs) * last_coeffs).sum(axis=0), 0)
        )
        thresholds = (
            tolerance * eigvals[:rank]
            + min(tolerance, 2 * NEGLIGIBLE_NORM) * max_eigval
        )
        if (
            n_passes >= min_passes and np.all(residuals <= thresholds)
        ) or not _orthonormalising_weights(products).size:
            n_factors = np.count_nonzero(
                eigvals[:rank] > NEGLIGIBLE_SIGMA**2 * max_eigval
            )
            log.info(
                "Found %d factors in %d passes over the data.", n_factors, n_passes
            )
            space.discard([image])
            return eigvals[:n_factors], basis, rotation[:, :n_factors]

        next_block = _orthonormalise_residual(space, basis, image, products)
        space.discard([image])
        if len(basis) == MAX_BASIS_BLOCKS:
            ritz_vectors = space.combine(basis, rotation[:, :block_size])
            space.discard(basis)
            basis = [ritz_vectors]
            projected = np.diag(eigvals[:block_size])
        basis.append(next_block)
    raise ArithmeticError(f"The decomposition did not converge in {MAX_PASSES} passes.")


def _projection_and_residual_gram(
    products: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients of a block's projection onto the basis, and the Gram matrix of its residual."""
    projection, gram = np.split(products, [len(products) - products.shape[1]])
    return projection, gram - projection.T @ projection


def _extend_symmetric_matrix(matrix: np.ndarray, new_columns: np.ndarray) -> np.ndarray:
    return np.block([[matrix, new_columns[: len(matrix)]], [new_columns.T]])


def _orthonormalise_residual(
    space: Space, basis: list[Block], block: Block, products: np.ndarray
) -> Block:
    """Orthonormalise the block against the basis, then reorthogonalise to remove the first sweep's rounding error."""
    first_sweep = space.draft([*basis, block], _orthonormalising_weights(products))
    weights = _orthonormalising_weights(space.inner([*basis, first_sweep]))
    # The first block's product may need full precision. Corrections need the basis, which is discarded once full.
    if not (space.is_rounded(block) and 0 < len(basis) < MAX_BASIS_BLOCKS):
        return space.combine([*basis, first_sweep], weights)
    rounded = space.combine([*basis, first_sweep], weights, np.float32)
    projection, residual_gram = _projection_and_residual_gram(
        space.inner([*basis, rounded])
    )
    # One Newton step reduces the rounding error to second order without rotating the columns.
    return space.corrected(
        [*basis, rounded],
        np.vstack([-projection, (3 * np.eye(len(residual_gram)) - residual_gram) / 2]),
    )


def _orthonormalising_weights(products: np.ndarray) -> np.ndarray:
    """Return weights that combine the basis and block into an orthonormal residual, dropping negligible directions."""
    projection, residual_gram = _projection_and_residual_gram(products)
    eigvals, eigvecs = np.linalg.eigh(residual_gram)
    scale = np.linalg.eigvalsh(products[len(projection) :]).max(initial=0.0)
    is_significant = eigvals > NEGLIGIBLE_NORM**2 * scale
    whitening = eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])
    return np.vstack([-projection @ whitening, whitening])
