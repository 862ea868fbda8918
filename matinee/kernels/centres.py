"""K-means kernels that process multiple sets of cluster centres at once."""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np

from matinee.kernels.arrays import lengths_to_offsets
from matinee.kernels.sparse import SparseRows

POINTS_PER_BATCH = 512
# Coordinates and distances are rounded to multiples of 1 / GRID_SCALE. Their sums are then exact in any order, so a fit
# does not depend on how the points are partitioned.
GRID_SCALE = 2.0**20


def tally(
    totals: np.ndarray, points: SparseRows, centre_sets: Sequence[np.ndarray]
) -> None:
    """Assign each point to its nearest centre in every set and update `totals` in place. Ties go to the first centre.

    `totals` has one row per centre, ordered by set, which accumulates the coordinate sums followed by the point count.
    The last column accumulates each set's sum of squared distances, in the row of that set's first centre.
    """
    centres = np.vstack(centre_sets)
    groups = []
    set_offsets = lengths_to_offsets(list(map(len, centre_sets)))
    # With a 1 appended to each point, the dot product gives the squared distance minus the point's squared norm.
    weights = np.column_stack([-2 * centres, (centres**2).sum(axis=1)])
    for k, group in groupby(range(len(centre_sets)), lambda i: len(centre_sets[i])):
        set_indices = list(group)
        groups.append(
            (
                k,
                slice(set_indices[0], set_indices[-1] + 1),
                slice(set_offsets[set_indices[0]], set_offsets[set_indices[-1] + 1]),
            )
        )

    for columns, dense in _iter_dense_batches(points, totals.shape[1] - 2):
        batch_weights = weights.take(columns, axis=1)
        dense_t = np.ascontiguousarray(dense.T)
        min_distances = np.empty((len(centre_sets), len(dense)))
        sums = np.empty(batch_weights.shape)
        for k, set_slice, row_slice in groups:
            distances = (batch_weights[row_slice] @ dense_t).reshape(-1, k, len(dense))
            is_nearest = (
                distances
                == distances.min(axis=1, out=min_distances[set_slice])[:, None]
            )
            distances[:] = (
                is_nearest
                if np.count_nonzero(is_nearest) == min_distances[set_slice].size
                else _first_only(is_nearest)
            )
            np.matmul(distances.reshape(-1, len(dense)), dense, out=sums[row_slice])
        min_distances += (dense[:, :-1] ** 2).sum(axis=1)
        totals[:, columns] += sums
        totals[set_offsets[:-1], -1] += snap_to_grid(min_distances).sum(axis=1)


def min_squared_distances(points: SparseRows, centres: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to its nearest centre."""
    weights = np.column_stack([-2 * centres, (centres**2).sum(axis=1)])
    min_distances = []
    for columns, dense in _iter_dense_batches(points, centres.shape[1]):
        min_distances.append(
            (weights[:, columns] @ dense.T).min(axis=0)
            + (dense[:, :-1] ** 2).sum(axis=1)
        )
    return snap_to_grid(np.concatenate(min_distances))


def recluster(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit at most `k` centres to a small set of distinct, weighted points.

    Initialises with k-means++, then runs Lloyd's algorithm until the cost stops decreasing or a cluster is empty.
    """
    if len(points) <= k:
        return points
    centre_indices = []
    costs = weights
    min_distances = np.inf
    while len(centre_indices) < k and costs.any():
        centre_indices.append(rng.choice(len(points), p=costs / costs.sum()))
        min_distances = np.minimum(
            min_distances, squared_distances(points[centre_indices[-1:]], points)[0]
        )
        costs = weights * min_distances

    centres, cost = points[centre_indices], np.inf
    while True:
        distances = squared_distances(centres, points)
        previous_cost = cost
        cost = distances.min(axis=0) @ weights
        assignment_weights = (
            distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        ) * weights
        if cost >= previous_cost or not assignment_weights.any(axis=1).all():
            return centres
        centres = (
            assignment_weights @ points / assignment_weights.sum(axis=1, keepdims=True)
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values * GRID_SCALE) / GRID_SCALE


def _first_only(is_nearest: np.ndarray) -> np.ndarray:
    """Break ties in a (set, centre, point) mask in place, keeping each point's first nearest centre per set."""
    is_unassigned = np.ones_like(is_nearest[:, 0])
    for centre_mask in is_nearest.swapaxes(0, 1):
        centre_mask &= is_unassigned
        is_unassigned ^= centre_mask
    return is_nearest


def _iter_dense_batches(
    points: SparseRows, n_dims: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (column indices, dense matrix) for each batch of points.

    Each matrix holds only the dimensions used by its batch, plus a column of ones mapped to index `n_dims`.
    """
    n_points = len(points.offsets) - 1
    rows = points.entry_rows()
    for start in range(0, n_points, POINTS_PER_BATCH):
        end = min(start + POINTS_PER_BATCH, n_points)
        entries = slice(points.offsets[start], points.offsets[end])
        active_dims, local_columns = np.unique(
            points.columns[entries], return_inverse=True
        )
        dense = np.zeros((end - start, len(active_dims) + 1))
        dense[rows[entries] - start, local_columns], dense[:, -1] = (
            snap_to_grid(points.values[entries]),
            1,
        )
        yield np.append(active_dims, n_dims), dense
