"""K-means on sparse (user_id, axes, values) points, with multiple runs per k that share Spark passes.

The first few passes sample candidate centres from all points, as in k-means|| (Bahmani et al., 2012). Each run is
initialised independently from these candidates. Each later pass performs one Lloyd iteration for all unconverged runs,
so ninety runs scan the points about as often as the slowest run would alone.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matinee.functions.hashing import DEFAULT_SEED
from matinee.kernels.arrays import lengths_to_offsets, unnest
from matinee.kernels.centres import (
    min_squared_distances,
    snap_to_grid,
    recluster,
    squared_distances,
    tally,
)
from matinee.kernels.sparse import SparseRows
from matinee.operators.tasks import sum_over_batches

log = logging.getLogger(__name__)

N_INIT = 10
# A run has converged when every centre is within this many standard deviations of its cluster mean.
TOLERANCE = 0.003
SEEDING_ROUNDS = 4
DRAWS_PER_ROUND = 256
# Limits the sample size for high-dimensional data, though never below twice the largest k per round.
SAMPLED_CELLS_PER_ROUND = 1 << 20
# While the centres keep moving in the same direction, scale the Lloyd step by OVER_RELAXATION and add MOMENTUM times
# the previous update.
OVER_RELAXATION, MOMENTUM = 1.9, 0.5
# Limit on the centre coordinates sent to tasks in one pass. Runs that do not fit are deferred to a later pass.
MAX_CENTRE_CELLS = 1 << 22


class Clustering(NamedTuple):
    """Cluster centres and inertia (the sum of squared distances from each point to its nearest centre)."""

    centres: np.ndarray
    inertia: float


def fit_kmeans(
    points: DataFrame,
    n_features: int,
    k_values: Sequence[int],
    starts: int = N_INIT,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit k-means on materialised points and return the lowest-inertia clustering for each k.

    Each of the `starts` runs per k is initialised and iterated to convergence on the full dataset. A result has
    fewer than k centres if there are fewer than k distinct points.
    """
    if min(k_values, default=0) < 1:
        raise ValueError(
            f"There must be at least one k, and each must be at least 1; got {list(k_values)}."
        )
    n_tasks = points.rdd.getNumPartitions()
    candidates = _sample_candidates(points, n_features, max(k_values), seed)
    if not len(candidates):
        return dict.fromkeys(k_values, Clustering(candidates, 0.0))

    cluster_stats = _tallies(points, [candidates], n_tasks)[0]
    cluster_stats = cluster_stats[cluster_stats[:, -2] > 0]
    means = cluster_stats[:, :-2] / cluster_stats[:, -2:-1]
    sizes = cluster_stats[:, -2]
    runs = {
        k: [
            _KMeansRun(recluster(means, sizes, k, _make_rng(seed, k, run_id)))
            for run_id in range(starts)
        ]
        for k in k_values
    }

    n_passes = 0
    while pending_runs := [run for k in runs for run in runs[k] if run.result is None]:
        cell_offsets = lengths_to_offsets([run.centres.size for run in pending_runs])[
            :-1
        ]
        active_runs = pending_runs[: np.count_nonzero(cell_offsets < MAX_CENTRE_CELLS)]
        for run, stats in zip(
            active_runs, _tallies(points, [run.centres for run in active_runs], n_tasks)
        ):
            run.advance(stats, candidates, tolerance)
        n_passes += 1
    log.info(
        "%d starts converged in %d passes over the points.",
        starts * len(runs),
        n_passes,
    )
    return {
        k: min(
            (run.result for run in runs[k]), key=lambda clustering: clustering.inertia
        )
        for k in runs
    }


def assign_to_centres(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Return (user_id, segment, sq_distance) for each point's nearest centre, breaking ties by lowest index."""
    centres_t = np.ascontiguousarray(centres.T)
    centre_sq_norms = (centres**2).sum(axis=1)

    def find_nearest_centres(rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        point_sq_norms = np.bincount(
            rows.entry_rows(), rows.values**2, len(rows.offsets) - 1
        )
        partial_dists = centre_sq_norms - 2 * rows.times(centres_t)
        return partial_dists.argmin(axis=1).astype(np.int32), np.maximum(
            point_sq_norms + partial_dists.min(axis=1), 0
        )

    return map_points(points, find_nearest_centres, "segment int, sq_distance double")


def map_points(
    points: DataFrame, func: Callable[[SparseRows], Iterable[np.ndarray]], schema: str
) -> DataFrame:
    """Apply `func` to each batch of points, returning `user_id` and the output columns defined by `schema`."""
    output_schema = StructType.fromDDL(f"user_id bigint, {schema}")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["user_id"], *func(to_sparse_rows(batch))], output_schema.names
            )

    return points.mapInArrow(map_batches, output_schema)


def to_sparse_rows(batch: pa.RecordBatch | pa.Table) -> SparseRows:
    return SparseRows(*unnest(batch["axes"]), unnest(batch["values"])[1])


class _KMeansRun:
    """State of a single k-means run. `result` is None until the run converges.

    Lloyd's algorithm converges slowly, so updates use over-relaxation and momentum. If that increases the inertia,
    the run falls back to the standard Lloyd step.
    """

    def __init__(self, centres: np.ndarray):
        self.result = None
        self._rest_at(centres)

    def advance(
        self, stats: np.ndarray, candidates: np.ndarray, tolerance: float
    ) -> None:
        """Update the centres from their `tally` statistics, reseeding an empty cluster at the farthest candidate."""
        counts = stats[:, -2:-1]
        inertia = abs(float(stats[0, -1]))
        step = (stats[:, :-2] - counts * self.centres) / np.maximum(counts, 1)
        if inertia > self._inertia_before:
            self._rest_at(self._plain_centres)
        elif not counts.all():
            min_sq_dists = snap_to_grid(
                squared_distances(candidates, self.centres).min(axis=1)
            )
            farthest = (
                candidates[min_sq_dists.argmax(keepdims=True)]
                if min_sq_dists.any()
                else candidates[:0]
            )
            self._rest_at(
                np.vstack([np.delete(self.centres, counts.argmin(), axis=0), farthest])
            )
        elif (step**2).sum(axis=1).max() <= tolerance**2:
            self.result = Clustering(self.centres, inertia)
        else:
            is_same_direction = (counts * step * self._move).sum() > 0
            self._move = (
                OVER_RELAXATION * step + MOMENTUM * self._move
                if is_same_direction
                else step
            )
            self._inertia_before, self._plain_centres = inertia, self.centres + step
            self.centres = self.centres + self._move

    def _rest_at(self, centres: np.ndarray) -> None:
        self.centres = self._plain_centres = centres
        self._move, self._inertia_before = np.zeros_like(centres), np.inf


def _tallies(
    points: DataFrame, centre_sets: list[np.ndarray], n_tasks: int
) -> list[np.ndarray]:
    """Compute the cluster statistics (see `tally`) for each set of centres in a single pass over the points."""
    offsets = lengths_to_offsets(list(map(len, centre_sets)))
    shape = int(offsets[-1]), centre_sets[0].shape[1] + 2
    stats = sum_over_batches(
        points,
        lambda acc, batch: tally(acc, to_sparse_rows(batch), centre_sets),
        shape,
        n_tasks,
    )
    return np.split(stats, offsets[1:-1])


def _sample_candidates(
    points: DataFrame, n_features: int, max_k: int, seed: int
) -> np.ndarray:
    """Sample at least `max_k` distinct, well-spread candidate centres, or all distinct points if there are fewer."""
    n_samples = max(
        2 * max_k, min(DRAWS_PER_ROUND, SAMPLED_CELLS_PER_ROUND // max(n_features, 1))
    )
    candidates = np.zeros((0, n_features))
    n_rounds = 0
    while n_rounds < SEEDING_ROUNDS or len(candidates) < max_k:
        samples = _sample_by_distance(
            points, candidates, n_samples, f"{seed}L, {n_rounds}"
        )
        if not len(samples):
            break
        candidates = np.unique(np.vstack([candidates, samples]), axis=0)
        n_rounds = n_rounds + 1
    return candidates


def _sample_by_distance(
    points: DataFrame, candidates: np.ndarray, n: int, salt: str
) -> np.ndarray:
    """Sample up to `n` points without replacement, weighted by squared distance to the nearest candidate.

    Each point's sort key is an exponential variate divided by its weight, and the smallest keys are selected. This
    avoids computing the sum of the weights.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = (
                min_squared_distances(to_sparse_rows(batch), candidates)
                if len(candidates)
                else np.ones(len(batch))
            )
            eligible = np.flatnonzero(weights > 0)
            sort_keys = np.asarray(batch["wait"])[eligible] / weights[eligible]
            selected = np.argsort(sort_keys)[:n]
            yield batch.select(["axes", "values"]).take(
                eligible[selected]
            ).append_column("wait", sort_keys[selected])

    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(user_id, {salt}), 11) + 1) / pow(2, 53)"
    )
    keyed = points.selectExpr("axes", "values", f"-ln({uniform_expr}) AS wait")
    rows = to_sparse_rows(
        keyed.mapInArrow(sample_batches, keyed.schema)
        .orderBy("wait")
        .limit(n)
        .toArrow()
    )
    samples = np.zeros((len(rows.offsets) - 1, candidates.shape[1]))
    samples[rows.entry_rows(), rows.columns] = snap_to_grid(rows.values)
    return samples


def _make_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_ids])
