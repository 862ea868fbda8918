"""Tests comparing batched k-means, where runs share passes over the data, with sequential reference runs."""

import numpy as np
import pytest

from matinee.kernels import centres
from matinee.kernels.sparse import SparseRows
from matinee.operators import kmeans
from matinee.queries import segments
from matinee.sources.scratch import materialise
from tests.brute_force import best_inertia, squared_distances
from tests.support import create_dataframe


def create_sparse_points(spark, points: np.ndarray):
    rows = (
        (user_id, np.flatnonzero(point).tolist(), point[point != 0])
        for user_id, point in enumerate(points)
    )
    return create_dataframe(
        spark, "user_id bigint, axes array<int>, values array<double>", rows
    )


@pytest.fixture(scope="module")
def blobs() -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(3000, 3))
        + 3 * rng.normal(size=(5, 3))[rng.integers(5, size=3000)]
    )


def test_inertia_on_many_distinct_points_matches_best_of_ten_reference_runs(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.standard_t(4, size=(20_000, 6)), np.zeros((10_000, 6))])
    for k, fit in kmeans.fit_kmeans(
        materialise(create_sparse_points(spark, points)), 6, [4]
    ).items():
        assert fit.inertia == pytest.approx(
            squared_distances(points, fit.centres).min(axis=1).sum(), rel=1e-5
        )
        assert fit.inertia == pytest.approx(best_inertia(points, k), rel=0.03)


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    fits = kmeans.fit_kmeans(
        create_sparse_points(spark, np.array([[0.0]] * 500 + [[1.0], [9.0]])),
        1,
        [2, 3, 4],
    )
    assert [(len(fit.centres), round(fit.inertia, 3)) for fit in fits.values()] == [
        (2, 0.998),
        (3, 0),
        (3, 0),
    ]


def test_initialisation_continues_until_rare_points_are_sampled(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "DRAWS_PER_ROUND", 1)
    monkeypatch.setattr(kmeans, "SEEDING_ROUNDS", 1)
    points = np.repeat([[0.0], [1000.0], [1.0], [0.01]], [3000, 300, 30, 1], axis=0)
    fit = kmeans.fit_kmeans(create_sparse_points(spark, points), 1, [4])[4]
    assert (len(fit.centres), fit.inertia) == (4, 0)


def test_batched_cluster_stats_match_lloyd_step_for_each_centroid_set():
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (1300, 4)).astype(float)
    centroid_sets = [rng.integers(-2, 3, (k, 4)).astype(float) for k in (1, 3, 3, 2, 3)]
    totals = np.zeros((12, 6))
    centres.tally(
        totals,
        SparseRows.from_entries(*np.nonzero(points), points[points != 0], len(points)),
        centroid_sets,
    )
    for centroids, stats in zip(centroid_sets, np.split(totals, [1, 4, 7, 9])):
        distances = squared_distances(points, centroids)
        membership = distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        assert np.array_equal(stats[:, :4], membership @ points) and np.array_equal(
            stats[:, 4], membership.sum(axis=1)
        )
        assert stats[0, 5] == distances.min(axis=1).sum()


def test_runs_share_passes_and_converge_independently(spark, monkeypatch, blobs):
    runs_per_pass = []
    original_tallies = kmeans._tallies
    monkeypatch.setattr(
        kmeans,
        "_tallies",
        lambda *args: runs_per_pass.append(len(args[1])) or original_tallies(*args),
    )
    fits = kmeans.fit_kmeans(
        create_sparse_points(spark, blobs).coalesce(2), 3, range(2, 11)
    )
    assert (
        runs_per_pass[1] == 90
        and runs_per_pass[1:] == sorted(runs_per_pass[1:], reverse=True)
        and len(runs_per_pass) < 60
    )
    for k, fit in fits.items():
        labels = squared_distances(blobs, fit.centres).argmin(axis=1)
        means = [blobs[labels == label].mean(axis=0) for label in range(k)]
        assert (
            np.linalg.norm(means - fit.centres, axis=1).max() <= kmeans.TOLERANCE + 1e-6
        )


def test_fit_is_independent_of_partitioning_and_runs_per_pass(
    spark, monkeypatch, blobs
):
    points = create_sparse_points(spark, blobs)
    batched_fit = kmeans.fit_kmeans(points.coalesce(1), 3, [5], starts=3)[5]
    monkeypatch.setattr(kmeans, "MAX_CENTRE_CELLS", 20)
    sequential_fit = kmeans.fit_kmeans(
        materialise(points.repartition(3)), 3, [5], starts=3
    )[5]
    assert (
        np.array_equal(batched_fit.centres, sequential_fit.centres)
        and batched_fit.inertia == sequential_fit.inertia
    )


def test_empty_cluster_is_reinitialised(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "recluster", lambda *_: np.array([[0.0], [99.0]]))
    fit = kmeans.fit_kmeans(
        create_sparse_points(spark, np.array([[-1.0], [1.0], [7.0], [9.0]])),
        1,
        [2],
        starts=1,
    )[2]
    assert (fit.centres.tolist(), fit.inertia) == ([[0], [8]], 4)


def test_segmentation_spark_job_count_is_bounded(spark, large_dir):
    spark.sparkContext.setJobGroup("segmenting", "counted by the test")
    try:
        segments.segment_users(spark, large_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("segmenting"))
        < 150
    )
