"""User segmentation model: k-means clustering of standardised genre preferences."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from matinee.functions.hashing import DEFAULT_SEED
from matinee.kernels.arrays import to_matrix
from matinee.operators.kmeans import assign_to_centres, fit_kmeans
from matinee.operators.taste import Tastes
from matinee.sources.literals import create_small_dataframe
from matinee.sources.releases import Release, get_latest_release

N_SEGMENTS = 5
NO_SEGMENT = -1
ELBOW_RANGE = range(2, 11)


def elbow_curve(
    tastes: Tastes,
    segment_counts: Sequence[int] = ELBOW_RANGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (n_segments, n_users, inertia) for each segment count. Inertia measures within-cluster dispersion."""
    n_users = tastes.points.count()
    fits = fit_kmeans(tastes.points, tastes.n_genres, segment_counts, seed=seed)
    curve = [(k, n_users, fit.inertia) for k, fit in fits.items()]
    return create_small_dataframe(
        tastes.points.sparkSession,
        "n_segments int, n_users bigint, inertia double",
        curve,
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means model. Row i of `centres` is segment i's centroid, with one value per feature in the training `scale`."""

    scale: DataFrame
    centres: np.ndarray

    @classmethod
    def fit(
        cls, tastes: Tastes, n_segments: int = N_SEGMENTS, seed: int = DEFAULT_SEED
    ) -> "SegmentModel":
        """Cluster the taste profiles. Segments are numbered by minimum user id, as k-means label order is arbitrary."""
        centres = fit_kmeans(tastes.points, tastes.n_genres, [n_segments], seed=seed)[
            n_segments
        ].centres
        min_user_ids = dict(
            assign_to_centres(tastes.points, centres)
            .groupBy("segment")
            .min("user_id")
            .collect()
        )
        return cls(tastes.scale, centres[sorted(min_user_ids, key=min_user_ids.get)])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentModel | None":
        """Load the saved model, or return None if there is none. Recommendations do not depend on it."""
        release = get_latest_release(spark, folder)
        if release is None:
            return None
        return cls(
            release.read("scaling"),
            to_matrix(release.read("centres").toArrow().sort_by("segment")["centre"]),
        )

    def save(self, release: Release) -> None:
        centres = create_small_dataframe(
            release.spark, "segment int, centre array<double>", enumerate(self.centres)
        )
        release.write_all(scaling=self.scale, centres=centres)

    def assign(self, tastes: Tastes) -> DataFrame:
        """Return (user_id, segment, sq_distance) for every user with a taste profile, using the training scaling."""
        if tastes.scale is self.scale:
            return assign_to_centres(tastes.points, self.centres)
        # Missing values are imputed from the current users. Applying that offset to the centroids keeps points sparse.
        return assign_to_centres(
            tastes.points_on(self.scale),
            self.centres - tastes.mean_point_on(self.scale),
        )

    def assign_users(self, users: DataFrame, tastes: Tastes) -> DataFrame:
        """Return (user_id, has_profile, segment, sq_distance) for `users`. Users without a profile get segment -1."""
        user_tastes = Tastes(
            tastes.rated.join(users, "user_id", "left_semi"), tastes.scale
        )
        return users.join(self.assign(user_tastes), "user_id", "left").selectExpr(
            "user_id",
            "segment IS NOT NULL AS has_profile",
            f"coalesce(segment, {NO_SEGMENT}) AS segment",
            "sq_distance",
        )
