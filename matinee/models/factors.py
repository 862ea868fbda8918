"""Collaborative filtering model: a truncated SVD of the ratings matrix, mean-centred per user."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    posexplode,
    when,
)

from matinee.functions.hashing import DEFAULT_SEED
from matinee.functions.ratings import clip_to_scale
from matinee.functions.vectors import leading_dots
from matinee.operators.interactions import (
    MIN_MOVIE_RATINGS,
    MIN_USER_RATINGS,
    USER_MOVIE_KEYS,
    TEST_FRACTION,
    mean_centre,
    min_support_filter,
    train_test_split,
    user_means,
)
from matinee.operators.products import Tiles, unpack_factors
from matinee.operators.retrieval import MovieIndex
from matinee.operators.svd import truncated_svd
from matinee.operators.tasks import repartition_small_input, task_count
from matinee.session import run_concurrently
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.literals import create_small_dataframe
from matinee.sources.releases import Release, require_release, create_scratch_release
from matinee.sources.scratch import materialise

RANK = 100
# Predicted rating for users or movies not seen in training.
FALLBACK_RATING = 3.5
RATINGS_PER_USER_BUCKET = (10_000, 2_000_000)
# Number of most-rated movies whose vectors are broadcast at prediction time.
BROADCAST_MOVIES = 50_000


class Split(NamedTuple):
    """The output of `train_test_split`."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'").drop("split")

    @property
    def test(self) -> DataFrame:
        """The test set as (user_id, movie_id, actual)."""
        return self.rows.filter("split = 'test'").selectExpr(
            *USER_MOVIE_KEYS, "rating AS actual"
        )

    def user_layout(self) -> BucketedLayout:
        """Return a user bucketing layout sized for this split, for saving a model that will be served repeatedly."""
        return BucketedLayout(
            "user_id",
            task_count(
                self.rows.sparkSession, self.rows.count(), *RATINGS_PER_USER_BUCKET
            ),
        )


@dataclass(frozen=True)
class FactorSettings:
    """Settings for training data selection and the number of latent factors."""

    min_user_ratings: int = MIN_USER_RATINGS
    min_movie_ratings: int = MIN_MOVIE_RATINGS
    rank: int = RANK
    test_share: float = TEST_FRACTION
    seed: int = DEFAULT_SEED

    def split(self, ratings: DataFrame) -> Split:
        """Filter by minimum support, then split. The result is materialised because hashing costs more than a scan."""
        filtered = min_support_filter(
            ratings.select(*USER_MOVIE_KEYS, "rating"),
            self.min_user_ratings,
            self.min_movie_ratings,
        )
        return Split(
            materialise(
                train_test_split(
                    repartition_small_input(filtered, *USER_MOVIE_KEYS),
                    self.test_share,
                    self.seed,
                )
            )
        )


# The serving model trains only on users and movies with enough ratings; evaluation uses every rating.
SERVING = FactorSettings()
EVALUATION = FactorSettings(min_user_ratings=1, min_movie_ratings=1)


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for `users` (user_id, n_train, user_mean, factors) and `movies` (movie_id, n_train, factors).

    User vectors are scaled by the singular values, stored in `spectrum` as (factor, sigma). Movie vectors are
    orthonormal. A model saved with a `layout` also exposes `bucketed_users`, which need no shuffle at serving time.
    Fitting a large catalogue leaves the users bucketed by `fitted_layout`, which is preserved on save.
    """

    users: DataFrame
    movies: DataFrame
    spectrum: DataFrame
    layout: BucketedLayout | None = None
    bucketed_users: DataFrame | None = None
    fitted_layout: BucketedLayout | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        rank: int = RANK,
        seed: int = DEFAULT_SEED,
        guess: DataFrame | None = None,
        for_users: DataFrame | None = None,
    ) -> "FactorModel":
        """Factorise the ratings, optionally warm-starting from a previous model's movie vectors in `guess`.

        The vectors are computed lazily on save, so save the model right after fitting. User vectors take most of the
        storage; with `for_users`, the model trains on all ratings but keeps only those users' vectors.
        """
        sigma, users, movies, layout = truncated_svd(
            train, rank, seed=seed, guess=guess, for_users=for_users
        )
        spectrum = create_small_dataframe(
            train.sparkSession, "factor int, sigma double", enumerate(sigma, 1)
        )
        return cls(users, movies, spectrum, fitted_layout=layout)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        return cls._read(require_release(spark, folder, "factor model"))

    @classmethod
    def _read(cls, release: Release) -> "FactorModel":
        tables = map(release.read, ("user_factors", "movie_factors", "spectrum"))
        return cls(
            *tables,
            release.layout("user_factors"),
            release.read_for_joins("user_factors"),
        )

    def save(
        self, release: Release, layout: BucketedLayout | None = None
    ) -> "FactorModel":
        """Write the model's tables and return the reloaded model, so Spark has accurate sizes for join planning."""
        is_partitioned = self.fitted_layout is not None
        run_concurrently(
            release.spark,
            lambda: release.write_for_joins(
                "user_factors", self.users, self.fitted_layout or layout, is_partitioned
            ),
            lambda: release.write_all(
                movie_factors=self.movies, spectrum=self.spectrum
            ),
        )
        return self._read(release)

    def stored(self) -> "FactorModel":
        """Save the model to the shared scratch folder and return it for use within the current job."""
        return self.save(create_scratch_release(self.users.sparkSession, "factors"))

    def reconstruct(self, pairs: DataFrame) -> DataFrame:
        """Return the known (user_id, movie_id) pairs with their unclipped rating: user mean plus factor dot product.

        A matrix block covers few movies, so the movie vectors are filtered before any vectors are shuffled.
        """
        pairs = materialise(pairs)
        requested_movies = self.movies.join(
            materialise(pairs.select("movie_id").distinct()), "movie_id", "left_semi"
        )
        known_pairs = (
            replace(self, movies=materialise(requested_movies))
            ._with_cells(pairs, [None])
            .filter("known")
        )
        return known_pairs.selectExpr(
            *pairs.columns, "user_mean + cells[0] AS reconstructed"
        )

    def predict(self, pairs: DataFrame, fallback: float = FALLBACK_RATING) -> DataFrame:
        """Add a `known` flag and the `predicted` rating to (user_id, movie_id) pairs."""
        return self._with_cells(pairs, [None]).select(
            *pairs.columns, "known", _prediction("cells[0]", fallback)
        )

    def predict_at_ranks(
        self, pairs: DataFrame, ranks: Sequence[int], fallback: float = FALLBACK_RATING
    ) -> DataFrame:
        """Predict ratings for each `n_factors` in `ranks`. The leading factors form the optimal lower-rank model."""
        per_rank = self._with_cells(pairs, ranks).select(
            "*", posexplode(lit(list(ranks))).alias("at", "n_factors")
        )
        return per_rank.select(
            *pairs.columns, "n_factors", _prediction("cells[at]", fallback)
        )

    def best_unrated(
        self,
        rated: DataFrame,
        n: int,
        users: DataFrame | None = None,
        approximate: bool = False,
        index: MovieIndex | None = None,
    ) -> DataFrame:
        """Return the top `n` unrated movies as (user_id, movie_ids, scores) for known `users` (default: all users).

        Pass a prebuilt `index` of the model's movies to avoid rebuilding it on every call.
        """
        user_factors = self.users if self.layout is None else self.bucketed_users
        if users is not None:
            user_factors = user_factors.join(
                users if self.layout is None else self.layout.dealt(users),
                "user_id",
                "left_semi",
            )
        index = index or MovieIndex(self.movies.select("movie_id", "factors"))
        return index.best_unrated(user_factors, rated, n, approximate, self.layout)

    def fold_in(self, ratings: DataFrame, min_ratings: int = 5) -> "FactorModel":
        """Build a model for users not seen in training by projecting their ratings onto the existing movie vectors."""
        new_user_ratings = ratings.join(self.users, "user_id", "left_anti")
        valid_ratings = materialise(
            new_user_ratings.join(self.movies, "movie_id", "left_semi")
        )
        means = user_means(valid_ratings).filter(f"n_ratings >= {min_ratings}")
        centred_ratings = mean_centre(valid_ratings, means).selectExpr(
            *USER_MOVIE_KEYS, "centred AS value"
        )
        vectors = unpack_factors(
            Tiles(centred_ratings).weighted_sums(self.movies, "movie_id"), "user_id"
        )
        users = means.withColumnRenamed("n_ratings", "n_train").join(vectors, "user_id")
        return FactorModel(materialise(users), self.movies, self.spectrum)

    def cumulative_spectrum(self) -> DataFrame:
        """Return `spectrum` with the cumulative sum of the singular values as a fraction of their total."""
        cumulative_window = Window.orderBy("factor").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_share = F.sum("sigma").over(cumulative_window) / F.sum("sigma").over(
            total_window
        )
        return self.spectrum.withColumn("cumulative_share", cumulative_share)

    def _with_cells(self, pairs: DataFrame, ranks: Sequence[int | None]) -> DataFrame:
        """Add a `known` flag and `cells`, the user-movie dot product at each rank, to the pairs.

        User vectors are joined in the last shuffle, where only pairs with a rarely rated movie carry a movie vector.
        Those vectors are shuffled in single precision, whose error is far below the tolerance of the decomposition.
        """
        users = self.users if self.layout is None else self.bucketed_users
        most_rated = (
            self.movies.orderBy(desc("n_train"), "movie_id")
            .limit(BROADCAST_MOVIES)
            .select("movie_id")
        )
        popular_movies, rare_movies = (
            self.movies.join(broadcast(most_rated), "movie_id", join_type).selectExpr(
                "movie_id",
                f"n_train AS {prefix}_ratings",
                f"CAST(factors AS array<{element_type}>) AS {prefix}_factors",
            )
            for prefix, join_type, element_type in (
                ("popular", "left_semi", "double"),
                ("rare", "left_anti", "float"),
            )
        )
        coalesced_columns = {
            f"movie_{name}": coalesce(f"popular_{name}", f"rare_{name}")
            for name in ("ratings", "factors")
        }
        # Pairs with an unknown user get the fallback rating, so they do not need a movie vector.
        enriched_pairs = (
            pairs.join(
                self.users.selectExpr("user_id", "true AS has_user"), "user_id", "left"
            )
            .join(rare_movies, "movie_id", "left")
            .withColumn("rare_factors", expr("IF(has_user, rare_factors, NULL)"))
        )
        return (
            (
                enriched_pairs
                if self.layout is None
                else self.layout.dealt(enriched_pairs)
            )
            .join(
                users.selectExpr("user_id", "user_mean", "factors AS user_factors"),
                "user_id",
                "left",
            )
            .join(broadcast(popular_movies), "movie_id", "left")
            .withColumns(coalesced_columns)
            .selectExpr(
                "*", "user_mean IS NOT NULL AND movie_ratings IS NOT NULL AS known"
            )
            .withColumn("cells", leading_dots("user_factors", "movie_factors", ranks))
        )


def _prediction(dot_product_expr: str, fallback: float) -> Column:
    return (
        when(col("known"), clip_to_scale(expr(f"user_mean + {dot_product_expr}")))
        .otherwise(fallback)
        .alias("predicted")
    )
