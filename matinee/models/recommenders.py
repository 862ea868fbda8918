"""Batch recommenders. Each processes a whole table of users or requests in one Spark job."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.operators import hybrid
from matinee.operators.blocks import explode_lists
from matinee.operators.hybrid import CONTENT_WEIGHT
from matinee.operators.interactions import USER_MOVIE_KEYS, top_rated_per_user
from matinee.operators.joins import skew_join, union_by_name, with_totals
from matinee.operators.neighbours import SEED_KEY
from matinee.operators.popularity import most_popular
from matinee.operators.ranking import top_per_group
from matinee.operators.retrieval import MovieIndex
from matinee.operators.routing import (
    HYBRID_MIN_RATINGS,
    LIST_LENGTH,
    MAX_LIST_LENGTH,
    require_list_length,
    user_routes,
)
from matinee.operators.search import Titles
from matinee.operators.tasks import repartition_small_input
from matinee.session import run_concurrently
from matinee.sources.buckets import BucketedTable, Buckets
from matinee.sources.literals import create_small_dataframe
from matinee.sources.scratch import materialise, make_scratch_path, temporary_tables

SEEDS_PER_USER = 10
CANDIDATES_PER_SOURCE = 200
USERS_PER_PORTION = 500_000


def ratings_of(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the materialised (user_id, movie_id, rating) rows for the given users."""
    user_ratings = skew_join(
        ratings.select(*USER_MOVIE_KEYS, "rating"),
        users.select("user_id"),
        "user_id",
        "left_semi",
    )
    return materialise(repartition_small_input(user_ratings, *USER_MOVIE_KEYS))


def top_rated_seeds(ratings: DataFrame, n: int = 1) -> DataFrame:
    """Return each user's `n` highest-rated movies as (user_id, seed_movie_id, rating), with no minimum rating."""
    return materialise(
        top_rated_per_user(ratings, n).selectExpr(
            "user_id", f"movie_id AS {SEED_KEY}", "rating"
        )
    )


def filter_valid_seeds(seeds: DataFrame, content: ContentModel) -> DataFrame:
    """Keep the rows whose seed movie is in the cleaned catalogue."""
    return seeds.join(
        content.movies.selectExpr(f"movie_id AS {SEED_KEY}"), SEED_KEY, "left_semi"
    )


def recommend_from_seeds(
    seeds: DataFrame,
    content: ContentModel,
    n: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Add (rank, movie_id, similarity) for the `n` nearest neighbours of each row's seed movie.

    Already rated movies are kept by default. If `seen` holds these users' ratings (assumed to be few per user), those
    movies are excluded and backfilled with the next nearest neighbours.
    """
    if seen is None:
        return explode_lists(
            skew_join(seeds, content.neighbours(n, seeds), SEED_KEY), "similarity"
        )
    unseen = recommend_from_seeds(seeds, content, n + HYBRID_MIN_RATINGS).join(
        seen, USER_MOVIE_KEYS, "left_anti"
    )
    return top_per_group(unseen, ["user_id"], ["rank"], n)


def with_popular_recommendations(users: DataFrame, popular: DataFrame) -> DataFrame:
    """Cross join users with the `most_popular` rows, adding (model_used, rank, movie_id, weighted_score)."""
    top_movies = popular.selectExpr(
        "collect_list(struct(rank, movie_id, weighted_score)) AS top"
    )
    return with_totals(users, top_movies).selectExpr(
        *users.columns, "'popularity' AS model_used", "inline(top)"
    )


def recommend_cold_start(
    seeds: DataFrame,
    content: ContentModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = LIST_LENGTH,
    exclude_seen: bool = False,
) -> DataFrame:
    """Recommend the neighbours of each content-route user's single seed, or popular movies if the seed is unknown."""
    content_recs = recommend_from_seeds(
        seeds, content, n, ratings if exclude_seen else None
    )
    unmatched_seeds = seeds.join(
        content.movies.selectExpr(f"movie_id AS {SEED_KEY}"), SEED_KEY, "left_anti"
    )
    fallback_recs = with_popular_recommendations(
        unmatched_seeds, most_popular(ratings, movies, n)
    )
    return union_by_name(
        [content_recs.withColumn("model_used", lit("content")), fallback_recs]
    )


def collaborative_lists(
    factors: FactorModel,
    rated: DataFrame,
    movies: DataFrame,
    n: int = LIST_LENGTH,
    users: DataFrame | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Return each user's top `n` predictions, excluding `rated`. Movies missing from `movies` leave gaps in `rank`."""
    top_predictions = explode_lists(
        factors.best_unrated(rated, n, users, approximate), "predicted_rating"
    )
    return top_predictions.join(movies, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "genres", "predicted_rating"
    )


def content_sources(
    user_ratings: DataFrame, content: ContentModel, n_candidates: int
) -> hybrid.Sources:
    """Build candidate sources from the neighbours of each user's top-rated movies, with empty predictions."""
    seeds = top_rated_seeds(user_ratings, SEEDS_PER_USER)
    empty_predictions = create_small_dataframe(
        user_ratings.sparkSession, hybrid.PREDICTION_SCHEMA
    )
    return hybrid.Sources(
        seeds, user_ratings, content.neighbours(n_candidates, seeds), empty_predictions
    )


def content_candidates(
    users: DataFrame,
    ratings: DataFrame,
    content: ContentModel,
    n_candidates: int = CANDIDATES_PER_SOURCE,
) -> DataFrame:
    """Return only the hybrid model's content-based candidates, as (user_id, movie_id, n_seeds, content_raw)."""
    sources = content_sources(ratings_of(users, ratings), content, n_candidates)
    return hybrid.candidates(sources).select(*USER_MOVIE_KEYS, "n_seeds", "content_raw")


@dataclass(frozen=True)
class RecommendationSettings:
    """Settings for personalised recommendations.

    `n_candidates` movies are retrieved per seed and from the factor model. The blended score of a candidate from only
    one model is multiplied by `one_sided_factor`. With `exclude_seen`, the content route also excludes rated movies.
    """

    n_candidates: int = CANDIDATES_PER_SOURCE
    one_sided_factor: float = 1.0
    exclude_seen: bool = False


@dataclass(frozen=True)
class Recommender:
    """Applies the content and factor models to a set of ratings and a movie catalogue.

    User-independent data is computed lazily and cached.
    """

    ratings: DataFrame
    movies: DataFrame
    content: ContentModel
    factors: FactorModel
    settings: RecommendationSettings = RecommendationSettings()
    ratings_by_user: BucketedTable | None = None

    def prepared(self) -> "Recommender":
        """Return a recommender optimised for many small batches, each reading only its users' ratings buckets."""
        spark = self.ratings.sparkSession
        ratings = self.ratings.select(*USER_MOVIE_KEYS, "rating")
        bucketed_ratings = Buckets.sized_for(ratings, "user_id").store(
            ratings, make_scratch_path(spark, "ratings")
        )
        recommender = replace(self, ratings_by_user=bucketed_ratings)
        run_concurrently(
            spark,
            lambda: recommender.popular,
            lambda: recommender.titles,
            lambda: recommender.movie_index,
        )
        return recommender

    @cached_property
    def popular(self) -> DataFrame:
        """The `most_popular` ranking at the maximum supported list length."""
        return materialise(most_popular(self.ratings, self.movies, MAX_LIST_LENGTH))

    @cached_property
    def titles(self) -> Titles:
        return self.content.titles()

    @cached_property
    def movie_index(self) -> MovieIndex:
        clean_movies = self.content.movies.selectExpr("movie_id", "true AS is_clean")
        catalogue = (
            self.movies.select("movie_id")
            .join(clean_movies, "movie_id", "full")
            .fillna({"is_clean": False})
        )
        vectors = self.factors.movies.select("movie_id", "factors")
        return MovieIndex(materialise(vectors.join(catalogue, "movie_id", "left")))

    def blended_candidates(
        self, users: DataFrame, alpha: float = CONTENT_WEIGHT
    ) -> DataFrame:
        """Return all hybrid candidates for the users with their intermediate scores, for explaining a ranking."""
        scored = hybrid.candidates(self.sources(users, self._ratings_of(users)))
        score_columns = (
            "content_raw",
            "cf_raw",
            "content_score",
            "cf_score",
            "hybrid_score",
        )
        return hybrid.blend(scored, alpha, self.settings.one_sided_factor).select(
            *USER_MOVIE_KEYS, "in_both", *score_columns
        )

    def hybrid_lists(
        self,
        users: DataFrame,
        n: int = LIST_LENGTH,
        alphas: Sequence[float] = (CONTENT_WEIGHT,),
    ) -> DataFrame:
        """Return each user's top `n` movies by blended score per content weight, omitting users with no candidates."""

        def recommend_batch(user_batch: DataFrame) -> DataFrame:
            sources = self.sources(user_batch, self._ratings_of(user_batch))
            return hybrid.blended_lists(
                sources, n, alphas, self.settings.one_sided_factor
            )

        return self._in_portions(users.select("user_id"), recommend_batch)

    def sources(self, users: DataFrame, user_ratings: DataFrame) -> hybrid.Sources:
        """Build both candidate sources: the neighbours of the users' top-rated movies, and their top predictions."""
        n = self.settings.n_candidates
        content_only_sources, index = run_concurrently(
            users.sparkSession,
            lambda: content_sources(user_ratings, self.content, n),
            lambda: self.movie_index,
        )
        return content_only_sources._replace(
            predictions=self.factors.best_unrated(user_ratings, n, users, index=index)
        )

    def recommend(
        self,
        users: DataFrame,
        n: int = LIST_LENGTH,
        alpha: float = CONTENT_WEIGHT,
        length: str | None = None,
    ) -> DataFrame:
        """Recommend `n` movies per user, routing each user to a model by rating count.

        Users whose route returns nothing fall back to popular movies. Scores that do not apply to a route are null.
        `length` optionally names a column of `users` with a per-user limit, applied before results are stored or
        shuffled.
        """
        require_list_length(n)
        users = users.select("user_id", least(lit(n), length or lit(n)).alias("length"))
        personalised, popular = run_concurrently(
            users.sparkSession,
            lambda: materialise(
                self._in_portions(
                    users, lambda user_batch: self._personal_lists(user_batch, n, alpha)
                )
            ),
            lambda: self.popular,
        )
        fallback_users = users.join(
            personalised.filter("rank = 1"), "user_id", "left_anti"
        )
        score_columns = "weighted_score", "content_score", "cf_score", "hybrid_score"
        return (
            union_by_name(
                [
                    personalised,
                    with_popular_recommendations(
                        fallback_users, popular.filter(f"rank <= {n}")
                    ).filter("rank <= length"),
                ]
            )
            .join(self.movies, "movie_id")
            .select(
                "user_id",
                "rank",
                "model_used",
                "movie_id",
                "title",
                "genres",
                *score_columns,
            )
        )

    def _in_portions(
        self, users: DataFrame, recommend_batch: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Process users in batches. Candidates use far more disk than results, so they are dropped after each batch."""
        spark = users.sparkSession
        # Build the index up front because it must outlive the first batch.
        n_users, _ = run_concurrently(spark, users.count, lambda: self.movie_index)
        if n_users <= USERS_PER_PORTION:
            return recommend_batch(users)
        n_batches = math.ceil(n_users / USERS_PER_PORTION)
        batch_results = []
        with temporary_tables(spark) as persist:
            all_users = materialise(users)
            batch_expr = f"pmod(xxhash64(user_id, 1), {n_batches})"
            for batch_id in range(n_batches):
                with temporary_tables(spark):
                    batch_results.append(
                        persist(
                            recommend_batch(
                                all_users.filter(f"{batch_expr} = {batch_id}")
                            )
                        )
                    )
        return union_by_name(batch_results)

    def _personal_lists(self, users: DataFrame, n: int, alpha: float) -> DataFrame:
        user_ratings = self._ratings_of(users)
        routes = materialise(user_routes(users.select("user_id"), user_ratings))
        lengths = users.groupBy("user_id").agg(F.max("length").alias("length"))

        def recommend_content() -> DataFrame:
            cold_start_ratings = user_ratings.join(
                routes.filter("route = 'content'"), "user_id", "left_semi"
            )
            seeds = top_rated_seeds(cold_start_ratings).join(lengths, "user_id")
            seen = cold_start_ratings if self.settings.exclude_seen else None
            content_recs = recommend_from_seeds(seeds, self.content, n, seen).filter(
                "rank <= length"
            )
            return content_recs.selectExpr(
                *USER_MOVIE_KEYS,
                "rank",
                "'content' AS model_used",
                "similarity AS content_score",
            )

        def recommend_hybrid() -> DataFrame:
            hybrid_users = routes.filter("route = 'hybrid'")
            sources = self.sources(
                hybrid_users, user_ratings.join(hybrid_users, "user_id", "left_semi")
            )
            hybrid_recs = hybrid.blended_lists(
                sources, n, [alpha], self.settings.one_sided_factor, lengths
            )
            return hybrid_recs.selectExpr("* EXCEPT (alpha)", "'hybrid' AS model_used")

        return union_by_name(
            run_concurrently(users.sparkSession, recommend_content, recommend_hybrid)
        )

    def _ratings_of(self, users: DataFrame) -> DataFrame:
        return ratings_of(
            users,
            (
                self.ratings
                if self.ratings_by_user is None
                else self.ratings_by_user.around(users)
            ),
        )
