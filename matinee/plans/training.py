"""Training jobs. Each publishes one model; readers see the previous version until a rerun publishes a new one."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, zeroifnull

from matinee.functions.hashing import DEFAULT_SEED
from matinee.models.cold_movies import ColdMovieModel, ColdSettings
from matinee.models.content import SAVED_NEIGHBOURS, TITLE_INDEX, ContentModel
from matinee.models.engagement import (
    EngagementModel,
    EngagementSettings,
    common_lists,
    engagements,
)
from matinee.models.factors import (
    FALLBACK_RATING,
    SERVING,
    FactorModel,
    FactorSettings,
    Split,
)
from matinee.models.observed import ObservedModel, ObservedSettings
from matinee.models.segments import ELBOW_RANGE, N_SEGMENTS, SegmentModel, elbow_curve
from matinee.operators.documents import clean_catalogue, movie_documents
from matinee.operators.interactions import (
    MIN_USER_RATINGS,
    USER_MOVIE_KEYS,
    interaction_matrix,
    most_active,
    pivot_ratings,
    split_by_movie,
    train_test_split,
    user_means,
)
from matinee.operators.joins import skew_join, with_totals
from matinee.operators.metrics import errors_against_baseline, overall_mean
from matinee.operators.onboarding import N_PICKS, greedy_max_coverage
from matinee.operators.popularity import PRIOR_QUANTILE, popularity_ranking
from matinee.operators.profiling import activity_counts, matrix_sparsity
from matinee.operators.routing import LIST_LENGTH, require_list_length
from matinee.operators.search import by_phrase
from matinee.operators.taste import Tastes, describe_segments
from matinee.operators.tfidf import VOCABULARY_SIZE
from matinee.session import run_concurrently
from matinee.sources.releases import Release, create_release, publish
from matinee.sources.scratch import frees_scratch, materialise
from matinee.sources.tables import Tables

log = logging.getLogger(__name__)

TEXT_TABLES = ("user_tags", "genome_scores", "genome_tags")
PIVOT_MOVIES = 500


def catalogue_documents(tables: Tables) -> DataFrame:
    """Build movie documents from the catalogue and any available tag and genome tables."""
    return movie_documents(
        tables["movies"], *(tables.get(name) for name in TEXT_TABLES)
    )


def engagement_split(tables: Tables) -> Split:
    """Materialise a train/test split of all user-movie pairs with a rating or a tag."""
    return Split(
        materialise(
            train_test_split(engagements(tables["ratings"], tables.get("user_tags")))
        )
    )


def cold_movie_split(tables: Tables, documents: DataFrame, seed: int) -> Split:
    """Materialise a movie-level train/test split of the ratings, limited to movies with a document."""
    ratings = (
        tables["ratings"]
        .select(*USER_MOVIE_KEYS, "rating")
        .join(documents, "movie_id", "left_semi")
    )
    return Split(materialise(split_by_movie(ratings, seed=seed)))


@frees_scratch
def train_content_model(
    tables: Tables,
    folder: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    n_neighbours: int = SAVED_NEIGHBOURS,
    index_titles: bool = True,
) -> Release:
    """Publish the content model with each movie's neighbours, a title index and the clean `catalogue` as CSV."""
    documents = materialise(catalogue_documents(tables))
    release = create_release(tables.spark, folder)
    run_concurrently(
        tables.spark,
        lambda: ContentModel.fit_into(
            release, documents, vocabulary_size, n_neighbours
        ),
        lambda: release.write("catalogue", documents, "csv"),
        *(
            [lambda: by_phrase(documents).save(release, TITLE_INDEX)]
            if index_titles
            else []
        ),
    )
    missing = [name for name in TEXT_TABLES if name not in tables]
    return release.publish(vocabulary_size=vocabulary_size, absent_tables=missing)


@frees_scratch
def train_factor_model(
    tables: Tables, folder: str, settings: FactorSettings = SERVING, audit: bool = True
) -> Release:
    """Filter and split the ratings, fit the collaborative filtering model on the training set, and publish it.

    With `audit`, also publish its test `metrics`, the filtered interaction matrix, and the matrix's shape before and
    after filtering.
    """
    ratings = tables["ratings"]
    split = settings.split(ratings)
    release = create_release(tables.spark, folder)

    def fit_and_save() -> FactorModel:
        return FactorModel.fit(split.train, settings.rank, settings.seed).save(
            release, split.user_layout()
        )

    if not audit:
        fit_and_save()
        return release.publish(settings=asdict(settings))
    _, shape_before, shape_after = run_concurrently(
        tables.spark,
        lambda: release.write("metrics", _test_metrics(fit_and_save(), split)),
        lambda: _matrix_shape(ratings),
        lambda: _write_matrix(release, split.rows),
    )
    log.info("Before the support filter: %s. After it: %s.", shape_before, shape_after)
    return release.publish(
        settings=asdict(settings), before_filter=shape_before, after_filter=shape_after
    )


@frees_scratch
def train_observed_model(
    tables: Tables,
    folder: str,
    settings: ObservedSettings = ObservedSettings(),
    data: FactorSettings = SERVING,
) -> Release:
    """Publish the observed-only challenger, fitted on the serving model's training set, and its test `predictions`."""
    split = data.split(tables["ratings"])
    model = ObservedModel.fit(split.train, settings)
    release = create_release(tables.spark, folder)
    release.write("predictions", model.save(release).predict(split.test))
    return release.publish(settings=asdict(settings), data=asdict(data))


@frees_scratch
def train_cold_movie_model(
    tables: Tables, folder: str, settings: ColdSettings = ColdSettings()
) -> Release:
    """Publish a cold-start model for unrated movies, its `predictions` for held-out movies, and a `report`.

    The report compares the model's RMSE with a baseline that predicts each user's mean training rating, separately
    for active users and all other users.
    """
    documents = materialise(catalogue_documents(tables))
    split = cold_movie_split(tables, documents, settings.seed)
    release = create_release(tables.spark, folder)
    model = ColdMovieModel.fit(split.train, documents, settings).save(release)
    predictions = model.predict(split.test, documents)
    with_baseline = skew_join(
        release.write("predictions", predictions),
        user_means(split.train),
        "user_id",
        "left",
    )
    report = with_baseline.groupBy(
        (zeroifnull("n_ratings") >= MIN_USER_RATINGS).alias("is_regular")
    ).agg(
        count("*").alias("n_test"),
        expr("sqrt(avg(pow(actual - predicted, 2))) AS rmse"),
        expr(
            f"sqrt(avg(pow(actual - coalesce(user_mean, {FALLBACK_RATING}), 2))) AS user_mean_rmse"
        ),
    )
    release.write("report", report, "json")
    return release.publish(settings=asdict(settings))


@frees_scratch
def choose_onboarding_movies(
    tables: Tables, folder: str, n_picks: int = N_PICKS
) -> Release:
    """Publish the `movies` to ask new users about at signup, selected greedily to maximise user coverage."""
    return publish(
        folder,
        {
            "movies": greedy_max_coverage(
                tables["ratings"], clean_catalogue(tables["movies"]), n_picks
            )
        },
    )


@frees_scratch
def train_engagement_model(
    tables: Tables,
    folder: str,
    settings: EngagementSettings = EngagementSettings(),
    n: int = LIST_LENGTH,
) -> Release:
    """Publish an implicit-feedback model of ratings and tags, each user's `recommendations`, and a holdout `report`.

    The report compares the model's hits with a popularity baseline, which recommends the most popular movies that
    each user has not interacted with.
    """
    require_list_length(n)
    split = engagement_split(tables)
    train = split.train
    test = split.rows.filter("split = 'test'").selectExpr(
        *USER_MOVIE_KEYS, "true AS hit"
    )
    release = create_release(tables.spark, folder)

    def write_model_recs() -> DataFrame:
        ranked = EngagementModel.fit_into(release, train, settings).lists(train, n)
        labelled = ranked.join(test, USER_MOVIE_KEYS, "left").fillna({"hit": False})
        return release.write("recommendations", labelled.select(*ranked.columns, "hit"))

    def build_baseline_recs() -> DataFrame:
        return materialise(common_lists(train.select("user_id").distinct(), train, n))

    recs, baseline = run_concurrently(
        tables.spark, write_model_recs, build_baseline_recs
    )
    report = with_totals(
        recs.selectExpr("count(*) AS n_listed", "count_if(hit) AS hits"),
        baseline.join(test, USER_MOVIE_KEYS).selectExpr("count(*) AS baseline_hits"),
        recs.join(baseline, USER_MOVIE_KEYS, "left_anti").selectExpr(
            "count(*) AS n_outside_baseline"
        ),
    )
    return release.publish(
        settings=asdict(settings),
        n=n,
        **release.write("report", report, "json").first().asDict(),
    )


@frees_scratch
def train_segment_model(
    tables: Tables, folder: str, n_segments: int = N_SEGMENTS, seed: int = DEFAULT_SEED
) -> Release:
    """Publish the segment model, each user's segment, and a `summary` of each segment's size and top genres."""
    tastes = Tastes.measure(tables["ratings"], tables["movies"])
    model = SegmentModel.fit(tastes, n_segments, seed)
    release = create_release(tables.spark, folder)
    segments, _ = run_concurrently(
        tables.spark,
        lambda: release.write("segments", model.assign(tastes)),
        lambda: model.save(release),
    )
    top_genres = release.write(
        "description", describe_segments(tastes, segments)
    ).filter("is_leading")
    genres_expr = expr(
        "sort_array(collect_list(struct(rank, genre))).genre AS leading_genres"
    )
    release.write("summary", top_genres.groupBy("segment", "n_users").agg(genres_expr))
    return release.publish(n_segments=n_segments, seed=seed)


@frees_scratch
def trace_elbow(
    tables: Tables,
    folder: str,
    segment_counts: Sequence[int] = ELBOW_RANGE,
    seed: int = DEFAULT_SEED,
) -> Release:
    """Publish the `elbow` curve of within-cluster dispersion by segment count, to choose the number of segments."""
    curve = elbow_curve(
        Tastes.measure(tables["ratings"], tables["movies"]), segment_counts, seed
    )
    return publish(folder, {"elbow": curve}, seed=seed)


@frees_scratch
def score_popularity(
    tables: Tables, folder: str, prior_quantile: float = PRIOR_QUANTILE
) -> Release:
    """Publish the `popularity` ranking as CSV, sorted by rank."""
    ranking = popularity_ranking(tables["ratings"], tables["movies"], prior_quantile)
    release = create_release(tables.spark, folder)
    release.write("popularity", ranking.orderBy("rank"), "csv")
    return release.publish(prior_quantile=prior_quantile)


@frees_scratch
def encode_ratings(tables: Tables, folder: str) -> Release:
    """Publish all ratings as a sparse matrix with user and movie indexes, recording shape and density as metadata."""
    release = create_release(tables.spark, folder)
    shape = _write_matrix(release, tables["ratings"])
    log.info("Interaction matrix: %s.", shape)
    return release.publish(**shape)


@frees_scratch
def write_rating_pivot(
    tables: Tables, folder: str, n_movies: int = PIVOT_MOVIES
) -> Release:
    """Publish a wide `pivot` of user ratings for the most rated movies, recording shape and density as metadata."""
    ratings = tables["ratings"]
    release = create_release(tables.spark, folder)
    movie_ids = sorted(
        movie_id for movie_id, in most_active(ratings, "movie_id", n_movies).collect()
    )
    pivoted = release.write("pivot", pivot_ratings(ratings, movie_ids))
    n_users, n_filled = pivoted.selectExpr(
        "count(*)", "coalesce(sum(n_rated), 0)"
    ).first()
    density = n_filled / max(n_users * len(movie_ids), 1)
    return release.publish(
        n_users=n_users, n_movies=len(movie_ids), n_filled=n_filled, density=density
    )


def _matrix_shape(ratings: DataFrame) -> dict:
    return matrix_sparsity(activity_counts(ratings)).first().asDict()


def _write_matrix(release: Release, ratings: DataFrame) -> dict:
    release.write_all(**interaction_matrix(ratings)._asdict())
    return _matrix_shape(ratings)


def _test_metrics(model: FactorModel, split: Split) -> DataFrame:
    errors = errors_against_baseline(
        model.predict(split.test), overall_mean(split.rows)
    )
    user_totals = model.users.selectExpr(
        "coalesce(sum(n_train), 0) AS n_train", "count(*) AS n_users"
    )
    return with_totals(
        errors, user_totals, model.movies.selectExpr("count(*) AS n_movies")
    ).selectExpr(
        "n_train",
        "n_ratings AS n_test",
        "n_users",
        "n_movies",
        *errors.drop("n_ratings").columns,
    )
