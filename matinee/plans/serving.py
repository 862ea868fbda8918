"""Batch inference jobs that apply saved models to users, movies or requests and publish the results.

No models are retrained. `models` is the folder where the training jobs published the `content`, `factors` and
`segments` models.
"""

import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

from matinee.models.content import ContentModel
from matinee.models.factors import FactorModel
from matinee.models.recommenders import (
    RecommendationSettings,
    Recommender,
    collaborative_lists,
    ratings_of,
)
from matinee.models.requests import search_results, similar_to_seed, with_seed_movie
from matinee.models.segments import SegmentModel
from matinee.operators.blocks import explode_lists
from matinee.operators.documents import clean_catalogue
from matinee.operators.hybrid import CONTENT_WEIGHT
from matinee.operators.merges import merge_rating_feed, upsert_catalogue
from matinee.operators.neighbours import SEED_KEY
from matinee.operators.popularity import most_popular_unrated, popularity_ranking
from matinee.operators.routing import (
    LIST_LENGTH,
    check_requests,
    rater_routes,
    require_list_length,
)
from matinee.operators.search import by_phrase
from matinee.operators.taste import Tastes
from matinee.sources.csv_delivery import get_accepted_records, parse_file
from matinee.sources.releases import (
    NotPublishedError,
    Release,
    get_latest_release,
    publish,
)
from matinee.sources.scratch import frees_scratch, materialise
from matinee.sources.tables import Tables

log = logging.getLogger(__name__)

CONTENT = "content"
FACTORS = "factors"
SEGMENTS = "segments"


def model_status(spark: SparkSession, models: str) -> dict[str, str | None]:
    """Return the latest release folder for each model, or None for an unpublished model."""
    releases = {
        name: get_latest_release(spark, f"{models}/{name}")
        for name in (CONTENT, FACTORS, SEGMENTS)
    }
    return {name: release and release.folder for name, release in releases.items()}


def load_content(tables: Tables, models: str) -> ContentModel:
    return ContentModel.load(tables.spark, f"{models}/{CONTENT}")


def load_factors(tables: Tables, models: str) -> FactorModel:
    return FactorModel.load(tables.spark, f"{models}/{FACTORS}")


def load_recommender(
    tables: Tables,
    models: str,
    settings: RecommendationSettings = RecommendationSettings(),
) -> Recommender:
    """Log model availability and build a recommender from the content and factor models, which must exist."""
    log.info("Models: %s.", model_status(tables.spark, models))
    content_model = load_content(tables, models)
    factor_model = load_factors(tables, models)
    return Recommender(
        tables["ratings"], tables["movies"], content_model, factor_model, settings
    )


@frees_scratch
def recommend_for_audience(
    tables: Tables,
    models: str,
    folder: str,
    n: int = LIST_LENGTH,
    alpha: float = CONTENT_WEIGHT,
    settings: RecommendationSettings = RecommendationSettings(),
) -> Release:
    """Publish `recommendations` for each audience user, using the popularity, content or hybrid route."""
    require_list_length(n)
    status = model_status(tables.spark, models)
    recs = load_recommender(tables, models, settings).recommend(
        tables["audience"], n, alpha
    )
    return publish(
        folder,
        {"recommendations": recs},
        n=n,
        alpha=alpha,
        settings=asdict(settings),
        models=status,
    )


@frees_scratch
def recommend_hybrid(
    tables: Tables,
    models: str,
    folder: str,
    n: int = LIST_LENGTH,
    alpha: float = CONTENT_WEIGHT,
    settings: RecommendationSettings = RecommendationSettings(),
) -> Release:
    """Publish blended `recommendations` for all users with enough ratings for the hybrid route."""
    require_list_length(n)
    users = rater_routes(tables["ratings"]).filter("route = 'hybrid'").select("user_id")
    recs = load_recommender(tables, models, settings).hybrid_lists(users, n, [alpha])
    return publish(
        folder,
        {"recommendations": recs.drop("alpha")},
        n=n,
        alpha=alpha,
        settings=asdict(settings),
    )


@frees_scratch
def recommend_collaborative(
    tables: Tables,
    models: str,
    folder: str,
    n: int = LIST_LENGTH,
    approximate: bool = False,
) -> Release:
    """Publish `recommendations` for each user in the factor model: the top `n` unrated movies by predicted rating."""
    require_list_length(n)
    factor_model = load_factors(tables, models)
    recs = collaborative_lists(
        factor_model, tables["ratings"], tables["movies"], n, approximate=approximate
    )
    return publish(folder, {"recommendations": recs}, n=n, approximate=approximate)


@frees_scratch
def recommend_to_newcomers(
    tables: Tables, models: str, folder: str, n: int = LIST_LENGTH
) -> Release:
    """Fold in audience users missing from the factor model and publish their collaborative `recommendations`."""
    require_list_length(n)
    audience_ratings = ratings_of(tables["audience"], tables["ratings"])
    new_user_model = load_factors(tables, models).fold_in(audience_ratings)
    recs = (
        explode_lists(
            new_user_model.best_unrated(audience_ratings, n), "predicted_rating"
        )
        .join(new_user_model.users, "user_id")
        .select("user_id", "rank", "user_mean", "movie_id", "predicted_rating")
    )
    return publish(folder, {"recommendations": recs}, n=n)


@frees_scratch
def recommend_popular(tables: Tables, folder: str, n: int = LIST_LENGTH) -> Release:
    """Publish the most popular movies that each audience user has not rated as `recommendations`."""
    require_list_length(n)
    ranking = popularity_ranking(tables["ratings"], tables["movies"])
    recs = most_popular_unrated(tables["audience"], tables["ratings"], ranking, n)
    return publish(folder, {"recommendations": recs}, n=n)


@frees_scratch
def list_similar_movies(
    tables: Tables,
    models: str,
    folder: str,
    n: int = LIST_LENGTH,
    approximate: bool = False,
) -> Release:
    """Publish the nearest `neighbours` of every movie in the content model."""
    content_model = load_content(tables, models)
    neighbours = (
        content_model.approximate_neighbours(n)
        if approximate
        else content_model.neighbours(n)
    )
    return publish(
        folder,
        {"neighbours": explode_lists(neighbours, "similarity")},
        n=n,
        approximate=approximate,
    )


@frees_scratch
def place_new_movies(
    tables: Tables, models: str, folder: str, n: int = LIST_LENGTH
) -> Release:
    """Publish the nearest `neighbours` in the content model for each new movie in the CSV delivery."""
    incoming_movies = get_accepted_records(
        parse_file(tables["csv_lines"], "movies.csv"), "movies.csv"
    )
    new_movies = upsert_catalogue(tables["movies"], incoming_movies).filter(
        "outcome = 'inserted'"
    )
    neighbours = explode_lists(
        load_content(tables, models).neighbours_of_new(new_movies, n), "similarity"
    )
    return publish(
        folder,
        {"neighbours": neighbours.withColumnRenamed(SEED_KEY, "new_movie_id")},
        n=n,
    )


@frees_scratch
def segment_audience(tables: Tables, models: str, folder: str) -> Release:
    """Assign audience users to `segments` using the ratings merged with the rating feed, and publish the result."""
    model = SegmentModel.load(tables.spark, f"{models}/{SEGMENTS}")
    if model is None:
        raise NotPublishedError(
            f"No segment model has been published under {models}/{SEGMENTS}."
        )
    ratings = tables["ratings"]
    feed = tables["rating_feed"]
    tastes = Tastes.measure(
        merge_rating_feed(ratings, feed),
        tables["movies"],
        ratings.count() + feed.count(),
    )
    return publish(folder, {"segments": model.assign_users(tables["audience"], tastes)})


@frees_scratch
def answer_title_requests(tables: Tables, models: str, folder: str) -> Release:
    """Publish similar-movie results as `answers`, and invalid or unmatched requests as `refused`."""
    content_model = load_content(tables, models)
    requests = materialise(
        check_requests(tables["api_requests"].filter("endpoint = 'movie'"))
    )
    requests_with_seed = with_seed_movie(
        requests.filter("reason IS NULL"), content_model.titles()
    )
    rejected = requests.unionByName(
        requests_with_seed.select(*requests.columns)
    ).filter("reason IS NOT NULL")
    return publish(
        folder,
        {
            "answers": similar_to_seed(requests_with_seed, content_model),
            "refused": rejected,
        },
    )


@frees_scratch
def answer_searches(
    tables: Tables, folder: str, titles_from: str | None = None
) -> Release:
    """Publish title search results as `answers`, and invalid requests as `refused`.

    Search the catalogue by default. If `titles_from` is a models folder, use its content model's saved title index.
    """
    index = (
        load_content(tables, titles_from).titles()
        if titles_from
        else by_phrase(clean_catalogue(tables["movies"]))
    )
    requests = materialise(
        check_requests(tables["api_requests"].filter("endpoint = 'search'"))
    )
    results = search_results(requests.filter("reason IS NULL"), index)
    return publish(
        folder, {"answers": results, "refused": requests.filter("reason IS NOT NULL")}
    )
