"""Queries that search for movies by title."""

from pyspark.sql import DataFrame, SparkSession

from matinee.models.recommenders import recommend_from_seeds
from matinee.operators import search
from matinee.operators.documents import clean_catalogue
from matinee.operators.neighbours import SEED_KEY
from matinee.operators.routing import LIST_LENGTH
from matinee.plans.serving import CONTENT, answer_searches, answer_title_requests
from matinee.queries.content import (
    CATALOGUE_NEIGHBOURS_SQL,
    CLEAN_CATALOGUE_SQL,
    SIMILAR_MOVIES_SQL,
)
from matinee.queries.runs import run_job, build_content_model, run_serving_job
from matinee.session import run_concurrently
from matinee.sources.scratch import materialise
from matinee.sources.tables import Tables

# Expects an input column named `text`.
NORMALISED_TITLE_SQL = r"trim(regexp_replace(regexp_replace(lower(text), '\(\d\d\d\d\)', '', 'g'), '[^a-z0-9]+', ' ', 'g'))"


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index that maps normalised titles to movies."""
    return search.title_index(clean_catalogue(Tables(spark, data_dir)["movies"])).drop(
        "title"
    )


TITLE_INDEX_SQL = f"""
SELECT {NORMALISED_TITLE_SQL} AS norm_title, max(id) AS movie_id, min(id) AS first_movie_id, count(*) AS n_movies
FROM (SELECT movie_id AS id, title AS text FROM ({CLEAN_CATALOGUE_SQL})) GROUP BY 1"""

PHRASE_MATCHES_SQL = f"""
SELECT query_text, movie_id, title, count(*) OVER (PARTITION BY query_text) AS n_matches,
       row_number() OVER (PARTITION BY query_text ORDER BY length(norm_title), first_movie_id)::INT AS rank
FROM (SELECT text AS query_text, {NORMALISED_TITLE_SQL} AS phrase
      FROM (SELECT DISTINCT query_text AS text FROM api_requests WHERE query_text != ''))
JOIN ({TITLE_INDEX_SQL}) ON contains(' ' || norm_title || ' ', ' ' || phrase || ' ')
JOIN movies USING (movie_id)"""


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search request, return the shortest titles that contain the query as a whole-word phrase."""
    return run_job(answer_searches, Tables(spark, data_dir)).read("answers")


TITLE_SEARCH_SQL = f"""
SELECT DISTINCT request_id, rank, movie_id, title FROM api_requests JOIN ({PHRASE_MATCHES_SQL}) USING (query_text)
WHERE endpoint = 'search' AND coalesce(n, 5) <= 20 AND rank <= coalesce(n, 5)"""

TITLE_QUERIES_SQL = "SELECT DISTINCT query_text FROM api_requests WHERE endpoint = 'movie' AND query_text != ''"


def title_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title query to a single movie by whole-word match."""
    tables = Tables(spark, data_dir)
    return search.resolve_titles(
        _get_title_queries(tables), search.by_phrase(clean_catalogue(tables["movies"]))
    )


TITLE_RESOLVE_SQL = f"""
SELECT query_text, movie_id, title, coalesce(n_matches, 0) AS n_matches
FROM ({TITLE_QUERIES_SQL}) LEFT JOIN (SELECT * FROM ({PHRASE_MATCHES_SQL}) WHERE rank = 1) USING (query_text)"""


def title_resolve_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title query to a single movie by substring match."""
    tables = Tables(spark, data_dir)
    substring_index = search.by_substring(clean_catalogue(tables["movies"]))
    return search.resolve_titles_by_substring(
        _get_title_queries(tables), substring_index
    )


TITLE_RESOLVE_SUBSTRING_SQL = f"""
SELECT query_text, movie_id, title, count(movie_id) OVER (PARTITION BY query_text) AS n_matches
FROM ({TITLE_QUERIES_SQL}) LEFT JOIN ({CLEAN_CATALOGUE_SQL}) ON contains(lower(title), lower(query_text))
QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY lower(title) ^@ lower(query_text) DESC, movie_id) = 1"""


def recommend_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most similar movies for each request that specifies a title."""
    return run_serving_job(
        answer_title_requests, Tables(spark, data_dir), CONTENT
    ).read("answers")


RECOMMEND_BY_TITLE_SQL = f"""
SELECT DISTINCT request_id, rank, seed_movie_id, movie_id, title, genres, similarity AS content_score
FROM api_requests
JOIN (SELECT query_text, movie_id AS seed_movie_id FROM ({TITLE_RESOLVE_SQL})) USING (query_text)
JOIN (SELECT * FROM ({CATALOGUE_NEIGHBOURS_SQL}) WHERE rank <= 100) USING (seed_movie_id) JOIN movies USING (movie_id)
WHERE endpoint = 'movie' AND coalesce(n, 10) <= 100 AND rank <= coalesce(n, 10)"""


def recommend_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten movies most similar to each title query's best substring match. Supports partial words."""
    content_model, matches = run_concurrently(
        spark,
        lambda: build_content_model(Tables(spark, data_dir), LIST_LENGTH),
        lambda: title_resolve_substring(spark, data_dir),
    )
    seeds = materialise(matches.selectExpr("query_text", f"movie_id AS {SEED_KEY}"))
    neighbours = recommend_from_seeds(seeds, content_model).join(
        content_model.movies, "movie_id"
    )
    return neighbours.select(
        "query_text", "rank", SEED_KEY, "movie_id", "title", "genres", "similarity"
    )


RECOMMEND_BY_SUBSTRING_SQL = f"""
SELECT query_text, rank, seed_movie_id, movie_id, title, genres, similarity
FROM (SELECT query_text, movie_id AS seed_movie_id FROM ({TITLE_RESOLVE_SUBSTRING_SQL}))
JOIN ({SIMILAR_MOVIES_SQL}) USING (seed_movie_id) JOIN movies USING (movie_id)"""


def _get_title_queries(tables: Tables) -> DataFrame:
    return (
        tables["api_requests"]
        .filter("endpoint = 'movie' AND query_text != ''")
        .select("query_text")
        .distinct()
    )
