"""Queries for CSV ingestion and for catalogue and rating upserts."""

from pyspark.sql import DataFrame, SparkSession

from matinee.plans.ingest import load_delivery, merge_catalogue, merge_ratings
from matinee.queries.runs import run_job
from matinee.sources.scratch import make_scratch_path
from matinee.sources.tables import Tables


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV lines into typed tables, and return each line's validation status and parsed fields."""
    release = load_delivery(
        spark,
        Tables(spark, data_dir)["csv_lines"],
        make_scratch_path(spark, "delivery"),
    )
    return release.read("lines").drop("line_text", "reason")


LOAD_CSV_FILES_SQL = r"""
WITH kinds(kind, pattern) AS (VALUES
    ('id', '([0-9]{1,18}|"[0-9]{1,18}")'), ('id?', '([0-9]{0,18}|"[0-9]{0,18}")'),
    ('number', '([0-9]+(?:\.[0-9]+)?|"[0-9]+(?:\.[0-9]+)?")'),
    ('text', '([^",]+|"(?:[^"]|"")+")'), ('text?', '([^",]*|"(?:[^"]|"")*")')),
layouts(file_name, names, field_kinds) AS (VALUES
    ('ratings.csv', ['user_id', 'movie_id', 'rating', 'ts'], ['id', 'id', 'number', 'id']),
    ('movies.csv', ['movie_id', 'title', 'genres'], ['id', 'text', 'text']),
    ('tags.csv', ['user_id', 'movie_id', 'tag', 'ts'], ['id', 'id', 'text?', 'id']),
    ('links.csv', ['movie_id', 'imdb_id', 'tmdb_id'], ['id', 'text', 'id?']),
    ('genome-scores.csv', ['movie_id', 'tag_id', 'relevance'], ['id', 'id', 'number']),
    ('genome-tags.csv', ['tag_id', 'tag'], ['id', 'text?'])),
fields AS (
    SELECT file_name, name, place, string_agg(pattern, ',' ORDER BY place) OVER (PARTITION BY file_name) AS record
    FROM (SELECT file_name, unnest(names) AS name, unnest(field_kinds) AS kind, generate_subscripts(names, 1) AS place
          FROM layouts) JOIN kinds USING (kind)),
cells AS (
    SELECT line_id, name, regexp_replace(line_text, '^' || record || '$', '\' || place) AS raw
    FROM csv_lines JOIN fields USING (file_name) WHERE regexp_full_match(line_text, record)),
records AS (
    SELECT line_id, map(list(name), list(nullif(IF(raw ^@ '"', replace(raw[2:-2], '""', '"'), raw), ''))) AS field
    FROM cells GROUP BY line_id HAVING coalesce(field['rating']::DOUBLE BETWEEN 0.5 AND 5, true))
SELECT line_id, file_name, field IS NOT NULL AS accepted,
       field['user_id']::BIGINT AS user_id, field['movie_id']::BIGINT AS movie_id, field['tag_id']::BIGINT AS tag_id,
       field['rating']::DOUBLE AS rating, field['relevance']::DOUBLE AS relevance, field['ts']::BIGINT AS ts,
       field['title'] AS title, field['genres'] AS genres, field['tag'] AS tag, field['imdb_id'] AS imdb_id,
       field['tmdb_id']::BIGINT AS tmdb_id
FROM csv_lines LEFT JOIN records USING (line_id)
WHERE line_text != '' AND NOT regexp_matches(line_text, '^(userId|movieId|tagId),')"""


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after upserting the new and corrected movies from the CSV delivery."""
    return run_job(merge_catalogue, Tables(spark, data_dir)).read("movies")


UPSERT_CATALOGUE_SQL = f"""
WITH delivered AS (
    SELECT movie_id, title, genres FROM ({LOAD_CSV_FILES_SQL}) WHERE accepted AND file_name = 'movies.csv'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
SELECT movie_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
       CASE WHEN m.title IS NULL THEN 'inserted' WHEN d.title != m.title OR d.genres != m.genres THEN 'updated'
            ELSE 'kept' END AS outcome
FROM movies m FULL JOIN delivered d USING (movie_id)"""

VALID_EVENTS_SQL = """
SELECT DISTINCT * FROM rating_feed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"""


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings after upserting the new and updated records from the rating feed."""
    return run_job(merge_ratings, Tables(spark, data_dir)).read("ratings")


MERGE_RATING_FEED_SQL = f"""
SELECT user_id, movie_id, rating, ts,
       CASE WHEN event_id IS NULL THEN 'kept'
            WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT * FROM ratings UNION ALL BY NAME {VALID_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC NULLS LAST) = 1"""
