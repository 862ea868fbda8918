"""Queries for movie documents, the content model and movie similarity."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import documents
from matinee.operators.blocks import explode_lists
from matinee.operators.routing import LIST_LENGTH
from matinee.operators.tfidf import fit_vocabulary, tokenise
from matinee.plans.serving import CONTENT, place_new_movies
from matinee.plans.training import catalogue_documents
from matinee.queries.ingest import UPSERT_CATALOGUE_SQL
from matinee.queries.profiling import WHITE_SPACE_SQL
from matinee.queries.runs import build_content_model, run_serving_job
from matinee.sources.scratch import materialise
from matinee.sources.tables import Tables


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that have a valid genre, with their genre, title and year tokens."""
    return documents.clean_catalogue(Tables(spark, data_dir)["movies"])


CLEAN_CATALOGUE_SQL = rf"""
SELECT movie_id, title, genres,
       trim(lower(regexp_replace(replace(replace(replace(genres, '|', ' '), 'IMAX', ''), '-', ''),
                                 '[' || {WHITE_SPACE_SQL} || ']+', ' ', 'g')), ' ') AS genres_clean,
       coalesce(array_to_string([
           word FOR word IN regexp_extract_all(lower(regexp_replace(title, '\(\d\d\d\d\)', '', 'g')), '[a-z]+')
           IF NOT contains(' a an and as at by five for four from i ii iii in is it its iv of on one or part '
                           || 'that the this three to two v with ', ' ' || word || ' ')], ' '), '') AS title_tokens,
       coalesce('yr' || nullif(regexp_extract(title, '\((\d\d\d\d)\)', 1), ''), '') AS year_token
FROM movies WHERE genres_clean NOT IN ('', 'no genres listed', '(no genres listed)')"""


def tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's cleaned, deduplicated user tags into one string."""
    return documents.aggregate_tag_text(
        documents.distinct_tags(Tables(spark, data_dir)["user_tags"])
    )


TAG_ROLLUP_SQL = f"""
SELECT movie_id, string_agg(tag, ' ' ORDER BY tag) AS tags_clean, count(*) AS n_tags
FROM (SELECT DISTINCT movie_id, trim(lower(tag), {WHITE_SPACE_SQL}) AS tag FROM user_tags)
WHERE tag NOT IN ('', 'blu-ray', 'bluray', 'dvd', 'favorite', 'favourite', 'imax', 'in netflix queue', 'own', 'seen',
                  'watched')
GROUP BY movie_id"""


def genome_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the genome relevance scores to their tag names."""
    tables = Tables(spark, data_dir)
    return documents.label_genome(tables["genome_scores"], tables["genome_tags"])


GENOME_LABELLED_SQL = "SELECT movie_id, tag_id, tag, relevance FROM genome_scores JOIN genome_tags USING (tag_id)"


def genome_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's ten most relevant genome tags into one string."""
    return documents.aggregate_genome_text(genome_labelled(spark, data_dir))


GENOME_TOP_TAGS_SQL = f"""
SELECT movie_id, string_agg(trim(lower(tag), {WHITE_SPACE_SQL}), ' ' ORDER BY rank) AS genome_tags_clean,
       count(*)::INT AS n_tags
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY relevance DESC, tag_id) AS rank
      FROM ({GENOME_LABELLED_SQL}) WHERE relevance >= 0.5)
WHERE rank <= 10 GROUP BY movie_id"""


def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one weighted text document per movie from its genres, title, year, user tags and genome tags."""
    return catalogue_documents(Tables(spark, data_dir)).select("movie_id", "document")


MOVIE_DOCUMENTS_SQL = f"""
SELECT movie_id, trim(concat(repeat(genres_clean || ' ', 3), title_tokens, ' ', year_token, ' ', tags_clean, ' ',
                             genome_tags_clean, ' ', genome_tags_clean), ' ') AS document
FROM ({CLEAN_CATALOGUE_SQL})
LEFT JOIN ({TAG_ROLLUP_SQL}) USING (movie_id) LEFT JOIN ({GENOME_TOP_TAGS_SQL}) USING (movie_id)"""

# Reads a relation named `documents`.
TERM_COUNTS_SQL = r"""
SELECT movie_id, term, count(*) AS term_count
FROM (SELECT movie_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
      FROM (SELECT movie_id, regexp_extract_all(document, '[\pL\pN_]{2,}') AS words FROM documents))
GROUP BY ALL"""


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 8,000 most frequent unigrams and bigrams in the documents, with their IDF weights."""
    return fit_vocabulary(tokenise(materialise(movie_documents(spark, data_dir)))).drop(
        "term_id"
    )


TFIDF_VOCABULARY_SQL = f"""
WITH documents AS ({MOVIE_DOCUMENTS_SQL})
SELECT term, sum(term_count)::BIGINT AS term_count, count(*) AS doc_count,
       ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
FROM ({TERM_COUNTS_SQL}) GROUP BY term ORDER BY 2 DESC, term LIMIT 8000"""

# Reads a relation named `documents`.
TERM_WEIGHTS_SQL = f"""
SELECT movie_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
FROM (SELECT counts.*, (1 + ln(counts.term_count)) * idf AS raw
      FROM ({TERM_COUNTS_SQL}) counts JOIN ({TFIDF_VOCABULARY_SQL}) USING (term))"""


def train_content_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the content model, and return the TF-IDF weights read from the saved model."""
    return build_content_model(Tables(spark, data_dir)).weights()


TRAIN_CONTENT_MODEL_SQL = (
    f"WITH documents AS ({MOVIE_DOCUMENTS_SQL}) {TERM_WEIGHTS_SQL}"
)

# Ranks the cleaned catalogue by similarity to each seed movie. Reads relations named `seeds` and `seed_weights`.
RANKED_NEIGHBOURS_SQL = f"""
SELECT seed_movie_id, movie_id, round_even(coalesce(cosine, 0), 4) AS similarity,
       row_number() OVER (PARTITION BY seed_movie_id ORDER BY round(coalesce(cosine, 0), 9) DESC, movie_id)::INT AS rank
FROM (SELECT s.movie_id AS seed_movie_id, c.movie_id
      FROM seeds s JOIN ({CLEAN_CATALOGUE_SQL}) c ON s.movie_id != c.movie_id)
LEFT JOIN (SELECT s.movie_id AS seed_movie_id, w.movie_id, sum(s.weight * w.weight) AS cosine
           FROM seed_weights s JOIN ({TRAIN_CONTENT_MODEL_SQL}) w USING (term) GROUP BY ALL)
USING (seed_movie_id, movie_id)"""

CATALOGUE_NEIGHBOURS_SQL = f"""
WITH seeds AS ({CLEAN_CATALOGUE_SQL}), seed_weights AS ({TRAIN_CONTENT_MODEL_SQL}) {RANKED_NEIGHBOURS_SQL}"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each movie in the cleaned catalogue."""
    return explode_lists(
        build_content_model(Tables(spark, data_dir), LIST_LENGTH).neighbours(
            LIST_LENGTH
        ),
        "similarity",
    )


SIMILAR_MOVIES_SQL = f"""
SELECT seed_movie_id, rank, movie_id, similarity FROM ({CATALOGUE_NEIGHBOURS_SQL}) WHERE rank <= 10"""


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours per movie, comparing each with only a small candidate set."""
    model = build_content_model(Tables(spark, data_dir))
    return explode_lists(model.approximate_neighbours(LIST_LENGTH), "similarity")


def new_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten existing movies most similar to each new movie, using the saved model without retraining."""
    return run_serving_job(place_new_movies, Tables(spark, data_dir), CONTENT).read(
        "neighbours"
    )


NEW_MOVIE_NEIGHBOURS_SQL = f"""
WITH inserted AS (SELECT * FROM ({UPSERT_CATALOGUE_SQL}) WHERE outcome = 'inserted'),
seeds AS (WITH movies AS (SELECT * FROM inserted) {CLEAN_CATALOGUE_SQL}),
documents AS (
    SELECT movie_id, repeat(genres_clean || ' ', 3) || title_tokens || ' ' || year_token AS document FROM seeds),
seed_weights AS ({TERM_WEIGHTS_SQL})
SELECT seed_movie_id AS new_movie_id, rank, movie_id, similarity FROM ({RANKED_NEIGHBOURS_SQL}) WHERE rank <= 10"""
