"""Incremental updates to movie documents from the stream of user tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.documents import (
    clean_catalogue,
    distinct_tags,
    aggregate_tag_text,
    with_document,
    with_genome_text,
)
from matinee.sources.buckets import Buckets
from matinee.sources.tables import Tables
from matinee.streaming.sinks import (
    BEFORE_FIRST_BATCH,
    Upserts,
    fixed_at_first_start,
    for_each_batch,
    start,
)

# Each document is stored with its components, so it can be rebuilt for new tags without reading other tables.
DOCUMENTS_SCHEMA = """movie_id bigint, genres_clean string, title_tokens string, year_token string, genome_tags_clean string,
    n_tags bigint, document string"""


def track_documents(
    tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `documents` table, keeping each movie's tags in state and updating only movies with new tags."""
    spark, movies = tables.spark, tables["movies"]
    n_buckets = fixed_at_first_start(
        spark, f"{folder}/n_buckets.json", lambda: Buckets.sized_for(movies).n
    )
    sink = Upserts(spark, f"{folder}/documents", DOCUMENTS_SCHEMA)
    buckets = Buckets(["movie_id"], n_buckets)
    catalogue = with_genome_text(
        clean_catalogue(movies), tables.get("genome_scores"), tables.get("genome_tags")
    )
    sink.upsert(with_document(catalogue, None), buckets, BEFORE_FIRST_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        components = (
            sink.read(buckets.numbers_of(batch_df))
            .drop("n_tags")
            .join(batch_df, "movie_id", "left_semi")
        )
        sink.upsert(with_document(components, batch_df), buckets, batch_id)

    tag_texts = aggregate_tag_text(distinct_tags(tables.stream("user_tags")))
    return start(for_each_batch(tag_texts, process_batch, "update"), folder, interval)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return (
        Upserts(spark, f"{folder}/documents", DOCUMENTS_SCHEMA)
        .read()
        .select("movie_id", "n_tags", "document")
    )
