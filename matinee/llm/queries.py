"""Queries that run each corpus operator on a full input table with production settings.

Every function takes a SparkSession and a directory with the Parquet tables `documents`, `labels`, `benchmark` and
`embeddings`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from matinee.llm.decontamination import mark_contamination
from matinee.llm.documents import fold, read_table, text_bytes
from matinee.llm.jaccard_join import similar_components
from matinee.llm.language_model import score_texts, train_language_model
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.nearest_neighbours import nearest_neighbours
from matinee.llm.passage_dedup import dedup_passages
from matinee.llm.piece_codec import encode_and_decode
from matinee.llm.piece_model import load_piece_model
from matinee.llm.quality import THRESHOLD, score_quality, train_quality_model
from matinee.llm.sharding import content_hash_order, shard_by_bytes
from matinee.llm.token_counts import count_tokens
from matinee.llm.toxicity import THRESHOLD as TOXICITY_THRESHOLD
from matinee.llm.toxicity import score_toxicity, train_toxicity_model
from matinee.operators.tasks import repartition_small_input


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 byte-balanced shards, with a checksum of its text after the shuffle."""
    return shard_by_bytes(
        read_table(spark, data_dir, "documents"), 16, content_hash_order()
    ).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = fold(10) == 0
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents, using a 0.85 Jaccard threshold on four-word shingles."""
    return similar_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = fold(4) == 2
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from the documents and report the removed spans."""
    return dedup_passages(_read_documents(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, 20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarise the matching items."""
    return mark_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0),
runs AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM split, widths WHERE NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM runs d JOIN runs b USING (phrase) WHERE b.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id"""


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), load_piece_model()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation over the default tokenizer's vocabulary."""
    return count_tokens(_read_documents(spark, data_dir), load_piece_model()).drop(
        "text"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line sequences from the documents and report the removed spans."""
    return dedup_lines(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = fold(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
