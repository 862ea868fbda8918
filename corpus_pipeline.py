"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Long texts are not truncated, null ids sort last, and empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.llm.cli import add_run_options, start_run
from matinee.llm.decontamination import mark_contamination
from matinee.llm.documents import apply_preserving_columns, read_table
from matinee.llm.jaccard_join import drop_near_duplicates
from matinee.llm.line_dedup import dedup_lines
from matinee.llm.piece_codec import encode_and_decode
from matinee.llm.piece_model import load_piece_model
from matinee.llm.quality import drop_low_quality, train_quality_model
from matinee.sources.scratch import materialise, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is treated as empty, and duplicate rows get the same result. With no labels, all documents are dropped.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents that become blank.

    Texts that were already null or blank are kept. Duplicate rows are not deduplicated against each other.
    """
    return apply_preserving_columns(
        docs,
        lambda df: dedup_lines(df).filter(r"n_removed_lines = 0 OR text RLIKE '\\S'"),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Null and blank texts never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since an answer may appear next to the matched text.

    Null and blank texts never match and are kept. Duplicate rows get the same result.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: mark_contamination(df, benchmark_df).filter("n_hit = 0")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return (doc_id, n_tokens, token_ids, is_lossless).

    `is_lossless` is true if the token ids decode to exactly the original text. Null or empty text produces no token
    ids, and duplicate rows are each encoded. Other columns are dropped.
    """
    return encode_and_decode(
        docs.select("doc_id", "text"), load_piece_model()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded_text = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table. Each result is written as Parquet and read back for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as retain:
        for _, stage in STAGES[:-1]:
            docs = materialise(stage(spark, docs, sf_dir))
        return retain(STAGES[-1][1](spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """CLI entry point: run all stages and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    add_run_options(parser)
    spark, args = start_run(parser, argv)
    with temporary_tables(spark):
        run(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
