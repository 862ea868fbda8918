"""Multi-step corpus jobs, such as training or loading a model and then applying it."""

from pyspark.sql import DataFrame

from matinee.llm import toxicity
from matinee.llm.language_model import (
    STEPS,
    TABLE_BITS,
    WIDTH,
    score_texts,
    train_language_model,
)
from matinee.llm.piece_codec import decode, encode
from matinee.llm.piece_model import load_piece_model
from matinee.llm.quality import (
    MAX_EXAMPLES,
    THRESHOLD,
    drop_low_quality,
    train_quality_model,
)
from matinee.llm.spelling import (
    MIN_COUNT,
    MIN_LENGTH,
    MIN_RATIO,
    extract_corpus_words,
    group_spellings,
)
from matinee.llm.token_counts import count_tokens


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train a quality model on `labels` (doc_id, quality) and keep documents that score at least `threshold`."""
    return drop_low_quality(
        docs, train_quality_model(docs, labels, max_examples), threshold
    )


def filter_by_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a toxicity model on `labels` (doc_id, toxic) and keep documents that score below `threshold`."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, labels), threshold
    )


def score_against(
    docs: DataFrame,
    training: DataFrame,
    steps: int = STEPS,
    table_bits: int = TABLE_BITS,
    width: int = WIDTH,
) -> DataFrame:
    """Compute each document's probability and perplexity under a language model trained on `training`."""
    return score_texts(
        docs, train_language_model(training, steps, table_bits=table_bits, width=width)
    )


def find_spellings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(
        extract_corpus_words(docs, min_length), min_length, min_count, min_ratio
    )


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace `text` with `token_ids`, using the SentencePiece model file `tokenizer`."""
    return encode(docs, load_piece_model(tokenizer)).drop("text")


def decode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace `token_ids` with the decoded `text`, using the SentencePiece model file `tokenizer`."""
    return (
        decode(docs, load_piece_model(tokenizer))
        .drop("token_ids", "text")
        .withColumnRenamed("decoded_text", "text")
    )


def count_text_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace `text` with its unigram token counts, using the SentencePiece model file `tokenizer`."""
    return count_tokens(docs, load_piece_model(tokenizer)).drop("text")
