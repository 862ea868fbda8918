"""Document token counts under a unigram model, computed without materialising the tokens.

The distinct pre-tokens in each batch share a trie, so every common prefix is scored once. No shuffle is required.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    make_valid_utf8,
    octet_length,
    try_divide,
    zeroifnull,
)

from matinee.llm.documents import map_text_batches, with_struct_fields
from matinee.llm.kernels.unigram import TokenCounter
from matinee.llm.piece_model import UNIGRAM, PieceModel

BATCH_BYTES = 4 << 20


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `n_pretokens`, plus the `n_tokens` and `log_probability` of the text's most likely segmentation.

    Piece scores come from `log_probabilities`. An out-of-vocabulary character counts as one token per UTF-8 byte, and
    ties go to the segmentation with the longer last piece. A null or empty text has no tokens, and rows are counted
    independently. See `matinee.llm.documents` for other edge cases.
    """
    schema = "struct<n_pretokens: bigint, n_tokens: bigint, log_probability: double>"
    counter = TokenCounter(log_probabilities(model))
    return with_struct_fields(
        docs,
        map_text_batches(counter.count, schema, BATCH_BYTES, make_valid_utf8("text")),
    )


def token_totals(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `count_tokens` over the whole corpus, or by columns such as source and language."""
    return token_counts.groupBy(*group_cols).agg(
        count("*").alias("n_documents"),
        zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        try_divide(F.sum(octet_length("text")), F.sum("n_tokens")).alias(
            "bytes_per_token"
        ),
    )


def log_probabilities(model: PieceModel) -> dict[str, float]:
    """Return each piece's log probability: the stored score for a unigram model, or an estimate for a BPE model.

    A BPE model only ranks its pieces by frequency, so the estimate uses Zipf's law. Token counts then reflect the best
    unigram segmentation over the same vocabulary, not the segmentation produced by BPE merges.
    """
    ids = model.normal_ids()
    if model.model_type == UNIGRAM:
        return {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    return {piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(ids, 1)}
