"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. The model predicts a token's
output id from its context; see `matinee.llm.kernels.maxent`. Tokens that share an output split its probability in
proportion to their smoothed counts, with one extra entry for all unknown tokens. Counts are exact and cover all tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, length, lit, xxhash64

from matinee.functions.columns import parse_exprs
from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.documents import (
    BATCH_BYTES,
    map_text_batches,
    release_memory,
    text_batches,
    text_bytes,
)
from matinee.llm.kernels.maxent import (
    END_OUTPUT,
    TEMPLATES,
    Contexts,
    OutputVocabulary,
    unigram_biases,
)
from matinee.llm.kernels.segments import (
    list_column,
    split_by_weight,
    segment_reduce,
    struct_column,
)
from matinee.llm.kernels.words import Words
from matinee.operators.ranking import top_overall
from matinee.operators.tasks import sum_over_batches, task_count
from matinee.sources.literals import create_small_dataframe
from matinee.sources.releases import Release, publish, require_release
from matinee.sources.scratch import materialise, temporary_tables

SMOOTHING = 0.1
WIDTH = 32
# With `WIDTH`, this gives 48 MB of broadcast weights. Each task needs twice that again for its gradient accumulators.
TABLE_BITS = 16
STEPS = 5
LEARNING_RATE = 0.45
# Pseudo-count that damps updates, as if each weight had this many extra observations with zero gradient.
PRIOR_COUNT = 5.0
MAX_WEIGHT = 6.0

TOKENS_PER_TASK = (4_000_000, 64_000_000)
TOKENS_PER_COUNT = 2_000_000
BROADCAST_VOCABULARY_BYTES = 8 << 20
# Overhead of a vocabulary entry on top of its token bytes: a count and an offset.
ENTRY_BYTES = 12
SCORING_BATCH_BYTES = 4 << 20

PARTIAL_SCORES_SCHEMA = """struct<n_tokens: bigint, n_known: bigint, log_counts: double, log_outputs: double,
    rare: array<binary>>"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only `vocabulary`, a stored (token, count) table whose end token is empty, is unbounded."""

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    outputs: OutputVocabulary
    output_masses: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        release = require_release(spark, folder, "language model")
        metadata = release.facts
        tables = release.read("weights").toArrow().sort_by("template")["weights"]
        weights = np.frombuffer(b"".join(tables.to_pylist()), np.float32).reshape(
            len(tables), -1, metadata["width"]
        )
        outputs = OutputVocabulary(
            list(map(bytes.fromhex, metadata["frequent"]))
        ), np.array(metadata["output_masses"])
        return cls(release.read("vocabulary"), *metadata["sizes"], *outputs, weights)

    def save(self, folder: str) -> Release:
        """Publish the model as a new release under `folder`."""
        tables = enumerate(table.tobytes() for table in self.weights)
        weights = create_small_dataframe(
            self.vocabulary.sparkSession, "template int, weights binary", tables
        )
        return publish(
            folder,
            {"vocabulary": self.vocabulary, "weights": weights},
            sizes=[self.n_texts, self.n_tokens, self.n_distinct],
            width=self.weights.shape[2],
            frequent=[token.hex() for token in self.outputs.frequent],
            output_masses=self.output_masses.tolist(),
        )


def train_language_model(
    docs: DataFrame,
    steps: int = STEPS,
    epochs: int = 1,
    table_bits: int = TABLE_BITS,
    width: int = WIDTH,
) -> LanguageModel:
    """Count all tokens, then train for `steps` mini-batch gradient steps per epoch. Each epoch covers every document.

    In each step, tasks compute the gradient on their documents using the broadcast weights, and Spark sums the
    results. There are `width` classes of `width` outputs, half of which are reserved for the most frequent tokens.
    Each feature template has `2 ** table_bits` rows of weights, regardless of corpus size.

    Every row counts as a text, including duplicates, and a null or empty text is a single end token. An empty corpus
    produces a model with an empty vocabulary.
    """
    if not 2 <= width < 2**table_bits:
        raise ValueError(
            f"The width must be at least 2, and less than the rows of a table; got {width}."
        )
    texts = docs.select(text_bytes().alias("text"), xxhash64("doc_id").alias("seed"))
    with temporary_tables(docs.sparkSession) as persist_result:
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token binary, count bigint"
        )
        vocabulary = persist_result(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        top_tokens = top_overall(
            vocabulary.filter("length(token) > 0"),
            [desc("count"), "token"],
            width**2 // 2 - 1,
        )
        outputs = OutputVocabulary(
            top_tokens.select("token").toArrow()["token"].to_pylist()
        )
        output_totals = sum_over_batches(
            vocabulary,
            partial(_accumulate_output_totals, outputs),
            (3, width**2),
            dtype=np.int64,
        )
        _, token_counts, distinct_counts = output_totals
        masses = token_counts + SMOOTHING * (distinct_counts + 1)
        weights = np.zeros((len(TEMPLATES), 2**table_bits, width), np.float32)
        model = LanguageModel(
            vocabulary, *output_totals.sum(axis=1).tolist(), outputs, masses, weights
        )

        n_tasks = task_count(
            docs.sparkSession, model.n_tokens // max(steps, 1), *TOKENS_PER_TASK
        )
        running_counts = np.zeros_like(weights)
        for epoch in range(epochs):
            reseeded = texts.withColumn("seed", xxhash64("seed", lit(epoch)))
            for step in range(steps):
                _move(
                    weights,
                    running_counts,
                    _tallies(
                        reseeded.filter(f"pmod(seed, {steps}) = {step}"), model, n_tasks
                    ),
                )
                release_memory()
    return model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = BROADCAST_VOCABULARY_BYTES,
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row of `docs`.

    `score` is the model's log10 probability of the whole text, and `base_score` is the smoothed unigram baseline.
    `n_known` counts the tokens seen in training. The most frequent tokens, up to `broadcast_bytes`, are broadcast, and
    the rest are looked up with a join. A null or empty text is a single end token, and long texts are not truncated.
    Rows are scored independently, even if their ids are null or duplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    min_count = _min_broadcast_count(model.vocabulary, broadcast_bytes)
    frequent_tokens = (
        model.vocabulary.filter(f"count >= {min_count}").toArrow().combine_chunks()
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (
            frequent_tokens,
            model.n_texts,
            model.outputs,
            model.output_masses,
            model.weights,
        )
    )
    scores_col = map_text_batches(
        partial(_partial_scores, shared=broadcast_model),
        PARTIAL_SCORES_SCHEMA,
        SCORING_BATCH_BYTES,
    )
    log_total = np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    with temporary_tables(docs.sparkSession) as persist_result:
        partial_scores = docs.select("doc_id", scores_col.alias("scores"))
        partial_scores = materialise(
            partial_scores.selectExpr(
                "monotonically_increasing_id() AS entry", "doc_id", "scores.*"
            )
        )
        broadcast_model.destroy()
        rare_corrections = (
            partial_scores.selectExpr("entry", "explode(rare) AS token")
            .join(model.vocabulary.filter(f"count < {min_count}"), "token")
            .groupBy("entry")
            # Correct the partial scores, which treated these tokens as unknown.
            .agg(
                *parse_exprs(
                    "count(*) AS n_rare",
                    f"sum(log10(count / {SMOOTHING}D + 1)) AS log_rare",
                )
            )
        )
        log_counts = expr("log_counts + coalesce(log_rare, 0)")
        scores = partial_scores.join(rare_corrections, "entry", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(n_rare, 0) AS n_known"),
            (log_counts - col("n_tokens") * float(log_total)).alias("base_score"),
            (log_counts + col("log_outputs")).alias("score"),
        )
        return persist_result(
            scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts within a task, a few million tokens at a time, so a frequent token emits only a few rows."""

    def aggregate_counts(tokens: list[pa.Array]) -> pa.RecordBatch:
        return pa.record_batch(
            pc.value_counts(pa.chunked_array(tokens, pa.binary())).flatten(),
            ["token", "count"],
        )

    tokens = []
    for batch in batches:
        for texts in text_batches(batch["text"]):
            tokens += [Words(texts).spellings(), pa.repeat(b"", len(texts))]
            if sum(map(len, tokens)) >= TOKENS_PER_COUNT:
                yield aggregate_counts(tokens)
                tokens = []
    yield aggregate_counts(tokens)
    # The worker is reused by later steps, which allocate outside Arrow's memory pool.
    del tokens
    pa.default_memory_pool().release_unused()


def _accumulate_output_totals(
    numbering: OutputVocabulary, totals: np.ndarray, entries: pa.RecordBatch
) -> None:
    """Add each output's end token, total token and distinct token counts to `totals` in place."""
    words = Words(entries["token"].to_pylist())
    counts = np.asarray(entries["count"])
    outputs = np.full(len(counts), END_OUTPUT)
    is_end = words.counts == 0
    outputs[~is_end] = numbering.of(words, words.hashes())
    for total, increments in zip(totals, (counts * is_end, counts, 1)):
        np.add.at(total, outputs, increments)


def _tallies(texts: DataFrame, model: LanguageModel, n_tasks: int) -> np.ndarray:
    """Compute the observed and sampled feature counts whose difference is the gradient; see `Contexts.tally`."""
    params = model.outputs, unigram_biases(model.output_masses), model.weights
    broadcast_params = texts.sparkSession.sparkContext.broadcast(params)

    def accumulate_batch(feature_counts: np.ndarray, batch: pa.RecordBatch) -> None:
        seeds = np.asarray(batch["seed"])
        for chunk in text_batches(batch["text"]):
            Contexts(Words(chunk), *broadcast_params.value).tally(
                feature_counts, seeds[: len(chunk)]
            )
            seeds = seeds[len(chunk) :]

    try:
        return sum_over_batches(
            texts.coalesce(n_tasks),
            accumulate_batch,
            (2, *model.weights.shape),
            dtype=np.float32,
        )
    finally:
        broadcast_params.destroy()


def _move(
    weights: np.ndarray, running_counts: np.ndarray, feature_counts: np.ndarray
) -> None:
    """Apply a gradient step in place, one table at a time to keep intermediate arrays small."""
    for table, counts, observed, sampled in zip(
        weights, running_counts, *feature_counts
    ):
        # Exponentially decayed counts approximate the curvature, so rare and frequent features learn at similar rates.
        counts[:] = (counts + observed + sampled) / 2
        table += LEARNING_RATE * (observed - sampled) / (counts + PRIOR_COUNT)
        np.clip(table, -MAX_WEIGHT, MAX_WEIGHT, out=table)


def _min_broadcast_count(vocabulary: DataFrame, max_bytes: int) -> int:
    """Return the smallest power of two such that the tokens with at least that count fit in `max_bytes`."""
    bytes_by_bit_length = vocabulary.groupBy(length(F.bin("count"))).agg(
        F.sum(length("token") + ENTRY_BYTES)
    )
    sizes = sorted(map(tuple, bytes_by_bit_length.collect()), reverse=True)
    cumulative_sizes = accumulate(size for _, size in sizes)
    return next(
        (
            2**bits
            for (bits, _), total in zip(sizes, cumulative_sizes)
            if total > max_bytes
        ),
        1,
    )


def _partial_scores(texts: list[bytes], shared: Broadcast) -> pa.Array:
    """Compute per-text score sums. Tokens outside the broadcast vocabulary count as unknown and are listed in `rare`."""
    frequent_tokens, n_texts, outputs, masses, weights = shared.value
    tokens, n_words, log_outputs = [], [], []
    for chunk in split_by_weight([len(text) + 1 for text in texts], BATCH_BYTES):
        words = Words(texts[chunk])
        contexts = Contexts(words, outputs, unigram_biases(masses), weights)
        log_masses = segment_reduce(
            np.log10(masses)[contexts.outputs], contexts.offsets
        )
        tokens.append(words.spellings())
        n_words.append(words.counts)
        log_outputs.append(contexts.log_probabilities() / np.log(10) - log_masses)

    tokens = pa.concat_arrays(tokens)
    offsets = lengths_to_offsets(np.concatenate(n_words))
    vocab_idx = np.asarray(pc.index_in(tokens, frequent_tokens["token"]).fill_null(-1))
    log_counts = np.log10(
        np.append(np.asarray(frequent_tokens["count"]), 0) + SMOOTHING
    )
    rare_idx = np.flatnonzero(vocab_idx < 0)
    rare_offsets = np.searchsorted(rare_idx, offsets)
    return struct_column(
        n_tokens=np.diff(offsets) + 1,
        n_known=np.diff(offsets - rare_offsets) + (n_texts > 0),
        log_counts=segment_reduce(log_counts[vocab_idx], offsets)
        + np.log10(n_texts + SMOOTHING),
        log_outputs=np.concatenate(log_outputs),
        rare=list_column(rare_offsets, tokens.take(rare_idx)),
    )
