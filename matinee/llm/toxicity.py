"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic phrases and one on non-toxic phrases. Each word window of a text is
compressed with both, and counts as a *hit* if the toxic dictionary compresses it better by a calibrated threshold. A
logistic regression maps the hit count and the text length to a probability.

Most of the text in a toxic document is non-toxic, so dictionaries trained on whole documents would differ mostly by
noise. Spark therefore first computes each window's document frequency per label, which determines its dictionary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from matinee.kernels.arrays import to_lists
from matinee.llm.documents import (
    map_text_batches,
    release_memory,
    text_batches,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from matinee.llm.kernels.compression import (
    THRESHOLDS,
    CompressionComparator,
    Dictionaries,
    Windows,
    train_dictionary,
)
from matinee.llm.kernels.segments import (
    segment_unique,
    segment_ids,
    segment_reduce,
    struct_column,
)
from matinee.llm.kernels.words import Words, span_hashes, windows
from matinee.operators.joins import skew_join, union_by_name
from matinee.operators.ranking import top_per_group
from matinee.sources.releases import Release, create_release, require_release
from matinee.sources.scratch import materialise, temporary_tables

WINDOW_WORDS = 1
MAX_EXAMPLES = 500_000
MAX_DICTIONARY_SIZE = 4000
THRESHOLD = 0.5

# A window counts as toxic if it multiplies the odds of a toxic label by at least `MIN_LIFT`, after additive smoothing
# with `PRIOR_DOCUMENTS` average documents.
MIN_LIFT, PRIOR_DOCUMENTS = 12, 2
# Longer windows would take up too much of a dictionary. They are still compressed and scored.
MAX_PHRASE_BYTES = 256
FOLDS = 4
DEDUP_SHINGLE_WORDS = 5
BATCH_BYTES = 2 << 20

# Calibration uses a histogram of log window and hit counts, with this many bins per log unit.
BINS_PER_UNIT = 8
RIDGE = 0.1
NEWTON_STEPS = 50
LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(20)


class ToxicityModel(NamedTuple):
    """`weights` holds the log-odds coefficients of 1, log(1 + windows) and log(1 + hits at `THRESHOLDS[level]`)."""

    dictionaries: Dictionaries
    window_words: int
    level: int
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_examples: int = MAX_EXAMPLES,
    max_dictionary_size: int = MAX_DICTIONARY_SIZE,
) -> ToxicityModel:
    """Train a model to predict `labels` (doc_id, toxic) from document text.

    At most `max_examples` ids are sampled by hash, so the labels can be joined to their texts without shuffling the
    corpus. Each dictionary is trained on the top `max_dictionary_size` windows of its class by document frequency.
    Calibration is out-of-fold: each text is scored with dictionaries trained on the other folds.

    Labels other than 0 and 1, or without a matching document, are ignored; conflicting labels resolve to the maximum.
    Duplicate rows, duplicate texts and most near-duplicates count once. With no examples, every text scores 0.5.
    """
    with temporary_tables(docs.sparkSession):
        examples = materialise(_sample_training_examples(docs, labels, max_examples))
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            materialise(_window_counts(examples, window_words)), max_dictionary_size
        )
        histogram = _hit_histogram(examples, fold_dictionaries, window_words).toArrow()
    fits = [
        _calibrate(histogram.filter(np.asarray(histogram["level"]) == level))
        for level in range(len(THRESHOLDS))
    ]
    level = int(np.argmin([np.float32(loss) for loss, _ in fits]))
    return ToxicityModel(final_dictionaries, window_words, level, fits[level][1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability of a toxic label, and its inputs `n_windows` and `n_hits`. Requires no shuffle.

    Null or blank texts have no windows, and identical texts get the same score. See `matinee.llm.documents` for other
    edge cases.
    """
    return with_struct_fields(docs, _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving the input schema."""
    temp_column = unique_column_name(docs, "toxicity")
    return (
        docs.withColumn(temp_column, _score_column(model))
        .filter(col(temp_column)["score"] < threshold)
        .drop(temp_column)
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, folder: str
) -> Release:
    """Publish the model as a new release."""
    serialised = model._replace(
        dictionaries=[dictionary.hex() for dictionary in model.dictionaries],
        weights=model.weights.tolist(),
    )
    return create_release(spark, folder).publish(**serialised._asdict())


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    serialised = ToxicityModel(**require_release(spark, folder, "toxicity model").facts)
    dictionaries = Dictionaries(*map(bytes.fromhex, serialised.dictionaries))
    return serialised._replace(
        dictionaries=dictionaries, weights=np.array(serialised.weights)
    )


def _score_column(model: ToxicityModel) -> Column:
    def score_batch(texts: list[bytes]) -> pa.Array:
        text_windows = Windows.of(texts, model.window_words)
        n_windows = np.diff(text_windows.offsets)
        n_hits = CompressionComparator(model.dictionaries).hits(text_windows)[
            :, model.level
        ]
        log_odds = _design_matrix(np.log1p(n_windows), np.log1p(n_hits)) @ model.weights
        return struct_column(
            score=_sigmoid(log_odds), n_windows=n_windows, n_hits=n_hits
        )

    return map_text_batches(
        score_batch,
        "struct<score: double, n_windows: bigint, n_hits: bigint>",
        BATCH_BYTES,
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample (fold, toxic, text) examples, deduplicated by label and MinHash (the text's minimum shingle hash)."""

    def compute_minhash(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        starts, ends, offsets = windows(words.offsets, DEDUP_SHINGLE_WORDS)
        return pa.array(
            segment_reduce(
                span_hashes(words.hashes(), starts, ends), offsets, np.minimum
            )
        )

    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) AS toxic"))
    )
    matched_labels = skew_join(docs.select("doc_id"), valid_labels, "doc_id").distinct()
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("family", map_text_batches(compute_minhash, "bigint"))
    )
    deduplicated = top_per_group(
        labelled, ["family", "toxic"], ["doc_id", xxhash64("text")], 1
    )
    return deduplicated.select(
        pmod("family", lit(FOLDS)).alias("fold"), "toxic", text_bytes().alias("text")
    )


def _window_counts(examples: DataFrame, window_words: int) -> DataFrame:
    """Count the examples containing each `window`, with one column per label and fold: `ordinary0`, `toxic0`, etc."""
    columns = [
        f"{label}{fold}" for fold in range(FOLDS) for label in ("ordinary", "toxic")
    ]

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_indices = 2 * np.asarray(batch["fold"]) + np.asarray(batch["toxic"])
            row_offset = 0
            for texts in text_batches(batch["text"], BATCH_BYTES):
                text_windows = Windows.of(texts, window_words)
                window_ids, offsets, _ = segment_unique(
                    text_windows.numbers, text_windows.offsets
                )
                counts = np.zeros((len(columns), len(text_windows.spellings)), np.int64)
                np.add.at(
                    counts,
                    (column_indices[row_offset + segment_ids(offsets)], window_ids),
                    1,
                )
                row_offset += len(texts)
                yield pa.record_batch(
                    [text_windows.spellings, *counts], ["window", *columns]
                )
        release_memory()

    partial_counts = examples.mapInArrow(
        count_windows,
        ", ".join(["window binary", *(f"{name} bigint" for name in columns)]),
    )
    return partial_counts.groupBy("window").agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def _train_dictionaries(
    counts: DataFrame, max_dictionary_size: int
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair trained on all folds."""
    totals = counts.select(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    ).first()
    candidates = counts.filter(length("window") <= MAX_PHRASE_BYTES)
    vocabularies = []
    for held_out_fold in range(FOLDS + 1):
        count_columns = {
            label: [f"{label}{fold}" for fold in range(FOLDS) if fold != held_out_fold]
            for label in Dictionaries._fields
        }
        doc_freq = {
            label: sum(map(col, names)) for label, names in count_columns.items()
        }
        label_totals = {
            label: 1 + sum(totals[name] for name in names)
            for label, names in count_columns.items()
        }
        rates = {
            label: doc_freq[label] * (sum(label_totals.values()) / label_totals[label])
            + PRIOR_DOCUMENTS
            for label in count_columns
        }
        is_toxic = (doc_freq["toxic"] > 1) & (
            rates["toxic"] >= MIN_LIFT * rates["ordinary"]
        )
        for label, condition in (
            ("toxic", is_toxic),
            ("ordinary", ~is_toxic & (doc_freq["ordinary"] > 0)),
        ):
            vocabulary = candidates.filter(condition).select(
                lit(len(vocabularies)), -doc_freq[label], "window"
            )
            vocabularies.append(
                vocabulary.toDF("number", "rarity", "window")
                .orderBy("rarity", "window")
                .limit(max_dictionary_size)
            )
    selected = (
        union_by_name(vocabularies)
        .toArrow()
        .sort_by([("rarity", "ascending"), ("window", "ascending")])
    )
    vocabulary_ids = np.asarray(selected["number"])
    dictionaries = [
        train_dictionary(selected["window"].filter(vocabulary_ids == i).to_pylist())
        for i in range(len(vocabularies))
    ]
    return list(map(Dictionaries, dictionaries[::2], dictionaries[1::2]))


def _hit_histogram(
    examples: DataFrame, fold_dictionaries: list[Dictionaries], window_words: int
) -> DataFrame:
    """Build a (level, toxic, log_windows, log_hits, count) histogram. Log-scale bins keep it small for any corpus."""

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        comparators = list(map(CompressionComparator, fold_dictionaries))
        for batch in batches:
            for fold, comparator in enumerate(comparators):
                fold_rows = batch.filter(np.asarray(batch["fold"]) == fold)
                labels = fold_rows["toxic"]
                for texts in text_batches(fold_rows["text"], BATCH_BYTES):
                    text_windows = Windows.of(texts, window_words)
                    arrays = [
                        labels[: len(texts)],
                        np.diff(text_windows.offsets),
                        to_lists(comparator.hits(text_windows)),
                    ]
                    labels = labels[len(texts) :]
                    yield pa.record_batch(arrays, ["toxic", "windows", "hits"])
        release_memory()

    bin_exprs = (
        f"rint(log1p({name}) * {BINS_PER_UNIT}) / {BINS_PER_UNIT} AS log_{name}"
        for name in ("windows", "hits")
    )
    return (
        examples.mapInArrow(count_hits, "toxic int, windows bigint, hits array<bigint>")
        .selectExpr("toxic", "windows", "posexplode(hits) AS (level, hits)")
        .groupBy("level", "toxic", *map(expr, bin_exprs))
        .count()
    )


def _calibrate(histogram: pa.Table) -> tuple[float, np.ndarray]:
    """Fit a logistic regression to one threshold's bins with Newton's method and return (loss, weights).

    A full step can overshoot when the labels are nearly separable by hit count, so each iteration runs a line search
    over `LINE_SEARCH_STEP_SIZES`.
    """
    features = _design_matrix(
        np.asarray(histogram["log_windows"]), np.asarray(histogram["log_hits"])
    )
    labels = np.asarray(histogram["toxic"])
    counts = np.asarray(histogram["count"])
    weights = np.zeros(3)

    def log_loss(candidate: np.ndarray) -> float:
        return counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ candidate))

    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + RIDGE * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probabilities - labels)) + RIDGE * weights
        )
        weights = min(
            weights - np.outer(LINE_SEARCH_STEP_SIZES, step),
            key=lambda candidate: log_loss(candidate)
            + RIDGE / 2 * candidate @ candidate,
        )
    return log_loss(weights), weights


def _design_matrix(log_windows: np.ndarray, log_hits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(log_hits)), log_windows, log_hits])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
