"""Document quality scoring with an additive model trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from matinee.kernels.arrays import to_lists, unnest
from matinee.llm.documents import map_text_batches, unique_column_name
from matinee.llm.kernels.additive_model import AdditiveModel, fit_additive_model
from matinee.llm.kernels.text_features import FEATURES, text_features
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_overall
from matinee.sources.releases import Release, create_release, require_release

MAX_EXAMPLES = 50_000
THRESHOLD = 0.7


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Train a model to predict `labels` (doc_id, quality) from the text `FEATURES` of the labelled documents.

    Features are extracted on the executors. The model is fitted on at most `max_examples` documents, sampled by id
    hash. Labels other than 0 and 1, or with no matching document, are ignored; conflicts resolve to the lower label.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = skew_join(docs.select("doc_id"), valid_labels, "doc_id").distinct()
    sampled_labels = top_overall(
        matched_labels, [xxhash64("doc_id"), "doc_id"], max_examples
    ).drop("rank")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_text_batches(
                lambda texts: to_lists(_build_feature_matrix(texts)), "array<double>"
            ).alias("x"),
        )
        .distinct()
        # Several texts can share a doc_id, so apply the limit to the rows as well.
        .orderBy(xxhash64("doc_id", "x"), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    features = unnest(examples["x"])[1].reshape(len(examples), len(FEATURES))
    return fit_additive_model(features, np.asarray(examples["quality"]).astype(float))


def score_quality(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1, computed only from each document's full text and without a shuffle.

    Null texts are scored as empty, and identical texts get the same score. See `matinee.llm.documents` for other edge
    cases.
    """
    return docs.withColumn(
        output_col,
        map_text_batches(
            lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
            "double",
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least `threshold`, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def save_quality_model(
    spark: SparkSession, model: AdditiveModel, model_dir: str
) -> Release:
    """Publish the model as a new release whose manifest stores the log-odds tables keyed by feature names."""
    return create_release(spark, model_dir).publish(
        intercept=model.intercept,
        bin_edges={name: edges.tolist() for name, edges in zip(FEATURES, model.edges)},
        log_odds={
            " ".join(FEATURES[i] for i in term): table.tolist()
            for term, table in model.tables.items()
        },
    )


def load_quality_model(spark: SparkSession, model_dir: str) -> AdditiveModel:
    metadata = require_release(spark, model_dir, "quality model").facts
    tables = {
        tuple(map(FEATURES.index, term.split())): np.array(table)
        for term, table in metadata["log_odds"].items()
    }
    return AdditiveModel(
        metadata["intercept"],
        [np.array(metadata["bin_edges"][name]) for name in FEATURES],
        tables,
    )


def _build_feature_matrix(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))
