"""Hard negative mining for contrastive training: find rows with another label that score almost as high as a positive.

Vectors are quantised to integers so that scores and ties are exact. Spark sorts the rows by label and first coordinate
and splits them into shards, which form the top-level tiles of an R-tree. Each task bulk-loads one shard's tree and
queries it with a stream of anchors.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, get

from matinee.kernels.arrays import unnest
from matinee.llm.kernels.r_tree import HIGHEST, LOWEST, Queries, RTree
from matinee.llm.shard_search import Index, search_shards
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_per_group, with_row_number
from matinee.operators.tasks import task_count
from matinee.sources.scratch import materialise

SCALE = 256
# Minimum (given enough data) and maximum number of vector components per shard.
SHARD_CELLS = (1 << 18, 1 << 22)
# Upper bound on the squared norm, so that inner products fit in a bigint.
MAX_SQUARED_LENGTH = 9e18

MATCH_COLUMNS = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]
MATCH_SCHEMA = ", ".join(f"{name} bigint" for name in MATCH_COLUMNS)


def mine_hard_negatives(
    anchors: DataFrame,
    embeddings: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
    scale: int = SCALE,
) -> DataFrame:
    """Mine hard negatives for each anchor from (vec_id, embedding, label) rows.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each component x is quantised to floor(scale * x). Rows are scored by inner product with the anchor and ranked by
    descending score, then ascending ID. An anchor's positives are the top `n_positives` other rows with the same label.
    Each positive gets the top `n_negatives` rows with a different label that score between `min_percent` and
    `max_percent` of its own score; a higher score suggests mislabelling. The search is exact, and anchor-positive pairs
    without negatives are omitted.

    Rows are dropped if they have a null ID, label or vector, a null or non-finite component, or a norm large enough to
    overflow a score. Rows are deduplicated by ID, keeping the lowest label and vector. Short or empty vectors are
    zero-padded. Other columns are ignored, and empty input produces an empty result.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError(
            f"At least one positive and one negative are needed; got {n_positives} and {n_negatives}."
        )
    anchors = materialise(_quantize_embeddings(anchors, scale))
    corpus = materialise(_quantize_embeddings(embeddings, scale))
    n_rows, width = corpus.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    n_shards = task_count(corpus.sparkSession, n_rows * width, *SHARD_CELLS)
    sharded_corpus = with_row_number(
        corpus, ["label", get("vector", 0), "vec_id"], "position"
    ).selectExpr(
        f"position div {max(math.ceil(n_rows / n_shards), 1)} AS shard", *corpus.columns
    )

    def search_top_k(shard_queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        matches = search_shards(
            sharded_corpus,
            shard_queries,
            n_shards,
            partial(_build_shard_index, width, k, same_label),
            MATCH_SCHEMA,
        )
        return top_per_group(
            matches, ["anchor_id", "positive_id"], [desc("score"), "found_id"], k
        )

    shards_by_label = sharded_corpus.groupBy("label").agg(
        expr("sequence(min(shard), max(shard)) AS shards")
    )
    unbounded_window = f"array(struct({LOWEST} AS low, {HIGHEST} AS high, 0L AS positive_id, 0L AS positive_score)) AS windows"
    positive_queries = skew_join(anchors, shards_by_label, "label").selectExpr(
        "explode(shards) AS shard", *corpus.columns, unbounded_window
    )
    one_percent = "CAST(score AS decimal(19, 0)) * 0.01"
    score_window = f"""struct(
        bigint(ceil({one_percent} * {min_percent})) AS low, bigint(floor({one_percent} * {max_percent})) AS high,
        found_id AS positive_id, score AS positive_score)"""
    positives = search_top_k(positive_queries, n_positives, same_label=True).groupBy(
        col("anchor_id").alias("vec_id")
    )
    anchors_with_windows = materialise(
        positives.agg(expr(f"collect_list({score_window}) AS windows")).join(
            anchors, "vec_id"
        )
    )
    negative_queries = anchors_with_windows.selectExpr(
        f"explode(sequence(0L, {n_shards - 1})) AS shard", "*"
    )
    return search_top_k(negative_queries, n_negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _build_shard_index(width: int, k: int, same_label: bool, shard: pa.Table) -> Index:
    """Bulk-load a shard's R-tree. Each anchor is queried once and gets the top `k` rows for each of its `windows`."""
    tree = RTree(*_to_arrays(shard, width))

    def search(anchors: pa.RecordBatch) -> pa.RecordBatch:
        window_counts = np.asarray(anchors["windows"].value_lengths())
        window_mask = np.arange(window_counts.max()) < window_counts[:, None]
        low, high, positive_ids, positive_scores = fields = np.zeros(
            (4, *window_mask.shape), np.int64
        )
        fields[:, window_mask], low[~window_mask] = (
            list(map(np.asarray, anchors["windows"].flatten().flatten())),
            HIGHEST,
        )
        queries = Queries(*_to_arrays(anchors, width), low, high)
        matches = tree.best(queries, k, same_label)
        window_index = matches.queries, matches.windows
        query_columns = [
            queries.ids[matches.queries],
            positive_ids[window_index],
            positive_scores[window_index],
        ]
        return pa.record_batch(
            [*query_columns, matches.ids, matches.scores], MATCH_COLUMNS
        )

    return search


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows, quantise the vectors and deduplicate by `vec_id`.

    A null or non-finite component makes the squared norm null, infinite or NaN, all of which fail the norm filter.
    """
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2))"
    )
    valid_embeddings = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {MAX_SQUARED_LENGTH}"
    )
    quantized = valid_embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )
    return top_per_group(quantized, ["vec_id"], ["label", "vector"], 1).drop("rank")


def _to_arrays(
    rows: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return IDs, labels and a matrix of vectors zero-padded or truncated to `width` columns.

    Truncating an anchor is safe because its extra components would only be multiplied by zero.
    """
    offsets, values = unnest(rows["vector"])
    value_mask = np.arange(width) < np.diff(offsets)[:, None]
    vectors = np.zeros(value_mask.shape, np.int64)
    vectors[value_mask] = values[(offsets[:-1, None] + np.arange(width))[value_mask]]
    return np.asarray(rows["vec_id"]), np.asarray(rows["label"]), vectors
