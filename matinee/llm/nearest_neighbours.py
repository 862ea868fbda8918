"""Approximate nearest neighbour search by inner product, using LSH forests.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest. Queries are streamed through the
shards and emit only their top-k rows, so candidate pairs are never materialised and identical vectors cause no skew.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64

from matinee.kernels.arrays import chunk_rows, unnest
from matinee.llm.kernels.hash_forest import LshForest
from matinee.llm.shard_search import Index, search_shards
from matinee.operators.ranking import top_overall, top_per_group
from matinee.sources.literals import to_arrow_table
from matinee.sources.scratch import materialise, temporary_tables

log = logging.getLogger(__name__)

N_TREES = 64
TARGET_RECALL = 0.95
PROBE_QUERIES = 256

SHARD_ROWS = 1 << 15
SHARD_CELLS = 1 << 22
MIN_QUERIES_PER_LANE = 512
QUERIES_PER_BATCH = 64
# Gather candidates in chunks that fit in the CPU cache.
ROWS_PER_GATHER = 512

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, effort bigint"


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    n_trees: int = N_TREES,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` approximate nearest neighbours of each query.

    Both inputs have the columns (vec_id, embedding). `score` is the exact inner product in double precision, ties are
    broken by the smaller id, and a row with the query's own id is excluded. Every row is indexed. The number of
    candidates per shard is calibrated as the minimum that reaches `recall` against brute-force search on a sample of
    `PROBE_QUERIES` queries.

    Rows are dropped if the id is null, or if the vector is null, all zeros or contains a null or non-finite value.
    Duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded, and other columns
    are ignored. A query with fewer than `k` candidates returns them all, so empty inputs return no rows.
    """
    if k < 1 or not 0 <= recall <= 1:
        raise ValueError(
            f"k must be positive and the recall between 0 and 1; got {k} and {recall}."
        )
    with temporary_tables(vectors.sparkSession) as persist_result:
        queries, vectors = materialise(_filter_valid_vectors(queries)), materialise(
            _filter_valid_vectors(vectors)
        )
        (n_queries, query_width), (n_rows, row_width) = (
            df.selectExpr("count(*)", "coalesce(max(size(embedding)), 1)").first()
            for df in (queries, vectors)
        )
        width = max(query_width, row_width)
        n_shards = max(
            1, math.ceil(n_rows / shard_rows), math.ceil(n_rows * width / SHARD_CELLS)
        )
        run_search = partial(
            _search_all_shards,
            vectors,
            n_shards,
            width,
            partial(LshForest, n_trees=n_trees, seed=seed),
            k,
        )

        sample_queries = top_overall(
            queries, [xxhash64("vec_id"), "vec_id"], PROBE_QUERIES
        ).drop("rank")
        ground_truth = run_search(
            sample_queries, min(n_queries, PROBE_QUERIES), partial(_search_exact, k=k)
        )
        min_candidates = ground_truth.selectExpr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY effort)"
        ).first()[0]
        n_candidates = max(int(min_candidates or 0), k + 1)
        log.info(
            "%d candidates from each of %d shards reach a recall of %.2f.",
            n_candidates,
            n_shards,
            recall,
        )
        neighbours = run_search(
            queries,
            n_queries,
            partial(_search_approximate, k=k, n_candidates=n_candidates),
        )
        return persist_result(neighbours.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('infinity'))")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _search_all_shards(
    vectors: DataFrame,
    n_shards: int,
    width: int,
    plant: Callable[[np.ndarray], LshForest],
    k: int,
    queries: DataFrame,
    n_queries: int,
    search: Callable[[Vectors, Vectors, LshForest], Iterator[tuple]],
) -> DataFrame:
    """Run `search` on every shard and return the overall top `k` matches for each query.

    Each task builds one shard's forest with `plant` and runs all queries against it. Shards are replicated, with the
    queries split across the replicas, only when there are fewer shards than cores.
    """
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_replicas = max(1, min(n_cores // n_shards, n_queries // MIN_QUERIES_PER_LANE))
    schema = to_arrow_table(MATCH_SCHEMA).schema

    def build_index(rows: pa.Table) -> Index:
        shard = _as_vectors(rows.sort_by("vec_id"), width)
        forest = plant(shard.matrix)

        def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            chunks = (
                _as_vectors(chunk, width)
                for chunk in chunk_rows(batch, QUERIES_PER_BATCH)
            )
            matches = [
                np.broadcast_arrays(*top_k)
                for chunk in chunks
                for top_k in search(chunk, shard, forest)
            ]
            return pa.record_batch(list(map(np.concatenate, zip(*matches))), schema)

        return search_batch

    shard_expr = f"pmod(xxhash64(vec_id), {n_shards})"
    replica_expr = f"pmod(xxhash64(vec_id), {n_replicas})"
    sharded_vectors = vectors.selectExpr(
        "*",
        f"explode(sequence({shard_expr} * {n_replicas}, ({shard_expr} + 1) * {n_replicas} - 1)) AS shard",
    )
    routed_queries = queries.selectExpr(
        "*",
        f"explode(sequence({replica_expr}, {n_shards * n_replicas - 1}, {n_replicas})) AS shard",
    )
    matches = search_shards(
        sharded_vectors,
        routed_queries,
        n_shards * n_replicas,
        build_index,
        MATCH_SCHEMA,
    )
    return top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)


def _search_approximate(
    queries: Vectors, shard: Vectors, forest: LshForest, k: int, n_candidates: int
) -> Iterator[tuple]:
    """Yield each query's top `k` LSH candidates. The `effort` column is the number of candidates scored."""
    candidate_masks = forest.candidates(
        queries.matrix, lambda mask: _row_counts(mask) < n_candidates
    )
    for query_id, query, mask in zip(*queries, candidate_masks):
        candidates = np.flatnonzero(mask)
        top_rows, scores = _top_k_rows(query_id, query, shard, candidates, k)
        yield query_id, shard.ids[top_rows], scores, len(candidates)


def _search_exact(
    queries: Vectors, shard: Vectors, forest: LshForest, k: int
) -> Iterator[tuple]:
    """Yield each query's top `k` rows by brute force. A row's `effort` is the minimum `n_candidates` that finds it."""
    exact_matches = [
        _top_k_rows(query_id, query, shard, np.arange(len(shard.ids)), k)
        for query_id, query in zip(*queries)
    ]
    min_candidates = [np.ones(len(top_rows), np.int64) for top_rows, _ in exact_matches]

    def track_missing_neighbours(candidate_masks: np.ndarray) -> np.ndarray:
        missing = [
            ~mask[top_rows]
            for mask, (top_rows, _) in zip(candidate_masks, exact_matches)
        ]
        for n_required, is_missing, count in zip(
            min_candidates, missing, _row_counts(candidate_masks)
        ):
            n_required[is_missing] = count + 1
        return np.array([is_missing.any() for is_missing in missing])

    forest.candidates(queries.matrix, track_missing_neighbours)
    for query_id, (top_rows, scores), n_required in zip(
        queries.ids, exact_matches, min_candidates
    ):
        yield query_id, shard.ids[top_rows], scores, n_required


def _top_k_rows(
    query_id: int, query: np.ndarray, shard: Vectors, rows: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    rows = rows[shard.ids[rows] != query_id]
    scores = np.empty(len(rows))
    for start in range(0, len(rows), ROWS_PER_GATHER):
        chunk = slice(start, start + ROWS_PER_GATHER)
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        np.einsum(
            "ij,j->i", shard.matrix.take(rows[chunk], axis=0), query, out=scores[chunk]
        )
    if len(rows) > k:
        meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.argsort(-scores, kind="stable")[:k]
    return rows[order], scores[order]


def _row_counts(mask: np.ndarray) -> np.ndarray:
    return np.fromiter(map(np.count_nonzero, mask), np.int64)


def _as_vectors(rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
    offsets, values = unnest(rows["embedding"])
    matrix = np.zeros((len(rows), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return Vectors(np.asarray(rows["vec_id"]), matrix)
