"""Top-N similar movies by cosine similarity of TF-IDF vectors, without materialising movie pairs as rows.

`seeds` and `catalogue` are (movie_id, term_ids, weights) unit vectors. Results are (seed_movie_id, movie_ids, scores)
lists sorted by descending score, then ascending id. They exclude the seed and are padded with zero-similarity movies.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, struct, xxhash64

from matinee.kernels.arrays import chunk_rows, unnest
from matinee.kernels.cosine import (
    CLUSTERING_TERMS,
    THRESHOLD_MARGIN,
    CosineBlock,
    BruteForceBlock,
)
from matinee.kernels.prefixes import PrefixBlock
from matinee.kernels.span_choice import TERM_COUNTS, choose_spans
from matinee.kernels.visitors import TopNAccumulator
from matinee.operators.blocks import list_schema, merge_disjoint_lists, merge_lists
from matinee.operators.joins import union_by_name, with_totals
from matinee.operators.ranking import top_per_group, with_row_number
from matinee.operators.tasks import task_count
from matinee.session import run_concurrently
from matinee.sources.literals import to_arrow_table
from matinee.sources.scratch import materialise, create_scoped_broadcast

log = logging.getLogger(__name__)

SEED_KEY = "seed_movie_id"
VECTOR_COLUMNS = ("movie_id", "term_ids", "weights")
ROLE_COLUMNS = ["movie_id", "is_seed"]

MAX_BROADCAST_MOVIES = 100_000
MAX_BROADCAST_WEIGHTS = 8_000_000
PAIRS_PER_TASK = (2_000_000, 2_000_000_000)

# A block holds at most 2 ** BLOCK_BITS movies.
BLOCK_BITS = 16

TARGET_RECALL = 0.93
PROBES = 512

# Span sizing for the first pass of the partitioned exact search, which affects only how much is pruned. The span size
# is `SPAN_EFFORT` times the cube root of the number of movies.
SPAN_EFFORT = 500
MIN_SPAN = 64
# Blocks are read in this many partitions, each producing one partial list per seed.
N_SHARES = 2
QUERIES_PER_BATCH = 2048


def exact_neighbours(seeds: DataFrame, catalogue: DataFrame, n: int) -> DataFrame:
    """Return the `n` nearest catalogue movies for each seed, pruning candidates with an exact bound.

    A catalogue within the broadcast limits is broadcast as one block. Otherwise it is partitioned into blocks.
    """
    seeds = seeds.select(*VECTOR_COLUMNS)
    catalogue = catalogue.select(*VECTOR_COLUMNS)
    sizes = catalogue.selectExpr(
        "count(*) AS n_movies", "sum(size(term_ids)) AS n_weights"
    )
    n_movies, n_weights, n_seeds = with_totals(
        sizes, seeds.selectExpr("count(*) AS n_seeds")
    ).first()
    if not 0 < n_movies <= MAX_BROADCAST_MOVIES or n_weights > MAX_BROADCAST_WEIGHTS:
        return _partitioned_neighbours(seeds, catalogue, n, n_seeds, n_movies)

    broadcast_catalogue = create_scoped_broadcast(
        seeds.sparkSession, catalogue.toArrow()
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = CosineBlock(broadcast_catalogue.value)
        for batch in batches:
            yield from block.nearest(batch, n).to_batches()

    n_tasks = task_count(seeds.sparkSession, n_seeds * n_movies, *PAIRS_PER_TASK)
    partitioned_seeds = seeds.selectExpr("*", "0D AS threshold").repartition(
        n_tasks, "movie_id"
    )
    return partitioned_seeds.mapInArrow(search, list_schema(SEED_KEY))


def approximate_neighbours(
    catalogue: DataFrame, n: int, recall: float = TARGET_RECALL, n_probes: int = PROBES
) -> DataFrame:
    """Return `n` approximate nearest neighbours per movie, with exact cosine scores, at roughly the target `recall`.

    Movies are indexed by their highest-weighted terms and sorted so that similar movies are adjacent. Each is compared
    only with movies in the same spans of the index. The term count and span size are tuned on the exact neighbours of
    `n_probes` hash-sampled movies. Falls back to exact search if no span size reaches the target recall.
    """
    catalogue = catalogue.select(*VECTOR_COLUMNS)
    movies = catalogue.selectExpr("*", "true AS is_seed", "true AS is_candidate")
    term_index, ground_truth, padding = run_concurrently(
        catalogue.sparkSession,
        lambda: _build_term_index(movies, max(TERM_COUNTS)),
        lambda: _probe_neighbours(catalogue, n_probes, 2 * n),
        lambda: _padding_movies(catalogue, n),
    )
    sample_ids = pa.table(
        {
            "movie_id": np.union1d(
                ground_truth[SEED_KEY], unnest(ground_truth["movie_ids"])[1]
            )
        }
    )
    sample_index = term_index.join(
        broadcast(catalogue.sparkSession.createDataFrame(sample_ids)), "movie_id"
    ).toArrow()
    choice = choose_spans(
        ground_truth, sample_index, np.asarray(padding["movie_id"]), n, recall
    )
    if choice is None:
        return exact_neighbours(catalogue, catalogue, n)
    log.info(
        "%d terms and spans of %d give the probes a recall of %.3f.",
        choice.n_terms,
        choice.span,
        choice.recall,
    )
    return _search_spans(
        movies, term_index.filter(col("rank") < choice.n_terms), choice.span, padding, n
    )


def _probe_neighbours(catalogue: DataFrame, n_probes: int, n: int) -> pa.Table:
    """Return exact neighbours for a sample of probe movies, broadcasting them to avoid shuffling the catalogue."""
    probes = (
        catalogue.orderBy(xxhash64("movie_id"), "movie_id")
        .limit(n_probes)
        .selectExpr("*", "0D AS threshold")
    )
    broadcast_probes = create_scoped_broadcast(catalogue.sparkSession, probes.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from CosineBlock(pa.table(batch)).nearest(
                broadcast_probes.value, n
            ).to_batches()

    # Each block must produce a full top-N list per probe, so small blocks would allow almost no pruning.
    n_tasks = task_count(
        catalogue.sparkSession, n_probes * catalogue.count(), *PAIRS_PER_TASK
    )
    return merge_lists(
        catalogue.coalesce(n_tasks).mapInArrow(search, list_schema(SEED_KEY)),
        SEED_KEY,
        n,
    ).toArrow()


def _padding_movies(catalogue: DataFrame, n: int) -> pa.Table:
    """Return the lowest-id movies, used to pad results when too few movies share a term with the seed."""
    return catalogue.orderBy("movie_id").limit(n + 1).toArrow()


def _build_term_index(movies: DataFrame, n_terms: int) -> DataFrame:
    """Return (movie_id, is_seed, rank, place): the 0-based rank and index position of each movie's top terms."""
    top_terms_expr = (
        f"slice(sort_array(arrays_zip(weights, term_ids), false), 1, {n_terms})"
    )
    entries = movies.selectExpr(
        *ROLE_COLUMNS,
        f"slice(term_ids, 1, {CLUSTERING_TERMS}) AS likeness",
        f"posexplode_outer({top_terms_expr}) AS (rank, term)",
    )
    indexed = with_row_number(
        entries,
        ["term.term_ids", "likeness", desc("term.weights"), *ROLE_COLUMNS],
        "place",
    )
    return indexed.selectExpr(*ROLE_COLUMNS, "coalesce(rank, 0) AS rank", "place")


def _search_spans(
    movies: DataFrame, term_index: DataFrame, span_size: int, padding: pa.Table, n: int
) -> DataFrame:
    """Return each seed's top `n` neighbours among the candidates in its index spans and the padding movies."""
    empty_result = to_arrow_table(list_schema(SEED_KEY))

    def search(rows: pa.Table) -> pa.Table:
        seeds, span_candidates = (
            rows.filter(rows[role]).select(VECTOR_COLUMNS)
            for role in ("is_seed", "is_candidate")
        )
        if not len(seeds) or not len(padding):
            return empty_result
        candidates = _deduplicate_movies(
            pa.concat_tables([span_candidates, padding.cast(span_candidates.schema)])
        )
        return BruteForceBlock(candidates).nearest(_deduplicate_movies(seeds), n)

    spans = (
        term_index.join(movies, ROLE_COLUMNS)
        .selectExpr(*movies.columns, f"place div {span_size} AS span")
        .groupBy("span")
    )
    return merge_lists(spans.applyInArrow(search, list_schema(SEED_KEY)), SEED_KEY, n)


def _deduplicate_movies(movies: pa.Table) -> pa.Table:
    return movies.take(np.unique(movies["movie_id"], return_index=True)[1])


def _limit_duplicate_vectors(catalogue: DataFrame, n: int) -> DataFrame:
    """Keep the `n` + 1 lowest ids per distinct vector. Identical vectors tie, so the rest can never be returned."""
    return top_per_group(catalogue, ["term_ids", "weights"], ["movie_id"], n + 1).drop(
        "rank"
    )


def _partitioned_neighbours(
    seeds: DataFrame, catalogue: DataFrame, n: int, n_seeds: int, n_movies: int
) -> DataFrame:
    """Return exact nearest neighbours for a catalogue of any size.

    Seeds and movies are sorted so that similar vectors are adjacent, then split into spans. Each span's seeds form a
    group (the `party` column), and its movies give each seed a lower bound on the scores of its true neighbours. Seed
    groups and movie blocks are materialised as one row each. A task keeps one seed group in memory and scans a
    partition of the blocks, raising the thresholds as it goes. This avoids shuffling vectors for each comparison, and
    leaves `N_SHARES` partial lists to merge per seed regardless of the number of blocks.
    """
    combined = union_by_name(
        [
            seeds.selectExpr("*", "true AS is_seed"),
            catalogue.selectExpr("*", "false AS is_seed"),
        ]
    )
    indexed = with_row_number(
        combined, [F.slice("term_ids", 1, CLUSTERING_TERMS), *ROLE_COLUMNS], "place"
    )
    span_size = max(MIN_SPAN, 2 * n, round(SPAN_EFFORT * n_movies ** (1 / 3)))
    seed_group_schema = f"party int, seeds array<{indexed.selectExpr(*VECTOR_COLUMNS, '0D AS threshold').schema.simpleString()}>"
    empty_result = to_arrow_table(seed_group_schema)

    def count_ranges(range_size: int) -> int:
        return max(1, math.ceil((n_seeds + n_movies) / range_size))

    def group_by_range(df: DataFrame, range_size: int) -> GroupedData:
        with_range_id = df.selectExpr("*", f"int(place div {range_size}) AS run")
        return with_range_id.repartitionById(count_ranges(range_size), "run").groupBy(
            "run"
        )

    def build_seed_group(rows: pa.Table) -> pa.Table:
        is_seed = np.asarray(rows["is_seed"])
        if not is_seed.any():
            return empty_result
        group_seeds, movies = (
            rows.filter(mask).select(VECTOR_COLUMNS) for mask in (is_seed, ~is_seed)
        )
        seed_structs = (
            group_seeds.append_column(
                "threshold", [_thresholds(group_seeds, movies, n)]
            )
            .to_struct_array()
            .combine_chunks()
        )
        seed_list = pa.ListArray.from_arrays([0, len(seed_structs)], seed_structs)
        return pa.table({"party": rows["run"][:1], "seeds": seed_list}).cast(
            empty_result.schema
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = []
        for batch in batches:
            for movies, seed_structs in zip(batch["movies"], batch["seeds"]):
                if not accumulators:
                    group_seeds = pa.Table.from_struct_array(seed_structs.values)
                    accumulators = [
                        TopNAccumulator(chunk, n)
                        for chunk in chunk_rows(group_seeds, QUERIES_PER_BATCH)
                    ]
                block = PrefixBlock(pa.Table.from_struct_array(movies.values))
                for accumulator in accumulators:
                    accumulator.visit(block)
        yield from (accumulator.lists() for accumulator in accumulators)

    candidates = _limit_duplicate_vectors(indexed.filter("NOT is_seed"), n)
    seed_groups, blocks = run_concurrently(
        seeds.sparkSession,
        lambda: materialise(
            group_by_range(indexed, span_size).applyInArrow(
                build_seed_group, seed_group_schema
            )
        ),
        lambda: materialise(
            group_by_range(candidates, 2**BLOCK_BITS).agg(
                collect_list(struct(*VECTOR_COLUMNS)).alias("movies")
            )
        ),
    )
    partitioned_groups = seed_groups.repartitionById(
        count_ranges(span_size), "party"
    ).hint("shuffle_replicate_nl")
    partial_lists = (
        blocks.coalesce(N_SHARES)
        .crossJoin(partitioned_groups)
        .mapInArrow(search, list_schema(SEED_KEY))
    )
    return merge_disjoint_lists(partial_lists, SEED_KEY, n, n_seeds)


def _thresholds(seeds: pa.Table, movies: pa.Table, n: int) -> np.ndarray:
    """Return a pruning threshold just below each seed's `n`-th best cosine score, or 0 if there are too few movies."""
    thresholds = np.zeros(len(seeds))
    if len(movies):
        neighbours = CosineBlock(movies).nearest(
            seeds.append_column("threshold", [thresholds]), n
        )
        offsets, cosines = unnest(neighbours["scores"])
        is_full = np.diff(offsets) == n
        thresholds[is_full] = np.maximum(
            cosines[offsets[1:][is_full] - 1] - THRESHOLD_MARGIN, 0
        )
    return thresholds
