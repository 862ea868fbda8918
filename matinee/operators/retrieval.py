"""Top-N retrieval of each user's unrated movies by predicted rating, without materialising a row per prediction.

`users` is (user_id, user_mean, factors) and `movies` is (movie_id, factors). The squared norms of all movie vectors
sum to the model's rank, so regardless of catalogue size, only a limited number have a norm large enough to matter.
Movies are therefore scored in descending norm order, stopping early once the rest cannot enter the user's top N.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, desc, expr, sqrt

from matinee.functions.columns import parse_exprs
from matinee.functions.vectors import dot
from matinee.kernels.arrays import to_lists, to_matrix
from matinee.kernels.inner_product import (
    LENGTH_MARGIN,
    TIE_BREAKERS,
    FactorBlock,
    candidate_block_mask,
)
from matinee.operators.blocks import (
    compute_salt_counts,
    list_schema,
    merge_disjoint_lists,
    search_blocks,
)
from matinee.operators.joins import with_totals
from matinee.operators.ranking import top_overall, with_row_number
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.literals import create_small_dataframe
from matinee.sources.scratch import materialise, create_scoped_broadcast

MAX_BROADCAST_CELLS = 1 << 23
MOVIES_PER_BLOCK = 1 << 15
PROBE_COLUMNS = ("blocks", "user_mean", "factors")
PROBE_SCHEMA = "blocks array<bigint>, user_mean double, factors array<double>"


class MovieIndex:
    """An index of movie factors, built once and reused across searches.

    The index is broadcast if its measured size is small enough. Otherwise it is split into blocks by vector norm,
    and only the leading blocks are broadcast; the results are the same.
    Columns other than `movie_id` and `factors` are returned as extra array columns, which avoids joining them back.
    """

    def __init__(self, movies: DataFrame):
        extra_cols = movies.drop("movie_id", "factors").dtypes
        self._schema = ", ".join(
            [
                list_schema("user_id"),
                *(f"{name} array<{dtype}>" for name, dtype in extra_cols),
            ]
        )
        n_movies, n_cells = movies.selectExpr(
            "count(*)", "coalesce(sum(size(factors) + 1), 0)"
        ).first()
        self._longest = movies
        self._others = None
        self._bounds = None
        if n_cells > MAX_BROADCAST_CELLS:
            blocks = _assign_blocks_by_norm(movies)
            is_leading = col("block") < max(
                1, MAX_BROADCAST_CELLS * n_movies // (n_cells * MOVIES_PER_BLOCK)
            )
            self._longest = blocks.filter(is_leading).select(*movies.columns)
            self._others = blocks.filter(~is_leading)
            bound_exprs = parse_exprs(
                "max(length) AS longest", "min(movie_id) AS lowest_id"
            )
            self._bounds = self._others.groupBy("block").agg(*bound_exprs).toArrow()
        self._shared = (
            create_scoped_broadcast(movies.sparkSession, self._longest.toArrow())
            if n_cells
            else None
        )

    def best_unrated(
        self,
        users: DataFrame,
        rated: DataFrame,
        n: int,
        approximate: bool = False,
        layout: BucketedLayout | None = None,
    ) -> DataFrame:
        """Return (user_id, movie_ids, scores) lists ordered by descending clipped prediction, then by movie id.

        An `approximate` search still returns exact scores, but skips movie clusters whose norm and direction
        indicate a gain of at most `SCORE_MARGIN` for the user. If the users are bucketed by a `layout`,
        their ratings are partitioned to match.
        """
        users = users.select("user_id", "user_mean", "factors")
        rated = rated.select("user_id", "movie_id")
        broadcast_movies = self._shared
        bounds = self._bounds
        if broadcast_movies is None:
            return create_small_dataframe(users.sparkSession, self._schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = FactorBlock(broadcast_movies.value, n, approximate)
            for batch in batches:
                top_n = block.best_unrated(batch)
                if bounds is not None:
                    top_n = _with_pending_blocks(
                        top_n,
                        batch,
                        bounds,
                        candidate_block_mask(batch, top_n, bounds, n, approximate),
                    )
                yield from top_n.to_batches()

        # Filter to the broadcast movies so that the broadcast size limit also bounds each user's collected list.
        relevant = rated.join(
            broadcast(self._longest.select("movie_id")), "movie_id", "left_semi"
        )
        relevant = relevant if layout is None else layout.dealt(relevant)
        rated_lists = relevant.groupBy("user_id").agg(
            collect_list("movie_id").alias("rated")
        )
        queries = users.join(rated_lists, "user_id", "left")
        if bounds is None:
            return queries.mapInArrow(search_partition, self._schema)
        initial_results = materialise(
            queries.mapInArrow(search_partition, f"{self._schema}, {PROBE_SCHEMA}")
        )
        return self._visit_blocks(initial_results, rated, n, approximate)

    def _visit_blocks(
        self, results: DataFrame, rated: DataFrame, n: int, approximate: bool
    ) -> DataFrame:
        """Search each user's pending blocks and merge the matches with their initial `results`.

        Most results are final after the broadcast search, so only users with pending blocks are shuffled.
        """
        complete = results.filter("size(blocks) = 0").drop(*PROBE_COLUMNS)
        pending = results.filter("size(blocks) > 0")
        n_pending = pending.count()
        if not n_pending:
            return complete
        probes = pending.selectExpr(
            "explode(blocks) AS block", "user_id", "user_mean", "factors"
        )
        rated_lists = (
            rated.join(self._others.select("movie_id", "block"), "movie_id")
            .groupBy("user_id", "block")
            .agg(collect_list("movie_id").alias("rated"))
        )
        block_results = search_blocks(
            probes.join(rated_lists, ["user_id", "block"], "left"),
            self._others.drop("length"),
            compute_salt_counts(probes),
            "user_id",
            lambda batch, block: FactorBlock(block, n, approximate).best_unrated(batch),
            self._schema,
        )
        partial_results = pending.drop(*PROBE_COLUMNS).unionByName(block_results)
        return complete.unionByName(
            merge_disjoint_lists(partial_results, "user_id", n, n_pending)
        )


def _with_pending_blocks(
    top_n: pa.Table, users: pa.RecordBatch, bounds: pa.Table, is_candidate: np.ndarray
) -> pa.Table:
    """Append each user's pending `blocks`, `user_mean` and `factors`. `factors` is empty if no blocks are pending."""
    vectors = to_matrix(users["factors"])
    blocks = to_lists(
        np.broadcast_to(np.asarray(bounds["block"]), is_candidate.shape), is_candidate
    )
    factors = to_lists(
        vectors, np.broadcast_to(is_candidate.any(axis=1, keepdims=True), vectors.shape)
    )
    return pa.table(
        [*top_n.columns, blocks, users["user_mean"], factors],
        [*top_n.column_names, *PROBE_COLUMNS],
    )


def _assign_blocks_by_norm(movies: DataFrame) -> DataFrame:
    lowest_ids = top_overall(movies.select("movie_id"), ["movie_id"], TIE_BREAKERS)
    with_norms = with_totals(
        movies, lowest_ids.selectExpr("max(movie_id) AS last_tie_breaker")
    ).select(
        *movies.columns,
        expr("movie_id > last_tie_breaker AS is_ordinary"),
        (sqrt(dot("factors", "factors")) * LENGTH_MARGIN).alias("length"),
    )
    numbered = with_row_number(
        with_norms, ["is_ordinary", desc("length"), "movie_id"], "position"
    )
    return numbered.selectExpr(
        f"position div {MOVIES_PER_BLOCK} AS block", *movies.columns, "length"
    )
