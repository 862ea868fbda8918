"""Matrix products used by the singular value decomposition (SVD).

A is the sparse matrix of ratings centred on each user's mean, and always stays distributed. A *block* is a dense
matrix with one row per movie. Blocks within `MAX_BROADCAST_CELLS` are broadcast as arrays, so a pass over A needs no
shuffle. Larger blocks are stored as tables whose columns are multiplied by the panels of A. Both backends use the same
initial block and the same steps. They differ only in storage, and in that very large blocks and their products may
use single precision.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from matinee.functions.columns import parse_exprs
from matinee.kernels.arrays import (
    hashed_noise,
    pack_vectors,
    to_lists,
    to_matrix,
    unnest,
)
from matinee.kernels.sparse import SparseRows
from matinee.operators.interactions import USER_MEAN
from matinee.operators.panels import USER_SCHEMA, Panels
from matinee.operators.products import packed_schema
from matinee.operators.ranking import top_overall
from matinee.operators.tasks import sum_over_batches, task_count
from matinee.sources.files import HadoopFileSystem
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.scratch import (
    materialise,
    create_scoped_broadcast,
    make_scratch_path,
    get_checkpoint_folder,
)

MAX_BROADCAST_CELLS = 1 << 23
# Larger blocks use single precision to reduce I/O, with a relative error below `ROUNDING_ERROR`.
MAX_UNROUNDED_CELLS = 1 << 24
ROUNDING_ERROR = float(np.finfo(np.float32).eps)
RATINGS_PER_TASK = (10_000, 20_000_000)
MOVIES_PER_BUCKET = (2_000, 20_000)
WARM_START_WEIGHT = 1000
MOVIE_SCHEMA = "movie_id bigint, n_train bigint, factors array<double>"
PACKED_BLOCK = packed_schema("movie_id")


class ArraySpace:
    """Operations on in-memory array blocks that do not require a pass over the data."""

    def rounded_gram_product(self, block: np.ndarray) -> np.ndarray:
        """Compute `gram_product` for callers that tolerate `ROUNDING_ERROR`. Arrays always use full precision."""
        return self.gram_product(block)

    def is_rounded(self, block: np.ndarray) -> bool:
        return False

    def inner(self, blocks: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the dot products of the columns of all blocks with the columns of the last block."""
        return np.vstack([block.T @ blocks[-1] for block in blocks])

    def combine(self, blocks: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Multiply the horizontally stacked blocks by the small `weights` matrix."""
        split_indices = np.cumsum([block.shape[1] for block in blocks])[:-1]
        return sum(
            block @ block_weights
            for block, block_weights in zip(blocks, np.split(weights, split_indices))
        )

    def draft(self, blocks: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """Like `combine`, but the result may only be used as a replacement for the last of `blocks`."""
        return self.combine(blocks, weights)

    @contextmanager
    def temporary_blocks(
        self,
    ) -> Iterator[Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray]]:
        """Release all blocks created in this context on exit.

        Yields a variant of `combine` whose result outlives the context.
        """
        yield self.combine

    def discard(self, blocks: Sequence[np.ndarray]) -> None:
        """Release blocks before `temporary_blocks` exits. This is a no-op for arrays, which use no disk space."""


class BroadcastSpace(ArraySpace):
    """Backend that broadcasts blocks as arrays.

    Each user's row of A is collected into one record, whose size is bounded by the number of movies.
    """

    user_layout = None

    def __init__(self, ratings: DataFrame, movies: pa.Table):
        self.spark = ratings.sparkSession
        movies = movies.sort_by("movie_id")
        self.ids = np.asarray(movies["movie_id"])
        self.counts = np.asarray(movies["n_train"])
        self.guess = movies["guess"]
        self.rows = materialise(
            ratings.repartition(
                task_count(self.spark, int(self.counts.sum()), *RATINGS_PER_TASK),
                "user_id",
            )
            .groupBy("user_id")
            .agg(
                *parse_exprs(
                    "count(*) AS n_train",
                    USER_MEAN,
                    "collect_list(struct(movie_id, rating)) AS cells",
                )
            )
            .selectExpr(
                "* EXCEPT (cells)",
                "cells.movie_id AS movie_ids",
                "cells.rating AS ratings",
            )
        )
        self.n_tasks = self.rows.rdd.getNumPartitions()

    def start(self, width: int, seed: int) -> np.ndarray:
        """Initialise a random block biased towards the most rated movies, or far more strongly towards a warm start."""
        ranks = np.argsort(np.argsort(-self.counts, kind="stable"))
        return _init_factor_rows(
            self.ids,
            self.counts / max(self.counts.sum(), 1),
            ranks,
            self.guess,
            width,
            seed,
        )

    def gram_product(self, block: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ block`."""
        broadcast = self.spark.sparkContext.broadcast((self.ids, block))

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            ids, vectors = broadcast.value
            rows = _centred_rows(batch, ids)
            rows.transposed(len(ids)).times(rows.times(vectors), add_to=acc)

        product = sum_over_batches(self.rows, accumulate, block.shape, self.n_tasks)
        broadcast.destroy()
        return product

    def vectors(
        self, block: np.ndarray, for_users: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the user factors (`A @ block`) and the movie factors (`block`) as DataFrames.

        Their columns are (user_id, n_train, user_mean, factors) and (movie_id, n_train, factors), respectively.
        """
        broadcast = create_scoped_broadcast(self.spark, (self.ids, self.counts, block))

        def compute_user_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, _, vectors = broadcast.value
            for batch in batches:
                factors = to_lists(_centred_rows(batch, ids).times(vectors))
                yield batch.select(["user_id", "n_train", "user_mean"]).append_column(
                    "factors", factors
                )

        def get_movie_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, counts, vectors = broadcast.value
            for batch in batches:
                idx = np.asarray(batch["id"])
                yield pa.record_batch(
                    {
                        "movie_id": ids[idx],
                        "n_train": counts[idx],
                        "factors": to_lists(vectors[idx]),
                    }
                )

        movie_indices = self.spark.range(
            len(self.ids), numPartitions=1 + block.size // 2**20
        )
        rows = (
            self.rows
            if for_users is None
            else self.rows.join(for_users, "user_id", "left_semi")
        )
        return (
            rows.mapInArrow(compute_user_factors, USER_SCHEMA),
            movie_indices.mapInArrow(get_movie_factors, MOVIE_SCHEMA),
        )


class TableBlock(NamedTuple):
    """A block stored as a (movie_id, packed factors) table. `weights`, set by `draft`, are applied lazily on read.

    A temporary block has its own `folder`, which is deleted when closed. A single-precision block in a basis has a
    `correction`: weights over all stored columns up to and including its own that restore orthonormality.
    """

    vectors: DataFrame
    width: int
    weights: np.ndarray | None = None
    folder: ExitStack | None = None
    dtype: type = np.float64
    correction: np.ndarray | None = None


class PartitionedSpace:
    """Table-backed equivalent of `BroadcastSpace`. Only width-by-width matrices are collected to the driver.

    All blocks share the same bucketing, so `inner` and `combine` can read them as one wide basis without a shuffle.
    """

    def __init__(self, ratings: DataFrame, movies: DataFrame):
        self.movies = materialise(movies)
        n_movies, self.n_ratings = self.movies.selectExpr(
            "count(*)", "sum(n_train)"
        ).first()
        self.layout = BucketedLayout(
            "movie_id", task_count(ratings.sparkSession, n_movies, *MOVIES_PER_BUCKET)
        )
        self.panels = Panels(ratings, self.n_ratings, n_movies, self.layout)
        self.n_movies, self.user_layout = n_movies, self.panels.user_layout
        self._folders: ExitStack | None = None

    def start(self, width: int, seed: int) -> TableBlock:
        n_ratings = self.n_ratings
        dtype = self._rounded_type(width)

        def init_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, counts, ranks = (
                    np.asarray(batch[name]) for name in ("movie_id", "n_train", "rank")
                )
                block = _init_factor_rows(
                    ids, counts / n_ratings, ranks - 1, batch["guess"], width, seed
                )
                yield pa.record_batch(
                    {"movie_id": ids, "factors": pack_vectors(block.astype(dtype))}
                )

        most_rated = top_overall(
            self.movies, [desc("n_train"), "movie_id"], width
        ).select("movie_id", "rank")
        ranked = self.movies.join(most_rated, "movie_id", "left").fillna(
            {"rank": width + 1}
        )
        return self._stored(
            self.layout.dealt(ranked).mapInArrow(init_factors, PACKED_BLOCK),
            width,
            dtype,
        )

    def gram_product(self, block: TableBlock, dtype: type = np.float64) -> TableBlock:
        product = self.panels.gram_product(
            block.vectors, block.width, dtype, block.dtype
        )
        return self._stored(product, block.width, dtype)

    def rounded_gram_product(self, block: TableBlock) -> TableBlock:
        return self.gram_product(block, self._rounded_type(block.width))

    def is_rounded(self, block: TableBlock) -> bool:
        return block.dtype is np.float32

    def inner(self, blocks: Sequence[TableBlock]) -> np.ndarray:
        width = blocks[-1].width
        read_batch = _make_batch_reader(blocks)

        def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            vectors = read_batch(batch)
            acc += vectors.T @ vectors[:, -width:]

        products = sum_over_batches(
            _join_blocks(blocks),
            accumulate,
            (sum(block.width for block in blocks), width),
        )
        return _correction_weights(blocks).T @ products

    def combine(
        self,
        blocks: Sequence[TableBlock],
        weights: np.ndarray,
        dtype: type = np.float64,
    ) -> TableBlock:
        read_batch, weights = (
            _make_batch_reader(blocks),
            _correction_weights(blocks) @ weights,
        )

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = (read_batch(batch) @ weights).astype(dtype, copy=False)
                yield pa.record_batch(
                    {"movie_id": batch["movie_id"], "factors": pack_vectors(vectors)}
                )

        return self._stored(
            _join_blocks(blocks).mapInArrow(multiply, PACKED_BLOCK),
            weights.shape[1],
            dtype,
        )

    def draft(self, blocks: Sequence[TableBlock], weights: np.ndarray) -> TableBlock:
        return TableBlock(
            blocks[-1].vectors,
            weights.shape[1],
            _correction_weights(blocks) @ weights,
            dtype=blocks[-1].dtype,
        )

    def corrected(
        self, blocks: Sequence[TableBlock], weights: np.ndarray
    ) -> TableBlock:
        """Like `combine`, but for weights that only correct rounding error in the last block. Writes no data.

        The result must always be preceded by the same blocks, and cannot be the last block passed to `inner`.
        """
        return blocks[-1]._replace(correction=_correction_weights(blocks) @ weights)

    @contextmanager
    def temporary_blocks(
        self,
    ) -> Iterator[Callable[[Sequence[TableBlock], np.ndarray], TableBlock]]:
        outer_space = copy(self)
        try:
            with ExitStack() as self._folders:
                yield outer_space.combine
        finally:
            self._folders = outer_space._folders

    def discard(self, blocks: Sequence[TableBlock]) -> None:
        for block in blocks:
            block.folder.close()

    def vectors(
        self, block: TableBlock, for_users: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        def unpack_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("factors").append_column(
                    "factors", to_lists(to_matrix(batch["factors"]))
                )

        counts = self.movies.selectExpr("bigint(movie_id) AS movie_id", "n_train")
        movies = self.layout.dealt(counts).join(block.vectors, "movie_id")
        panels = self.panels if for_users is None else self.panels.of_users(for_users)
        return panels.product(block.vectors, block.width), movies.mapInArrow(
            unpack_factors, MOVIE_SCHEMA
        )

    def _rounded_type(self, width: int) -> type:
        return np.float32 if self.n_movies * width > MAX_UNROUNDED_CELLS else np.float64

    def _stored(self, vectors: DataFrame, width: int, dtype: type) -> TableBlock:
        """Write a block and read it back with a sort-merge join hint, since its rows are too wide to broadcast."""
        spark = vectors.sparkSession
        if self._folders is None:
            folder = None
            path = make_scratch_path(spark, "block")
        else:
            folder = self._folders.enter_context(ExitStack())
            path = f"{folder.enter_context(HadoopFileSystem(spark).temporary_folder(get_checkpoint_folder(spark)))}/block"
        self.layout.write(vectors, path)
        stored = self.layout.read(spark, vectors.schema, path).hint("merge")
        return TableBlock(stored, width, folder=folder, dtype=dtype)


Space = ArraySpace | PartitionedSpace
Block = np.ndarray | TableBlock


@contextmanager
def movie_space(
    ratings: DataFrame, width: int, guess: DataFrame | None = None
) -> Iterator[Space]:
    """Yield a `BroadcastSpace` if blocks of this width fit the broadcast limit, otherwise a `PartitionedSpace`.

    Blocks have one row per rated movie. `guess` optionally provides movie factors for a warm start.
    """
    movies = ratings.groupBy("movie_id").agg(count("*").alias("n_train"))
    if guess is None:
        movies = movies.selectExpr("*", "CAST(NULL AS array<double>) AS guess")
    else:
        movies = movies.join(
            guess.select("movie_id", F.slice("factors", 1, width).alias("guess")),
            "movie_id",
            "left",
        )
    max_movies = MAX_BROADCAST_CELLS // width
    collected_movies = movies.limit(max_movies + 1).toArrow()
    if len(collected_movies) <= max_movies:
        yield BroadcastSpace(ratings, collected_movies)
    else:
        yield PartitionedSpace(ratings, movies)


def _init_factor_rows(
    ids: np.ndarray,
    rating_shares: np.ndarray,
    places: np.ndarray,
    guess: pa.Array,
    width: int,
    seed: int,
) -> np.ndarray:
    """Initialise each movie's factors as the sum of noise, a one-hot popularity rank and its weighted warm start.

    The noise scales with the square root of the movie's share of all ratings. `places` holds the zero-based ranks.
    """
    rows = hashed_noise(ids, width, seed) * np.sqrt(rating_shares)[:, None] / 4 + (
        places[:, None] == np.arange(width)
    )
    offsets, warm_start_values = unnest(guess)
    rows[np.arange(width) < np.diff(offsets)[:, None]] += (
        WARM_START_WEIGHT * warm_start_values
    )
    return rows


def _centred_rows(batch: pa.RecordBatch, ids: np.ndarray) -> SparseRows:
    offsets, movie_ids = unnest(batch["movie_ids"])
    centred = unnest(batch["ratings"])[1] - np.repeat(
        np.asarray(batch["user_mean"]), np.diff(offsets)
    )
    return SparseRows(offsets, np.searchsorted(ids, movie_ids), centred)


def _correction_weights(blocks: Sequence[TableBlock]) -> np.ndarray:
    """Build the weight matrix that maps the blocks' columns, as read, to their corrected values."""
    end_offsets = np.cumsum([block.width for block in blocks])
    weights = np.eye(end_offsets[-1])
    for block, end in zip(blocks, end_offsets):
        if block.correction is not None:
            weights[:end, end - block.width : end] = block.correction
    return weights


def _make_batch_reader(
    blocks: Sequence[TableBlock],
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that converts a `_join_blocks` batch to a matrix. The last block may come from `draft`."""
    n_leading_cols = sum(block.width for block in blocks[:-1])
    weights = blocks[-1].weights
    dtypes = [block.dtype for block in blocks]

    def read_batch(batch: pa.RecordBatch) -> np.ndarray:
        stored = np.hstack(
            [to_matrix(batch[f"block_{i}"], dtype) for i, dtype in enumerate(dtypes)]
        )
        return (
            stored
            if weights is None
            else np.hstack([stored[:, :n_leading_cols], stored @ weights])
        )

    return read_batch


def _join_blocks(blocks: Sequence[TableBlock]) -> DataFrame:
    col_names = [f"block_{i}" for i in range(len(blocks))]
    block_dfs = [
        block.vectors.withColumnRenamed("factors", name)
        for block, name in zip(blocks, col_names)
    ]
    return reduce(lambda left, right: left.join(right, "movie_id"), block_dfs)
