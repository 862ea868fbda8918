"""Multiply a sparse user-movie matrix by tables of vectors when both inputs are large.

Between Arrow steps, vectors are packed as binary so that Spark copies each as one value, not element by element.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from matinee.kernels.arrays import pack_vectors, to_lists, to_matrix, unnest
from matinee.kernels.sparse import SparseRows
from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.ranking import with_row_number
from matinee.operators.tasks import task_count
from matinee.sources.scratch import temporary_tables

CELLS_PER_TILE = 100_000
TILES_PER_TASK = (1, 100)
# Limits on scaling up tiles: the minimum number of tiles per core, and the maximum number of vector values per tile.
TILES_PER_CORE = 4
MAX_VALUES_PER_TILE = 1 << 24
OPPOSITE_KEY = dict(zip(USER_MOVIE_KEYS, reversed(USER_MOVIE_KEYS)))


class Tiles:
    """Sparse (user_id, movie_id, value) cells, sorted by one key and split into equal-sized tiles stored one per row.

    Skewed keys, such as very active users or popular movies, span multiple tiles. Larger tiles reuse each shuffled
    vector across more cells, so the tile size is scaled up when the vector `width` is known.
    """

    def __init__(
        self, cells: DataFrame, sort_key: str = "user_id", width: int | None = None
    ):
        scale_factor = 1 if width is None else _tile_scale_factor(cells, width)
        with temporary_tables(cells.sparkSession) as materialise_result:
            tiles = materialise_result(
                with_row_number(
                    cells.select(*USER_MOVIE_KEYS, "value"),
                    [sort_key, OPPOSITE_KEY[sort_key]],
                    "position",
                )
                .groupBy(expr(f"position div {scale_factor * CELLS_PER_TILE} AS tile"))
                .agg(collect_list(struct(*USER_MOVIE_KEYS, "value")).alias("cells"))
                .selectExpr(
                    "tile",
                    *(
                        f"cells.{name} AS {name}s"
                        for name in (*USER_MOVIE_KEYS, "value")
                    ),
                )
            )
        # Use at least two partitions: Spark reuses that partitioning, but would reshuffle a single partition.
        self._n_tasks = max(
            2,
            task_count(
                cells.sparkSession, scale_factor * tiles.count(), *TILES_PER_TASK
            ),
        )
        self._rows = tiles.repartition(self._n_tasks, "tile")
        self._needs = {
            key: tiles.selectExpr(
                "tile AS for_tile", f"explode(array_distinct({key}s)) AS {key}"
            ).repartition(self._n_tasks, key)
            for key in USER_MOVIE_KEYS
        }

    @contextmanager
    def pinned(self) -> Iterator["Tiles"]:
        """Persist the tiles and their vector routing tables within the context, so iterations shuffle only vectors."""
        cached_dfs = [df.persist() for df in (self._rows, *self._needs.values())]
        try:
            yield self
        finally:
            for df in cached_dfs:
                df.unpersist()

    def apply(
        self,
        kernel: Callable[[np.ndarray, SparseRows, np.ndarray], pa.Table],
        vectors: DataFrame,
        source_key: str,
        schema: str,
        packed_as: type = np.float64,
    ) -> DataFrame:
        """Apply `kernel(ids, rows, matrix)` to each tile.

        `vectors` holds (source_key, factors) for every source id. `rows` has one row for each of the tile's `ids` of
        the opposite key, with column indices into `matrix`. A vector is shuffled once per tile using it, not per cell.
        """

        def apply_kernel(tile: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            source_ids, target_ids, values = (
                unnest(tile[f"{name}s"])[1]
                for name in (source_key, OPPOSITE_KEY[source_key], "value")
            )
            tile_vectors = tile_vectors.sort_by(source_key)
            (ids, rows), columns = np.unique(
                target_ids, return_inverse=True
            ), np.searchsorted(tile_vectors[source_key], source_ids)
            matrix = to_matrix(tile_vectors["factors"], packed_as)
            return kernel(
                ids, SparseRows.from_entries(rows, columns, values, len(ids)), matrix
            )

        source_vectors = (
            vectors.select(source_key, "factors")
            .repartition(self._n_tasks, source_key)
            .hint("merge")
        )
        vectors_by_tile = (
            self._needs[source_key]
            .join(source_vectors, source_key)
            .repartition(self._n_tasks, "for_tile")
        )
        return (
            self._rows.groupBy("tile")
            .cogroup(vectors_by_tile.groupBy("for_tile"))
            .applyInArrow(apply_kernel, schema)
        )

    def weighted_sums(
        self, vectors: DataFrame, source_key: str, n_partitions: int | None = None
    ) -> DataFrame:
        """Sum the vectors weighted by cell value for each id of the opposite key, in `sum_factors_by_key` format."""
        target_key = OPPOSITE_KEY[source_key]

        def multiply(ids: np.ndarray, rows: SparseRows, matrix: np.ndarray) -> pa.Table:
            return pa.table(
                {target_key: ids, "factors": pack_vectors(rows.times(matrix))}
            )

        return sum_factors_by_key(
            self.apply(multiply, vectors, source_key, packed_schema(target_key)),
            target_key,
            n_partitions=n_partitions,
        )


def _tile_scale_factor(cells: DataFrame, width: int) -> int:
    """Return the tile capacity as a multiple of `CELLS_PER_TILE`."""
    balanced_tile_size = cells.count() // (
        TILES_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        1, min(balanced_tile_size, MAX_VALUES_PER_TILE // width) // CELLS_PER_TILE
    )


def packed_schema(key: str) -> str:
    return f"{key} bigint, factors binary"


def sum_factors_by_key(
    partial_sums: DataFrame,
    key: str,
    finalise: Callable[[np.ndarray], np.ndarray] = np.asarray,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sum the factors for each key, apply `finalise` to each matrix of sums, and return (key, packed factors).

    The result is hash-partitioned by key. Spark chooses the partition count unless `n_partitions` is given.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last id of a batch may continue in the next batch, so carry its sum over.
        pending_ids = pending_sums = None
        for batch in batches:
            keys = np.asarray(batch[key])
            vectors = to_matrix(batch["factors"])
            if pending_ids is not None:
                keys = np.concatenate([pending_ids, keys])
                vectors = np.concatenate([pending_sums, vectors])
            ids, starts = np.unique(keys, return_index=True)
            sums = SparseRows(
                np.append(starts, len(keys)), np.arange(len(keys)), np.ones(len(keys))
            ).times(vectors)
            pending_ids, pending_sums = ids[-1:], sums[-1:]
            yield pa.record_batch(
                {key: ids[:-1], "factors": pack_vectors(finalise(sums[:-1]))}
            )
        if pending_ids is not None:
            yield pa.record_batch(
                {key: pending_ids, "factors": pack_vectors(finalise(pending_sums))}
            )

    partitioned = (
        partial_sums.repartition(key)
        if n_partitions is None
        else partial_sums.repartition(n_partitions, key)
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(
        sum_partition, packed_schema(key)
    )


def unpack_factors(
    vectors: DataFrame, key: str, packed_as: type = np.float64
) -> DataFrame:
    """Convert (key, packed factors) to (key, array of factors)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    key: batch[key],
                    "factors": to_lists(to_matrix(batch["factors"], packed_as)),
                }
            )

    return vectors.mapInArrow(unpack, f"{key} bigint, factors array<double>").hint(
        "merge"
    )
