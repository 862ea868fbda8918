"""Multiply mean-centred ratings by movie vectors, with shuffle volume that scales with movies rather than ratings.

Ratings are stored as row blocks (*panels*), each holding all ratings for a subset of users. Vectors are split into
column blocks (*strips*). A task keeps one strip in memory and scans one split of the panels. Each vector is therefore
shuffled once on input and once per split on output, and multiplying by A'A needs no intermediate table of user vectors.

Strips are shuffled in chunks, each covering a subset of ids and keyed by its first id. Arrays are packed as binary.
"""

import math
from collections.abc import Iterator
from copy import copy
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pmod, struct

from matinee.kernels.arrays import lengths_to_offsets, pack_vectors, to_lists, to_matrix
from matinee.kernels.sparse import SparseRows
from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.products import packed_schema
from matinee.operators.ranking import ROW_NUMBER_MASK
from matinee.operators.tasks import task_count
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.scratch import materialise

# A panel's users also form one bucket of user vectors, which a single task sorts during a join.
RATINGS_PER_PANEL = (10_000, 1_000_000)
# Approximate maximum number of cells per strip. A strip always has at least one column.
CELLS_PER_STRIP = 1 << 23
# Minimum work (ratings times columns) that justifies the overhead of a task.
MIN_WORK_PER_TASK = 1_000_000
MIN_SPLITS = 2
USERS_PER_CHUNK = 10_000

PANEL_SCHEMA = "user_ids binary, counts binary, means binary, movie_ids binary, columns binary, ratings binary"
CHUNK_SCHEMA = "movie_id bigint, strip bigint, ids binary, cells binary"
USER_CHUNK_SCHEMA = "user_id bigint, strip bigint, user_ids binary, counts binary, means binary, cells binary"
USER_SCHEMA = "user_id bigint, n_train bigint, user_mean double, factors array<double>"
USER_FIELD_DTYPES = {"user_ids": np.int64, "counts": np.int64, "means": np.float64}

Row = dict[str, pa.Scalar]


class Panels:
    """The ratings matrix A, centred on each user's mean. Products require (movie_id, packed factors) for every movie in A."""

    def __init__(
        self, ratings: DataFrame, n_ratings: int, n_movies: int, layout: BucketedLayout
    ):
        self._spark = ratings.sparkSession
        self._n_ratings = n_ratings
        self._n_movies = n_movies
        self._layout = layout
        self.user_layout = BucketedLayout(
            "user_id", task_count(self._spark, n_ratings, *RATINGS_PER_PANEL)
        )
        self._cells = ratings.selectExpr(
            "bigint(user_id) AS user_id", "movie_id", "rating"
        ).dropna(subset=USER_MOVIE_KEYS)
        self._panels = self._stored(self._cells)

    def of_users(self, users: DataFrame) -> "Panels":
        """Return a copy of A filtered to the given users, with the same layout."""
        subset = copy(self)
        subset._panels = self._stored(self._cells.join(users, "user_id", "left_semi"))
        return subset

    def gram_product(
        self,
        vectors: DataFrame,
        width: int,
        dtype: type = np.float64,
        packed_as: type = np.float64,
    ) -> DataFrame:
        """Return A'A times the vectors as (movie_id, packed factors), with one partition per layout bucket.

        Values are shuffled and returned as `dtype`. All arithmetic is done in double precision.
        """
        block_pairs = self._meetings(vectors, width, dtype, packed_as).drop("user_ids")
        chunks = self._layout.dealt(
            block_pairs.mapInArrow(partial(_compute_gram_chunks, dtype), CHUNK_SCHEMA)
        )
        return chunks.groupBy("movie_id").applyInArrow(
            lambda group: _assemble_movie_factors(group, dtype),
            packed_schema("movie_id"),
        )

    def product(self, vectors: DataFrame, width: int) -> DataFrame:
        """Return A times the vectors as (user_id, n_train, user_mean, factors), partitioned by `user_layout`."""
        chunks = self._meetings(vectors, width).mapInArrow(
            _compute_user_chunks, USER_CHUNK_SCHEMA
        )
        return (
            self.user_layout.dealt(chunks)
            .groupBy("user_id")
            .applyInArrow(_assemble_user_factors, USER_SCHEMA)
        )

    def _stored(self, cells: DataFrame) -> DataFrame:
        return materialise(
            self.user_layout.dealt(cells).mapInArrow(_build_panel, PANEL_SCHEMA)
        )

    def _meetings(
        self,
        vectors: DataFrame,
        width: int,
        dtype: type = np.float64,
        packed_as: type = np.float64,
    ) -> DataFrame:
        """Cross join panels with strips. Parallelise over strips first, since only panel splits add shuffle volume.

        Each task processes one strip. A strip is larger than a panel, so `pieces` is set only on the task's first row.
        """
        max_tasks = math.ceil(self._n_ratings * width / MIN_WORK_PER_TASK)
        n_tasks = min(self._spark.sparkContext.defaultParallelism, max_tasks)
        n_strips = max(
            1,
            min(
                width,
                max(
                    n_tasks // MIN_SPLITS,
                    math.ceil(self._n_movies * width / CELLS_PER_STRIP),
                ),
            ),
        )

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = np.asarray(batch["movie_id"])
                buckets = np.asarray(batch["bucket"])
                columns = to_matrix(batch["factors"], packed_as).astype(dtype).T
                for strip, cells in enumerate(np.array_split(columns, n_strips)):
                    # Keep each chunk within one bucket, so partitioning by its first id is correct for all of its ids.
                    for in_bucket in buckets == np.unique(buckets)[:, None]:
                        yield _pack_record(
                            movie_id=ids[in_bucket][0],
                            strip=strip,
                            ids=ids[in_bucket],
                            cells=cells[:, in_bucket],
                        )

        strips = (
            vectors.withColumn(
                "bucket", pmod(F.hash("movie_id"), lit(self._layout.n_buckets))
            )
            .mapInArrow(split_into_chunks, CHUNK_SCHEMA)
            .withColumn("strip", col("strip").cast("int"))
            .repartitionById(n_strips, "strip")
            .groupBy("strip")
            .agg(collect_list(struct("ids", "cells")).alias("pieces"))
        )
        panel_splits = self._panels.coalesce(max(MIN_SPLITS, n_tasks // n_strips))
        first_row_chunks = expr(
            f"IF((monotonically_increasing_id() & {ROW_NUMBER_MASK}) = 0, pieces, NULL)"
        )
        return panel_splits.crossJoin(strips.hint("shuffle_replicate_nl")).withColumn(
            "pieces", first_row_chunks
        )


def _build_panel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    cells = pa.Table.from_batches(batches).sort_by("user_id")
    user_ids, counts = np.unique(
        np.asarray(cells["user_id"], np.int64), return_counts=True
    )
    movie_ids, columns = np.unique(
        np.asarray(cells["movie_id"], np.int64), return_inverse=True
    )
    ratings = np.asarray(cells["rating"], np.float64)
    starts = lengths_to_offsets(counts)[:-1]
    mins, maxes, sums = (
        ufunc.reduceat(ratings, starts) for ufunc in (np.minimum, np.maximum, np.add)
    )
    # If a user's ratings are all equal, use that value as the mean to avoid floating-point summation error.
    user_fields = {
        "user_ids": user_ids,
        "counts": counts,
        "means": np.where(mins == maxes, mins, sums / counts),
    }
    yield _pack_record(
        **user_fields,
        movie_ids=movie_ids,
        columns=columns.astype(np.int32),
        ratings=ratings,
    )


def _compute_gram_chunks(
    dtype: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for strip, panels in _group_by_strip(batches, dtype):
        totals = np.zeros_like(strip.columns)
        for panel in panels:
            row_batches = strip.centred_rows(panel).steps()
            for column, total in zip(strip.columns, totals):
                for rows in row_batches:
                    rows.add_weighted(rows.times_column(column), total)
        totals = totals.astype(dtype, copy=False)
        for ids in strip.pieces:
            yield _pack_record(
                movie_id=ids[0],
                strip=strip.number,
                ids=ids,
                cells=totals[:, strip.ids.searchsorted(ids)],
            )


def _assemble_movie_factors(pieces: pa.Table, dtype: type) -> pa.Table:
    ids = _unpack_array(pieces["ids"][0], np.int64)
    return pa.table(
        {
            "movie_id": ids,
            "factors": pack_vectors(
                _merge_chunks(pieces, len(ids), dtype).astype(dtype, copy=False)
            ),
        }
    )


def _compute_user_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for strip, panels in _group_by_strip(batches):
        for panel in panels:
            user_fields = {
                name: _unpack_array(panel[name], dtype)
                for name, dtype in USER_FIELD_DTYPES.items()
            }
            ids, row_batches = (
                user_fields["user_ids"],
                strip.centred_rows(panel).steps(),
            )
            cells = np.empty((len(strip.columns), len(ids)))
            for column, product in zip(strip.columns, cells):
                np.concatenate(
                    [rows.times_column(column) for rows in row_batches], out=product
                )
            for start in range(0, len(ids), USERS_PER_CHUNK):
                user_slice = slice(start, start + USERS_PER_CHUNK)
                # User fields are identical across strips, so emit them only for the first.
                chunk_fields = {
                    name: values[user_slice if strip.number == 0 else slice(0)]
                    for name, values in user_fields.items()
                }
                yield _pack_record(
                    user_id=ids[start],
                    strip=strip.number,
                    **chunk_fields,
                    cells=cells[:, user_slice],
                )


def _assemble_user_factors(pieces: pa.Table) -> pa.Table:
    first_strip_index = pieces["strip"].to_pylist().index(0)
    ids, counts, means = (
        _unpack_array(pieces[name][first_strip_index], dtype)
        for name, dtype in USER_FIELD_DTYPES.items()
    )
    factors = to_lists(_merge_chunks(pieces, len(ids)))
    return pa.table(
        {"user_id": ids, "n_train": counts, "user_mean": means, "factors": factors}
    )


class _Strip:
    """A block of vector `columns` aligned with the sorted `ids` of all movies. `pieces` holds each input chunk's ids."""

    def __init__(self, row: Row, dtype: type):
        self.number = row["strip"].as_py()
        self.pieces = [_unpack_array(chunk["ids"], np.int64) for chunk in row["pieces"]]
        flat_cells = (_unpack_array(chunk["cells"], dtype) for chunk in row["pieces"])
        cells = [
            values.reshape(-1, len(ids)) for values, ids in zip(flat_cells, self.pieces)
        ]
        self.ids, order = np.unique(np.concatenate(self.pieces), return_index=True)
        self.columns = (
            np.hstack(cells).take(order, axis=1).astype(np.float64, copy=False)
        )

    def centred_rows(self, panel: Row) -> SparseRows:
        counts = _unpack_array(panel["counts"], np.int64)
        movie_indices = self.ids.searchsorted(
            _unpack_array(panel["movie_ids"], np.int64)
        )
        centred = _unpack_array(panel["ratings"]) - np.repeat(
            _unpack_array(panel["means"]), counts
        )
        return SparseRows(
            lengths_to_offsets(counts),
            movie_indices[_unpack_array(panel["columns"], np.int32)],
            centred,
        )


def _group_by_strip(
    batches: Iterator[pa.RecordBatch], dtype: type = np.float64
) -> Iterator[tuple[_Strip, Iterator[Row]]]:
    rows = (
        dict(zip(batch.column_names, values))
        for batch in batches
        for values in zip(*batch.columns)
    )
    for _, strip_rows in groupby(rows, lambda row: row["strip"].as_py()):
        first_row = next(strip_rows)
        yield _Strip(first_row, dtype), chain([first_row], strip_rows)


def _merge_chunks(pieces: pa.Table, n_ids: int, dtype: type = np.float64) -> np.ndarray:
    """Merge chunks covering the same ids into one row per id, summing within each strip and concatenating the strips."""
    sums = {}
    for strip, cells in zip(pieces["strip"].to_pylist(), pieces["cells"]):
        sums[strip] = np.add(
            sums.get(strip, 0),
            _unpack_array(cells, dtype).reshape(-1, n_ids),
            dtype=np.float64,
        )
    return np.ascontiguousarray(np.vstack([sums[strip] for strip in sorted(sums)]).T)


def _pack_record(**values: np.ndarray | int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: [value.tobytes() if np.ndim(value) else value]
            for name, value in values.items()
        }
    )


def _unpack_array(packed: pa.Scalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype)
