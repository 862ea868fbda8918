"""Task sizing for numerical workloads, and aggregation of the small arrays that the tasks produce."""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import HadoopFileSystem
from matinee.sources.scratch import materialise, temporary_tables

# Spark does not split a file into partitions smaller than this.
SMALL_INPUT_BYTES_PER_CORE = 4 << 20
# Narrow rows compress so well that sizing tasks by bytes would put too many groups in each task.
NARROW_ROWS_PER_TASK = (10_000, 1_000_000)

STRIP_SCHEMA = "strip bigint, cells binary"
CELLS_PER_STRIP = 1 << 15
STRIPS_PER_BATCH = 16
# If the partial sums exceed this many cells in total, they are merged in a shuffle before being collected.
MAX_FETCHED_CELLS = 1 << 24
# Sums above `LARGE_SUM_CELLS` are collected in chunks of `CELLS_PER_FETCH`, because each transfer copies its data.
LARGE_SUM_CELLS = 1 << 23
CELLS_PER_FETCH = 1 << 22


def task_count(
    spark: SparkSession, work: int, least_per_task: int, most_per_task: int
) -> int:
    """Return one task per core, or fewer if each would get under `least_per_task`, or more if over `most_per_task`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(work / least_per_task)
    )
    return max(1, parallelism, math.ceil(work / most_per_task))


def repartition_small_input(
    frame: DataFrame, *key: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition a DataFrame read from a few small files across all cores, ahead of compute-heavy work.

    The key should have high cardinality. Range partitioning costs a sampling pass, but keeps small groups together
    while splitting skewed ones. Larger inputs already have enough partitions and are not shuffled.
    """
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = frame.inputFiles()
    cumulative_bytes = accumulate(map(HadoopFileSystem(spark).size, paths))
    if not 0 < len(paths) < cores or any(
        total >= cores * SMALL_INPUT_BYTES_PER_CORE for total in cumulative_bytes
    ):
        return frame
    return (
        frame.repartitionByRange(cores, *key)
        if in_ranges
        else frame.repartition(cores, *key)
    )


def sum_over_batches(
    frame: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    n_tasks: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Aggregate a DataFrame into a fixed-shape array. `add(total, batch)` accumulates one batch into `total` in place.

    `n_tasks` is the DataFrame's partition count, if known.
    """
    size = math.prod(shape)
    offsets = range(0, size, CELLS_PER_STRIP)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            add(total.reshape(shape), batch)
        yield from _iter_strip_batches(
            {offset: total[offset : offset + CELLS_PER_STRIP] for offset in offsets}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _iter_strip_batches(_sum_by_strip(batches, dtype))

    strips = frame.mapInArrow(sum_partition, STRIP_SCHEMA)
    if n_tasks is None or n_tasks * size > MAX_FETCHED_CELLS:
        strips = strips.repartition("strip").mapInArrow(
            merge_partial_sums, STRIP_SCHEMA
        )
    total = np.zeros(size, dtype)

    def collect_strips(df: DataFrame) -> None:
        for offset, cells in _sum_by_strip(df.toArrow().to_batches(), dtype).items():
            total[offset : offset + CELLS_PER_STRIP] = cells

    if size <= LARGE_SUM_CELLS:
        collect_strips(strips)
    else:
        with temporary_tables(frame.sparkSession):
            materialised = materialise(strips)
            for start in range(0, size, CELLS_PER_FETCH):
                collect_strips(
                    materialised.filter(
                        materialised.strip.between(start, start + CELLS_PER_FETCH - 1)
                    )
                )
    return total.reshape(shape)


def _sum_by_strip(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for offset, cells in zip(batch["strip"].to_pylist(), batch["cells"]):
            sums[offset] = sums.get(offset, 0) + np.frombuffer(cells.as_buffer(), dtype)
    return sums


def _iter_strip_batches(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield strips in small batches, since each batch is copied several times as it leaves the task."""
    offsets = list(sums)
    for start in range(0, len(offsets), STRIPS_PER_BATCH):
        batch_offsets = offsets[start : start + STRIPS_PER_BATCH]
        yield pa.record_batch(
            {
                "strip": batch_offsets,
                "cells": [sums[offset].tobytes() for offset in batch_offsets],
            }
        )
