"""Byte-balanced corpus sharding using histogram sort, implemented entirely in Spark SQL.

Split points are refined iteratively. Each round counts the exact bytes between candidate boundaries, and the next
subdivides only the buckets where a split is still too far from its target. Documents are shuffled once, at the end.
"""

import math
from os.path import commonprefix

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    unhex,
    when,
    xxhash64,
)

from matinee.functions.columns import parse_exprs, nested_literal
from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.documents import text_bytes, unique_column_name
from matinee.sources.scratch import materialise, temporary_tables

TOLERANCE = 0.002

# Each shard is sorted in partitions, one per task. Partition sizes only need to be roughly balanced.
PART_BYTES = 128 << 20
PART_TOLERANCE = 0.25
MAX_PARTS = 1 << 15

PROBES_PER_ROUND = 1 << 12
# Keys are compared as hex strings, so this sorts after every key.
MAX_KEY_SENTINEL = "G"


def shuffled_order(seed: int = 0) -> Column:
    """Return a sort key that puts documents in a reproducible random order."""
    return _pack_longs(xxhash64(lit(seed), "doc_id", "text"), col("doc_id"))


def content_hash_order() -> Column:
    """Return a sort key that orders by text hash, then by id, so identical texts are adjacent.

    Shard balance takes priority: a group of identical texts is split if a target boundary falls well inside it.
    """
    return _pack_longs(xxhash64("text"), col("doc_id"))


def ordered_by(column: Column | str) -> Column:
    """Return a sort key on a string column (e.g. source), then on id so that a frequent value can span shards."""
    return concat(text_bytes(column), unhex(lit("00")), _pack_longs(col("doc_id")))


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each document's `size` (UTF-8 bytes plus 1), `shard` and `slot` (consecutive 0-based position in the shard).

    Shards and slots are ordered by `key`, a deterministic string or binary column that defaults to `shuffled_order()`.
    Each split is within `tolerance` times the shard size of its target, or else at the nearest boundary between keys.
    Rows with equal keys, such as duplicate rows, get consecutive slots in the same shard; use `ordered_by` to build a
    key from a skewed column. Null keys sort first and a null text has size 1. Some shards may be empty if documents
    are few or very long. See `matinee.llm.documents` for other edge cases.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard; got {n_shards}.")
    hex_key = coalesce(
        F.hex((shuffled_order() if key is None else key).cast("binary")), lit("")
    )
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    with temporary_tables(docs.sparkSession):
        key_sizes = materialise(docs.select(hex_key.alias("key"), size.alias("size")))
        splitters, row_offsets = _find_splitters(key_sizes, n_shards, tolerance)

    n_partitions = len(row_offsets)
    partitions_per_shard = n_partitions // n_shards
    shard_offsets = np.repeat(row_offsets[::partitions_per_shard], partitions_per_shard)
    slot_offsets = nested_literal(
        (row_offsets - shard_offsets).tolist(), "array<bigint>"
    )
    sort_col = unique_column_name(docs, "sort_key")
    partition_col = unique_column_name(docs, "part")
    slot = (
        get(slot_offsets, partition_col)
        + row_number().over(Window.partitionBy(partition_col).orderBy(sort_col))
        - 1
    )
    return (
        docs.withColumn(sort_col, hex_key)
        .withColumn(partition_col, _bisect_right(col(sort_col), splitters))
        .repartitionById(n_partitions, partition_col)
        .withColumns(
            {
                "size": size,
                "shard": expr(f"int({partition_col} div {partitions_per_shard})"),
                "slot": slot,
            }
        )
        .drop(sort_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `shard_by_bytes` to a new directory, as `shard=N` partitions with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    key_sizes: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[str], np.ndarray]:
    """Return the start key of every partition except the first, and the row offset of every partition."""
    buckets = _histogram(key_sizes, [""])
    total_bytes = sum(bucket.n_bytes for bucket in buckets)
    n_tasks = max(
        key_sizes.sparkSession.sparkContext.defaultParallelism,
        min(total_bytes / PART_BYTES, MAX_PARTS),
    )
    partitions_per_shard = math.ceil(n_tasks / n_shards)
    split_indices = np.arange(1, n_shards * partitions_per_shard)
    targets = total_bytes / n_shards * split_indices / partitions_per_shard
    max_errors = (
        total_bytes
        / n_shards
        * np.where(
            split_indices % partitions_per_shard == 0,
            tolerance,
            PART_TOLERANCE / partitions_per_shard,
        )
    )

    while True:
        byte_offsets = lengths_to_offsets([bucket.n_bytes for bucket in buckets])
        upper = np.searchsorted(byte_offsets, targets)
        lower = np.maximum(upper - 1, 0)
        nearest = np.where(
            byte_offsets[upper] - targets < targets - byte_offsets[lower], upper, lower
        )
        oversized = set(
            lower[np.abs(byte_offsets[nearest] - targets) > max_errors].tolist()
        )
        to_refine = {i for i in oversized if buckets[i].lowest != buckets[i].highest}
        if not to_refine:
            break
        prefixes = sorted(
            commonprefix([buckets[i].lowest, buckets[i].highest]) for i in to_refine
        )
        unchanged = [bucket for i, bucket in enumerate(buckets) if i not in to_refine]
        buckets = sorted(unchanged + _histogram(key_sizes, prefixes))

    boundaries = [*(bucket.boundary for bucket in buckets), MAX_KEY_SENTINEL]
    row_offsets = lengths_to_offsets([bucket.n_rows for bucket in buckets])
    return [boundaries[i] for i in nearest], np.append(0, row_offsets[nearest])


def _histogram(key_sizes: DataFrame, prefixes: list[str]) -> list[Row]:
    """Bucket the keys that start with one of `prefixes` by their next few digits, and return the totals in key order.

    Collects at most roughly `PROBES_PER_ROUND` rows, or 17 per prefix if that is larger.
    """
    n_digits = max(1, int(math.log2(PROBES_PER_ROUND / len(prefixes))) // 4)
    prefix = get(
        nested_literal(prefixes, "array<string>"),
        _bisect_right(col("key"), prefixes) - 1,
    )
    return sorted(
        key_sizes.withColumn("prefix", prefix)
        .filter("startswith(key, prefix)")
        .groupBy(expr(f"left(key, length(prefix) + {n_digits}) AS boundary"))
        .agg(
            *parse_exprs(
                "sum(size) AS n_bytes",
                "count(*) AS n_rows",
                "min(key) AS lowest",
                "max(key) AS highest",
            )
        )
        .collect()
    )


def _bisect_right(key: Column, boundaries: list[str]) -> Column:
    """Count the sorted boundaries that are less than or equal to `key`, using binary search."""
    boundary_array = nested_literal(boundaries, "array<string>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(boundary_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _pack_longs(*values: Column) -> Column:
    return unhex(concat_ws("", *(lpad(F.hex(value), 16, "0") for value in values)))
