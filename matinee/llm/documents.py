"""Shared input contract for document operators: `doc_id bigint`, `text string`, plus any other columns.

- Null text is treated as empty. A very long text is processed in full by a single task.
- IDs may be null or duplicated. Rows are ordered by ID (nulls last), with ties broken by a hash of the text.
- Rows with the same ID and text are duplicates of one document and get the same result.
- Other columns, null or not, pass through unchanged unless an operator overwrites them with a column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import ctypes
import platform
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    when,
    xxhash64,
)

from matinee.llm.kernels.segments import split_by_weight

ROW_KEY_COLUMNS = ["row_id", "row_mark"]
MAX_ID = 2**63 - 1

MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of a row with a few numeric columns in a join hash table.
ANNOTATION_ROW_BYTES = 128

BATCH_BYTES = 1 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of texts or vectors.

    Spark sends 64 MB Arrow batches to Python and keeps several off-heap copies of each, so this lowers the batch size
    unless the session has already configured it.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spark.read.parquet(path)


def row_key() -> list[Column]:
    """Build the `ROW_KEY_COLUMNS`, which identify and order documents by content and so are stable across retries."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(MAX_ID)).alias(ROW_KEY_COLUMNS[0]),
        xxhash64("text", doc_id.isNull()).alias(ROW_KEY_COLUMNS[1]),
    ]


def text_bytes(text: Column | str = "text") -> Column:
    return coalesce(text, lit("")).cast("binary")


def fold(n_folds: int) -> Column:
    """Assign a fold for holdout evaluation: CRC-32 of the ID as a string, modulo `n_folds`, or 0 for a null ID."""
    return crc32(text_bytes(col("doc_id").cast("string"))) % n_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(docs, "fields")
    packed = docs.withColumn(name, struct)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left", extra_bytes: str = "0"
) -> DataFrame:
    """Join materialised `annotations`, which must be unique on `ROW_KEY_COLUMNS`, to the documents.

    Annotations are broadcast if their estimated size is small, to avoid shuffling text. Otherwise the documents are
    shuffled once. `extra_bytes` is a SQL expression for the size of a row's arrays.
    """
    join_keys = [unique_column_name(docs, name) for name in ROW_KEY_COLUMNS]
    value_columns = annotations.drop(*ROW_KEY_COLUMNS).columns
    n_bytes = annotations.selectExpr(
        f"coalesce(sum({ANNOTATION_ROW_BYTES} + {extra_bytes}), 0)"
    ).first()[0]
    keyed_annotations = annotations.select(*ROW_KEY_COLUMNS, *value_columns).toDF(
        *join_keys, *value_columns
    )
    keyed_docs = docs.drop(*value_columns).withColumns(dict(zip(join_keys, row_key())))
    return keyed_docs.join(
        keyed_annotations.hint(
            "broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge"
        ),
        join_keys,
        how,
    ).drop(*join_keys)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or edits their text, and return only the original columns.

    Other columns are packed into a struct so the transform cannot overwrite them. If present, `n_chars` is recomputed
    when the text's byte length changes.
    """
    columns = [col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    passthrough_columns = [
        column.alias(f"c{index}")
        for index, column in enumerate(columns)
        if docs.columns[index] != "text"
    ]
    packed = F.struct(octet_length("text").alias("size"), *passthrough_columns)
    result = transform(docs.select("doc_id", "text", packed.alias("others")))
    restored = {
        name: col(f"others.c{index}") for index, name in enumerate(docs.columns)
    } | {"text": col("text")}
    if "n_chars" in restored:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        restored["n_chars"] = when(
            expr("octet_length(text) != others.size"), length
        ).otherwise(restored["n_chars"])
    return result.select(*(column.alias(name) for name, column in restored.items()))


def text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts in batches of about `batch_bytes`. Task memory scales with this size or the longest text."""
    for batch_slice in split_by_weight(
        np.asarray(pc.binary_length(texts)) + 1, batch_bytes
    ):
        yield texts[batch_slice].to_pylist()


def release_memory() -> None:
    """Return freed memory to the OS. The Python worker outlives the task and counts towards executor memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_text_batches(
    kernel: Callable[[list[bytes]], pa.Array],
    data_type: str,
    batch_bytes: int = BATCH_BYTES,
    text: Column | str = "text",
) -> Column:
    """Apply `kernel` to batches of UTF-8 texts and return a column with one value per text."""

    @arrow_udf(data_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, text_batches(texts, batch_bytes))
        release_memory()

    # Mark the UDF nondeterministic so the optimiser does not inline it into downstream filters and evaluate it twice.
    return apply_kernel.asNondeterministic()(text_bytes(text))
