"""Helpers for building small tables from in-memory rows, such as model parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow_table(schema: str, rows: Iterable[Sequence] = ()) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_small_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a single-partition DataFrame. Unlike one created from a list, reading it starts no Python workers."""
    return spark.createDataFrame(to_arrow_table(schema, rows)).coalesce(1)
