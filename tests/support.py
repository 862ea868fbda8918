"""Test helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame

from matinee.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<boolean>": pa.list_(pa.bool_()),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow_table(schema: str, rows) -> pa.Table:
    """Convert tuples to an Arrow table. `schema` is a DDL string ('name type, ...') or an input table name."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(columns)
        }
    )


def create_dataframe(spark, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows))


def create_ratings_dataframe(spark, rows) -> DataFrame:
    return create_dataframe(
        spark, "user_id bigint, movie_id bigint, rating double", rows
    )


def write_tables(output_dir: Path, **rows_by_table) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table_rows in rows_by_table.items():
        pq.write_table(to_arrow_table(name, table_rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def link_tables(source_dir: str, output_dir: Path, exclude=()) -> str:
    """Create `output_dir` with symlinks to the tables in `source_dir`, except those in `exclude`."""
    output_dir.mkdir()
    for name in SCHEMAS.keys() - set(exclude):
        (output_dir / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    return str(output_dir)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def corrupt_files(files) -> None:
    """Overwrite Parquet files with zeros so a test can verify that they are never read."""
    for path in files:
        path.write_bytes(bytes(path.stat().st_size))


def count_scored(spark, monkeypatch, kernel: type, method_name: str) -> Accumulator:
    """Patch a kernel method and return an accumulator that sums its `n_scored` increments across all tasks."""
    accumulator = spark.sparkContext.accumulator(0)
    original_method = getattr(kernel, method_name)

    def counting_wrapper(self, *args):
        n_scored_before = self.n_scored
        result = original_method(self, *args)
        accumulator.add(self.n_scored - n_scored_before)
        return result

    monkeypatch.setattr(kernel, method_name, counting_wrapper)
    return accumulator


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if len(actual):
        scalar_columns = [
            name
            for name in actual
            if not actual[name].map(pd.api.types.is_list_like).any()
        ]
        sort_columns = sorted(
            scalar_columns, key=lambda name: actual[name].dtype.kind == "f"
        )
        actual, expected = (
            df.sort_values(sort_columns).reset_index(drop=True)
            for df in (actual, expected)
        )
        pd.testing.assert_frame_equal(
            actual, expected, check_dtype=False, rtol=0, atol=tolerance
        )
