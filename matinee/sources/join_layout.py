"""Bucketed Spark tables for data that is repeatedly joined on the same key.

Spark reads bucketing metadata only from its catalog, so the files are registered as a uniquely named external table
just long enough to write them or create a DataFrame over them. The catalog entry is then dropped.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.sources.files import HadoopFileSystem


class BucketedLayout(NamedTuple):
    """Parquet files in `n_buckets` buckets by `key`. Joins on that key read one bucket per task, with no shuffle."""

    key: str
    n_buckets: int

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key into one partition per bucket."""
        return df.repartition(self.n_buckets, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write without a shuffle. Data repartitioned by `dealt` at any upstream step produces one file per bucket."""
        # The catalog would resolve a relative path against the warehouse directory.
        location = HadoopFileSystem(df.sparkSession).qualified(path)
        with _temporary_table_name(df.sparkSession) as name:
            df.write.bucketBy(self.n_buckets, self.key).saveAsTable(
                name, "parquet", path=location
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        columns_ddl = schema.toNullable().toDDL()
        bucket_clause = f"CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS"
        location = (
            HadoopFileSystem(spark)
            .qualified(path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"matinee_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
