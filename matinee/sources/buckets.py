"""Hash-bucketed tables that let key lookups use partition pruning instead of a full table scan."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

BUCKET_COLUMN = "key_bucket"
ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 1 << 14


class Buckets(NamedTuple):
    """A bucketing spec that hash-partitions rows into `n` directories by their `key` columns."""

    key: list[str]
    n: int

    @classmethod
    def sized_for(cls, df: DataFrame, *key: str) -> "Buckets":
        return cls(
            list(key), min(max(1, math.ceil(df.count() / ROWS_PER_BUCKET)), MAX_BUCKETS)
        )

    def number(self) -> Column:
        return pmod(F.hash(*self.key), lit(self.n)).alias(BUCKET_COLUMN)

    def numbers_of(self, keys: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the given keys hash to."""
        return set(keys.select(collect_set(self.number())).first()[0])

    def write(self, df: DataFrame, path: str) -> None:
        df.withColumn(BUCKET_COLUMN, self.number()).hint(
            "rebalance", BUCKET_COLUMN
        ).write.partitionBy(BUCKET_COLUMN).parquet(path)

    def store(self, df: DataFrame, path: str) -> "BucketedTable":
        """Write the DataFrame and read it back as a bucketed table."""
        self.write(df, path)
        return self.read(df.sparkSession, df.schema.toDDL(), path)

    def read(self, spark: SparkSession, schema: str, path: str) -> "BucketedTable":
        return BucketedTable(
            spark.read.schema(f"{schema}, {BUCKET_COLUMN} int").parquet(path), self
        )


class BucketedTable(NamedTuple):
    rows: DataFrame
    buckets: Buckets

    def around(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the given keys hash to, including rows with other keys."""
        bucket_ids = self.buckets.numbers_of(keys) if self.buckets.n > 1 else {0}
        return self.rows.filter(col(BUCKET_COLUMN).isin(bucket_ids)).drop(BUCKET_COLUMN)
