"""Sharded search that builds an index once per shard and streams any number of queries through it."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.documents import release_memory
from matinee.operators.joins import union_by_name

Index = Callable[[pa.RecordBatch], pa.RecordBatch]


def search_shards(
    records: DataFrame,
    queries: DataFrame,
    n_shards: int,
    build_index: Callable[[pa.Table], Index],
    schema: str,
) -> DataFrame:
    """Index each shard's `records` with `build_index` and return the results for each batch of its `queries`.

    Both DataFrames must have a `shard` column. Spark sorts each shard's records before its queries, so a task holds
    only one index and one query batch at a time.
    """
    record_columns = records.columns
    query_columns = queries.columns

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_shard = index = None
        for (shard, is_query), group in groupby(
            _split_batches_by_key(batches), itemgetter(0)
        ):
            if not is_query:
                indexed_shard, index = shard, build_index(
                    pa.Table.from_batches(
                        rows.select(record_columns) for _, rows in group
                    )
                )
            elif shard == indexed_shard:
                yield from (index(rows.select(query_columns)) for _, rows in group)
        release_memory()

    combined = union_by_name(
        [
            records.selectExpr("*", "false AS is_visit"),
            queries.selectExpr("*", "true AS is_visit"),
        ]
    )
    partitioned = combined.repartitionById(
        max(n_shards, 1), combined["shard"].cast("int")
    )
    return partitioned.sortWithinPartitions("shard", "is_visit").mapInArrow(
        search_partition, schema
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        keys = 2 * np.asarray(batch["shard"]).astype(np.int64) + np.asarray(
            batch["is_visit"]
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(keys[start], 2), batch[start:end]
