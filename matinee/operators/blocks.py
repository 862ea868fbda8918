"""Top-n search over a catalogue that is too large to broadcast and is partitioned into numbered blocks.

A *list* is a (key, movie_ids, scores) row whose arrays are sorted by descending score.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, flatten, sort_array, struct

from matinee.functions.columns import ranking_order
from matinee.kernels.arrays import lengths_to_offsets, ranking_keys, chunk_rows, unnest
from matinee.operators.ranking import top_per_group
from matinee.operators.tasks import task_count
from matinee.sources.literals import to_arrow_table
from matinee.sources.scratch import materialise

VISITORS_PER_LANE = 20_000
LIST_ENTRIES_PER_TASK = (50_000, 2_000_000)
LISTS_PER_BATCH = 128


def list_schema(key: str) -> str:
    """Return the DDL schema for lists with the given key column."""
    return f"{key} bigint, movie_ids array<bigint>, scores array<double>"


def compute_salt_counts(probes: DataFrame) -> DataFrame:
    """Return (block, n_lanes): the number of salt values for each block's queries, so hot blocks do not cause skew."""
    return materialise(
        probes.groupBy("block").agg(
            expr(f"ceil(count(*) / {VISITORS_PER_LANE}) AS n_lanes")
        )
    )


def search_blocks(
    queries: DataFrame,
    items: DataFrame,
    salt_counts: DataFrame,
    key: str,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `search(queries, items)` on every `block` that has both queries and items.

    Queries are salted by a hash of `key` (the `lane` column), and each block's items are replicated per salt value.
    """
    empty_result = to_arrow_table(schema)

    def search_group(group_queries: pa.Table, group_items: pa.Table) -> pa.Table:
        group_items = group_items.drop_columns(["member_block", "member_lane"])
        return (
            search(group_queries, group_items)
            if len(group_queries) and len(group_items)
            else empty_result
        )

    salted_queries = queries.join(salt_counts, "block").withColumn(
        "lane", expr(f"pmod(xxhash64({key}), n_lanes)")
    )
    replicated_items = items.join(salt_counts, "block").selectExpr(
        "block AS member_block",
        "explode(sequence(0L, n_lanes - 1)) AS member_lane",
        # Both sides may come from the same table. Alias the item columns to avoid ambiguous references in `cogroup`.
        *(f"{name} AS {name}" for name in items.drop("block").columns),
    )
    cogrouped = salted_queries.groupBy("block", "lane").cogroup(
        replicated_items.groupBy("member_block", "member_lane")
    )
    return cogrouped.applyInArrow(search_group, schema)


def merge_lists(lists: DataFrame, key: str, n: int) -> DataFrame:
    """Merge each key's lists into its top `n` distinct movies. Extra array columns stay aligned with `movie_ids`.

    A key has at most one list per block. Lists are shuffled once, as arrays, and only then exploded into rows.
    """
    columns = lists.drop(key).columns
    entries = lists.repartition(key).selectExpr(
        key, f"inline(arrays_zip({', '.join(columns)}))"
    )
    deduplicated = entries.groupBy(key, "movie_ids").agg(
        *(F.max(name).alias(name) for name in columns if name != "movie_ids")
    )
    return (
        top_per_group(deduplicated, [key], ranking_order("scores", "movie_ids"), n)
        .groupBy(key)
        .agg(sort_array(collect_list(struct("rank", *columns))).alias("best"))
        .select(key, *(f"best.{name}" for name in columns))
    )


def merge_disjoint_lists(lists: DataFrame, key: str, n: int, n_keys: int) -> DataFrame:
    """Like `merge_lists`, for about `n_keys` keys whose lists are disjoint. Avoids exploding the arrays into rows."""
    columns = lists.drop(key).columns

    def select_top_n(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, movie_ids = unnest(batch["movie_ids"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        order = np.lexsort(
            (movie_ids, -ranking_keys(unnest(batch["scores"])[1]), row_indices)
        )
        top_indices = order[np.arange(len(order)) - offsets[row_indices] < n]
        top_offsets = pa.array(
            lengths_to_offsets(np.minimum(np.diff(offsets), n)), pa.int32()
        )
        truncated_columns = {
            name: pa.ListArray.from_arrays(
                top_offsets, batch[name].flatten().take(top_indices)
            )
            for name in columns
        }
        return pa.record_batch({key: batch[key], **truncated_columns})

    def truncate_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(select_top_n, chunk_rows(batch, LISTS_PER_BATCH))

    concatenated = (
        lists.filter("size(movie_ids) > 0")
        .repartition(
            task_count(lists.sparkSession, n_keys * n, *LIST_ENTRIES_PER_TASK), key
        )
        .groupBy(key)
        .agg(collect_list(struct(*columns)).alias("parts"))
        .select(key, *(flatten(f"parts.{name}").alias(name) for name in columns))
    )
    return concatenated.mapInArrow(truncate_lists, concatenated.schema.toNullable())


def explode_lists(lists: DataFrame, score: str) -> DataFrame:
    """Explode each list into one row per entry: the other input columns, followed by (rank, movie_id, score)."""
    passthrough_columns = lists.drop("movie_ids", "scores").columns
    return lists.selectExpr(
        *passthrough_columns,
        "posexplode(arrays_zip(movie_ids, scores)) AS (place, entry)",
    ).selectExpr(
        *passthrough_columns,
        "place + 1 AS rank",
        "entry.movie_ids AS movie_id",
        f"entry.scores AS {score}",
    )
