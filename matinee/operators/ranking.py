"""Ranks, row numbers and running totals that never move a whole table, or a skewed key, into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from matinee.functions.columns import nested_literal
from matinee.sources.scratch import materialise

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row number within each partition in the low 33 bits.
ROW_NUMBER_MASK = (1 << 33) - 1
# The distinct grades in a group are tracked as a bitmask, which must fit in a positive bigint.
MAX_GRADE = 62


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle (for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`),
    so a skewed group shuffles at most `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def prefilter_top_n(
    df: DataFrame, keys: Sequence[str], grades: Sequence[Column], n: int
) -> DataFrame:
    """Keep the rows that could be in their group's top `n` under any of the orderings that `grades` approximate.

    A grade is an integer that never decreases as a row's rank improves, clamped between 0 and `MAX_GRADE`. A row is
    dropped only if its group has `n` distinct higher grades in every ordering, so no top row is lost. For bounded,
    already co-located groups, this avoids most of the sort in `top_per_group`.
    """
    window = Window.partitionBy(*keys)
    grade_cols = [f"_grade{index}" for index in range(len(grades))]
    clamped_grades = (
        least(greatest(grade, lit(0)), lit(MAX_GRADE)).cast("int") for grade in grades
    )
    grade_masks = {
        f"{name}s": expr(f"bit_or(1L << {name})").over(window) for name in grade_cols
    }
    graded_df = df.withColumns(dict(zip(grade_cols, clamped_grades))).withColumns(
        grade_masks
    )
    candidate_filter = " OR ".join(
        f"bit_count({name}s >> ({name} + 1)) < {n}" for name in grade_cols
    )
    return graded_df.filter(candidate_filter or "false").select(*df.columns)


def top_overall(
    df: DataFrame, order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top `n` rows, ranked from 1. Each partition contributes at most `n` rows to the final sort."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive global row numbers starting at `first`, using range partitioning and per-partition offsets."""
    partitioned_df = materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {ROW_NUMBER_MASK} AS _row",
        )
    )
    row_number = _partition_offset(partitioned_df, count("*"), first) + col("_row")
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def with_running_count(
    df: DataFrame, order_by: Order, count_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `count_col`, including the current row."""
    partitioned_df = materialise(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = _partition_offset(partitioned_df, F.sum(count_col), 0) + F.sum(
        count_col
    ).over(window)
    return partitioned_df.select(*df.columns, running_total.alias(output_col))


def _partition_offset(
    partitioned_df: DataFrame, agg_expr: Column, first: int
) -> Column:
    """Return `first` plus the sum of `agg_expr` over earlier partitions. Collects one value per partition."""
    totals = dict(partitioned_df.groupBy("_range").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=first
    )
    return get(nested_literal(list(offsets), "array<bigint>"), "_range")
