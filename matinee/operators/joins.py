"""Helpers for joining aggregates back to their source rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def skew_join(
    facts: DataFrame,
    aggregates: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed fact table to a table aggregated by the join key.

    Adaptive query execution (AQE) splits skewed partitions only when both sides come directly from a shuffle, which
    is not the case after aggregating by the join key. The rebalance hint adds that shuffle and gives Spark the
    aggregate's actual size, so it is broadcast only if it is small.
    """
    return facts.join(
        aggregates.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def with_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row via scalar subqueries. An empty DataFrame yields nulls."""
    for total in totals:
        totals_struct = total.selectExpr("struct(*)").scalar()
        df = df.withColumn("_totals", totals_struct).selectExpr(
            "* EXCEPT (_totals)", "_totals.*"
        )
    return df


def with_group_totals(
    df: DataFrame, totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's totals to its rows. If `group_cols` is empty, treat the whole table as one group."""
    return skew_join(df, totals, group_cols) if group_cols else with_totals(df, totals)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
