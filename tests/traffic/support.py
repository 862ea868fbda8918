"""Helpers for collecting runtime shuffle metrics from a DataFrame's executed plan."""

from typing import NamedTuple

from pyspark.sql import DataFrame

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    n_rows: int
    n_bytes: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute a DataFrame and return metrics for each shuffle. Byte counts are measured before compression."""

    def walk_plan(node) -> list[ShuffleMetrics]:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return walk_plan(node.executedPlan())
        if name.endswith("QueryStage"):
            return walk_plan(node.plan())
        shuffles = [
            shuffle
            for i in range(node.children().size())
            for shuffle in walk_plan(node.children().apply(i))
        ]
        if name == "Exchange":
            metric_values = (
                node.metrics().apply(metric).value()
                for metric in ("shuffleRecordsWritten", "dataSize")
            )
            shuffles.append(
                ShuffleMetrics({*node.schema().fieldNames()}, *metric_values)
            )
        return shuffles

    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())
