"""Operations on arrays of 0-based, half-open (start, end) document spans, implemented entirely in Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from matinee.llm.documents import ROW_KEY_COLUMNS, join_annotations
from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialise

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
DIGEST_COLUMNS = ["digest_high", "digest_low"]
MAX_OFFSET = 2**31 - 1
SPAN_BYTES = 32


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), func)[0]


def find_gaps(spans: Column, start: Column, end: Column) -> Column:
    """Return the sorted ranges between `start` and `end` that no span covers.

    With starts and ends sorted independently, there is a gap wherever the n-th end is less than the (n+1)-th start.
    """
    ends = sort_array(spans["end"])
    starts = sort_array(spans["start"])
    candidate_gaps = zip_with(
        array_prepend(ends, start), array_append(starts, end), span
    )
    return F.filter(candidate_gaps, lambda gap: gap["start"] < gap["end"])


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in sorted order."""

    def invert_gaps(gaps: Column) -> Column:
        count = size(gaps) - 1
        return zip_with(
            F.slice(gaps["end"], 1, count), F.slice(gaps["start"], 2, count), span
        )

    return evaluate_once(find_gaps(spans, lit(-1), lit(MAX_OFFSET)), invert_gaps)


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove the given UTF-8 byte spans from `text`."""

    def concat_remaining(data: Column) -> Column:
        gaps = find_gaps(spans, lit(0), length(data))
        segments = transform(
            gaps, lambda gap: substr(data, gap["start"] + 1, gap["end"] - gap["start"])
        )
        return array_join(segments.cast("array<string>"), "")

    return when(
        size(spans) > 0, evaluate_once(text.cast("binary"), concat_remaining)
    ).otherwise(text)


def find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return the units whose digest has an earlier occurrence, each with its `first` occurrence.

    `units` has the columns (`ROW_KEY_COLUMNS`, `DIGEST_COLUMNS`, start, end). Most units are unique and are filtered
    out by a simple count. Both aggregations combine map-side and both joins can split skewed partitions, so a unit
    that appears in every document does not produce an oversized task.
    """
    units = materialise(units)
    duplicate_digests = (
        units.groupBy(DIGEST_COLUMNS[0]).count().filter("count > 1").drop("count")
    )
    candidates = materialise(
        skew_join(units, duplicate_digests, DIGEST_COLUMNS[0], "left_semi")
    )
    location = struct(*ROW_KEY_COLUMNS, "start", "end")
    first_occurrences = candidates.groupBy(*DIGEST_COLUMNS).agg(
        F.min(location).alias("first")
    )
    return skew_join(candidates, first_occurrences, DIGEST_COLUMNS).filter(
        location > col("first")
    )


def spans_by_row(units: DataFrame) -> DataFrame:
    """Merge the spans of each document's units, returning (`ROW_KEY_COLUMNS`, removed_spans)."""
    doc_spans = units.groupBy(*ROW_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return doc_spans.select(
        *ROW_KEY_COLUMNS, merge_spans(col("spans")).alias("removed_spans")
    )


def with_removed_spans(
    docs: DataFrame, doc_spans: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the materialised result of `spans_by_row` to `docs`, using an empty array for unmatched documents."""
    annotated = join_annotations(
        docs, doc_spans, how, extra_bytes=f"{SPAN_BYTES}L * size(removed_spans)"
    )
    return annotated.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_SCHEMA))
    )
