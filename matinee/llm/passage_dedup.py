"""Paragraph- and passage-level deduplication by grouping on the digests of normalised text units."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    struct,
)

from matinee.llm.documents import (
    ROW_KEY_COLUMNS,
    map_text_batches,
    release_memory,
    row_key,
    text_batches,
    text_bytes,
    join_annotations,
)
from matinee.llm.kernels.passages import (
    WINNOWING_WINDOW,
    extract_boundary_excerpts,
    text_units,
)
from matinee.llm.spans import (
    DIGEST_COLUMNS,
    find_duplicate_occurrences,
    spans_by_row,
    total_length,
    with_removed_spans,
    remove_byte_spans,
)
from matinee.operators.joins import skew_join
from matinee.sources.scratch import materialise, temporary_tables

PARAGRAPH_WORDS = 20
PASSAGE_WORDS = 51

UNIT_FIELDS = "digest_high: bigint, digest_low: bigint, start: int, end: int"
UNITS_SCHEMA = f"array<struct<{UNIT_FIELDS}, lead: int, trail: int>>"
LOCATION_COLUMNS = [*ROW_KEY_COLUMNS, "start", "end"]
EDGE_BYTES = 8


def dedup_passages(
    docs: DataFrame,
    paragraph_words: int = PARAGRAPH_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return all documents, removing from `text` every unit that occurs earlier anywhere in the corpus.

    Units are compared by their words, ignoring ASCII case, punctuation and whitespace. There are two kinds of unit:

    - Paragraphs: lines of at least `paragraph_words` words. Shorter lines often match by chance or by convention.
    - Excerpts, which detect text copied into the middle of a paragraph. Selection is content-defined, so all copies
      of a passage of at least `passage_words` words share an excerpt. Every excerpt crossing a match boundary is then
      compared so that the entire passage is removed. Set `passage_words` to None to disable excerpt matching.

    Occurrences are ordered by document rank, then by offset. Adds `removed_spans` (UTF-8 byte offsets into the original
    text) and `n_removed_bytes`. Null and empty texts are unchanged, and repeated rows of the same document do not count
    as duplicates of each other. See `matinee.llm.documents` for other edge cases.
    """
    if paragraph_words < 1 or (
        passage_words is not None and passage_words < WINNOWING_WINDOW
    ):
        raise ValueError(
            f"A paragraph needs at least one word, and a passage at least {WINNOWING_WINDOW}."
        )
    units_col = map_text_batches(
        partial(
            text_units, paragraph_words=paragraph_words, passage_words=passage_words
        ),
        UNITS_SCHEMA,
    )
    units = docs.select(*row_key(), units_col.alias("units")).select(
        *ROW_KEY_COLUMNS, inline("units")
    )
    with temporary_tables(docs.sparkSession) as materialise_result:
        with temporary_tables(docs.sparkSession) as materialise_matches:
            matches = materialise_matches(find_duplicate_occurrences(units))
        duplicates = _filter_removable(matches).select(*LOCATION_COLUMNS)
        if passage_words is not None:
            excerpts = materialise(
                _extract_boundary_excerpts(
                    docs, materialise(_edges(matches)), passage_words
                )
            )
            duplicates = duplicates.unionByName(
                _filter_removable(_find_extensions(excerpts)).select(*LOCATION_COLUMNS)
            )
        removals = materialise_result(spans_by_row(duplicates))
    removed_spans = col("removed_spans")
    return with_removed_spans(docs, removals).withColumns(
        {
            "text": remove_byte_spans(col("text"), removed_spans),
            "n_removed_bytes": total_length(removed_spans),
        }
    )


def _filter_removable(matches: DataFrame) -> DataFrame:
    """Trim matches to their removable part. In repetitive text a unit can overlap its first occurrence, which is kept."""
    start = expr(
        "IF(first.row_id = row_id AND first.row_mark = row_mark, greatest(start, first.end), start)"
    )
    return matches.withColumn("start", start).filter("start < end")


def _find_extendable_boundaries(matches: DataFrame) -> DataFrame:
    """Find the boundaries of removed spans, with the units whose match may extend past them.

    Returns (`ROW_KEY_COLUMNS`, `DIGEST_COLUMNS`, at, is_end).
    """
    extents = matches.selectExpr(
        *LOCATION_COLUMNS,
        *DIGEST_COLUMNS,
        "first",
        "start - lead AS low",
        "end + trail AS high",
    )
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_window = Window.partitionBy(*ROW_KEY_COLUMNS, "stretch")
    boundaries_expr = "stack(2, gone_from, false, low < gone_from, gone_to, true, high > gone_to) AS (at, is_end, is_loose)"
    return (
        _filter_removable(extents)
        .drop("first")
        .distinct()
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("follows_gap").over(doc_window))
        .withColumns(
            {
                "gone_from": F.min("start").over(span_window),
                "gone_to": F.max("end").over(span_window),
            }
        )
        .selectExpr(*ROW_KEY_COLUMNS, *DIGEST_COLUMNS, boundaries_expr)
        .filter("is_loose")
        .drop("is_loose")
    )


def _edges(matches: DataFrame) -> DataFrame:
    """Return (`ROW_KEY_COLUMNS`, edges): the query and candidate boundaries used to extend matches.

    Queries are the extendable boundaries, and candidates are the same side of every occurrence of their units. All
    occurrences are included because the longest match is not necessarily with the first one.
    """
    extendable = materialise(_find_extendable_boundaries(matches))
    sides = extendable.groupBy(*DIGEST_COLUMNS).agg(
        collect_set("is_end").alias("sides")
    )
    occurrences = skew_join(matches, sides, DIGEST_COLUMNS).select(
        "sides", inline(array(struct(*LOCATION_COLUMNS), "first"))
    )
    candidates = occurrences.selectExpr(
        *LOCATION_COLUMNS, "explode(sides) AS is_end"
    ).selectExpr(
        *ROW_KEY_COLUMNS, "IF(is_end, end, start) AS at", "is_end", "false AS asks"
    )
    edges = candidates.unionByName(
        extendable.selectExpr(*ROW_KEY_COLUMNS, "at", "is_end", "true AS asks")
    )
    return edges.groupBy(*ROW_KEY_COLUMNS).agg(
        expr("collect_set(4L * at + 2 * int(is_end) + int(asks)) AS edges")
    )


def _extract_boundary_excerpts(
    docs: DataFrame, edges: DataFrame, passage_words: int
) -> DataFrame:
    """Extract the excerpts that cross the materialised `_edges` boundaries, as units with `asks` flagging queries."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_batches(batch["text"]):
                chunk = batch[: len(texts)]
                batch = batch[len(texts) :]
                yield chunk.select(ROW_KEY_COLUMNS).append_column(
                    "units",
                    extract_boundary_excerpts(texts, chunk["edges"], passage_words),
                )
        release_memory()

    annotated = join_annotations(
        docs.select("doc_id", "text"),
        edges,
        "inner",
        extra_bytes=f"{EDGE_BYTES}L * size(edges)",
    )
    texts = annotated.select(*row_key(), text_bytes().alias("text"), "edges")
    excerpts = texts.mapInArrow(
        extract_excerpts,
        f"row_id bigint, row_mark bigint, units array<struct<{UNIT_FIELDS}, asks: boolean>>",
    )
    return excerpts.select(*ROW_KEY_COLUMNS, inline("units"))


def _find_extensions(excerpts: DataFrame) -> DataFrame:
    """Return the query excerpts that have an earlier occurrence, each with its `first` occurrence.

    Other excerpts are only candidates for the first occurrence, so each task shuffles just one of them per digest.
    """
    location = struct(*LOCATION_COLUMNS)
    first_occurrences = excerpts.groupBy(*DIGEST_COLUMNS).agg(
        F.min(location).alias("first"), count("*").alias("count")
    )
    return skew_join(
        excerpts.filter("asks"),
        first_occurrences.filter("count > 1").drop("count"),
        DIGEST_COLUMNS,
    ).filter(location > col("first"))
