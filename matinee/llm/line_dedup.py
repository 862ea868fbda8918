"""Line-level deduplication using sliding windows of lines, implemented entirely in Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    flatten,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from matinee.llm.documents import ROW_KEY_COLUMNS, row_key
from matinee.llm.spans import (
    DIGEST_COLUMNS,
    find_gaps,
    find_duplicate_occurrences,
    evaluate_once,
    spans_by_row,
    total_length,
    with_removed_spans,
)
from matinee.sources.scratch import temporary_tables

WINDOW_LINES = 3
BLANKS = " \t\v\f\r"


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return every document with the lines covered by duplicate windows removed from `text`.

    A window is `window_lines` consecutive non-blank lines, compared after trimming whitespace. It is a duplicate if it
    appears in a document of lower rank or earlier in the same document. Blank lines are removed only inside a removed
    window. Adds `removed_spans`, in line numbers of the original text, and `n_removed_lines`.

    Texts that are null, empty or shorter than one window are unchanged; a text with all lines removed becomes empty.
    A document listed several times is not a duplicate of itself. See `matinee.llm.documents` for other edge cases.
    """
    if window_lines < 1:
        raise ValueError(f"A window needs at least one line; got {window_lines}.")
    windows = docs.select(
        *row_key(), _hash_line_windows(window_lines).alias("windows")
    ).select(*ROW_KEY_COLUMNS, inline("windows"))
    with temporary_tables(docs.sparkSession) as persist_result:
        duplicate_spans = persist_result(
            spans_by_row(find_duplicate_occurrences(windows))
        )
    removed_spans = col("removed_spans")
    return with_removed_spans(docs, duplicate_spans).withColumns(
        {
            "text": _remove_line_spans(removed_spans),
            "n_removed_lines": total_length(removed_spans),
        }
    )


def _hash_line_windows(width: int) -> Column:
    """Return the 128-bit digest and line span of each window in `text`."""

    def hash_window(lines: Column, start: Column) -> Column:
        content = [lines[start + offset]["line"] for offset in range(width)]
        return struct(
            *(
                xxhash64(lit(digest_col), *content).alias(digest_col)
                for digest_col in DIGEST_COLUMNS
            ),
            lines[start]["number"].alias("start"),
            (lines[start + width - 1]["number"] + 1).alias("end"),
        )

    def hash_all_windows(lines: Column) -> Column:
        start_lines = F.slice(lines, 1, greatest(size(lines) - width + 1, lit(0)))
        return transform(start_lines, lambda _, start: hash_window(lines, start))

    numbered_lines = transform(
        split("text", "\n"),
        lambda line, number: struct(
            number.alias("number"), btrim(line, lit(BLANKS)).alias("line")
        ),
    )
    return evaluate_once(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""), hash_all_windows
    )


def _remove_line_spans(spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        gaps = find_gaps(spans, lit(0), size(lines))
        slices = transform(
            gaps,
            lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(flatten(slices), "\n")

    return when(
        size(spans) > 0, evaluate_once(split("text", "\n"), join_remaining_lines)
    ).otherwise(col("text"))
