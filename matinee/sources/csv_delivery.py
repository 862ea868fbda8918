"""Parsing and validation of the six raw CSV source files.

Spark's CSV reader silently repairs stray quotes and padded numbers. Malformed records must be rejected rather than
repaired, so lines are read as text and validated against RFC 4180 with regular expressions.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from matinee.functions.ratings import is_valid_rating
from matinee.operators.ranking import with_row_number
from matinee.sources.files import HadoopFileSystem
from matinee.sources.literals import create_small_dataframe
from matinee.sources.scratch import materialise
from matinee.sources.tables import SCHEMAS


class CsvLayout(NamedTuple):
    table: str
    fields: tuple[str, ...]


CSV_LAYOUTS = {
    "ratings.csv": CsvLayout("ratings", ("user_id", "movie_id", "rating", "ts")),
    "movies.csv": CsvLayout("movies", ("movie_id", "title", "genres")),
    "tags.csv": CsvLayout("user_tags", ("user_id", "movie_id", "tag", "ts")),
    "links.csv": CsvLayout("movie_links", ("movie_id", "imdb_id", "tmdb_id")),
    "genome-scores.csv": CsvLayout(
        "genome_scores", ("movie_id", "tag_id", "relevance")
    ),
    "genome-tags.csv": CsvLayout("genome_tags", ("tag_id", "tag")),
}
FIELD_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "tag_id": "bigint",
    "rating": "double",
    "relevance": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
    "tag": "string",
    "imdb_id": "string",
    "tmdb_id": "bigint",
}
OPTIONAL_FIELDS = ("tag", "tmdb_id")
NUMBER_PATTERNS = {"bigint": r"\A[0-9]{1,18}\z", "double": r"\A[0-9]++(\.[0-9]++)?\z"}

HEADER_PATTERN = r"\A(userId|movieId|tagId),"
# Possessive quantifiers keep matching time linear and prevent stack overflows on long fields.
FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def read_raw_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's known UTF-8 files as (line_id, file_name, line_text), with IDs increasing in file order."""
    paths = [
        f"{input_dir}/{name}"
        for name in HadoopFileSystem(spark).names_in(input_dir)
        if name in CSV_LAYOUTS
    ]
    if not paths:
        return create_small_dataframe(spark, SCHEMAS["csv_lines"])
    lines = spark.read.text(paths).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_in_block",
        "value AS line_text",
    )
    numbered = with_row_number(
        lines, ["file_name", "block", "line_in_block"], "line_id", first=1
    )
    return numbered.select("line_id", "file_name", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed fields, or set its rejection `reason` if it is invalid."""
    records = lines.filter(
        (col("line_text") != "") & ~col("line_text").rlike(HEADER_PATTERN)
    )
    raw_fields = records.withColumn("fields", _split_record("line_text")).select(
        "*", *map(_extract_field, FIELD_TYPES)
    )
    return raw_fields.withColumn("reason", _rejection_reason()).selectExpr(
        "line_id",
        "file_name",
        "reason IS NULL AS accepted",
        *(
            f"IF(reason IS NULL, try_cast({name} AS {dtype}), NULL) AS {name}"
            for name, dtype in FIELD_TYPES.items()
        ),
        "line_text",
        "reason",
    )


def parse_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse the lines of one file and materialise the result."""
    return materialise(parse_lines(lines.filter(col("file_name") == file_name)))


def get_accepted_records(parsed: DataFrame, file_name: str) -> DataFrame:
    """Return the accepted records of one file, with `line_id` and that file's fields."""
    accepted = parsed.filter(col("accepted") & (col("file_name") == file_name))
    return accepted.select("line_id", *CSV_LAYOUTS[file_name].fields)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed.filter("NOT accepted").select(
        "line_id", "file_name", "line_text", "reason"
    )


def _split_record(line_col: str) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), line_col), lit(f",({FIELD_PATTERN})"), 1),
        unquote,
    )


def _extract_field(name: str) -> Column:
    field_index_cases = " ".join(
        f"WHEN '{file_name}' THEN {layout.fields.index(name)}"
        for file_name, layout in CSV_LAYOUTS.items()
        if name in layout.fields
    )
    return expr(
        f"nullif(get(fields, CASE file_name {field_index_cases} END), '') AS {name}"
    )


def _rejection_reason() -> Column:
    field_count_cases = " ".join(
        f"WHEN '{file_name}' THEN {len(layout.fields)}"
        for file_name, layout in CSV_LAYOUTS.items()
    )
    missing_value_cases = " ".join(
        f"WHEN '{file_name}' THEN "
        + " OR ".join(
            f"{name} IS NULL" for name in layout.fields if name not in OPTIONAL_FIELDS
        )
        for file_name, layout in CSV_LAYOUTS.items()
    )
    has_invalid_number = " OR ".join(
        f"{name} NOT RLIKE r'{NUMBER_PATTERNS[dtype]}'"
        for name, dtype in FIELD_TYPES.items()
        if dtype in NUMBER_PATTERNS
    )
    record_checks = [
        (~col("line_text").rlike(RECORD_PATTERN), "bad_quoting"),
        (
            expr(f"size(fields) != CASE file_name {field_count_cases} END"),
            "wrong_field_count",
        ),
        (expr(f"CASE file_name {missing_value_cases} END"), "missing_value"),
        (expr(has_invalid_number), "bad_number"),
        (
            col("rating").isNotNull() & ~is_valid_rating("try_cast(rating AS double)"),
            "rating_out_of_range",
        ),
    ]
    unknown_file = when(~col("file_name").isin(*CSV_LAYOUTS), "unknown_file")
    return reduce(
        lambda reason, check: reason.when(*check), record_checks, unknown_file
    )
