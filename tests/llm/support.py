"""Helpers for building small test corpora. All text defined here is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import create_dataframe

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sha", "té", "vo", "zü", "ber", "the", "ing"]

# Column names the operators use internally, in lower and upper case, plus names that need quoting.
CLASHING_COLUMNS = "row_id ROW_MARK fields part sort_key listing found_so_far others count a.b c`d".split()


def documents(spark, rows):
    """Create a DataFrame of up to three partitions from (doc_id, text) tuples or plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_dataframe(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(["'kept'"] * len(CLASHING_COLUMNS))).toDF(
        *docs.columns, *CLASHING_COLUMNS
    )


def assert_extra_columns_preserved(rows) -> None:
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"kept"}


def load_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 6))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
