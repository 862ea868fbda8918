"""Grouping of spelling variants in a corpus by mapping each rare word to a frequent word at edit distance 1.

One edit changes a word's letter-count vector by an L1 distance of at most two. Spark sorts the words of each length
by that vector into shards. A k-d tree over the shards' bounding boxes routes each word to the shards within range, a
k-d tree in each shard finds candidates, and the candidates are verified by comparing their letter sequences.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from matinee.functions.columns import parse_exprs
from matinee.llm.kernels.letter_tree import KdTree, WordTree, code_points, letter_counts
from matinee.llm.shard_search import Index, search_shards
from matinee.operators.joins import skew_join
from matinee.operators.ranking import with_row_number
from matinee.sources.scratch import materialise, create_scoped_broadcast

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5

SHARD_LETTERS = 1 << 18
# Shard size grows to cap the shard count at this value plus two per word length, which bounds the broadcast size.
MAX_SHARDS = 1 << 16
HALVES = ("first_bits", "last_bits")


def extract_corpus_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of at least `min_length` `letters` in the full text, lowercasing A-Z.

    Null and empty texts produce no words, duplicate rows produce duplicate words, and other columns are ignored.
    """
    words = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    # `translate` is slow, so use it only for the few non-ASCII words.
    is_ascii = octet_length("word") == F.length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", lowercased
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Map words to their canonical spelling, returning (word, form, root, n, n_near, form_n).

    Only words with at least `min_length` code points and `min_count` occurrences are included. Two words are neighbours
    if they differ by one code point insertion, deletion or substitution. A word's `form` is its most frequent neighbour
    (ties go to the lowest in code point order), provided that it is at least `min_ratio` times as frequent; otherwise
    `form` and `form_n` are null. Its `root` is the last word in the chain of forms.

    Each input row is one occurrence. Null words and other columns are ignored, and empty input gives an empty result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle.")
    counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = materialise(counts.filter(col("n") >= min_count))
    neighbour_stats = (
        find_one_edit_pairs(words)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        .groupBy("word")
        .agg(
            *parse_exprs(
                "count(*) AS n_near", "min(struct(-other_n AS minus_n, other)) AS best"
            )
        )
    )
    has_form = f"-best.minus_n >= {min_ratio} * n"
    forms = materialise(
        words.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"IF({has_form}, best.other, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({has_form}, -best.minus_n, NULL) AS form_n",
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return (word, n, other, other_n) once for each pair of words at edit distance 1.

    `words` must hold (word, n) rows of distinct, non-empty words.
    """
    sharded_words, boxes = _shard_words(words)
    boxes_broadcast = create_scoped_broadcast(words.sparkSession, boxes)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {
            length: (np.asarray(rows["shard"]), _build_kd_tree(rows))
            for length, rows in _group_by_length(boxes_broadcast.value)
        }
        for length, rows in (
            group for batch in batches for group in _group_by_length(batch)
        ):
            points = _stack_bitmasks(rows, *HALVES)
            source_shards = np.asarray(rows["shard"])
            for target_length in {length, length + 1} & trees.keys():
                shards, tree = trees[target_length]
                for query_indices, box_indices in tree.within_reach(
                    points, int(target_length == length)
                ):
                    # Skip earlier shards: their words are routed to this one, which already covers those pairs.
                    is_forward = shards[box_indices] >= source_shards[query_indices]
                    query_rows = rows.select(["word", "n"]).take(
                        query_indices[is_forward]
                    )
                    yield query_rows.append_column(
                        "shard", shards[box_indices[is_forward]]
                    )

    def build_index(shard: pa.Table) -> Index:
        indexed_rows = shard.combine_chunks().to_batches()[0]
        indexed_words = shard["word"]
        tree = WordTree(code_points(indexed_words))

        def search(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs = []
            for _, query_rows in _group_by_length(
                batch.append_column("length", pc.utf8_length(batch["word"]))
            ):
                query_indices, match_indices = tree.one_edit_from(
                    code_points(query_rows["word"])
                )
                # Pairs within this shard match in both directions, so keep only one.
                keep_mask = (
                    np.asarray(
                        pc.index_in(query_rows["word"], indexed_words).fill_null(-1)
                    )[query_indices]
                    < match_indices
                )
                left = query_rows.take(query_indices[keep_mask])
                right = indexed_rows.take(match_indices[keep_mask])
                columns = {
                    "word": left["word"],
                    "n": left["n"],
                    "other": right["word"],
                    "other_n": right["n"],
                }
                pairs.append(pa.record_batch(columns))
            return pa.concat_batches(pairs)

        return search

    queries = sharded_words.mapInArrow(
        route_queries, "word string, n bigint, shard bigint"
    )
    schema = "word string, n bigint, other string, other_n bigint"
    return search_shards(
        sharded_words.select(queries.columns), queries, len(boxes), build_index, schema
    )


def _shard_words(words: DataFrame) -> tuple[DataFrame, pa.Table]:
    """Return the words with their length, count vector and `shard`, plus each shard's word length and bounding box."""

    def add_letter_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in (
            group for batch in batches for group in _group_by_length(batch)
        ):
            bitmasks = letter_counts(code_points(rows["word"])).view(np.int64).T
            yield pa.record_batch(
                [*rows.columns, *bitmasks], [*rows.column_names, *HALVES]
            )

    with_length = words.selectExpr("word", "bigint(n) AS n", "length(word) AS length")
    letters_per_shard = max(
        SHARD_LETTERS,
        with_length.selectExpr("coalesce(sum(length), 0)").first()[0] // MAX_SHARDS,
    )
    vectorised = with_length.mapInArrow(
        add_letter_counts,
        "word string, n bigint, length int, first_bits bigint, last_bits bigint",
    )
    bucketed = with_row_number(
        materialise(vectorised), ["length", *HALVES, "word"], "position"
    ).selectExpr(
        *vectorised.columns, f"position div ceil({letters_per_shard} / length) AS part"
    )
    bound_exprs = (
        f"bit_{op}({column}) AS {column}_{op}"
        for column in HALVES
        for op in ("and", "or")
    )
    boxes = bucketed.groupBy("length", "part").agg(*parse_exprs(*bound_exprs)).toArrow()
    boxes = boxes.sort_by([("length", "ascending"), ("part", "ascending")])
    boxes = boxes.append_column("shard", pa.array(np.arange(len(boxes))))
    shard_lookup = words.sparkSession.createDataFrame(
        boxes.select(["length", "part", "shard"])
    )
    return (
        bucketed.join(broadcast(shard_lookup), ["length", "part"]).drop("part"),
        boxes,
    )


def _build_kd_tree(boxes: pa.Table) -> KdTree:
    return KdTree(
        *(
            _stack_bitmasks(boxes, *(f"{column}_{op}" for column in HALVES))
            for op in ("and", "or")
        )
    )


def _stack_bitmasks(rows: pa.Table | pa.RecordBatch, *columns: str) -> np.ndarray:
    return np.column_stack([rows[column] for column in columns]).view(np.uint64)


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = np.asarray(rows["length"])
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer jumping.

    Each iteration doubles the number of hops. Word counts increase with every hop, so there are no cycles.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = skew_join(
            pointers, pointers.toDF("root", "further"), "root", "left"
        )
        updated = materialise(
            next_hops.selectExpr(
                "word", "nvl(further, root) AS root", "further IS NOT NULL AS moved"
            )
        )
        pointers = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return pointers
