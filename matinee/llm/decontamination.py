"""Detect and remove benchmark text in training documents, using one FM-index per corpus shard.

Each task indexes its documents one shard at a time and searches each index for all benchmark phrases. The corpus is
never shuffled, and search cost scales with the number of phrases and matches rather than the shard size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from matinee.llm.documents import map_text_batches, text_bytes, with_struct_fields
from matinee.llm.kernels.fm_index import END, FMIndex
from matinee.llm.kernels.segments import (
    list_column,
    segment_ids,
    concat_ranges,
    segment_reduce,
    struct_column,
)
from matinee.llm.kernels.words import PUNCTUATION_TABLE, Words, windows
from matinee.llm.spans import SPANS_SCHEMA, remove_byte_spans
from matinee.operators.ranking import with_running_count
from matinee.sources.scratch import create_scoped_broadcast

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 4 << 20

# Sentinel for document boundaries and runs of out-of-vocabulary words. Benchmark word ids start after it.
GAP_SYMBOL = END + 1

CONTAMINATION_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A phrase is `window_words`
    consecutive words of an item, or the whole item if shorter. Each word in a phrase match counts as a hit. Adds
    `n_words`, `n_hit`, `hit_spans` (UTF-8 byte ranges, overlaps merged) and `item_ids` (as sorted strings).

    Documents are read and indexed once. The benchmark is broadcast in blocks of `block_bytes`, which each task loads
    one at a time. Null texts have no words. Item ids are deduplicated, and items with a null id still match but are
    not listed. An empty benchmark matches nothing. See `matinee.llm.documents` for other edge cases.
    """
    if window_words < 1:
        raise ValueError(f"A phrase needs at least one word; got {window_words}.")
    phrase_blocks = (
        _build_phrase_block(items, window_words)
        for items in _blocks(benchmark, block_bytes)
    )
    blocks = [
        create_scoped_broadcast(docs.sparkSession, block) for block in phrase_blocks
    ]
    return with_struct_fields(
        docs,
        map_text_batches(
            partial(_search_shard, blocks=blocks), CONTAMINATION_SCHEMA, SHARD_BYTES
        ),
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Like `mark_contamination`, with the `hit_spans` removed from `text`."""
    marked = mark_contamination(docs, benchmark, window_words)
    return marked.withColumn("text", remove_byte_spans(col("text"), col("hit_spans")))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items as one or more Arrow tables, each exceeding `block_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    with_sizes = items.withColumn(
        "size", expr("length(text) + coalesce(octet_length(item_id), 0) + 1")
    )
    with_totals = with_running_count(
        with_sizes, ["item_id", xxhash64("text")], "size", "total"
    )
    for block_idx in range(
        with_totals.selectExpr(f"coalesce(max(total), 0) div {block_bytes}").first()[0]
        + 1
    ):
        yield with_totals.filter(f"total div {block_bytes} = {block_idx}").select(
            "item_id", "text"
        ).toArrow()


def _build_phrase_block(items: pa.Table, width: int) -> dict:
    """Build a block's vocabulary, its distinct phrases as rows of word ids, and a phrase-to-item inverted index."""
    words = Words(items["text"].to_pylist(), PUNCTUATION_TABLE)
    encoded_words = words.spellings().dictionary_encode()
    symbols = np.asarray(encoded_words.indices) + GAP_SYMBOL + 1
    starts, ends, offsets = windows(words.offsets, width)
    ngrams = np.column_stack(
        [
            np.where(ends - lag >= starts, symbols[np.maximum(ends - lag, 0)], END)
            for lag in range(width, 0, -1)
        ]
    )
    phrases, phrase_idx = np.unique(ngrams, axis=0, return_inverse=True)
    encoded_ids = items["item_id"].combine_chunks().dictionary_encode("encode")
    posting_phrases, posting_items = _distinct_pairs(
        phrase_idx, np.asarray(encoded_ids.indices)[segment_ids(offsets)]
    )
    return {
        "vocabulary": encoded_words.dictionary,
        "phrases": phrases,
        "holder_offsets": np.searchsorted(posting_phrases, np.arange(len(phrases) + 1)),
        "holders": posting_items,
        "item_ids": encoded_ids.dictionary,
    }


def _search_shard(texts: list[bytes], blocks: list[Broadcast]) -> pa.Array:
    """Index the texts together, search for each block's phrases and return a `CONTAMINATION_SCHEMA` struct per text."""
    words = Words(texts, PUNCTUATION_TABLE)
    tokens = words.spellings()
    vocabulary = pa.array([], pa.binary())
    for block in _stream_blocks(blocks):
        used_word_ids = pc.unique(pc.index_in(tokens, block["vocabulary"]).drop_null())
        vocabulary = pc.unique(
            pa.concat_arrays([vocabulary, block["vocabulary"].take(used_word_ids)])
        )
    symbols = np.insert(
        _encode_words(tokens, vocabulary), words.offsets[1:], GAP_SYMBOL
    )
    indexed_positions = np.flatnonzero(
        (symbols != GAP_SYMBOL) | (np.roll(symbols, 1) != GAP_SYMBOL)
    )
    index = FMIndex(symbols[indexed_positions])
    text_offsets = words.offsets + np.arange(len(texts) + 1)

    span_starts = span_ends = np.zeros(0, np.int64)
    item_ids = [set() for _ in texts]
    for block in _stream_blocks(blocks):
        phrases = np.append(
            [END, GAP_SYMBOL], _encode_words(block["vocabulary"], vocabulary)
        )[block["phrases"]]
        candidates = np.flatnonzero((phrases != GAP_SYMBOL).all(axis=1))
        matched, positions = index.occurrences(phrases[candidates])
        text_idx = (
            np.searchsorted(text_offsets, indexed_positions[positions], "right") - 1
        )
        starts = indexed_positions[positions] - text_idx
        lengths = np.count_nonzero(phrases, axis=1)[candidates[matched]]
        span_starts, span_ends = _merge_overlaps(
            np.append(span_starts, starts), np.append(span_ends, starts + lengths)
        )
        _add_item_ids(item_ids, block, *_distinct_pairs(text_idx, candidates[matched]))

    span_offsets = np.searchsorted(span_starts, words.offsets)
    text_starts = words.text_starts[segment_ids(span_offsets)]
    spans = struct_column(
        start=words.starts[span_starts] - text_starts,
        end=words.ends[span_ends - 1] - text_starts,
    )
    return struct_column(
        n_words=words.counts,
        n_hit=segment_reduce(span_ends - span_starts, span_offsets),
        hit_spans=list_column(span_offsets, spans),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    )


def _stream_blocks(blocks: list[Broadcast]) -> Iterator[dict]:
    """Lazily load blocks from their files on the executor. `Broadcast.value` would cache them all in memory."""
    return (block.load_from_path(block._path) for block in blocks)


def _encode_words(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return np.asarray(pc.index_in(tokens, vocabulary).fill_null(-1)) + GAP_SYMBOL + 1


def _add_item_ids(
    item_ids: list[set], block: dict, text: np.ndarray, phrase_idx: np.ndarray
) -> None:
    """Update each text's set in `item_ids` with the benchmark items that contain its matched phrases."""
    starts = block["holder_offsets"][phrase_idx]
    ends = block["holder_offsets"][phrase_idx + 1]
    offsets = np.searchsorted(text, np.arange(len(item_ids) + 1))
    for text_idx in np.unique(text):
        matches = slice(offsets[text_idx], offsets[text_idx + 1])
        item_indices = np.unique(
            block["holders"][
                concat_ranges(starts[matches], ends[matches] - starts[matches])
            ]
        )
        item_ids[text_idx].update(block["item_ids"].take(item_indices).to_pylist())


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = ends[:-1] <= starts[1:]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF
