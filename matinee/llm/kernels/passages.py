"""Extract the units used to detect duplicate text: whole paragraphs and content-defined excerpts."""

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.kernels.segments import (
    list_column,
    segment_ids,
    concat_ranges,
    struct_column,
)
from matinee.llm.kernels.words import PUNCTUATION_TABLE, Words, span_hashes, windows

# At least one of this many consecutive excerpts is selected as a unit.
WINNOWING_WINDOW = 16
# A duplicate passage therefore extends at most this many words beyond the units that its copies share.
MAX_EXTENSION_WORDS = WINNOWING_WINDOW - 1


def text_units(
    texts: list[bytes], paragraph_words: int, passage_words: int | None
) -> pa.Array:
    """Return the 128-bit digest and byte span of every unit in each text.

    `lead` and `trail` are the extra bytes covered by the `MAX_EXTENSION_WORDS` words before and after a unit.
    """
    words = Words(texts, PUNCTUATION_TABLE)
    hashes, (_, line_offsets) = words.hashes(), _find_line_breaks(words)
    long_lines = np.flatnonzero(np.diff(line_offsets) >= paragraph_words)
    # Pack each word range into one integer: the start in the high 32 bits, the exclusive end in the low 32.
    ranges = line_offsets[long_lines] << 32 | line_offsets[long_lines + 1]
    if passage_words is not None:
        width = passage_words - MAX_EXTENSION_WORDS
        excerpt_starts = _excerpt_starts(hashes, words.offsets, width)
        ranges = np.union1d(ranges, excerpt_starts << 32 | (excerpt_starts + width))
    starts, ends = ranges >> 32, ranges & 0xFFFFFFFF

    offsets = np.searchsorted(starts, words.offsets)
    text_ids = segment_ids(offsets)
    units = _compute_digests_and_spans(words, hashes, text_ids, starts, ends)
    expanded_starts, expanded_ends = _expand_ranges(words, text_ids, starts, ends)
    lead = np.maximum(
        words.text_starts[text_ids] + units["start"] - words.starts[expanded_starts], 0
    )
    trail = np.maximum(
        words.ends[expanded_ends - 1] - words.text_starts[text_ids] - units["end"], 0
    )
    return list_column(offsets, struct_column(**units, lead=lead, trail=trail))


def extract_boundary_excerpts(
    texts: list[bytes], boundaries: pa.Array, passage_words: int
) -> pa.Array:
    """Return the digest and span of every excerpt that extends past a boundary by up to `MAX_EXTENSION_WORDS` words.

    Each boundary is packed as `byte_offset << 2 | is_end << 1 | is_query`, where `byte_offset` is the start of a span,
    or its end if `is_end`. An excerpt's `asks` field is true if any of its boundaries has `is_query` set.
    """
    words = Words(texts, PUNCTUATION_TABLE)
    width = passage_words - MAX_EXTENSION_WORDS
    text_ids = segment_ids(lengths_to_offsets(np.asarray(boundaries.value_lengths())))
    packed = np.asarray(boundaries.flatten())
    byte_offset = packed >> 2
    is_end = (packed & 2) > 0
    is_query = (packed & 1) > 0
    leftmost = np.searchsorted(
        words.starts, words.text_starts[text_ids] + byte_offset
    ) - np.where(is_end, width - 1, MAX_EXTENSION_WORDS)
    low = np.maximum(leftmost, words.offsets[text_ids])
    counts = np.maximum(
        np.minimum(
            leftmost + MAX_EXTENSION_WORDS, words.offsets[text_ids + 1] - width + 1
        )
        - low,
        0,
    )
    starts = np.unique(concat_ranges(low, counts))
    offsets = np.searchsorted(starts, words.offsets)
    units = _compute_digests_and_spans(
        words, words.hashes(), segment_ids(offsets), starts, starts + width
    )
    return list_column(
        offsets,
        struct_column(
            **units,
            asks=np.isin(starts, concat_ranges(low[is_query], counts[is_query]))
        ),
    )


def _find_line_breaks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset of each line break and the index of the word that follows it."""
    breaks = np.flatnonzero(np.frombuffer(words.joined, np.uint8) == ord("\n"))
    return breaks, np.searchsorted(words.starts, breaks)


def _expand_ranges(
    words: Words, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(
        starts - MAX_EXTENSION_WORDS, words.offsets[text_ids]
    ), np.minimum(ends + MAX_EXTENSION_WORDS, words.offsets[text_ids + 1])


def _compute_digests_and_spans(
    words: Words,
    hashes: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the digest and byte span of each word range.

    Spans include trailing punctuation, and spans of whole lines also include the final line break.
    """
    breaks, line_offsets = _find_line_breaks(words)
    first_line, last_line = (
        np.searchsorted(line_offsets, word, "right") - 1 for word in (starts, ends - 1)
    )
    at_line_start = line_offsets[first_line] == starts
    at_line_end = line_offsets[last_line + 1] == ends
    byte_starts = np.where(at_line_start, breaks[first_line] + 1, words.starts[starts])
    byte_ends = np.where(
        at_line_end,
        breaks[last_line + 1] + at_line_start,
        np.append(words.starts, 0)[ends],
    )
    return {
        "digest_high": span_hashes(hashes, starts, ends, 0),
        "digest_low": span_hashes(hashes, starts, ends, 1),
        "start": (byte_starts - words.text_starts[text_ids]).astype(np.int32),
        "end": (
            np.minimum(byte_ends, words.text_starts[text_ids + 1] - 1)
            - words.text_starts[text_ids]
        ).astype(np.int32),
    }


def _excerpt_starts(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the starts of the `width`-word shingles selected by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    Selects each text's first and last shingle, and the one with the minimum hash in every `WINNOWING_WINDOW` shingles.
    """
    starts, ends, shingle_offsets = windows(offsets, width)
    text_ids = segment_ids(shingle_offsets)
    digests = span_hashes(hashes, starts, ends)
    rolling_min = digests >> 32 << 32 | np.arange(len(digests))
    window_size = 1
    while window_size < WINNOWING_WINDOW:
        step = min(window_size, WINNOWING_WINDOW - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    is_selected = np.zeros(len(starts), bool)
    is_selected[
        rolling_min[text_ids[: len(rolling_min)] == text_ids[WINNOWING_WINDOW - 1 :]]
        & 0xFFFFFFFF
    ] = True

    # In a long run of one repeated word all shingles tie, so keep only enough of them to cover the run.
    ties = is_selected[:-1] & is_selected[1:] & (digests[:-1] == digests[1:])
    tied_indices = 1 + np.flatnonzero(ties[:-1] & ties[1:])
    is_selected[
        tied_indices[
            (tied_indices - shingle_offsets[text_ids[tied_indices]]) % WINNOWING_WINDOW
            > 0
        ]
    ] = False

    has_shingles = np.diff(offsets) >= width
    is_selected[shingle_offsets[:-1][has_shingles]] = is_selected[
        shingle_offsets[1:][has_shingles] - 1
    ] = True
    return starts[is_selected]
