"""Word tokenisation and hashing of words and n-grams for batches of UTF-8 texts."""

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    mix64,
    lengths_to_offsets,
)
from matinee.llm.kernels.segments import (
    binary_column,
    segment_unique,
    concat_ranges,
    segment_reduce,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Both tables lower-case A-Z. The first splits on ASCII whitespace, the second on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words:
    """Word boundaries for a batch of texts, concatenated in `joined` with a newline before and after each text.

    Word `w` spans the bytes `starts[w] : ends[w]`. Text `t` starts at byte `text_starts[t]` and contains the words
    `offsets[t] : offsets[t + 1]`.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes = WHITESPACE_TABLE):
        # Pad the buffer so that an eight-byte read from any position in a word stays in bounds.
        self.joined = b"\n".join([b"", *texts, b" " * 7])
        self._folded = np.frombuffer(self.joined.translate(translation_table), np.uint8)
        in_word = self._folded != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.lengths = self.ends - self.starts
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the normalised words as a binary column."""
        words_and_separators = binary_column(
            np.append(self._edges, len(self._folded)), self._folded
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = mix64(self.heads() + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = self._eight_bytes(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        hashes[long_words] = segment_reduce(
            mix64(
                blocks + hashes[word_idx] + byte_offsets.view(np.uint64) * GOLDEN_GAMMA
            ),
            lengths_to_offsets(n_extra_blocks),
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        return sliding_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Return a signed 64-bit polynomial hash of each span `hashes[start:end]`, in constant time per span.

    Variants 0 and 1 are independent and together form a 128-bit digest.
    """
    base = MIX_MULTIPLIERS[variant]
    powers = np.full(len(hashes) + 1, base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes) + 1, pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (starts, ends, offsets) of all `width`-word sliding windows. Shorter non-empty texts yield one window."""
    counts = np.diff(offsets)
    n_windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    return (
        starts,
        starts + np.repeat(np.minimum(counts, width), n_windows),
        lengths_to_offsets(n_windows),
    )


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets. Shingles are defined by `windows`."""
    starts, ends, window_offsets = windows(offsets, width)
    return segment_unique(span_hashes(hashes, starts, ends), window_offsets)[:2]
