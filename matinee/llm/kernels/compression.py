"""Score text windows by how well they compress with a toxic versus an ordinary zstandard dictionary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.kernels.segments import list_column, segment_ids, concat_ranges
from matinee.llm.kernels.words import PUNCTUATION_TABLE, Words, windows

# Inserted before, between and after the words of a window, so that even short words are long enough to match.
SEPARATOR = b"   "
DICTIONARY_BYTES = 1 << 16
# The trainer selects segments of this size by fragment coverage. It processes the training data in chunks, so the
# sample is passed in several times.
SEGMENT_BYTES = 2048
FRAGMENT_BYTES = 8
SAMPLE_COPIES = 8

# Candidate thresholds. A window is a hit if its closeness to the toxic dictionary is at least the threshold.
THRESHOLDS = np.array([0.05, 0.2, 0.35, 0.5, 0.6, 0.7, 0.8])


class Dictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes


class Windows(NamedTuple):
    """Dictionary-encoded word windows. Those of text `t` are `spellings[numbers[offsets[t] : offsets[t + 1]]]`."""

    spellings: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> "Windows":
        """Build all sliding windows of `width` words, ignoring case and punctuation.

        A text shorter than `width` produces one window, and a blank text produces none.
        """
        words = Words(texts, PUNCTUATION_TABLE)
        starts, ends, offsets = windows(words.offsets, width)
        ngrams = list_column(
            lengths_to_offsets(ends - starts),
            words.spellings().take(concat_ranges(starts, ends - starts)),
        )
        encoded = pc.binary_join(ngrams, pa.scalar(SEPARATOR)).dictionary_encode()
        return cls(encoded.dictionary, np.asarray(encoded.indices), offsets)


def train_dictionary(wording: list[bytes]) -> bytes:
    """Train a zstandard dictionary on the given windows. Empty input gives a dictionary that matches nothing."""
    sample = b"".join(
        SEPARATOR + window + SEPARATOR + b"\n" for window in wording
    ).ljust(SEGMENT_BYTES, b"\n")
    samples = [sample] * SAMPLE_COPIES
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=FRAGMENT_BYTES, split_point=1.0
    ).as_bytes()


class CompressionComparator:
    """Compares compressed sizes under both dictionaries. Duplicate windows in a batch are compressed only once."""

    def __init__(self, dictionaries: Dictionaries):
        self._compressors = [
            _build_compressor(dictionary) for dictionary in dictionaries
        ]
        probe = bytes(range(32))
        self._shortest = len(
            _build_compressor(probe.ljust(SEGMENT_BYTES)).compress(probe)
        )

    def closeness(self, window_texts: pa.Array) -> np.ndarray:
        """Score each window from near -1 (only in the ordinary dictionary) to near 1 (only in the toxic one).

        A window's distance to a dictionary is its compressed size minus the size of a single-match frame.
        """
        padded = pc.binary_join_element_wise(
            SEPARATOR, window_texts, SEPARATOR, b""
        ).to_numpy(zero_copy_only=False)
        sizes = [
            np.fromiter(map(len, map(compressor.compress, padded)), int, len(padded))
            for compressor in self._compressors
        ]
        toxic_distance, ordinary_distance = np.maximum(
            np.array(sizes) - self._shortest, 0
        )
        return (ordinary_distance - toxic_distance) / (
            ordinary_distance + toxic_distance + 1
        )

    def hits(self, batch: Windows) -> np.ndarray:
        """Count, per text, the windows that score at or above each of the `THRESHOLDS`."""
        buckets = np.searchsorted(
            THRESHOLDS, self.closeness(batch.spellings), side="right"
        )
        shape = len(batch.offsets) - 1, len(THRESHOLDS) + 1
        flat_indices = segment_ids(batch.offsets) * shape[1] + buckets[batch.numbers]
        histogram = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(
            shape
        )
        return histogram[:, :0:-1].cumsum(axis=1)[:, ::-1]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that uses only the dictionary's raw content.

    The dictionary's entropy tables would make the score reflect a text's language rather than its toxicity.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=6,
        search_log=7,
        hash_log=15,
        chain_log=17,
        window_log=18,
    )
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
