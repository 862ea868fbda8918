"""Surface features for text quality filtering. They use no word lists, so they suit any space-delimited language."""

import string

import numpy as np

from matinee.llm.kernels.segments import segment_unique, segment_reduce
from matinee.llm.kernels.words import Words, shingle_sets

PROSE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "prose_mark_share": PROSE_PUNCTUATION.encode(),
    "exclamation_share": b"!?",
    "symbol_share": string.punctuation.encode().translate(
        None, f"{PROSE_PUNCTUATION}!?".encode()
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
SHORT_WORD_BYTES = 3


def text_features(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute all features over each full text. Ratios with a zero denominator are 0."""
    return _byte_features(texts) | _word_features(Words(texts)) | _line_features(texts)


def _byte_features(texts: list[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = counts.sum(axis=1)
    return {
        name: _safe_ratio(counts[:, list(byte_values)].sum(axis=1), n_bytes)
        for name, byte_values in BYTE_CLASSES.items()
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    offsets = words.offsets
    n_words = words.counts
    _, distinct_offsets, frequencies = segment_unique(hashes, offsets)
    n_trigrams = np.diff(shingle_sets(hashes, offsets, 3)[1])
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[offsets] = False
    return {
        "n_words": n_words.astype(float),
        "mean_word_length": _safe_ratio(
            segment_reduce(words.lengths, offsets), n_words
        ),
        "longest_word": segment_reduce(words.lengths, offsets, np.maximum).astype(
            float
        ),
        "short_word_share": _safe_ratio(
            segment_reduce(words.lengths <= SHORT_WORD_BYTES, offsets), n_words
        ),
        "one_byte_word_share": _safe_ratio(
            segment_reduce(words.lengths == 1, offsets), n_words
        ),
        "distinct_word_share": _safe_ratio(np.diff(distinct_offsets), n_words),
        "top_word_share": _safe_ratio(
            segment_reduce(frequencies, distinct_offsets, np.maximum), n_words
        ),
        "echoed_word_share": _safe_ratio(
            segment_reduce(repeats_previous[:-1], offsets), n_words
        ),
        "distinct_trigram_share": _safe_ratio(n_trigrams, n_words - 2),
    }


def _line_features(texts: list[bytes]) -> dict[str, np.ndarray]:
    def compute_line_stats(text: bytes) -> tuple[int, int, int, int]:
        lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        return (
            len(lines),
            len(set(lines)),
            sum(line.endswith(SENTENCE_ENDS) for line in lines),
            len(text),
        )

    n_lines, n_distinct, n_terminated, n_bytes = np.array(
        list(map(compute_line_stats, texts))
    ).T
    return {
        "mean_line_length": _safe_ratio(n_bytes, n_lines),
        "distinct_line_share": _safe_ratio(n_distinct, n_lines),
        "finished_line_share": _safe_ratio(n_terminated, n_lines),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


FEATURES = tuple(text_features([b""]))
