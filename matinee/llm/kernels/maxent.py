"""Numeric kernels for a hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

Tokens are sorted lexicographically and mapped to `width ** 2` *outputs*: one per very frequent token, and one per
bucket of rarer tokens between two of those. Every `width` consecutive outputs form a *class*. One softmax predicts the
next token's class and a second predicts its output, so a token needs `2 * width` logits regardless of vocabulary size.
"""

import math
from collections.abc import Iterator

import numpy as np

from matinee.kernels.arrays import GOLDEN_GAMMA, MIX_MULTIPLIERS, find_positions, mix64
from matinee.llm.kernels.segments import segment_ids, segment_reduce
from matinee.llm.kernels.words import Words

# Feature templates as (source, token lags): bigram, trigram and skip-gram features over words, and similar features
# over their outputs, which remain informative for rare words.
TEMPLATES = (
    ("word", (1,)),
    ("word", (1, 2)),
    ("word", (2,)),
    ("output", (1,)),
    ("output", (2,)),
    ("output", (3,)),
)
START_OF_TEXT_HASH = GOLDEN_GAMMA
TOKENS_PER_BATCH = 1 << 12
END_OUTPUT = 0


class OutputVocabulary:
    """Maps the `i`-th sorted `frequent` token to output `2i + 2`, and the rare-token buckets around it to odd outputs.

    Frequent tokens are matched by a hash of all their bytes. Prefixes are only used to assign rare tokens to buckets;
    within a bucket, tokens are distinguished by their own counts.
    """

    def __init__(self, frequent: list[bytes]):
        self.frequent = sorted(frequent)
        words = Words(self.frequent)
        self._beginnings = words.heads().byteswap()
        self._by_hash = np.argsort(words.hashes())
        self._hashes = words.hashes()[self._by_hash]

    def of(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the output ID of each word, given the words' `hashes`."""
        positions = find_positions(self._hashes, hashes)
        outputs = 2 * np.append(self._by_hash, 0)[positions] + 2
        rare_indices = np.flatnonzero(positions < 0)
        outputs[rare_indices] = (
            2
            * np.searchsorted(
                self._beginnings, words.heads()[rare_indices].byteswap(), "right"
            )
            + 1
        )
        return outputs


def unigram_biases(masses: np.ndarray) -> np.ndarray:
    """Compute softmax biases that make each output's probability proportional to its entry in `masses`.

    The first row holds the class biases, followed by one row of output biases per class.
    """
    by_class = masses.reshape(math.isqrt(len(masses)), -1)
    rows = np.vstack([by_class.sum(axis=1), by_class])
    return np.log(rows / rows.sum(axis=1, keepdims=True)).astype(np.float32)


class Contexts:
    """The output ID and hashed features of every token in a batch of texts, including end-of-text tokens.

    `weights` has one table per template. A feature's row in that table scores the classes, and the next `width` rows
    score the outputs within each class.
    """

    def __init__(
        self,
        words: Words,
        vocabulary: OutputVocabulary,
        biases: np.ndarray,
        weights: np.ndarray,
    ):
        text_ends = words.offsets[1:]
        hashes = words.hashes()
        self._width = weights.shape[2]
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.outputs = np.insert(vocabulary.of(words, hashes), text_ends, END_OUTPUT)
        self._biases, self._weights, self._n_rows = (
            biases,
            weights.reshape(-1, self._width),
            weights.shape[1],
        )
        self._table_starts = self._n_rows * np.arange(len(TEMPLATES))[:, None]

        sources = {
            "word": np.insert(hashes, text_ends, 0),
            "output": self.outputs.view(np.uint64),
        }
        self._features = np.empty((len(TEMPLATES), len(self.outputs)), np.int32)
        for template_index, (source, lags) in enumerate(TEMPLATES):
            feature_hashes = np.zeros(len(self.outputs), np.uint64)
            for lag in lags:
                feature_hashes += self._earlier(sources[source], lag)
                feature_hashes *= MIX_MULTIPLIERS[0]
            self._features[template_index] = feature_hashes >> (
                65 - self._n_rows.bit_length()
            )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each text's output sequence."""
        log_probs = np.zeros(len(self.outputs))
        for batch, _, _, exp_logits, targets in self._softmaxes():
            log_probs[batch] += np.log(
                exp_logits[np.arange(len(exp_logits)), targets]
                / np.einsum("ij->i", exp_logits),
                dtype=np.float64,
            )
        return segment_reduce(log_probs, self.offsets)

    def tally(self, feature_counts: np.ndarray, seeds: np.ndarray) -> None:
        """Accumulate per-weight counts for observed tokens in `feature_counts[0]` and for model samples in `[1]`.

        The difference is an unbiased estimate of the log-likelihood gradient that touches two weights per feature
        instead of `width`. Sampling is seeded per text, so it is deterministic across partitionings and retries.
        """
        text_ids = segment_ids(self.offsets)
        random_bits = mix64(
            seeds.view(np.uint64)[text_ids]
            + (np.arange(len(text_ids)) - self.offsets[text_ids]).view(np.uint64)
            * GOLDEN_GAMMA
        )
        draws = random_bits.view(np.uint32).reshape(-1, 2)
        flat_counts = feature_counts.reshape(2, -1)
        cumsum_matrix = np.triu(np.ones((self._width, self._width), np.float32))
        for batch, level, rows, exp_logits, targets in self._softmaxes():
            cumulative = exp_logits @ cumsum_matrix
            thresholds = cumulative[:, -1] * (
                draws[batch, level].astype(np.float32) * np.float32(2.0**-32)
            )
            for counts, columns in zip(
                flat_counts,
                (targets, (cumulative >= thresholds[:, None]).argmax(axis=1)),
            ):
                np.add.at(
                    counts, (rows * self._width + columns).ravel(), counts.dtype.type(1)
                )

    def _softmaxes(
        self,
    ) -> Iterator[tuple[slice, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (token slice, level, weight rows, unnormalised probabilities, targets) per batch and softmax level."""
        for start in range(0, len(self.outputs), TOKENS_PER_BATCH):
            batch = slice(start, start + TOKENS_PER_BATCH)
            classes, within_class = np.divmod(self.outputs[batch], self._width)
            for level, (softmax_ids, targets) in enumerate(
                [(np.zeros_like(classes), classes), (classes + 1, within_class)]
            ):
                rows = (
                    self._features[:, batch] + softmax_ids & self._n_rows - 1
                ) + self._table_starts
                logits = self._biases.take(softmax_ids, axis=0)
                for feature_rows in rows:
                    logits += self._weights.take(feature_rows, axis=0)
                yield batch, level, rows, np.exp(logits, out=logits), targets

    def _earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        lagged = np.roll(values, lag)
        for position in range(lag):
            lagged[np.minimum(self.offsets[:-1] + position, self.offsets[1:] - 1)] = (
                START_OF_TEXT_HASH
            )
        return lagged
