"""An FM-index over a sequence of word IDs (Ferragina and Manzini, 2000), with batched phrase search."""

import numpy as np

from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.kernels.segments import concat_ranges

# Sentinel that terminates the sequence and left-pads phrases. Never used as a word ID.
END = 0
SAMPLE_INTERVAL = 16


class FMIndex:
    """The Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled at multiples of `SAMPLE_INTERVAL`.

    The tree is stored level by level and splits on the least significant bit first. This keeps its leaves sorted, so
    descending with a symbol maps a row to the count of smaller symbols plus that symbol's rank (the LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, END)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._size, self._levels = len(symbols), []
        bwt = symbols.astype(np.min_scalar_type(symbols.max()))[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence of each row of `phrases`."""
        phrase_ids, low, high = self._backward_search(phrases)
        return np.repeat(phrase_ids, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _backward_search(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        active_ids = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols, next_bounds = column[active_ids], bounds
            for level, bits in enumerate(self._levels):
                next_bounds = bits.descend(next_bounds, symbols & (1 << level) != 0)
            bounds = np.where(symbols == END, bounds, next_bounds)
            has_match = (bounds[0] < bounds[1]) & (symbols >> len(self._levels) == 0)
            active_ids = active_ids[has_match]
            bounds = bounds[:, has_match]
        return active_ids, *bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying the LF mapping until each reaches a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for bits in self._levels:
                rows = bits.descend(rows, bits.get(rows))
        return positions


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 16 - len(packed) % 8)).view(np.uint64)
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self._n_zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1 != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        prefix_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & prefix_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, which stores this level's zeros followed by its ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self._n_zeros + n_ones, positions - n_ones)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `END` must occur exactly once, as the last symbol.

    The first sort compares as many symbols as fit in an int64 key. Later passes re-sort only the tied suffixes.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    slots = np.arange(size)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    keys = np.sort(keys << position_bits | slots)
    order = keys & ((1 << position_bits) - 1)
    keys = keys >> position_bits
    rank = np.empty(size, np.int64)
    suffixes = order
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        slots = slots.compress(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(slots):
            return order
        suffixes = order[slots]
        keys = rank[suffixes] << position_bits | rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        keys = keys[key_order]
        prefix_length = prefix_length * 2
