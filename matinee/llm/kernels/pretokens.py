"""Pre-tokenisation: split texts at boundaries no piece crosses, so each distinct word in a batch is tokenised once."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.kernels.segments import binary_column, list_column
from matinee.llm.kernels.words import SPACE
from matinee.llm.piece_model import SPACE_MARK


class PairTable:
    """A hash index over a fixed list of integer pairs."""

    def __init__(self, pairs: Iterable[tuple[int, int]]):
        self._index = pd.Index(
            [left << 32 | right for left, right in pairs], dtype=np.int64
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the position of each pair in the list, or -1 if it is absent."""
        return self._index.get_indexer(left.astype(np.int64) << 32 | right)


class Pretokens(NamedTuple):
    """Dictionary-encoded words. The word IDs of text `t` are `uses[text_offsets[t] : text_offsets[t + 1]]`.

    `characters` holds the code points of the distinct words, each with its leading space marks. `word_offsets` splits
    them into words, and `part_offsets` also splits between any two characters that are never adjacent in a piece.
    """

    uses: np.ndarray
    text_offsets: np.ndarray
    characters: np.ndarray
    word_offsets: np.ndarray
    part_offsets: np.ndarray


def neighbouring_characters(pieces: Iterable[str]) -> PairTable:
    return PairTable({pair for piece in pieces for pair in pairwise(map(ord, piece))})


def pretokenise(texts: list[bytes], char_bigrams: PairTable) -> Pretokens:
    """Split texts into pre-tokens, prepending a space to each non-empty text. Texts must be valid UTF-8."""
    prefixed = [
        b" " + text.replace(SPACE_MARK.encode(), b" ") if text else b""
        for text in texts
    ]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_starts = lengths_to_offsets(list(map(len, prefixed)))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start)
    words = binary_column(word_starts, data).dictionary_encode()

    distinct = words.dictionary.view(pa.string())
    joined = (
        pc.binary_join(list_column([0, len(distinct)], distinct), "")[0]
        .as_py()
        .replace(" ", SPACE_MARK)
    )
    characters = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    word_offsets = lengths_to_offsets(np.asarray(pc.utf8_length(distinct)))
    is_part_start = np.zeros(len(characters) + 1, bool)
    is_part_start[1:-1] = char_bigrams.find(characters[:-1], characters[1:]) < 0
    is_part_start[word_offsets] = True
    text_offsets = np.searchsorted(word_starts, text_starts)
    return Pretokens(
        np.asarray(words.indices),
        text_offsets,
        characters,
        word_offsets,
        np.flatnonzero(is_part_start),
    )


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
