"""Vectorised SentencePiece byte-pair encoding (BPE). Each round applies the next merge to every word in a batch."""

import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import lengths_to_offsets, unnest
from matinee.llm.kernels.pretokens import (
    PairTable,
    neighbouring_characters,
    pretokenise,
    utf8_lengths,
)
from matinee.llm.kernels.segments import list_column, concat_ranges
from matinee.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# Sentinel for a position whose symbol has been merged into the preceding one.
EMPTY_SLOT = -1
NO_MERGE = 2**31 - 1
# Each merge in a word takes one round, so longer words are encoded in segments of this length.
SEGMENT_LENGTH = 256

INVALID_BYTE = re.compile("[\udc80-\udcff]")


class Encoder:
    """BPE encoder. A symbol is a piece ID or, for an out-of-vocabulary character, code point plus vocabulary size."""

    def __init__(self, model: PieceModel):
        if model.model_type != BPE:
            raise ValueError("Encoding by merges needs a BPE model.")
        ids = model.normal_ids()
        self._n_pieces = len(model.pieces)
        symbols = {
            character: self._n_pieces + ord(character)
            for piece in ids
            for character in piece
        } | ids
        merges = {
            (symbols[piece[:split]], symbols[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = PairTable(merges)
        self._merged = np.fromiter(merges.values(), np.int32)
        # Equal scores share a rank. The last entry is the sentinel for pairs that are not in the table.
        ranks = np.unique(-np.array(model.scores)[self._merged], return_inverse=True)[1]
        self._ranks = np.append(ranks, NO_MERGE) << 32
        self._single = np.array(
            [
                (ord(piece), piece_id)
                for piece, piece_id in ids.items()
                if len(piece) == 1
            ]
        ).T
        self._neighbours = neighbouring_characters(ids)
        self._byte_ids = np.array(model.byte_ids())

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text as a list of piece IDs."""
        words = pretokenise(texts, self._neighbours)
        char_to_symbol = self._n_pieces + np.arange(
            words.characters.max(initial=self._single[0].max()) + 1, dtype=np.int32
        )
        char_to_symbol[self._single[0]] = self._single[1]
        symbols = char_to_symbol[words.characters]
        starts = words.part_offsets[:-1]
        lengths = np.diff(words.part_offsets)

        is_long = lengths > SEGMENT_LENGTH
        merged = self._merge_rounds(symbols, starts[~is_long], lengths[~is_long])
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            merged[start:end] = self._merge_in_stretches(symbols[start:end])

        ids, id_offsets = self._with_byte_fallback(merged)
        word_offsets = id_offsets[words.word_offsets]
        counts = np.diff(word_offsets)[words.uses]
        return list_column(
            lengths_to_offsets(counts)[words.text_offsets],
            ids[concat_ranges(word_offsets[words.uses], counts)],
        )

    def _merge_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the words' fully merged symbols, each at its first character's position; `EMPTY_SLOT` elsewhere."""
        result = np.full(len(symbols), EMPTY_SLOT, np.int32)
        positions = concat_ranges(starts, lengths)
        symbols = symbols[positions]
        offsets = lengths_to_offsets(lengths)
        ranks = self._ranks[self._pairs.find(symbols, np.roll(symbols, -1))]
        while len(lengths):
            ranks[offsets[1:] - 1] = self._ranks[-1]
            # Pack the position into the low bits so the minimum is the leftmost pair with the best rank.
            best = np.minimum.reduceat(ranks | np.arange(len(ranks)), offsets[:-1])
            has_merge = best < self._ranks[-1]
            left = best[has_merge] & 0xFFFFFFFF
            symbols[left] = self._merged[
                self._pairs.find(symbols[left], symbols[left + 1])
            ]

            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            index_in_word = left - offsets[:-1][has_merge]
            lengths = lengths[has_merge] - 1
            offsets = lengths_to_offsets(lengths)

            changed = np.concatenate(
                [offsets[:-1] + index_in_word - 1, offsets[:-1] + index_in_word]
            )
            ranks[changed] = self._ranks[
                self._pairs.find(symbols[changed], symbols[changed + 1 - len(symbols)])
            ]
        return result

    def _merge_in_stretches(self, symbols: np.ndarray) -> np.ndarray:
        """Like `_merge_rounds`, but merge a single long word segment by segment in linear time.

        A piece sequence is a word's encoding if and only if every adjacent pair re-encodes to itself. The last few
        pieces are therefore re-encoded with the next segment. If the first is unchanged, all earlier pieces stay valid.
        """

        @lru_cache
        def encode_segment(segment: bytes) -> np.ndarray:
            segment_symbols = np.frombuffer(segment, np.int32)
            return self._merge_rounds(
                segment_symbols, np.array([0]), np.array([len(segment_symbols)])
            )

        result = np.full(len(symbols), EMPTY_SLOT, np.int32)
        piece_starts = [0]
        for end in range(SEGMENT_LENGTH, len(symbols) + SEGMENT_LENGTH, SEGMENT_LENGTH):
            lookback = 4
            while True:
                n_stable = max(len(piece_starts) - lookback, 0)
                start = piece_starts[n_stable]
                reencoded = encode_segment(symbols[start:end].tobytes())
                if not n_stable or reencoded[0] == result[start]:
                    break
                lookback *= 2
            result[start:end] = reencoded
            piece_starts[n_stable:] = (
                start + np.flatnonzero(reencoded != EMPTY_SLOT)
            ).tolist()
        return result

    def _with_byte_fallback(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return piece IDs and per-symbol offsets, expanding out-of-vocabulary characters into UTF-8 byte pieces."""
        is_oov = symbols >= self._n_pieces
        oov_code_points = symbols[is_oov] - self._n_pieces
        counts = (symbols != EMPTY_SLOT).astype(np.int64)
        counts[is_oov] = utf8_lengths(oov_code_points)
        ids = np.repeat(symbols, counts)
        ids[ids >= self._n_pieces] = self._byte_ids[
            np.frombuffer(oov_code_points.tobytes().decode("utf-32-le").encode(), "u1")
        ]
        return ids, lengths_to_offsets(counts)


class Decoder:
    """Decodes piece IDs to text. A text's first piece uses a second lookup table that omits the dummy prefix space."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return {
                NORMAL: piece.replace(SPACE_MARK, " "),
                UNKNOWN: model.unknown_surface,
                CONTROL: "",
            }[kind].encode()

        leading_pieces = [piece.removeprefix(SPACE_MARK) for piece in model.pieces]
        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces + leading_pieces, model.kinds * 2),
            pa.binary(),
        )
        self._is_control = np.array(model.kinds) == CONTROL
        self._unknown = model.kinds.index(UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each ID list. Null lists become empty strings; null or out-of-range IDs map to the unknown piece."""
        n_pieces, (offsets, ids) = len(self._is_control), unnest(id_lists)
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._unknown).astype(
            np.int32, copy=False
        )
        control_positions = np.flatnonzero(self._is_control[ids])
        surface_indices = ids.copy()
        surface_indices[offsets[:-1][np.diff(offsets) > 0]] += n_pieces
        texts = list(
            map(
                _decode_utf8,
                pc.binary_join(
                    list_column(offsets, self._surfaces.take(surface_indices)), b""
                ).to_pylist(),
            )
        )
        for row in np.unique(np.searchsorted(offsets, control_positions, "right") - 1):
            texts[row] = self._decode_between_controls(
                ids[offsets[row] : offsets[row + 1]]
            )
        return pa.array(texts, pa.string())

    def _decode_between_controls(self, ids: np.ndarray) -> str:
        """Decode each run between control pieces separately. They emit no text, but a character cannot span one."""
        runs = [
            list(run)
            for is_control, run in groupby(ids, self._is_control.__getitem__)
            if not is_control
        ]
        if runs:
            runs[0][0] += len(self._is_control)
        return "".join(
            _decode_utf8(b"".join(self._surfaces.take(run).to_pylist())) for run in runs
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))
