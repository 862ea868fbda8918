"""Parser for SentencePiece model files."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "piece_bpe_32k.model"

# The marker that represents a space inside a piece.
SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES = 1
TRAINER = 2
NORMALISER = 3
DENORMALISER = 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
MARK_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary: the text, score and kind of each piece, indexed by id."""

    model_type: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unknown_surface: str

    def normal_ids(self) -> dict[str, int]:
        """Map each normal piece to its id, excluding byte pieces and special tokens."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }

    def byte_ids(self) -> list[int]:
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == BYTE
        }
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_FILE` in the directory given by `TOKENIZER_DIR_ENV_VAR`.

    Only the calling process reads the file. Supports the lossless configuration used by language models: no text
    normalisation, a dummy space prefix, no pieces that span words, and byte fallback for unknown characters.
    """
    fields = list(
        _fields(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
            ).read_bytes()
        )
    )
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == PIECES
    ]
    trainer, normaliser, denormaliser = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (TRAINER, NORMALISER, DENORMALISER)
    )
    model = PieceModel(
        trainer.get(MODEL_TYPE, UNIGRAM),
        [entry[TEXT].decode() for entry in entries],
        [struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries],
        [entry.get(KIND, NORMAL) for entry in entries],
        trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
    unsupported = {
        "is neither BPE nor unigram": model.model_type not in (UNIGRAM, BPE),
        "maps characters": normaliser.get(CHARACTER_MAP)
        or denormaliser.get(CHARACTER_MAP),
        "removes spaces": normaliser.get(SQUEEZE_SPACES, True),
        "puts no space before a text": not normaliser.get(DUMMY_PREFIX, True),
        "does not mark spaces": not normaliser.get(MARK_SPACES, True),
        "puts space marks last": trainer.get(SPACE_AS_SUFFIX),
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "has user-defined or unused pieces": set(model.kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces that span words": any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.normal_ids()
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"This SentencePiece model is not supported: it {', '.join(reasons)}."
        )
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
