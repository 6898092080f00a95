"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers of the model file's protobuf messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model."""

    pieces: list[Piece]
    by_merges: bool
    dummy_prefix: bool
    collapse_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model with byte fallback, rejecting unsupported features."""
        fields = list(_fields(content))
        trainer = dict(_fields(dict(fields).get(_TRAINER, b"")))
        normalizer = dict(_fields(dict(fields).get(_NORMALIZER, b"")))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for number, value in fields
            if number == _PIECES
        ]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = {piece.kind for piece in pieces}
        unsupported = {
            "a word or character model": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "a character map": normalizer.get(_CHARACTER_MAP),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & piece_types,
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"unsupported SentencePiece model: {', '.join(found)}")
        return cls(
            pieces,
            by_merges=model_type == _BPE,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            collapse_spaces=bool(normalizer.get(_COLLAPSE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            fixed_size = _WIRE_TYPE_SIZES.get(wire_type)
            size, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
