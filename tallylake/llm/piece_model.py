"""Read a SentencePiece ``.model`` file, which is a protocol buffer of pieces and settings."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARK = "▁"

# Protobuf field numbers from the SentencePiece model schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    type: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    character_map: bytes
    adds_dummy_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """A unigram or BPE model with byte fallback. Features that would be ignored are refused."""
        fields = list(_iter_fields(content))
        pieces = tuple(
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        )
        trainer, normalizer, denormalizer = (
            dict(
                _iter_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        types = {piece.type for piece in pieces}
        unsupported = {
            "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "a denormaliser": denormalizer.get(_CHARACTER_MAP),
            "user-defined or unused pieces": types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"Cannot compile a model with {', '.join(found)}")
        return cls(
            pieces,
            model_type == _BPE,
            normalizer.get(_CHARACTER_MAP, b""),
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            bool(normalizer.get(_SQUEEZE_SPACES, True)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_TYPE, PieceType.NORMAL))
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an int for varints, otherwise raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value |= (message[offset] & 127) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
