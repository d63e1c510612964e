"""Parse the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Protobuf field numbers, one line per message type.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACE = 4


@dataclass(frozen=True)
class SentencePieceModel:
    """Vocabulary of a BPE model with byte fallback, indexed by token ID."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    unknown_text: str
    adds_space: bool

    @classmethod
    def read(cls, path: str) -> SentencePieceModel:
        """Load a local model file, raising `ValueError` if it needs unsupported encoding rules."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_fields(dict(fields).get(_TRAINER, b"")))
        normaliser_spec = dict(_fields(dict(fields).get(_NORMALISER, b"")))
        model = cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(_KIND, NORMAL) for entry in entries),
            begin_id=trainer_spec.get(_BEGIN_ID, 1),
            end_id=trainer_spec.get(_END_ID, 2),
            unknown_text=trainer_spec.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
            adds_space=bool(normaliser_spec.get(_ADDS_SPACE, True)),
        )
        if trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or trainer_spec.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                f"{path} is not a merge-type model whose pieces start with the space"
            )
        if normaliser_spec.get(_CHARACTER_MAP) or normaliser_spec.get(
            _SQUEEZES_SPACE, True
        ):
            raise ValueError(f"{path} normalises text, which is not supported")
        if model.kinds.count(BYTE) != 256 or set(model.kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                f"{path} lacks byte fallback, or has user-defined or unused pieces"
            )
        return model

    def byte_of(self, token_id: int) -> int:
        """Return the byte value of a byte-fallback piece such as `<0x0A>`."""
        return int(self.pieces[token_id].strip("<>"), 16)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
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
