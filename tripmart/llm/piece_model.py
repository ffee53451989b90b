"""Parse SentencePiece model files."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# Constants from the SentencePiece protobuf schema: enum values for piece type and model type, then field
# numbers of the model, piece, trainer spec and normaliser spec messages.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_FIXED_WIDTHS = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A vocabulary in id order. Scores are merge priorities if ``merges`` is true (BPE), else log probabilities."""

    pieces: list[Piece]
    unknown_id: int
    merges: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    byte_fallback: bool
    character_map: bytes

    def verbatim_pattern(self) -> re.Pattern[str] | None:
        """Return a regex capturing the longest user-defined piece, if any. These are never normalised or merged."""
        texts = sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )
        return re.compile(f"({'|'.join(map(re.escape, texts))})") if texts else None


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read(_FIXED_WIDTHS.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    return Piece(
        fields[_TEXT].decode(),
        *struct.unpack("<f", fields.get(_SCORE, bytes(4))),
        fields.get(_KIND, NORMAL),
    )


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model that marks word starts. Raise ``ValueError`` for models that would encode incorrectly."""
    fields = list(_fields(Path(path).read_bytes()))
    pieces = [
        _parse_piece(message)
        for field_number, message in fields
        if field_number == _PIECE
    ]
    # Protobuf merges repeated occurrences of an embedded message, with later values overriding earlier ones.
    trainer_spec, normaliser_spec = (
        dict(
            _fields(
                b"".join(
                    message
                    for field_number, message in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALISER)
    )
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    unsupported = {
        "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
        "unescaped or trailing spaces": trainer_spec.get(_SPACE_AS_SUFFIX)
        or not normaliser_spec.get(_ESCAPE_SPACES, True),
        "unused pieces": any(piece.kind == UNUSED for piece in pieces),
        "pieces with a run of unescaped spaces": any(
            "  " in piece.text for piece in pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} has {' and '.join(reasons)}")
    return PieceModel(
        pieces,
        unknown_id=[piece.kind for piece in pieces].index(UNKNOWN),
        merges=model_type == _BPE,
        dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
        character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
    )
