"""Parse a SentencePiece model file into its pieces, scores and text normalization settings."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

import sentencepiece

SPACE_MARK = "▁"


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Field numbers and model types from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. `pieces`, `scores` and `kinds` are indexed by id, and pieces use plain spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: str
    rewrites: dict[str, str]
    adds_leading_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise `ValueError` if its encoding cannot be reproduced exactly."""
        fields = _fields(data)
        entries = [_parse_singular_fields(entry) for entry in fields[_PIECES]]
        trainer_spec, normalizer_spec = (
            _parse_singular_fields(b"".join(fields[number]))
            for number in (_TRAINER, _NORMALISER)
        )
        kinds = [entry.get(_KIND, int(PieceKind.NORMAL)) for entry in entries]
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if {PieceKind.USER_DEFINED, PieceKind.UNUSED} & set(kinds):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _MARK_SPACES, True
        ):
            raise ValueError(
                "Only models that mark the space before a word are supported."
            )
        has_rules = normalizer_spec.get(_CHARACTER_MAP)
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            rewrites=(
                dict(
                    sentencepiece.SentencePieceNormalizer(model_proto=data).decompile()
                )
                if has_rules
                else {}
            ),
            adds_leading_space=bool(normalizer_spec.get(_LEADING_SPACE, True)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def ids_of(self, kind: PieceKind) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: ints for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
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
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {number: values[-1] for number, values in _fields(message).items()}


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
