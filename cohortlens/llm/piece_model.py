"""Minimal protobuf parser for SentencePiece model files, covering only the fields needed here."""

from collections.abc import Iterator
from dataclasses import dataclass

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Field numbers in the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _KIND = 1, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BYTE_PAIR_MODEL = 2

_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and normalisation settings of a BPE model with byte fallback."""

    pieces: list[bytes]
    kinds: list[int]
    unknown_surface: bytes
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialised model, raising `ValueError` if its type or settings are unsupported."""
        fields = list(_iter_proto_fields(model_proto))
        pieces = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_proto_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        if trainer.get(_MODEL_TYPE) != _BYTE_PAIR_MODEL or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("only byte-pair models with byte fallback are supported")
        uses_space_prefix = normalizer.get(_ESCAPE_SPACES, True) and not trainer.get(
            _SPACE_AS_SUFFIX
        )
        if (
            USER_DEFINED in kinds
            or denormalizer.get(_CHARACTER_MAP)
            or not uses_space_prefix
        ):
            raise ValueError(
                "the model must mark leading spaces, and have no user-defined symbols or denormaliser"
            )
        return cls(
            [piece[_TEXT] for piece in pieces],
            kinds,
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            normalizer.get(_CHARACTER_MAP, b""),
            bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
        )


def with_normalization(
    model_proto: bytes,
    character_map: bytes = b"",
    add_dummy_prefix: bool = False,
    remove_extra_spaces: bool = False,
) -> bytes:
    """Return the serialised model with its normalisation settings overridden. The defaults disable normalisation.

    Appending the settings is enough because protobuf uses the last value of a field.
    """
    flags = bytes(
        [
            _ADD_DUMMY_PREFIX << 3,
            add_dummy_prefix,
            _REMOVE_EXTRA_SPACES << 3,
            remove_extra_spaces,
        ]
    )
    return model_proto + _encode_length_delimited(
        _NORMALIZER, _encode_length_delimited(_CHARACTER_MAP, character_map) + flags
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == _DELIMITED
                else (_FIXED_WIRE_TYPE_BYTES[tag & 7], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _encode_length_delimited(field_number: int, value: bytes) -> bytes:
    header = [field_number << 3 | _DELIMITED]
    length = len(value)
    while length >= 0x80:
        header.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes([*header, length]) + value
