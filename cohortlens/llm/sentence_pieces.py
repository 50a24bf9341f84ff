"""SentencePiece encoding and decoding, with byte offsets that align each piece to the original text."""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    cache_per_worker,
    record,
    iter_slices,
    unpack_binary,
    with_struct_fields,
)
from cohortlens.llm.fragments import FragmentEncoder, flatten_id_lists
from cohortlens.llm.normalizer import (
    ESCAPED_BYTE,
    REPLACEMENT,
    SPACE_MARK,
    CharacterMap,
    Normalizer,
)
from cohortlens.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    PieceModel,
    with_normalization,
)

_ENCODED_SCHEMA = "ids array<int>, byte_offsets array<int>"
_IDS_PER_SLICE = 2**19


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `ids` and `byte_offsets`. The ids exactly match SentencePiece's output for the full text, without BOS or EOS.

    Piece i covers the UTF-8 bytes of the original text from `byte_offsets[i]` up to `byte_offsets[i + 1]`, regardless
    of normalisation. If a character produces several pieces, the last covers its bytes and the others are empty spans.
    Null or empty text yields no ids and a single offset of 0. Rows are encoded independently, with no deduplication or
    shuffle. Existing columns with these names are replaced. Empty input gives empty output.
    Executors don't need the model file.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, PieceEncoder, _read_model(model_file)
    )
    return with_struct_fields(
        docs,
        map_text_batches(
            "text", lambda texts: get_encoder()(texts), f"struct<{_ENCODED_SCHEMA}>"
        ),
    )


def decode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add or replace `decoded`, the text that SentencePiece decodes from the `ids` column.

    A null list decodes to an empty string, and null ids are skipped. Out-of-vocabulary ids map to the unknown piece.
    """
    get_decoder = cache_per_worker(
        docs.sparkSession, PieceDecoder, _read_model(model_file)
    )

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in iter_slices(ids.offsets.to_numpy(), _IDS_PER_SLICE):
                yield get_decoder()(ids[row_slice])

    return docs.withColumn("decoded", decode_batches("ids"))


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` in one pass to show where the model's tokenisation is lossy."""
    model_proto = _read_model(model_file)
    get_encoder, get_decoder = (
        cache_per_worker(docs.sparkSession, codec, model_proto)
        for codec in (PieceEncoder, PieceDecoder)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, byte_offsets = get_encoder()(texts).flatten()
        return record(ids=ids, byte_offsets=byte_offsets, decoded=get_decoder()(ids))

    return with_struct_fields(
        docs,
        map_text_batches(
            "text", encode_and_decode, f"struct<{_ENCODED_SCHEMA}, decoded string>"
        ),
    )


class PieceEncoder:
    """Normalises texts, encodes each distinct fragment with SentencePiece, and maps pieces to source byte offsets."""

    def __init__(self, model_proto: bytes):
        model = PieceModel.parse(model_proto)
        character_map = CharacterMap(model.character_map)
        self._normalize = Normalizer(
            character_map, model.add_dummy_prefix, model.remove_extra_spaces
        )
        processor = SentencePieceProcessor(model_proto=with_normalization(model_proto))
        self._fragments = FragmentEncoder(
            lambda fragments: flatten_id_lists(
                processor.encode(fragments, num_threads=1)
            )
        )

        surfaces = _surfaces(model)
        self._piece_bytes = np.array([len(surface) for surface in surfaces], np.int32)
        # BPE cannot merge across a character boundary if no piece contains the byte pair that spans it.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for surface in surfaces for pair in pairwise(surface)}:
            self._separable[pair] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized, alignments = zip(*map(self._normalize, texts.to_pylist()))
        data = np.concatenate(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        can_split_after = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids, offsets = self._fragments.encode(data, text_offsets, can_split_after)

        piece_offsets = lengths_to_offsets(self._piece_bytes[ids])
        per_text = zip(alignments, pairwise(offsets))
        source_offsets = [
            alignment[piece_offsets[start : end + 1] - piece_offsets[start]]
            for alignment, (start, end) in per_text
        ]
        byte_offsets = to_list_array(
            np.concatenate(source_offsets), offsets + np.arange(len(offsets))
        )
        return record(ids=to_list_array(ids, offsets), byte_offsets=byte_offsets)


class PieceDecoder:
    """Concatenates the bytes of each piece and strips the dummy prefix space added during encoding."""

    def __init__(self, model_proto: bytes):
        self._model = PieceModel.parse(model_proto)
        self._surfaces = _surfaces(self._model)
        self._table = pa.array(self._surfaces, pa.large_binary())
        self._is_control = np.array(self._model.kinds) == CONTROL

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = values.drop_null().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)),
            ids,
            self._model.kinds.index(UNKNOWN),
        )
        data, piece_offsets = unpack_binary(self._table.take(ids))
        control_idx = np.flatnonzero(self._is_control[ids])

        texts = []
        for (start, end), row_control_idx in zip(
            pairwise(offsets),
            np.split(control_idx, np.searchsorted(control_idx, offsets[1:-1])),
        ):
            # Split at control pieces so that bytes on either side never combine into one character.
            split_offsets = piece_offsets[[start, *row_control_idx, end]]
            text = "".join(
                _decode_utf8(data[lo:hi].tobytes())
                for lo, hi in pairwise(split_offsets)
            )
            texts.append(text[self._added_spaces(ids[start:end]) :])
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        model, n_spaces = self._model, 0
        for piece_id in (
            ids if model.add_dummy_prefix or model.remove_extra_spaces else ()
        ):
            if model.kinds[piece_id] == CONTROL:
                continue
            if model.kinds[piece_id] not in (NORMAL, UNUSED) or not self._surfaces[
                piece_id
            ].startswith(b" "):
                break
            n_spaces += 1
            if not model.remove_extra_spaces or self._surfaces[piece_id] != b" ":
                break
        return n_spaces


def _read_model(model_file: str) -> bytes:
    model_proto = Path(model_file).read_bytes()
    PieceModel.parse(model_proto)
    return model_proto


def _surfaces(model: PieceModel) -> list[bytes]:
    """Return the surface form of each token id as bytes. Byte-fallback pieces have names like <0x41>."""
    overrides = {CONTROL: b"", UNKNOWN: model.unknown_surface}
    return [
        (
            bytes([int(piece[1:-1], 16)])
            if kind == BYTE
            else overrides.get(kind, piece.replace(SPACE_MARK, b" "))
        )
        for piece, kind in zip(model.pieces, model.kinds)
    ]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each malformed byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE.sub(
            REPLACEMENT.decode(), data.decode(errors="surrogateescape")
        )
