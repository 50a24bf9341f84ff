"""Test token ids, source offsets and decoded texts against the sentencepiece library."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.piece_model import with_normalization
from cohortlens.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    round_trip,
)
from cohortlens.llm.tables import SENTENCE_PIECE_MODEL, tokenizer_path
from cohortlens.sources.records import from_records
from tests.llm.corpora import corpus, make_edge_case_rows, collect_tuples

MODEL_PATH = tokenizer_path(SENTENCE_PIECE_MODEL)

# None is the unmodified model. The rest use the library's character maps: (map, dummy prefix, remove extra spaces).
NORMALIZER_VARIANTS = [
    None,
    ("nmt_nfkc_cf", True, True),
    ("nfkc", False, False),
    ("nmt_nfkc", False, True),
]
TEXT_FRAGMENTS = [*"aeT .9\n\t\x00\x01 ́̈​　¨ﬁ①㍿ｶﾞ▁�ßİ漢😀각", "  ", "the", "ﷺ"]

# The unknown and control pieces, single bytes, runs of spaces, and pieces with and without a leading space.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 68, 172, 198, 229, 259, 28705, 272, 262]


@cache
def codecs(variant):
    serialized = Path(MODEL_PATH).read_bytes()
    if variant:
        charsmap_path = (
            Path(sentencepiece.__file__).parent / "package_data" / f"{variant[0]}.bin"
        )
        serialized = with_normalization(
            serialized, charsmap_path.read_bytes(), *variant[1:]
        )
    reference = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    return reference, PieceEncoder(serialized), PieceDecoder(serialized)


@pytest.mark.parametrize("variant", NORMALIZER_VARIANTS)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_ids_and_source_spans_match_sentencepiece(variant, texts):
    reference, encoder, _ = codecs(variant)
    for text, actual in zip(
        texts,
        encoder(pa.array([text.encode() for text in texts], pa.binary())).to_pylist(),
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == reference.encode(text)
        assert list(pairwise(actual["byte_offsets"])) == list(
            map(tuple, expected["offsets"])
        )


@pytest.mark.parametrize("variant", NORMALIZER_VARIANTS[:2])
@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=12))
def test_invalid_utf8_bytes_are_replaced_individually(variant, text):
    reference, encoder, _ = codecs(variant)
    assert encoder(pa.array([text], pa.binary())).to_pylist()[0][
        "ids"
    ] == reference.encode(text)


@pytest.mark.parametrize("variant", NORMALIZER_VARIANTS)
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS), max_size=7), min_size=1))
def test_decoding_matches_sentencepiece(variant, id_lists):
    reference, _, decoder = codecs(variant)
    assert decoder(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


def test_edge_case_rows_round_trip(spark):
    reference = codecs(None)[0]
    encoded = encode_pieces(
        corpus(spark, make_edge_case_rows(), "ids byte_offsets decoded"), MODEL_PATH
    )
    rows = collect_tuples(
        decode_pieces(encoded, MODEL_PATH), "text", "ids", "byte_offsets", "decoded"
    )
    assert len(rows) == len(make_edge_case_rows())
    assert (
        collect_tuples(
            round_trip(encoded, MODEL_PATH), "text", "ids", "byte_offsets", "decoded"
        )
        == rows
    )
    for text, ids, offsets, decoded in rows:
        assert ids == reference.encode(text or "") and decoded == reference.decode(ids)
        assert (len(offsets), offsets[0], offsets[-1]) == (
            len(ids) + 1,
            0,
            len((text or "").encode()),
        )


def test_decoding_handles_null_ids_unknown_ids_and_empty_table(spark):
    ids = from_records(
        spark, [(None,), ([272, None, 272],), ([-1, 99_999],)], "ids array<int>"
    )
    assert collect_tuples(decode_pieces(ids, MODEL_PATH), "decoded") == [
        ("",),
        ("the the",),
        (" ⁇  ⁇ ",),
    ]
    assert (
        decode_pieces(
            encode_pieces(corpus(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )
