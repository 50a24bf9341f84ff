"""Test token files and token counts against reference tokenization of the full texts."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import fragments, token_files
from cohortlens.llm.byte_pairs import BytePairEncoder
from cohortlens.llm.tables import BYTE_PAIR_TOKENIZER, tokenizer_path
from cohortlens.llm.token_counts import LengthHistogram
from cohortlens.llm.token_files import FileLayout, TokenFiles
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)

TOKENIZER_PATH = tokenizer_path(BYTE_PAIR_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = BytePairEncoder(TOKENIZER.to_str())
TEXT_FRAGMENTS = [
    *"ab sT'.,<|>19é\n\t  \u0085漢\x1c",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
]


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encoded(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_into_fragments_preserves_token_ids(texts):
    assert encoded(ENCODER, texts) == [reference_token_ids(text) for text in texts]


def test_full_fragment_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(fragments, "REMEMBERED_BYTES", 9000)
    encoder = BytePairEncoder(TOKENIZER.to_str())
    for seed in range(6):
        assert encoded(encoder, [generate_text(seed, 200)]) == [
            reference_token_ids(generate_text(seed, 200))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    other_tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        other_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoded(BytePairEncoder(other_tokenizer.to_str()), texts) == expected


def test_files_store_token_stream_in_doc_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "LEAST_BYTES_PER_TASK", 1)
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0], (row[1] or "").encode()),
    )
    expected_ids = [reference_token_ids(text) + [0] for _, text in rows]
    starts = list(accumulate(map(len, expected_ids), initial=0))
    stream = sum(expected_ids, [])
    TokenFiles.write(
        corpus(spark, rows, "ids shard _range start"),
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=0,
    )

    dataset = TokenFiles.open(spark, str(tmp_path))
    assert dataset.n_tokens == len(stream) and len(dataset.shard_offsets) > 4
    actual = collect_tuples(dataset.documents().orderBy("start"))
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    for start, stop in [
        (0, 1),
        (5, 700),
        (starts[20], starts[30]),
        (len(stream) - 9, len(stream) + 5),
        (7, 7),
    ]:
        chunks = collect_tuples(
            dataset.token_range(start, stop).orderBy("start"), "ids"
        )
        assert [token for (ids,) in chunks for token in ids] == stream[start:stop]


def test_few_long_documents_produce_files_of_target_size(spark, tmp_path):
    docs = spark.range(160).selectExpr("id AS doc_id", "repeat(' word', 2000) AS text")
    dataset = TokenFiles.write(
        docs,
        str(tmp_path),
        TOKENIZER_PATH,
        end_id=0,
        layout=FileLayout(text_bytes_per_file=100_000),
    )
    assert (
        len(list((tmp_path / "tokens").glob("*.parquet"))) == 16
        and np.diff(dataset.shard_offsets).max() <= 11 * 2001
    )


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_column_pruning_and_page_skipping(
    spark, tmp_path, encoding, name
):
    docs = corpus(spark, [(i, generate_text(i, 300)) for i in range(300)])
    layout = FileLayout(
        encoding, row_group_bytes=2**15, page_bytes=2**13, page_documents=4
    )
    dataset = TokenFiles.write(
        docs, str(tmp_path), TOKENIZER_PATH, end_id=0, layout=layout
    )
    (metadata,) = (
        pq.read_metadata(path) for path in (tmp_path / "tokens").glob("*.parquet")
    )
    doc_id_column, *_, ids_column = (
        metadata.row_group(0).column(i) for i in range(metadata.num_columns)
    )
    assert metadata.num_row_groups > 2
    assert (
        name in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert ids_column.has_offset_index and doc_id_column.has_column_index

    lengths_df = dataset.documents().filter("doc_id = 7").select("n_tokens")
    tokens_df = dataset.token_range(50_000, 50_001)
    assert "ids#" not in lengths_df._jdf.queryExecution().executedPlan().toString()
    for df in (lengths_df, tokens_df):
        assert len(df.collect()) == 1
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= layout.page_documents


def test_length_histogram_statistics_are_exact(spark, many_ranges):
    lengths = sorted(
        len(reference_token_ids(text)) for _, text in make_edge_case_rows()
    )
    histogram = LengthHistogram.of_texts(
        corpus(spark, make_edge_case_rows(), "n_tokens n_docs"), TOKENIZER_PATH
    )

    def truncation_stats(limit):
        tokens_kept = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            tokens_kept,
            sum(lengths) - tokens_kept,
        )

    assert (histogram.total_docs, histogram.total_tokens) == (
        len(lengths),
        sum(lengths),
    )
    assert dict(collect_tuples(histogram.table, "n_tokens", "n_docs")) == Counter(
        lengths
    )
    report = collect_tuples(
        histogram.report(),
        "n_tokens",
        "docs_truncated",
        "tokens_kept",
        "tokens_lost",
        "share_up_to",
    )
    assert_same_rows(
        report,
        [
            (*truncation_stats(limit), 1 - truncation_stats(limit)[1] / len(lengths))
            for limit in set(lengths)
        ],
    )
    limits = [0, 1, 17, 128, 10**10]
    probabilities = [0, 0.125, 0.5, 0.875, 1]
    assert collect_tuples(histogram.truncated(limits)) == [
        truncation_stats(limit) for limit in limits
    ]
    expected = {
        p: lengths[max(math.ceil(p * len(lengths)), 1) - 1] for p in probabilities
    }
    assert dict(collect_tuples(histogram.quantiles(probabilities))) == expected


def test_empty_input(spark, tmp_path):
    dataset = TokenFiles.write(
        corpus(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=0
    )
    assert (
        dataset.n_tokens == 0
        and dataset.documents().isEmpty()
        and dataset.token_range(0, 9).isEmpty()
    )
    histogram = LengthHistogram.of_texts(corpus(spark, []), TOKENIZER_PATH)
    assert histogram.report().isEmpty() and collect_tuples(
        histogram.truncated([8])
    ) == [(8, 0, 0, 0)]
