"""Test multi-pattern search and decontamination against brute-force implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm import decontamination, wu_manber
from cohortlens.llm.batches import lengths_to_offsets
from cohortlens.llm.wu_manber import PatternSet
from cohortlens.operators.joins import measured_bytes
from cohortlens.sources.records import from_records
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, collect_tuples

# A synthetic benchmark and documents contaminated with parts of it.
LONG = generate_text(500, 30).split()
OTHER = generate_text(501, 10).split()
BENCHMARK_ITEMS = [
    (10, " ".join(LONG)),
    (9, " ".join(LONG[5:17])),
    (2, " ".join(OTHER)),
    (2, "Two, WORDS!"),
    (3, "école"),
    (None, "and tabbed"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (7, "x" * 3000),
]
CONTAMINATED_TEXTS = [
    f"{generate_text(1, 50)} {' '.join(LONG)} {generate_text(2, 50)}",
    " -- ".join(LONG[3:13]).upper(),
    " ".join(LONG[:9]),
    "x" + " ".join(OTHER),
    " ".join(OTHER + LONG[:10] + ["gap"] + OTHER),
    " ".join(OTHER[:5]),
    " ".join(OTHER[5:]),
    "la " * 400,
    generate_text(3, 60_000) + " " + " ".join(OTHER),
]
ROWS = [*make_edge_case_rows(), *enumerate(CONTAMINATED_TEXTS, 1000)]


@settings(max_examples=200, deadline=None)
@given(
    st.text("ab", max_size=60),
    st.integers(1, 40),
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 70))),
)
def test_finds_all_pattern_occurrences(fragment, n_repeats, spans):
    text = fragment.encode() * n_repeats
    patterns = [text[start : start + length] or b"abba" for start, length in spans]
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    match_batches = PatternSet(b"".join(patterns), offsets[:-1], np.diff(offsets)).find(
        text
    )
    actual = sorted(
        pair
        for positions, pattern_ids in match_batches
        for pair in zip(positions.tolist(), pattern_ids.tolist())
    )
    candidates = (
        (position, pattern_id)
        for position in range(len(text))
        for pattern_id in range(len(patterns))
    )
    assert actual == [
        (position, pattern_id)
        for position, pattern_id in candidates
        if text.startswith(patterns[pattern_id], position)
    ]


@pytest.mark.parametrize("bytes_per_pass", [2**20, 1600])
def test_hits_match_brute_force(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass)
    docs = corpus(spark, ROWS, "n_words hit_spans item_ids item_id contaminated")
    benchmark = from_records(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    expected = [
        (doc_id, *brute_force.contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in ROWS
    ]

    actual = decontamination.find_contamination(docs, benchmark).collect()
    hits = [
        [
            word_index
            for span in row.hit_spans
            for word_index in range(span.start, span.stop)
        ]
        for row in actual
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, doc_hits, row.item_ids)
            for row, doc_hits in zip(actual, hits)
        ],
        expected,
    )
    assert [(row.n_hit, row.contaminated) for row in actual] == [
        (len(doc_hits), bool(doc_hits)) for doc_hits in hits
    ]

    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.schema == docs.schema
    assert_same_rows(
        collect_tuples(clean_docs, "doc_id", "text"),
        [row for row, (*_, doc_hits, _) in zip(ROWS, expected) if not doc_hits],
    )


def test_multi_pass_search_does_not_materialize_document_text(spark, monkeypatch):
    materialized_dfs = []
    materialize = decontamination.materialize
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 1000)
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    decontamination.find_contamination(
        corpus(spark, ROWS),
        from_records(spark, BENCHMARK_ITEMS, "item_id bigint, text string"),
    )
    assert (
        sum(map(measured_bytes, materialized_dfs))
        < sum(len(text or "") for _, text in ROWS) / 50
    )


def test_patterns_with_common_prefix_are_checked_once_per_length(monkeypatch):
    prefix = b"which of the following best describes the main idea "
    patterns = [prefix + b"%d " % pattern_id for pattern_id in range(10_000)]
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    pattern_set = PatternSet(b"".join(patterns), offsets[:-1], np.diff(offsets))
    hash_counts = []
    span_hashes = wu_manber._span_hashes
    monkeypatch.setattr(
        wu_manber,
        "_span_hashes",
        lambda *args: hash_counts.append(len(args[1])) or span_hashes(*args),
    )
    actual = [
        pattern_id
        for _, pattern_ids in pattern_set.find(prefix * 500 + patterns[77] + prefix)
        for pattern_id in pattern_ids
    ]
    assert actual == [77] and sum(hash_counts) <= 4 * 502


def test_empty_tables(spark):
    empty_benchmark, benchmark = (
        from_records(spark, rows, "item_id bigint, text string")
        for rows in ([], BENCHMARK_ITEMS)
    )
    assert decontamination.drop_contaminated(
        corpus(spark, ROWS), empty_benchmark
    ).count() == len(ROWS)
    assert (
        decontamination.find_contamination(corpus(spark, []), benchmark).collect() == []
    )
