"""Tests for collocation mining and its FM-index, checked against brute-force n-gram counts. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.llm import ngram_counts, packets
from cohortlens.llm.collocations import mine_collocations
from cohortlens.llm.fm_index import BidirectionalIndex
from cohortlens.sources.records import from_records
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, collect_tuples

RESULT_COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
    "n_left",
    "n_right",
]


def reference_collocations(rows, max_words, min_count, top=None):
    counts_by_lang, result = {}, []
    for lang, text in rows:
        lang_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = brute_force.words(segment, r"[^\x20\x09]+")
            lang_counts.update(
                tuple(words[i : i + n])
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
    for lang, counts in counts_by_lang.items():
        phrases = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        ]
        subphrase_pairs = [
            (p[i:j], p)
            for p in phrases
            for j in range(len(p) + 1)
            for i in range(j)
            if j - i < len(p)
        ]
        subsumed = {
            subphrase
            for subphrase, parent in subphrase_pairs
            if 100 * counts[parent] >= 80 * counts[subphrase]
        }
        left_extensions = Counter(p[1:] for p in phrases)
        right_extensions = Counter(p[:-1] for p in phrases)
        n_words, scored = sum(n for words, n in counts.items() if len(words) == 1), []
        for p in set(phrases) - subsumed:
            score, k = min(
                (2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (
                    " ".join(p),
                    counts[p],
                    counts[p[:k]],
                    counts[p[k:]],
                    n_words,
                    score,
                    left_extensions[p],
                    right_extensions[p],
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return sorted(result)


def collect_collocations(spark, rows, max_words, min_count, top=None):
    docs_df = from_records(spark, rows, "lang string, text string").repartition(3)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["address", "count", "odd.name"], F.lit("extra"))
    )
    return sorted(
        collect_tuples(
            mine_collocations(docs_df, max_words, min_count, top=top), *RESULT_COLUMNS
        )
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(2, 6))
def test_left_and_right_extension_yield_all_ngram_counts(raw_symbols, depth):
    symbols = np.unique([0, *raw_symbols], return_inverse=True)[1]
    index = BidirectionalIndex.build(symbols, depth)
    first_column, patterns = np.sort(symbols), index.symbols()
    ngrams = [(symbol,) for symbol in first_column[patterns.low]]
    for n in range(2, depth + 1):
        expected = Counter(
            window
            for window in zip(*(symbols[offset:] for offset in range(n)))
            if 0 not in window
        )
        (left_parents, left_symbols, left), (right_parents, right_symbols, right) = (
            index.extend_left(patterns),
            index.extend_right(patterns),
        )
        assert (left_symbols == first_column[left.low]).all() and (
            right_symbols == first_column[right.mirror_low]
        ).all()
        left_ngrams = [
            (symbol, *ngrams[i]) for i, symbol in zip(left_parents, left_symbols)
        ]
        right_ngrams = [
            (*ngrams[i], symbol) for i, symbol in zip(right_parents, right_symbols)
        ]
        assert dict(zip(left_ngrams, left.size)) == expected
        assert dict(zip(left_ngrams, zip(*left))) == dict(
            zip(right_ngrams, zip(*right))
        )
        ngrams, patterns = (left_ngrams, left) if n % 2 else (right_ngrams, right)


def test_edge_case_rows_match_brute_force(spark):
    languages = [None, "und", "", "two words", "ñ"]
    rows = [
        (lang, text)
        for lang in languages
        for text in [*EDGE_CASE_TEXTS, "la la la la la", "A b. a B; a\tb\na b"]
    ]
    assert collect_collocations(spark, rows, 4, 1) == reference_collocations(rows, 4, 1)


def test_finds_phrases_that_reach_min_count_only_across_shards(
    spark, monkeypatch, nothing_fits, many_ranges
):
    monkeypatch.setattr(ngram_counts, "SHARD_BYTES", 3000)
    monkeypatch.setattr(ngram_counts, "COUNTER_BITS", 8)
    monkeypatch.setattr(packets, "FAN_OUT_BITS", 3)
    rows = [
        (
            "aab"[n % 3],
            f"{generate_text(n, 60, 'a b c')}, New {n % 2} York City {generate_text(-n, 60)}",
        )
        for n in range(90)
    ]
    expected = reference_collocations(rows, 5, 12, top=1500)
    assert {"york city", "new 0 york city"} <= {
        row[2] for row in expected
    } and "new 0" not in {row[2] for row in expected}
    assert collect_collocations(spark, rows, 5, 12, top=1500) == expected
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("fm_index")
    ]


def test_handles_text_over_8_mb_without_phrase_delimiters(spark):
    n = 900_000
    assert collect_collocations(
        spark, [("en", "tick tock " * n + "last words")], 2, 1, top=2
    ) == [
        ("en", 1, "tick tock", n, n, n, 2 * n + 2, 1_000_000, 0, 0),
        ("en", 2, "last words", 1, 1, 1, 2 * n + 2, 1_000_000, 0, 0),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), ("en", "..."), ("en", "once only")]],
    ids=["empty", "rare"],
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert collect_collocations(spark, rows, 3, 2) == []
