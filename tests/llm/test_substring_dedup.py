"""Test substring deduplication and the underlying De Bruijn graph. All texts are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import de_bruijn, packets
from cohortlens.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, collect_tuples


def reference_substring_dedup(rows, k):
    """Return the expected (doc_id, n_words, n_removed, kept words) for each row."""
    seen, results = set(), {}
    unique_docs = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    for doc_id, text in sorted(
        unique_docs,
        key=lambda doc: (doc[0] is None, doc[0], hashlib.sha256(doc[1]).digest()),
    ):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - k + 1):
            kgram = b" ".join(words[start : start + k])
            if kgram in seen:
                removed_positions.update(range(start, start + k))
            seen.add(kgram)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id, text] = (doc_id, len(words), len(removed_positions), kept_words)
    return sorted(
        (results[doc_id, (text or "").encode()] for doc_id, text in rows), key=repr
    )


def found(spark, rows, k):
    docs = corpus(spark, rows).withColumn(
        "metadata", F.create_map(F.lit("kind"), F.lit("test"))
    )
    result = collect_tuples(
        remove_repeated_spans(docs, k), "doc_id", "n_words", "n_removed", "kept_text"
    )
    return sorted(((*row[:3], row[3].encode().split()) for row in result), key=repr)


def make_overlapping_rows():
    """Build rows with duplicates, near-duplicates, periodic text and a passage shared by a third of them, with random IDs."""
    rng = random.Random(3)
    passage = generate_text(1, 30)
    base_words = generate_text(2, 300).split()
    texts = [
        f"{generate_text(seed, 25)} {passage} {generate_text(-seed, 25)}"
        for seed in range(10, 50)
    ]
    texts += [
        " ".join(word if rng.random() > 0.02 else "other" for word in base_words)
        for _ in range(30)
    ]
    texts += [" ".join(base_words)] * 10 + ["la " * 100, "la di " * 60, "di la " * 9]
    texts += [generate_text(seed, 80, "a b") for seed in range(40)]
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@pytest.fixture
def many_hops(monkeypatch):
    monkeypatch.setattr(de_bruijn, "BYTES_PER_BUCKET", 5000)
    monkeypatch.setattr(de_bruijn, "SLICE_BYTES", 9000)
    monkeypatch.setattr(packets, "FAN_OUT_BITS", 2)


@pytest.mark.parametrize("k", [1, 20])
def test_edge_case_rows_match_reference(spark, k):
    assert found(spark, make_edge_case_rows(), k) == reference_substring_dedup(
        make_edge_case_rows(), k
    )


def test_removes_shared_passages_with_many_slices_and_salted_joins(
    spark, many_hops, nothing_fits
):
    assert found(spark, make_overlapping_rows(), 7) == reference_substring_dedup(
        make_overlapping_rows(), 7
    )


@pytest.mark.parametrize("key_bits", [2, 11])
def test_hash_collisions_cause_no_false_positives_or_negatives(
    spark, monkeypatch, key_bits
):
    monkeypatch.setattr(de_bruijn, "KEY_BITS", key_bits)
    assert found(spark, make_overlapping_rows(), 4) == reference_substring_dedup(
        make_overlapping_rows(), 4
    )


def test_path_with_hash_collisions_is_verified_per_edge(spark, monkeypatch):
    original_hashes_of = de_bruijn.hashes_of

    def hash_ignoring_case(words):
        return original_hashes_of(
            pa.array([word.lower() for word in words.to_pylist()])
        )

    monkeypatch.setattr(de_bruijn, "hashes_of", hash_ignoring_case)
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d E f g h i"),
        (3, "a b c d E f g h I"),
    ]
    assert found(spark, rows, 3) == [
        (1, 9, 0, rows[0][1].encode().split()),
        (2, 9, 8, [b"E"]),
        (3, 9, 8, [b"I"]),
    ]


def test_repeated_paths_are_maximal_and_nonbranching(spark):
    rows = make_overlapping_rows()
    k = 5
    kgram_positions = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = text.split()
        for start in range(len(words) - k + 1):
            kgram_positions[tuple(words[start : start + k])].append((doc_id, start))
    repeated_edges = {
        tuple(positions) for positions in kgram_positions.values() if len(positions) > 1
    }

    def shift_edge(edge, offset):
        return tuple((doc_id, start + offset) for doc_id, start in edge)

    heads = [
        edge for edge in repeated_edges if shift_edge(edge, -1) not in repeated_edges
    ]
    lengths = [
        next(n for n in range(1000) if shift_edge(head, n) not in repeated_edges)
        for head in heads
    ]
    graph = de_bruijn.find_repeated_paths(
        corpus(spark, rows).selectExpr("doc_id AS doc", "binary(text) AS text"), k, 1
    )
    assert sorted(collect_tuples(graph.paths)) == sorted(
        (*head[0], n, len(head)) for head, n in zip(heads, lengths)
    )
    assert sorted(collect_tuples(graph.occurrences)) == sorted(
        (*h[0], n, *pos) for h, n in zip(heads, lengths) for pos in h
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "to be or not"),
        (2, " Say:\n\tto  be or\r\nelse,\n\nor not. be or not"),
        (3, None),
    ]
    docs = corpus(spark, rows, "doc bounds cut identity start N_WORDS")
    result = remove_repeated_spans(docs, 3)
    assert result.columns == [
        *docs.columns[:-1],
        "n_words",
        "n_removed",
        "removed_spans",
        "kept_text",
    ]
    assert sorted(
        collect_tuples(result, "doc_id", "text", "bounds", "removed_spans", "kept_text")
    ) == [
        (*rows[0], "extra", [], "to be or not"),
        (*rows[1], "extra", [(1, 4), (7, 10)], " Say:\n\telse,\n\nor not. "),
        (*rows[2], "extra", [], ""),
    ]


def test_handles_text_over_eight_megabytes(spark):
    passage = " ".join(f"w{i}" for i in range(600_000))
    deduplicated_df = remove_repeated_spans(
        corpus(spark, [(1, f"{passage} {passage} end"), (2, passage[-400:])])
    )
    stats_df = deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.length("kept_text")
    )
    assert sorted(collect_tuples(stats_df)) == [
        (1, 1_200_001, 600_000, len(passage) + 4),
        (2, 50, 50, 1),
    ]


def test_empty_input(spark):
    assert found(spark, [], 20) == []
