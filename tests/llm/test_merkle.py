"""Test the Merkle manifest against trees built in plain Python. All documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import merkle
from cohortlens.llm.tables import SCHEMAS
from cohortlens.sources.records import from_records
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, collect_tuples


def make_document(doc_id, text, source, lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def table(spark, docs):
    return from_records(spark, docs, SCHEMAS["documents"]).repartition(3)


@pytest.mark.parametrize("arity, block_nodes", [(3, 9), (2, 4096), (5, 5)])
def test_manifest_matches_brute_force_across_source_sizes(
    spark, monkeypatch, many_ranges, arity, block_nodes
):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block_nodes)
    sizes = [*range(1, 12), 26, 27, 28, 82]
    docs = [
        make_document(1000 * i - size, f"text {i}", f"s{size}")
        for size in sizes
        for i in range(size)
    ]
    assert_same_rows(
        merkle.build_manifest(table(spark, docs), arity),
        brute_force.merkle_manifest(docs, arity),
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    sources = [None, "", "+", "B", "a", "～", "😀"]
    rows = [*make_edge_case_rows(), (5, "long " * 1_800_000)]
    docs = [
        make_document(doc_id, text, sources[len(text or "") % 7], lang=None)
        for doc_id, text in rows
    ]
    extended = table(spark, docs).withColumns(
        dict.fromkeys(["tree", "node", "odd.name", "proof"], F.lit("extra"))
    )
    expected = [(*row, "extra", "extra") for row in brute_force.merkle_manifest(docs)]
    assert_same_rows(
        merkle.build_manifest(extended, keep=["node", "odd.name"]), expected
    )
    with pytest.raises(ValueError):
        merkle.build_manifest(extended, keep=["proof"])


def test_single_document_is_root_and_empty_input_returns_no_rows(spark):
    doc = make_document(1, "alone", "s")
    leaf = brute_force.merkle_leaf_hash(doc)
    assert collect_tuples(
        merkle.verify_proofs(merkle.build_manifest(table(spark, [doc])), "leaf")
    ) == [(1, "s", 0, leaf, leaf, leaf, [], leaf, True)]
    assert collect_tuples(merkle.build_manifest(table(spark, []))) == []


def test_only_unmodified_documents_pass_verification(spark):
    docs = [
        make_document(doc_id, f"text {doc_id}", f"s{doc_id % 2}")
        for doc_id in range(20)
    ]
    changes = [
        {"text": "text 0 "},
        {"text": None},
        {"lang": "de"},
        {"source": "s0"},
        {"doc_id": 99},
    ]
    received = table(
        spark,
        [doc | change for doc, change in zip(docs, changes)] + docs[len(changes) :],
    )
    proofs = merkle.build_manifest(table(spark, docs)).select("doc_id", "proof", "root")
    result = merkle.verify_proofs(
        received.join(proofs, "doc_id", "left"), merkle.leaf_digest()
    )
    assert dict(collect_tuples(result, "doc_id", "verified")) == {
        n: 4 < n < 99 for n in [*range(4), *range(5, 20), 99]
    }
