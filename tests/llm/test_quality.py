"""Test the quality classifier's features, FTRL updates and held-out accuracy."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortlens.llm import quality
from cohortlens.llm.quality import Features, Ftrl, QualityClassifier
from cohortlens.sources.records import from_records
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_extracts_unigram_and_bigram_features_per_text():
    texts = [b"a b a", b"", b"b!!", b"a b a"]
    columns, values, offsets = Features().of(pa.array(texts))
    rows = [
        dict(zip(columns[start:end].tolist(), values[start:end]))
        for start, end in pairwise(offsets)
    ]
    assert np.allclose(
        sorted(np.square(list(rows[0].values()))), [0.2, 0.2, 0.2, 0.4, 1]
    )
    assert rows[1] == {Features().size - 1: 1} and rows[3] == rows[0]
    assert len(rows[2]) == 4 and len(rows[2].keys() & rows[0].keys()) == 2


def test_ftrl_updates_match_published_algorithm():
    ftrl, rng = Ftrl(), np.random.default_rng(0)
    state = np.zeros((2, 5))
    z = [0.0] * 5
    n = [0.0] * 5

    def weight(i):
        soft_thresholded = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
        return -soft_thresholded / (
            (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        )

    for _ in range(50):
        columns, values, label = rng.permutation(5)[:3], rng.random(3), rng.integers(2)
        ftrl.update(state, columns, values, label)
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in zip(columns, values))))
            - label
        )
        for i, gradient in zip(columns, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * weight(i)
            n[i] += gradient**2
    assert np.allclose(state, [z, n])


def test_distributed_training_learns_from_word_order_alone(spark, tmp_path):
    # Synthetic low-quality texts use the same words as the high-quality ones, in a different order.
    rows = [
        (n, generate_text(n, 20) + (" up on down" if n % 2 else " down on up") * 4)
        for n in range(1000, 1600)
    ]
    invalid_labels = [(1500, None), (2, 1), (1501, 7), (None, 0)]
    labels = from_records(
        spark,
        [(n, n % 2) for n in range(1000, 1400)] * 2 + invalid_labels,
        LABELS_SCHEMA,
    )
    docs = corpus(
        spark, [*rows, *make_edge_case_rows()], "score predicted label rank quality"
    )
    QualityClassifier.fit(
        docs, labels, max_rows=300, ftrl=Ftrl(rows_per_learner=100)
    ).save(spark, str(tmp_path))

    model = QualityClassifier.load(spark, str(tmp_path))
    scored = collect_tuples(
        model.classify(docs), "doc_id", "text", "score", "predicted"
    )
    assert all(
        predicted == doc_id % 2
        for doc_id, _, _, predicted in scored
        if doc_id in range(1400, 1600)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    assert len({score for _, text, score, _ in scored if not (text or "").strip()}) == 1
    assert np.count_nonzero(model.weights) < len(model.weights) / 20
    accepted = collect_tuples(model.keep_accepted(docs), "doc_id", "text", "score")
    assert_same_rows(
        accepted,
        [(doc_id, text, "extra") for doc_id, text, _, predicted in scored if predicted],
    )


def test_long_texts_are_partitioned_across_learners_by_byte_size(spark, monkeypatch):
    original_learn = quality._learn

    def learn_with_memory_limit(features, ftrl, initial_state, examples):
        if examples["text"].nbytes > 100_000:
            raise MemoryError
        return original_learn(features, ftrl, initial_state, examples)

    monkeypatch.setattr(quality, "_learn", learn_with_memory_limit)
    # Synthetic low-quality texts are long sequences of nonsense words.
    docs = corpus(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 1000)
                    if n % 2
                    else generate_text(n, 1000, "bax dul fep gor")
                ),
            )
            for n in range(80)
        ],
    )
    labels = from_records(spark, [(n, n % 2) for n in range(60)], LABELS_SCHEMA)
    model = QualityClassifier.fit(docs, labels, ftrl=Ftrl(bytes_per_learner=50_000))
    assert sorted(collect_tuples(model.keep_accepted(docs), "doc_id")) == [
        (n,) for n in range(1, 80, 2)
    ]


def test_detects_repetition_of_out_of_vocabulary_words(spark):
    def repeat_words(text):
        return " ".join(word for word in text.split() for _ in range(3))

    # Synthetic low-quality texts repeat every word three times.
    rows = [
        (n, generate_text(n, 60) if n % 4 else repeat_words(generate_text(n, 20)))
        for n in range(200)
    ]
    labels = from_records(
        spark, [(n, min(n % 4, 1)) for n in range(200)], LABELS_SCHEMA
    )
    oov_text = generate_text(0, 60, "bax dul fep gor hiz")
    oov_docs = corpus(spark, [(0, repeat_words(oov_text)), (1, oov_text)])
    assert collect_tuples(
        QualityClassifier.fit(corpus(spark, rows), labels).keep_accepted(oov_docs),
        "doc_id",
    ) == [(1,)]


def test_empty_tables(spark):
    docs = corpus(spark, make_edge_case_rows())
    empty_labels = from_records(spark, [], LABELS_SCHEMA)
    assert set(
        collect_tuples(
            QualityClassifier.fit(docs, empty_labels).classify(docs),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
    empty_docs = corpus(spark, [])
    assert (
        QualityClassifier.fit(empty_docs, from_records(spark, [(1, 1)], LABELS_SCHEMA))
        .classify(empty_docs)
        .collect()
        == []
    )
