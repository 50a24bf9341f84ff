"""Test the GRU against a reference implementation, and the language model on held-out texts."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from cohortlens.llm import language_model, word_codes
from cohortlens.llm.batches import lengths_to_offsets, small_batches
from cohortlens.llm.gru import END, RARE, Architecture, Learner, Network
from cohortlens.llm.language_model import LanguageModel
from cohortlens.llm.word_codes import WordCodes
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, collect_tuples

SMALL_ARCHITECTURE = Architecture(n_classes=4, hidden=3)


def make_random_network():
    n_weights = len(Network(SMALL_ARCHITECTURE, 12).weights)
    return Network(
        SMALL_ARCHITECTURE, 12, np.random.default_rng(0).normal(0, 0.7, n_weights)
    )


def log_likelihood(network, units, masses=()):
    """Compute a document's log-likelihood token by token. `masses` holds the unnormalized priors of coded words."""

    def code_signs(unit):
        return np.array(
            [
                (unit - network.n_units >> bit & 1) * 2 - 1
                for bit in range(len(network.to_bits))
            ]
        )

    def log_lift(unit, state):
        """Return log(probability / prior) for a code. The state shifts the prior log-odds at each code tree node."""
        code, probability = unit - network.n_units, 1.0
        for bit, shift in enumerate(code_signs(unit) * (network.to_bits @ [*state, 1])):
            branch_mass, sibling_mass = (
                sum(m for n, m in enumerate(masses) if n >> bit == code >> bit ^ flip)
                for flip in (0, 1)
            )
            probability *= (
                branch_mass
                * math.exp(shift)
                / (branch_mass * math.exp(shift) + sibling_mass)
            )
        return math.log(probability * sum(masses) / masses[code])

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(3), 0.0
    for previous, unit in zip([END, *units], units):
        embedded = network.embedding[previous if previous < network.n_units else RARE]
        if previous >= network.n_units:
            embedded = embedded + code_signs(previous) @ network.from_bits / math.sqrt(
                len(network.from_bits)
            )
        input_proj = (network.from_input @ embedded + network.gate_bias[:, 0]).reshape(
            3, 3
        )
        hidden_proj = (network.from_state @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        if unit >= network.n_units:
            total, unit = total + log_lift(unit, state), RARE
        class_id = int(network.class_of[unit])
        start, end = network.class_bounds[class_id : class_id + 2]
        total += log_softmax(network.to_class @ [*state, 1])[class_id]
        total += log_softmax(network.to_unit[start:end] @ [*state, 1])[unit - start]
    return total


def documents(*lengths):
    rng = random.Random(0)
    return [[*rng.choices([0, *range(2, 12)], k=length), END] for length in lengths]


def test_hidden_state_carries_across_windows_of_long_document():
    network = make_random_network()
    docs = documents(0, 5, 4500, 1, 700, 4300, 0, 30)
    actual = network.log_likelihoods(
        np.concatenate(docs).astype(np.uint16),
        lengths_to_offsets([len(doc) for doc in docs]),
    )
    assert np.allclose(
        actual, [log_likelihood(network, doc) for doc in docs], rtol=1e-10
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    docs = documents(2, 4, 7)
    targets = np.array([docs[0] + docs[1], docs[2]]).T
    gradient, _ = network.gradient(
        np.vstack([[END, END], targets[:-1]]), targets, network.blank_state(2)
    )

    def loss(delta):
        return -sum(
            log_likelihood(
                Network(SMALL_ARCHITECTURE, 12, network.weights + delta), doc
            )
            for doc in docs
        )

    steps = 1e-6 * np.eye(len(gradient))
    assert np.allclose(
        gradient, [(loss(step) - loss(-step)) / 2e-6 for step in steps], atol=1e-6
    )


def make_coded_network():
    """Build a random network where units 5 to 11 have codes: two with mass 3.5 and five with mass 1.5."""
    network = Network(
        SMALL_ARCHITECTURE, 5, codes=WordCodes(np.array([3.5, 1.5]), np.array([2, 5]))
    )
    return network.with_weights(
        np.random.default_rng(0).normal(0, 0.7, len(network.weights))
    )


def test_code_probabilities_sum_to_one():
    log_lifts, _ = make_coded_network()._lifts(
        np.tile([0.3, -0.8, 0.5, 1], (7, 1)), np.arange(7), None
    )
    assert np.average(
        np.exp(log_lifts), weights=[3.5] * 2 + [1.5] * 5
    ) == pytest.approx(1)
    assert len(set(log_lifts)) == 7


@pytest.mark.parametrize("tabled_bits", [0, 2, 14])
def test_coded_word_likelihoods_match_reference(monkeypatch, tabled_bits):
    monkeypatch.setattr(word_codes, "TABLED_BITS", tabled_bits)
    network = make_coded_network()
    docs = documents(0, 40, 300)
    actual = network.log_likelihoods(
        np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])
    )
    assert np.allclose(
        actual,
        [log_likelihood(network, doc, [3.5] * 2 + [1.5] * 5) for doc in docs],
        rtol=1e-6,
    )


def test_codes_support_more_than_32_bits():
    signs = WordCodes(np.array([1.5]), np.array([2**35])).signs(np.array([2**34 + 1]))
    assert signs.shape == (1, 35) and np.flatnonzero(signs > 0).tolist() == [0, 34]


def test_learner_trains_on_each_token_once_regardless_of_chunking(monkeypatch):
    units = np.concatenate(documents(9000, 3, 7001))
    seen_targets = []
    gradient = Network.gradient
    monkeypatch.setattr(
        Network,
        "gradient",
        lambda *args: seen_targets.append(args[2].ravel()) or gradient(*args),
    )
    networks = [
        Network.initial(
            replace(SMALL_ARCHITECTURE, tokens_per_stretch=7001), np.full(12, 1 / 12)
        )
        for _ in range(2)
    ]
    for network, n_chunks in zip(networks, (1, 37)):
        assert Learner(network, 0.02).train(np.array_split(units, n_chunks)) == len(
            units
        )
    assert (np.bincount(np.concatenate(seen_targets)) == 2 * np.bincount(units)).all()
    assert (networks[0].weights == networks[1].weights).all()


def test_scores_are_independent_of_broadcast_and_batch_limits(spark, monkeypatch):
    long_word = "w" * 60
    architecture = replace(SMALL_ARCHITECTURE, max_units=40, tokens_per_learner=3000)
    docs = corpus(
        spark,
        [(n, f"{generate_text(n, 50)} {long_word} {long_word}") for n in range(500)],
    )
    model, scores = LanguageModel.fit_and_score(docs, docs.doc_id < 400, architecture)
    assert model.words.filter(model.words.word == long_word.encode()).first().unit < 40
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 20)
    with small_batches(spark, 2000):
        refit_scores = LanguageModel.fit(
            docs.filter("doc_id < 400"), architecture
        ).score(docs)
    assert dict(collect_tuples(refit_scores, "doc_id", "score")) == pytest.approx(
        dict(collect_tuples(scores, "doc_id", "score")), abs=1e-3
    )


def test_backpropagation_through_codes_matches_finite_differences():
    network = make_coded_network()
    docs = documents(2, 4, 7)
    targets = np.array([docs[0] + docs[1], docs[2]]).T
    gradient, _ = network.gradient(
        np.vstack([[END, END], targets[:-1]]), targets, network.blank_state(2)
    )

    def loss(delta):
        perturbed = network.with_weights(network.weights + delta)
        return -perturbed.log_likelihoods(
            np.concatenate(docs), lengths_to_offsets([len(doc) for doc in docs])
        ).sum()

    steps = 1e-6 * np.eye(len(gradient))
    assert np.allclose(
        gradient, [(loss(step) - loss(-step)) / 2e-6 for step in steps], atol=1e-6
    )


@pytest.mark.parametrize("broadcast_words", [2**18, 1])
def test_rare_word_order_affects_score(
    spark, monkeypatch, many_ranges, broadcast_words
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)

    def make_text(seed):
        # A toy grammar in which "keyN" is always followed by "lockN". Only the full stop has dedicated weights.
        return " ".join(
            f"key{n} lock{n} ." for n in random.Random(seed).choices(range(4), k=60)
        )

    model = LanguageModel.fit(
        corpus(spark, [(seed, make_text(seed)) for seed in range(300)]),
        Architecture(max_units=3),
    )
    eval_rows = [(0, "key0 lock0 . key1 lock1 ."), (1, "key0 lock1 . key1 lock0 .")]
    ordered, swapped = model.score(corpus(spark, eval_rows)).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(swapped.base_score)
    assert ordered.score > swapped.score + 1


@pytest.mark.parametrize("broadcast_words", [2**18, 20])
def test_counts_match_brute_force(spark, monkeypatch, nothing_fits, broadcast_words):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
    rows = make_edge_case_rows()
    training_rows = make_edge_case_rows()[::2]
    model = LanguageModel.fit(corpus(spark, training_rows, "word count rank units"))
    actual = collect_tuples(model.score(corpus(spark, rows, "row score found")))
    expected = brute_force.unigram_scores(
        [text for _, text in training_rows], [text for _, text in rows]
    )
    assert_same_rows(
        [row[:4] for row in actual],
        [(row[0], *scores) for row, scores in zip(rows, expected)],
    )
    assert all(-math.inf < score < 0 for *_, score in actual)


def test_averaged_model_learns_word_order(spark):
    architecture = Architecture(tokens_per_learner=6000)

    def make_text(seed):
        # A toy grammar in which a sentence's last word repeats its first.
        names = random.Random(seed).choices(["ann", "bob", "cy", "di"], k=30)
        return " ".join(
            f"{name} sees {generate_text(seed * 99 + n, 1)} near {name} ."
            for n, name in enumerate(names)
        )

    docs = corpus(spark, [(seed, make_text(seed)) for seed in range(400)])
    model = LanguageModel.fit(docs, architecture)
    assert np.allclose(
        LanguageModel.fit(docs.repartition(7), architecture).network.weights,
        model.network.weights,
        atol=1e-4,
    )
    held_out_words = make_text(1000).split()
    shuffled_words = random.Random(0).sample(held_out_words, len(held_out_words))
    ordered, shuffled = (
        model.score(
            corpus(
                spark, [(0, " ".join(held_out_words)), (1, " ".join(shuffled_words))]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.55 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )


def test_save_and_load_preserves_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 20)
    docs = corpus(
        spark,
        [(n, f"{generate_text(n, 40)} ñ{n % 30}") for n in range(60)] + [(60, None)],
    )
    model = LanguageModel.fit(docs.filter("doc_id < 45"), SMALL_ARCHITECTURE)
    model.save(str(tmp_path))
    assert_same_rows(
        LanguageModel.load(spark, str(tmp_path)).score(docs), model.score(docs)
    )


def test_empty_tables(spark, tmp_path):
    LanguageModel.fit(corpus(spark, [])).save(str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    assert model.score(corpus(spark, [])).collect() == []
    (row,) = model.score(corpus(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and row.score == pytest.approx(0, abs=1e-6)
