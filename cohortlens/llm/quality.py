"""A text quality classifier: logistic regression on hashed word n-grams, trained by FTRL (McMahan et al. 2013)."""

import math
import string
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import (
    map_text_batches,
    cache_per_worker,
    iter_slices,
    split_words,
    unpack_binary,
    to_utf8,
)
from cohortlens.operators.joins import measure_size
from cohortlens.runtime import materialize
from cohortlens.sources.parameters import load_parameters, save_parameters

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

# Treat runs of ASCII punctuation as separate tokens and preserve case: both help distinguish prose from junk.
_BYTE_KINDS = bytes(
    (
        0
        if chr(value) in string.whitespace
        else 2 if chr(value) in string.punctuation else 1
    )
    for value in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class Features:
    """Hashes n-grams of up to `max_words` words into `2 ** bits` feature columns, plus one bias column."""

    max_words: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of feature columns, including the bias."""
        return 2**self.bits + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise the texts as a CSR matrix, returning its column indices, values and row offsets.

        Each value is the square root of the feature's relative frequency in the text, so the n-gram features have unit
        L2 norm regardless of text length. The bias is 1. An n-gram that immediately repeats is mapped to a placeholder
        feature, one per n-gram length, so repetition is detected regardless of which words are repeated.
        """
        words, word_offsets = split_words(texts, _BYTE_KINDS)
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]
        row_keys = np.arange(len(texts) + 1) << 32
        word_row_keys = np.repeat(row_keys[:-1], np.diff(word_offsets))

        entry_keys = [row_keys[:-1] | self.size - 1]
        ngrams = hashes
        for shift in range(self.max_words):
            if shift:
                ngrams = (
                    ngrams[:-1] * _HASH_MULTIPLIER ^ hashes[shift:]
                ) * _HASH_MULTIPLIER
            columns = (ngrams >> np.uint64(64 - self.bits)).view(np.int64)
            n_words = shift + 1
            is_repeat = (ngrams[n_words:] == ngrams[:-n_words]) & _same_row_mask(
                word_row_keys, 2 * n_words
            )
            columns[n_words:][is_repeat] = shift
            entry_keys.append(
                (word_row_keys[shift:] | columns)[
                    _same_row_mask(word_row_keys, n_words)
                ]
            )
        keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
        row_offsets = np.searchsorted(keys, row_keys)
        ngram_totals = np.maximum(np.add.reduceat(counts, row_offsets[:-1]) - 1, 1)
        values = np.sqrt(counts / np.repeat(ngram_totals, np.diff(row_offsets)))
        values[row_offsets[1:] - 1] = 1
        return keys.astype(np.int32), values.astype(np.float32), row_offsets


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters. The state has two rows of per-feature values: `z` and `n` (squared gradient sum).

    In each of the `averagings` rounds, learners train on their own shards for at least `updates` steps, and their
    states are then averaged. Each learner holds its shard in memory, so the number of learners is derived from both
    `rows_per_learner` and `bytes_per_learner`.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.02
    updates: int = 4000
    averagings: int = 2
    rows_per_learner: int = 2_000
    bytes_per_learner: int = 32 * 2**20

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised objective over all past gradients. Most are exactly zero."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update `state` in place with one training example."""
        z, n = state[0][columns], state[1][columns]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0][columns] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][columns] = new_n


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per feature. A document's score depends only on its text."""

    features: Features
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS,
        features: Features = Features(),
        ftrl: Ftrl = Ftrl(),
    ) -> "QualityClassifier":
        """Train on the full text of up to `max_rows` documents labelled 0 or 1, sampled by hash.

        Null labels, other label values and labels without a matching document are ignored. Rows are deduplicated by
        `doc_id`, using the mean label and the first text in byte order. With no training data, every text scores 0.5.
        """
        label = F.col(label_col).cast("double")
        valid_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(label).alias("label"))
        )
        ranked = valid_labels.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ).withColumn("rank", F.xxhash64("doc_id"))
        sampled = F.broadcast(ranked.orderBy("rank").limit(max_rows))
        texts = docs.select("doc_id", to_utf8("text").alias("text")).join(
            sampled, "doc_id"
        )
        examples = materialize(
            texts.groupBy("rank", "label").agg(F.min("text").alias("text"))
        )

        n_rows, n_bytes = measure_size(examples)
        n_learners = math.ceil(
            max(n_rows / ftrl.rows_per_learner, n_bytes / ftrl.bytes_per_learner)
        )
        state = np.zeros((2, features.size))
        for _ in range(ftrl.averagings if n_learners else 0):
            state = state + _mean_state_update(
                examples, n_learners, features, ftrl, state
            )
        return cls(features, ftrl.weights(*state))

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

        Existing columns with these names are replaced. Null and empty texts are scored on the bias alone, long texts
        are not truncated, and identical texts get identical scores. Empty input gives empty output. Does not shuffle.
        """
        scored = docs.withColumn("score", self._score(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows for which `classify` predicts 1, leaving all columns unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature settings and non-zero weights."""
        nonzero = np.flatnonzero(self.weights)
        params = {
            "features": asdict(self.features),
            "columns": nonzero.tolist(),
            "weights": self.weights[nonzero].tolist(),
        }
        save_parameters(spark, params, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by `save`."""
        params = load_parameters(spark, path)
        features = Features(**params["features"])
        weights = np.zeros(features.size)
        weights[params["columns"]] = params["weights"]
        return cls(features, weights)

    def _score(self, spark: SparkSession) -> Column:
        features = self.features
        get_weights = cache_per_worker(spark, np.asarray, self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            columns, values, offsets = features.of(texts)
            return pa.array(
                _sigmoid(np.add.reduceat(get_weights()[columns] * values, offsets[:-1]))
            )

        return map_text_batches("text", score_batch, "double", _SLICE_BYTES)


def _same_row_mask(word_row_keys: np.ndarray, n_words: int) -> np.ndarray:
    """Return a mask of the `n_words`-word windows that fall entirely within one text."""
    end_keys = word_row_keys[n_words - 1 :]
    return end_keys == word_row_keys[: len(end_keys)]


def _mean_state_update(
    examples: DataFrame,
    n_learners: int,
    features: Features,
    ftrl: Ftrl,
    state: np.ndarray,
) -> np.ndarray:
    get_initial_state = cache_per_worker(examples.sparkSession, np.asarray, state)

    def train_shard(shard: pa.Table) -> pa.Table:
        return _learn(features, ftrl, get_initial_state(), shard)

    assigned = examples.withColumn(
        "learner", F.pmod("rank", F.lit(n_learners)).cast("int")
    )
    shards = assigned.repartitionById(n_learners, "learner").groupBy("learner")
    sums = (
        shards.applyInArrow(train_shard, "feature bigint, z double, n double")
        .groupBy("feature")
        .sum("z", "n")
    )
    feature_idx, *deltas = (column.to_numpy() for column in sums.toArrow().columns)
    total_delta = np.zeros_like(state)
    total_delta[:, feature_idx] = deltas
    return total_delta / n_learners


def _learn(
    features: Features, ftrl: Ftrl, start: np.ndarray, examples: pa.Table
) -> pa.Table:
    """Train one learner from the state `start` and return the `z` and `n` deltas of the features that changed."""
    examples = examples.sort_by("rank")
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_pylist()
    rows = []
    for batch in iter_slices(unpack_binary(texts)[1], _SLICE_BYTES):
        columns, values, offsets = features.of(texts[batch])
        rows += [
            (columns[row_start:row_end], values[row_start:row_end])
            for row_start, row_end in pairwise(offsets)
        ]
    state = start.copy()
    for _ in range(math.ceil(ftrl.updates / len(rows))):
        for (columns, values), label in zip(rows, labels):
            ftrl.update(state, columns.astype(np.intp), values.astype(float), label)
    delta = state - start
    changed_idx = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {"feature": changed_idx, "z": delta[0, changed_idx], "n": delta[1, changed_idx]}
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
