"""Document scoring with a recurrent language model trained on the corpus itself.

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token per document. The network predicts
frequent words directly and every other training word through a unique binary code, so all words stay distinguishable.
For any context, the probabilities of all training words, the end token and a single unknown token sum to 1.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.batches import (
    to_list_array,
    map_text_batches,
    pack_binary,
    cache_per_worker,
    record,
    iter_slices,
    small_batches,
    split_words,
    unpack_binary,
    to_utf8,
)
from cohortlens.llm.gru import END, FIRST_WORD, RARE, Architecture, Learner, Network
from cohortlens.llm.word_codes import WordCodes
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ranges import descending
from cohortlens.operators.running import with_row_index
from cohortlens.runtime import materialize, new_run_dir
from cohortlens.sources.parameters import load_parameters, save_parameters

SMOOTHING = 0.5
N_AVERAGINGS = 4

# Broadcast the unit IDs of at most this many frequent, short words and join the rest. This does not affect results.
BROADCAST_WORDS = 2**18
BROADCAST_WORD_BYTES = 48

_BYTE_KINDS = bytes(chr(value) not in string.whitespace for value in range(256))
_LOWER_CASE = bytes(range(256)).lower()
_SLICE_BYTES = 6 * 2**20
_COUNTING_BATCH_BYTES = 15 * 2**20
_NETWORK_BATCH_BYTES = 12 * 2**20
_WEIGHT_BLOCKS = 64
_TABLED_UNITS = 2**18
_UNITS = ("units", "rare_places", "rare_units")
_COUNTS = "word binary, count bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Training token statistics: `n_docs` end tokens, and run-length encoded word counts in `runs`.

    Each row of `runs` is (count, number of words), sorted by descending count. Words are assigned their units (token
    IDs) in that order. A corpus of n tokens has fewer than sqrt(2 n) distinct counts.
    """

    runs: np.ndarray
    n_docs: int
    max_units: int

    @property
    def n_tokens(self) -> int:
        """Total number of training tokens, including end tokens."""
        return int(self.runs[:, 0] @ self.runs[:, 1]) + self.n_docs

    @property
    def n_units(self) -> int:
        """Number of units with dedicated weights."""
        return min(self.max_units, FIRST_WORD + int(self.runs[:, 1].sum()))

    def log10_share(self, count: np.ndarray | int) -> np.ndarray:
        """Return the smoothed unigram log10 probability of a token with the given training count."""
        return np.log10((count + SMOOTHING) / self._mass)

    def unit_shares(self) -> np.ndarray:
        """Return the smoothed unigram probabilities of the first `n_units` units, pooling the rest into `RARE`."""
        smoothed_counts = self.unit_counts(np.arange(END, self.n_units)) + SMOOTHING
        masses = np.append(
            max(self._mass - smoothed_counts.sum(), SMOOTHING), smoothed_counts
        )
        return masses / masses.sum()

    def unit_counts(self, units: np.ndarray) -> np.ndarray:
        """Return the training count of each given unit."""
        counts = np.append([0, self.n_docs], self.runs[:, 0])
        run_ends = np.cumsum(np.append([1, 1], self.runs[:, 1]))
        lookup = counts[
            np.searchsorted(
                run_ends, np.arange(min(run_ends[-1], _TABLED_UNITS)), side="right"
            )
        ]
        result = lookup.take(units, mode="clip")
        is_out_of_range = units >= len(lookup)
        result[is_out_of_range] = counts[
            np.searchsorted(run_ends, units[is_out_of_range], side="right")
        ]
        return result

    def codes(self) -> WordCodes:
        """Build the binary codes for all words beyond the first `n_units` units."""
        lengths = np.diff(
            (FIRST_WORD + np.cumsum(self.runs[:, 1]) - self.n_units).clip(min=0),
            prepend=0,
        )
        return WordCodes(self.runs[lengths > 0, 0] + SMOOTHING, lengths[lengths > 0])

    @property
    def _mass(self) -> float:
        return self.n_tokens + SMOOTHING * (
            self.runs[:, 1].sum() + (self.n_docs > 0) + 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and a `words` table with each training `word`, its `count` and `unit`."""

    network: Network
    vocabulary: Vocabulary
    words: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, architecture: Architecture = Architecture()
    ) -> "LanguageModel":
        """Count all tokens in `docs` and train the network on them for one epoch.

        Documents are assigned to phases and learners by hash, so the model is independent of input partitioning and
        size limits. In each phase, all learners start from the same weights and their results are averaged. Null or
        empty text counts as one end token, and duplicate rows are all counted. Empty input gives an untrained model.
        """
        return cls._fit(docs, F.lit(True), architecture)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        architecture: Architecture = Architecture(),
    ) -> tuple["LanguageModel", DataFrame]:
        """Fit on the rows matching `is_training` and score all documents, encoding each only once."""
        model, encoded = cls._fit(docs, is_training, architecture)
        return model, model._scored(encoded)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score`.

        `score` is the model's log10 probability of the full text, including its end token, and `base_score` is the
        smoothed unigram baseline. Null or empty text counts as one end token. Even a very long text is processed
        sequentially on one core. Rows with null or duplicate IDs are scored independently, extra columns are ignored,
        and empty input gives no rows. Only units and rare words are shuffled, never the full text.
        """
        return self._scored(_encode_documents(docs, F.lit(False), self.words))

    def save(self, path: str) -> None:
        """Save the model to the new directory `path`. Weights are written last, so a model that loads is complete."""
        self.words.write.parquet(f"{path}/words")
        params = {
            "architecture": asdict(self.network.architecture),
            "n_docs": self.vocabulary.n_docs,
            "weights": self.network.weights.tolist(),
        }
        save_parameters(self.words.sparkSession, params, f"{path}/network")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`, to score other corpora without retraining."""
        params = load_parameters(spark, f"{path}/network")
        words = spark.read.parquet(f"{path}/words")
        architecture = Architecture(**params["architecture"])
        weights = np.array(params["weights"], np.float32)
        vocabulary = Vocabulary(
            _count_frequencies(words), params["n_docs"], architecture.max_units
        )
        return cls(
            Network(architecture, vocabulary.n_units, weights, vocabulary.codes()),
            vocabulary,
            words,
        )

    @classmethod
    def _fit(
        cls, docs: DataFrame, is_training: Column, architecture: Architecture
    ) -> tuple["LanguageModel", DataFrame]:
        spark = docs.sparkSession
        partial_counts = (
            docs.filter(is_training)
            .select(to_utf8("text").alias("text"))
            .mapInArrow(_count_words, _COUNTS)
        )
        with small_batches(spark, _COUNTING_BATCH_BYTES):
            counts = materialize(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
        hashed = counts.filter(F.length("word") > 0).withColumn(
            "hash", F.xxhash64("word")
        )
        indexed = with_row_index(
            hashed, [descending("count"), "hash"], "unit", start=FIRST_WORD
        )
        words = materialize(indexed.drop("hash"))
        n_docs = (
            counts.filter(F.length("word") == 0).agg(F.sum("count")).first()[0] or 0
        )
        vocabulary = Vocabulary(
            _count_frequencies(words), n_docs, architecture.max_units
        )
        encoded = _encode_documents(docs, is_training, words)

        n_learners = math.ceil(
            vocabulary.n_tokens / N_AVERAGINGS / architecture.tokens_per_learner
        )
        network = Network.initial(
            architecture, vocabulary.unit_shares(), vocabulary.codes()
        )
        with small_batches(spark, _NETWORK_BATCH_BYTES):
            for phase in range(N_AVERAGINGS):
                phase_docs, learning_rate = encoded.filter(
                    F.col("phase") == phase
                ), architecture.learning_rate * (1 - phase / N_AVERAGINGS)
                network = _train_phase(
                    network,
                    phase_docs,
                    min(max(n_learners, 1), architecture.max_learners),
                    learning_rate,
                )
        return cls(network, vocabulary, words), encoded

    def _scored(self, encoded: DataFrame) -> DataFrame:
        get_scorer = cache_per_worker(
            encoded.sparkSession, partial, _score_texts, self.network, self.vocabulary
        )

        @F.arrow_udf(
            "struct<n_tokens bigint, n_known bigint, base_score double, score double>"
        )
        def score_batch(
            units: pa.Array, rare_positions: pa.Array, rare_units: pa.Array
        ) -> pa.Array:
            return get_scorer()(*_unpack_units(units, rare_positions, rare_units))

        with small_batches(encoded.sparkSession, _NETWORK_BATCH_BYTES):
            return materialize(
                encoded.select("doc_id", score_batch(*_UNITS).alias("found")).select(
                    "doc_id", "found.*"
                )
            )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(texts, _BYTE_KINDS, _LOWER_CASE)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for each batch of texts. The empty word represents the end-of-document token."""
    for batch in batches:
        chunks = (
            _tokenize(batch["text"][rows])[0]
            for rows in iter_slices(unpack_binary(batch["text"])[1], _SLICE_BYTES)
        )
        words = pa.chunked_array(
            [chunk.cast(pa.binary()) for chunk in chunks], pa.binary()
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
        yield pa.record_batch({"word": [b""], "count": [len(batch)]})


def _count_frequencies(words: DataFrame) -> np.ndarray:
    return np.array(
        sorted(words.groupBy("count").agg(F.count("*")).collect(), reverse=True),
        np.int64,
    ).reshape(-1, 2)


def _encode_documents(
    docs: DataFrame, is_training: Column, words: DataFrame
) -> DataFrame:
    """Encode documents with a pseudorandom `rank` and store them partitioned by training `phase` (null if held out).

    `units` holds 32 bits per token, with a `RARE` placeholder for every word that isn't broadcast. `rare_places`
    indexes the placeholders that represent known words, and `rare_units` holds the 64-bit units of those words.
    """
    spark = docs.sparkSession
    path = new_run_dir(docs.sparkSession, "encoded")
    is_common = (F.col("unit") < FIRST_WORD + BROADCAST_WORDS) & (
        F.length("word") <= BROADCAST_WORD_BYTES
    )
    common_words = words.filter(is_common).toArrow()
    known_words = common_words["word"].combine_chunks().cast(pa.large_binary())
    units = common_words["unit"].to_numpy()
    get_encoder = cache_per_worker(
        spark,
        partial,
        _encode_texts,
        known_words,
        np.append(units, RARE).astype(np.uint32),
    )
    schema = "struct<units binary, rare_words array<binary>>"
    rank = F.xxhash64("doc_id", "text")
    tokenized = docs.select(
        "doc_id",
        rank.alias("rank"),
        F.when(is_training, F.pmod(F.shiftright(rank, 32), F.lit(N_AVERAGINGS))).alias(
            "phase"
        ),
        map_text_batches(
            "text", lambda texts: get_encoder()(texts), schema, _SLICE_BYTES
        ).alias("found"),
    )
    with small_batches(spark, _SLICE_BYTES):
        tokenized = materialize(
            tokenized.select(
                "*", "found.*", F.monotonically_increasing_id().alias("row")
            ).drop("found")
        )
    rare_tokens = tokenized.select(
        "row", F.posexplode("rare_words").alias("place", "word")
    )
    rare_matches = join_lookup(
        rare_tokens,
        words.filter(~is_common).select("word", "unit"),
        ["word"],
        spread_by=["row"],
    )
    rare_by_row = rare_matches.groupBy("row").agg(
        F.expr("collect_list(place) rare_places"),
        F.expr("collect_list(unit) rare_units"),
    )
    encoded = tokenized.drop("rare_words").join(rare_by_row, "row", "left").drop("row")
    encoded.write.partitionBy("phase").parquet(path, compression="zstd")
    # Coalesce the small files, since too few tokens per batch would give the network too few parallel sequences.
    return (
        spark.read.schema(encoded.schema)
        .parquet(path)
        .coalesce(max(tokenized.rdd.getNumPartitions(), 1))
    )


def _encode_texts(
    known: pa.Array, their_units: np.ndarray, texts: pa.Array
) -> pa.Array:
    words, offsets = _tokenize(texts)
    units = their_units[pc.index_in(words, known).fill_null(-1).to_numpy()]
    rare_indices = np.flatnonzero(units == RARE)
    terminated_units = np.insert(units, offsets[1:], END)
    return record(
        units=pack_binary(
            terminated_units, (offsets + np.arange(len(offsets))) * units.itemsize
        ).cast(pa.binary()),
        rare_words=to_list_array(
            words.take(rare_indices).cast(pa.binary()),
            np.searchsorted(rare_indices, offsets),
        ),
    )


def _unpack_units(
    packed: pa.Array, rare_positions: pa.Array, rare_units: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the units of encoded documents, with rare units filled in, and the document offsets."""
    data, offsets = unpack_binary(packed)
    units = data.view(np.uint32).astype(np.int64)
    offsets = offsets // 4
    placeholders = np.flatnonzero(units == RARE)
    placeholder_offsets = np.repeat(
        np.searchsorted(placeholders, offsets[:-1]),
        rare_positions.value_lengths().fill_null(0).to_numpy(),
    )
    units[placeholders[placeholder_offsets + rare_positions.flatten().to_numpy()]] = (
        rare_units.flatten().to_numpy()
    )
    return units, offsets


def _train_phase(
    network: Network, encoded: DataFrame, n_learners: int, learning_rate: float
) -> Network:
    """Train for one phase and average the learners' weights per block, weighted by each learner's token count."""
    network_args = network.architecture, network.n_units, network.weights, network.codes
    get_initial_network = cache_per_worker(encoded.sparkSession, Network, *network_args)
    learner_id = F.pmod("rank", F.lit(n_learners)).cast("int")
    partitioned = encoded.repartitionById(n_learners, learner_id).sortWithinPartitions(
        "rank"
    )
    learner_weights = partitioned.mapInArrow(
        partial(_learn, get_initial_network, learning_rate),
        "block int, n_tokens bigint, weights binary",
    )
    blocks = (
        learner_weights.groupBy("block")
        .applyInArrow(_average_weights, "block int, weights binary")
        .collect()
    )
    if not blocks:
        return network
    weights = np.concatenate(
        [np.frombuffer(block.weights, np.float32) for block in sorted(blocks)]
    )
    return network.with_weights(weights)


def _learn(
    start: Callable[[], Network],
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = start().with_weights(start().weights.copy())
    n_tokens = Learner(network, learning_rate).train(
        _unpack_units(*batch.select(_UNITS).columns)[0] for batch in batches
    )
    if n_tokens:
        blocks = [
            block.tobytes() for block in np.array_split(network.weights, _WEIGHT_BLOCKS)
        ]
        block_ids = np.arange(len(blocks), dtype=np.int32)
        yield pa.record_batch(
            {
                "block": block_ids,
                "n_tokens": [n_tokens] * len(blocks),
                "weights": blocks,
            }
        )


def _average_weights(results: pa.Table) -> pa.Table:
    weights = [
        np.frombuffer(block, np.float32) for block in results["weights"].to_pylist()
    ]
    mean = np.average(weights, axis=0, weights=results["n_tokens"].to_numpy())
    return pa.table(
        {"block": results["block"][:1], "weights": [mean.astype(np.float32).tobytes()]}
    )


def _score_texts(
    network: Network, vocabulary: Vocabulary, units: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Score each text as its baseline plus the log10 likelihood ratio of its units, network versus unigram model."""

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    counts = vocabulary.unit_counts(units)
    n_known = sum_per_text(counts > 0)
    base_score = sum_per_text(vocabulary.log10_share(counts))
    unit_score = sum_per_text(
        np.log10(vocabulary.unit_shares())[
            np.where(units < vocabulary.n_units, units, RARE)
        ]
    )
    gain = network.log_likelihoods(units, offsets) / math.log(10) - unit_score
    return record(
        n_tokens=np.diff(offsets),
        n_known=n_known,
        base_score=base_score,
        score=base_score + gain,
    )
