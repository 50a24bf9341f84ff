"""Exact counts of all frequent n-grams, computed from one FM-index per corpus shard.

Nearly all n-grams are rare, but a single shard cannot tell which, so the indexes are traversed twice. The first pass
adds each n-gram's count to a hashed counter, which costs three bytes and gives an upper bound on its total. The second
pass extends only potentially frequent n-grams, to the left and to the right, and decodes those reached from both
directions. Their counts are summed across shards with the n-gram text as the key, so results never depend on a hash.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import (
    hashes_of,
    rebatch_by_bytes,
    splitmix64,
    small_batches,
    split_words,
    total_bytes,
    unpack_binary,
    to_utf8,
)
from cohortlens.llm.fm_index import BidirectionalIndex, Extensions, Intervals
from cohortlens.llm.packets import PACKET, RecordType, Router
from cohortlens.runtime import materialize, new_run_dir

SHARD_BYTES = 2**22
UNKNOWN_LANGUAGE = "und"

# There are 2 ** COUNTER_BITS counters per shard of text, so hash collisions add about two occurrences to each.
COUNTER_BITS = 20

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_KINDS = bytes(0 if value in b" \t" else 1 + (value in _BREAKS) for value in range(256))
_SPELLING = bytes(
    _BREAKS[0] if value in _BREAKS else value for value in range(256)
).lower()

_INDEX = RecordType("index", ("forward", "backward"))
_VOCABULARY = RecordType("vocabulary", ("language",), text="word")
_TALLY = RecordType("tally", ("address", "shard", "counter", "count"))
_FULL = RecordType("full", ("address", "shard", "counter"))
_NGRAM = RecordType("ngram", ("address", "count"), text="text")

_SHARD = "address int, shard bigint, transforms binary, vocabulary binary, langs array<binary>, totals array<bigint>"
_MAX_TABLE_BUCKETS = 100_000


def frequent_ngrams(
    docs: DataFrame, max_words: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Find every n-gram of up to `max_words` words that occurs at least `min_count` times in one language.

    The first DataFrame holds each n-gram's `lang`, `phrase`, `n_words` and `count`. The second holds the total word
    count of each `lang` as `lang_words`.
    """
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).cast("binary")
    texts = docs.select(language.alias("lang"), to_utf8("text").alias("text"))
    n_shards = math.ceil(texts.agg(total_bytes("text")).first()[0] / SHARD_BYTES)
    router = Router(max(n_shards, docs.sparkSession.sparkContext.defaultParallelism))

    def find_frequent_counters(partial_counts: pa.Table) -> pa.Table:
        return _find_frequent_counters(router, min_count, partial_counts)

    def generate_candidates(shards: pa.Table, frequent_counters: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _emit_candidates(router, max_words, shards, frequent_counters)
        )

    def aggregate_candidates(candidates: pa.Table) -> pa.Table:
        return _sum(min_count, candidates)

    with _as_bucketed_table(
        texts.mapInArrow(partial(_build_shard_indexes, router, max_words), _SHARD),
        router.n_addresses,
    ) as shards:
        partial_counts = shards.mapInArrow(
            partial(_emit_partial_counts, router, max_words), PACKET
        )
        frequent_counters = router.relay(
            router.deliver(partial_counts, _TALLY).applyInArrow(
                find_frequent_counters, PACKET
            ),
            _FULL,
        )
        candidates = (
            shards.groupBy("address")
            .cogroup(frequent_counters.groupBy("address"))
            .applyInArrow(generate_candidates, PACKET)
        )
        counts = router.deliver(candidates, _NGRAM).applyInArrow(
            aggregate_candidates, "text binary, count bigint"
        )
        phrases = counts.selectExpr(
            "count",
            "string(text) AS entry",
            r"substring_index(entry, '\n', -1) AS phrase",
        )
        lang_expr = "left(entry, length(entry) - length(phrase) - 1) AS lang"
        ngrams = phrases.selectExpr(
            lang_expr, "phrase", "size(split(phrase, ' ')) AS n_words", "count"
        )
        shard_totals = shards.selectExpr(
            "inline(arrays_zip(langs, totals))"
        ).selectExpr("string(langs) AS lang", "totals")
        return materialize(ngrams), materialize(
            shard_totals.groupBy("lang").agg(F.sum("totals").alias("lang_words"))
        )


@contextmanager
def _as_bucketed_table(shards: DataFrame, n_addresses: int) -> Iterator[DataFrame]:
    """Yield the shards as a temporary bucketed table in shared storage, so cogrouping never shuffles an index."""
    spark = shards.sparkSession
    table_name = f"fm_index_{uuid.uuid4().hex}"
    options = {
        "path": new_run_dir(spark, "fm-index"),
        "compression": "none",
        "maxRecordsPerFile": 1,
    }
    with small_batches(spark):
        shards.write.bucketBy(
            min(n_addresses, _MAX_TABLE_BUCKETS), "address"
        ).saveAsTable(table_name, "parquet", **options)
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _build_shard_indexes(
    route: Router, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one FM-index per shard. A shard is a contiguous slice of one input partition, so no text is shuffled."""
    for batch_index, docs in enumerate(rebatch_by_bytes(batches, "text", SHARD_BYTES)):
        languages = docs["lang"].dictionary_encode()
        symbols, language_ids, words = _encode_symbols(
            docs["text"], languages.indices.to_numpy()
        )
        if len(words):
            index = BidirectionalIndex.build(symbols, depth)
            shard_id = TaskContext.get().partitionId() << 32 | batch_index
            totals = np.bincount(
                language_ids, index.symbols().size, len(languages.dictionary)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "address": route.address_of(np.array([shard_id])).astype(np.int32),
                    "shard": [shard_id],
                    "transforms": _INDEX.encode(
                        vars(index), np.array([0, len(symbols)])
                    ),
                    "vocabulary": _VOCABULARY.encode(
                        {"language": language_ids, "word": words},
                        np.array([0, len(words)]),
                    ),
                    "langs": [languages.dictionary.to_pylist()],
                    "totals": [totals.tolist()],
                }
            )


def _encode_symbols(
    texts: pa.Array, languages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the texts as 1-based word IDs with a separator before each segment, plus each ID's language and word."""
    tokens, offsets = split_words(texts, _KINDS, _SPELLING)
    words = tokens.dictionary_encode()
    data, starts = unpack_binary(words.dictionary)
    codes = np.where(data[starts[:-1]] == _BREAKS[0], -1, np.arange(len(starts) - 1))[
        words.indices.to_numpy()
    ]
    codes |= np.repeat(languages.astype(np.int64) << 32, np.diff(offsets))
    symbols = pa.array(np.insert(codes, offsets[:-1], -1)).dictionary_encode()
    language_ids, word_indices = divmod(symbols.dictionary.to_numpy()[1:], 2**32)
    return symbols.indices.to_numpy(), language_ids, words.dictionary.take(word_indices)


class _Shard:
    """A deserialized shard. Word indices are 0-based, one less than the corresponding symbols."""

    def __init__(self, row: dict):
        vocabulary = _VOCABULARY.decode([row["vocabulary"]])
        langs = pa.array(row["langs"], pa.large_binary())
        self.name = row["shard"]
        self.index = BidirectionalIndex(**_INDEX.decode([row["transforms"]]))
        self.words = vocabulary["word"]
        self.langs = langs.take(vocabulary["language"])
        self.word_hashes = (
            hashes_of(self.words) ^ splitmix64(hashes_of(langs))[vocabulary["language"]]
        )

    def extend_left(
        self, patterns: Intervals, hashes: np.ndarray
    ) -> tuple[Extensions, np.ndarray]:
        """Return the left extensions of `patterns` and their hashes, which are consistent across shards."""
        extensions = self.index.extend_left(patterns)
        return (
            extensions,
            splitmix64(hashes)[extensions.pattern]
            + self.word_hashes[extensions.symbol - 1],
        )

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Decode each row of word indices to its language, a newline, and its space-separated words."""
        space, newline = pa.array([b" ", b"\n"], pa.large_binary())
        phrases = pc.binary_join_element_wise(
            *map(self.words.take, word_indices.T), space
        )
        return pc.binary_join_element_wise(
            self.langs.take(word_indices[:, 0]), phrases, newline
        )


def _locate_counters(
    route: Router, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the address of each n-gram's counter and the counter's index at that address."""
    return route.address_of(hashes), (hashes >> 64 - COUNTER_BITS).view(np.int64)


def _emit_partial_counts(
    route: Router, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (_Shard(row) for batch in batches for row in batch.to_pylist()):
        patterns = shard.index.symbols()
        hashes = shard.word_hashes
        for n_words in range(1, depth + 1):
            if n_words > 1:
                (_, _, patterns), hashes = shard.extend_left(patterns, hashes)
            fields = [
                *_locate_counters(route, hashes),
                np.full(len(hashes), shard.name),
                patterns.size,
            ]
            yield route.send(
                _TALLY, dict(zip(("address", "counter", "shard", "count"), fields))
            )


def _find_frequent_counters(
    route: Router, min_count: int, packets: pa.Table
) -> pa.Table:
    """Find the counters that reach `min_count` and route them back to the shards that contributed to them."""
    partial_counts = _TALLY.among(packets)
    is_frequent = (
        np.bincount(partial_counts["counter"], partial_counts["count"]) >= min_count
    )[partial_counts["counter"]]
    address, shard, counter = (
        partial_counts[name][is_frequent] for name in ("address", "shard", "counter")
    )
    frequent_counters = {
        "address": route.address_of(shard),
        "shard": shard,
        "counter": address << 32 | counter,
    }
    return pa.table(route.send(_FULL, frequent_counters))


def _emit_candidates(
    route: Router, depth: int, rows: pa.Table, packets: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit candidate n-grams: those whose counter is frequent and whose prefix and suffix are both candidates."""
    frequent_counters = _FULL.among(packets)
    for shard in map(_Shard, rows.to_pylist()):
        patterns, hashes = shard.index.symbols(), shard.word_hashes
        word_indices, candidate_indices = np.arange(len(hashes))[:, None], np.arange(
            len(hashes)
        )
        shard_counters = pa.array(
            frequent_counters["counter"][frequent_counters["shard"] == shard.name]
        )
        for n_words in range(1, depth + 1):
            if n_words > 1:
                right_extension_starts = shard.index.extend_right(patterns).longer.low
                (parent_indices, symbol, patterns), hashes = shard.extend_left(
                    patterns, hashes
                )
                word_indices = np.column_stack(
                    [symbol - 1, word_indices[parent_indices]]
                )
                candidate_indices = np.flatnonzero(
                    np.isin(patterns.low, right_extension_starts, kind="table")
                )
            address, counter = _locate_counters(route, hashes[candidate_indices])
            is_frequent = pc.is_in(
                pa.array(address << 32 | counter), shard_counters
            ).to_numpy(zero_copy_only=False)
            hashes, word_indices, *interval_fields = (
                values[candidate_indices[is_frequent]]
                for values in (hashes, word_indices, *patterns)
            )
            patterns, texts = Intervals(*interval_fields), shard.spelled(word_indices)
            yield route.send(
                _NGRAM,
                {
                    "address": address[is_frequent],
                    "count": patterns.size,
                    "text": texts,
                },
            )


def _sum(min_count: int, packets: pa.Table) -> pa.Table:
    totals = (
        pa.table(_NGRAM.among(packets))
        .group_by("text", use_threads=False)
        .aggregate([("count", "sum")])
    )
    frequent = totals.filter(pc.field("count_sum") >= min_count)
    return pa.table(
        {"text": frequent["text"].cast(pa.binary()), "count": frequent["count_sum"]}
    )
