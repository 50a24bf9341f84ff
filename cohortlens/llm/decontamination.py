"""Benchmark decontamination: find corpus passages that also occur in a benchmark."""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    cache_per_worker,
    record,
    concat_ranges,
    to_utf8,
)
from cohortlens.llm.tables import hashable_columns
from cohortlens.llm.wu_manber import PatternSet
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.running import RunningSum, with_running_sums
from cohortlens.runtime import materialize

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 * 2**20

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_PLAIN_SPELLING = bytes(
    value if value in _WORD_BYTES else ord(" ") for value in range(256)
).lower()
_BYTES_PER_ITEM = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. A hit is a document word inside a window match.
    Adds or replaces the columns `n_words`, `n_hit`, `hit_spans` (half-open ranges of hits from `start` to `stop`),
    `item_ids` (sorted ids of the matched items) and `contaminated`.

    Null and empty texts have no words, so such items match nothing. Items sharing an id are treated as one. Items with
    a null id produce hits but are omitted from `item_ids`. Duplicate documents are preserved, and empty input gives an
    empty result. An empty benchmark flags no documents. A very long text is searched whole, using about ten times its
    size in memory.

    A benchmark larger than `BENCHMARK_BYTES_PER_PASS` takes several scans, and only their hits are materialized.
    The texts are never copied, and are shuffled only if there are too many hits to broadcast.
    """
    search_cols = _iter_search_columns(benchmark, window_words)
    matches = next(search_cols)
    salt_cols = hashable_columns(docs)
    hit_spans = matches["hit_spans"]
    item_ids = matches["item_ids"]
    # Make the temporary column names longer than any existing name to avoid collisions.
    join_key, hits_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("digest", "hits")
    )
    if other_hits := [_find_hits(docs, search_col) for search_col in search_cols]:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        )
        by_digest = reduce(DataFrame.union, other_hits).groupBy(
            F.col("digest").alias(join_key)
        )
        docs = docs.withColumn(join_key, _text_digest())
        docs = join_lookup(
            docs,
            materialize(by_digest.agg(F.struct(*agg_exprs).alias(hits_col))),
            [join_key],
            salt_cols,
            "left",
        )
        hit_spans = F.coalesce(
            _merge_intervals(F.concat(hit_spans, f"{hits_col}.hit_spans")), hit_spans
        )
        item_ids = F.coalesce(F.concat(item_ids, f"{hits_col}.item_ids"), item_ids)
    sorted_ids = F.sort_array(F.array_distinct(F.array_compact(item_ids)))
    docs = docs.withColumns(
        {"n_words": matches["n_words"], "hit_spans": hit_spans, "item_ids": sorted_ids}
    ).drop(join_key, hits_col)
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return docs.withColumns({"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged."""
    flagged = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window_words
    )
    return flagged.filter("NOT contaminated").select("row.*")


class _WordBuffer:
    """Normalized texts concatenated into one byte string, with a single space on either side of every word.

    Each text ends with a NUL sentinel word. Real words never contain NUL, so a match cannot span two texts.
    """

    def __init__(self, texts: pa.Array):
        normalized = (
            b"".join(
                b" %b \0" % text.translate(_PLAIN_SPELLING)
                for text in texts.to_pylist()
            )
            + b" "
        )
        data = np.frombuffer(normalized, np.uint8)
        is_space = data == ord(" ")
        data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        self.text = data.tobytes()
        self.spaces = np.flatnonzero(data == ord(" "))
        self.first_word = np.append(
            0, np.searchsorted(self.spaces, np.flatnonzero(data == 0))
        )
        self.n_words = np.diff(self.first_word) - 1


class _WindowIndex:
    """Inverted index from each distinct window to the benchmark items that contain it."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        items = _WordBuffer(texts)
        width = np.minimum(items.n_words, window_words)
        n_windows = np.where(width > 0, items.n_words - width + 1, 0)
        item_idx = np.repeat(np.arange(len(texts)), n_windows)
        first_word = concat_ranges(items.first_word[:-1], n_windows)
        starts = items.spaces[first_word]
        stops = items.spaces[first_word + width[item_idx]] + 1

        windows = (items.text[start:stop] for start, stop in zip(starts, stops))
        window_ids = (
            pa.array(windows, pa.large_binary(), size=len(starts))
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_idx, self._n_owners = np.unique(
            window_ids, return_index=True, return_counts=True
        )
        self._owners, self._first_owner = item_idx[
            np.argsort(window_ids)
        ], lengths_to_offsets(self._n_owners)
        self._item_ids = item_ids
        self._width = width[item_idx[first_idx]]
        self._patterns = PatternSet(
            items.text, starts[first_idx], (stops - starts)[first_idx]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        docs = _WordBuffer(texts)
        is_hit = np.zeros(len(docs.spaces), bool)
        matches = [np.empty((2, 0), np.int64)]
        for positions, windows in self._patterns.find(docs.text):
            first_word = np.searchsorted(docs.spaces, positions)
            is_hit[concat_ranges(first_word, self._width[windows])] = True
            matches.append(
                _distinct_pairs(
                    np.searchsorted(docs.first_word, first_word, "right") - 1, windows
                )
            )

        doc_idx, window_idx = _distinct_pairs(*np.hstack(matches))
        n_owners = self._n_owners[window_idx]
        doc_idx, item_idx = _distinct_pairs(
            np.repeat(doc_idx, n_owners),
            self._owners[concat_ranges(self._first_owner[window_idx], n_owners)],
        )

        spans = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        span_offsets = np.searchsorted(spans[:, 0], docs.first_word)
        start, stop = spans.T - np.repeat(docs.first_word[:-1], np.diff(span_offsets))
        return record(
            n_words=docs.n_words,
            hit_spans=to_list_array(record(start=start, stop=stop), span_offsets),
            item_ids=to_list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(doc_idx, np.arange(len(texts) + 1)),
            ),
        )


def _iter_search_columns(benchmark: DataFrame, window_words: int) -> Iterator[Column]:
    """Split the benchmark into chunks small enough to broadcast, and yield a column of matches in `text` for each."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", to_utf8("text").alias("text"))
    item_size = F.length("text") + _BYTES_PER_ITEM
    total_size = items.agg(F.sum(item_size)).first()[0] or 0
    chunks = [items]
    if total_size > BENCHMARK_BYTES_PER_PASS:
        with_offsets = materialize(
            with_running_sums(items, RunningSum("end", item_size, ["item_id"]))
        )
        starts = range(0, total_size, BENCHMARK_BYTES_PER_PASS)
        chunks = [
            with_offsets.filter(
                F.col("end").between(start + 1, start + BENCHMARK_BYTES_PER_PASS)
            )
            for start in starts
        ]

    id_type = items.schema["item_id"].dataType.simpleString()
    fields = f"n_words bigint, hit_spans array<struct<start bigint, stop bigint>>, item_ids array<{id_type}>"
    for chunk in chunks:
        item_ids, texts = (
            values.combine_chunks()
            for values in chunk.select("item_id", "text").toArrow().columns
        )
        get_index = cache_per_worker(
            benchmark.sparkSession, _WindowIndex, item_ids, texts, window_words
        )
        yield map_text_batches(
            "text",
            lambda docs, get_index=get_index: get_index()(docs),
            f"struct<{fields}>",
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(to_utf8("text"), 256))


def _find_hits(docs: DataFrame, search_col: Column) -> DataFrame:
    """Run one scan and return the hits for each distinct matching text, keyed by its digest."""
    matched_docs = docs.select("text", search_col.alias("found")).filter(
        "size(found.hit_spans) > 0"
    )
    return materialize(
        matched_docs.select(
            _text_digest().alias("digest"), "found.hit_spans", "found.item_ids"
        ).distinct()
    )


def _distinct_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return np.stack(np.divmod(np.unique(major << 32 | minor), 2**32))


def _merge_intervals(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("stop", F.greatest(last["stop"], span["stop"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["stop"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans),
        F.array().cast("array<struct<start bigint, stop bigint>>"),
        merge_span,
    )
