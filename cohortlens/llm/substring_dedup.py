"""Exact substring deduplication: remove long spans that occur earlier in the corpus (Lee et al. 2022)."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column
from cohortlens.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    record,
    rebatch_by_bytes,
    iter_slices,
    total_bytes,
    unpack_binary,
    to_utf8,
)
from cohortlens.llm.de_bruijn import find_repeated_paths
from cohortlens.llm.tables import hashable_columns
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.running import with_row_index
from cohortlens.runtime import materialize

ADDED_COLUMNS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
    "kept_text": "binary",
}

_PATH_KEYS = ["origin", "first_edge"]
_IS_LATER_OCCURRENCE = "doc != origin OR start != first_edge"
_DIGEST_BYTES = 16


def remove_repeated_spans(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` (half-open word ranges) and `kept_text` (the text without them).

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it falls in a window
    of `window_words` consecutive words that also occurs earlier, either under a smaller `doc_id` or at an earlier
    position in the same text. All windows are matched against the original input. Each span is removed along with its
    trailing whitespace, and the remaining text is preserved byte for byte.

    Nothing is removed from null or empty texts, or from those shorter than a window; null text yields an empty
    `kept_text`. Null ids sort last, and different texts with the same id are ordered by SHA-256. Rows with the same id
    and text count as one document and all get the same result. Empty input produces empty output. The added columns
    overwrite existing columns of the same name. Very long texts are processed whole, using about 30x their size in
    memory.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    # Alias passthrough columns by index to avoid name collisions with intermediate columns.
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ADDED_COLUMNS
    ]
    aliases = {
        name if name in ("doc_id", "text") else f"carried_{i}": name
        for i, name in enumerate(passthrough_cols)
    }
    df, texts, n_bytes = _assign_doc_numbers(
        docs.select(*(column(name).alias(alias) for alias, name in aliases.items()))
    )

    occurrences = find_repeated_paths(texts, window_words, n_bytes).occurrences
    repeats = _subtract_edge_ranges(
        occurrences.filter(_IS_LATER_OCCURRENCE),
        _find_hash_collisions(texts, occurrences, window_words),
    )
    joined = join_lookup(
        df, materialize(repeats), ["doc"], spread_by=hashable_columns(df), how="left"
    )
    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in ADDED_COLUMNS.items()
    )
    deduplicated = joined.withColumn(
        "cut",
        F.arrow_udf(_make_span_remover(window_words), result_type)(
            to_utf8("text"), "bounds"
        ),
    )
    result = deduplicated.select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()), "cut.*"
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def _assign_doc_numbers(df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return `df` with a bigint sort key `doc`, the binary `text` of each document, and the total text bytes."""
    n_rows, n_ids, n_bytes = df.agg(
        F.count("*"), F.count_distinct("doc_id"), total_bytes("text")
    ).first()
    if n_ids == n_rows:
        df = df.withColumn("doc", F.col("doc_id").cast("bigint"))
        return df, df.select("doc", to_utf8("text").alias("text")), n_bytes
    df = df.withColumn(
        "identity", F.struct("doc_id", F.sha2(to_utf8("text"), 256).alias("digest"))
    )
    doc_numbers = with_row_index(
        materialize(df.select("identity.*").distinct()), ["doc_id", "digest"], "doc"
    )
    lookup = materialize(
        doc_numbers.select(F.struct("doc_id", "digest").alias("identity"), "doc")
    )
    df = join_lookup(df, lookup, ["identity"], spread_by=hashable_columns(df)).drop(
        "identity"
    )
    return (
        df,
        df.select("doc", to_utf8("text").alias("text")).dropDuplicates(["doc"]),
        n_bytes,
    )


def _find_hash_collisions(
    texts: DataFrame, occurrences: DataFrame, k: int
) -> DataFrame:
    """Return edges that match an earlier edge only by hash, by verifying each path against the source text.

    Whole paths are compared first. If the occurrences of a multi-edge path differ, they are compared edge by edge.
    """
    mismatches = materialize(_find_mismatched_occurrences(texts, occurrences, k))
    ambiguous = mismatches.filter("n_edges > 1").select(_PATH_KEYS).distinct()
    if ambiguous.isEmpty():
        return mismatches
    exploded = join_lookup(occurrences, ambiguous, _PATH_KEYS, ["doc"]).selectExpr(
        "*", "explode(sequence(0, n_edges - 1)) step"
    )
    edges = exploded.selectExpr(
        "origin",
        "first_edge + step first_edge",
        "1L n_edges",
        "doc",
        "start + step start",
    )
    return mismatches.filter("n_edges = 1").unionByName(
        _find_mismatched_occurrences(texts, edges, k)
    )


def _find_mismatched_occurrences(
    texts: DataFrame, occurrences: DataFrame, k: int
) -> DataFrame:
    """Return the later path occurrences whose words differ from those of every earlier occurrence."""
    matched_texts = join_lookup(
        texts,
        materialize(occurrences.select("doc").distinct()),
        ["doc"],
        spread_by=["doc"],
    )
    doc_paths = occurrences.groupBy("doc").agg(
        F.collect_list(F.struct("start", "n_edges", *_PATH_KEYS)).alias("paths")
    )
    schema = "doc bigint, start bigint, n_edges bigint, origin bigint, first_edge bigint, digest binary"
    digests = matched_texts.join(doc_paths.hint("shuffle_hash"), "doc").mapInArrow(
        partial(_extract_path_text, k), schema
    )
    earliest = digests.groupBy("digest").agg(
        F.min(F.struct("doc", "start", "n_edges", *_PATH_KEYS)).alias("first")
    )
    return earliest.select("first.*").filter(_IS_LATER_OCCURRENCE)


def _extract_path_text(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", SLICE_BYTES):
        paths = batch["paths"].flatten()
        n_paths = batch["paths"].value_lengths().to_numpy()
        starts = paths.field("start").to_numpy()
        n_edges = paths.field("n_edges").to_numpy()
        word_bounds = np.column_stack([starts, starts + n_edges + k - 1])
        digests = []
        for text, (low, high) in zip(
            batch["text"].to_pylist(), pairwise(lengths_to_offsets(n_paths))
        ):
            normalized = b" %b " % b" ".join(text.split())
            space_offsets = np.flatnonzero(
                np.frombuffer(normalized, np.uint8) == ord(" ")
            )
            for start, end in space_offsets[word_bounds[low:high]].tolist():
                digests.append(
                    hashlib.blake2b(
                        normalized[start:end], digest_size=_DIGEST_BYTES
                    ).digest()
                )
        columns = [
            np.repeat(batch["doc"].to_numpy(), n_paths),
            *paths.flatten(),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(
            columns, ["doc", "start", "n_edges", *_PATH_KEYS, "digest"]
        )


def _subtract_edge_ranges(repeats: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Subtract `exclusions` from the edge ranges in `repeats`, returning sorted start/end `bounds` per `doc`."""
    signed = repeats.withColumn("sign", F.lit(1)).unionByName(
        exclusions.withColumn("sign", F.lit(-1))
    )
    deltas = signed.selectExpr(
        "doc", "stack(2, start, sign, start + n_edges, -sign) AS (edge, change)"
    )
    net_deltas = (
        deltas.groupBy("doc", "edge")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    return net_deltas.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.col("edge").cast("int"))).alias("bounds")
    )


def _make_span_remover(k: int):
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, bounds in batches:
            for row_slice in iter_slices(unpack_binary(texts)[1], SLICE_BYTES):
                n_words, spans, kept_texts = zip(
                    *map(
                        partial(_cut, k),
                        texts[row_slice].to_pylist(),
                        bounds[row_slice].to_pylist(),
                    )
                )
                starts, ends = np.concatenate(spans).T
                offsets = lengths_to_offsets([len(doc_spans) for doc_spans in spans])
                yield record(
                    n_words=np.array(n_words),
                    n_removed=np.diff(lengths_to_offsets(ends - starts)[offsets]),
                    removed_spans=to_list_array(
                        record(start=starts, end=ends), offsets
                    ),
                    kept_text=pa.array(kept_texts, pa.binary()),
                )

    return remove_spans


def _cut(
    k: int, text: bytes, bounds: list[int] | None
) -> tuple[int, np.ndarray, bytes]:
    """Return the word count, the word spans covered by the edge ranges in `bounds`, and the text without them."""
    if not bounds:
        return len(text.split()), np.empty((0, 2), np.int64), text
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    starts = np.array(bounds[::2])
    ends = np.array(bounds[1::2]) + k - 1
    has_gap = starts[1:] > ends[:-1]
    spans = np.column_stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )
    splits = [0, *word_offsets[spans].ravel().tolist(), len(text)]
    return (
        len(word_offsets) - 1,
        spans,
        b"".join(text[start:end] for start, end in zip(splits[::2], splits[1::2])),
    )
