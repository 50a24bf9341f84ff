"""Compact the repeated part of a corpus's De Bruijn graph into nonbranching paths.

Each word k-gram is an edge from its first k - 1 words to its last k - 1, so a document is a walk through the graph.
An edge is identified by its first occurrence: the document `origin` and the word offset `first_edge`.

Two edges belong to the same nonbranching path if the first is always followed by the second and the second always
follows the first. Their first occurrences are then adjacent too, so a path is a contiguous range of edge ids. A path
of any length can therefore be compacted with one join of its endpoints instead of repeated pointer jumping.

Edges are compared by a short hash. No repeat is missed, but collisions cause a few false positives, so occurrences
must be verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import (
    hashes_of,
    rebatch_by_bytes,
    concat_ranges,
    split_words,
)
from cohortlens.llm.packets import PACKET, Columns, RecordType, Router
from cohortlens.operators.joins import salted_join
from cohortlens.runtime import materialize

# Each bucket holds the edges of about BYTES_PER_BUCKET of text. KEY_BITS more hash bits distinguish edges within it.
BYTES_PER_BUCKET = 2**23
KEY_BITS = 40

SLICE_BYTES = 2**22

_EDGES_PER_JOIN_BLOCK = 128
_WORD_BYTES = bytes(not bytes([value]).isspace() for value in range(256))

_EDGE = RecordType("edge", ("address", "key", "doc", "start"), gradual=("doc",))
_LINK_FIELDS = ("doc", "start", "earlier_doc", "earlier_start")
_LINK = RecordType("link", ("address", *_LINK_FIELDS), gradual=("doc", "earlier_doc"))


@dataclass(frozen=True)
class RepeatedPaths:
    """Nonbranching paths that occur more than once in the corpus.

    `paths` has one row per path with `origin`, `first_edge`, `n_edges` and `n_occurrences`. `occurrences` has the first
    three columns plus the `doc` and `start` of every occurrence, including the first.
    """

    paths: DataFrame
    occurrences: DataFrame


def find_repeated_paths(texts: DataFrame, k: int, n_bytes: int) -> RepeatedPaths:
    """Find repeated paths in about `n_bytes` of binary `text`. The unique bigint `doc` defines document order.

    Edges are deduplicated within each slice before the shuffle, so a passage shared by millions of documents does not
    cause skew.
    """
    route = Router(max(1, math.ceil(n_bytes / BYTES_PER_BUCKET)))
    edges = texts.select("doc", "text").mapInArrow(
        partial(_emit_edges, route, k), PACKET
    )
    links = route.deliver(edges, _EDGE, _LINK).applyInArrow(
        lambda bucket: _link_repeated_edges(route, bucket), PACKET
    )
    schema = (
        "doc bigint, start bigint, origin bigint, first_edge bigint, n_edges bigint"
    )
    walks = materialize(route.deliver(links, _LINK).applyInArrow(_build_walks, schema))
    paths = materialize(_compact_paths(walks))
    first_occurrences = paths.selectExpr(
        "origin", "first_edge", "n_edges", "origin AS doc", "first_edge AS start"
    )
    return RepeatedPaths(
        paths,
        materialize(
            first_occurrences.unionByName(_find_later_occurrences(walks, paths))
        ),
    )


def _compact_paths(walks: DataFrame) -> DataFrame:
    """Build paths by joining consecutive junctions, the nodes where a walk enters or leaves a first occurrence."""
    endpoints = walks.selectExpr(
        "origin",
        "stack(2, first_edge, 1, first_edge + n_edges, -1) AS (node, n_joining)",
    )
    window = Window.partitionBy("origin").orderBy("node")
    junctions = (
        endpoints.groupBy("origin", "node")
        .agg(F.sum("n_joining").alias("n_joining"))
        .withColumns(
            {
                "number": F.row_number().over(window),
                "n_walks": F.sum("n_joining").over(window),
            }
        )
    )
    path_starts = junctions.filter("n_walks > 0").selectExpr(
        "origin", "number", "node AS first_edge", "n_walks"
    )
    path_ends = junctions.selectExpr("origin", "number - 1 AS number", "node AS end")
    return path_starts.join(path_ends.hint("merge"), ["origin", "number"]).selectExpr(
        "origin",
        "first_edge",
        "end - first_edge AS n_edges",
        "n_walks + 1 AS n_occurrences",
    )


def _find_later_occurrences(walks: DataFrame, paths: DataFrame) -> DataFrame:
    """Split each walk into its paths with a block-based range join, salted to handle skewed blocks."""
    blocks = f"sequence(first_edge div {_EDGES_PER_JOIN_BLOCK}, (first_edge + n_edges - 1) div {_EDGES_PER_JOIN_BLOCK})"
    walk_blocks = walks.selectExpr(
        "doc",
        "start",
        "origin",
        "first_edge AS low",
        "first_edge + n_edges AS high",
        f"explode({blocks}) AS block",
    )
    path_starts = paths.selectExpr(
        "origin",
        "first_edge",
        "n_edges",
        f"first_edge div {_EDGES_PER_JOIN_BLOCK} AS block",
    )
    candidates = salted_join(
        walk_blocks, path_starts, ["origin", "block"], ["doc", "start"], "inner"
    )
    return candidates.filter("first_edge >= low AND first_edge < high").selectExpr(
        "origin", "first_edge", "n_edges", "doc", "start + first_edge - low AS start"
    )


def _emit_edges(
    route: Router, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the first occurrence of each edge within a slice, plus links to it from its duplicates in that slice."""
    for docs in rebatch_by_bytes(batches, "text", SLICE_BYTES):
        words, offsets = split_words(docs["text"], _WORD_BYTES)
        n_edges = np.maximum(np.diff(offsets) - k + 1, 0)
        hashes = _window_hashes(words, k)[concat_ranges(offsets[:-1], n_edges)]
        edges = {
            "address": route.address_of(hashes),
            "key": (hashes >> 64 - KEY_BITS).view(np.int64),
            "doc": np.repeat(docs["doc"].to_numpy(), n_edges),
            "start": concat_ranges(np.zeros_like(n_edges), n_edges),
        }
        is_first, links = _find_first_occurrences(edges)
        yield route.send(
            _EDGE, {name: values[is_first] for name, values in edges.items()}
        )
        yield route.send(
            _LINK, {"address": route.address_of(links["earlier_doc"]), **links}
        )


def _window_hashes(words: pa.Array, k: int) -> np.ndarray:
    """Hash every window of `k` words by doubling: each step combines two windows of at least half the new width."""
    encoded = words.dictionary_encode()
    hashes = hashes_of(encoded.dictionary)[encoded.indices.to_numpy()]
    width = 1
    while width < k:
        step = min(width, k - width)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        hashes ^= hashes >> 29
        width += step
    return hashes


def _find_first_occurrences(edges: Columns) -> tuple[np.ndarray, Columns]:
    """Return a mask of each edge's first occurrence, and links from later occurrences to the first."""
    key_order = np.argsort(edges["key"])
    same_key = np.diff(edges["key"][key_order]) == 0
    has_duplicate = np.zeros(len(key_order), bool)
    has_duplicate[key_order[1:][same_key]] = has_duplicate[key_order[:-1][same_key]] = (
        True
    )
    rows = np.flatnonzero(has_duplicate)
    rows = rows[
        np.lexsort([edges[name][rows] for name in ("start", "doc", "key", "address")])
    ]
    is_group_start = np.any(
        [np.diff(edges[name][rows], prepend=-1) for name in ("key", "address")], axis=0
    )
    first_idx = np.arange(len(key_order))
    first_idx[rows] = rows[is_group_start][np.cumsum(is_group_start) - 1]
    is_first = first_idx == np.arange(len(key_order))
    columns = [
        edges[name][selector]
        for selector in (~is_first, first_idx[~is_first])
        for name in ("doc", "start")
    ]
    return is_first, dict(zip(_LINK_FIELDS, columns))


def _link_repeated_edges(route: Router, bucket: pa.Table) -> pa.Table:
    """Link edges to their global first occurrence, and co-locate within-slice links with the links they point to."""
    _, links = _find_first_occurrences(_EDGE.among(bucket))
    cross_slice_links = route.send(
        _LINK, {"address": route.address_of(links["doc"]), **links}
    )
    return pa.Table.from_batches(
        [cross_slice_links, route.send(_LINK, _LINK.among(bucket))]
    )


def _build_walks(packets: pa.Table) -> pa.Table:
    """Merge links into walks: runs of consecutive edges in a document whose first occurrences are also consecutive."""
    links = _LINK.among(packets)
    docs, doc_idx = np.unique(
        np.concatenate([links["doc"], links["earlier_doc"]]), return_inverse=True
    )
    pos, earlier_pos = doc_idx.reshape(2, -1) << 32 | [
        links["start"],
        links["earlier_start"],
    ]
    order = np.argsort(pos)
    pos, earlier_pos = pos[order], earlier_pos[order]
    next_link = np.searchsorted(pos, earlier_pos).clip(max=len(pos) - 1)
    first_pos = np.where(
        pos[next_link] == earlier_pos, earlier_pos[next_link], earlier_pos
    )
    walk_starts = np.flatnonzero(
        (np.diff(pos, prepend=-2) != 1) | (np.diff(first_pos, prepend=-2) != 1)
    )
    (doc, start), (origin, first_edge) = divmod(pos[walk_starts], 2**32), divmod(
        first_pos[walk_starts], 2**32
    )
    columns = [
        docs[doc],
        start,
        docs[origin],
        first_edge,
        np.diff(walk_starts, append=len(pos)),
    ]
    return pa.table(columns, ["doc", "start", "origin", "first_edge", "n_edges"])
