"""Hamming-distance similarity search over 64-bit fingerprints, using fixed reference fingerprints (pivots).

By the triangle inequality, two fingerprints within d bits of each other differ by at most d in their distance to any
pivot. Each task computes the pivot distances of its fingerprints, prunes pairs that differ by more than d on any
pivot, and computes the exact Hamming distance for the remaining candidates.

To bound the work per task, fingerprints are first bucketed into overlapping cells. Given d + 1 disjoint bit masks, a
pair within distance d agrees on at least one, so bucketing by every mask guarantees that the pair shares a cell.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.llm.batches import (
    lengths_to_offsets,
    splitmix64,
    iter_slices,
    concat_ranges,
    rebatch_by_group,
)
from cohortlens.llm.components import find_local_roots
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize

N_PIVOTS = 24
USUAL_CELL_ROWS = 256
MAX_CELL_ROWS = 4096
MAX_DISTANCE = 7

_PAIRS_PER_STEP = 2**19


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance` bits.

    `fingerprints` must be materialised, with distinct bigints in the `node` column. Each cell emits at most one edge
    per fingerprint rather than every matching pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    cells = _assign_bounded_cells(fingerprints.select("node"), max_distance + 1)
    by_cell = cells.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(
        partial(_link_within_cells, max_distance), "a bigint, b bigint"
    )


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between fixed pseudo-random pivots (rows) and unsigned fingerprints (columns)."""
    return np.bitwise_count(
        splitmix64(np.arange(1, N_PIVOTS + 1))[:, None] ^ fingerprints
    ).view(np.int8)


def iter_candidate_pairs(
    distances: np.ndarray, cell: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of column index pairs that share a cell and differ by at most `max_distance` on every pivot.

    Sorting by distance to the first pivot leaves each column a short range of candidates to check on the other pivots.
    """
    sort_key = cell * 128 + distances[0]
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    distances = distances[:, order]
    indices = np.arange(len(sort_key))
    n_candidates = (
        np.searchsorted(sort_key, sort_key + max_distance, "right") - indices - 1
    )
    for batch in iter_slices(lengths_to_offsets(n_candidates), _PAIRS_PER_STEP):
        a = np.repeat(indices[batch], n_candidates[batch])
        b = concat_ranges(indices[batch] + 1, n_candidates[batch])
        for pivot_row in distances[1:]:
            in_range = np.flatnonzero(
                np.abs(pivot_row[a] - pivot_row[b]) <= max_distance
            )
            a, b = a[in_range], b[in_range]
        yield order[a], order[b]


def _link_within_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "cell"):
        nodes = batch["node"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        cell = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        roots = np.arange(len(nodes))
        for a, b in iter_candidate_pairs(
            pivot_distances(fingerprints), cell, max_distance
        ):
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            roots = find_local_roots(
                len(nodes), roots[a[is_match]], roots[b[is_match]]
            )[roots]
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _assign_bounded_cells(fingerprints: DataFrame, n_masks: int) -> DataFrame:
    """Assign fingerprints to overlapping cells of bounded size, returning one (`cell`, `node`) row per assignment.

    The first pass uses just enough bits to target `USUAL_CELL_ROWS` rows per cell. Oversized cells, such as those
    caused by a text with many near-duplicates, are split on all bits that vary within them until none remain.
    """
    n_bits = min(
        math.ceil(math.log2(max(fingerprints.count() / USUAL_CELL_ROWS, 1))),
        64 // n_masks,
    )
    initial_masks = _disjoint_masks(
        np.array([2 ** (n_bits * n_masks) - 1], np.uint64), n_masks
    )
    rows = _assign_cells_by_mask(
        fingerprints,
        F.lit(0),
        constant(np.unique(initial_masks).tolist(), "array<bigint>"),
    )

    @F.arrow_udf("array<bigint>")
    def build_masks(bits: pa.Array) -> pa.Array:
        return pa.array(
            _disjoint_masks(bits.to_numpy().view(np.uint64), n_masks).tolist(),
            pa.list_(pa.int64()),
        )

    finalized = rows.limit(0)
    while True:
        varying_bits = F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying")
        stats = rows.groupBy("cell").agg(F.count("*").alias("n_rows"), varying_bits)
        oversized = materialize(
            stats.filter(
                (F.col("n_rows") > MAX_CELL_ROWS) & (F.bit_count("varying") >= n_masks)
            )
        )
        if not oversized.count():
            return finalized.union(rows)
        split_masks = materialize(
            oversized.select("cell", build_masks("varying").alias("masks"))
        )
        with_masks = materialize(
            join_lookup(rows, split_masks, ["cell"], spread_by=["node"], how="left")
        )
        finalized = finalized.union(
            with_masks.filter("masks IS NULL").select("cell", "node")
        )
        rows = _assign_cells_by_mask(with_masks, F.col("cell"), F.col("masks"))


def _assign_cells_by_mask(
    rows: DataFrame, parent_cell: Column, masks: Column
) -> DataFrame:
    exploded = rows.withColumn("mask", F.explode(masks))
    return exploded.select(
        F.xxhash64(parent_cell, "mask", F.col("node").bitwiseAND(F.col("mask"))).alias(
            "cell"
        ),
        "node",
    )


def _disjoint_masks(bits: np.ndarray, n_masks: int) -> np.ndarray:
    """Distribute the set bits of each unsigned value round-robin across `n_masks` disjoint masks."""
    masks = np.zeros((len(bits), n_masks), np.uint64)
    for i in range(64):
        lowest_bit = bits & -bits
        masks[:, i % n_masks] |= lowest_bit
        bits = bits ^ lowest_bit
    return masks.view(np.int64)
