"""Near-duplicate embedding detection: generate candidates with lattice LSH, then verify them by cosine similarity.

Large groups are handled separately. Identical vectors are collapsed into one weighted node. Vectors in dense cells are
assigned to any number of dense groups (the `crowd` column), and pairs within a group are compared once instead of in
every cell they share. A group's core vectors, those within half the threshold angle of its centroid, are linked by the
triangle inequality without being compared to each other. All comparisons run in tiles of bounded size, and tasks emit
link counts and spanning edges instead of individual pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import to_list_array, lengths_to_offsets, rebatch_by_group
from cohortlens.llm.components import find_local_roots, min_id_per_component
from cohortlens.llm.lattice import LatticeHash
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize, shuffle_width

THRESHOLD = 0.95
RECALL = 0.97

# A cell is dense if it is the primary cell of at least this many vectors.
MIN_CROWD = 16
TILE_ROWS = 1024

# Approximate sample size for tuning the lattice. All vectors are still indexed.
TUNING_SAMPLE = 1024

_NO_CROWD = -1
_PAIRS_PER_STEP = 2**18
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) input row.

    Two vectors are linked only if their double-precision cosine similarity is at least `threshold`. A pair exactly at
    the threshold is found with probability `recall`, closer pairs with higher probability, and identical vectors
    always. `n_links` counts the other directly linked rows, `component_id` is the smallest id in the connected
    component, and `kept` flags the rows with that id.

    Vectors that are null, empty or zero, or that contain null or non-finite values, are never linked. Vectors of
    different dimensions are never linked to each other. Duplicate rows are linked like any identical vectors. A row
    with a null id can be linked, but is never kept and never supplies a component id. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "threshold must lie above 0 and up to 1, and recall between 0 and 1"
        )
    hashed = vectors.select("vec_id", "embedding", _vector_hash().alias("content"))
    deduplicated = (
        hashed.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    n_nodes = nodes.count()
    hashing = LatticeHash.tuned(
        n_nodes, threshold, recall, _sample_cosines(nodes, n_nodes)
    )
    node_cells = materialize(
        nodes.select(
            "node", "content", "weight", "first_id", _cells(hashing).alias("cells")
        )
    )
    members = materialize(_assign_dense_groups(nodes, node_cells, hashing, threshold))

    tiles = _assign_tiles(node_cells, members, hashing).join(
        nodes.select("node", "weight", "embedding"), "node"
    )
    by_tile = tiles.repartition(
        shuffle_width(vectors.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    verified_links = by_tile.mapInArrow(
        partial(_compare_tiles, hashing, threshold),
        "node bigint, n_links bigint, root bigint",
    )
    cores = members.filter("is_core")
    core_sizes = cores.groupBy("crowd").agg(
        F.sum("weight").alias("n_members"), F.min("node").alias("root")
    )
    core_links = join_lookup(cores, core_sizes, ["crowd"], ["node"]).selectExpr(
        "node", "n_members - weight", "root"
    )
    links = materialize(verified_links.union(core_links))

    components = min_id_per_component(
        node_cells, links.selectExpr("node AS a", "root AS b")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = (
        node_cells.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "content",
            "coalesce(n_links, 0) + weight - 1 AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
    )
    linked = materialize(results.filter("n_links > 0"))
    labeled = join_lookup(
        hashed.drop("embedding"), linked, ["content"], spread_by=["vec_id"], how="left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return labeled.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash for finite, nonzero vectors and null otherwise. Spark orders NaN above all numbers."""
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~F.exists("embedding", F.isnull)
    )
    hashes = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    return F.when(is_finite & ((min_value != 0) | (max_value != 0)), hashes)


def _unit_vectors_by_dim(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        values = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        values /= np.abs(values).max(axis=1, keepdims=True)
        yield rows, values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def _sample_cosines(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    """Return cosine similarities of random pairs. Real embeddings are often anisotropic and then need finer cells."""
    sampled_nodes = nodes.filter(
        F.pmod("content.high", F.lit(max(n_nodes, 1))) < TUNING_SAMPLE
    )
    sample = (
        sampled_nodes.select("content.low", "embedding")
        .toArrow()
        .sort_by("low")["embedding"]
        .combine_chunks()
    )
    return np.concatenate(
        [
            [],
            *(
                (vecs[1:] * vecs[:-1]).sum(axis=1)
                for _, vecs in _unit_vectors_by_dim(sample)
            ),
        ]
    )


def _cells(hashing: LatticeHash) -> Column:
    """Return a column with each vector's lattice cells across all hash tables."""

    @F.arrow_udf("array<bigint>")
    def hash_to_cells(embeddings: pa.Array) -> pa.Array:
        cells = np.empty(
            (len(embeddings), hashing.n_tables * (1 + hashing.n_probes)), np.int64
        )
        for rows, unit_vectors in _unit_vectors_by_dim(embeddings):
            cells[rows] = hashing.cells(unit_vectors).reshape(len(rows), -1)
        return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

    return hash_to_cells("embedding")


def _assign_dense_groups(
    nodes: DataFrame, node_cells: DataFrame, hashing: LatticeHash, threshold: float
) -> DataFrame:
    """Return each `node` in a dense cell with its `weight`, dense group id (`crowd`) and `is_core` flag.

    The leader of a dense cell is its vector with the lowest hash. Each vector takes the lowest leader among its cells
    and uses that leader's own leader as its group id, so a dense cluster ends up in one or a few groups.
    """
    entries = node_cells.select(
        "node", "content.low", F.posexplode("cells").alias("probe", "cell")
    )
    primary_entries = entries.filter(F.col("probe") % (1 + hashing.n_probes) == 0)
    cell_sizes = primary_entries.groupBy("cell").agg(
        F.count("*").alias("n_nodes"), F.min("low").alias("leader")
    )
    dense_cells = materialize(cell_sizes.filter(F.col("n_nodes") >= MIN_CROWD))
    node_leaders = (
        join_lookup(entries, dense_cells, ["cell"], ["node"])
        .groupBy("node", "low")
        .agg(F.min("leader").alias("leader"))
    )
    node_leaders = materialize(node_leaders)
    leader_groups = (
        node_leaders.groupBy("low").agg(F.min("leader")).toDF("leader", "crowd")
    )
    joined = nodes.join(
        join_lookup(node_leaders, leader_groups, ["leader"], ["node"]), "node"
    )
    members = materialize(
        joined.select(
            "node", "weight", "crowd", _l2_normalize("embedding").alias("unit")
        )
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("unit"))))
    centroids = materialize(
        members.groupBy("crowd")
        .agg(vector_sum.alias("mean"))
        .withColumn("mean", _l2_normalize("mean"))
    )
    cosine = F.expr(
        "nanvl(aggregate(zip_with(unit, mean, (a, b) -> a * b), 0D, (total, term) -> total + term), 0D)"
    )
    is_core = cosine >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    return join_lookup(members, centroids, ["crowd"], ["node"]).select(
        "node", "weight", "crowd", is_core.alias("is_core")
    )


def _l2_normalize(col_name: str) -> Column:
    """Scale a vector column to unit L2 norm."""

    @F.arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        values = np.empty(offsets[-1])
        for rows, unit_vectors in _unit_vectors_by_dim(vectors):
            values[offsets[rows, None] + np.arange(unit_vectors.shape[1])] = (
                unit_vectors
            )
        return to_list_array(values, offsets)

    return normalize(col_name)


def _assign_tiles(
    node_cells: DataFrame, members: DataFrame, hashing: LatticeHash
) -> DataFrame:
    """Return one row per `node` and `tile` in which it needs comparing, with its `cell` and `block`.

    The nodes in a cell are split into blocks by dense group and hash. A tile is either two blocks that don't share a
    group, or a single block of ungrouped nodes. Cells that are no node's primary cell or contain only one node produce
    no tiles, so most vectors are not assigned to any. Each dense group also forms an extra cell, flagged `is_crowd`, in
    which only its core nodes are treated as grouped.
    """
    with_groups = node_cells.join(
        members.select("node", "crowd"), "node", "left"
    ).fillna(_NO_CROWD, "crowd")
    entries = with_groups.selectExpr(
        "node", "crowd", "posexplode(cells) AS (probe, cell)", "false AS is_crowd"
    )
    entries = entries.union(
        members.selectExpr(
            "node", f"if(is_core, crowd, {_NO_CROWD})", "0", "crowd", "true"
        )
    )
    active_cells = materialize(_find_active_cells(entries, hashing))
    block_id = F.xxhash64(
        "crowd", F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("crowd")])
    )
    node_group_pairs = join_lookup(
        entries.drop("probe"), active_cells, ["cell"], spread_by=["node"]
    ).select(
        "*",
        block_id.alias("block"),
        F.explode("blocks").alias("other_crowd", "n_blocks"),
    )
    candidates = node_group_pairs.filter(
        (F.col("crowd") == _NO_CROWD) | (F.col("crowd") != F.col("other_crowd"))
    )
    node_block_pairs = candidates.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tile_blocks = F.col("block"), F.xxhash64("other_crowd", "number")
    tile = F.xxhash64("cell", F.least(*tile_blocks), F.greatest(*tile_blocks))
    is_single = (tile_blocks[0] == tile_blocks[1]).alias("is_single")
    return node_block_pairs.select(
        "node", "cell", "block", tile.alias("tile"), is_single, "is_crowd"
    )


def _find_active_cells(entries: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return each `cell` that has candidate pairs, with a `blocks` map from dense group to block count.

    Nearly all cells are inactive. Fixed-width aggregates filter them out, so lists are collected only for the
    remaining cells and for dense groups.
    """
    is_ungrouped = F.col("crowd") == _NO_CROWD
    is_primary = F.max(F.col("probe") % (1 + hashing.n_probes) == 0)
    has_candidates = (F.count_if(is_ungrouped) > 1) | (F.min("crowd") != F.max("crowd"))
    cells = entries.groupBy("cell").agg(
        F.count_if(is_ungrouped).alias("n_nodes"),
        (is_primary & has_candidates).alias("busy"),
    )
    ungrouped_counts = cells.filter("busy").withColumn("crowd", F.lit(_NO_CROWD))
    group_counts = (
        entries.filter(~is_ungrouped)
        .groupBy("cell", "crowd")
        .agg(F.count("*").alias("n_nodes"))
    )

    entry = F.when(
        F.col("n_nodes") > 0, F.struct("crowd", F.ceil(F.col("n_nodes") / TILE_ROWS))
    )
    by_cell = ungrouped_counts.unionByName(
        group_counts, allowMissingColumns=True
    ).groupBy("cell")
    cell_blocks = by_cell.agg(
        F.map_from_entries(F.collect_list(entry)).alias("blocks"),
        F.max("busy").alias("busy"),
    )
    return cell_blocks.filter("busy").select("cell", "blocks")


def _compare_tiles(
    hashing: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the vectors in each tile and yield partial link counts and local component roots for linked nodes."""
    for batch, offsets in rebatch_by_group(batches, "tile"):
        is_dense_group = batch["is_crowd"].to_numpy(zero_copy_only=False)
        for tile in np.flatnonzero(is_dense_group[offsets[:-1]]):
            yield _compare_dense_group(
                batch[offsets[tile] : offsets[tile + 1]], threshold
            )
        batch = batch.filter(~is_dense_group)
        for rows, unit_vectors in _unit_vectors_by_dim(batch["embedding"]):
            columns = ("node", "weight", "cell", "tile", "block", "is_single")
            node, weight, cell, *tile_layout = (
                batch[name].to_numpy(zero_copy_only=False)[rows] for name in columns
            )
            for pairs in _iter_verified_pairs(unit_vectors, *tile_layout, threshold):
                matched, local_indices = np.unique(pairs.ravel(), return_inverse=True)
                a, b = local_indices.reshape(2, -1)
                is_first = _is_first_meeting(
                    hashing.cells(unit_vectors[matched]), a, b, cell[pairs[0]]
                )
                a = a[is_first]
                b = b[is_first]
                size = len(matched)
                weights = weight[matched]
                n_links = (
                    np.bincount(a, weights[b], size) + np.bincount(b, weights[a], size)
                ).astype(np.int64)
                links = {
                    "node": node[matched],
                    "n_links": n_links,
                    "root": node[matched[find_local_roots(size, a, b)]],
                }
                yield pa.record_batch(links).filter(n_links > 0)


def _compare_dense_group(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return link counts and local component roots for one tile of a dense group.

    These pairs occur in no other tile, so links are counted from the match matrix without enumerating most pairs.
    """
    ((_, unit_vectors),) = _unit_vectors_by_dim(tile["embedding"])
    node, weight, block = (
        tile[name].to_numpy() for name in ("node", "weight", "block")
    )
    left = np.flatnonzero(block == block[0])
    right = left if tile["is_single"][0].as_py() else np.flatnonzero(block != block[0])
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        left[:, None] != right
    )
    n_links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    if is_match.any():
        n_links[left], n_links[right] = (
            is_match @ weight[right].astype(float),
            weight[left].astype(float) @ is_match,
        )
        # One edge per vector connects nearly everything, so only pairs still in different components are enumerated.
        linked_left = n_links[left] > 0
        linked_right = n_links[right] > 0
        a = np.concatenate(
            [left[linked_left], left[is_match.argmax(axis=0)[linked_right]]]
        )
        b = np.concatenate(
            [right[is_match.argmax(axis=1)[linked_left]], right[linked_right]]
        )
        root = find_local_roots(len(tile), a, b)
        a, b = np.nonzero(is_match & (root[left, None] != root[right]))
        root = find_local_roots(len(tile), root[left[a]], root[right[b]])[root]
    return pa.record_batch(
        {"node": node, "n_links": n_links, "root": node[root]}
    ).filter(n_links > 0)


def _iter_verified_pairs(
    unit_vectors: np.ndarray,
    tile: np.ndarray,
    block: np.ndarray,
    is_single: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield batches of within-tile pairs whose cosine similarity meets the threshold, as (2, n) index arrays."""
    pairs, n_pairs = [], 0
    for start, end in pairwise(
        [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
    ):
        if is_single[start]:
            is_match = unit_vectors[start:end] @ unit_vectors[start:end].T >= threshold
            if np.count_nonzero(is_match) <= is_match.trace():
                continue
            pairs.append(start + np.array(np.nonzero(np.triu(is_match, 1))))
        else:
            is_left = block[start:end] == block[start]
            left = start + np.flatnonzero(is_left)
            right = start + np.flatnonzero(~is_left)
            a, b = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
            pairs.append(np.stack([left[a], right[b]]))
        n_pairs += pairs[-1].shape[1]
        if n_pairs >= _PAIRS_PER_STEP:
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
    if n_pairs:
        yield np.hstack(pairs)


def _is_first_meeting(
    cells: np.ndarray, a: np.ndarray, b: np.ndarray, here: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first hash collision is in their current cell, `here`.

    A pair can collide in many cells. To deduplicate, it counts only in the first such table, in the lower cell id.
    """
    is_first = np.zeros(len(a), bool)
    pending = np.arange(len(a))
    for table in range(cells.shape[1]):
        cells_a = cells[a[pending], table]
        cells_b = cells[b[pending], table]
        hit_a = (cells_a[:, :1] == cells_b).any(axis=1)
        hit_b = (cells_b[:, :1] == cells_a).any(axis=1)
        collision_cell = np.where(
            hit_a & (~hit_b | (cells_a[:, 0] < cells_b[:, 0])),
            cells_a[:, 0],
            cells_b[:, 0],
        )
        collides = hit_a | hit_b
        is_first[pending] = collides & (collision_cell == here[pending])
        pending = pending[~collides]
    return is_first
