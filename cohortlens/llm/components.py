"""Connected components of an arbitrary graph, computed by repeated contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import splitmix64
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize

EDGES_PER_TASK = 250_000


def min_id_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` on an edge (`a`, `b`) the minimum `first_id` in its component as `component_id`."""
    members = materialize(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labeled = join_lookup(
        members, min_ids, ["component"], spread_by=["node"], at_most=members.count()
    )
    return labeled.select("node", "component", "component_id")


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each `node` on an edge (bigints `a`, `b`) with its `component`, identified by a representative node.

    Edges are partitioned evenly regardless of node degree, and each task computes its local components. Every node is
    then mapped to the first node, in a random order, that shares any local component with it. This shrinks the graph
    by a constant factor, even for a single long path, and the contracted graph is solved recursively.
    """
    edges = materialize(edges.filter("a != b").select("a", "b").distinct())
    n_tasks = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    partitioned = edges.repartitionById(
        n_tasks, F.pmod(F.xxhash64("a", "b"), F.lit(n_tasks)).cast("int")
    )
    stars = partitioned.mapInArrow(
        partial(_contract_to_stars, seed), "node bigint, component bigint, rank bigint"
    )
    if n_tasks == 1:
        return stars.drop("rank")

    stars = materialize(stars)
    labels = materialize(
        stars.groupBy("node").agg(F.min_by("component", "rank").alias("component"))
    )
    partly_relabeled = stars.join(
        labels.selectExpr("node", "component AS a"), "node"
    ).select("node", "a", "component")
    contracted = _relabel_components(partly_relabeled, labels).withColumnRenamed(
        "component", "b"
    )
    return _relabel_components(
        labels, materialize(connected_components(contracted, seed + 1))
    )


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given nodes 0 to `n_nodes - 1` and edges (a, b)."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _relabel_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Map each `component` through the node-to-component lookup `labels`, leaving unmatched values unchanged."""
    lookup = labels.selectExpr("node AS component", "component AS new_name")
    joined = join_lookup(rows, lookup, ["component"], spread_by=["node"], how="left")
    return joined.withColumn("component", F.coalesce("new_name", "component")).select(
        rows.columns
    )


def _contract_to_stars(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.hstack(endpoints).ravel()
    ranks, first_idx, inverse = np.unique(
        splitmix64(endpoints ^ seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_idx]
    root = find_local_roots(len(nodes), *inverse.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )
