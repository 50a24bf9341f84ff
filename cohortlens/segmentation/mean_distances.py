"""Compute mean site-to-cluster distances in near-linear time, accurate to about twelve decimal places.

This is a black-box fast multipole method (Fong and Darve 2009) implemented as joins on a `Quadtree`. Sites in adjacent
cells are compared directly. Between well-separated cells, distance is a smooth function, so a dense cell's
interpolation nodes can approximate any number of sites:

1. project each cluster's weights in a dense cell onto the cell's interpolation nodes;
2. for each leaf's sites and each dense cell's nodes, sum the distances to the sources in their interaction list;
3. interpolate the node sums at the sites in descendant leaves, for the candidate clusters of each leaf.

With many clusters, a centroid search first narrows each site to a few candidates for its nearest other cluster.
Distances to small clusters are then computed directly, and only large clusters are multipole sources.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.feature_space.cluster_cells import Resolution
from cohortlens.feature_space.rivals import with_target_clusters
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize
from cohortlens.segmentation.bundles import (
    ClusterBuckets,
    merge_bucket_distances,
    append_silhouette_distances,
)
from cohortlens.segmentation.quadtree import (
    CELL_TYPE,
    NODES_PER_AXIS,
    Quadtree,
    explode_ancestor_cells,
)
from cohortlens.spatial.tasks import (
    to_numpy_arrays,
    apply_cogrouped,
    iter_row_slices,
    squared_distances,
)

# A leaf adjacent to a very dense cell processes that cell's sites in chunks of about this size.
SITES_PER_PART = 8192

# Up to this many clusters, pruning the candidates for each leaf costs more than evaluating all of them.
FEW_CLUSTERS_THRESHOLD = 16

# With more clusters, direct computation is faster for those with up to this many sites. The result is the same.
SMALL_CLUSTER_SITES = 4096

_SITE_COLUMNS = ["cluster", "x", "y"]


def mean_distances(sites: DataFrame, n_clusters: int) -> DataFrame:
    """Return each site's `cluster`, `x`, `y` and mean distances to its `own` and nearest other (`rival`) cluster.

    `sites` must be materialized, with `cluster` (bigint), `x`, `y` and `share`, its fraction of the cluster's points.
    """
    if n_clusters <= FEW_CLUSTERS_THRESHOLD:
        tree = Quadtree.build(sites.select(*_SITE_COLUMNS, "share"))
        return merge_bucket_distances(
            _multipole_mean_distances(tree, tree.leaves.select("leaf"), n_clusters),
            _SITE_COLUMNS,
        )

    members, stats = _to_feature_space(sites, n_clusters)
    pairs = with_target_clusters(members, stats, n_clusters, n_dims=2)
    pairs = materialize(
        pairs.select(*_SITE_COLUMNS, "id", "features", "target", "n_target_sites")
    )
    is_small, is_small_target = (
        F.col(name) <= SMALL_CLUSTER_SITES for name in ("n_sites", "n_target_sites")
    )
    partials = Resolution.exact(2).mean_distances(
        pairs.filter(is_small_target), members.filter(is_small), stats.filter(is_small)
    )
    means = partials.groupBy(*_SITE_COLUMNS, "target").agg(F.sum("low").alias("mean"))
    distances = means.selectExpr(
        *_SITE_COLUMNS,
        "if(target = cluster, mean, 0D) own",
        "if(target = cluster, NULL, mean) rival",
    )
    if n_large := stats.filter(~is_small).count():
        tree = Quadtree.build(
            members.select(
                *_SITE_COLUMNS,
                F.when(is_small, 0.0).otherwise(F.col("weight")).alias("share"),
            )
        )
        leaf_pairs = pairs.filter(~is_small_target).join(
            tree.leaves.selectExpr("leaf", "inline(sites)"), _SITE_COLUMNS
        )
        distances = distances.union(
            _multipole_mean_distances(
                tree,
                leaf_pairs.selectExpr("leaf", "target AS cluster").distinct(),
                n_large,
            )
        )
    return merge_bucket_distances(distances, _SITE_COLUMNS)


def _to_feature_space(sites: DataFrame, n_clusters: int) -> tuple[DataFrame, DataFrame]:
    """Return the sites and cluster statistics in the schema of the candidate search. Shares sum to a `size` of 1."""
    agg_exprs = [
        "count(*) AS n_sites",
        "array(sum(share * x), sum(share * y)) AS centre",
    ]
    centres = materialize(sites.groupBy("cluster").agg(*map(F.expr, agg_exprs)))
    members = join_lookup(
        sites, centres, ["cluster"], spread_by=["x", "y"], max_bytes=64 * n_clusters
    ).selectExpr(
        "*",
        "0 labelling",
        "cluster key",
        "1 size",
        "share weight",
        "xxhash64(x, y) id",
        "array(x, y) features",
    )
    inertia = F.expr(
        "sum(weight * (pow(x - centre[0], 2) + pow(y - centre[1], 2))) AS inertia"
    )
    stats = members.groupBy("labelling", "key", "size", "n_sites", "centre").agg(
        inertia
    )
    return members.drop("centre", "share"), materialize(stats)


def _multipole_mean_distances(
    tree: Quadtree, candidates: DataFrame, n_clusters: int
) -> DataFrame:
    """Compute `own` and `rival` per site and bucket, over the leaf's candidate clusters that have nonzero shares."""
    buckets = ClusterBuckets(n_clusters)
    sums = materialize(
        _compute_distance_sums(
            tree,
            *_route_sources_to_targets(tree, _build_multipole_sources(tree), buckets),
        )
    )
    return _propagate_sums_to_sites(tree, sums, candidates, buckets)


def _build_multipole_sources(tree: Quadtree) -> DataFrame:
    """Build the far-field approximation of each dense `cell` and cluster, as weighted `sites` on the cell's nodes."""
    square = tree.square

    def project_onto_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, cell in enumerate(batch["cell"].to_pylist()):
                cluster, x, y, share = to_numpy_arrays(
                    _flatten_sites(batch.slice(row_idx, 1)),
                    "cluster",
                    "x",
                    "y",
                    "share",
                )
                weights_x, weights_y = square.node_weights(cell, x, y)
                node_x, node_y = square.nodes(cell)
                clusters = np.unique(cluster)
                shares = np.ravel(
                    [
                        (weights_x.T * (share * (cluster == label))) @ weights_y
                        for label in clusters
                    ]
                )
                yield pa.record_batch(
                    {
                        "cell": pa.repeat(batch["cell"][row_idx], len(shares)),
                        "cluster": np.repeat(clusters, len(node_x)),
                        "x": np.tile(node_x, len(clusters)),
                        "y": np.tile(node_y, len(clusters)),
                        "share": shares,
                    }
                )

    # Cells in the first two levels are all adjacent, so they are never in the far field.
    dense_cell_sites = explode_ancestor_cells(_filter_source_sites(tree.leaves)).filter(
        "cell.level >= 2 AND cell != leaf"
    )
    schema = f"cell {CELL_TYPE}, cluster bigint, x double, y double, share double"
    return (
        dense_cell_sites.mapInArrow(project_onto_nodes, schema)
        .groupBy("cell", "cluster", "x", "y")
        .agg(F.sum("share").alias("share"))
        .groupBy("cell", "cluster")
        .agg(F.collect_list(F.struct("cluster", "x", "y", "share")).alias("sites"))
    )


def _route_sources_to_targets(
    tree: Quadtree, node_sources: DataFrame, buckets: ClusterBuckets
) -> tuple[DataFrame, DataFrame]:
    """Return the targets and their source `sites`, both keyed by `target` cell, `part` and bucket id (`bundle`).

    The targets have one row per key, which includes the cell's own `sites` if it is a leaf.
    """
    leaf_ancestors = explode_ancestor_cells(tree.leaves)
    n_parts = F.expr(f"int(if(from_nodes, 1, ceil(n_source_sites / {SITES_PER_PART})))")
    interactions = materialize(tree.meetings().withColumn("n_parts", n_parts))

    # Expand a target cell into its descendant leaves if its interpolation nodes cannot represent it.
    via_leaves = interactions.filter("NOT to_nodes").join(
        leaf_ancestors.selectExpr("cell AS target", "leaf"), "target"
    )
    interactions = interactions.filter("to_nodes").unionByName(
        via_leaves.withColumn("target", F.col("leaf")).drop("leaf")
    )
    leaf_sites = _filter_source_sites(leaf_ancestors).selectExpr(
        "cell AS source", "false from_nodes", "hash(leaf) lot", "sites"
    )
    node_sites = node_sources.selectExpr(
        "cell AS source", "true AS from_nodes", "0 AS lot", "sites"
    )

    sources = interactions.join(
        leaf_sites.unionByName(node_sites), ["source", "from_nodes"]
    ).select(
        "target",
        F.pmod("lot", "n_parts").alias("part"),
        buckets.each().alias("bundle"),
        "sites",
    )
    if buckets.count > 1:
        bucket_sites = F.filter(
            "sites", lambda site: buckets.of(site["cluster"]) == F.col("bundle")
        )
        sources = sources.withColumn("sites", bucket_sites)
    parts = interactions.groupBy("target").agg(
        F.expr("explode(sequence(0, max(n_parts) - 1)) AS part")
    )
    targets = parts.join(
        tree.leaves.withColumnRenamed("leaf", "target"), "target", "left"
    )
    return targets.withColumn("bundle", buckets.each()), sources


def _compute_distance_sums(
    tree: Quadtree, targets: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute partial `sums` per target `cell` and source `cluster`, at a leaf's sites or a non-leaf cell's nodes."""
    square = tree.square

    def sum_distances(target: pa.Table, source_rows: pa.Table) -> pa.Table:
        is_leaf = target["sites"][0].is_valid
        x, y = (
            to_numpy_arrays(_flatten_sites(target), "x", "y")
            if is_leaf
            else square.nodes(target["target"][0].as_py())
        )

        # All clusters in a cell share its nodes, so compute distances once per location and weight them per cluster.
        cluster, source_x, source_y, share = to_numpy_arrays(
            _flatten_sites(source_rows), "cluster", "x", "y", "share"
        )
        locations, location_idx = np.unique(
            source_x + 1j * source_y, return_inverse=True
        )
        clusters, cluster_idx = np.unique(cluster, return_inverse=True)
        shares = np.zeros((len(locations), len(clusters)))
        np.add.at(shares, (location_idx, cluster_idx), share)

        sums = np.zeros((len(clusters), len(x)))
        for chunk in iter_row_slices(len(locations), len(x)):
            squared = squared_distances(
                locations.real[chunk], locations.imag[chunk], x, y
            )
            sums += shares[chunk].T @ np.sqrt(squared, out=squared)
        keys = (
            target.select(["target", "bundle"])
            .flatten()
            .take(np.zeros(len(clusters), dtype=np.int64))
        )
        value_cols = [pa.array(clusters), pa.array(list(sums), pa.list_(pa.float64()))]
        return pa.table(
            keys.columns + value_cols,
            ["level", "cx", "cy", "bundle", "cluster", "sums"],
        )

    schema = "level int, cx bigint, cy bigint, bundle int, cluster bigint, sums array<double>"
    partial_sums = apply_cogrouped(
        targets,
        sources,
        ["target", "part", "bundle"],
        sum_distances,
        schema,
        tree.n_cells,
    )
    return partial_sums.selectExpr(
        "struct(level, cx, cy) AS cell", "bundle", "cluster", "sums"
    )


def _propagate_sums_to_sites(
    tree: Quadtree, sums: DataFrame, candidates: DataFrame, buckets: ClusterBuckets
) -> DataFrame:
    """Compute `own` and `rival` per site and bucket from the candidate clusters' sums at its leaf and all ancestors."""
    square = tree.square

    def accumulate_sums(leaf: pa.Table, cell_sums: pa.Table) -> pa.Table:
        sites = _flatten_sites(leaf).drop_columns("share")
        leaf_cell = leaf["leaf"][0].as_py()
        cells = cell_sums["cell"].to_pylist()
        ancestors = {cell["level"]: cell for cell in cells if cell != leaf_cell}
        weights = {
            level: square.node_weights(cell, *to_numpy_arrays(sites, "x", "y"))
            for level, cell in ancestors.items()
        }
        clusters, cluster_indices = np.unique(
            *to_numpy_arrays(cell_sums, "cluster"), return_inverse=True
        )
        means = np.zeros((len(sites), len(clusters)))
        for cell, cluster_idx, values in zip(
            cells, cluster_indices, *to_numpy_arrays(cell_sums, "sums")
        ):
            if cell != leaf_cell:
                weights_x, weights_y = weights[cell["level"]]
                values = (
                    (weights_x @ values.reshape(NODES_PER_AXIS, NODES_PER_AXIS))
                    * weights_y
                ).sum(axis=1)
            means[:, cluster_idx] += values
        return append_silhouette_distances(sites, means, clusters)

    sums_by_leaf = join_lookup(
        explode_ancestor_cells(candidates),
        sums,
        ["cell", *candidates.drop("leaf").columns],
        spread_by=["leaf"],
    )
    leaves = tree.leaves.withColumn("bundle", buckets.each())
    schema = "cluster bigint, x double, y double, own double, rival double"
    return apply_cogrouped(
        leaves, sums_by_leaf, ["leaf", "bundle"], accumulate_sums, schema, tree.n_cells
    )


def _filter_source_sites(leaves: DataFrame) -> DataFrame:
    """Keep only `sites` with a positive `share`, and drop leaves that have none."""
    return leaves.withColumn(
        "sites", F.expr("filter(sites, site -> site.share > 0)")
    ).filter("size(sites) > 0")


def _flatten_sites(rows: pa.Table | pa.RecordBatch) -> pa.Table:
    """Flatten the `sites` list column into a table with one row per site."""
    sites = pc.list_flatten(rows["sites"])
    return pa.Table.from_struct_array(
        sites.combine_chunks() if isinstance(sites, pa.ChunkedArray) else sites
    )
