"""Compute distances to any number of clusters by processing them in buckets of bounded size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTERS_PER_BUCKET = 256


@dataclass(frozen=True)
class ClusterBuckets:
    """A hash partitioning of `n_clusters` clusters into buckets."""

    n_clusters: int

    @property
    def count(self) -> int:
        """The number of buckets."""
        return max(1, math.ceil(self.n_clusters / CLUSTERS_PER_BUCKET))

    def of(self, cluster: Column) -> Column:
        """Return the bucket id of a cluster."""
        return F.pmod(F.hash(cluster), F.lit(self.count))

    def each(self) -> Column:
        """Return an expression that explodes each row into one row per bucket id."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.count - 1)))


def append_silhouette_distances(
    table: pa.Table, mean_distances: np.ndarray, clusters: np.ndarray
) -> pa.Table:
    """Append each row's mean intra-cluster distance (`own`) and mean distance to the nearest other cluster (`rival`).

    `mean_distances` has a column for each of one bucket's `clusters`. If the bucket has no applicable cluster, `own`
    defaults to 0 and `rival` to infinity, so that `merge_bucket_distances` can aggregate them.
    """
    is_own = table["cluster"].to_numpy()[:, None] == clusters
    intra_cluster = (mean_distances * is_own).sum(axis=1)
    nearest_other = np.where(is_own, np.inf, mean_distances).min(axis=1, initial=np.inf)
    return table.append_column("own", pa.array(intra_cluster)).append_column(
        "rival", pa.array(nearest_other)
    )


def merge_bucket_distances(
    bucket_distances: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the `own` and `rival` distances across all buckets, grouped by `keys`."""
    return bucket_distances.groupBy(*keys).agg(
        F.sum("own").alias("own"), F.min("rival").alias("rival")
    )
