"""Assign new and updated customers to existing segments without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.feature_space.neighbours import NeighbourIndex
from cohortlens.feature_space.vectors import MAX_MAGNITUDE, VectorSet
from cohortlens.functions.names import columns
from cohortlens.functions.predicates import null_as_false
from cohortlens.runtime import materialize
from cohortlens.segmentation.profiles import segment_centroids
from cohortlens.segmentation.projection import Projection
from cohortlens.sources.sinks import read_table, find_committed_files, write_table

_CENTRES_SCHEMA = "cluster int, n_points bigint, centre_x double, centre_y double"


@dataclass(frozen=True)
class SegmentModel:
    """A fitted 2D projection and the centroid of each segment in the projected space."""

    projection: Projection
    centres: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, labels: DataFrame, id_col: str, features: Sequence[str]
    ) -> SegmentModel:
        """Fit the projection on all of `df` and compute the centroid of each `cluster` in `labels`."""
        projection = Projection.fit(df, features)
        labelled = projection.points(df, id_col).join(
            labels.withColumnRenamed(id_col, "id"), "id"
        )
        return cls(
            projection,
            materialize(
                segment_centroids(
                    labelled.withColumn("cluster", F.expr("int(cluster)"))
                )
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel | None:
        """Load the model saved at `path`, or return None if it is missing or only partially written."""
        if not find_committed_files(spark, f"{path}/projection"):
            return None
        return cls(
            Projection.load(spark, f"{path}/projection"),
            read_table(spark, f"{path}/centres", _CENTRES_SCHEMA),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids, then the projection's scaling parameters and components."""
        write_table(self.centres, f"{path}/centres")
        self.projection.save(spark, f"{path}/projection")

    def assign(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each row's unique `keys`, the `cluster` with the nearest centroid and the `distance` to it.

        Ties go to the lowest cluster id. Both values are null if the row has invalid features or there are no segments.
        Each row is compared only with nearby centroids, so this scales to any number of segments.
        """
        key_aliases = [f"key_{i}" for i in range(len(keys))]
        points = (
            self.projection.place(df, "_x", "_y")
            .select(*columns(keys), "_x", "_y")
            .toDF(*key_aliases, "x", "y")
        )
        magnitude = F.greatest(F.abs("x"), F.abs("y"))
        has_segments = F.lit(self._index.points.n_sites > 0)
        in_range = null_as_false(magnitude < MAX_MAGNITUDE) & has_segments
        query_cols = [
            F.xxhash64(*key_aliases).alias("id"),
            F.array("x", "y").alias("features"),
        ]
        nearest = self._index.nearest(
            points.filter(in_range).select(*key_aliases, *query_cols)
        )
        # Beyond the searchable range, all centroids are equidistant at floating-point precision.
        is_assignable = magnitude.isNotNull() & has_segments
        fallback = [
            F.when(is_assignable, self._lowest_cluster).cast("int"),
            F.when(is_assignable, F.hypot("x", "y")),
        ]
        assigned = nearest.select(
            *key_aliases, F.col("neighbour").cast("int"), "distance"
        )
        return assigned.union(
            points.filter(~in_range).select(*key_aliases, *fallback)
        ).toDF(*keys, "cluster", "distance")

    @cached_property
    def _index(self) -> NeighbourIndex:
        return NeighbourIndex(
            VectorSet.of(
                self.centres.selectExpr(
                    "cluster id", "array(centre_x, centre_y) features"
                )
            )
        )

    @cached_property
    def _lowest_cluster(self) -> int | None:
        return self.centres.agg(F.min("cluster")).first()[0]
