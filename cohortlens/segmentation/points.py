"""The input of the clustering models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.functions.missing import is_finite
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize, ensure_parallelism

# The cluster of a point that belongs nowhere.
NOISE = -1

Centres = Sequence[Sequence[float]]

_REPARTITION_THRESHOLD = 5000


@dataclass(frozen=True)
class PointSet:
    """Points and their sites. Models work on the sites, so any number of identical customers costs as much as one."""

    points: DataFrame
    sites: DataFrame
    n_points: int
    n_sites: int

    @classmethod
    def of(cls, points: DataFrame) -> PointSet:
        """Prepare a table with a unique `id` and finite `x` and `y`."""
        points = points.selectExpr(
            "bigint(id) AS id", "double(x) AS x", "double(y) AS y"
        )
        sites = materialize(
            points.groupBy("x", "y").agg(
                F.min("id").alias("id"), F.count("*").alias("weight")
            )
        )
        n_finite = F.count_if(is_finite(F.col("x")) & is_finite(F.col("y")))
        n_points, n_sites, n_usable = sites.agg(
            F.sum("weight"), F.count("*"), n_finite
        ).collect()[0]
        if n_usable < n_sites:
            raise ValueError("Points must have finite coordinates")
        if (
            n_sites >= _REPARTITION_THRESHOLD
            and (spread := ensure_parallelism(sites)) is not sites
        ):
            sites = materialize(spread)
        return cls(points, sites, n_points or 0, n_sites)

    def per_point(self, site_values: DataFrame, *names: str) -> DataFrame:
        """Every point with the named columns of its site, from a table with at most one row per `x` and `y`."""
        lookup = site_values.select("x", "y", *names)
        return join_lookup(
            self.points, lookup, ["x", "y"], spread_by=["id"], at_most=self.n_sites
        )


def with_nearest_centre(df: DataFrame, centres: Centres) -> DataFrame:
    """Add the position of the nearest centre as `cluster`, and the `distance` to it. The first centre wins a tie."""
    return with_nearest_centres(df, {0: centres}).drop("labelling")


def with_nearest_centres(
    df: DataFrame, centre_sets: Mapping[int, Centres]
) -> DataFrame:
    """`with_nearest_centre` for several sets of centres, repeating each row for every `labelling`.

    The centres are data rather than code, so the generated code stays short however many sets there are.
    """
    listed = [
        {"labelling": key, "_centres": sum(map(list, own), [])}
        for key, own in centre_sets.items()
    ]
    sets = constant(listed, "array<struct<labelling: int, _centres: array<double>>>")
    squared = ", ".join(
        f"pow(x - get(_centres, {2 * i}), 2) + pow(y - get(_centres, {2 * i + 1}), 2)"
        for i in range(max(1, *map(len, centre_sets.values())))
    )
    measured = df.select("*", F.inline(sets)).withColumn(
        "_squared", F.expr(f"array({squared})")
    )
    nearest = "int(array_position(_squared, array_min(_squared)) - 1) AS cluster, sqrt(array_min(_squared)) AS distance"
    # Coming out of a generator, the result is computed once instead of again in every later filter on it.
    return measured.selectExpr("*", f"inline(array(struct({nearest})))").drop(
        "_centres", "_squared"
    )


def stack_labellings(df: DataFrame, clusters: Mapping[int, Column]) -> DataFrame:
    """Repeat each row for every `labelling`, with the `cluster` that its expression gives."""
    cells = [
        part
        for labelling, cluster in clusters.items()
        for part in (F.lit(labelling), cluster)
    ]
    return df.select(
        "*", F.stack(F.lit(len(clusters)), *cells).alias("labelling", "cluster")
    )
