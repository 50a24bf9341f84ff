"""Validated, deduplicated feature vectors used as input to the clustering models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize, repartition_and_materialize

# Keeps all squared distances within the range that neighbour searches support.
MAX_MAGNITUDE = 1e90

_REPARTITION_THRESHOLD = 5000


@dataclass(frozen=True)
class VectorSet:
    """Points and their sites (distinct feature vectors, weighted by count).

    Models run on the sites, so any number of identical customers costs the same as one.
    """

    points: DataFrame
    sites: DataFrame
    n_points: int
    n_sites: int
    n_dims: int

    @classmethod
    def of(cls, points: DataFrame) -> VectorSet:
        """Build a vector set from a DataFrame with a unique `id` and finite, equal-length `features` arrays."""
        points = points.selectExpr(
            "bigint(id) AS id", "CAST(features AS ARRAY<DOUBLE>) AS features"
        )
        deduplicated = points.groupBy("features").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
        sites, n_sites, n_dims, n_points = materialize_sites(
            deduplicated, F.sum("weight")
        )
        return cls(points, sites, n_points or 0, n_sites, n_dims)

    def per_point(self, site_values: DataFrame, *col_names: str) -> DataFrame:
        """Join the given numeric or boolean columns onto every point. `site_values` must be unique on `features`."""
        max_bytes = self.n_sites * (
            estimate_row_bytes(self.n_dims) + 8 * len(col_names)
        )
        return join_lookup(
            self.points,
            site_values["features", *col_names],
            ["features"],
            ["id"],
            max_bytes=max_bytes,
        )


def materialize_sites(
    sites: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int, int, int | None]:
    """Validate the sites and materialize them for parallel reads.

    Return the sites, their count, their number of dimensions (1 if there are no sites) and the value of `agg_expr`.
    """
    sites = materialize(sites)
    length = F.expr(
        f"if(forall(features, value -> abs(value) < {MAX_MAGNITUDE}D), size(features), 0)"
    )
    n_sites, min_dims, max_dims, agg_value = sites.agg(
        F.count("*"), F.min(length), F.max(length), agg_expr
    ).first()
    if min_dims != max_dims or min_dims == 0:
        raise ValueError(
            f"All points must have equally many features, each finite and below {MAX_MAGNITUDE} in size"
        )
    return (
        (
            repartition_and_materialize(sites)
            if n_sites >= _REPARTITION_THRESHOLD
            else sites
        ),
        n_sites,
        max_dims or 1,
        agg_value,
    )


def estimate_row_bytes(n_dims: int) -> int:
    """Return an upper bound on the size in bytes of a row with a feature vector and a few numeric columns."""
    return 8 * n_dims + 64
