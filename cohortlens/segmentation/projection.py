"""Feature standardization and principal component analysis (PCA).

The feature means and covariance matrix are computed in a single scan. Everything else is derived from that small
matrix, and applying the fitted model is a plain projection that also works on streaming DataFrames. Only valid rows,
meaning those whose features are all finite, are used.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.missing import is_finite
from cohortlens.functions.names import column, quoted
from cohortlens.functions.numbers import to_sql_literal
from cohortlens.sources.parameters import load_parameters, save_parameters
from cohortlens.sources.records import from_records

# Loadings closer than this in magnitude count as tied when a component's sign is chosen.
_TIE_TOLERANCE = 1e-12
_BIPLOT_ARROW_SCALE = 0.9
_ORIGIN_SAMPLE_ROWS = 101


def all_finite(features: Sequence[str]) -> Column:
    """Return a predicate that is true if every feature is finite, and false or null otherwise."""
    return reduce(operator.and_, (is_finite(column(name)) for name in features))


@dataclass(frozen=True)
class Projection:
    """A fitted standardization and PCA model.

    `deviations` are population standard deviations, 0 for a constant feature. `components` are the unit eigenvectors
    of the z-score covariance matrix, sorted by descending `variances` and signed so the largest loading is positive.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]
    components: list[list[float]]
    variances: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Projection:
        """Fit the projection on the valid rows of `df`."""
        means, covariance = _means_and_covariance(
            df.filter(all_finite(features)), features
        )
        stddevs = np.sqrt(np.diag(covariance))
        scale = np.where(stddevs > 0, stddevs, 1)
        variances, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
        order = np.argsort(-variances, kind="stable")
        components = eigenvectors.T[order]
        magnitudes = np.abs(components)
        max_loading_idx = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _TIE_TOLERANCE, axis=1
        )
        components *= np.sign(components[np.arange(len(features)), max_loading_idx])[
            :, None
        ]
        variances = variances[order].clip(min=0)
        return cls(
            list(features),
            means.tolist(),
            stddevs.tolist(),
            components.tolist(),
            variances.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Projection:
        """Load a projection that `save` wrote to `path`."""
        return cls(**load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the projection so it can be applied to new data later."""
        save_parameters(spark, asdict(self), path)

    def score(self, component: int) -> Column:
        """Return the score expression for the component at the given zero-based index."""
        terms = zip(self.components[component], self._z_scores())
        return F.expr(
            " + ".join(
                f"{to_sql_literal(loading)} * {z_score}" for loading, z_score in terms
            )
        )

    def standardize(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the id and z-scores of each valid row."""
        z_scores = [
            F.expr(z_score).alias(name)
            for name, z_score in zip(self.features, self._z_scores())
        ]
        return df.filter(all_finite(self.features)).select(column(id_col), *z_scores)

    def project(self, df: DataFrame, id_col: str, k: int = 2) -> DataFrame:
        """Return the id and component scores `pc1` to `pc<k>` of each valid row."""
        scores = [
            self.score(component).alias(f"pc{component + 1}") for component in range(k)
        ]
        return df.filter(all_finite(self.features)).select(column(id_col), *scores)

    def points(self, df: DataFrame, id_col: str) -> DataFrame:
        """Project the valid rows onto the first two components, as `id`, `x` and `y`."""
        return self.project(df, id_col).toDF("id", "x", "y")

    def vector(self, n_components: int | None = None) -> Column:
        """Return an array of z-scores, or of the first `n_components` scores if given; null for invalid rows."""
        elements = (
            map(F.expr, self._z_scores())
            if n_components is None
            else map(self.score, range(n_components))
        )
        return F.when(all_finite(self.features), F.array(*elements))

    def vectors(
        self, df: DataFrame, id_col: str, n_components: int | None = None
    ) -> DataFrame:
        """Return the `id` and `features` array (see `vector`) of each valid row."""
        valid_df = df.filter(all_finite(self.features))
        return valid_df.select(
            column(id_col).alias("id"), self.vector(n_components).alias("features")
        )

    def components_for(self, threshold: float = 0.8) -> int:
        """Return the number of components needed for the cumulative explained variance ratio to reach `threshold`."""
        below_threshold = np.cumsum(self.variances[:-1]) < threshold * sum(
            self.variances
        )
        return 1 + int(below_threshold.sum())

    def place(self, df: DataFrame, x_col: str = "x", y_col: str = "y") -> DataFrame:
        """Add the first two component scores as columns. Invalid rows are kept, with null scores."""
        is_valid = all_finite(self.features)
        return df.withColumns(
            {
                x_col: F.when(is_valid, self.score(0)),
                y_col: F.when(is_valid, self.score(1)),
            }
        )

    def explained_variance(
        self, spark: SparkSession, threshold: float = 0.8
    ) -> DataFrame:
        """Return the per-component and cumulative explained variance ratios; empty if the total variance is 0."""
        total_variance = sum(self.variances)
        ratios = (
            [variance / total_variance for variance in self.variances]
            if total_variance
            else []
        )
        rows = [
            (component, ratio, cumulative_ratio, cumulative_ratio >= threshold)
            for component, (ratio, cumulative_ratio) in enumerate(
                zip(ratios, accumulate(ratios)), start=1
            )
        ]
        schema = "component int, variance_ratio double, cumulative_ratio double, reaches_threshold boolean"
        return from_records(spark, rows, schema)

    def biplot(self, df: DataFrame) -> DataFrame:
        """Return each feature's PC1 and PC2 loadings, its rank by PC1 loading (`place`), and its biplot arrow.

        The arrows are scaled to the maximum absolute scores in `df`.
        """
        max_score_exprs = [
            F.coalesce(F.max(F.abs(self.score(component))), F.lit(0.0))
            for component in range(2)
        ]
        max_scores = np.array(
            df.filter(all_finite(self.features)).agg(*max_score_exprs).collect()[0]
        )
        loadings = np.array(self.components[:2]).T
        rounded = loadings.round(3)
        arrows = _BIPLOT_ARROW_SCALE * loadings * max_scores
        pc1_order = np.argsort(-rounded[:, 0], kind="stable")
        rows = [
            (self.features[i], *rounded[i], rank, *arrows[i])
            for rank, i in enumerate(pc1_order, start=1)
        ]
        schema = "feature string, pc1_loading double, pc2_loading double, place int, arrow_x double, arrow_y double"
        return from_records(df.sparkSession, rows, schema)

    def _z_scores(self) -> list[str]:
        return [
            (
                f"(({col} - {to_sql_literal(mean)}) / {to_sql_literal(stddev)})"
                if stddev
                else f"(0D * abs({col}))"
            )
            for col, mean, stddev in zip(
                map(quoted, self.features), self.means, self.deviations
            )
        ]


def _means_and_covariance(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and population covariance matrix from sums of shifted values.

    This is ten times as fast as one `covar_pop` per pair. Shifting by the median of the first rows avoids
    catastrophic cancellation and gives a constant feature a variance of exactly 0.
    """
    values_df = df.selectExpr(
        [f"double({quoted(name)}) AS v{i}" for i, name in enumerate(features)]
    )
    covariance = np.zeros((len(features), len(features)))
    sample_rows = values_df.take(_ORIGIN_SAMPLE_ROWS)
    if not sample_rows:
        return np.zeros(len(features)), covariance
    origin = np.median(sample_rows, axis=0)
    offsets_df = values_df.selectExpr(
        [f"v{i} - {to_sql_literal(median)} AS d{i}" for i, median in enumerate(origin)]
    )
    upper_idx = np.triu_indices(len(features))
    aggs = [
        [f"sum(d{i})" for i in range(len(features))],
        [f"sum(d{i} * d{j})" for i, j in zip(*upper_idx)],
    ]
    n, sums, products = offsets_df.selectExpr(
        "count(*)", *[f"array({', '.join(exprs)})" for exprs in aggs]
    ).collect()[0]
    mean_offsets = np.array(sums) / n
    covariance[upper_idx] = covariance.T[upper_idx] = np.array(products) / n
    return origin + mean_offsets, covariance - np.outer(mean_offsets, mean_offsets)
