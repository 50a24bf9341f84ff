"""Queries that project customers with PCA, and evaluate and profile their manually assigned segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import joins
from cohortlens.operators.cleaning import nans_to_nulls
from cohortlens.queries import sql_parts as sql
from cohortlens.runtime import materialize, new_run_dir
from cohortlens.segmentation import profiles, scores, silhouette
from cohortlens.segmentation.points import NOISE
from cohortlens.segmentation.projection import Projection
from cohortlens.sources.records import from_records
from cohortlens.sources.tables import (
    LABEL_SCHEMES,
    SHOPPER_CATEGORICAL_COLUMNS,
    SHOPPER_FEATURES,
    load_table,
)

_SHOPPERS = f"(SELECT * REPLACE ({sql.each(sql.not_nan('{c}') + ' AS {c}', SHOPPER_FEATURES)}) FROM shoppers)"
_SEGMENTED_SHOPPERS = """(SELECT *, crm_segment AS cluster FROM shoppers JOIN shopper_labels USING (shopper_id)
                   WHERE crm_segment <> -1)"""


def _fit_projection(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Projection]:
    shoppers = load_table(spark, data_dir, "shoppers")
    return shoppers, Projection.fit(shoppers, SHOPPER_FEATURES)


def load_shopper_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers with valid features, projected onto the first two principal components."""
    shoppers, projection = _fit_projection(spark, data_dir)
    return projection.points(shoppers, "shopper_id")


def _load_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_table(spark, data_dir, "shopper_labels").withColumnRenamed(
        "shopper_id", "id"
    )
    return load_shopper_points(spark, data_dir).join(labels, "id")


def _load_points_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_labelled_points(spark, data_dir).withColumnRenamed(
        "crm_segment", "cluster"
    )


def _unpivot_label_schemes(labelled_points: DataFrame) -> DataFrame:
    return labelled_points.unpivot(["x", "y"], LABEL_SCHEMES, "labelling", "cluster")


def fill_missing_schemes(metrics: DataFrame, count_cols: list[str]) -> DataFrame:
    """Ensure every labelling scheme has a row, filling `count_cols` with 0 for schemes with no points."""
    schemes = from_records(
        metrics.sparkSession, {"scheme": LABEL_SCHEMES}, "scheme string"
    )
    scheme_metrics = metrics.withColumnRenamed("labelling", "scheme")
    return schemes.join(F.broadcast(scheme_metrics), "scheme", "left").fillna(
        0, count_cols
    )


def _load_shoppers_with_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_table(spark, data_dir, "shopper_labels").selectExpr(
        "shopper_id", "crm_segment AS cluster"
    )
    return joins.attach_labels(
        nans_to_nulls(load_table(spark, data_dir, "shoppers")), labels, "shopper_id"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize customer features to z-scores and save the fitted means and standard deviations for reuse."""
    shoppers, projection = _fit_projection(spark, data_dir)
    projection.save(spark, new_run_dir(spark, "scaling"))
    return projection.standardize(shoppers, "shopper_id")


_Z_SCORE = "if(min({c}) OVER () = max({c}) OVER (), 0, ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER ()) AS {c}"
STANDARDIZE_SQL = f"""
SELECT shopper_id, {sql.each(_Z_SCORE, SHOPPER_FEATURES)}
FROM shoppers WHERE {sql.each('isfinite({c})', SHOPPER_FEATURES, ' AND ')}
"""


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance ratio and where the cumulative ratio reaches 80%."""
    return _fit_projection(spark, data_dir)[1].explained_variance(spark)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's scores on the first two components and save the fitted projection for reuse."""
    shoppers, projection = _fit_projection(spark, data_dir)
    projection.save(spark, new_run_dir(spark, "projection"))
    return projection.project(shoppers, "shopper_id")


def pca_loadings_biplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the first two components and its biplot vector."""
    shoppers, projection = _fit_projection(spark, data_dir)
    return projection.biplot(shoppers)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each customer's CRM label as `cluster`, and as `segment` with noise mapped to null."""
    return _load_shoppers_with_cluster(spark, data_dir).withColumn(
        "segment", F.nullif("cluster", F.lit(NOISE))
    )


ATTACH_LABELS_SQL = f"""
SELECT s.*, crm_segment AS cluster, nullif(crm_segment, -1) AS segment
FROM {_SHOPPERS} s LEFT JOIN shopper_labels USING (shopper_id)
"""


def restrict_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a CRM segment, excluding those the agency labelled as noise."""
    shoppers = load_table(spark, data_dir, "shoppers")
    labels = load_table(spark, data_dir, "shopper_labels")
    segmented = joins.filter_by_labels(
        nans_to_nulls(shoppers), labels, "shopper_id", F.col("crm_segment") != NOISE
    )
    return joins.filter_by_labels(
        segmented, labels, "shopper_id", F.col("agency_segment") == NOISE, keep=False
    )


RESTRICT_BY_LABELS_SQL = f"""
SELECT * FROM {_SHOPPERS} WHERE shopper_id IN (
    SELECT shopper_id FROM shopper_labels WHERE crm_segment <> -1 AND agency_segment IS DISTINCT FROM -1)
"""


def noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the segments and the customers labelled as noise in each labelling scheme."""
    shoppers = load_table(spark, data_dir, "shoppers")
    labels = load_table(spark, data_dir, "shopper_labels")
    assignments = labels.join(shoppers, "shopper_id", "left_semi").unpivot(
        [], LABEL_SCHEMES, "labelling", "cluster"
    )
    counts = scores.noise_summary(
        assignments.groupBy("labelling", "cluster").agg(F.count("*").alias("size"))
    )
    return fill_missing_schemes(counts, ["n_labelled", "n_noise", "n_clusters"])


NOISE_SUMMARY_SQL = sql.union_all(
    """SELECT '{c}' AS scheme, count({c}) AS n_labelled, count(*) FILTER ({c} = -1) AS n_noise,
              count(DISTINCT nullif({c}, -1))::INT AS n_clusters,
              round_even(1000 * n_noise / nullif(n_labelled, 0), 0) / 10 AS noise_pct
       FROM shoppers JOIN shopper_labels USING (shopper_id)""",
    LABEL_SCHEMES,
)


def cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the noise count, inertia, and Davies-Bouldin and Calinski-Harabasz scores per labelling scheme."""
    labelled_points = _unpivot_label_schemes(
        materialize(_load_labelled_points(spark, data_dir))
    )
    metrics = scores.cluster_scores(scores.Labellings.of(labelled_points))
    return fill_missing_schemes(
        metrics.drop("noise_pct", "total_ss"), ["n_labelled", "n_noise", "n_clusters"]
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelling scheme's mean silhouette score over all its customers."""
    labelled_points = _unpivot_label_schemes(_load_labelled_points(spark, data_dir))
    metrics = silhouette.mean_silhouettes(scores.Labellings.of_points(labelled_points))
    return fill_missing_schemes(
        metrics.drop("silhouette_low", "silhouette_high"), ["n_points", "n_clusters"]
    )


def silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by exact silhouette score within each CRM segment to identify misassigned customers."""
    return silhouette.silhouette_profile(
        _load_points_with_cluster(spark, data_dir)
    ).withColumnRenamed("id", "shopper_id")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each original feature's mean per CRM segment, both unscaled and min-max scaled for a radar chart."""
    return profiles.segment_profile(
        _load_shoppers_with_cluster(spark, data_dir), SHOPPER_FEATURES
    )


_SEGMENT_VALUES = sql.union_all(
    "SELECT cluster, '{c}' AS feature, "
    + sql.finite("{c}")
    + " AS x FROM "
    + _SEGMENTED_SHOPPERS,
    SHOPPER_FEATURES,
)
SEGMENT_PROFILE_SQL = f"""
SELECT *, round_even(10 * mean_value, 0) / 10 AS mean_rounded,
       (mean_value - min(mean_value) OVER f) / nullif(max(mean_value) OVER f - min(mean_value) OVER f, 0) AS mean_scaled
FROM (SELECT cluster, feature, count(x) AS n_values, avg(x) AS mean_value FROM ({_SEGMENT_VALUES}) GROUP BY ALL)
WINDOW f AS (PARTITION BY feature)
"""


def segment_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each gender and preferred category within each CRM segment."""
    return profiles.segment_composition(
        _load_shoppers_with_cluster(spark, data_dir), SHOPPER_CATEGORICAL_COLUMNS
    )


_SEGMENT_COUNTS = sql.union_all(
    "SELECT '{c}' AS col_name, cluster, {c} AS category, count(*) AS n FROM members WHERE {c} NOT NULL GROUP BY ALL",
    SHOPPER_CATEGORICAL_COLUMNS,
)
SEGMENT_COMPOSITION_SQL = f"""
WITH members AS {_SEGMENTED_SHOPPERS}, counts AS ({_SEGMENT_COUNTS})
SELECT col_name, cluster, category, coalesce(n, 0) AS n_rows,
       100 * n_rows / sum(n) OVER (PARTITION BY col_name, cluster) AS pct
FROM (SELECT DISTINCT col_name, cluster FROM counts) JOIN (SELECT DISTINCT col_name, category FROM counts)
     USING (col_name) LEFT JOIN counts USING (col_name, cluster, category)
"""


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CRM segment's centroid on the first two principal components."""
    centroids = profiles.segment_centroids(_load_points_with_cluster(spark, data_dir))
    return centroids.toDF("cluster", "n_points", "centre_pc1", "centre_pc2")
