"""Data profiling and segmentation jobs for the customer table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.names import columns
from cohortlens.functions.predicates import null_as_false
from cohortlens.operators import frequencies, quality, summary, two_way
from cohortlens.operators.joins import join_lookup
from cohortlens.operators.ordering import top_k
from cohortlens.operators.quantiles import QUARTILES, iqr_outliers
from cohortlens.runtime import run_concurrently
from cohortlens.segmentation import profiles, tuning
from cohortlens.segmentation.points import PointSet
from cohortlens.segmentation.projection import Projection, all_finite
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.sinks import publish_tables, write_table
from cohortlens.sources.tables import (
    SCHEMAS,
    SHOPPER_CATEGORICAL_COLUMNS,
    SHOPPER_FEATURES,
)

BEST_MODEL_COLUMNS = {
    "model": "string",
    "n_clusters": "int",
    "eps": "double",
    "min_samples": "int",
    "silhouette": "double",
}


def profile_report(
    spark: SparkSession, shoppers: Source, output: str
) -> dict[str, DataFrame]:
    """Profile the customer data before segmentation: duplicates, missing values, distributions and outliers.

    Writes the `overview` and `category_shares` tables, plus the feature `correlations` and `profile`.
    """
    customers = read_source(spark, shoppers, SCHEMAS["shoppers"])

    def build_overview() -> DataFrame:
        grouped_info = quality.table_info(customers).groupBy("n_rows", "n_columns")
        return grouped_info.agg(F.expr("sum(n_rows - n_non_null) AS total_missing"))

    tables = {
        "overview": build_overview,
        "category_shares": lambda: frequencies.value_shares(
            customers, SHOPPER_CATEGORICAL_COLUMNS
        ),
        "correlations": lambda: summary.correlation_matrix(customers, SHOPPER_FEATURES),
        "profile": lambda: _profile_features(customers),
    }
    return publish_tables(spark, output, tables)


def segment_shoppers(
    spark: SparkSession, shoppers: Source, output: str
) -> dict[str, DataFrame]:
    """Segment the shoppers on their six features and profile the segments by gender and preferred category."""
    customers = read_source(spark, shoppers, SCHEMAS["shoppers"])
    return segment_customers(
        customers, "shopper_id", SHOPPER_FEATURES, SHOPPER_CATEGORICAL_COLUMNS, output
    )


def segment_customers(
    customers: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output: str,
) -> dict[str, DataFrame]:
    """Scale features, apply PCA, tune three clustering models, label customers with the best and profile the segments.

    `segmented` contains every customer with its `pc1` and `pc2` scores, its `cluster` and the `BEST_MODEL_COLUMNS`.
    `dendrogram` contains the last 29 merges of the Ward tree. Customers with null or non-finite features are excluded
    from clustering, get a null cluster and are also written to `set_aside`. If there are too few distinct customers to
    fit any model, they form a single segment.
    """
    spark = customers.sparkSession
    projection = Projection.fit(customers, feature_cols)
    points = PointSet.of(projection.points(customers, id_col))
    has_valid_features = null_as_false(all_finite(feature_cols))
    preprocessing_tables = {
        "set_aside": customers.filter(~has_valid_features),
        "explained_variance": projection.explained_variance(spark),
        "loadings": lambda: projection.biplot(customers),
    }
    tasks = {
        "models": lambda: tuning.compare_models(points),
        "saved": lambda: publish_tables(spark, output, preprocessing_tables),
        "projection": lambda: projection.save(spark, f"{output}/projection"),
    }
    (comparison, tuning_results), saved_tables, _ = run_concurrently(
        spark, tasks
    ).values()

    labelled_sites = (
        comparison.label_sites()
        if comparison.best
        else points.sites.withColumn("cluster", F.lit(0))
    )
    cluster_lookup = labelled_sites.selectExpr("x AS pc1", "y AS pc2", "cluster")
    projected = projection.place(customers, "pc1", "pc2")
    labelled = join_lookup(
        projected,
        cluster_lookup,
        ["pc1", "pc2"],
        spread_by=[id_col],
        how="left",
        at_most=points.n_sites,
    )
    best_model_cols = {
        name: F.lit((comparison.best or {}).get(name)).cast(dtype)
        for name, dtype in BEST_MODEL_COLUMNS.items()
    }
    enriched = labelled.select(*columns(projected.columns), "cluster").withColumns(
        {"is_point": has_valid_features, **best_model_cols}
    )
    segmented = write_table(enriched, f"{output}/segmented")

    reports = {
        **{
            f"{model}_trials": result.trials for model, result in tuning_results.items()
        },
        "model_comparison": comparison.trials,
        "dendrogram": tuning_results["ward"].tree.dendrogram,
        "segment_profile": lambda: profiles.segment_profile(segmented, feature_cols),
        "segment_composition": lambda: profiles.segment_composition(
            segmented, categorical_cols
        ),
        "segment_centroids": profiles.segment_centroids(
            segmented.selectExpr("cluster", "pc1 AS x", "pc2 AS y")
        ),
    }
    return (
        saved_tables | {"segmented": segmented} | publish_tables(spark, output, reports)
    )


def explore_dbscan(
    spark: SparkSession, shoppers: Source, output: str
) -> dict[str, DataFrame]:
    """Run the default DBSCAN grid search. Writes all `trials`, the `top_ten` and a `heat_map` of silhouette scores."""
    customers = read_source(spark, shoppers, SCHEMAS["shoppers"])
    points = PointSet.of(
        Projection.fit(customers, SHOPPER_FEATURES).points(customers, "shopper_id")
    )
    trials = tuning.dbscan_grid(points).trials
    tables = {
        "trials": trials,
        "top_ten": top_k(trials, "silhouette", 10, tie_break=["eps", "min_samples"]),
        "heat_map": lambda: two_way.spread(trials, "min_samples", "eps", "silhouette"),
    }
    return publish_tables(spark, output, tables)


def _profile_features(customers: DataFrame) -> DataFrame:
    tasks = {
        "outliers": lambda: iqr_outliers(customers, SHOPPER_FEATURES).select(
            "col_name", *QUARTILES, "n_outliers"
        ),
        "records": lambda: quality.duplicate_count(
            customers.drop("shopper_id")
        ).collect()[0],
    }
    outlier_stats, row_counts = run_concurrently(customers.sparkSession, tasks).values()
    # Safe to broadcast: `outlier_stats` has at most one row per feature.
    feature_stats = summary.moments(customers, SHOPPER_FEATURES).join(
        F.broadcast(outlier_stats), "col_name", "left"
    )
    return feature_stats.select(
        F.col("col_name").alias("feature"),
        "n_values",
        (row_counts.n_rows - F.col("n_values")).alias("n_missing"),
        *summary.SUMMARY_STAT_COLUMNS[1:],
        F.coalesce("n_outliers", F.lit(0)).alias("n_outliers"),
        F.lit(row_counts.n_duplicates).cast("long").alias("n_duplicates"),
    )
