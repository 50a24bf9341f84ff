"""Customer segmentation queries: k-means, Ward and DBSCAN clustering, and model selection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import shoppers
from cohortlens.queries.segments import load_shopper_points
from cohortlens.runtime import new_run_dir
from cohortlens.segmentation import dbscan as density
from cohortlens.segmentation import kmeans as lloyd
from cohortlens.segmentation import nested, tuning
from cohortlens.segmentation.points import NOISE, PointSet
from cohortlens.segmentation.silhouette import silhouette_profile
from cohortlens.segmentation.ward import WardTree
from cohortlens.sources.records import from_records
from cohortlens.sources.tables import table_path


def _points(spark: SparkSession, data_dir: str) -> PointSet:
    return PointSet.of(load_shopper_points(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return each customer's cluster from the best of three tuned models."""
    output = new_run_dir(spark, "segmentation")
    segmented = shoppers.segment_shoppers(
        spark, table_path(data_dir, "shoppers"), output
    )["segmented"]
    return segmented.select(
        "shopper_id", "is_point", "cluster", *shoppers.BEST_MODEL_COLUMNS
    )


def kmeans(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster customers into `k` segments using the best of 20 k-means initializations."""
    labelled = lloyd.kmeans(_points(spark, data_dir), k)
    return labelled.toDF(
        "shopper_id", "pc1", "pc2", "cluster", "centre_pc1", "centre_pc2"
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means centroids and scores for each k from 2 to 12, flagging the best k."""
    return tuning.kmeans_sweep(_points(spark, data_dir)).trials


def ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Ward linkage table for the customers, with one row per merge."""
    return WardTree.fit(_points(spark, data_dir)).linkage()


def ward_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster customers into `k` segments by cutting the Ward tree."""
    return (
        WardTree.fit(_points(spark, data_dir))
        .clusters(k)
        .selectExpr("id AS shopper_id", "cluster", "cluster_size")
    )


def dendrogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Ward dendrogram truncated to its last 30 clusters."""
    return WardTree.fit(_points(spark, data_dir)).dendrogram(n_leaves=30)


def ward_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes, inertia and silhouette score for Ward cuts of 2 to 12 clusters, flagging the best."""
    return tuning.ward_sweep(_points(spark, data_dir)).trials


def ward_clusters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3 coarse and 12 fine nested segments in a few scans, with compactness comparable to Ward clustering."""
    return nested.ward_clusters_approx(
        load_shopper_points(spark, data_dir)
    ).withColumnRenamed("id", "shopper_id")


def dbscan(
    spark: SparkSession, data_dir: str, eps: float = 0.2, min_samples: int = 5
) -> DataFrame:
    """Cluster customers with DBSCAN, labelling those outside any dense region as noise."""
    labelled = density.dbscan(_points(spark, data_dir), eps, min_samples)
    return labelled.selectExpr("id AS shopper_id", "cluster", "is_core")


def dbscan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster, noise and silhouette metrics for each of 80 DBSCAN parameter combinations."""
    output = new_run_dir(spark, "dbscan-settings")
    trials = shoppers.explore_dbscan(spark, table_path(data_dir, "shoppers"), output)[
        "trials"
    ]
    return trials.selectExpr("int(rint(10 * eps)) AS eps_tenths", "* EXCEPT (eps)")


def dbscan_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster from the best DBSCAN trial, or no rows if no trial finds multiple clusters."""
    points = _points(spark, data_dir)
    result = tuning.dbscan_grid(points)
    if result.best is None:
        return from_records(
            spark, [], "shopper_id bigint, eps double, min_samples int, cluster int"
        )
    param_cols = [
        F.lit(result.best[name]).alias(name) for name in ("eps", "min_samples")
    ]
    return points.per_point(result.label_sites(), "cluster").select(
        F.col("id").alias("shopper_id"), *param_cols, "cluster"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores of the tuned k-means, Ward and DBSCAN models, with the best ranked first."""
    comparison, _ = tuning.compare_models(_points(spark, data_dir))
    return comparison.trials


def model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's PCA coordinates and cluster labels from all three tuned models, for side-by-side plots."""
    points = _points(spark, data_dir)
    _, tuning_results = tuning.compare_models(points)
    sites = points.sites.select("x", "y")
    for model, result in tuning_results.items():
        if result.best is None:
            sites = sites.withColumn(f"{model}_cluster", F.lit(None).cast("int"))
        else:
            sites = sites.join(
                result.label_sites().selectExpr(
                    "x", "y", f"cluster AS {model}_cluster"
                ),
                ["x", "y"],
            )
    cluster_cols = sites.columns[2:]
    return points.per_point(sites, *cluster_cols).selectExpr(
        "id AS shopper_id", "x AS pc1", "y AS pc2", *cluster_cols
    )


def ward_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact silhouette score for the best Ward cut, ranked within its segment."""
    return _tuned_silhouette_profile(_points(spark, data_dir), tuning.ward_sweep)


def dbscan_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-noise customer's exact silhouette score for the best DBSCAN trial, ranked within its segment."""
    return _tuned_silhouette_profile(_points(spark, data_dir), tuning.dbscan_grid)


def _tuned_silhouette_profile(
    points: PointSet, tune_model: Callable[[PointSet], tuning.TuningResult]
) -> DataFrame:
    result = tune_model(points)
    labelled_sites = (
        result.label_sites()
        if result.best
        else points.sites.withColumn("cluster", F.lit(NOISE))
    )
    return silhouette_profile(
        points.per_point(labelled_sites, "cluster")
    ).withColumnRenamed("id", "shopper_id")
