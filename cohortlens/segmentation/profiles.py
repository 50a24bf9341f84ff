"""Summary statistics for segments. Rows whose `cluster` is null or noise are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import round_half_even
from cohortlens.operators.reshape import unpivot_categories, unpivot_numbers
from cohortlens.operators.two_way import crosstab
from cohortlens.runtime import materialize
from cohortlens.segmentation.points import NOISE


def filter_segmented(labelled: DataFrame) -> DataFrame:
    """Keep only the rows assigned to a segment."""
    return labelled.filter(F.col("cluster") != NOISE)


def segment_profile(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the count, mean and mean rounded to one decimal of the finite values, per segment and `feature`.

    `mean_scaled` is the mean min-max scaled to [0, 1] across each feature's segments, for use in radar charts.
    """
    values = unpivot_numbers(
        filter_segmented(labelled), features, keep=["cluster"]
    ).withColumnRenamed("col_name", "feature")
    means = materialize(
        values.groupBy("cluster", "feature").agg(
            F.count("value").alias("n_values"), F.avg("value").alias("mean_value")
        )
    )
    bounds = means.groupBy("feature").agg(
        F.min("mean_value").alias("low"), F.max("mean_value").alias("high")
    )
    # `bounds` is safe to broadcast: it has one row per feature.
    return means.join(F.broadcast(bounds), "feature").select(
        *means.columns,
        round_half_even(F.col("mean_value"), 1).alias("mean_rounded"),
        F.expr("try_divide(mean_value - low, high - low)").alias("mean_scaled"),
    )


def segment_composition(labelled: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Return `n_rows` and its `pct` of the segment per column, segment and `category`, including zero counts."""
    unpivoted = unpivot_categories(
        filter_segmented(labelled), category_cols, keep=["cluster"]
    )
    return crosstab(
        unpivoted, "cluster", "category", by=["col_name"]
    ).withColumnRenamed("row_pct", "pct")


def segment_centroids(labelled: DataFrame) -> DataFrame:
    """Return each segment's `n_points`, `centre_x` and `centre_y`, from labelled points or sites with a `weight`."""
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1)
    centre_cols = [
        (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(f"centre_{axis}")
        for axis in "xy"
    ]
    return (
        filter_segmented(labelled)
        .groupBy("cluster")
        .agg(F.sum(weight).alias("n_points"), *centre_cols)
    )
