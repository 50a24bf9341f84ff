"""Data quality profiling: shape, types, duplicates and missing values. NaN counts as missing."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.missing import any_null, count_true
from cohortlens.functions.names import column, columns
from cohortlens.operators.cleaning import comparable_columns, nans_to_nulls
from cohortlens.operators.reshape import aggregate_per_column
from cohortlens.runtime import materialize
from cohortlens.sources.records import from_records

# Target rows per task when counting duplicates, regardless of input file size.
ROWS_PER_COUNT = 500_000

# Rows sampled per task to choose the partition count and detect hot keys. Sampling never affects the result.
_SAMPLED_PER_COUNT = 200

# A theta sketch of 2**14 hashes is exact up to that many distinct values; above that, its standard error is 0.8%.
_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 256


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_columns`."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's 0-based position, data type and non-null count, along with the table's shape."""
    dtypes = dict(df.dtypes)
    positions = {name: position for position, name in enumerate(dtypes)}
    n_rows = F.count("*")

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "col_position": F.lit(positions[name]),
            "data_type": F.lit(dtypes[name]),
            "n_non_null": F.count(column(name)),
            "n_rows": n_rows,
        }

    return aggregate_per_column(nans_to_nulls(df), df.columns, build_aggs).withColumn(
        "n_columns", F.lit(len(dtypes))
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact `n_values` and approximate `n_distinct` (within a few percent) in one scan.

    The estimate depends only on the set of values, not on their order or frequency. Sketches are merged in two
    stages so that no single task receives all the sketches of a large scan.
    """

    def build_sketch(name: str) -> Column:
        value = column(name)
        sketch = F.theta_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(F.count(value).alias("n"), sketch.alias("hashes")).alias(name)

    def merge_sketches(name: str) -> dict[str, Column]:
        sketch = F.theta_union_agg(column(name)["hashes"], _SKETCH_BITS)
        return {
            "n_values": F.coalesce(F.sum(column(name)["n"]), F.lit(0)),
            "n_distinct": F.theta_sketch_estimate(sketch),
        }

    groups = (
        nans_to_nulls(df)
        .withColumn("_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_group")
    )
    return aggregate_per_column(
        groups.agg(*[build_sketch(name) for name in df.columns]),
        df.columns,
        merge_sketches,
    )


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with `n_rows`, `n_distinct`, `n_duplicates` and `n_repeated`.

    `n_duplicates` counts rows that repeat an earlier row; `n_repeated` counts distinct records that occur more than
    once. Rows are compared on `cols` (all columns by default), and missing values compare equal.
    """
    compare_cols = columns(df.columns if cols is None else cols)
    aliases = [f"cell_{position}" for position in range(len(compare_cols))]
    rows_df = nans_to_nulls(df).select(compare_cols).toDF(*aliases)
    record = F.struct(*aliases)
    sample_df = rows_df.sample(
        fraction=min(_SAMPLED_PER_COUNT / ROWS_PER_COUNT, 1.0), seed=0
    )
    sample_counts_df = materialize(sample_df.groupBy(record.alias("common")).count())
    is_hot_key = F.col("count") > _SAMPLED_PER_COUNT / 2
    n_sampled, n_hot_keys = sample_counts_df.agg(
        F.sum("count"), F.count_if(is_hot_key)
    ).first()

    # Salt hot keys with their source partition id to avoid skew, then sum their partial counts afterwards.
    if n_hot_keys:
        rows_df = rows_df.join(
            F.broadcast(sample_counts_df.filter(is_hot_key)),
            record == F.col("common"),
            "left",
        )
    salt = (
        F.when(F.isnotnull("common"), F.spark_partition_id())
        if n_hot_keys
        else F.lit(None).cast("int")
    )
    rows_df = rows_df.select(*aliases, salt.alias("source"))
    keys = [*aliases, "source"] if n_hot_keys else aliases
    if (n_sampled or 0) > _SAMPLED_PER_COUNT:
        # Repartition first so Spark doesn't hold all records of a file in one task's hash table.
        n_tasks = max(
            math.ceil(n_sampled / _SAMPLED_PER_COUNT),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        rows_df = rows_df.repartition(n_tasks, *keys)
    counts_df = rows_df.groupBy(keys).agg(
        F.count("*").alias("n"), F.count("source").alias("n_apart")
    )
    totals_df = counts_df.groupBy(
        F.when(F.col("n_apart") > 0, record).alias("common")
    ).agg(
        F.expr("sum(n) AS n"),
        F.expr("count(*) AS n_groups"),
        F.expr("count_if(n > 1) AS n_large"),
    )
    return totals_df.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(if(common IS NULL, n_groups, 1)), 0) AS n_distinct",
        "coalesce(sum(n - if(common IS NULL, n_groups, 1)), 0) AS n_duplicates",
        "coalesce(sum(if(common IS NULL, n_large, int(n > 1))), 0) AS n_repeated",
    )


def null_mask(
    df: DataFrame, id_col: str, cols: Sequence[str] | None = None
) -> DataFrame:
    """Return each row's id, a `<column>_missing` flag per column, and the number of flags set as `n_missing`."""
    cols = [name for name in df.columns if name != id_col] if cols is None else cols
    flags = {f"{name}_missing": F.isnull(column(name)) for name in cols}
    flag_cols = [flag.alias(name) for name, flag in flags.items()]
    return nans_to_nulls(df).select(
        column(id_col), *flag_cols, count_true(flags.values()).alias("n_missing")
    )


def sentinel_counts(df: DataFrame, sentinel: str | float) -> DataFrame:
    """Count the values exactly equal to `sentinel` in each column, sorted by `n_sentinel` descending."""
    return (
        missing_report(df, sentinel)
        .select("col_name", "n_sentinel")
        .orderBy(F.desc("n_sentinel"), "col_name")
    )


def missing_report(df: DataFrame, sentinel: str | float | None = None) -> DataFrame:
    """Report each column's null and `sentinel` counts, their sum and percentage, and the table's `total_missing`.

    `place` ranks the columns by missing count descending, breaking ties by column position.
    """
    comparable_cols = [] if sentinel is None else comparable_columns(df, sentinel)
    positions = {name: position for position, name in enumerate(df.columns)}
    n_rows = F.count("*")

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "position": F.lit(positions[name]),
            "n_rows": n_rows,
            "n_null": F.count_if(F.isnull(column(name))),
            "n_sentinel": F.count_if(
                column(name) == sentinel if name in comparable_cols else F.lit(False)
            ),
        }

    counts_df = aggregate_per_column(
        nans_to_nulls(df), df.columns, build_aggs
    ).withColumn("n_missing", F.expr("n_null + n_sentinel"))
    # An unpartitioned window is safe here because there is only one row per column.
    rank_window = Window.orderBy(F.desc("n_missing"), "position")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    derived_cols = {
        "missing_pct": F.expr("try_divide(100 * n_missing, n_rows)"),
        "place": F.row_number().over(rank_window),
        "total_missing": F.sum("n_missing").over(total_window),
    }
    return counts_df.withColumns(derived_cols).drop("position", "n_rows")


def sparse_column_report(df: DataFrame, limits_pct: Sequence[float]) -> DataFrame:
    """Report the effect of dropping sparse columns at each missing-percentage threshold.

    Returns one row per `max_missing_pct` and column, with `n_missing`, a `kept` flag, and `n_complete`, the number
    of rows with no missing values in the retained columns.
    """
    n_rows, n_missing = _count_missing(df)
    retained_cols = [
        [
            name
            for name in df.columns
            if _is_within_missing_limit(n_missing[name], n_rows, limit)
        ]
        for limit in limits_pct
    ]
    complete_counts = (
        nans_to_nulls(df)
        .agg(*[F.count_if(~any_null(columns(names))) for names in retained_cols])
        .collect()[0]
    )
    report = [
        (float(limit), name, n_missing[name], name in names, n_complete)
        for limit, names, n_complete in zip(limits_pct, retained_cols, complete_counts)
        for name in df.columns
    ]
    schema = "max_missing_pct double, col_name string, n_missing bigint, kept boolean, n_complete bigint"
    return from_records(df.sparkSession, report, schema)


def drop_sparse_columns(df: DataFrame, max_missing_pct: float = 0) -> DataFrame:
    """Drop columns in which more than `max_missing_pct` percent of the values are missing, keeping all rows."""
    n_rows, n_missing = _count_missing(df)
    return df.select(
        columns(
            name
            for name in df.columns
            if _is_within_missing_limit(n_missing[name], n_rows, max_missing_pct)
        )
    )


def _count_missing(df: DataFrame) -> tuple[int, dict[str, int]]:
    n_rows, *non_null_counts = (
        nans_to_nulls(df)
        .agg(F.count("*"), *map(F.count, columns(df.columns)))
        .collect()[0]
    )
    return n_rows, {
        name: n_rows - n_non_null
        for name, n_non_null in zip(df.columns, non_null_counts)
    }


def _is_within_missing_limit(n_missing: int, n_rows: int, limit_pct: float) -> bool:
    return 100 * n_missing <= Fraction(str(limit_pct)) * n_rows
