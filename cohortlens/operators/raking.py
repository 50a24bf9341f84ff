"""Raking: weight complete records to match the full table's marginal distributions (Deming and Stephan 1940).

Records with the same categories get the same weight, so iterative proportional fitting runs on the contingency table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column, columns
from cohortlens.operators.joins import join_lookup, measured_bytes
from cohortlens.operators.reshape import unpivot_categories
from cohortlens.runtime import materialize

# Contingency tables up to this size are raked in one task to avoid a shuffle per step. The weights are the same.
BYTES_FOR_ONE_TASK = 64 * 2**20

_CATEGORY = ["col_name", "category"]


@dataclass(frozen=True)
class Raking:
    """Fitted raking weights and their target marginals.

    `cells` has one row per combination of categories, with its retained record count `_n_kept` and its `weight`.
    `categories` has one row per `col_name` and `category`, with its counts before and after cleaning (`n_before`,
    `n_after`) and its `target`.
    """

    cols: Sequence[str]
    cells: DataFrame
    categories: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, cols: Sequence[str], is_retained: Column, n_rounds: int = 10
    ) -> "Raking":
        """Fit weights for the rows matching `is_retained`, which must have no missing values in `cols`.

        A category's target is its share of the full table, counting only categories with retained rows, times the
        number of retained rows. Each round scales the weights to match each column's targets in turn.
        """
        aggs = [F.count("*").alias("_n_rows"), F.count_if(is_retained).alias("_n_kept")]
        counts_df = materialize(df.groupBy(columns(cols)).agg(*aggs))
        long_df = unpivot_categories(
            counts_df, cols, keep=["_n_rows", "_n_kept"]
        ).filter("category IS NOT NULL")
        marginals_df = long_df.groupBy(_CATEGORY).agg(
            F.expr("sum(_n_rows) n_before"), F.expr("sum(_n_kept) n_after")
        )
        scale = F.expr(
            "try_divide(sum(n_after), sum(n_before) FILTER (WHERE n_after > 0)) AS scale"
        )
        # There is only one scale factor per column, so they are safe to broadcast.
        scaled_df = marginals_df.join(
            F.broadcast(marginals_df.groupBy("col_name").agg(scale)), "col_name"
        )
        categories = materialize(
            scaled_df.selectExpr(
                *marginals_df.columns,
                "if(n_after > 0, n_before * scale, NULL) AS target",
            )
        )

        cells = (
            counts_df.filter("_n_kept > 0")
            .drop("_n_rows")
            .withColumn("weight", F.lit(1.0))
        )
        category_bytes = measured_bytes(categories)
        for i, name in enumerate(cols):
            targets_df = categories.filter(F.col("col_name") == name).selectExpr(
                "category _text", f"target _target_{i}"
            )
            keyed_df = cells.withColumn("_text", column(name).cast("string"))
            cells = join_lookup(
                keyed_df,
                targets_df,
                ["_text"],
                spread_by=cols,
                max_bytes=category_bytes,
            ).drop("_text")
        cells = materialize(cells)
        rake = (
            _rake_in_one_task
            if measured_bytes(cells) <= BYTES_FOR_ONE_TASK
            else _rake_distributed
        )
        raked_df = rake(cells, cols, n_rounds).select(
            *columns(cols), "_n_kept", "weight"
        )
        return cls(cols, materialize(raked_df), categories)

    def weigh(self, retained_df: DataFrame, id_col: str) -> DataFrame:
        """Add the fitted `weight` to each retained row."""
        weighted_df = join_lookup(
            retained_df, self.cells.drop("_n_kept"), self.cols, spread_by=[id_col]
        )
        return weighted_df.select(*columns(retained_df.columns), "weight")

    def shares(self) -> DataFrame:
        """Return `categories` with `weighted_total`, `gap` (total minus target) and before/after/weighted shares."""
        cell_totals_df = self.cells.withColumn("_total", F.expr("_n_kept * weight"))
        groups = unpivot_categories(cell_totals_df, self.cols, keep=["_total"]).groupBy(
            _CATEGORY
        )
        marginals_df = self.categories.join(
            groups.agg(F.sum("_total").alias("weighted_total")), _CATEGORY, "left"
        )
        counts = {
            "before": "n_before",
            "after": "n_after",
            "weighted": "coalesce(weighted_total, 0D)",
        }
        totals_df = marginals_df.groupBy("col_name").agg(
            *(F.expr(f"sum({n}) AS all_{stage}") for stage, n in counts.items())
        )
        # `totals_df` has one row per column, so it is safe to broadcast.
        return marginals_df.join(F.broadcast(totals_df), "col_name").selectExpr(
            *marginals_df.columns,
            "weighted_total - target AS gap",
            *(
                f"try_divide({n}, all_{stage}) AS share_{stage}"
                for stage, n in counts.items()
            ),
        )


def _rake_in_one_task(
    cells: DataFrame, cols: Sequence[str], n_rounds: int
) -> DataFrame:
    def rake(table: pa.Table) -> pa.Table:
        counts = table["_n_kept"].to_numpy()
        weights = np.ones(len(table))
        codes = [
            pc.dictionary_encode(table[name].combine_chunks()).indices.to_numpy()
            for name in aliases.values()
        ]
        for i, col_codes in [*enumerate(codes)] * n_rounds:
            weights *= (
                table[f"_target_{i}"].to_numpy()
                / np.bincount(col_codes, counts * weights)[col_codes]
            )
        return table.set_column(table.column_names.index("weight"), "weight", [weights])

    # Alias the columns because Python UDFs can't take columns with dots in their names.
    aliases = {name: f"_category_{i}" for i, name in enumerate(cols)}
    renamed_df = cells.withColumnsRenamed(aliases)
    return (
        renamed_df.groupBy(F.lit(True))
        .applyInArrow(rake, renamed_df.schema.toNullable())
        .toDF(*cells.columns)
    )


def _rake_distributed(
    cells: DataFrame, cols: Sequence[str], n_rounds: int
) -> DataFrame:
    for i, name in [*enumerate(cols)] * n_rounds:
        totals_df = cells.groupBy(column(name)).agg(
            F.expr("sum(_n_kept * weight) AS _total")
        )
        joined_df = join_lookup(cells, totals_df, [name], spread_by=cols)
        cells = materialize(
            joined_df.withColumn(
                "weight", F.expr(f"weight * (_target_{i} / _total)")
            ).drop("_total")
        )
    return cells
