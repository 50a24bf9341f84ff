"""Incremental updates to code books (name-to-code mappings) from a change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ordering import latest_per_key
from cohortlens.runtime import materialize
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.stored_table import StoredTable
from cohortlens.sources.tables import SCHEMAS

_REJECTION_REASON = """CASE WHEN op IS NULL OR op NOT IN ('put', 'delete') THEN 'unknown operation'
                            WHEN book_id IS NULL THEN 'no book' WHEN user_name IS NULL THEN 'no name' END"""

_get_latest_changes = partial(
    latest_per_key, keys=["book_id", "user_name"], version=["changed_at", "change_id"]
)


def merge_code_changes(
    spark: SparkSession, books: Source, changes: Source, output: str
) -> dict[str, DataFrame]:
    """Merge a log of upserts and deletes into `entries`, quarantining invalid changes in `rejected_changes`.

    The first run uses `books` as the initial snapshot. The table retains the latest change per key, including delete
    tombstones, so stale or duplicate changes, within or across runs, are neither applied nor stored.
    """
    change_log = read_source(spark, changes, SCHEMAS["code_changes"]).withColumn(
        "reason", F.expr(_REJECTION_REASON)
    )
    target = StoredTable(
        spark, f"{output}/entries", SCHEMAS["code_changes"], merge=_get_latest_changes
    )
    target.commit(
        _snapshot_to_changes(read_source(spark, books, SCHEMAS["code_books"])), number=0
    )
    _commit_if_not_empty(
        target,
        _filter_newer_changes(
            target.read(),
            _get_latest_changes(change_log.filter("reason IS NULL").drop("reason")),
        ),
    )
    rejected = StoredTable(spark, f"{output}/rejected_changes", change_log.schema)
    _commit_if_not_empty(
        rejected,
        change_log.filter("reason IS NOT NULL").distinct().subtract(rejected.read()),
    )
    active_entries = target.read().filter("op = 'put'")
    return {
        "entries": active_entries.select(
            "book_id", "user_name", "code", F.col("change_id").alias("last_change_id")
        ),
        "rejected_changes": rejected.read(),
    }


def _filter_newer_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes with a new key or a newer version than in `existing`. Both inputs must have one row per key."""
    version = F.struct("changed_at", "change_id")
    existing_versions = existing.select("book_id", "user_name", version.alias("known"))
    joined = changes.join(existing_versions, ["book_id", "user_name"], "left")
    return joined.filter(F.isnull("known") | (version > F.col("known"))).select(
        changes.columns
    )


def _commit_if_not_empty(table: StoredTable, df: DataFrame) -> None:
    df = materialize(df)
    if not df.isEmpty():
        table.commit(df)


def _snapshot_to_changes(books: DataFrame) -> DataFrame:
    return books.select(
        F.lit(None).cast("bigint").alias("change_id"),
        "book_id",
        F.explode("codes").alias("user_name", "code"),
        F.lit("put").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
    )
