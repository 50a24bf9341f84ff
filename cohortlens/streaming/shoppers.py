"""Maintain the customer table and its segment assignments from a stream of updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import nans_to_nulls
from cohortlens.operators.ordering import latest_per_key
from cohortlens.runtime import materialize
from cohortlens.segmentation.assignment import SegmentModel
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.stored_table import StoredTable
from cohortlens.sources.tables import (
    SCHEMAS,
    SHOPPER_CATEGORICAL_COLUMNS,
    SHOPPER_FEATURES,
)
from cohortlens.streaming.feed import FileStreamSource, deduplicate_stream

_ASSIGNMENTS_SCHEMA = (
    "update_id bigint, shopper_id bigint, cluster int, distance double"
)

_get_latest_updates = partial(
    latest_per_key, keys=["shopper_id"], version=["updated_at", "update_id"]
)


def upsert_shoppers(
    spark: SparkSession, shoppers: Source, updates: FileStreamSource, output: str
) -> dict[str, DataFrame]:
    """Upsert updates into the `shoppers` table. A late or redelivered update never overwrites a newer one."""
    shoppers_table = _get_shoppers_table(spark, output)
    null_version_columns = {
        "update_id": F.lit(None).cast("bigint"),
        "updated_at": F.lit(None).cast("timestamp_ntz"),
    }
    shoppers_table.commit(
        read_source(spark, shoppers, SCHEMAS["shoppers"]).withColumns(
            null_version_columns
        ),
        number=0,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        shoppers_table.commit(_get_latest_updates(batch_df), batch_id + 1)

    updates.run(
        updates.read(spark, SCHEMAS["shopper_updates"]).writeStream.foreachBatch(
            write_batch
        ),
        output,
    )
    return {"shoppers": read_current_shoppers(spark, output)}


def read_current_shoppers(spark: SparkSession, output: str) -> DataFrame:
    """Read the output table of `upsert_shoppers`, ready for segmentation. Safe to call while the job runs."""
    current_df = nans_to_nulls(
        _get_shoppers_table(spark, output).read()
    ).withColumnRenamed("update_id", "last_update_id")
    return current_df.select(
        "shopper_id", *SHOPPER_FEATURES, *SHOPPER_CATEGORICAL_COLUMNS, "last_update_id"
    )


def score_updates(
    spark: SparkSession,
    shoppers: Source,
    labels: Source,
    updates: FileStreamSource,
    output: str,
    scheme: str = "crm_segment",
) -> dict[str, DataFrame]:
    """Append each update's nearest existing segment, and the distance to it, to `assignments`.

    The first run fits the model on `shoppers` and their labels and saves it. Later runs load it, so all updates are
    scored consistently even if the customer table changes between runs.
    """
    model = SegmentModel.load(spark, f"{output}/model")
    if model is None:
        shoppers_df = read_source(spark, shoppers, SCHEMAS["shoppers"])
        segments_df = read_source(
            spark, labels, f"shopper_id bigint, {scheme} int"
        ).toDF("shopper_id", "cluster")
        model = SegmentModel.fit(
            shoppers_df, segments_df, "shopper_id", SHOPPER_FEATURES
        )
        model.save(spark, f"{output}/model")
    assignments_table = get_assignments_table(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only adds ids to its deduplication state when the batch is evaluated, so materialize the batch
        # even if it was already committed before a restart.
        assignments_table.commit(
            model.assign(materialize(batch_df), ["update_id", "shopper_id"]), batch_id
        )

    updates_df = updates.read(spark, SCHEMAS["shopper_updates"]).select(
        "update_id", "shopper_id", *SHOPPER_FEATURES
    )
    updates.run(
        deduplicate_stream(updates_df, "update_id").writeStream.foreachBatch(
            write_batch
        ),
        output,
    )
    return {"assignments": assignments_table.read()}


def get_assignments_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the output table of `score_updates`, which can be read while the job runs."""
    return StoredTable(spark, f"{output}/assignments", _ASSIGNMENTS_SCHEMA)


def _get_shoppers_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/shoppers",
        SCHEMAS["shopper_updates"],
        merge=_get_latest_updates,
    )
