"""A Parquet table updated incrementally in batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.sources.folders import glob_paths
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import COMPLETE, write_table


@dataclass(frozen=True)
class StoredTable:
    """A table stored as numbered batches in one directory. Reads union the batches and apply `merge`, if given.

    A batch is visible only once fully written and is never committed twice, so a job can safely fail and retry it at
    any point. A commit writes only its own rows, except that every `snapshot_every`-th batch is compacted with all
    earlier ones into a snapshot, which bounds read cost. Directories older than the latest snapshot can be deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 16

    def commit(self, batch_df: DataFrame, number: int | None = None) -> bool:
        """Commit `batch_df` as batch `number` (the next one by default). Return False if it was already committed."""
        batch_paths = self._live_batches()
        next_number = max(batch_paths, default=-1) + 1
        number = next_number if number is None else number
        if number < next_number:
            return False
        if self.merge and len(batch_paths) >= self.snapshot_every:
            write_table(
                self.merge(batch_df.unionByName(self._rows(batch_paths))),
                f"{self.path}/{number:010d}-snapshot",
            )
        else:
            write_table(batch_df, f"{self.path}/{number:010d}-batch")
        return True

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        df = self._rows(self._live_batches())
        return self.merge(df) if self.merge else df

    def _live_batches(self) -> dict[int, str]:
        """Map committed batch numbers to their paths, from the newest back to the latest snapshot."""
        batch_paths = {}
        for success_marker in reversed(
            glob_paths(self.spark, f"{self.path}/*/{COMPLETE}")
        ):
            dir_name = success_marker.split("/")[-2]
            number, batch_type = dir_name.split("-")
            batch_paths.setdefault(int(number), f"{self.path}/{dir_name}")
            if batch_type == "snapshot":
                break
        return batch_paths

    def _rows(self, batch_paths: dict[int, str]) -> DataFrame:
        if not batch_paths:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_paths.values())
