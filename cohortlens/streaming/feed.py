"""Read a directory of incoming files as a stream and run streaming queries over it."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.sources.folders import is_file


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of the Parquet files at `path`, with at most `files_per_batch` files per micro-batch.

    By default a job processes the available files and returns. With a trigger `interval` such as '1 minute' it keeps
    running.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame with the given schema."""
        parent_dir, separator, name = self.path.rpartition("/")
        # Spark only streams directories and glob patterns, so wrap a single file in a glob that matches only that file.
        source_path = (
            f"{parent_dir}{separator}{{{name}}}"
            if is_file(spark, self.path)
            else self.path
        )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(source_path)
        )

    def run(self, writer: DataStreamWriter, output: str) -> None:
        """Run the streaming query, resuming from the checkpoint under `output`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate messages by `id_col`, regardless of how late or how often they are redelivered.

    Streaming deduplication shuffles every row, so duplicates are first dropped within each Arrow batch. This keeps a
    message delivered millions of times from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )
