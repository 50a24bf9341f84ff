"""Runtime helpers for multi-step jobs: shared storage, checkpointing, parallelism and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or _get_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so that later steps reuse it and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_reset_stats(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back to reset its size statistics. Use between iterations of a join loop.

    A checkpoint keeps Spark's size estimate, and a join multiplies estimates. Over many iterations the estimate grows
    to billions of digits and exhausts driver memory. A Parquet scan uses the actual file size instead.
    """
    path = new_run_dir(df.sparkSession, "pass")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if it would use at most half the cores. Use before costly per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def repartition_and_materialize(df: DataFrame) -> DataFrame:
    """Apply `ensure_parallelism` and checkpoint the result if it was repartitioned. Use for data read many times."""
    repartitioned = ensure_parallelism(df)
    return df if repartitioned is df else materialize(repartitioned)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently, so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Each wrapper holds one copy of Spark's local properties. Threads sharing it would clear each other's query id.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cohortlens-", ignore_cleanup_errors=True)
