"""Hadoop FileSystem helpers that work with any file system Spark is configured for."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists and is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def get_file_size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).getLen()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, target)
    if file_system.exists(path) or not file_system.rename(
        _to_hadoop_path(spark, source), path
    ):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark resolves `location` to."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _to_hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _to_hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
