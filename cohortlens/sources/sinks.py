"""Write and read tables with lossless round trips.

A table is an ordinary directory of Parquet or CSV files that any tool can read. The first write goes directly to the
target path. Later writes are staged under a sibling `_versions` directory and then swapped in, which takes two renames
regardless of the file count. A rerun therefore replaces the table, a failed run leaves the previous version intact,
unrelated files stay in the table directory, and nothing is ever deleted.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.runtime import run_concurrently
from cohortlens.sources.folders import glob_paths, move, qualify_path

COMPLETE = "_SUCCESS"

_VERSION = "v" + "[0-9]" * 6

# A glob for names that don't start with 'part-', and a regex for names that a write may have created.
_NO_PART = "{[!p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"
_SAVED_NAME = rf"({_VERSION}-)?part-.*|{COMPLETE}|_temporary|_versions"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit the number of records per file.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "maxRecordsPerFile": 1_000_000},
}

# The default `charToEscapeQuoteEscaping` makes the reader drop NUL characters from quoted strings.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` as 'parquet' or 'csv', replacing any table at `path`, and return the written table.

    In CSV, null is written as an empty field and an empty string as a pair of quotes.
    """
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"file_format must be one of {list(_WRITE_OPTIONS)}, not {file_format!r}"
        )
    spark = df.sparkSession
    writer = df.write.format(file_format).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer = writer.options(**_WRITE_OPTIONS[file_format])
    if glob_paths(spark, path):
        version_paths = glob_paths(spark, f"{_versions(spark, path)}/{_VERSION}*")
        staging_path = f"{_versions(spark, path)}/v{int(_basename(version_paths[-1])[1:7]) + 1 if version_paths else 1:06d}"
        writer.save(staging_path)
        move(spark, path, f"{staging_path}-replaced")
        move(spark, staging_path, path)
        for entry in glob_paths(spark, f"{staging_path}-replaced/{_NO_PART}"):
            if not re.fullmatch(_SAVED_NAME, _basename(entry)):
                move(spark, entry, f"{path}/{_basename(entry)}")
    else:
        writer.save(path)
    return read_table(spark, path, df.schema, file_format)


def find_committed_files(spark: SparkSession, path: str) -> str | None:
    """Return a glob for the committed part files of the table at `path`, or None if no write has completed.

    Falls back to the latest complete staged version if a run was interrupted during the directory swap.
    """
    if glob_paths(spark, path):
        return f"{path}/part-*" if glob_paths(spark, f"{path}/{COMPLETE}") else None
    success_markers = glob_paths(
        spark, f"{_versions(spark, path)}/{_VERSION}/{COMPLETE}"
    )
    return (
        success_markers[-1].removesuffix(COMPLETE) + "part-*"
        if success_markers
        else None
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read `write_table` output at `path`, falling back to plain files. CSV needs a `schema` for column types."""
    reader = spark.read
    if file_format == "csv":
        # Spark reads even quoted strings equal to `nullValue` as null, so use a sentinel that won't occur in the data.
        reader = reader.options(**_CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.load(find_committed_files(spark, path) or path, file_format, schema)


def publish_tables(
    spark: SparkSession,
    output: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Write the tables concurrently as Parquet under `output/<name>`, and return the written tables.

    Pass a callable instead of a DataFrame if building it triggers Spark jobs, so that those also run concurrently.
    """

    def publish_table(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), f"{output}/{name}"
        )

    return run_concurrently(
        spark, {name: partial(publish_table, name) for name in tables}
    )


def _versions(spark: SparkSession, path: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/_versions/{name}"


def _basename(location: str) -> str:
    return location.rpartition("/")[2]
