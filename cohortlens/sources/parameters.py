"""Save and load fitted model parameters on any file system Spark can write to."""

import json

from pyspark.sql import SparkSession

from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import read_table, write_table

_SCHEMA = "parameters string"


def save_parameters(spark: SparkSession, parameters: dict, path: str) -> None:
    """Save `parameters` as JSON in a single-row table."""
    write_table(from_records(spark, [(json.dumps(parameters),)], _SCHEMA), path)


def load_parameters(spark: SparkSession, path: str) -> dict:
    """Load the parameters written by `save_parameters`."""
    return json.loads(read_table(spark, path, _SCHEMA).first().parameters)
