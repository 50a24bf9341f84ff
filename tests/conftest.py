"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from cohortlens.session import build_session
from tests.awkward_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Fail on implicit cross joins anywhere in the test suite.
        "spark.sql.crossJoin.enabled": "false",
        # Fail on codegen errors instead of silently falling back to interpreted execution.
        "spark.sql.codegen.fallback": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("cohortlens-tests", master="local[*]", settings=spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        dict.fromkeys(make_edge_case_tables(), []), tmp_path_factory.mktemp("empty")
    )
