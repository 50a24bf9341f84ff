"""Tests for the queries and jobs that use all six shopper features."""

import numpy as np
import pytest

from cohortlens import cli
from cohortlens.sources.sinks import read_table
from cohortlens.sources.tables import table_path
from tests import brute_force


@pytest.fixture(scope="module")
def shoppers(small_dir):
    return brute_force.PcaProjection(small_dir)


def test_cli_writes_outlier_and_linkage_tables(spark, tiny_dir, tmp_path):
    for job in ("find-dense-groups", "build-hierarchy"):
        cli.main(
            [
                job,
                "--shoppers",
                table_path(tiny_dir, "shoppers"),
                "--output",
                f"{tmp_path}/{job}",
            ],
            spark,
        )
    labels, _ = brute_force.dbscan_labels(
        brute_force.PcaProjection(tiny_dir).z_scores, 0.7, 5
    )
    assert (
        read_table(spark, f"{tmp_path}/find-dense-groups/unusual").count()
        == (labels == -1).sum()
    )
    assert (
        read_table(spark, f"{tmp_path}/build-hierarchy/linkage").count()
        == len(labels) - 1
    )
