"""Streaming jobs match the batch results regardless of micro-batch boundaries, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cohortlens.queries import loading, streams
from cohortlens.sources.stored_table import StoredTable
from cohortlens.sources.tables import table_path
from cohortlens.streaming import census, shoppers
from cohortlens.streaming.feed import FileStreamSource
from tests.awkward_tables import make_edge_case_tables, write_rows
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes any of a table's four interleaved parts, each with late and duplicate rows."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_parts(table_name: str, *parts: int) -> FileStreamSource:
        for part in parts:
            # Spark ignores file names that start with an underscore, so it never reads a partially written file.
            write_rows(
                make_edge_case_tables()[table_name][part::4],
                table_name,
                input_dir / "_arriving",
            )
            (input_dir / "_arriving").rename(input_dir / f"{part}.parquet")
        return FileStreamSource(str(input_dir), files_per_batch=1)

    return write_parts


@pytest.fixture
def run_interrupted(monkeypatch, deliver):
    """Run a job on one part, inject failures just before and after the next commit, then run it to completion."""
    original_commit = StoredTable.commit

    def run_with_failure(job, source, fail_after_commit):
        def failing_commit(self, rows, number=None):
            if number and fail_after_commit:
                original_commit(self, rows, number)
            if number:
                raise OSError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "commit", failing_commit)
            job(source)

    def run(table_name, job):
        job(deliver(table_name, 0))
        source = deliver(table_name, 1)
        run_with_failure(job, source, fail_after_commit=False)
        run_with_failure(job, source, fail_after_commit=True)
        return job(deliver(table_name, 2, 3))

    return run


def test_census_lines_are_ingested_exactly_once(
    spark, tmp_path, awkward_dir, run_interrupted
):
    output_dir = str(tmp_path / "out")
    outputs = run_interrupted(
        "census_csv_lines",
        lambda source: census.ingest_census_stream(spark, source, output_dir),
    )
    assert_same_rows(
        outputs["file_tally"], run_sql(streams.STREAM_CENSUS_INGEST_SQL, awkward_dir)
    )
    assert_same_rows(
        outputs["records"], run_sql(loading.CENSUS_CSV_INGEST_SQL, awkward_dir)
    )
    assert outputs["rejected_lines"].count() == sum(
        row.n_rejected for row in outputs["file_tally"].collect()
    )


def test_late_interviews_are_counted_exactly_once(
    spark, tmp_path, awkward_dir, run_interrupted
):
    outputs = run_interrupted(
        "census_people",
        lambda source: census.monitor_bias(spark, source, str(tmp_path / "out")),
    )
    assert_same_rows(
        outputs["daily_figures"], run_sql(streams.STREAM_BIAS_MONITOR_SQL, awkward_dir)
    )


def test_upsert_ignores_stale_updates(spark, tmp_path, awkward_dir, run_interrupted):
    base_path = table_path(awkward_dir, "shoppers")
    output_dir = str(tmp_path / "out")
    outputs = run_interrupted(
        "shopper_updates",
        lambda source: shoppers.upsert_shoppers(spark, base_path, source, output_dir),
    )
    assert_same_rows(
        outputs["shoppers"], run_sql(streams.STREAM_SHOPPER_UPSERT_SQL, awkward_dir)
    )


def test_processing_time_trigger_picks_up_new_files(
    spark, tmp_path, awkward_dir, deliver
):
    output_dir = str(tmp_path / "out")
    source = replace(deliver("census_people", 0), interval="1 second")
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(census.monitor_bias, spark, source, output_dir)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver("census_people", 1, 2, 3)
            query.processAllAvailable()
            live_metrics_df = census.get_daily_metrics_table(spark, output_dir).read()
        finally:
            query.stop()
    assert_same_rows(
        live_metrics_df, run_sql(streams.STREAM_BIAS_MONITOR_SQL, awkward_dir)
    )


def test_scoring_job_reuses_model_after_restart(
    spark, tmp_path, awkward_dir, empty_dir, deliver
):
    for data_dir, parts in ((awkward_dir, (0, 1)), (empty_dir, (2, 3))):
        table_paths = [
            table_path(data_dir, name) for name in ("shoppers", "shopper_labels")
        ]
        outputs = shoppers.score_updates(
            spark,
            *table_paths,
            deliver("shopper_updates", *parts),
            str(tmp_path / "out"),
        )
    assert_same_rows(
        outputs["assignments"], streams.stream_segment_scoring(spark, awkward_dir)
    )


def test_scoring_job_handles_many_segments(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(2500, 6)).tolist()
    customers = [(n, *vector, None, None) for n, vector in enumerate(features)]
    updates = [
        (n, n, datetime(2025, 1, 1), *vector, None, None)
        for n, vector in enumerate(features)
    ]
    write_rows(updates[::5], "shopper_updates", tmp_path / "updates.parquet")
    labels = [(n, 7 * n) for n in range(2500)]
    source = FileStreamSource(str(tmp_path / "updates.parquet"))
    outputs = shoppers.score_updates(
        spark, customers, labels, source, str(tmp_path / "out")
    )
    assert_same_rows(
        outputs["assignments"], [(n, n, 7 * n, 0.0) for n in range(0, 2500, 5)]
    )
