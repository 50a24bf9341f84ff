"""Tests for the size of the Arrow batches that carry documents to Python workers."""

from contextlib import ExitStack

import pyarrow as pa
import pytest

from cohortlens.llm.batches import in_small_batches, rebatch_by_bytes, small_batches


def test_batch_limit_applies_in_context_and_is_restored_on_error(spark):
    def get_byte_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes]})

    def get_max_batch_bytes():
        docs_df = spark.range(0, 200, numPartitions=1).selectExpr(
            "repeat('word ', 1000) AS text"
        )
        return max(
            row.n_bytes
            for row in docs_df.mapInArrow(get_byte_sizes, "n_bytes bigint").collect()
        )

    with pytest.raises(KeyError), small_batches(spark, 50_000):
        assert get_max_batch_bytes() < 60_000
        raise KeyError
    assert get_max_batch_bytes() >= 1_000_000


def test_overlapping_contexts_respect_limits_and_restore_session_config(spark):
    def get_batch_limit():
        return spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")

    original_limit = get_batch_limit()
    first_context = ExitStack()
    second_context = ExitStack()
    first_context.enter_context(small_batches(spark, 1000))
    second_context.enter_context(small_batches(spark, 2000))
    assert get_batch_limit() == "1000"
    first_context.close()
    assert get_batch_limit() == "2000"
    second_context.close()
    assert get_batch_limit() == original_limit


@pytest.mark.parametrize("rows_per_batch", [1, 3, 100])
def test_rebatching_is_independent_of_input_batch_size(rows_per_batch):
    table = pa.table(
        {"text": [b"x" * length for length in (2, 2, 2, 2, 500, 0, 22, 0)]}
    )
    assert [
        len(batch)
        for batch in rebatch_by_bytes(table.to_batches(rows_per_batch), "text", 30)
    ] == [3, 2, 2, 1]


def test_in_small_batches_evaluates_job_eagerly(spark):
    def get_batch_sizes(spark):
        def count_rows(batches):
            return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

        docs_df = spark.range(0, 100, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 100000) AS text"
        )
        return docs_df.mapInArrow(count_rows, "n_rows bigint")

    sizes = [row.n_rows for row in in_small_batches(get_batch_sizes)(spark).collect()]
    assert sum(sizes) == 100 and max(sizes) <= 22
    assert get_batch_sizes(spark).collect() == [(100,)]
