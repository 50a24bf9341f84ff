"""Test shard assignment against prefix sums computed in plain Python."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlens.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, collect_tuples


def expected(rows, n_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 16) for doc_id, text in rows]
    total_bytes = sum(size for _, size in doc_sizes)
    offset = 0
    shard_row_counts = Counter()
    for doc_id, size in sorted(doc_sizes, key=lambda row: (row[0] is None, row)):
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        yield doc_id, size, offset, shard, shard_row_counts[shard]
        offset, shard_row_counts[shard] = offset + size, shard_row_counts[shard] + 1


@pytest.mark.parametrize("n_shards", [1, 40, 5000])
def test_edge_case_rows_and_column_name_collisions(spark, many_ranges, n_shards):
    shards = assign_shards(
        corpus(spark, make_edge_case_rows(), "size SHARD position _range carried_0"),
        n_shards,
    )
    assert_same_rows(
        collect_tuples(shards, "doc_id", "size", "byte_offset", "shard", "slot"),
        expected(make_edge_case_rows(), n_shards),
    )
    passthrough_values = collect_tuples(shards, "doc_id", "text", "position", "_range")
    assert_same_rows(
        passthrough_values, [(*row, "extra", "extra") for row in make_edge_case_rows()]
    )
    plan = shards._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "SinglePartition" not in plan


def test_written_shards_are_contiguous_and_balanced_despite_duplicates(
    spark, tmp_path, many_ranges
):
    rows = [
        (
            doc_id,
            "a third are this" if doc_id % 3 else generate_text(doc_id, doc_id % 50),
        )
        for doc_id in range(3000)
    ]
    write_shards(corpus(spark, rows), str(tmp_path / "shards"), 7)
    paths_by_shard = [
        sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        for shard in range(7)
    ]
    shard_tables = [
        pa.concat_tables(map(pq.read_table, paths)) for paths in paths_by_shard
    ]
    assert [
        doc_id for table in shard_tables for doc_id in table["doc_id"].to_pylist()
    ] == list(range(3000))
    sizes_by_shard = [table["size"].to_pylist() for table in shard_tables]
    assert all(
        abs(sum(doc_sizes) - sum(map(sum, sizes_by_shard)) / 7)
        <= max(map(max, sizes_by_shard))
        for doc_sizes in sizes_by_shard
    )


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(corpus(spark, []), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(corpus(spark, []), 0)
