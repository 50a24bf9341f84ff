"""Contiguous, size-balanced sharding using only built-in Spark functions."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.literals import constant
from cohortlens.functions.names import column
from cohortlens.operators.ranges import RANGE, KeyRanges, to_sort_columns
from cohortlens.runtime import materialize

RECORD_OVERHEAD_BYTES = 16
MAX_SHARDS = 2**20

_SORT_COLUMNS = ["doc_id", "size"]


def assign_shards(
    docs: DataFrame, n_shards: int, overhead: int = RECORD_OVERHEAD_BYTES
) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus `overhead`) and zero-based `byte_offset`, `shard` and `slot` columns.

    Documents are ordered by `doc_id` and the total byte range is split into `n_shards` equal intervals. Each document
    is assigned to the shard containing its midpoint, so a shard deviates from the target size by at most one document
    and is empty only if a single document spans it. `slot` is the row index within a shard. Offsets are prefix sums
    within `doc_id` range partitions plus the totals of all preceding partitions, so duplicate texts and large sources
    do not cause skew.

    Null text counts as 0 bytes. Null ids sort last, ties on id are ordered by size, and duplicate rows each get their
    own slot. Empty input produces empty output. The added columns overwrite existing columns of the same name; all
    others are preserved. Very long texts are only measured and are never split across shards.
    """
    if not 1 <= n_shards <= MAX_SHARDS or overhead < 1:
        raise ValueError(
            f"n_shards must lie between 1 and {MAX_SHARDS}, and overhead must be positive"
        )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + overhead
    ).alias("size")
    sizes = materialize(docs.select("doc_id", size))
    ranges = KeyRanges.fit(sizes, _SORT_COLUMNS, sizes.count())
    range_stats = ranges.assign(sizes).groupBy(RANGE).agg(F.sum("size"), F.count("*"))
    totals = {range_id: sums for range_id, *sums in range_stats.collect()}
    byte_offsets, row_offsets = (
        list(accumulate(sums, initial=0))
        for sums in zip(*(totals.get(i, (0, 0)) for i in range(ranges.count)))
    )

    def with_shard_columns(df: DataFrame) -> DataFrame:
        prefix_sums = {
            "byte_offset": _prefix_sum(F.col("size"), byte_offsets),
            "position": _prefix_sum(F.lit(1), row_offsets),
        }
        twice_midpoint = "CAST(2 * byte_offset + size AS DECIMAL(20, 0))"
        shard = F.expr(
            f"CAST({twice_midpoint} * {n_shards:d} div {2 * max(byte_offsets[-1], 1):d} AS INT)"
        )
        partitioned = ranges.assign(df).repartitionById(ranges.count, RANGE)
        return partitioned.withColumns(prefix_sums).withColumn("shard", shard)

    shard_starts = dict(
        with_shard_columns(sizes).groupBy("shard").agg(F.min("position")).collect()
    )
    shard_start = F.get(
        constant(
            [shard_starts.get(shard) for shard in range(n_shards)], "array<bigint>"
        ),
        "shard",
    )

    # Alias passthrough columns by index to avoid name collisions with intermediate columns.
    added_cols = ["size", "byte_offset", "shard", "slot"]
    aliases = {
        f"carried_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    }
    aliased = docs.select(
        "doc_id", size, *(column(name).alias(alias) for alias, name in aliases.items())
    )
    sharded = with_shard_columns(aliased).withColumn(
        "slot", F.col("position") - shard_start
    )
    return sharded.select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()), *added_cols
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write each shard as Parquet to `shard=<number>` under the new directory `path`. File names sort in slot order.

    Each partition writes its own part of a shard, so write parallelism does not depend on the number of shards.
    """
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _prefix_sum(value: Column, range_offsets: list[int]) -> Column:
    """Return the exclusive prefix sum of `value` across all range partitions."""
    window = (
        Window.partitionBy(RANGE)
        .orderBy(*to_sort_columns(_SORT_COLUMNS))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        F.get(constant(range_offsets, "array<bigint>"), RANGE)
        + F.sum(value).over(window)
        - value
    )
