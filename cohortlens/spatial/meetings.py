"""Join any number of query rows with the bounded group of reference rows that shares their key."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.operators import joins
from cohortlens.runtime import materialize
from cohortlens.sources.records import to_struct_type
from cohortlens.spatial.tasks import to_numpy_arrays, apply_cogrouped

# Keys with more query rows than this are salted, and their reference rows are replicated for each salt value.
ASKERS_PER_SHIFT = 32_768

_BYTES_PER_BUNDLE = 2**20

# Called with a subset of the query rows and all reference rows for one key. Neither table is empty.
CogroupFn = Callable[[pa.Table, pa.Table], pa.Table]


def cogroup_lookup(
    query_df: DataFrame,
    reference_df: DataFrame,
    key: str,
    n_keys: int,
    func: CogroupFn,
    schema: str,
) -> DataFrame:
    """Apply `func` for each of at most `n_keys` keys. Reference rows with no matching query are not shuffled."""
    query_df = materialize(query_df)
    salt_counts = query_df.groupBy(key).agg(
        F.ceil(F.count("*") / ASKERS_PER_SHIFT).alias("n_shifts")
    )
    n_salts = F.col("n_shifts")
    empty_result = to_arrow_schema(to_struct_type(schema)).empty_table()
    query_salt = F.pmod(F.xxhash64("id"), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_dfs = [
        joins.join_lookup(df, salt_counts, [key], df.columns, at_most=n_keys).select(
            *df.columns, salt.alias("shift")
        )
        for df, salt in ((query_df, query_salt), (reference_df, all_salts))
    ]

    def process_group(queries: pa.Table, references: pa.Table) -> pa.Table:
        if not len(queries) or not len(references):
            return empty_result
        return func(
            queries.drop_columns("shift"), references.drop_columns("shift")
        ).cast(empty_result.schema)

    n_cores = query_df.sparkSession.sparkContext.defaultParallelism
    return apply_cogrouped(
        *salted_dfs, [key, "shift"], process_group, schema, n_keys + n_cores
    )


def broadcast_or_cogroup_lookup(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_bytes: int,
    keys: Sequence[str],
    func: CogroupFn,
    schema: str,
    together: bool = False,
) -> DataFrame:
    """Apply `func` per key for any number of keys, where `max_bytes` bounds the size of `reference_df`.

    A small reference table is broadcast to avoid shuffling the queries. Otherwise keys are hashed into buckets and
    cogrouped. With `together`, each call to `func` receives the rows of many keys and must join them itself.
    """
    empty_result = to_arrow_schema(to_struct_type(schema)).empty_table()

    def group_rows(rows: pa.Table) -> dict[tuple, pa.Table]:
        return {(): rows} if together and len(rows) else _group_by_key(rows, keys)

    def process_queries(
        queries: pa.Table, reference_groups: dict[tuple, pa.Table]
    ) -> pa.Table:
        results = [
            func(rows, reference_groups[key])
            for key, rows in group_rows(queries).items()
            if key in reference_groups
        ]
        return pa.concat_tables(results).combine_chunks() if results else empty_result

    if max_bytes <= joins.BROADCAST_BYTES:
        reference_table = reference_df.toArrow()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reference_groups = group_rows(reference_table)
            for queries in _coalesce_batches(batches):
                yield from process_queries(queries, reference_groups).to_batches()

        return query_df.mapInArrow(process_partition, schema)

    def process_bucket(queries: pa.Table, references: pa.Table) -> pa.Table:
        return process_queries(
            queries.drop_columns("bundle"),
            group_rows(references.drop_columns("bundle")),
        )

    n_buckets = max(
        math.ceil(max_bytes / _BYTES_PER_BUNDLE),
        query_df.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_dfs = (
        df.withColumn("bundle", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)))
        for df in (query_df, reference_df)
    )
    return cogroup_lookup(*bucketed_dfs, "bundle", n_buckets, process_bucket, schema)


def _group_by_key(rows: pa.Table, keys: Sequence[str]) -> dict[tuple, pa.Table]:
    rows = rows.sort_by([(key, "ascending") for key in keys])
    key_values = np.column_stack(to_numpy_arrays(rows, *keys))
    group_starts = np.flatnonzero(
        np.diff(key_values, axis=0, prepend=key_values[:1] - 1).any(axis=1)
    )
    groups = (
        rows.slice(start, end - start)
        for start, end in pairwise([*group_starts, len(rows)])
    )
    return dict(zip(map(tuple, key_values[group_starts].tolist()), groups))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ASKERS_PER_SHIFT:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
