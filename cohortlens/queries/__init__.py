"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a full job write its tables to a new directory under `spark.checkpoint.dir`; call the job in
`cohortlens.plans` or `cohortlens.streaming` directly to choose the output path. Where a query can be expressed in SQL,
the adjacent `<NAME>_SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
