"""Structured Streaming jobs over continuously arriving Parquet files.

Late data is never dropped, so no job sets a watermark. Each job checkpoints under its output location, so restarting
it with the same output neither loses nor duplicates data.
"""
