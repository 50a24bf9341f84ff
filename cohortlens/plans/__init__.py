"""End-to-end jobs. Each takes inputs and an output path, writes its tables there, and returns them keyed by name.

Rerunning a job with the same output replaces its tables without duplicating rows; see `cohortlens.sources.sinks`.
"""
