"""Fixtures that lower size thresholds so that small tables exercise the large-table code paths."""

import pytest

from cohortlens.llm import components
from cohortlens.operators import joins, ranges, running


@pytest.fixture
def many_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 1)
    monkeypatch.setattr(running, "PLAIN_WINDOW_ROWS", 0)


@pytest.fixture
def nothing_fits(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


@pytest.fixture
def few_edges_per_task(monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 400)
