"""Fixtures that lower size thresholds so that small tables exercise the large-table code paths."""

import pytest

from cohortlens.operators import joins
from cohortlens.spatial import meetings, tiles


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 100)
    monkeypatch.setattr(meetings, "ASKERS_PER_SHIFT", 150)


@pytest.fixture
def nothing_fits(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
