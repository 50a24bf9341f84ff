"""Map and struct expressions. A null map or struct returns null."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.names import quoted


def get_value(map_col: Column, key: Any) -> Column:
    """Return the value for `key`, or null if the key is missing."""
    return F.try_element_at(map_col, F.lit(key))


def sorted_entries(map_col: Column) -> Column:
    """Return the map entries as an array sorted by key. Its `key` and `value` fields are two aligned arrays."""
    return F.sort_array(F.map_entries(map_col))


def remove_keys(map_col: Column, keys: Iterable[Any]) -> Column:
    """Remove `keys` from the map, ignoring any that are missing."""
    keys_to_remove = list(keys)
    return F.map_filter(map_col, lambda key, _: ~key.isin(keys_to_remove))


def put(map_col: Column, updates: Mapping[Any, Any]) -> Column:
    """Upsert `updates` into the map."""
    updates_map = F.create_map(
        *[F.lit(item) for pair in updates.items() for item in pair]
    )
    return F.map_concat(remove_keys(map_col, updates), updates_map)


def update_fields(struct_col: Column, updates: Mapping[str, Any]) -> Column:
    """Add or replace the struct fields given in `updates`."""
    for name, value in updates.items():
        struct_col = struct_col.withField(quoted(name), F.lit(value))
    return struct_col
