"""Literals for complex types such as arrays and structs."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build one literal of an SQL type from nested lists and dicts. `lit` would need a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
