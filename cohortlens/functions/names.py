"""Helpers for column names that contain dots, hyphens, spaces or accents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote `name` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, without treating dots as nested field access."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the columns with exactly these names."""
    return [column(name) for name in names]


def column_names_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is one of `types`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def deduplicate_column_names(headers: Iterable[object]) -> list[str]:
    """Append underscores to empty or duplicate names until they are unique. Like Spark, this is case-insensitive."""
    names, seen = [], {""}
    for header in headers:
        name = str(header)
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names
