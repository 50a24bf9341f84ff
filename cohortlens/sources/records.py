"""Create DataFrames from in-memory data and integer ranges."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Records = Mapping[str, Sequence[Any]] | Iterable[Sequence[Any] | Mapping[str, Any]]


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_records(
    spark: SparkSession, data: Records, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a dictionary of columns, or from rows given as tuples, dictionaries or a matrix.

    None and NaN become null. Data is passed to Spark through Arrow, so reading it does not start a Python worker.
    """
    struct_type = to_struct_type(schema)
    if not isinstance(data, Mapping):
        rows = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(struct_type.names, row, strict=True))
            )
            for row in data
        ]
        data = {name: [row.get(name) for row in rows] for name in struct_type.names}
    arrow_schema = to_arrow_schema(struct_type)
    arrays = [
        pa.array(data[field.name], field.type, from_pandas=True)
        for field in arrow_schema
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), struct_type
    )


def range_table(spark: SparkSession, start: int, stop: int, step: int = 1) -> DataFrame:
    """Return the integers `i` from `start` to `stop` (exclusive), each with a 0-based `seq_position`."""
    return spark.range(start, stop, step).selectExpr(
        "id AS i", f"(id - ({start:d})) div ({step:d}) AS seq_position"
    )
