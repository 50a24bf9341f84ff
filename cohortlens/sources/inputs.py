"""Input source types that jobs accept."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.functions.names import column
from cohortlens.sources.csv_files import (
    COMMON_NA_VALUES,
    read_csv_header,
    plain_name,
    read_csv,
)
from cohortlens.sources.records import Records, to_struct_type, from_records
from cohortlens.sources.sinks import read_table


@dataclass(frozen=True)
class CsvFiles:
    """A CSV source with a header. Malformed lines go to the `quarantine` directory, or fail the job if it is unset.

    Disable `multi_line` if no field contains a line break, so that large files can be split across tasks.
    `pad_short_records` treats missing trailing fields as null rather than as an error.
    """

    path: str
    quarantine: str | None = None
    na_values: Sequence[str] = COMMON_NA_VALUES
    multi_line: bool = True
    pad_short_records: bool = False


# A string is a path to Parquet files or to a table written by another job.
Source = DataFrame | str | CsvFiles | Records


def read_source(
    spark: SparkSession, source: Source, schema: StructType | str
) -> DataFrame:
    """Read `source` as a DataFrame with the given `schema`, whose first column is the ID.

    For CSV files without that column, IDs are generated in file order.
    """
    if isinstance(source, str):
        return read_table(spark, source, schema)
    struct_type = to_struct_type(schema)
    if isinstance(source, DataFrame):
        return source.select(
            [column(field.name).cast(field.dataType) for field in struct_type]
        )
    if not isinstance(source, CsvFiles):
        return from_records(spark, source, struct_type)
    id_field, *other_fields = struct_type
    if id_field.name in map(
        plain_name, read_csv_header(spark, source.path, source.multi_line)
    ):
        return read_csv(spark, schema=struct_type, **asdict(source))
    return read_csv(
        spark,
        schema=StructType(other_fields),
        position_col=id_field.name,
        **asdict(source)
    )
