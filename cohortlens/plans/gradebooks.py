"""End-of-term gradebook reporting job."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.gradebooks import close_gradebooks
from cohortlens.sources.inputs import Source, read_source
from cohortlens.sources.sinks import publish_tables
from cohortlens.sources.tables import SCHEMAS


def gradebook_report(
    spark: SparkSession, gradebooks: Source, output: str
) -> dict[str, DataFrame]:
    """Write the `closed` gradebooks, adding the attendance grade and each entry's mean and highest grade."""
    return publish_tables(
        spark,
        output,
        {
            "closed": close_gradebooks(
                read_source(spark, gradebooks, SCHEMAS["gradebooks"])
            )
        },
    )
