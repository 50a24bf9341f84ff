"""Parse CSV from a DataFrame of whole files with columns `file_id` and `content`.

Files may have a byte-order mark, any line endings, empty lines and quoted line breaks. A quote inside an unquoted field
is a literal character. An improperly closed quote invalidates only the line on which it opens.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.predicates import first_match
from cohortlens.operators.running import with_row_index
from cohortlens.runtime import materialize, shuffle_width
from cohortlens.sources.csv_fields import (
    pad_fields,
    type_inference_aggregates,
    with_typed_record,
)
from cohortlens.sources.csv_files import (
    COMMON_NA_VALUES,
    NAME_SEPARATOR_PATTERN,
    plain_name,
)
from cohortlens.sources.csv_lines import LENIENT_FIELD_PATTERN, split_fields
from cohortlens.sources.records import to_struct_type

RECORDS_PER_BLOCK = 1024

_RECORD_PATTERN = rf"(?!\A\ufeff)(?=[^\r\n])(?:(?:{LENIENT_FIELD_PATTERN})(?:,(?:{LENIENT_FIELD_PATTERN}))*+(?![^\r\n])|[^\r\n]++)"


def parse_files(
    files_df: DataFrame,
    schema: StructType | str,
    na_values: Sequence[str] = COMMON_NA_VALUES,
    verbatim: Sequence[str] = (),
    pad_short_records: bool = False,
) -> DataFrame:
    """Parse files into rows with a `file_id`, a 1-based `record_no`, and either a typed `record` or a `problem`.

    Columns in `schema` are matched against each file's header by `plain_name`; other columns are dropped. A blank first
    heading becomes `unnamed_0`, and a second and third `a` become `a_1` and `a_2`. In `verbatim` columns, only empty
    fields become null. `pad_short_records` treats missing trailing fields as null.
    Only invalid records retain `raw_record`. Null, empty and header-only files produce no records.
    """
    struct_type = to_struct_type(schema)
    required_names = F.lit([plain_name(name) for name in struct_type.names])
    normalized_df = files_df.select(
        "file_id",
        "content",
        F.transform(_parse_header(), _normalize_column_name).alias("names"),
    )
    suffixed_df = normalized_df.withColumn(
        "names", _map_with_occurrence_count(F.col("names"), _add_duplicate_suffix)
    )
    layout_df = suffixed_df.select(
        "file_id",
        "content",
        F.array_size("names").alias("width"),
        F.transform(
            required_names, lambda name: F.array_position("names", name).cast("int") - 1
        ).alias("places"),
        F.array_join(F.array_except(required_names, "names"), ", ").alias("absent"),
    )
    selected_fields = F.transform("places", lambda index: F.get("cells", index))
    records_df = _split_records(layout_df, pad_short_records).withColumn(
        "fields", selected_fields
    )
    n_cells = F.array_size("cells")
    error_cases = [
        (F.isnull("width"), "malformed header"),
        (F.col("absent") != "", F.format_string("the header lacks %s", "absent")),
        (F.isnull("cells"), "malformed line"),
        (
            n_cells != F.col("width"),
            F.format_string("%d fields instead of %d", n_cells, "width"),
        ),
    ]
    typed_df = with_typed_record(records_df, struct_type, na_values, verbatim)
    validated_df = typed_df.withColumn(
        "problem", first_match(error_cases, default=F.col("problem"))
    )
    return validated_df.selectExpr(
        "file_id",
        "record_no",
        "if(problem IS NULL, record, NULL) AS record",
        "problem",
        "if(problem IS NULL, NULL, raw_record) AS raw_record",
    )


def file_tally(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return `n_accepted` and `n_rejected` per file from `parse_files` output, including files with no records."""
    counts_df = parsed_df.groupBy("file_id").agg(
        F.count_if(F.isnull("problem")).alias("n_accepted"),
        F.count("problem").alias("n_rejected"),
    )
    return (
        files_df.select("file_id")
        .distinct()
        .join(counts_df, "file_id", "left")
        .fillna(0, ["n_accepted", "n_rejected"])
    )


def infer_file_columns(
    files_df: DataFrame,
    na_values: Sequence[str] = COMMON_NA_VALUES,
    pad_short_records: bool = False,
) -> DataFrame:
    """Infer a merged schema keyed by raw heading, using all records whose field count matches their file's header.

    Returns one row per column with `col_position`, `col_name`, `data_type`, `n_present`, `n_files` (files containing
    the column) and `n_skipped` (unusable records in those files). A headerless file shows up as columns unique to it.

    Columns of the most frequent header come first, followed by those that each less frequent header adds. Ties are
    broken by the smallest `file_id`. The result is empty if no file has a header.
    """
    with_headers_df = files_df.select(
        "file_id", "content", _parse_header().alias("headings")
    ).filter("headings IS NOT NULL")
    # Treat each occurrence of a duplicate heading as a separate column.
    column_keys = _map_with_occurrence_count(F.col("headings"), F.xxhash64)
    header_counts_df = with_headers_df.groupBy("headings").agg(
        F.count("*").alias("n"), F.min("file_id").alias("first")
    )
    exploded_df = header_counts_df.select(
        "*", F.posexplode(column_keys).alias("position", "key")
    )
    sort_key = F.expr(
        "min(struct(-n AS rarity, first, position, headings[position] AS col_name)) AS place"
    )
    column_order_df = exploded_df.groupBy("key").agg(
        sort_key, F.sum("n").alias("n_files")
    )

    layout_df = with_headers_df.select(
        "file_id",
        "content",
        column_keys.alias("keys"),
        F.array_size("headings").alias("width"),
    )
    records_df = _split_records(layout_df, pad_short_records).withColumn(
        "fits", F.expr("array_size(cells) <=> width")
    )
    cells_df = records_df.selectExpr(
        "fits", "inline(arrays_zip(keys, if(fits, cells, array()))) AS (key, field)"
    )
    aggregates = [
        *type_inference_aggregates(na_values, non_finite=True, booleans=True),
        F.expr("count_if(NOT fits) AS n_skipped"),
    ]
    typed_df = column_order_df.join(
        cells_df.groupBy("key").agg(*aggregates), "key", "left"
    ).select("place.*", "*")
    columns_df = materialize(
        typed_df.fillna({"data_type": "double", "n_present": 0, "n_skipped": 0})
    )
    return with_row_index(
        columns_df, ["rarity", "first", "position", "key"], "number"
    ).selectExpr(
        "int(number) AS col_position",
        "col_name",
        "data_type",
        "n_present",
        "n_files",
        "n_skipped",
    )


def _map_with_occurrence_count(
    names: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each name and its number of earlier occurrences."""

    def combine_with_count(name: Column, position: Column) -> Column:
        return combine(
            name,
            F.array_size(
                F.filter(
                    F.slice(names, 1, position), lambda other: other.eqNullSafe(name)
                )
            ),
        )

    return F.transform(names, combine_with_count)


def _add_duplicate_suffix(name: Column, n_before: Column) -> Column:
    return F.concat_ws("_", name, F.when(n_before > 0, n_before))


def _parse_header() -> Column:
    """Return the fields of a file's first record, or null if it is missing or malformed."""
    return split_fields(
        F.regexp_substr("content", F.lit(_RECORD_PATTERN)), LENIENT_FIELD_PATTERN
    )


def _normalize_column_name(heading: Column, position: Column) -> Column:
    normalized = F.regexp_replace(F.lower(F.trim(heading)), NAME_SEPARATOR_PATTERN, "_")
    return F.when(heading == "", F.format_string("unnamed_%d", position)).otherwise(
        normalized
    )


def _split_records(files_df: DataFrame, pad_short_records: bool) -> DataFrame:
    """Explode `content` into one row per record after the header, with `record_no`, `raw_record` and `cells`.

    The task reading a file only finds record boundaries. Records are then repartitioned in blocks, so that field
    splitting and type conversion run in parallel even for a single very large file.
    """
    raw_records = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    records_df = files_df.select(
        "*", F.posexplode(raw_records).alias("record_no", "raw_record")
    ).drop("content")
    block_id = F.floor(F.col("record_no") / RECORDS_PER_BLOCK)
    repartitioned_df = records_df.filter("record_no > 0").repartition(
        shuffle_width(files_df.sparkSession), "file_id", block_id
    )
    split_df = repartitioned_df.withColumn(
        "cells", split_fields(F.col("raw_record"), LENIENT_FIELD_PATTERN)
    )
    return (
        split_df.withColumn("cells", pad_fields(F.col("cells"), F.col("width")))
        if pad_short_records
        else split_df
    )
