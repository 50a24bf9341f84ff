"""Test whole-file CSV parsing against Python's `csv` module and pandas."""

import contextlib
import csv
import io

import pandas as pd
import pytest

from cohortlens import cli
from cohortlens.queries import loading
from cohortlens.sources import csv_texts
from cohortlens.sources.csv_files import COMMON_NA_VALUES, plain_name, read_csv
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import read_table
from cohortlens.sources.tables import (
    SALES_FILE_SCHEMA,
    SCHEMAS,
    SHOPPER_FILE_SCHEMA,
    table_path,
)
from tests.comparing import assert_same_rows

NAMES, TYPES = zip(
    *(column.replace("`", "").split() for column in SHOPPER_FILE_SCHEMA.split(", "))
)
TYPE_PARSERS = {"bigint": int, "double": float, "string": str}


def read_csv_files(data_dir, table="shopper_csv_files"):
    """Yield (file_id, content, header, records) for each file."""
    for file_id, content in (
        pd.read_parquet(table_path(data_dir, table)).fillna("").values
    ):
        rows = [
            row
            for row in csv.reader(
                io.StringIO(content.removeprefix("\ufeff"), newline="")
            )
            if row
        ]
        yield file_id, content, rows[0] if rows else [], rows[1:]


def has_expected_columns(header):
    return set(NAMES) <= set(map(plain_name, header))


def expected_accepted_records(data_dir):
    for file_id, _, header, rows in read_csv_files(data_dir):
        for record_number, row in enumerate(
            rows if has_expected_columns(header) else [], 1
        ):
            try:
                fields = dict(zip(map(plain_name, header), row, strict=True))
                values = [
                    (
                        None
                        if fields[name] in COMMON_NA_VALUES
                        else TYPE_PARSERS[data_type](fields[name])
                    )
                    for name, data_type in zip(NAMES, TYPES)
                ]
            except ValueError:
                continue
            yield file_id, record_number, *values


def test_ingest_job_accepts_or_rejects_every_record(spark, tmp_path, small_dir):
    input_path = table_path(small_dir, "shopper_csv_files")
    cli.main(
        ["ingest-shoppers", "--files", input_path, "--output", str(tmp_path)], spark
    )
    accepted_df, rejected_df, file_counts_df = (
        read_table(spark, str(tmp_path / name))
        for name in ("records", "rejected_records", "file_tally")
    )
    expected_counts = {
        file_id: len(rows) for file_id, _, _, rows in read_csv_files(small_dir)
    }
    assert_same_rows(accepted_df, expected_accepted_records(small_dir))
    assert accepted_df.count() + rejected_df.count() == sum(expected_counts.values())
    assert {
        row.file_id: row.n_accepted + row.n_rejected for row in file_counts_df.collect()
    } == expected_counts


def test_reading_from_disk_matches_except_for_quoted_crlf(spark, tmp_path, small_dir):
    (tmp_path / "files").mkdir()
    line_endings = {}
    for file_id, content, header, _ in read_csv_files(small_dir):
        line_endings[file_id] = (
            "\r\n" if content.partition("\n")[0].endswith("\r") else "\n"
        )
        if has_expected_columns(header) or not header:
            (tmp_path / "files" / f"{file_id}.csv").write_bytes(content.encode())
    expected = [
        [
            (
                value.replace(line_endings[file_id], "\n")
                if isinstance(value, str)
                else value
            )
            for value in values
        ]
        for file_id, _, *values in expected_accepted_records(small_dir)
    ]
    input_dir = str(tmp_path / "files")
    quarantine_dir = str(tmp_path / "bad")
    assert_same_rows(
        read_csv(
            spark,
            input_dir,
            SHOPPER_FILE_SCHEMA,
            multi_line=True,
            quarantine=quarantine_dir,
        ),
        expected,
    )


def test_inferred_schema_matches_pandas(spark, small_dir):
    files = sorted(
        ((header, rows) for _, _, header, rows in read_csv_files(small_dir)),
        key=lambda f: not has_expected_columns(f[0]),
    )
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(
        buffer, list(dict.fromkeys(name for header, _ in files for name in header))
    )
    writer.writeheader()
    writer.writerows(
        dict(zip(header, row))
        for header, rows in files
        for row in rows
        if len(row) == len(header)
    )
    pdf = pd.read_csv(
        io.StringIO(buffer.getvalue(), newline=""),
        dtype_backend="numpy_nullable",
        low_memory=False,
    )
    spark_types = {"Int64": "bigint", "Float64": "double", "string": "string"}
    expected = [
        (
            position,
            name,
            spark_types[str(values.dtype)] if values.count() else "double",
            int(values.count()),
        )
        for position, (name, values) in enumerate(pdf.items())
    ]
    assert_same_rows(
        loading.shopper_csv_columns(spark, small_dir).drop("n_files", "n_skipped"),
        expected,
    )


def test_schema_inference_merges_files_with_different_headers(spark):
    # Synthetic CSV files.
    contents = ["b,c,a\n0.5,x,1\n", "a,b\n2,3\n", "a,b\n4,5\n6\n", "a,a\n7,y\n", "d\n"]
    actual = csv_texts.infer_file_columns(
        from_records(spark, enumerate(contents), SCHEMAS["shopper_csv_files"])
    )
    expected = [
        ("a", "bigint", 4),
        ("b", "double", 3),
        ("c", "string", 1),
        ("a", "string", 1),
        ("d", "double", 0),
    ]
    file_and_skip_counts = [(4, 1), (3, 1), (1, 0), (1, 0), (1, 0)]
    assert_same_rows(
        actual,
        [
            (n, *column, *counts)
            for n, (column, counts) in enumerate(zip(expected, file_and_skip_counts))
        ],
    )


def test_sales_ingest_handles_irregular_headers_and_short_records(spark, small_dir):
    type_parsers = TYPE_PARSERS | {
        "boolean": lambda text: {"true": True, "false": False}[text.lower()]
    }
    parsers = [
        type_parsers[column.split()[1]] for column in SALES_FILE_SCHEMA.split(",")
    ]
    expected = []
    files = [
        file
        for file in read_csv_files(small_dir, "sales_csv_files")
        if "tienda" in file[2]
    ]
    for file_id, _, header, rows in files:
        for record_number, row in enumerate(rows, 1):
            fields = [
                None if field in COMMON_NA_VALUES else field
                for field in row + [""] * len(header)
            ]
            fields[1] = (row + [""])[1] or None
            with contextlib.suppress(ValueError, KeyError):
                if len(row) <= len(header):
                    expected.append(
                        (
                            file_id,
                            record_number,
                            *(
                                field and parse(field)
                                for parse, field in zip(parsers, fields)
                            ),
                        )
                    )
    assert_same_rows(loading.sales_csv_ingest(spark, small_dir), expected)
    columns = sorted(
        loading.sales_csv_columns(spark, small_dir)
        .where(f"n_files >= {len(files)}")
        .collect()
    )
    assert [column.col_name for column in columns] == files[0][2] and "boolean" in {
        c.data_type for c in columns
    }


def test_parses_per_file_layouts_and_isolates_malformed_records(spark):
    # Synthetic, deliberately malformed CSV files.
    long_text = 'x,"\r\n' * 20_000
    contents = [
        '\ufeff"N",Free text\r\n1,"a\r\n\r\nb"\r\n\r\n2,5" nail\r\n3,"open\r\n4,"c\\"\r\n5d,e\r\n6\r\n -inf ,"NA"',
        "\nfree.text,other,n\rf,g,7\r",
        "n,m\n8,h\n",
        '"n,free text\n9,i\n',
        'n,free text\n10,"' + long_text.replace('"', '""') + '"',
        *("n,free text", "\ufeff", "", None),
    ]
    files_df = from_records(spark, enumerate(contents), SCHEMAS["shopper_csv_files"])
    parsed_df = csv_texts.parse_files(files_df, "n double, free_text string")
    expected = [
        (0, 1, (1.0, "a\r\n\r\nb"), None, None),
        (0, 2, (2.0, '5" nail'), None, None),
        (0, 3, None, "malformed line", '3,"open'),
        (0, 4, (4.0, "c\\"), None, None),
        (0, 5, None, "n is not a double", "5d,e"),
        (0, 6, None, "1 fields instead of 2", "6"),
        (0, 7, (float("-inf"), None), None, None),
        (1, 1, (7.0, "f"), None, None),
        (2, 1, None, "the header lacks free_text", "8,h"),
        (3, 1, None, "malformed header", "9,i"),
        (4, 1, (10.0, long_text), None, None),
    ]
    assert_same_rows(parsed_df, expected)
    expected_counts = [
        (0, 4, 3),
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 1),
        (4, 1, 0),
        *((file_id, 0, 0) for file_id in range(5, 9)),
    ]
    assert_same_rows(csv_texts.file_tally(files_df, parsed_df), expected_counts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_missing_header_yields_no_columns_or_records(spark, rows):
    files_df = from_records(spark, rows, SCHEMAS["shopper_csv_files"])
    assert csv_texts.infer_file_columns(files_df).collect() == []
    assert csv_texts.parse_files(files_df, SHOPPER_FILE_SCHEMA).collect() == []
