import itertools
import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from cohortlens.operators.cleaning import nans_to_nulls
from cohortlens.sources import csv_lines, sinks
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.inputs import CsvFiles, read_source
from cohortlens.sources.records import from_records
from cohortlens.sources.sinks import read_table, write_table
from cohortlens.sources.stored_table import StoredTable
from cohortlens.sources.tables import SCHEMAS, load_table, table_path
from tests.comparing import assert_same_rows


def test_read_source_accepts_in_memory_formats(spark):
    inputs = [
        {"a": [1.0, None], "b": [2.0, 3.0]},
        [(1.0, 2.0), (math.nan, 3.0)],
        [{"b": 2.0, "a": 1.0}, {"b": 3.0}],
        np.array([[1, 2], [np.nan, 3]]),
    ]
    for data in inputs:
        assert_same_rows(
            read_source(spark, data, "a double, b double"), [(1.0, 2.0), (None, 3.0)]
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_table_round_trips_special_characters(spark, tmp_path, file_format):
    tokens = ["", " ", '"', ",", "\n", "\r", "\\", "#", "\0", "NA", "ñ\U0001f600"]
    texts = [
        None,
        *sorted({"".join(parts) for parts in itertools.product(tokens, repeat=3)}),
    ]
    rows = [
        (text, n, datetime(2025, 3, 30, 2, 30, 0, n), 0.1 * n, text)
        for n, text in enumerate(texts)
    ]
    df = from_records(
        spark, rows, "first string, n bigint, at timestamp_ntz, x double, last string"
    )
    for _ in range(2):
        assert_same_rows(write_table(df, str(tmp_path / "saved"), file_format), rows)


def test_failed_write_preserves_existing_table_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="simulated crash"):
        write_table(
            spark.range(5).selectExpr(
                "if(id = 4, raise_error('simulated crash'), id) AS id"
            ),
            str(tmp_path),
        )
    assert read_table(spark, str(tmp_path)).count() == 3
    write_table(spark.range(2), str(tmp_path))
    assert read_source(spark, str(tmp_path), "id bigint").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("n_moves, n_rows", [(0, 3), (1, 8)])
def test_interrupted_directory_swap_loses_no_data(
    spark, tmp_path, monkeypatch, n_moves, n_rows
):
    path = str(tmp_path / "table")
    original_move = sinks.move
    allowed_moves = iter(range(n_moves))
    write_table(spark.range(0, 3, numPartitions=2), path)

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise OSError("simulated crash")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "move", failing_move)
        write_table(spark.range(0, 8, numPartitions=4), path)
    assert read_table(spark, path).count() == n_rows
    write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert sorted(
        spark.read.parquet(str(version_dir)).count()
        for version_dir in tmp_path.glob("_versions/table/*")
    ) == [3, 8]


def test_overwrite_takes_two_moves_regardless_of_file_count(
    spark, tmp_path, monkeypatch
):
    moves, original_move = [], sinks.move
    monkeypatch.setattr(sinks, "move", lambda *args: moves.append(original_move(*args)))
    for start in (0, 100):
        write_table(
            spark.range(start, start + 40, numPartitions=40), str(tmp_path / "table")
        )
    assert len(moves) == 2 and sorted(pd.read_parquet(tmp_path / "table").id) == list(
        range(100, 140)
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("header", [",a,b", "a,a,a.1", '\ufeff"a",A,'])
def test_read_csv_matches_pandas_on_irregular_headers_short_records_and_booleans(
    spark, tmp_path, header, multi_line
):
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text(
            f'{header}\n0,True,x\n\n1,false\n2\n3,TRUE,"y,z"\n'
        )
    expected = pd.read_csv(tmp_path / "one.csv", dtype_backend="numpy_nullable")
    result = read_csv(
        spark,
        str(tmp_path),
        multi_line=multi_line,
        pad_short_records=True,
        infer_booleans=True,
    )
    assert [name.rstrip("_") for name in result.columns] == list(expected)
    assert [data_type for _, data_type in result.dtypes] == [
        "bigint",
        "boolean",
        "string",
    ]
    assert_same_rows(
        result, 2 * [tuple(row.values()) for row in expected.to_dict("records")]
    )


@pytest.mark.parametrize("other_header", ["a,c", "b,a", "a", "a,b,c"])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, other_header):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "two.csv").write_text(f"{other_header}\n")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path))


def test_read_source_accepts_default_pandas_csv_export(spark, tmp_path, tiny_dir):
    pd.read_parquet(table_path(tiny_dir, "shoppers")).to_csv(tmp_path / "shoppers.csv")
    result = read_source(
        spark, CsvFiles(str(tmp_path / "shoppers.csv")), SCHEMAS["shoppers"]
    )
    assert_same_rows(result, nans_to_nulls(load_table(spark, tiny_dir, "shoppers")))


def test_parses_infinities_and_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'n,x,note\n1,inf,"two\nlines"\n2,-Infinity,NA\n3, 1.5,-\n'
    )
    expected = [(1, math.inf, "two\nlines"), (2, -math.inf, "NA"), (3, 1.5, None)]
    assert_same_rows(
        read_csv(spark, str(tmp_path), na_values=["-"], multi_line=True), expected
    )
    source = CsvFiles(str(tmp_path), na_values=["-"])
    assert_same_rows(
        read_source(spark, source, "n bigint, x double, note string"), expected
    )


def test_csv_schema_is_inferred_from_all_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "age,mes,work-class,rate,none\n" + " 40,2025-01, ?,1,\n" * 500
    )
    (tmp_path / "b.csv").write_text(
        'age,mes,work-class,rate,none\nNA,2025-02,"x, ""y""",2.5e1,NaN\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "string",
        "string",
        "double",
        "double",
    ]
    assert df.columns[2] == "work-class"
    assert_same_rows(
        df.distinct(),
        [(40, "2025-01", " ?", 1.0, None), (None, "2025-02", 'x, "y"', 25.0, None)],
    )


def test_malformed_csv_lines_raise_or_are_quarantined(spark, tmp_path, caplog):
    # The malformed lines are synthetic test data.
    (tmp_path / "in.csv").write_text(
        "note,Hours-per-week\na,1\nb,many\nc\nd,4,extra\ne, 5\n"
    )
    path = str(tmp_path / "in.csv")
    quarantine_path = str(tmp_path / "bad")
    schema = "row_id bigint, hours_per_week bigint"
    with pytest.raises(ValueError, match="hours_per_week is not a bigint"):
        read_source(spark, CsvFiles(path), schema)
    assert_same_rows(
        read_source(spark, CsvFiles(path, quarantine_path), schema), [(0, 1), (1, 5)]
    )
    assert "3 malformed lines" in caplog.text
    assert_same_rows(
        read_table(spark, quarantine_path).select("raw_line"),
        [("b,many",), ("c",), ("d,4,extra",)],
    )


def test_rejected_lines_include_reason(spark):
    # The malformed lines are synthetic test data.
    raw_lines = ["n,s", '1,"a,""b"""', '2,a"b', "3", "x,y", "", f'4,"{"z" * 50_000}"']
    lines_df = from_records(
        spark,
        [(n, "f", n, text) for n, text in enumerate(raw_lines, 1)],
        SCHEMAS["census_csv_lines"],
    )
    parsed_df = csv_lines.parse_lines(lines_df, "n bigint, s string")
    assert_same_rows(
        csv_lines.get_accepted_records(parsed_df).select("n", "s"),
        [(1, 'a,"b"'), (4, "z" * 50_000)],
    )
    expected_reasons = [
        (3, "malformed line"),
        (4, "1 fields instead of 2"),
        (5, "n is not a bigint"),
    ]
    assert_same_rows(
        csv_lines.rejected_lines(parsed_df).select("line_no", "reason"),
        expected_reasons,
    )
    assert_same_rows(csv_lines.file_tally(parsed_df), [("f", 7, 2, 3, 2)])


def test_stored_table_commits_each_batch_exactly_once(spark, tmp_path):
    def sum_ids(df: DataFrame) -> DataFrame:
        return df.selectExpr("sum(id) AS id")

    table = StoredTable(
        spark, str(tmp_path), "id bigint", merge=sum_ids, snapshot_every=2
    )
    for batch_id in range(5):
        uncommitted_dir = tmp_path / f"{batch_id:010d}-batch" / "_temporary"
        uncommitted_dir.mkdir(parents=True)
        assert table.commit(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
        assert not table.commit(spark.range(5), batch_id)
        assert table.read().first().id == int("1" * (batch_id + 1))
    assert len(table.read().inputFiles()) == 1


def test_parses_quoted_line_breaks_across_files_with_mixed_line_endings(
    spark, tmp_path
):
    records = ["n,note", '1,"a\r\nb"', '2,"c\nd"', "3,e", '4,""', "", "5,", '6,"f"']
    for name, line_ending in {"unix": "\n", "windows": "\r\n"}.items():
        (tmp_path / f"{name}.csv").write_bytes(
            (line_ending.join(records) + line_ending).encode()
        )
    common_rows = [(2, "c\nd"), (3, "e"), (4, None), (5, None), (6, "f")]
    assert_same_rows(
        read_csv(spark, str(tmp_path), multi_line=True),
        [(1, "a\r\nb"), (1, "a\nb"), *common_rows, *common_rows],
    )
