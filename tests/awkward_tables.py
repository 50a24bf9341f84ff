"""Small test tables in which nearly every value is an edge case and one skewed key holds a third of the rows.

All names, access codes and malformed CSV lines here are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.sources.records import to_struct_type
from cohortlens.sources.tables import CENSUS_COLUMNS, CENSUS_NUMERIC_COLUMNS, SCHEMAS

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
NULL_LIKE_STRINGS = [None, "", " ", " ?", "?", " ? ", "NA", "null"]
EDGE_CASE_STRINGS = [
    *NULL_LIKE_STRINGS,
    'a,"b"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "Ñ\U0001f600",
    "\xa0x\t",
]
EDGE_CASE_QUOTING = ['"null"', '""', '"a,""b"""', 'a"b', ' "a"', '"open']
EDGE_CASE_FIELDS = [
    "",
    "NA",
    " NA",
    "NaN",
    *EDGE_CASE_QUOTING,
    "37.5",
    "1e3",
    "+7 ",
    "9" * 20,
]


def write_rows(rows: list[tuple], table_name: str, path: Path) -> None:
    """Write rows to a Parquet file using the schema of the named table."""
    schema = to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_rows(rows, name, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_value(typical: list, edge_cases: list, typical_prob: float = 0.85):
        return rng.choice(typical if rng.random() < typical_prob else edge_cases)

    def make_ids(n: int) -> list[int]:
        return rng.sample([-5, 0, 2**40, *range(1, 3 * n)], n)

    def make_timestamp() -> datetime:
        return datetime(2025, 1, 1) + timedelta(
            hours=12 * rng.randrange(8), microseconds=rng.choice([0, 1])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rows[:10] + [rows[3]] * (len(rows) // 2),
            len(rows) + 10 + len(rows) // 2,
        )

    def make_census_value(column: str):
        if column in CENSUS_NUMERIC_COLUMNS:
            return sample_value([6, 20, 31, 40, 40, 60, 77], [None, 0, -9, 3_000_000])
        if column == "income":
            return sample_value(
                [" <=50K", " >50K"],
                [" >50K\xa0", ">50K\t", " >50K.", *EDGE_CASE_STRINGS],
            )
        return sample_value(
            [" Female", " Male", "male"] if column == "sex" else [" A", " a", " B"],
            EDGE_CASE_STRINGS,
        )

    def make_csv_line() -> str | None:
        typical = [
            [" 40", " 7"] if column in CENSUS_NUMERIC_COLUMNS else [" A", " B"]
            for column in CENSUS_COLUMNS
        ]
        fields = [sample_value(choices, EDGE_CASE_FIELDS, 0.93) for choices in typical]
        line = ",".join(sample_value([field], [" ?"], 0.99) for field in fields)
        return sample_value(
            [line],
            [
                None,
                "",
                line + ",",
                line[:20],
                header_line,
                f'"{"x," * 6000}",{line}',
                " ",
            ],
        )

    def make_features() -> list:
        cluster = rng.randrange(3)
        typical = [
            round(
                rng.gauss(10 * cluster * (i % 3 - 1) + (cluster == 1) * 9 * (i < 2), 2),
                1,
            )
            for i in range(5)
        ]
        values = [1.0] * 5 if rng.random() < 1 / 3 else typical
        return [
            *(
                sample_value([value], NON_FINITE_VALUES, 0.98)
                for value in [*values, 0.1]
            ),
            sample_value(["F", "M"], EDGE_CASE_STRINGS),
            make_text(),
        ]

    def make_text() -> str | None:
        return sample_value(
            ["ana", "Straße", "ÉRIC", "ǅx", "e\u0301"], EDGE_CASE_STRINGS, 0.6
        )

    def make_label() -> int | None:
        return sample_value([0, 0, 1, 2], [None, -1, -1], 0.8)

    def make_amount() -> float | None:
        return sample_value(
            [0.25, 0.75, 2.5, 8.0, 29.5, 110.0, 120.0, 999.0],
            [*NON_FINITE_VALUES, 0.0, -3.75, -120.0],
            0.7,
        )

    def make_grades() -> list | None:
        grades = [
            sample_value([2.0, 3.0, 4.0, 4.5, 5.0], [*NON_FINITE_VALUES, 45.0])
            for _ in range(rng.randrange(8))
        ]
        return sample_value([grades], [None, [None], [math.nan]])

    def make_essay() -> str | None:
        fragments = [
            "banano",
            "BaNaNo",
            "banáno",
            "bananobanano",
            "ah",
            "H",
            " ",
            "\n",
            "\u2003",
            "\xa0",
            "\U0001f600",
        ]
        return sample_value(
            ["".join(rng.choices(fragments, k=rng.randrange(30)))], EDGE_CASE_STRINGS
        )

    def make_code_book() -> dict | None:
        return sample_value(
            [
                {
                    name: make_code()
                    for name in rng.sample(names, rng.randrange(len(names)))
                }
            ],
            [None],
        )

    def make_code() -> str | None:
        return sample_value([f"XX-{rng.randrange(100)}"], [None])

    def make_sales_row(row_id: int) -> tuple:
        store_month = sample_value(stores, [f"S{row_id}"]), rng.choice(months)
        return (
            row_id,
            *store_month,
            make_amount(),
            make_amount(),
            sample_value(["Bazar", "Hogar"], [None]),
        )

    def make_student(student_id: int) -> tuple:
        record = make_text(), sample_value([19], [None, 2**63 - 1]), make_text()
        return (
            student_id,
            sample_value([record], [None]),
            make_text(),
            rng.choice(card_numbers),
        )

    def make_gradebook_entry(entry_id: int) -> tuple:
        course_id = sample_value([1, 2, 3], [None, entry_id])
        student_id = sample_value(student_ids, [None, -1])
        return (
            entry_id,
            course_id,
            student_id,
            sample_value([True, False], [None]),
            make_grades(),
        )

    def make_code_change(change_id: int) -> tuple:
        book_id = sample_value([1, 1, 2, 3, 99], [None])
        name = sample_value(names, [None])
        return (
            change_id,
            book_id,
            name,
            sample_value(["put", "delete"], ["PUT", None]),
            make_code(),
            make_timestamp(),
        )

    header_line = ",".join(CENSUS_COLUMNS).replace("_", "-")
    names = ["kavo", "Kavo", "belu", "dofi", "é", "\U0001f600", "Ａ", ""]
    card_numbers = [
        "42",
        " +007\xa0",
        "-5",
        "+",
        "12.0",
        "1e3",
        "½",
        "٣",
        "9" * 24,
        str(-(2**63)),
        *EDGE_CASE_STRINGS,
    ]
    months = ["2025-01", "2025-02", "2025-2", None]
    stores = ["A", "A", "A", "B", "C", "a", "NA", "", None]
    shopper_ids = make_ids(240)
    student_ids = make_ids(80)
    lines = [
        (line_id, f"f{line_id % 3}.csv", 2 + index, make_csv_line())
        for index, line_id in enumerate(make_ids(300))
    ]
    return {
        "census_people": [
            (
                row_id,
                sample_value([1, 1, 2, 3, 4], [None, row_id]),
                sample_value([make_timestamp()], [None]),
                *map(make_census_value, CENSUS_COLUMNS),
            )
            for row_id in make_ids(400)
        ],
        "census_csv_lines": add_duplicates(
            [*lines, (-9, "f0.csv", 1, None), (-8, "f1.csv", 1, header_line)]
        ),
        "shoppers": [(shopper_id, *make_features()) for shopper_id in shopper_ids],
        "shopper_labels": [(-77, 5, 5, 5), (shopper_ids[0], 9, -1, None)]
        + [
            (shopper_id, make_label(), rng.choice([0, -1]), None)
            for shopper_id in shopper_ids[1:-10]
        ],
        "shopper_updates": add_duplicates(
            [
                (
                    update_id,
                    sample_value(shopper_ids[:3], [-update_id]),
                    make_timestamp(),
                    *make_features(),
                )
                for update_id in make_ids(120)
            ]
        ),
        "store_sales": [make_sales_row(row_id) for row_id in make_ids(400)],
        "students": [make_student(student_id) for student_id in student_ids],
        "gradebooks": [make_gradebook_entry(entry_id) for entry_id in make_ids(200)],
        "essays": [(essay_id, None, make_essay()) for essay_id in make_ids(60)],
        "code_books": [(book_id, make_code_book()) for book_id in range(30)],
        "code_changes": add_duplicates(
            [make_code_change(change_id) for change_id in make_ids(150)]
        ),
    }
