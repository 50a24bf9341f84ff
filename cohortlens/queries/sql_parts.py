"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from cohortlens.functions.text import WHITE_SPACE
from cohortlens.sources.tables import (
    CENSUS_COLUMNS,
    CENSUS_CATEGORICAL_COLUMNS,
    CENSUS_NUMERIC_COLUMNS,
)


def each(template: str, cols: Iterable[str], separator: str = ", ") -> str:
    """Render `template` per column and join the results. `{c}` is the column name and `{i}` its zero-based index."""
    return separator.join(
        template.format(c=name, i=index) for index, name in enumerate(cols)
    )


def union_all(template: str, cols: Iterable[str]) -> str:
    """Render the query `template` per column and combine the results with UNION ALL."""
    return each(template, cols, " UNION ALL ")


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return f"trim({expr}, '{WHITE_SPACE}')"


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of `expr` with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def not_nan(expr: str) -> str:
    """Return SQL that replaces NaN values of `expr` with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def is_integer(expr: str) -> str:
    """Return a SQL predicate that checks whether a CSV field is a valid 64-bit integer."""
    return f"(regexp_full_match({expr}, ' *[+-]?[0-9]+ *') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def skewness(expr: str) -> str:
    """Return a SQL aggregate for the bias-corrected skewness of `expr`."""
    return f"CASE WHEN count({expr}) < 3 THEN NULL WHEN min({expr}) = max({expr}) THEN 0 ELSE skewness({expr}) END"


HIGH_INCOME = f"coalesce({strip_whitespace('income')} = '>50K', false)"
IS_COMPLETE = "(" + each("{c} IS NOT NULL", CENSUS_COLUMNS, " AND ") + ")"
UNKNOWN_AS_NULL = (
    "* REPLACE (" + each("nullif({c}, ' ?') AS {c}", CENSUS_CATEGORICAL_COLUMNS) + ")"
)
PEOPLE_WITH_NULLS = f"(SELECT {UNKNOWN_AS_NULL} FROM census_people)"
SALES = f"(SELECT * REPLACE ({not_nan('ventas')} AS ventas, {not_nan('unidades')} AS unidades) FROM store_sales)"

# Deduplicate raw CSV lines and split them into `fields`, which is null on malformed quoting. Missing values are null.
SPLIT_LINES = """(
    SELECT *, if(regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))+'),
                 [if(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f) FOR f IN
                     [if(g[2] = '"', replace(g[3:-2], '""', '"'), g[2:]) FOR g IN
                         regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)')]],
                 NULL) AS fields
    FROM (SELECT DISTINCT * FROM census_csv_lines))"""

_NUMBER_FIELDS = [
    f"fields[{CENSUS_COLUMNS.index(name) + 1}]" for name in CENSUS_NUMERIC_COLUMNS
]
_HAS_VALID_TYPES = " AND ".join(
    f"({field} IS NULL OR {is_integer(field)})" for field in _NUMBER_FIELDS
)
VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN line_no = 1 OR coalesce(raw_line, '') = '' THEN 'skipped'
                   WHEN len(fields) = 13 AND {_HAS_VALID_TYPES} THEN 'accepted' ELSE 'rejected' END AS status
    FROM {SPLIT_LINES})"""
ACCEPTED_RECORDS = f"""(
    SELECT * REPLACE ({each('try_cast({c} AS BIGINT) AS {c}', CENSUS_NUMERIC_COLUMNS)})
    FROM (SELECT line_id, file_name, {each('fields[{i} + 1] AS {c}', CENSUS_COLUMNS)}
          FROM {VALIDATED_LINES} WHERE status = 'accepted'))"""
