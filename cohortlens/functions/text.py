"""Unicode-aware string expressions. Lengths and positions are in code points, and positions are 0-based."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's `trim` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    trimmed = F.trim(text)
    # Fast path: trimming spaces is enough for most text, and checking that is cheaper than a full Unicode trim.
    has_ascii_ends = trimmed.between("!", "~") & F.substring(trimmed, -1, 1).between(
        "!", "~"
    )
    return F.when(has_ascii_ends, trimmed).otherwise(
        F.btrim(trimmed, F.lit(WHITE_SPACE))
    )


def characters(text: Column) -> Column:
    """Split `text` into an array of code points. An empty string returns an empty array."""
    return F.array_remove(F.split(text, ""), "")


def words(text: Column) -> Column:
    """Split `text` on whitespace into an array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def swap_case(text: Column) -> Column:
    """Convert uppercase characters to lowercase and vice versa, leaving other characters unchanged."""

    def swap_char_case(character: Column) -> Column:
        return (
            F.when(character.rlike(r"\p{IsLowercase}"), F.upper(character))
            .when(character.rlike(r"\p{IsUppercase}"), F.lower(character))
            .otherwise(character)
        )

    return F.array_join(F.transform(characters(text), swap_char_case), "")


def is_lower(text: Column) -> Column:
    """Return true if `text` has a lowercase character and no uppercase or titlecase characters."""
    return text.rlike(r"\p{IsLowercase}") & ~text.rlike(
        r"[\p{IsUppercase}\p{IsTitlecase}]"
    )


def is_numeric(text: Column) -> Column:
    """Return true if `text` is non-empty and contains only Unicode numerals: '½' matches, '-5' does not."""
    return text.rlike(r"\A\p{N}++\z")


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to `width`, after any leading sign. Longer strings are not truncated."""
    first_char = F.substring(text, 1, 1)
    return (
        F.when(F.length(text) >= width, text)
        .when(
            first_char.isin("+", "-"),
            F.concat(first_char, F.lpad(F.substring(text, 2, width), width - 1, "0")),
        )
        .otherwise(F.lpad(text, width, "0"))
    )


def fill_template(template: str, **fields: Column) -> Column:
    """Replace each `{name}` placeholder in `template` with that field. Return null if any referenced field is null.

    A format spec such as `{price:.2f}` is applied as the printf conversion `%.2f`.
    """
    parts = [F.lit("")]
    for literal, name, format_spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if format_spec:
            parts.append(
                F.when(
                    fields[name].isNotNull(),
                    F.format_string(f"%{format_spec}", fields[name]),
                )
            )
        elif name is not None:
            parts.append(fields[name].cast("string"))
    return F.concat(*parts)


def count_occurrences(
    text: Column, substring: str, ignore_ascii_case: bool = False
) -> Column:
    """Count the non-overlapping occurrences of the literal `substring` in `text`."""
    return F.regexp_count(
        text, F.lit(("(?i)" if ignore_ascii_case else "") + re.escape(substring))
    )


def position_of(text: Column, substring: str) -> Column:
    """Return the index of the first occurrence of the literal `substring`, or null if it is not found."""
    return F.nullif(F.instr(text, substring), F.lit(0)) - 1


def replace_literal(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of `old` with `new`. By default, occurrences are removed."""
    return F.replace(text, F.lit(old), F.lit(new))


def substring_before(text: Column, delimiter: str) -> Column:
    """Return the substring before the first `delimiter`, or all of `text` if it is not found."""
    return F.substring_index(text, delimiter, 1)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer. Return null for invalid input."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a double. Return null for invalid input."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
