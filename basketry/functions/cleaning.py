"""Cleaning rules as Column expressions and small DataFrame transforms.

Each rule is a built-in Spark expression, so it runs inside whole-stage code generation
with no Python on the executors. Failing rules use ``raise_error``: a malformed value
stops the job with the column named, whatever the session's ANSI setting.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.inference import DECIMAL_PATTERN, NOT_PLAIN_DECIMAL

# Day 1 of the feeds' day index is this date.
DAY_ONE = "2012-01-01"

# Every character Python's str.strip() removes: the Unicode white space set
# (tab, line feeds, separators, no-break and ideographic spaces, ...).
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Value written into blank product descriptors.
UNKNOWN = "UNKNOWN"


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; nothing else changes."""
    return df.toDF(*[c.lower() for c in df.columns])


def _fail(message: Column | str) -> Column:
    return F.raise_error(message if isinstance(message, Column) else F.lit(message))


def strict_long(col: str | Column, name: str | None = None) -> Column:
    """Parse text as a 64-bit integer; blank, decimal, overflowing or null text fails.

    ``try_cast`` accepts only optional sign and digits (surrounding spaces allowed), so
    one parse per value decides both the value and the failure.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = name or (col if isinstance(col, str) else "value")
    return F.coalesce(
        c.try_cast("bigint"),
        _fail(F.concat(F.lit(f"cannot parse {label} as bigint: "), F.coalesce(c, F.lit("NULL")))).cast("bigint"),
    )


def strict_double(col: str | Column, name: str | None = None) -> Column:
    """Parse text as a finite double; blank, malformed, non-finite or null text fails.

    Of short text that holds only digits, signs and points, exactly the decimal numbers
    parse, so the full pattern is matched against other text only.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = name or (col if isinstance(col, str) else "value")
    parsed = c.try_cast("double")
    plain = ~c.rlike(NOT_PLAIN_DECIMAL) & (F.octet_length(c) < 300)
    # Infinities and failed parses fail the comparison.
    finite = F.btrim(c).rlike(DECIMAL_PATTERN) & (F.abs(parsed) < F.lit(float("inf")))
    return F.coalesce(
        F.when(plain | finite, parsed),
        _fail(F.concat(F.lit(f"cannot parse {label} as a finite double: "), F.coalesce(c, F.lit("NULL")))).cast("double"),
    )


def round_cents(col: str | Column) -> Column:
    """Round a double to cents: times 100, half to even, divided by 100; -0.0 becomes 0.0."""
    c = F.col(col) if isinstance(col, str) else col
    # Adding +0.0 turns -0.0 into 0.0 and leaves every other value unchanged.
    return F.rint(c * 100.0) / 100.0 + F.lit(0.0)


def negate_positive(col: str | Column) -> Column:
    """Flip the sign of a positive value; zero and negatives stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, -c).otherwise(c)


def day_to_date(day: Column, anchor: str = DAY_ONE) -> Column:
    """Business date of a 1-based day index: anchor + (day - 1) days."""
    return F.date_add(F.lit(anchor).cast("date"), (day - 1).cast("int"))


def strip_whitespace(col: str | Column) -> Column:
    """Remove surrounding Unicode white space; inner text and case stay, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def fill_blank(col: str | Column, fill: str = UNKNOWN) -> Column:
    """Strip surrounding white space; an empty or null result becomes ``fill``."""
    t = strip_whitespace(col)
    return F.when(t.isNull() | (t == ""), F.lit(fill)).otherwise(t)


def is_blank_unicode(col: str | Column) -> Column:
    """True when the value is null, empty or white space only (any Unicode white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_whitespace(c) == "")


def is_blank_spaces(col: str | Column) -> Column:
    """True when only U+0020 spaces remain to strip, leaving ''. Null and tabs are not blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.btrim(c, F.lit(" ")) == "", F.lit(False))
