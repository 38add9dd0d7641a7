"""Type inference for raw text columns, shared by every profile.

A value is missing when null, the empty string or one of the tokens that the caller names,
such as NA; white space alone is a value. A
column is 'bigint' when every present value is an optional sign and digits that fit 64
bits, 'double' when every present value is a decimal number (exponent allowed), else
'string'; a column with no present value is 'string'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Found in text that has any character besides digits, signs and points.
NOT_PLAIN_DECIMAL = r"[^0-9.+-]"


def present(col: str, missing: Sequence[str] = ()) -> Column:
    """True for a value that is neither null, nor the empty string, nor one of ``missing``."""
    c = F.col(f"`{col}`")
    return c.isNotNull() & ~c.isin("", *missing)


def looks_integer(col: str) -> Column:
    c = F.col(f"`{col}`")
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def looks_decimal(col: str) -> Column:
    c = F.col(f"`{col}`")
    return c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull()


def inference_counts(value: str, n: str) -> list[Column]:
    """Aggregates whose sums decide a column's type, over its values and how often each stands there."""
    p = present(value)
    kinds = {"rows": F.lit(True), "present": p, "integers": p & looks_integer(value), "decimals": p & looks_decimal(value)}
    return [F.sum(F.when(kind, F.col(n)).otherwise(0)).alias(name) for name, kind in kinds.items()]


def decide_type(n_present: int, n_integer: int, n_decimal: int) -> str:
    if n_present == 0:
        return "string"
    if n_integer == n_present:
        return "bigint"
    if n_decimal == n_present:
        return "double"
    return "string"


def parsed(col: str, dtype: str) -> Column:
    """A present value parsed to its inferred type (text stays text); missing values become null."""
    c = F.col(f"`{col}`")
    value = c if dtype == "string" else c.try_cast(dtype)
    return F.when(present(col), value)
