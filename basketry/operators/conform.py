"""Declared schemas and strict conformance to them.

``conform`` projects a DataFrame onto a declared schema with casts that refuse to lose
information: a value outside a 32-bit integer or a decimal's range stops the job
instead of being truncated or nulled.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def parse_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split 'a bigint, b decimal(12,2)' into [(name, type)] pairs."""
    out, depth, current = [], 0, ""
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(current)
            current = ""
        else:
            current += ch
    out.append(current)
    pairs = []
    for item in out:
        name, dtype = item.strip().split(None, 1)
        pairs.append((name, dtype.strip()))
    return pairs


def strict_cast(col: Column, dtype: str, label: str, known: Column | None = None) -> Column:
    """Cast ``col`` to ``dtype``; a non-null value that does not fit raises an error naming ``label``.

    ``known`` is a quicker way to the same value; where it gives null, ``col`` is cast.
    """
    if dtype != "int" and not dtype.startswith("decimal("):
        return col.cast(dtype)
    return F.coalesce(
        *([] if known is None else [known]),
        col.try_cast(dtype),
        F.when(
            col.isNotNull(),
            F.raise_error(F.concat(F.lit(f"value of {label} does not fit {dtype}: "), col.cast("string"))),
        ).cast(dtype),
    )


def cents_to_decimal(cents: Column, precision: int) -> Column:
    """Whole cents, given as a double, as decimal(precision, 2); null if they do not fit.

    Casting an amount itself writes each double out as text first, which takes three times as long.
    """
    fits = F.abs(cents) < F.lit(10.0**precision)
    return F.when(fits, (cents.cast("bigint").cast(f"decimal({precision},0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)"))


def conform(df: DataFrame, ddl: str, table: str = "table", known: Mapping[str, Column] | None = None) -> DataFrame:
    """Select and strictly cast the declared columns, in declared order; ``known`` is by column, as in ``strict_cast``."""
    known = known or {}
    return df.select(*[
        strict_cast(F.col(name), dtype, f"{table}.{name}", known.get(name)).alias(name) for name, dtype in parse_ddl(ddl)
    ])


def type_name(dtype: T.DataType) -> str:
    """The short SQL name of a type: bigint, int, string, date, double, decimal(p,s)."""
    return dtype.simpleString()
