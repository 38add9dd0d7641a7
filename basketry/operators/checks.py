"""Integrity checks that a relational database would enforce, as Spark aggregates.

Each check returns a small DataFrame of violation counts, zero counts included, so it
can be reported as well as asserted. Every check is one pass over the table plus, for
references, an anti join against the parent's distinct keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: distinct non-null key values held by more than one row, and rows with a null key.

    The per-key count is a partial aggregate, so a hot key is counted map-side.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_keys", "null_keys")


def _block(id_col: str) -> Column:
    return F.shiftright(id_col, 6)


def id_blocks(df: DataFrame, id_col: str) -> DataFrame:
    """``block, rows, distinct_ids, min_id, max_id`` of the non-null ids, by blocks of 64 neighbouring ids.

    The bits of one number mark the ids of a block, so ids numbered without large gaps take
    a bit each instead of a row in a hash table.
    """
    ids = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias(id_col))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(id_col).bitwiseAND(63).cast("int"))
    return ids.groupBy(_block(id_col).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bit_count(F.bit_or(bit)).cast("bigint").alias("distinct_ids"),
        F.min(id_col).alias("min_id"),
        F.max(id_col).alias("max_id"),
    )


def surrogate_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """As ``primary_key_violations``, for ids that number the rows.

    Ids are counted one by one only between the first and the last block with fewer ids
    than rows, so unique ids are neither exchanged nor sorted.
    """
    repeated = id_blocks(df, key).where(F.col("rows") > F.col("distinct_ids"))
    reach = repeated.agg(F.struct(F.min("min_id").alias("first"), F.max("max_id").alias("last"))).scalar()
    suspects = df.select(key).where((F.col(key) >= reach["first"]) & (F.col(key) <= reach["last"]))
    nulls = df.agg(F.count_if(F.col(key).isNull())).scalar()
    return primary_key_violations(suspects, table, key).withColumn("null_keys", nulls)


def not_null_violations(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """One row per column with the number of null values, in a single pass."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_rows").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def foreign_key_violations(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_table: str) -> DataFrame:
    """One row: child rows whose non-null value has no equal key in the parent (repeats counted).

    The child is reduced to one row per key with its count first, so a hot key costs the
    join one row.
    """
    used = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    orphans = used.join(parent.select(column), column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows")).select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("column_name"),
        F.lit(parent_table).alias("parent_table"),
        "orphan_rows",
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
