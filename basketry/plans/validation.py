"""Model guarantees of the gold layer: primary keys, non-null columns, foreign keys, types.

These replace the constraints a database would check on insert. ``gold_build`` runs
them on the written tables before publishing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.checks import (
    foreign_key_violations,
    id_blocks,
    not_null_violations,
    primary_key_violations,
    surrogate_key_violations,
    union_all,
)
from basketry.operators.conform import parse_ddl
from basketry.plans.gold import FOREIGN_KEYS, GOLD_SCHEMAS, GOLD_TABLES, NOT_NULL_COLUMNS, PRIMARY_KEYS, SURROGATE_IDS
from basketry.plans.warehouse import Warehouse

TableGetter = Callable[[str], DataFrame]


def check_primary_key(tables: TableGetter) -> DataFrame:
    """Duplicate and null key counts for all ten gold tables."""
    return union_all(
        (surrogate_key_violations if t in SURROGATE_IDS else primary_key_violations)(tables(t), t, PRIMARY_KEYS[t]) for t in GOLD_TABLES
    )


def check_not_null(tables: TableGetter) -> DataFrame:
    """Null counts of the seventeen declared non-null columns."""
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_COLUMNS:
        by_table.setdefault(table, []).append(column)
    return union_all(not_null_violations(tables(t), t, cols) for t, cols in by_table.items())


def check_foreign_keys(tables: TableGetter) -> DataFrame:
    """Orphan child rows for all thirteen foreign keys."""
    return union_all(foreign_key_violations(tables(c), c, col, tables(p), p) for c, col, p in FOREIGN_KEYS)


def conform_schema_report(tables: TableGetter) -> DataFrame:
    """Declared columns of every gold table, with whether the written type matches exactly."""
    spark = SparkSession.getActiveSession()
    rows = []
    for table in GOLD_TABLES:
        actual = {f.name: f.dataType.simpleString() for f in tables(table).schema.fields}
        for pos, (name, dtype) in enumerate(parse_ddl(GOLD_SCHEMAS[table]), start=1):
            rows.append((table, name, pos, dtype, actual.get(name) == dtype))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, matches boolean"
    )


def surrogate_key_report(tables: TableGetter) -> DataFrame:
    """Rows, distinct ids and id range of the four tables with surrogate ids."""
    frames = []
    for table, id_col in SURROGATE_IDS.items():
        df = tables(table)
        frames.append(
            id_blocks(df, id_col).agg(
                df.agg(F.count(F.lit(1))).scalar().alias("rows"),
                F.coalesce(F.sum("distinct_ids"), F.lit(0)).alias("distinct_ids"),
                F.min("min_id").alias("min_id"),
                F.max("max_id").alias("max_id"),
            ).select(F.lit(table).alias("table_name"), F.lit(id_col).alias("id_column"), "*")
        )
    return union_all(frames)


class ModelInvalid(Exception):
    """The gold model breaks a key, non-null or reference rule, or lacks rows."""


def broken_rules(tables: TableGetter) -> DataFrame:
    """``violation, table_name, column_name, violations``: every key, null and reference rule that is broken.

    Violations are the keys held by several rows, the rows without a value or the rows
    whose parent is missing.
    """
    keys, nulls, parents = check_primary_key(tables), check_not_null(tables), check_foreign_keys(tables)
    parts = [
        (keys, "duplicate_key", "table_name", "key_column", "duplicate_keys"),
        (keys, "null_key", "table_name", "key_column", "null_keys"),
        (nulls, "null_value", "table_name", "column_name", "null_rows"),
        (parents, "missing_parent", "child_table", "column_name", "orphan_rows"),
    ]
    return union_all(
        df.select(
            F.lit(name).alias("violation"), F.col(table).alias("table_name"), F.col(column).alias("column_name"),
            F.col(count).cast("bigint").alias("violations"),
        ).where(F.col("violations") > 0)
        for df, name, table, column, count in parts
    )


def assert_valid(tables: TableGetter) -> None:
    """Raise ``ModelInvalid`` if any key, non-null or reference check counts a violation."""
    problems = [r.asDict() for r in broken_rules(tables).collect()]
    if problems:
        raise ModelInvalid(f"gold model rejected: {problems}")


def refusal_report(store) -> DataFrame:
    """Build the gold model from silver; if it is refused, every key and reference that it breaks.

    The model before stays published. The report is empty if the new model was published.
    """
    from basketry.plans.build import gold_build, last_built

    try:
        gold_build(store)
    except ModelInvalid:
        pass
    broken = broken_rules(last_built(store).gold_table)
    return broken.where(F.col("violation").isin("duplicate_key", "missing_parent")).orderBy("violation", "table_name", "column_name")


def _built(spark: SparkSession, feed_dir: str) -> TableGetter:
    """The tables of the model last built from the feeds, whether it was published or refused."""
    from basketry.plans.build import built_warehouse

    return built_warehouse(spark, feed_dir).gold_table


def run_check_primary_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Primary-key validation of the gold model last built from the feeds, published or refused."""
    return check_primary_key(_built(spark, feed_dir))


def run_check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Non-null validation of the gold model last built from the feeds, published or refused."""
    return check_not_null(_built(spark, feed_dir))


def run_check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Foreign-key validation of the gold model last built from the feeds, published or refused."""
    return check_foreign_keys(_built(spark, feed_dir))


def run_surrogate_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Surrogate-id report of the gold model last built from the feeds, published or refused."""
    return surrogate_key_report(_built(spark, feed_dir))
