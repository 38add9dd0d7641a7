"""Profiles of raw text tables: shape, missing values, distinct values, numeric summaries,
duplicates and frequent text values.

Each task counts the values of all columns while it reads its rows once. ``TableProfile``
infers column types from these counts, so a value is parsed once a task and not in each row.
Profiles that need the values themselves share one table of (column, value, count), for
which only counted values are exchanged. None gathers a
column into one task: exact quartiles use the frequency-table method of
``exact_quantiles`` and top values per column use a two-stage top-k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from basketry.functions.cleaning import is_blank_unicode
from basketry.functions.inference import decide_type, inference_counts, parsed, present
from basketry.operators.quantiles import exact_quantiles
from basketry.session import stored

# Text columns with at most this many distinct values are listed in full.
MAX_VALUES_TO_LIST = 50
# Otherwise this many of the most frequent values are shown.
TOP_VALUES = 5
# Hash buckets of the first stage of the per-column top-k.
TOPK_BUCKETS = 64
# Counted values that a task holds before it passes them on.
MOST_HELD = 1 << 20


def task_value_counts(df: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """``column_name, value, n``: the values of each column of text as each task counts them, nulls included.

    A value comes once from each task that meets it, or more often: a task holds about
    ``most_held`` counted values at most and passes them on before it holds more.
    """
    names = df.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[pa.Table]] = [[] for _ in names]
        size = 0

        def merged() -> Iterator[tuple[int, pa.Table]]:
            for i, parts in enumerate(held):
                if parts:
                    yield i, pa.concat_tables(parts).group_by("value").aggregate([("n", "sum")]).rename_columns(["value", "n"])

        def passed_on(i: int, counted: pa.Table) -> list[pa.RecordBatch]:
            column = pa.array([names[i]] * len(counted), pa.string())
            return counted.select(["value", "n"]).add_column(0, "column_name", column).combine_chunks().to_batches()

        for batch in batches:
            for parts, column in zip(held, batch.columns):
                values, n = pc.value_counts(column).flatten()
                parts.append(pa.table({"value": values, "n": n}))
                size += len(values)
            if size >= most_held:
                held_now = dict(merged())
                size = sum(map(len, held_now.values()))
                full = 2 * size >= most_held
                if full:
                    for i, counted in held_now.items():
                        yield from passed_on(i, counted)
                    size = 0
                held = [[] if full or i not in held_now else [held_now[i]] for i in range(len(names))]
        for i, counted in merged():
            yield from passed_on(i, counted)

    return df.mapInArrow(count, "column_name string, value string, n long")


def value_counts(df: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """``column_name, value, n``: how often each value stands in each column of text, nulls included."""
    return task_value_counts(df, most_held).groupBy("column_name", "value").agg(F.sum("n").alias("n"))


class TableProfile:
    """Profiles of one raw table whose columns are all text.

    Null, the empty string and the tokens in ``missing`` count as missing values.
    """

    def __init__(self, df: DataFrame, table: str, missing: Sequence[str] = ()):
        # A token reads as null, so every profile treats it as missing.
        self.df = df.select(*[F.when(present(c, missing) | (F.col(f"`{c}`") == ""), F.col(f"`{c}`")).alias(c) for c in df.columns]) if missing else df
        self.table = table
        self.columns = list(df.columns)

    @cached_property
    def _all_counted(self) -> DataFrame:
        return stored(value_counts(self.df), "values")

    @property
    def counted(self) -> DataFrame:
        """Present values of each column with their counts, written once for all profiles."""
        return self._all_counted.where(present("value"))

    @cached_property
    def _inferred(self) -> dict[str, Row]:
        """Per column: how many values there are, are present and look like numbers."""
        # The stored counts serve if a profile has written them; else nothing is exchanged but sums.
        counts = self._all_counted if "_all_counted" in self.__dict__ else task_value_counts(self.df)
        found = counts.groupBy("column_name").agg(*inference_counts("value", "n")).collect()
        return {r["column_name"]: r for r in found}

    def _count(self, column: str, what: str) -> int:
        # A table without rows has no counted values.
        return int(self._inferred[column][what]) if column in self._inferred else 0

    @property
    def rows(self) -> int:
        return self._count(self.columns[0], "rows")

    @property
    def present(self) -> dict[str, int]:
        return {c: self._count(c, "present") for c in self.columns}

    @property
    def types(self) -> dict[str, str]:
        return {c: decide_type(*[self._count(c, what) for what in ("present", "integers", "decimals")]) for c in self.columns}

    def _number(self) -> Column:
        """The counted value as a number, in numeric columns."""
        return F.when(F.col("column_name").isin(self.numeric_columns()), F.col("value").try_cast("double"))

    @property
    def spark(self):
        return self.df.sparkSession

    def numeric_columns(self) -> list[str]:
        return [c for c in self.columns if self.types[c] in ("bigint", "double")]

    def text_columns(self) -> list[str]:
        return [c for c in self.columns if self.types[c] == "string"]

    def _long(self, wide: DataFrame, value_name: str) -> DataFrame:
        """Unpivot a one-row aggregate with one column per table column into (column_name, value)."""
        renamed = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])
        long = renamed.unpivot([], renamed.columns, "__c", value_name)
        names = self.spark.createDataFrame(
            [(f"c{i}", c) for i, c in enumerate(self.columns)], "__c string, column_name string"
        )
        return long.join(F.broadcast(names), "__c").select(F.lit(self.table).alias("table_name"), "column_name", value_name)

    def shape(self) -> DataFrame:
        """Per column: position, inferred type, present values and the table's row count."""
        data = [(self.table, c, i + 1, self.types[c], self.present[c], self.rows) for i, c in enumerate(self.columns)]
        return self.spark.createDataFrame(
            data, "table_name string, column_name string, position int, data_type string, non_null bigint, rows bigint"
        )

    def missing(self) -> DataFrame:
        """Per column: null, empty or white-space-only values."""
        wide = self.df.agg(*[F.count_if(is_blank_unicode(F.col(f"`{c}`"))) for c in self.columns])
        return self._long(wide, "missing").select("table_name", "column_name", F.col("missing").cast("bigint"))

    def distinct(self, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
        """Per column: distinct present values, numbers compared as parsed numbers."""
        if approximate:
            out = self._long(self.df.agg(*[F.approx_count_distinct(parsed(c, self.types[c]), rsd) for c in self.columns]), "n_distinct_est")
            return out.select("table_name", "column_name", F.col("n_distinct_est").cast("double").alias("n_distinct_est"))
        counted = self.counted  # written first, so that the types are inferred from it
        whole = [c for c in self.columns if self.types[c] == "bigint"]
        # Adding zero makes the two zeros of floating point one.
        same = F.when(F.col("column_name").isin(whole), F.col("value").try_cast("bigint").cast("string")).otherwise(
            F.coalesce((self._number() + F.lit(0.0)).cast("string"), "value")
        )
        found = counted.groupBy("column_name").agg(F.count_distinct(same).alias("n"))
        every = self.spark.createDataFrame([(c,) for c in self.columns], "column_name string")
        return every.join(found, "column_name", "left").select(
            F.lit(self.table).alias("table_name"), "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_distinct")
        )

    def numeric(self) -> DataFrame | None:
        """Count, mean, sample deviation, min, exact interpolated quartiles and max per numeric column."""
        counted = self.counted  # written first, so that the types are inferred from it
        if not self.numeric_columns():
            return None
        numbers = counted.select("column_name", self._number().alias("v"), "n").where("v is not null")
        stats = numbers.groupBy("column_name").agg(
            F.sum("n").alias("count"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"), F.min("v").alias("min"), F.max("v").alias("max")
        )
        # Deviations are taken from the mean itself, which keeps their digits.
        spread = numbers.join(stats.select("column_name", "mean"), "column_name").groupBy("column_name").agg(
            F.sqrt(F.sum(F.pow(F.col("v") - F.col("mean"), F.lit(2)) * F.col("n")) / F.nullif(F.sum("n") - 1, F.lit(0))).alias("std")
        )
        quart = exact_quantiles(numbers, "column_name", "v", [0.25, 0.5, 0.75], weight="n")
        pivoted = quart.groupBy("column_name").agg(
            *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n) for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
        )
        out = stats.join(spread, "column_name").join(pivoted, "column_name", "left")
        return out.select(
            F.lit(self.table).alias("table_name"), "column_name", F.col("count").cast("bigint"),
            "mean", "std", "min", "p25", "p50", "p75", "max",
        )

    def approx_quartiles(self, accuracy: int = 10000) -> DataFrame | None:
        """Exact count, min and max with quartile estimates whose rank error is at most 1/accuracy."""
        cols = self.numeric_columns()
        if not cols:
            return None
        # Parsed in a step of their own, as each of the aggregates would parse them again.
        numbers = self.df.select(*[parsed(c, "double").alias(f"v{i}") for i, c in enumerate(cols)])
        summaries = []
        for i, c in enumerate(cols):
            v = F.col(f"v{i}")
            qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
            summaries.append(F.struct(
                F.lit(c).alias("column_name"), F.count(v).alias("count"), F.min(v).alias("min"), qs.alias("qs"), F.max(v).alias("max")
            ))
        stats = numbers.agg(F.array(*summaries).alias("all")).select(F.inline("all"))
        return stats.select(
            F.lit(self.table).alias("table_name"), "column_name", F.col("count").cast("bigint"), "min",
            F.col("qs")[0].alias("p25_est"), F.col("qs")[1].alias("p50_est"), F.col("qs")[2].alias("p75_est"), "max",
        )

    def duplicate_keys(self, keys: list[str]) -> DataFrame:
        """Rows minus distinct key values, keys compared as parsed integers."""
        per_key = self.df.groupBy(*[F.col(f"`{k}`").try_cast("bigint").alias(k) for k in keys]).agg(
            F.count(F.lit(1)).alias("__n")
        )
        return per_key.agg((F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows")).select(
            F.lit(self.table).alias("table_name"), F.lit("+".join(keys)).alias("key_columns"),
            F.coalesce(F.col("surplus_rows"), F.lit(0)).cast("bigint").alias("surplus_rows"),
        )

    def duplicate_rows(self) -> DataFrame:
        """Rows minus distinct rows, each column compared as its inferred type."""
        typed = [parsed(c, self.types[c]).alias(f"c{i}") for i, c in enumerate(self.columns)]
        per_row = self.df.groupBy(*typed).agg(F.count(F.lit(1)).alias("__n"))
        return per_row.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
        ).select(F.lit(self.table).alias("table_name"), "rows", "surplus_rows")

    def text_values(self) -> DataFrame | None:
        """Per text column: every value when there are few, else the most frequent ones (ties by value)."""
        cols = self.text_columns()
        if not cols:
            return None
        freq = self.counted.where(F.col("column_name").isin(cols)).select("column_name", "value", F.col("n").alias("count"))
        n_distinct = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
        order = [F.desc("count"), F.asc("value")]
        # First stage: top values within hash buckets of each column; second: across buckets.
        bucketed = freq.withColumn("__b", F.pmod(F.xxhash64("value"), F.lit(TOPK_BUCKETS)))
        stage1 = bucketed.withColumn(
            "__r", F.row_number().over(Window.partitionBy("column_name", "__b").orderBy(*order))
        ).where(F.col("__r") <= TOP_VALUES)
        top = stage1.withColumn("__r", F.row_number().over(Window.partitionBy("column_name").orderBy(*order))).where(
            F.col("__r") <= TOP_VALUES
        ).select("column_name", "value", "count")
        small_cols = n_distinct.where(F.col("n_distinct") <= MAX_VALUES_TO_LIST).select("column_name")
        all_values = freq.join(F.broadcast(small_cols), "column_name", "left_semi")
        big_cols = n_distinct.where(F.col("n_distinct") > MAX_VALUES_TO_LIST).select("column_name")
        top_values = top.join(F.broadcast(big_cols), "column_name", "left_semi")
        listed = all_values.unionByName(top_values).join(F.broadcast(n_distinct), "column_name")
        return listed.select(
            F.lit(self.table).alias("table_name"), "column_name", "value", F.col("count").cast("bigint"),
            F.col("n_distinct").cast("bigint"),
        )
