"""Global orderings computed across many tasks.

Spark's window functions without a partition key run in a single task. These operators
give the same answers for large inputs: the data is range-partitioned and sorted once,
checkpointed so every later pass sees identical partitions, and each partition's
totals are turned into offsets through a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir

_PID = "__pid"


def running_total(df: DataFrame, order_by: Sequence[str | Column], weight: str, out_col: str) -> DataFrame:
    """Add the inclusive running sum of ``weight`` in the global order ``order_by``.

    The order should be total (unique) so the result is repeatable. Within a partition
    the running sum is a window over that partition's rows only.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True).withColumn(_PID, F.spark_partition_id())
    local = ordered.withColumn(
        "__local",
        F.sum(weight).over(Window.partitionBy(_PID).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = ordered.groupBy(_PID).agg(F.sum(weight).alias("__part"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("__part").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__offset"
        ),
    )
    joined = local.join(F.broadcast(offsets), _PID)
    return joined.select(*df.columns, (F.col("__offset") + F.col("__local")).alias(out_col))


def rank_by(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Competition rank over the whole table: 1 + number of rows with a strictly better value.

    Rows are first reduced to one row per distinct value with its count (a partial
    aggregate); running totals over those give each value its rank, which is joined
    back on the value. Adaptive execution splits the join if one value is very common.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.desc(value)] if descending else [F.asc(value)]
    cumulative = running_total(counts, order, "__n", "__through")
    ranks = cumulative.select(value, (F.col("__through") - F.col("__n") + 1).cast("int").alias(rank_col))
    return df.join(ranks, value, "inner")
