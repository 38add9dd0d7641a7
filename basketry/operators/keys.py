"""Gapless surrogate ids (1..N) without funnelling rows through one task.

Spark's ``monotonically_increasing_id`` is unique but leaves gaps, and a global
``row_number()`` over an unpartitioned window sends every row to a single task.

Stored rows are numbered by where they stand: the rows of the files before, plus the row's
index in its own file. How Spark cuts the files into tasks does not matter, so ids stay the
same when cores join or leave between two reads. Other rows are written out first.

With ``order_by`` the rows are sorted on those columns and the sorted result is
checkpointed, so the numbering follows the value order and a rebuild from the same input
gives the same ids whatever the input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir, stored

_PID = "__pid"
_MONO = "__mono"
_FILE = "__file"
_ROW = "__row"


def number_stored_rows(scan: DataFrame, id_col: str) -> DataFrame:
    """Prepend ``id_col`` to a table as read from its Parquet files, numbering the rows 1..N by file and place.

    ``scan`` must be the unfiltered read. The files are counted from their row indexes alone.
    """
    placed = scan.select(F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_ROW), "*")
    sizes = placed.groupBy(_FILE).agg((F.max(_ROW) + 1).alias("__n"))
    before = Window.orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_FILE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row for each file; a scan's list of files is held by every driver anyway.
    numbered = placed.join(F.broadcast(offsets), _FILE)
    row_id = F.col("__offset") + F.col(_ROW) + 1
    return numbered.select(row_id.cast("bigint").alias(id_col), *[F.col(f"`{c}`") for c in scan.columns])


def _zip_index(df: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of a checkpoint, whose partitions are fixed."""
    tagged = df.withColumns({_PID: F.spark_partition_id(), _MONO: F.monotonically_increasing_id()})
    # One row per partition: its row count and its first index.
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MONO).alias("__first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = tagged.join(F.broadcast(offsets), _PID)
    row_id = F.col("__offset") + (F.col(_MONO) - F.col("__first")) + F.lit(1)
    return numbered.select(row_id.cast("bigint").alias(id_col), *[F.col(f"`{c}`") for c in df.columns])


def with_row_ids(df: DataFrame, id_col: str, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..N without gaps or repeats."""
    if order_by:
        ensure_checkpoint_dir(df.sparkSession)
        return _zip_index(df.orderBy(*order_by).checkpoint(eager=True), id_col)
    return number_stored_rows(stored(df, "numbered"), id_col)


def ordered_positions(df: DataFrame, order_by: Sequence[str | Column], pos_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the global order ``order_by``.

    The order should be total (end with a unique column) for repeatable positions. The
    sort is a range-partitioned shuffle, so a hot value is split across tasks when the
    order has a tie-breaking column.
    """
    numbered = with_row_ids(df, pos_col, order_by)
    return numbered.select(*df.columns, pos_col)
