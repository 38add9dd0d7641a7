"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.keys import number_stored_rows
from basketry.session import checkpoint_root, path_join


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint folder and read it back.

    Later steps read the files instead of repeating the work, whatever executors are lost.
    The folder is left for the checkpoint folder's own clean-up, because the returned
    DataFrame is lazy and may be read at any later time.
    """
    path = path_join(checkpoint_root(df.sparkSession), f"corpus-{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, in_files: bool = False) -> DataFrame:
    """``row, document``: every row of ``df`` as a struct, written once together with its number.

    Steps that match rows must all read this table. Numbering ``df`` again in each of them
    would not do: Spark cuts a table into partitions by the cores it has at that moment, and
    the numbers follow the partitions. ``in_files`` says that ``df`` is a table as read from
    its Parquet files; its rows are then numbered where they stand instead of being written
    once more.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("document")
    if in_files:
        return number_stored_rows(df, "row").select((F.col("row") - 1).alias("row"), document)
    return stored(df.select(F.monotonically_increasing_id().alias("row"), document), "rows")
