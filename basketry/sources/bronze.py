"""Landing raw feeds as bronze text tables with lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.feeds import FEEDS, read_feed
from basketry.sources.store import LayerStore


class EmptyFeed(Exception):
    """A feed had no rows."""


def bronze_tables(spark: SparkSession, feed_dir: str, loaded_at: str, fmt: str = "parquet", feeds=FEEDS) -> dict[str, DataFrame]:
    """Each feed as text plus the name of each row's file and the UTC load date, keyed by its lower-cased name."""
    return {
        name.lower(): read_feed(spark, feed_dir, name, fmt, "_source_file").withColumn("_loaded_at", F.lit(loaded_at)) for name in feeds
    }


def _reject_empty(_version: str, counts: dict[str, int]) -> None:
    empty = sorted(n for n, c in counts.items() if c == 0)
    if empty:
        raise EmptyFeed(f"feeds without rows: {empty}")


def land_bronze(
    store: LayerStore, feed_dir: str, loaded_at: str, fmt: str = "parquet", feeds=FEEDS
) -> tuple[str, dict[str, int]]:
    """Write the feeds as one new bronze version; a missing or empty feed aborts it.

    Each write is a scan and a projection with no shuffle. A rerun publishes a new
    version that replaces the previous one as a whole; nothing is appended.
    """
    tables = bronze_tables(store.spark, feed_dir, loaded_at, fmt, feeds)
    return store.write_version("bronze", tables, validate=_reject_empty)
