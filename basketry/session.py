"""Session settings and shared storage locations.

The library never creates its own SparkSession in production code; callers hand one in.
`configure` sets the handful of SQL options the jobs depend on, and `work_root` names a
shared folder for written tables and checkpoints, taken from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Options the jobs rely on: strict casts, UTC dates and adaptive execution
# (runtime broadcast of small join sides, partition coalescing and skew splitting).
# The JVM only compiles methods of up to 8000 bytes; steps that clean many columns at once
# exceed that in one piece, so Spark is to generate them in parts.
# Tasks that write several partitions keep their files open; else each sorts all its rows first.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

WAREHOUSE_CONF = "spark.basketry.warehouse.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL options every job needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def run_date() -> str:
    """The UTC date of this run as yyyy-mm-dd, used for lineage stamps."""
    return datetime.now(timezone.utc).date().isoformat()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    private folder, so tests run anywhere; a cluster must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if root:
        if not current:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if current:
        # The session keeps its checkpoints in a folder of their own under the one it was given.
        return current.rstrip("/").rpartition("/")[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="basketry-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    checkpoint_root(spark)


def work_root(spark: SparkSession, feed_dir: str) -> str:
    """A stable warehouse folder for the feeds in ``feed_dir``.

    ``spark.basketry.warehouse.dir`` wins when set; otherwise a folder under the
    checkpoint root, named by a digest of the feed folder, so reruns on the same feeds
    reuse and replace their own tables and never touch those of other feeds.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = _join(checkpoint_root(spark), "basketry-warehouse")
    return _join(base, f"feeds-{feed_fingerprint(spark, feed_dir)}")


def feed_fingerprint(spark: SparkSession, feed_dir: str) -> str:
    """A short digest naming a feed folder and the size and time of its files, in any file system.

    Replacing a feed file therefore leads to a fresh warehouse folder instead of reusing
    tables built from the old file. Spark lists the files; their content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(feed_dir)
    listed = sorted(map(str, files.select("path", "length", "modificationTime").collect()))
    return hashlib.sha1("|".join([feed_dir.rstrip("/"), *listed]).encode()).hexdigest()[:12]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The folder is left for the checkpoint folder's own clean-up, because the returned
    DataFrame may be read at any later time.
    """
    path = _join(checkpoint_root(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def path_join(base: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and URIs alike."""
    return _join(base, *parts)
