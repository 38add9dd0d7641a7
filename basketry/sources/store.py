"""Layered table storage with all-or-nothing publishing.

Each layer (bronze, silver, gold, ...) is a folder of Parquet tables. A build writes
its tables into a fresh version folder, runs its validation on what was written, and
only then appends the version's entries to the layer's ``_published`` log in one file.
Readers use, per table, the latest published version holding it, so they never see a
half-written or failed build, and a failed build leaves the previous
version untouched. Publishing is a single small append committed by Spark's output committer.

A published table is one or more folders, so a merge can publish new rows beside folders of
earlier versions without copying them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.session import path_join


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet, not because storage failed."""
    return error.getCondition() == "PATH_NOT_FOUND"


class LayerStore:
    """Versioned Parquet tables under one root folder."""

    LOG_SCHEMA = "version string, table_name string, published_at string"

    def __init__(self, spark: SparkSession, root: str, parallel_writes: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallel_writes = parallel_writes

    def layer_dir(self, layer: str) -> str:
        return path_join(self.root, layer)

    def _log_dir(self, layer: str, log: str) -> str:
        return path_join(self.layer_dir(layer), f"_{log}")

    def version_dir(self, layer: str, version: str) -> str:
        return path_join(self.layer_dir(layer), f"version={version}")

    def versions(self, layer: str, log: str = "published", before: str | None = None) -> dict[str, str]:
        """The latest version of each table that a layer has published (or holds as a candidate).

        With ``before``, as it was until that version.
        """
        try:
            rows = self.spark.read.schema(self.LOG_SCHEMA).json(self._log_dir(layer, log)).collect()
        except AnalysisException as error:
            if is_missing_path(error):
                return {}
            raise
        latest: dict[str, str] = {}
        for row in rows:
            if before is not None and row["version"] >= before:
                continue
            latest[row["table_name"]] = max(row["version"], latest.get(row["table_name"], ""))
        return latest

    def current_version(self, layer: str, table: str | None = None) -> str | None:
        """The latest published version of a layer (holding ``table`` if given), or None."""
        versions = self.versions(layer)
        return versions.get(table) if table is not None else max(versions.values(), default=None)

    def candidate(self, layer: str) -> str | None:
        """The version that was built last but not published, or None if the last build was published."""
        last = max(self.versions(layer, "candidates").values(), default=None)
        return last if last and last > max(self.versions(layer).values(), default="") else None

    def table_path(self, layer: str, table: str, version: str | None = None) -> str:
        version = version or self.current_version(layer, table)
        if version is None:
            raise FileNotFoundError(f"layer {layer} has no published {table} under {self.root}")
        return path_join(self.version_dir(layer, version), table)

    def read(self, layer: str, table: str, version: str | None = None) -> DataFrame:
        """A published table of a layer, or the table that a build wrote as ``version``."""
        return self.spark.read.parquet(self.table_path(layer, table, version))

    def has(self, layer: str, table: str | None = None) -> bool:
        return self.current_version(layer, table) is not None

    @staticmethod
    def new_version() -> str:
        """A sortable, unique version name: UTC time then a random suffix."""
        return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def write_version(
        self,
        layer: str,
        tables: Mapping[str, DataFrame],
        validate: Callable[[str, dict[str, int]], None] | None = None,
        partition_by: Mapping[str, list[str]] | None = None,
    ) -> tuple[str, dict[str, int]]:
        """Write every table into a new version, validate it, then publish it.

        Row counts come from an ``Observation`` on each write, so no table is scanned
        twice for counting. Up to ``parallel_writes`` tables are written at once. ``validate`` raises to abort;
        it gets the version name and the row counts. The version is then never published.
        """
        version = self.new_version()
        counts = self.write_tables(layer, version, tables, partition_by)
        if validate is not None:
            self._enter(layer, "candidates", version, list(tables))
            validate(version, counts)
        self.publish(layer, version, list(tables))
        return version, counts

    def write_tables(
        self, layer: str, version: str, tables: Mapping[str, DataFrame], partition_by: Mapping[str, list[str]] | None = None
    ) -> dict[str, int]:
        """Write tables into a version that is not published yet; returns their row counts."""
        def write_one(name: str, df: DataFrame) -> int:
            obs = Observation(f"rows_{name}_{version}")
            observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            writer = observed.write.mode("overwrite")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(path_join(self.version_dir(layer, version), name))
            return int(obs.get["rows"])

        # Independent tables are written by concurrent jobs so small tables do not leave
        # the cluster idle; any failure aborts the version before it is published.
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallel_writes, len(tables)))) as pool:
            futures = {name: pool.submit(write_one, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, layer: str, version: str, tables: list[str]) -> None:
        """Make ``version`` current for ``tables`` with one committed append of one file."""
        self._enter(layer, "published", version, tables)

    def _enter(self, layer: str, log: str, version: str, tables: list[str]) -> None:
        stamp = datetime.now(timezone.utc).isoformat()
        entry = self.spark.createDataFrame([(version, t, stamp) for t in tables], self.LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self._log_dir(layer, log))
