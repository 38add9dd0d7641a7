"""Profiles of every raw feed, for reading a new data drop before cleaning it.

Each profile is computed per feed with ``TableProfile`` and the seven results are
stacked into one table keyed by ``table_name``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.checks import union_all
from basketry.operators.profile import TableProfile
from basketry.plans.build import store_for
from basketry.sources.feeds import FEED_KEYS, FEEDS, read_feed

# Feeds without a declared key, checked for identical rows instead.
KEYLESS_FEEDS = [f for f in FEEDS if f not in FEED_KEYS]


def feed_profiles(
    spark: SparkSession, feed_dir: str, feeds=FEEDS, fmt: str = "parquet", missing: Sequence[str] = ()
) -> dict[str, TableProfile]:
    """A profile per raw feed (each infers its column types in one pass).

    ``missing`` names tokens, such as NA, that count as missing values.
    """
    return {name: TableProfile(read_feed(spark, feed_dir, name, fmt), name, missing) for name in feeds}


def _stack(profiles: dict[str, TableProfile], part: Callable[[TableProfile], DataFrame | None]) -> DataFrame:
    return union_all(f for f in (part(p) for p in profiles.values()) if f is not None)


def profile_shape(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, TableProfile.shape)


def profile_missing(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, TableProfile.missing)


def profile_distinct(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, TableProfile.distinct)


def approx_profile_distinct(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, lambda p: p.distinct(approximate=True))


def profile_numeric(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, TableProfile.numeric)


def approx_profile_quartiles(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, TableProfile.approx_quartiles)


def profile_duplicate_keys(profiles: dict[str, TableProfile]) -> DataFrame:
    return union_all(profiles[f].duplicate_keys(keys) for f, keys in FEED_KEYS.items() if f in profiles)


def profile_duplicate_rows(profiles: dict[str, TableProfile]) -> DataFrame:
    return union_all(profiles[f].duplicate_rows() for f in KEYLESS_FEEDS if f in profiles)


def profile_text_values(profiles: dict[str, TableProfile]) -> DataFrame:
    return _stack(profiles, TableProfile.text_values)


# Every profile of the raw-profile job, by the name of the table it writes.
RAW_PROFILES = {
    "profile_shape": profile_shape,
    "profile_missing": profile_missing,
    "profile_distinct": profile_distinct,
    "profile_numeric": profile_numeric,
    "profile_duplicate_keys": profile_duplicate_keys,
    "profile_duplicate_rows": profile_duplicate_rows,
    "profile_text_values": profile_text_values,
}


def run_profile_shape(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row count and per-column type and present values of every raw feed."""
    return profile_shape(feed_profiles(spark, feed_dir))


def run_profile_missing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Missing or white-space-only values per column of every raw feed."""
    return profile_missing(feed_profiles(spark, feed_dir))


def run_profile_distinct(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact distinct present values per column of every raw feed."""
    return profile_distinct(feed_profiles(spark, feed_dir))


def run_approx_profile_distinct(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct values per column of every raw feed (HyperLogLog++, 1% standard error)."""
    return approx_profile_distinct(feed_profiles(spark, feed_dir))


def run_profile_numeric(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Numeric summaries with exact quartiles of every numeric raw column."""
    return profile_numeric(feed_profiles(spark, feed_dir))


def run_approx_profile_quartiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quartile estimates with bounded rank error of every numeric raw column."""
    return approx_profile_quartiles(feed_profiles(spark, feed_dir))


def run_profile_duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Surplus rows per declared key of the four keyed feeds."""
    return profile_duplicate_keys(feed_profiles(spark, feed_dir, list(FEED_KEYS)))


def run_profile_duplicate_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Surplus identical rows of the three keyless feeds."""
    return profile_duplicate_rows(feed_profiles(spark, feed_dir, KEYLESS_FEEDS))


def run_profile_text_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Values of every text column of every raw feed, or its five most frequent."""
    return profile_text_values(feed_profiles(spark, feed_dir))


def raw_profile(store, profiles: dict[str, TableProfile]) -> DataFrame:
    """Write every profile of every feed as one new version; one row per profile table."""
    _, counts = store.write_version("profile", {name: fn(profiles) for name, fn in RAW_PROFILES.items()})
    return store.spark.createDataFrame(sorted(counts.items()), "table_name string, rows bigint")


def run_raw_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile every raw feed of ``feed_dir`` and store the profile tables."""
    return raw_profile(store_for(spark, feed_dir), feed_profiles(spark, feed_dir))
