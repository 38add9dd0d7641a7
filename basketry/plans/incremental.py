"""Merging arrivals into the published model between full rebuilds.

An upload's lines are written as a delivery beside the sales fact that is there, and
published together with the dimensions that they extend by one entry of the store's log.
Readers see all of a merge or nothing of it. An upload sent again takes the place of its
earlier lines. A full rebuild gathers the uploads into one table again. Only one merge may
run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.cleaning import DAY_ONE
from basketry.operators.checks import foreign_key_violations, union_all
from basketry.operators.conform import conform
from basketry.operators.keys import with_row_ids
from basketry.plans import gold, silver
from basketry.plans.uploads import DELIVERIES, current_deliveries, read_deliveries, with_deliveries, write_delivery
from basketry.session import run_date
from basketry.sources.store import LayerStore


class ForeignKeyViolation(Exception):
    """An upload names a row that a dimension does not have."""


def merge_upload(
    store: LayerStore, bronze_upload: DataFrame, upload_id: str, processed_at: str | None = None, anchor: str = DAY_ONE
) -> int:
    """Clean an upload of basket lines and merge it into the published sales fact.

    The store, date and household dimensions gain what the lines name; products must be in
    the catalogue. All references are checked before the merge is published. New lines are
    numbered after the largest sale id of the others. Returns the lines merged.
    """
    versions = store.versions("gold")
    version = store.new_version()
    others = current_deliveries(store, versions)
    resent = others.pop(upload_id, None) is not None

    def current(name: str) -> DataFrame:
        return store.read("gold", name, versions[name])

    fact = with_deliveries(store, current("fact_sales"), others)
    last_id = fact.agg(F.max("sale_id")).first()[0] or 0
    lines = gold.fact_sales_lines(silver.silver_transactions(bronze_upload, processed_at or run_date(), anchor, lineage=False))
    write_delivery(store, version, with_row_ids(lines, "sale_id").withColumn("sale_id", F.col("sale_id") + F.lit(last_id)))
    new = read_deliveries(store, [version])
    merged = new.count()

    # What the replaced lines alone had brought goes, so a re-sent upload looks at all other lines.
    stores = (fact if resent else current("dim_store")).select("store_id").unionByName(new.select("store_id"))
    dates = (fact if resent else current("dim_date")).select("date_key", "week_no").unionByName(new.select("date_key", "week_no"))
    redeemed = current("fact_coupon_redemption").select(F.col("date_key").alias("redemption_date"))
    dimensions = {
        "dim_store": gold.dim_store(stores),
        "dim_date": gold.dim_date(dates.withColumnRenamed("date_key", "transaction_date"), redeemed),
        "dim_household": _with_households(store, current("dim_household"), new),
    }
    store.write_tables("gold", version, dimensions)

    def parent(name: str) -> DataFrame:
        return store.read("gold", name, version) if name in dimensions else current(name)

    references = [(column, name) for child, column, name in gold.FOREIGN_KEYS if child == "fact_sales"]
    checks = union_all(foreign_key_violations(new, "fact_sales", column, parent(name), name) for column, name in references)
    orphans = checks.where(F.col("orphan_rows") > 0).collect()
    if orphans:
        raise ForeignKeyViolation(f"upload {upload_id} rejected: {[r.asDict() for r in orphans]}")
    entries = [(upload, *delivery) for upload, delivery in {**others, upload_id: (version, merged)}.items()]
    deliveries = store.spark.createDataFrame(entries, "upload string, delivery string, lines bigint")
    store.write_tables("gold", version, {DELIVERIES: deliveries})
    store.publish("gold", version, [DELIVERIES, *dimensions])
    return merged


def _with_households(store: LayerStore, dimension: DataFrame, active: DataFrame) -> DataFrame:
    """The household dimension with the households of ``active`` that it lacks."""
    missing = active.select("household_key").distinct().join(dimension, "household_key", "left_anti")
    return dimension.unionByName(household_dimension(missing, store.read("silver", "households")))


def upsert_households(store: LayerStore, active: DataFrame | None = None, demographics: DataFrame | None = None) -> DataFrame:
    """Insert newly active households and apply arriving demographics; return the published dimension.

    ``demographics`` are cleaned rows. They replace those of the same households in the
    silver table first, which also keeps them for households that become active later. Keys
    are never repeated or removed.
    """
    dimension = store.read("gold", "dim_household")
    if demographics is not None:
        known = store.read("silver", "households")
        kept = known.join(demographics.select("household_key"), "household_key", "left_anti")
        store.write_version("silver", {"households": kept.unionByName(demographics.select(*known.columns))})
        dimension = household_dimension(dimension.select("household_key"), store.read("silver", "households"))
    if active is not None:
        dimension = _with_households(store, dimension, active)
    store.write_version("gold", {"dim_household": dimension})
    return store.read("gold", "dim_household")


def household_dimension(keys: DataFrame, demographics: DataFrame) -> DataFrame:
    """The household dimension from active keys and demographics ('Unknown' when absent or null)."""
    joined = keys.join(demographics, "household_key", "left")
    return conform(
        joined.select("household_key", *[F.coalesce(F.col(c), F.lit(gold.UNKNOWN_HOUSEHOLD)).alias(c) for c in silver.HOUSEHOLD_TEXT]),
        gold.GOLD_SCHEMAS["dim_household"],
        "dim_household",
    )
