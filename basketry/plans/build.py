"""Build jobs: land bronze, rebuild silver, rebuild and publish gold, lay out the fact.

Every job writes a whole new version of its layer through ``LayerStore`` and publishes
it only after it is complete (and, for gold, validated). A failed run therefore leaves
the previous version readable, and a rerun on the same feeds yields the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.operators.checks import union_all
from basketry.plans import gold, silver
from basketry.plans.uploads import MONTH_PARTITION, current_deliveries, month_of, read_deliveries
from basketry.plans.validation import ModelInvalid, assert_valid, conform_schema_report
from basketry.plans.warehouse import Warehouse
from basketry.session import configure, run_date, work_root
from basketry.sources.bronze import land_bronze
from basketry.sources.feeds import FEED_COLUMNS
from basketry.sources.store import LayerStore


_log = logging.getLogger("basketry")


def store_for(spark: SparkSession, feed_dir: str) -> LayerStore:
    """The warehouse store that belongs to a feed folder."""
    return LayerStore(configure(spark), work_root(spark, feed_dir))


def _rows(spark: SparkSession, data: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


# ---------------------------------------------------------------------------
# Bronze

def bronze_load(store: LayerStore, feed_dir: str, loaded_at: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land the seven feeds as a new bronze version; one row per table with rows landed."""
    _, counts = land_bronze(store, feed_dir, loaded_at or run_date(), fmt)
    return _rows(store.spark, sorted(counts.items()), "table_name string, rows bigint")


def run_bronze_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land the feeds of ``feed_dir`` in its warehouse and report rows per bronze table."""
    return bronze_load(store_for(spark, feed_dir), feed_dir)


def landed_columns(store: LayerStore) -> DataFrame:
    """Rows, empty and distinct values and characters of every feed column in bronze.

    Comparing it with the same figures of the files shows whether landing altered a value.
    Equal values are counted together first, so the lengths of repeated ones are added up
    without moving their rows.
    """
    reports = []
    for feed, columns in FEED_COLUMNS.items():
        values = store.read("bronze", feed.lower()).select(*columns).unpivot([], columns, "column_name", "value")
        counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        reports.append(counted.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empty_values"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("characters"),
        ).select(F.lit(feed.lower()).alias("table_name"), "*"))
    return union_all(reports).orderBy("table_name", "column_name")


# ---------------------------------------------------------------------------
# Silver

def silver_build(store: LayerStore, processed_at: str | None = None) -> DataFrame:
    """Rebuild all seven silver tables from the published bronze layer.

    One ``_processed_at`` stamps every table. Rows read are observed on the bronze scan
    and rows written on the write, in the same job. A failed cast aborts the run before
    the new version is published.
    """
    stamp = processed_at or run_date()
    spark = store.spark
    tables: dict[str, DataFrame] = {}
    observed_in: dict[str, Observation] = {}
    for feed, table in silver.SILVER_TABLES.items():
        obs = Observation(f"silver_in_{table}")
        bronze = store.read("bronze", feed).observe(obs, F.count(F.lit(1)).alias("rows"))
        kwargs = {"anchor": silver.DAY_ONE} if feed in ("transaction_data", "campaign_desc", "coupon_redempt") else {}
        tables[table] = silver.CLEANERS[feed](bronze, stamp, **kwargs)
        observed_in[table] = obs
    _, counts = store.write_version("silver", tables)
    rows = []
    for table in tables:
        rows_in = int(observed_in[table].get["rows"])
        rows.append((table, rows_in, counts[table], rows_in - counts[table]))
    return _rows(spark, rows, "table_name string, rows_in bigint, rows_out bigint, dropped bigint")


def run_silver_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land the feeds, then rebuild silver from that bronze; one row per silver table."""
    store = store_for(spark, feed_dir)
    stamp = run_date()
    bronze_load(store, feed_dir, stamp)
    return silver_build(store, stamp)


# ---------------------------------------------------------------------------
# Gold

def gold_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The ten gold tables, in dependency-free order."""
    return {name: wh.gold_table(name) for name in gold.GOLD_TABLES}


def gold_build(store: LayerStore) -> DataFrame:
    """Rebuild the ten gold tables from published silver, validate, then publish all at once.

    Validation reads the written tables: unique non-null primary keys, filled non-null
    columns and resolvable foreign keys, and as many facts as silver rows. Any violation
    (or an overflowing cast during the write) raises and the previous gold version stays
    current. What was written stays as a candidate for the checks to read.
    """
    spark = store.spark
    wh = Warehouse(spark, lambda name: store.read("bronze", name), silver_reader=lambda t: store.read("silver", t))

    kept = {"fact_sales": wh.transactions, "fact_coupon_redemption": wh.coupon_redempt, "dim_product": wh.products}

    def validate(version: str, counts: dict[str, int]) -> None:
        # Parquet files know their numbers of rows, so this reads no data.
        expected = {name: df.count() for name, df in kept.items()}
        wrong = {name: (counts[name], rows) for name, rows in expected.items() if counts[name] != rows}
        if wrong:
            raise ModelInvalid(f"rows written and expected differ: {wrong}")
        assert_valid(lambda t: store.read("gold", t, version))

    _, counts = store.write_version("gold", gold_tables(wh), validate=validate)
    return _rows(spark, [(t, counts[t]) for t in gold.GOLD_TABLES], "table_name string, rows bigint")


def build_all(store: LayerStore, feed_dir: str) -> DataFrame:
    """Bronze, silver and gold from the feeds, with one date on all of them."""
    stamp = run_date()
    bronze_load(store, feed_dir, stamp)
    silver_build(store, stamp)
    return gold_build(store)


def ensure_gold(store: LayerStore, feed_dir: str) -> dict[str, str]:
    """The published versions of the gold tables; all layers are built first if there are none."""
    versions = store.versions("gold")
    if not versions:
        build_all(store, feed_dir)
        versions = store.versions("gold")
    return versions


def published_warehouse(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The published model of the feeds, built first if it does not exist yet.

    Reports read typed, validated Parquet instead of parsing the raw text again; the
    gold version is fixed for the life of the returned warehouse.
    """
    store = store_for(spark, feed_dir)
    return Warehouse.from_store(spark, store, ensure_gold(store, feed_dir))


def last_built(store: LayerStore) -> Warehouse:
    """The model built last: a candidate that was refused, else the published one."""
    return Warehouse.from_store(store.spark, store, version=store.candidate("gold"))


def built_warehouse(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The model last built from the feeds, also when it was refused; built first if there is none."""
    store = store_for(spark, feed_dir)
    if store.candidate("gold") is None:
        try:
            ensure_gold(store, feed_dir)
        except ModelInvalid as refused:
            _log.warning("%s", refused)
    return last_built(store)


def run_gold_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh bronze and silver from the feeds, then rebuild and publish gold."""
    return build_all(store_for(spark, feed_dir), feed_dir)


def run_conform_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Declared against written types of every gold column, from the published model."""
    return conform_schema_report(published_warehouse(spark, feed_dir).gold_table)


# ---------------------------------------------------------------------------
# Date layout of the sales fact

def date_layout(store: LayerStore, fact_sales: DataFrame) -> DataFrame:
    """Write the sales fact as one partition folder per month, ordered by date within.

    Rows are range-partitioned on (month, date, sale_id) so a hot month or day is split
    over several tasks and files, and each file covers a narrow date range, which keeps
    row-group statistics selective. A filter on the month column prunes other months'
    folders; a date filter then skips row groups by statistics.
    """
    laid = fact_sales.withColumn(MONTH_PARTITION, month_of("date_key"))
    laid = laid.repartitionByRange(MONTH_PARTITION, "date_key", "sale_id").sortWithinPartitions(
        MONTH_PARTITION, "date_key", "sale_id"
    )
    store.write_version("layout", {"fact_sales": laid}, partition_by={"fact_sales": [MONTH_PARTITION]})
    written = read_layout(store)
    return written.groupBy(MONTH_PARTITION).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date")
    ).orderBy(MONTH_PARTITION)


def read_layout(store: LayerStore) -> DataFrame:
    """The month-partitioned sales fact, with the month column read as text.

    Uploads merged since are partitioned by month as they arrive and are read beside it.
    """
    schema = gold.GOLD_SCHEMAS["fact_sales"] + f", {MONTH_PARTITION} string"
    layout = store.versions("layout")["fact_sales"]
    laid = store.spark.read.schema(schema).parquet(store.table_path("layout", "fact_sales", layout))
    since = [delivery for delivery, lines in current_deliveries(store, store.versions("gold")).values() if lines]
    return laid.unionByName(read_deliveries(store, since)) if since else laid


def run_date_layout(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lay out the published sales fact by month and report rows and dates per month."""
    store = store_for(spark, feed_dir)
    return date_layout(store, store.read("gold", "fact_sales", ensure_gold(store, feed_dir)["fact_sales"]))


def ensure_layout(store: LayerStore, feed_dir: str) -> None:
    """Write the date layout unless the published one is newer than the last rebuild of the sales fact."""
    rebuilt = ensure_gold(store, feed_dir)["fact_sales"]
    layout = store.current_version("layout")
    if layout is None or layout < rebuilt:
        date_layout(store, store.read("gold", "fact_sales", rebuilt))


def single_day_revenue(store: LayerStore, day: str = "2012-10-15") -> DataFrame:
    """Revenue on ``day`` from the date layout, reading only that month's folder."""
    from basketry.plans.analytics import single_day_revenue_from

    return single_day_revenue_from(read_layout(store), day, MONTH_PARTITION)


def run_single_day_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue on 2012-10-15 read from the month-partitioned fact of the feeds."""
    store = store_for(spark, feed_dir)
    ensure_layout(store, feed_dir)
    return single_day_revenue(store)


# ---------------------------------------------------------------------------
# Single silver tables

def silver_table_job(store: LayerStore, wh: Warehouse, feed: str, processed_at: str) -> DataFrame:
    """Clean one bronze feed, publish its silver table and return the table as written.

    Rows read and written are observed during the write; the number of rows a cleaning
    rule removed is logged.
    """
    table = silver.SILVER_TABLES[feed]
    obs = Observation(f"silver_only_in_{table}")
    bronze = wh.bronze(feed).observe(obs, F.count(F.lit(1)).alias("rows"))
    kwargs = {"anchor": wh.anchor} if feed in ("transaction_data", "campaign_desc", "coupon_redempt") else {}
    version, counts = store.write_version("silver", {table: silver.CLEANERS[feed](bronze, processed_at, **kwargs)})
    dropped = int(obs.get["rows"]) - counts[table]
    _log.info("silver %s: %d rows written, %d dropped", table, counts[table], dropped)
    return store.read("silver", table, version)


def _silver_job(feed: str):
    def run(spark: SparkSession, feed_dir: str) -> DataFrame:
        stamp = run_date()
        return silver_table_job(store_for(spark, feed_dir), Warehouse.from_feeds(spark, feed_dir, loaded_at=stamp), feed, stamp)
    return run


def run_silver_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the basket-line feed into the silver transactions table."""
    return _silver_job("transaction_data")(spark, feed_dir)


def run_silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the catalogue into the silver products table."""
    return _silver_job("product")(spark, feed_dir)


def run_silver_households(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the demographics into the silver households table."""
    return _silver_job("hh_demographic")(spark, feed_dir)


def run_silver_campaign_desc(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the campaign descriptions into the silver campaign_desc table."""
    return _silver_job("campaign_desc")(spark, feed_dir)


def run_silver_campaign_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the enrolments into the silver campaign_table table."""
    return _silver_job("campaign_table")(spark, feed_dir)


def run_silver_coupon(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the coupon list into the silver coupon table, dropping identical rows."""
    return _silver_job("coupon")(spark, feed_dir)


def run_silver_coupon_redempt(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the redemptions into the silver coupon_redempt table."""
    return _silver_job("coupon_redempt")(spark, feed_dir)


# ---------------------------------------------------------------------------
# Single gold tables, derived from the feeds

def _gold_table(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    return Warehouse.from_feeds(spark, feed_dir).gold_table(table)


def run_dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar dimension of dates seen in sales or redemptions."""
    return _gold_table(spark, feed_dir, "dim_date")


def run_dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension of the cleaned catalogue."""
    return _gold_table(spark, feed_dir, "dim_product")


def run_dim_household(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Household dimension of active households."""
    return _gold_table(spark, feed_dir, "dim_household")


def run_dim_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store dimension of stores with kept sales."""
    return _gold_table(spark, feed_dir, "dim_store")


def run_dim_campaign(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Campaign dimension."""
    return _gold_table(spark, feed_dir, "dim_campaign")


def run_dim_coupon(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Coupon dimension of issued or redeemed coupons."""
    return _gold_table(spark, feed_dir, "dim_coupon")


def run_fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales fact with surrogate sale ids."""
    return _gold_table(spark, feed_dir, "fact_sales")


def run_fact_coupon_redemption(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redemption fact with surrogate ids."""
    return _gold_table(spark, feed_dir, "fact_coupon_redemption")


def run_bridge_campaign_household(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Enrolment bridge with surrogate ids."""
    return _gold_table(spark, feed_dir, "bridge_campaign_household")


def run_bridge_coupon_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Coupon-product bridge with surrogate ids."""
    return _gold_table(spark, feed_dir, "bridge_coupon_product")
