"""Data-quality checks across the layers: defects found raw and resolved after cleaning.

Bronze checks read the landed text, silver checks the cleaned tables and the gold
report the published model. Checks on one table are fused into a single aggregate, so
each table is scanned once however many checks it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.cleaning import UNKNOWN, is_blank_spaces
from basketry.operators.checks import union_all
from basketry.plans import silver
from basketry.plans.build import bronze_load, built_warehouse, ensure_gold, gold_build, silver_build, store_for
from basketry.plans.warehouse import Warehouse
from basketry.session import run_date
from basketry.sources.feeds import FEED_COLUMNS


# ---------------------------------------------------------------------------
# Bronze

def dq_bronze_duplicates(bronze_coupon: DataFrame) -> DataFrame:
    """Raw coupon rows, distinct text triples (nulls included, compared exactly) and surplus rows."""
    triple = F.struct("COUPON_UPC", "PRODUCT_ID", "CAMPAIGN")
    per_triple = bronze_coupon.groupBy(triple.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    return per_triple.agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def dq_bronze_positive_discount(bronze_transactions: DataFrame) -> DataFrame:
    """Raw retail discounts above zero, and the largest of them as an exact decimal.

    Values too small for the decimal's 18 places still count as above zero.
    """
    positive = F.col("RETAIL_DISC").try_cast("double") > 0
    return bronze_transactions.agg(
        F.count_if(positive).alias("positive_rows"),
        F.max(F.when(positive, F.col("RETAIL_DISC").try_cast("decimal(38,18)"))).alias("max_retail_disc"),
    )


def dq_bronze_blanks(bronze_product: DataFrame) -> DataFrame:
    """Catalogue values that are empty once U+0020 spaces are stripped (tabs and nulls are not)."""
    return bronze_product.agg(
        F.count_if(is_blank_spaces("DEPARTMENT")).alias("blank_department"),
        F.count_if(is_blank_spaces("COMMODITY_DESC")).alias("blank_commodity"),
        F.count_if(is_blank_spaces("SUB_COMMODITY_DESC")).alias("blank_sub_commodity"),
        F.count_if(is_blank_spaces("CURR_SIZE_OF_PRODUCT")).alias("blank_size"),
    )


# ---------------------------------------------------------------------------
# Silver

def dq_silver_duplicates(silver_coupon: DataFrame) -> DataFrame:
    """Cleaned coupon rows minus distinct (coupon_upc, product_id, campaign); 0 when cleaning worked."""
    per_triple = silver_coupon.groupBy("coupon_upc", "product_id", "campaign").agg(F.count(F.lit(1)).alias("n"))
    return per_triple.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"))


def dq_silver_unknowns(silver_products: DataFrame) -> DataFrame:
    """Cleaned products whose department or size was filled as UNKNOWN."""
    return silver_products.agg(
        F.count_if(F.col("department") == UNKNOWN).alias("unknown_department"),
        F.count_if(F.col("curr_size_of_product") == UNKNOWN).alias("unknown_size"),
    )


def dq_silver_positive_discount(silver_transactions: DataFrame) -> DataFrame:
    """Cleaned lines that still carry a positive retail discount; 0 expected."""
    return silver_transactions.agg(F.count_if(F.col("retail_disc") > 0).alias("positive_rows"))


# ---------------------------------------------------------------------------
# Gold

def _orphans(child: DataFrame, key: str, parent: DataFrame, check: str) -> DataFrame:
    """Rows of ``child`` whose key is null or not in the parent, from one row per key with its count."""
    used = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return used.join(parent.select(key), key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(check))


def dq_gold_report(wh: Warehouse) -> DataFrame:
    """The eleven gold integrity checks with issue counts, most issues first.

    Fact rows are counted per key before their keys are looked up, so a busy store or
    product costs the join one row.
    """
    sales_counts = wh.sales.agg(
        F.count_if(F.col("sales_value") < 0).alias("negative_sales"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("retail_disc") > 0).alias("positive_retail_disc"),
    )
    references = [
        _orphans(wh.sales, "product_id", wh.dim_product, "orphan_product_fk"),
        _orphans(wh.sales, "household_key", wh.dim_household, "orphan_household_fk"),
        _orphans(wh.sales, "store_id", wh.dim_store, "orphan_store_fk"),
        _orphans(wh.sales, "date_key", wh.dim_date, "orphan_date_fk"),
        _orphans(wh.redemptions, "coupon_upc", wh.dim_coupon, "orphan_redemption_coupon_fk"),
        _orphans(wh.redemptions, "campaign", wh.dim_campaign, "orphan_redemption_campaign_fk"),
        _orphans(wh.coupon_products, "product_id", wh.dim_product, "orphan_couponproduct_product_fk"),
    ]
    product_counts = wh.dim_product.agg(F.count_if(F.col("department") == UNKNOWN).alias("unknown_dept_products"))

    def long(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "check_name", "issues")

    report = union_all(map(long, [sales_counts, *references, product_counts]))
    return report.select("check_name", F.col("issues").cast("bigint")).orderBy(F.desc("issues"), "check_name")


def write_gold_report(store, wh: Warehouse) -> DataFrame:
    """Compute the gold integrity report, write it as a report table and return it."""
    store.write_version("reports", {"dq_gold_report": dq_gold_report(wh)})
    return store.read("reports", "dq_gold_report").orderBy(F.desc("issues"), "check_name")


# ---------------------------------------------------------------------------
# Combined report

def quality_report(wh: Warehouse) -> DataFrame:
    """All checks in one table: bronze defects, their silver resolution and gold integrity."""
    def long(df: DataFrame, layer: str, names: dict[str, str]) -> DataFrame:
        renamed = df.select(*[F.col(src).cast("bigint").alias(dst) for src, dst in names.items()])
        return renamed.unpivot([], list(names.values()), "check_name", "issues").select(
            F.lit(layer).alias("layer"), "check_name", "issues"
        )

    parts = [
        long(dq_bronze_duplicates(wh.bronze("coupon")), "bronze", {"duplicate_rows": "coupon_duplicate_rows"}),
        long(dq_bronze_positive_discount(wh.bronze("transaction_data")), "bronze", {"positive_rows": "positive_retail_disc"}),
        long(
            dq_bronze_blanks(wh.bronze("product")),
            "bronze",
            {c: c for c in ["blank_department", "blank_commodity", "blank_sub_commodity", "blank_size"]},
        ),
        long(dq_silver_duplicates(wh.coupon), "silver", {"duplicate_rows": "coupon_duplicate_rows"}),
        long(dq_silver_unknowns(wh.products), "silver", {"unknown_department": "unknown_department", "unknown_size": "unknown_size"}),
        long(dq_silver_positive_discount(wh.transactions), "silver", {"positive_rows": "positive_retail_disc"}),
        dq_gold_report(wh).select(F.lit("gold").alias("layer"), "check_name", "issues"),
    ]
    return union_all(parts)


# ---------------------------------------------------------------------------
# Load audit and catalog

def load_audit(wh: Warehouse) -> DataFrame:
    """Rows removed by each row-dropping cleaning rule, so bronze = silver + dropped."""
    typed = silver.typed_transactions(silver.restamp_lineage(wh.bronze("transaction_data"), wh.processed_at), wh.anchor)
    tx = typed.agg(F.count(F.lit(1)).alias("before"), F.count_if(silver.is_non_sale(typed)).alias("dropped")).select(
        F.lit("transactions").alias("table_name"), F.lit("non_sale_line").alias("rule"), "before", "dropped"
    )
    coupons = silver.typed_coupon(wh.bronze("coupon"), wh.processed_at)
    per_row = coupons.groupBy("coupon_upc", "product_id", "campaign").agg(F.count(F.lit(1)).alias("n"))
    cp = per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("before"), (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).alias("dropped")).select(
        F.lit("coupon").alias("table_name"), F.lit("duplicate_row").alias("rule"), "before", "dropped"
    )
    return tx.unionByName(cp).select(
        "table_name",
        "rule",
        F.col("before").cast("bigint").alias("rows_before"),
        F.col("dropped").cast("bigint").alias("rows_dropped"),
        (F.col("before") - F.col("dropped")).cast("bigint").alias("rows_after"),
    )


def column_catalog(spark: SparkSession, bronze: dict[str, DataFrame], silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of every bronze and silver table with its stored name and type."""
    rows = []
    for layer, tables in (("bronze", bronze), ("silver", silver_tables)):
        for table, df in tables.items():
            for field in df.schema.fields:
                rows.append((layer, table, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "layer string, table_name string, column_name string, data_type string")


# ---------------------------------------------------------------------------
# Entry points over a feed folder

def _wh(spark: SparkSession, feed_dir: str) -> Warehouse:
    return Warehouse.from_feeds(spark, feed_dir)


def run_dq_bronze_duplicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw coupon duplicates before cleaning."""
    return dq_bronze_duplicates(_wh(spark, feed_dir).bronze("coupon"))


def run_dq_bronze_positive_discount(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Positive raw retail discounts before rounding."""
    return dq_bronze_positive_discount(_wh(spark, feed_dir).bronze("transaction_data"))


def run_dq_bronze_blanks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Blank catalogue descriptors before cleaning."""
    return dq_bronze_blanks(_wh(spark, feed_dir).bronze("product"))


def run_dq_silver_duplicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Duplicate coupon triples left after cleaning."""
    return dq_silver_duplicates(_wh(spark, feed_dir).coupon)


def run_dq_silver_unknowns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products filled as UNKNOWN by cleaning."""
    return dq_silver_unknowns(_wh(spark, feed_dir).products)


def run_dq_silver_positive_discount(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Positive retail discounts left after cleaning."""
    return dq_silver_positive_discount(_wh(spark, feed_dir).transactions)


def run_dq_gold_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gold integrity report over the model last built, published or refused, written as a report table."""
    return write_gold_report(store_for(spark, feed_dir), built_warehouse(spark, feed_dir))


def run_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bronze, silver and gold quality checks in one report, over the model last built, published or refused."""
    return quality_report(built_warehouse(spark, feed_dir))


def run_load_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows dropped per cleaning rule."""
    return load_audit(_wh(spark, feed_dir))


def run_column_catalog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Columns and types of the published bronze and silver tables, as stored."""
    store = store_for(spark, feed_dir)
    ensure_gold(store, feed_dir)
    bronze = {name: store.read("bronze", name.lower()) for name in FEED_COLUMNS}
    silver_tables = {t: store.read("silver", t) for t in silver.SILVER_TABLES.values()}
    return column_catalog(spark, bronze, silver_tables)


def warehouse_refresh(store, feed_dir: str, stamp: str | None = None) -> DataFrame:
    """Bronze, silver, gold and the integrity report in order, on one run date.

    Each step starts only when the previous one succeeded; an exception stops the
    refresh with earlier layers published and later ones untouched.
    """
    spark = store.spark
    stamp = stamp or run_date()
    bronze = bronze_load(store, feed_dir, stamp).collect()
    silver_rows = silver_build(store, stamp).collect()
    gold_rows = gold_build(store).collect()
    write_gold_report(store, Warehouse.from_store(spark, store)).collect()
    rows = [("bronze", r["table_name"], r["rows"]) for r in bronze]
    rows += [("silver", r["table_name"], r["rows_out"]) for r in silver_rows]
    rows += [("gold", r["table_name"], r["rows"]) for r in gold_rows]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def run_warehouse_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The full refresh of the feeds' warehouse; one row per table written."""
    return warehouse_refresh(store_for(spark, feed_dir), feed_dir)


# DuckDB check SQL: raw coupon rows, distinct text triples and surplus rows.
DQ_BRONZE_DUPLICATES_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT (COUPON_UPC, PRODUCT_ID, CAMPAIGN)) AS distinct_rows,
       count(*) - count(DISTINCT (COUPON_UPC, PRODUCT_ID, CAMPAIGN)) AS duplicate_rows
FROM coupon"""

# DuckDB check SQL: catalogue values empty once U+0020 spaces are stripped.
DQ_BRONZE_BLANKS_SQL = """
SELECT count(*) FILTER (WHERE trim(DEPARTMENT, ' ') = '') AS blank_department,
       count(*) FILTER (WHERE trim(COMMODITY_DESC, ' ') = '') AS blank_commodity,
       count(*) FILTER (WHERE trim(SUB_COMMODITY_DESC, ' ') = '') AS blank_sub_commodity,
       count(*) FILTER (WHERE trim(CURR_SIZE_OF_PRODUCT, ' ') = '') AS blank_size
FROM product"""
