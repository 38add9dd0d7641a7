"""Revenue reports over the gold model.

Revenue is always the exact decimal sum of ``sales_value``. Each report first reduces
the sales fact to the grain of the dimension it joins (product, household, store,
month); partial aggregation in every task keeps the shuffle to distinct keys, and
the reduced side is small enough for adaptive execution to broadcast the join.
Top-k reports sort with ``orderBy().limit()``, which Spark runs as a per-task top-k
followed by a bounded merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.plans.build import published_warehouse
from basketry.plans.gold import DIM_PRODUCT_DUCKDB_CTE, FACT_SALES_DUCKDB_CTE
from basketry.plans.warehouse import Warehouse

REVENUE = "decimal(22,2)"


def month_name(year: Column, month: Column) -> Column:
    """English three-letter month name ('Jan' .. 'Dec') of a year and month."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMM")


def revenue_sum(col: str = "sales_value") -> Column:
    """Exact revenue: the decimal sum of a money column, as decimal(22,2)."""
    return F.sum(col).cast(REVENUE)


# ---------------------------------------------------------------------------
# Revenue by department and month

def revenue_by_department_month(wh: Warehouse, limit: int | None = 30) -> DataFrame:
    """Revenue per (department, year, month), highest first; ties by department, year, month.

    The month number groups but is not output.
    """
    by_product = wh.sales.groupBy(
        "product_id", F.year("date_key").alias("year"), F.month("date_key").alias("month")
    ).agg(F.sum("sales_value").alias("revenue"))
    joined = by_product.join(wh.dim_product.select("product_id", "department"), "product_id")
    grouped = joined.groupBy("department", "year", "month").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    ordered = grouped.orderBy(F.desc("revenue"), "department", "year", "month")
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("department", "year", month_name(F.col("year"), F.col("month")).alias("month_name"), "revenue")


def run_revenue_by_department_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The thirty largest department-month revenues of the feeds in ``feed_dir``."""
    return revenue_by_department_month(published_warehouse(spark, feed_dir))


# ---------------------------------------------------------------------------
# Top commodities per department

def top_commodities(wh: Warehouse, per_department: int = 5, limit: int | None = 30) -> DataFrame:
    """Commodities ranked within their department by revenue, rank <= per_department (ties kept).

    Rows are ordered by the department's whole revenue, then department, rank and commodity.
    The window partitions by department over one row per commodity, a bounded set.
    """
    by_product = wh.sales.groupBy("product_id").agg(F.sum("sales_value").alias("revenue"))
    joined = by_product.join(wh.dim_product.select("product_id", "department", "commodity_desc"), "product_id")
    per_commodity = joined.groupBy("department", "commodity_desc").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    dept = Window.partitionBy("department")
    ranked = per_commodity.select(
        "department",
        "commodity_desc",
        "revenue",
        F.rank().over(dept.orderBy(F.desc("revenue"))).alias("rank"),
        F.sum("revenue").over(dept).alias("department_revenue"),
    ).where(F.col("rank") <= per_department)
    ordered = ranked.orderBy(F.desc("department_revenue"), "department", "rank", "commodity_desc")
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.select("department", "commodity_desc", "revenue", F.col("rank").cast("int").alias("rank"))


def run_top_commodities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The first thirty rows of the top-five commodities per department."""
    return top_commodities(published_warehouse(spark, feed_dir))


# ---------------------------------------------------------------------------
# Month over month

def revenue_month_over_month(wh: Warehouse) -> DataFrame:
    """Monthly revenue with change and percent change against the previous month present.

    The window has no partition key but runs over one row per month after aggregation.
    """
    monthly = wh.sales.groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month")).agg(
        revenue_sum().alias("revenue")
    )
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    with_prev = monthly.withColumn("previous", prev)
    pct = F.round((F.col("revenue") - F.col("previous")) * F.lit(100) / F.nullif(F.col("previous"), F.lit(0)), 1)
    return with_prev.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_name(F.col("year"), F.col("month")).alias("month_name"),
        "revenue",
        (F.col("revenue") - F.col("previous")).cast(REVENUE).alias("mom_change"),
        pct.cast("double").alias("mom_pct"),
    ).orderBy("year", "month")


def run_revenue_month_over_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly revenue trend with month-over-month change."""
    return revenue_month_over_month(published_warehouse(spark, feed_dir))


# ---------------------------------------------------------------------------
# Largest lines

def _nth_largest(df: DataFrame, col: str, n: int) -> Column:
    """Scalar subquery: the n-th largest value of ``col`` (the smallest of the top n)."""
    return df.select(col).orderBy(F.desc(col)).limit(n).agg(F.min(col)).scalar()


def _nth_smallest(df: DataFrame, col: str, n: int) -> Column:
    return df.select(col).orderBy(F.asc(col)).limit(n).agg(F.max(col)).scalar()


def top_sales_lines(wh: Warehouse, limit: int = 30) -> DataFrame:
    """The largest sales lines described through the product and household dimensions.

    Only lines at or above the ``limit``-th largest value are joined to the dimensions,
    so the joins touch a handful of rows instead of the whole fact. Date and store are
    the line's own keys. Ties are broken by
    the remaining output columns, ascending, nulls last.
    """
    lines = wh.sales.select("date_key", "product_id", "store_id", "household_key", "quantity", "sales_value")
    candidates = lines.where(F.col("sales_value") >= _nth_largest(lines, "sales_value", limit))
    # Every line's date, store and household are in their dimensions by construction (and
    # by validation once published); only the product join can drop a line.
    joined = candidates.join(wh.dim_product.select("product_id", "department", "commodity_desc"), "product_id").join(
        wh.household_attributes("income_desc"), "household_key", "left"
    )
    cols = ["date_key", "department", "commodity_desc", "store_id", "income_desc", "quantity"]
    ordered = joined.orderBy(F.desc_nulls_first("sales_value"), *[F.asc_nulls_last(c) for c in cols]).limit(limit)
    return ordered.select(*cols, "sales_value")


def run_top_sales_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The thirty largest sales lines with their dimension attributes."""
    return top_sales_lines(published_warehouse(spark, feed_dir))


def redemption_detail(wh: Warehouse, limit: int = 30) -> DataFrame:
    """The earliest redemptions with campaign type, run window and household demographics.

    The campaign window is shown, not used as a filter. Ties on the date are broken by
    the remaining output columns in order, ascending, nulls last.
    """
    red = wh.redemptions.select("household_key", "coupon_upc", "campaign", "date_key")
    candidates = red.where(F.col("date_key") <= _nth_smallest(red, "date_key", limit))
    # Dates, coupons and households of redemptions are in their dimensions by construction.
    joined = candidates.join(wh.dim_campaign, "campaign").join(
        wh.household_attributes("age_desc", "income_desc", "household_size_desc"), "household_key", "left"
    )
    out = joined.select(
        "household_key",
        F.col("date_key").alias("redeemed_on"),
        "campaign_type",
        F.col("start_date").alias("campaign_start"),
        F.col("end_date").alias("campaign_end"),
        "coupon_upc",
        "age_desc",
        "income_desc",
        "household_size_desc",
    )
    rest = [c for c in out.columns if c != "redeemed_on"]
    return out.orderBy(F.asc_nulls_last("redeemed_on"), *[F.asc_nulls_last(c) for c in rest]).limit(limit)


def run_redemption_detail(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The thirty earliest redemptions with campaign and household details."""
    return redemption_detail(published_warehouse(spark, feed_dir))


# ---------------------------------------------------------------------------
# Single day

def single_day_revenue_from(fact: DataFrame, day: str = "2012-10-15", month_col: str | None = "year_month") -> DataFrame:
    """Revenue on one date; one row, null when the date has no lines.

    With ``month_col`` the fact is the month-partitioned layout and the month filter
    prunes every other month's files before any row is read.
    """
    d = F.lit(day).cast("date")
    cond = F.col("date_key") == d
    if month_col:
        cond = (F.col(month_col) == F.date_format(d, "yyyy-MM")) & cond
    return fact.where(cond).agg(revenue_sum().alias("revenue"))


# DuckDB check SQL: the thirty largest department-month revenues from the raw feeds.
REVENUE_BY_DEPARTMENT_MONTH_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE}, {DIM_PRODUCT_DUCKDB_CTE}
SELECT department, CAST(year(date_key) AS INTEGER) AS year, strftime(min(date_key), '%b') AS month_name,
       CAST(sum(sales_value) AS DECIMAL(22,2)) AS revenue
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY department, year(date_key), month(date_key)
ORDER BY revenue DESC, department, year(date_key), month(date_key)
LIMIT 30"""
