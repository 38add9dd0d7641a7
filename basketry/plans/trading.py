"""Trading reports: store weeks, returns and how soon commodities are bought again.

Each report first reduces the sales fact to the grain it needs, so that hot stores and
staple products are collapsed before rows are shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.cleaning import UNKNOWN
from basketry.plans.analytics import REVENUE
from basketry.plans.build import published_warehouse
from basketry.plans.gold import FACT_SALES_DUCKDB_CTE
from basketry.plans.measures import _ratio
from basketry.plans.warehouse import Warehouse


def store_week_basket_trend(wh: Warehouse) -> DataFrame:
    """Days, baskets, revenue and units per store and week.

    All lines of a date belong to the week that ``dim_date`` gives it. A basket with
    lines in several stores or weeks counts in each.
    """
    visits = wh.sales.groupBy("store_id", "date_key", "basket_id").agg(
        F.sum("sales_value").alias("revenue"), F.sum("quantity").alias("units")
    )
    per_week = visits.join(wh.dim_date.select("date_key", "week_no"), "date_key").groupBy("store_id", "week_no").agg(
        F.count_distinct("date_key").cast("int").alias("days"),
        F.count_distinct("basket_id").alias("baskets"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
    )
    return per_week.select(
        "store_id", F.col("week_no").cast("int"), "days", "baskets", "revenue",
        _ratio(F.col("revenue"), F.col("baskets")).alias("revenue_per_basket"), "units",
    ).orderBy("store_id", "week_no")


def product_return_rates(wh: Warehouse) -> DataFrame:
    """Units and revenue sold and returned per department and commodity; a negative quantity is a return."""
    returned = F.col("quantity") < 0

    def total(column: str, condition, sign: int = 1):
        return F.sum(F.when(condition, F.col(column) * sign).otherwise(0))

    kept = F.coalesce(~returned, F.lit(True))
    per_product = wh.sales.groupBy("product_id").agg(
        total("quantity", kept).alias("units_sold"),
        total("quantity", returned, -1).alias("units_returned"),
        total("sales_value", kept).alias("revenue_sold"),
        total("sales_value", returned, -1).alias("revenue_returned"),
    )
    products = wh.dim_product.select("product_id", "department", "commodity_desc")
    sums = per_product.join(products, "product_id").groupBy("department", "commodity_desc").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("units_sold", "units_returned")],
        *[F.sum(c).cast(REVENUE).alias(c) for c in ("revenue_sold", "revenue_returned")],
    )
    return sums.select(
        "department", "commodity_desc", "units_sold", "units_returned",
        _ratio(F.col("units_returned"), F.col("units_sold")).alias("unit_return_rate"),
        "revenue_sold", "revenue_returned",
        _ratio(F.col("revenue_returned"), F.col("revenue_sold")).alias("revenue_return_rate"),
    ).orderBy("department", "commodity_desc")


def commodity_repurchase_cycle(wh: Warehouse) -> DataFrame:
    """Median days between a household's successive purchase days of each commodity.

    Gaps are counted per commodity and length before the median is taken, so a commodity
    brings at most one row per possible gap to its task, however often it is bought.
    """
    commodities = wh.dim_product.where(F.col("commodity_desc") != UNKNOWN).select("product_id", "commodity_desc")
    bought = wh.sales.where(F.col("quantity") > 0).select("household_key", "product_id", "date_key").join(commodities, "product_id")
    history = Window.partitionBy("household_key", "commodity_desc").orderBy("date_key")
    # A further line of the same day follows the day's first line at once, with no gap.
    steps = bought.select(
        "commodity_desc",
        F.datediff("date_key", F.lag("date_key").over(history)).alias("gap"),
        (F.dense_rank().over(history) == 2).alias("second"),
    ).where("gap IS NULL OR gap > 0")
    lengths = steps.groupBy("commodity_desc", "gap").agg(F.count(F.lit(1)).alias("n"), F.count_if("second").alias("seconds"))
    first = F.col("gap").isNull()
    return lengths.groupBy("commodity_desc").agg(
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("buyers"),
        F.sum("seconds").alias("repeat_buyers"),
        F.sum(F.when(first, 0).otherwise(F.col("n"))).alias("gaps"),
        F.percentile("gap", 0.5, F.col("n")).alias("median_gap_days"),
    ).orderBy("commodity_desc")


def run_store_week_basket_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Baskets, revenue and units per store and week."""
    return store_week_basket_trend(published_warehouse(spark, feed_dir))


def run_product_return_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return rates per department and commodity."""
    return product_return_rates(published_warehouse(spark, feed_dir))


def run_commodity_repurchase_cycle(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days until households buy each commodity again."""
    return commodity_repurchase_cycle(published_warehouse(spark, feed_dir))


# DuckDB check SQL: baskets, revenue and units per store and calendar week.
STORE_WEEK_BASKET_TREND_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE},
weeks AS (SELECT date_key, min(week_no) AS week FROM fact_sales GROUP BY date_key)
SELECT store_id, CAST(week AS INTEGER) AS week_no, CAST(count(DISTINCT date_key) AS INTEGER) AS days,
       count(DISTINCT basket_id) AS baskets, CAST(sum(sales_value) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(sales_value) AS DOUBLE) / count(DISTINCT basket_id) AS revenue_per_basket,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales JOIN weeks USING (date_key) GROUP BY store_id, week ORDER BY store_id, week"""
