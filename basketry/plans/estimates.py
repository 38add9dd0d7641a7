"""Estimated reports for very large fact tables, with bounded error.

These trade exactness for fixed-size aggregation buffers: HyperLogLog++ sketches for
distinct counts and Greenwald-Khanna summaries for quantiles. Group counts and line
counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.build import published_warehouse
from basketry.plans.warehouse import Warehouse

# Quantiles of basket value reported by default.
BASKET_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_households_by_store_month(wh: Warehouse, rsd: float = 0.02) -> DataFrame:
    """Per store and month: exact lines and an estimate of distinct households (about rsd standard error)."""
    return wh.sales.groupBy(
        "store_id", F.year("date_key").alias("year"), F.month("date_key").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("household_key", rsd).cast("double").alias("households_est"),
    ).select("store_id", F.col("year").cast("int"), F.col("month").cast("int"), "lines", "households_est")


def approx_basket_value_quantiles(wh: Warehouse, qs=BASKET_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Quantiles of basket value (exact sum of its lines) with rank error at most 1/accuracy.

    Basket values are a partial-then-final aggregate by basket; the quantile summary
    then merges fixed-size sketches from every task.
    """
    baskets = wh.sales.groupBy("basket_id").agg(F.sum("sales_value").alias("value"))
    summary = baskets.agg(
        F.count(F.lit(1)).alias("baskets"),
        F.percentile_approx(F.col("value").cast("double"), list(qs), accuracy).alias("est"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("est").alias("v"))
    return summary.select("baskets", F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), "baskets", F.col("p.v").alias("value_est")
    )


def approx_top_products(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales lines, with their line counts.

    Counting per product is a partial aggregate, so the shuffle carries one row per
    product per task; the threshold is a scalar subquery over the same scan. The counts
    are exact, which is within any estimate's error bound.
    """
    lines = wh.sales.select("product_id")
    total = lines.agg(F.count(F.lit(1))).scalar()
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_product.where(F.col("n") >= total * F.lit(share)).select(
        "product_id", F.col("n").cast("double").alias("lines_est")
    ).orderBy(F.desc("lines_est"), "product_id")


def run_approx_households_by_store_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated shopping households per store and month."""
    return approx_households_by_store_month(published_warehouse(spark, feed_dir))


def run_approx_basket_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated quantiles of basket value."""
    return approx_basket_value_quantiles(published_warehouse(spark, feed_dir))


def run_approx_top_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products making up at least one percent of sales lines."""
    return approx_top_products(published_warehouse(spark, feed_dir))
