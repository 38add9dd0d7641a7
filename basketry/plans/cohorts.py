"""Household cohorts: who keeps shopping in the months after a first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.plans.analytics import REVENUE
from basketry.plans.build import published_warehouse
from basketry.plans.gold import FACT_SALES_DUCKDB_CTE
from basketry.plans.warehouse import Warehouse


def household_cohort_retention(wh: Warehouse) -> DataFrame:
    """Active households and revenue of each cohort in every month since its first purchase.

    A cohort holds the households whose first sale fell into one calendar month. The latest
    month counts only if the sales reach its last day. Sales are summed per household and
    month first, so all later steps are independent of the number of lines.
    """
    last_day = wh.sales.agg(F.max("date_key").alias("d"))
    last = last_day.select(F.trunc(F.when(F.col("d") == F.last_day("d"), F.col("d")).otherwise(F.add_months("d", -1)), "month"))
    monthly = wh.sales.groupBy("household_key", F.trunc("date_key", "month").alias("month")).agg(
        F.sum("sales_value").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("household_key"))
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_households"), F.sum("revenue").alias("revenue")
    )
    cohorts = cells.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active_households").alias("households"), last.scalar().alias("last")
    )
    # A cohort that starts after the last full month has no month to report.
    age = F.months_between("last", "cohort_month").cast("int")
    grid = cohorts.where(age >= 0).select(
        "cohort_month", "households", F.explode(F.sequence(F.lit(0), F.greatest(age, F.lit(0)))).alias("months_since")
    ).withColumn("month", F.add_months("cohort_month", F.col("months_since")))
    active = F.coalesce("active_households", F.lit(0)).cast("bigint")
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "households", active.alias("active_households"),
        (active / F.col("households")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    ).orderBy("cohort_month", "months_since")


def run_household_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Retention and revenue per cohort and month."""
    return household_cohort_retention(published_warehouse(spark, feed_dir))


# DuckDB check SQL: active households and revenue of each cohort per month.
HOUSEHOLD_COHORT_RETENTION_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE},
latest AS (
  SELECT CAST(date_trunc('month', CASE WHEN max(date_key) = last_day(max(date_key)) THEN max(date_key)
              ELSE max(date_key) - INTERVAL 1 MONTH END) AS DATE) AS last FROM fact_sales),
monthly AS (SELECT household_key, CAST(date_trunc('month', date_key) AS DATE) AS month, sum(sales_value) AS revenue
            FROM fact_sales GROUP BY ALL),
members AS (SELECT household_key, min(month) AS cohort_month FROM monthly GROUP BY ALL),
cohorts AS (SELECT cohort_month, count(*) AS households FROM members GROUP BY ALL),
grid AS (SELECT cohort_month, households, CAST(unnest(generate_series(cohort_month, last, INTERVAL 1 MONTH)) AS DATE) AS month
         FROM cohorts, latest),
cells AS (SELECT cohort_month, month, count(*) AS active, sum(revenue) AS revenue FROM monthly JOIN members USING (household_key) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, households,
       coalesce(active, 0) AS active_households, coalesce(active, 0) / households AS retention,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM grid LEFT JOIN cells USING (cohort_month, month) ORDER BY ALL"""
