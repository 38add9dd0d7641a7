"""Campaign diagnostics: redemption timing, enrolment matching and coupon-driven sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.analytics import REVENUE
from basketry.plans.build import published_warehouse
from basketry.plans.gold import FACT_SALES_DUCKDB_CTE
from basketry.plans.warehouse import Warehouse


def redemptions_outside_window(wh: Warehouse) -> DataFrame:
    """Per campaign with redemptions: all redemptions, and those before its start or after its end."""
    red = wh.redemptions.select("campaign", "date_key").join(
        wh.dim_campaign.select("campaign", "start_date", "end_date"), "campaign"
    )
    return red.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(F.col("date_key") < F.col("start_date")).alias("before_start"),
        F.count_if(F.col("date_key") > F.col("end_date")).alias("after_end"),
    ).orderBy("campaign")


def redemptions_without_enrolment(wh: Warehouse) -> DataFrame:
    """Per campaign with redemptions: redemptions whose household is not enrolled in that campaign."""
    enrolled = wh.enrolments.select("campaign", "household_key").withColumn("enrolled", F.lit(True))
    red = wh.redemptions.select("campaign", "household_key").join(enrolled, ["campaign", "household_key"], "left")
    unmatched = F.col("enrolled").isNull()
    return red.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(unmatched).alias("unmatched_rows"),
        F.count_distinct(F.when(unmatched, F.col("household_key"))).alias("unmatched_households"),
    ).orderBy("campaign")


def coupon_product_sales_in_campaign(wh: Warehouse) -> DataFrame:
    """Per campaign: sales of its coupon products to its enrolled households during its run.

    Enrolments are joined to their campaign window, then to the lines of those
    households inside the window, then semi-joined to the campaign's coupon products,
    so a line counts once per campaign however many coupons cover it. The sales side
    is first cut to products that some coupon covers. Campaigns without such sales
    appear with zeros.
    """
    campaigns = wh.dim_campaign.select("campaign", "campaign_type", "start_date", "end_date")
    covered = wh.coupon_products.select("campaign", "product_id").distinct()
    lines = wh.sales.select("household_key", "product_id", "date_key", "sales_value").join(
        covered.select("product_id").distinct(), "product_id", "left_semi"
    )
    windows = wh.enrolments.select("campaign", "household_key").join(campaigns.select("campaign", "start_date", "end_date"), "campaign")
    in_window = lines.join(windows, "household_key").where(F.col("date_key").between(F.col("start_date"), F.col("end_date")))
    counted = in_window.join(covered, ["campaign", "product_id"], "left_semi")
    per_campaign = counted.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("household_key").alias("households"),
        F.sum("sales_value").alias("revenue"),
    )
    out = campaigns.join(per_campaign, "campaign", "left")
    return out.select(
        "campaign",
        "campaign_type",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("households"), F.lit(0)).cast("bigint").alias("households"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
    ).orderBy("campaign")


def campaign_incremental_lift(wh: Warehouse) -> DataFrame:
    """Revenue of each campaign's households during its run against an equally long time just before.

    Both periods are cut to the dates that the sales cover, and the earlier revenue is
    scaled to the days left in the campaign. Sales are summed per household and day before
    they meet the enrolments.
    """
    covered = wh.sales.agg(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    first, last = covered.select("first").scalar(), covered.select("last").scalar()
    run = F.datediff("end_date", "start_date") + 1

    def days(start: Column, end: Column) -> Column:
        return F.greatest(F.lit(0), F.datediff(F.least(end, last), F.greatest(start, first)) + 1)

    campaigns = wh.dim_campaign.select("campaign", "campaign_type", "start_date", "end_date").withColumn(
        "baseline_start", F.date_sub("start_date", run)
    )
    daily = wh.sales.groupBy("household_key", "date_key").agg(F.sum("sales_value").alias("revenue"))
    enrolled = wh.enrolments.select("campaign", "household_key").join(
        campaigns.select("campaign", "baseline_start", "start_date", "end_date"), "campaign"
    )
    during = F.col("date_key") >= F.col("start_date")
    revenue = enrolled.join(daily, "household_key").where(F.col("date_key").between(F.col("baseline_start"), F.col("end_date")))
    revenue = revenue.groupBy("campaign").agg(
        F.sum(F.when(during, F.col("revenue"))).alias("campaign_revenue"),
        F.sum(F.when(~during, F.col("revenue"))).alias("baseline_revenue"),
    )
    households = wh.enrolments.groupBy("campaign").agg(F.count(F.lit(1)).alias("households"))
    sums = campaigns.join(households, "campaign", "left").join(revenue, "campaign", "left").select(
        "campaign", "campaign_type", F.coalesce("households", F.lit(0)).cast("bigint").alias("households"),
        days(F.col("start_date"), F.col("end_date")).alias("campaign_days"),
        days(F.col("baseline_start"), F.date_sub("start_date", 1)).alias("baseline_days"),
        *[F.coalesce(c, F.lit(0)).cast(REVENUE).alias(c) for c in ("campaign_revenue", "baseline_revenue")],
    )
    expected = F.col("baseline_revenue").cast("double") * F.col("campaign_days") / F.nullif("baseline_days", F.lit(0))
    gained = sums.withColumn("expected_revenue", expected).withColumn(
        "incremental_revenue", F.col("campaign_revenue").cast("double") - F.col("expected_revenue")
    )
    lift = F.when(F.col("expected_revenue") > 0, F.col("incremental_revenue") / F.col("expected_revenue"))
    return gained.withColumn("lift", lift).orderBy("campaign")


def redeemed_coupon_purchases(wh: Warehouse) -> DataFrame:
    """What each household bought on the day it redeemed a coupon, and how much of it the coupon covers.

    One row per coupon, campaign, household and day, with zeros where nothing was bought.
    The sales are first cut to households and days with a redemption and summed per basket
    and product, so a repeated redemption never counts a line twice. Days with a redemption
    are few beside the sales: they are sent to the sales, which are not exchanged for them.
    """
    day = ["household_key", "date_key"]
    redemption = ["campaign", "coupon_upc", *day]
    redeemed = wh.redemptions.groupBy(*redemption).agg(F.count(F.lit(1)).alias("redemptions"))
    bought = wh.sales.join(F.broadcast(redeemed.select(*day).distinct()), day, "left_semi").groupBy(*day, "basket_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_value").alias("revenue"), F.sum("coupon_disc").alias("discount")
    )
    covered = wh.coupon_products.select("campaign", "coupon_upc", "product_id").distinct().withColumn("covered", F.lit(True))
    matched = redeemed.join(bought, day, "left").join(covered, ["campaign", "coupon_upc", "product_id"], "left")

    def total(column: str | Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def of_covered(column: str) -> Column:
        return total(F.when(F.col("covered"), F.col(column)))

    return matched.groupBy(*redemption, "redemptions").agg(
        F.count_distinct("basket_id").alias("baskets"),
        total("revenue").cast(REVENUE).alias("day_revenue"),
        of_covered("lines").cast("bigint").alias("covered_lines"),
        of_covered("revenue").cast(REVENUE).alias("covered_revenue"),
        of_covered("discount").cast(REVENUE).alias("covered_discount"),
    ).orderBy(*redemption)


def run_redeemed_coupon_purchases(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Purchases on the day of each redemption."""
    return redeemed_coupon_purchases(published_warehouse(spark, feed_dir))


def run_campaign_incremental_lift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What each campaign added to its households' revenue."""
    return campaign_incremental_lift(published_warehouse(spark, feed_dir))


def run_redemptions_outside_window(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redemptions dated outside their campaign's run, per campaign."""
    return redemptions_outside_window(published_warehouse(spark, feed_dir))


def run_redemptions_without_enrolment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redemptions by households not enrolled in the campaign, per campaign."""
    return redemptions_without_enrolment(published_warehouse(spark, feed_dir))


def run_coupon_product_sales_in_campaign(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Coupon-product sales to enrolled households during each campaign."""
    return coupon_product_sales_in_campaign(published_warehouse(spark, feed_dir))


# DuckDB check SQL: lines of the household and day of each redemption, and those of the coupon's products.
REDEEMED_COUPON_PURCHASES_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE},
redeemed AS (
  SELECT CAST(CAMPAIGN AS INTEGER) AS campaign, CAST(COUPON_UPC AS BIGINT) AS coupon_upc,
         CAST(household_key AS BIGINT) AS household_key,
         DATE '2012-01-01' + CAST(CAST(DAY AS BIGINT) - 1 AS INTEGER) AS date_key, count(*) AS redemptions
  FROM coupon_redempt GROUP BY ALL),
covered AS (
  SELECT DISTINCT CAST(CAMPAIGN AS INTEGER) AS campaign, CAST(COUPON_UPC AS BIGINT) AS coupon_upc,
         CAST(PRODUCT_ID AS BIGINT) AS product_id, true AS covered
  FROM coupon WHERE CAST(PRODUCT_ID AS BIGINT) IN (SELECT CAST(PRODUCT_ID AS BIGINT) FROM product))
SELECT campaign, coupon_upc, household_key, date_key, redemptions, count(DISTINCT basket_id) AS baskets,
       CAST(coalesce(sum(sales_value), 0) AS DECIMAL(22,2)) AS day_revenue, count(covered) AS covered_lines,
       CAST(coalesce(sum(sales_value) FILTER (covered), 0) AS DECIMAL(22,2)) AS covered_revenue,
       CAST(coalesce(sum(coupon_disc) FILTER (covered), 0) AS DECIMAL(22,2)) AS covered_discount
FROM redeemed LEFT JOIN fact_sales USING (household_key, date_key) LEFT JOIN covered USING (campaign, coupon_upc, product_id)
GROUP BY campaign, coupon_upc, household_key, date_key, redemptions ORDER BY ALL"""
