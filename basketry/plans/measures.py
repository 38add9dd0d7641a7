"""Dashboard measures and customer value reports over the gold model.

Revenue is the exact decimal sum of ``sales_value``. Household-level reports first
reduce the sales fact to one row per household (partial aggregation, then a shuffle of
household keys only) and join dimensions to that reduced table.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.bands import income_band
from basketry.operators.keys import ordered_positions
from basketry.operators.ordering import rank_by
from basketry.plans.analytics import REVENUE, revenue_sum
from basketry.plans.build import ensure_gold, published_warehouse, store_for
from basketry.plans.gold import FACT_SALES_DUCKDB_CTE
from basketry.plans.warehouse import Warehouse


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null; decimal division first for precision."""
    return (num / F.nullif(den, F.lit(0))).cast("double")


# ---------------------------------------------------------------------------
# Headline figures

def revenue_kpis(wh: Warehouse) -> DataFrame:
    """Revenue, distinct baskets, revenue per basket and units over all lines."""
    agg = wh.sales.agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("basket_id").alias("baskets"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return agg.select("revenue", "baskets", _ratio(F.col("revenue"), F.col("baskets")).alias("revenue_per_basket"), "units")


def revenue_trend(wh: Warehouse, drop_partial: bool = True) -> DataFrame:
    """Revenue per calendar month; the latest month is left out when it ends before its last day."""
    sales = wh.sales
    monthly = sales.groupBy(F.year("date_key").alias("year"), F.month("date_key").alias("month")).agg(
        revenue_sum().alias("revenue")
    )
    if drop_partial:
        last = sales.agg(F.max("date_key").alias("d")).select(
            F.when(F.col("d") == F.last_day("d"), F.lit(None)).otherwise(F.date_format("d", "yyyy-MM")).alias("m")
        ).scalar()
        monthly = monthly.where(
            last.isNull() | (F.format_string("%04d-%02d", F.col("year"), F.col("month")) != last)
        )
    return monthly.select(
        F.col("year").cast("int"), F.col("month").cast("int"), "revenue"
    ).orderBy("year", "month")


def revenue_by_department(wh: Warehouse) -> DataFrame:
    """Revenue and share of total revenue per department ('UNKNOWN' included)."""
    by_product = wh.sales.groupBy("product_id").agg(F.sum("sales_value").alias("revenue"))
    joined = by_product.join(wh.dim_product.select("product_id", "department"), "product_id")
    per_dept = joined.groupBy("department").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_dept.select(
        "department", "revenue", (F.col("revenue").cast("double") / F.nullif(total, F.lit(0)).cast("double")).alias("share")
    ).orderBy(F.desc("revenue"), "department")


def top_stores(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n stores with the highest revenue; ties at the cut by store_id ascending."""
    per_store = wh.sales.groupBy("store_id").agg(revenue_sum().alias("revenue"))
    return per_store.orderBy(F.desc("revenue"), "store_id").limit(n)


def coupon_discount_share(wh: Warehouse) -> DataFrame:
    """Money given by coupons and by coupon matching, and the coupon share of revenue."""
    agg = wh.sales.agg(
        revenue_sum().alias("revenue"),
        (-F.sum("coupon_disc")).cast(REVENUE).alias("coupon_discount"),
        (-F.sum("coupon_match_disc")).cast(REVENUE).alias("match_discount"),
    )
    return agg.select("revenue", "coupon_discount", "match_discount", _ratio(F.col("coupon_discount"), F.col("revenue")).alias("coupon_share"))


# ---------------------------------------------------------------------------
# Campaign response

def _responding(wh: Warehouse) -> DataFrame:
    """Enrolments (campaign, household) with whether the household redeemed in that campaign."""
    redeemed_pairs = wh.redemptions.select("campaign", "household_key").distinct().withColumn("redeemed", F.lit(True))
    return wh.enrolments.join(redeemed_pairs, ["campaign", "household_key"], "left").withColumn(
        "redeemed", F.coalesce(F.col("redeemed"), F.lit(False))
    )


def _rate_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count_distinct("household_key").alias("enrolled"),
        F.count_distinct(F.when(F.col("redeemed"), F.col("household_key"))).alias("redeemed"),
    )
    return agg.withColumn("rate", _ratio(F.col("redeemed"), F.col("enrolled")))


def redemption_rate(wh: Warehouse) -> DataFrame:
    """Distinct enrolled households that redeemed in a campaign they were enrolled in, over all enrolled."""
    resp = _responding(wh)
    agg = resp.agg(
        F.count_distinct("household_key").alias("enrolled"),
        F.count_distinct(F.when(F.col("redeemed"), F.col("household_key"))).alias("redeemed"),
    )
    return agg.select("enrolled", "redeemed", _ratio(F.col("redeemed"), F.col("enrolled")).alias("rate"))


def campaign_type_effectiveness(wh: Warehouse) -> DataFrame:
    """Per campaign type: enrolled and redeeming households, their rate, and all redemptions.

    Each side is reduced per type before the two are joined.
    """
    types = wh.dim_campaign.select("campaign", "campaign_type")
    rates = _rate_columns(_responding(wh).join(types, "campaign"), ["campaign_type"])
    volume = wh.redemptions.join(types, "campaign").groupBy("campaign_type").agg(F.count(F.lit(1)).alias("redemptions"))
    joined = rates.join(volume, "campaign_type", "full")
    return joined.select(
        "campaign_type",
        F.coalesce(F.col("enrolled"), F.lit(0)).cast("bigint").alias("enrolled"),
        F.coalesce(F.col("redeemed"), F.lit(0)).cast("bigint").alias("redeemed"),
        "rate",
        F.coalesce(F.col("redemptions"), F.lit(0)).cast("bigint").alias("redemptions"),
    ).orderBy("campaign_type")


def response_by_income_band(wh: Warehouse, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Redemption rate of enrolled households per income band; unbanded households excluded."""
    bands = wh.household_attributes("income_desc").select("household_key", income_band(F.col("income_desc"), mapping).alias("income_band")).where(
        F.col("income_band").isNotNull()
    )
    rates = _rate_columns(_responding(wh).join(bands, "household_key"), ["income_band"])
    return rates.select("income_band", "enrolled", "redeemed", "rate").orderBy("income_band")


def revenue_by_income_band(wh: Warehouse, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Revenue and shopping households per income band, among households with a band."""
    per_household = wh.sales.groupBy("household_key").agg(F.sum("sales_value").alias("revenue"))
    bands = wh.household_attributes("income_desc").select("household_key", income_band(F.col("income_desc"), mapping).alias("income_band")).where(
        F.col("income_band").isNotNull()
    )
    joined = per_household.join(bands, "household_key")
    return joined.groupBy("income_band").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.count(F.lit(1)).alias("households")
    ).orderBy("income_band")


# ---------------------------------------------------------------------------
# Slicers

# The dimensions that each fact can be sliced by, with their keys.
SLICERS = {
    "sales": {"dim_date": "date_key", "dim_product": "product_id", "dim_store": "store_id", "dim_household": "household_key"},
    "redemptions": {"dim_date": "date_key", "dim_household": "household_key", "dim_campaign": "campaign", "dim_coupon": "coupon_upc"},
    "enrolments": {"dim_household": "household_key", "dim_campaign": "campaign"},
}


def slice_warehouse(wh: Warehouse, filters: Mapping[str, Column]) -> Warehouse:
    """The same warehouse with only the fact rows whose dimension rows satisfy every filter.

    ``filters`` maps a dimension to a predicate on its columns, as report slicers do. Any
    measure can be computed on the result: ``top_stores(slice_warehouse(wh, filters))``. A
    fact without a key to a filtered dimension is not filtered by it. Each filter becomes a
    semi join on the key, so facts are never widened.
    """
    unknown = set(filters) - {dim for keys in SLICERS.values() for dim in keys}
    if unknown:
        raise ValueError(f"no fact can be sliced by {sorted(unknown)}")
    sliced = copy(wh)
    for fact, keys in SLICERS.items():
        rows = getattr(wh, fact)
        for dim in filters.keys() & keys.keys():
            rows = rows.join(wh.gold_table(dim).where(filters[dim]).select(keys[dim]), keys[dim], "left_semi")
        setattr(sliced, fact, rows)
    return sliced


def sliced_measures(wh: Warehouse, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """Headline measures (revenue, baskets, revenue per basket, units, coupon discount) under slicers.

    The default slice is the fourth quarter of every year for households with known
    demographics, a typical dashboard selection.
    """
    if filters is None:
        filters = {"dim_date": F.col("quarter") == 4, "dim_household": F.col("income_desc") != "Unknown"}
    agg = slice_warehouse(wh, filters).sales.agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("basket_id").alias("baskets"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        (-F.coalesce(F.sum("coupon_disc"), F.lit(0))).cast(REVENUE).alias("coupon_discount"),
    )
    return agg.select(
        "revenue", "baskets", _ratio(F.col("revenue"), F.col("baskets")).alias("revenue_per_basket"), "units", "coupon_discount"
    )


# ---------------------------------------------------------------------------
# Household value

def household_summary(wh: Warehouse) -> DataFrame:
    """One row per shopping household: revenue, distinct baskets, first and last date."""
    return wh.sales.groupBy("household_key").agg(
        F.sum("sales_value").cast(REVENUE).alias("revenue"),
        F.count_distinct("basket_id").alias("baskets"),
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
    )


def household_value_ranking(wh: Warehouse) -> DataFrame:
    """Every shopping household ranked by revenue (1 + households with strictly higher revenue)."""
    summary = household_summary(wh)
    income = wh.household_attributes("income_desc")
    with_income = summary.join(income, "household_key", "left").withColumn(
        "income_desc", F.coalesce(F.col("income_desc"), F.lit("Unknown"))
    )
    ranked = rank_by(with_income, "revenue", "value_rank")
    return ranked.select(
        "household_key", "revenue", "baskets", "first_date", "last_date", "income_desc", "value_rank"
    ).orderBy("value_rank", "household_key")


def household_rfm_scores(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every shopping household (5 is best).

    A household's score is 1 + floor(5 (p - 1) / n) for its position p among n
    households in each order; positions come from distributed sorts, not a one-task window.
    """
    summary = household_summary(wh)
    as_of = wh.sales.agg(F.max("date_key")).scalar()
    base = summary.select(
        "household_key",
        F.datediff(as_of, F.col("last_date")).cast("int").alias("recency_days"),
        F.col("baskets").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    n = summary.agg(F.count(F.lit(1))).scalar()

    def score(df: DataFrame, order: list, name: str) -> DataFrame:
        pos = ordered_positions(df.select("household_key", *[c for c in ["recency_days", "frequency", "monetary"]]), order, "p")
        return pos.select("household_key", (F.floor(F.lit(5) * (F.col("p") - 1) / n) + 1).cast("int").alias(name))

    r = score(base, [F.desc("recency_days"), F.asc("household_key")], "r_score")
    f = score(base, [F.asc("frequency"), F.asc("household_key")], "f_score")
    m = score(base, [F.asc("monetary"), F.asc("household_key")], "m_score")
    return base.join(r, "household_key").join(f, "household_key").join(m, "household_key").orderBy("household_key")


# ---------------------------------------------------------------------------
# Entry points over a feed folder

def _wh(spark: SparkSession, feed_dir: str) -> Warehouse:
    return published_warehouse(spark, feed_dir)


def run_revenue_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headline revenue figures."""
    return revenue_kpis(_wh(spark, feed_dir))


def run_revenue_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly revenue without a partial last month."""
    return revenue_trend(_wh(spark, feed_dir))


def run_revenue_by_department(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue and share per department."""
    return revenue_by_department(_wh(spark, feed_dir))


def run_top_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten stores with the highest revenue."""
    return top_stores(_wh(spark, feed_dir))


def run_coupon_discount_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Coupon and match discounts against revenue."""
    return coupon_discount_share(_wh(spark, feed_dir))


def run_redemption_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Overall coupon redemption rate of enrolled households."""
    return redemption_rate(_wh(spark, feed_dir))


def run_campaign_type_effectiveness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redemption rate and volume per campaign type."""
    return campaign_type_effectiveness(_wh(spark, feed_dir))


def run_response_by_income_band(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redemption rate per income band."""
    return response_by_income_band(_wh(spark, feed_dir))


def run_revenue_by_income_band(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue per income band."""
    return revenue_by_income_band(_wh(spark, feed_dir))


def run_sliced_measures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headline measures under the default dashboard slice."""
    return sliced_measures(_wh(spark, feed_dir))


def run_household_value_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All shopping households ranked by revenue."""
    return household_value_ranking(_wh(spark, feed_dir))


def run_household_rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """RFM scores of all shopping households."""
    return household_rfm_scores(_wh(spark, feed_dir))


# Measures written by the dashboard refresh, each a function of a Warehouse.
DASHBOARD_MEASURES = {
    "revenue_kpis": revenue_kpis,
    "revenue_trend": revenue_trend,
    "revenue_by_department": revenue_by_department,
    "top_stores": top_stores,
    "redemption_rate": redemption_rate,
    "campaign_type_effectiveness": campaign_type_effectiveness,
    "response_by_income_band": response_by_income_band,
    "revenue_by_income_band": revenue_by_income_band,
    "coupon_discount_share": coupon_discount_share,
}


def dashboard_refresh(store, wh: Warehouse) -> DataFrame:
    """Recompute every dashboard measure from the model and write them as one new version."""
    tables = {name: fn(wh) for name, fn in DASHBOARD_MEASURES.items()}
    _, counts = store.write_version("dashboard", tables)
    return store.spark.createDataFrame(sorted(counts.items()), "table_name string, rows bigint")


def run_dashboard_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh the dashboard tables from the published model of the feeds."""
    store = store_for(spark, feed_dir)
    ensure_gold(store, feed_dir)
    return dashboard_refresh(store, Warehouse.from_store(spark, store))


# DuckDB check SQL: headline revenue figures from the raw feeds.
REVENUE_KPIS_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE}
SELECT CAST(sum(sales_value) AS DECIMAL(22,2)) AS revenue, count(DISTINCT basket_id) AS baskets,
       CAST(sum(sales_value) AS DOUBLE) / NULLIF(count(DISTINCT basket_id), 0) AS revenue_per_basket,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact_sales"""

# DuckDB check SQL: the ten stores with the highest revenue.
TOP_STORES_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE}
SELECT store_id, CAST(sum(sales_value) AS DECIMAL(22,2)) AS revenue
FROM fact_sales GROUP BY store_id ORDER BY revenue DESC, store_id LIMIT 10"""

# DuckDB check SQL: coupon and match discounts and the coupon share of revenue.
COUPON_DISCOUNT_SHARE_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE}
SELECT CAST(sum(sales_value) AS DECIMAL(22,2)) AS revenue,
       CAST(-sum(coupon_disc) AS DECIMAL(22,2)) AS coupon_discount,
       CAST(-sum(coupon_match_disc) AS DECIMAL(22,2)) AS match_discount,
       CAST(-sum(coupon_disc) AS DOUBLE) / NULLIF(CAST(sum(sales_value) AS DOUBLE), 0) AS coupon_share
FROM fact_sales"""
