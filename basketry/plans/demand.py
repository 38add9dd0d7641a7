"""Demand: how units sold react to price, and what each store will sell in the coming weeks."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.cleaning import UNKNOWN
from basketry.plans.build import published_warehouse
from basketry.plans.gold import DIM_PRODUCT_DUCKDB_CTE, FACT_SALES_DUCKDB_CTE
from basketry.plans.warehouse import Warehouse
from basketry.session import stored

# Weeks of one forecast.
WEEKS_AHEAD = 4

# What a forecast is made of: mean weekly revenue of the past 4, 13 and 52 weeks, and the revenue a year before.
HISTORY = {"month": 4, "quarter": 13, "year": 52}
SIGNALS = [*HISTORY, "year_ago"]


def commodity_price_elasticity(wh: Warehouse) -> DataFrame:
    """Percent change of units sold per percent of price, for each commodity.

    The slope of log units on log price over product-weeks, where each product is compared
    only with its own mean. It is null if no product of the commodity changed its price.
    """
    sold = wh.sales.where((F.col("quantity") > 0) & (F.col("sales_value") > 0))
    daily = sold.groupBy("product_id", "date_key").agg(F.sum("quantity").alias("units"), F.sum("sales_value").alias("revenue"))
    weekly = daily.join(wh.dim_date.select("date_key", "week_no"), "date_key").groupBy("product_id", "week_no").agg(
        F.sum("units").alias("units"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    priced = weekly.withColumn("price", F.round(F.col("revenue") / F.col("units"), 6)).where(F.col("price") > 0)
    x, y = F.ln(F.col("price").cast("double")), F.ln(F.col("units").cast("double"))
    weeks = F.count(F.lit(1))
    # Equal prices have no spread; rounding must not give them one.
    varied = F.min("price") < F.max("price")
    products = priced.groupBy("product_id").agg(
        weeks.alias("weeks"),
        F.when(varied, F.covar_pop(x, y) * weeks).otherwise(0.0).alias("xy"),
        F.when(varied, F.var_pop(x) * weeks).otherwise(0.0).alias("xx"),
    )
    commodities = wh.dim_product.where(F.col("commodity_desc") != UNKNOWN).select("product_id", "commodity_desc")
    return products.join(commodities, "product_id").groupBy("commodity_desc").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("weeks").alias("product_weeks"),
        (F.sum("xy") / F.nullif(F.sum("xx"), F.lit(0.0))).alias("elasticity"),
    ).orderBy("commodity_desc")


def _signals(weekly: DataFrame, cutoffs: range) -> DataFrame:
    """What is known of each store and department at each cutoff, and the revenue of the weeks after it.

    ``weekly`` holds revenue by ``age``, the number of whole weeks before the forecast. A
    cutoff lies that many forecasts earlier. One row per store, department, cutoff and week ahead.
    """
    length = weekly.agg(F.max("age") + 1).scalar()
    shifted = weekly.withColumn("cutoff", F.explode(F.array(*[F.lit(WEEKS_AHEAD * k) for k in cutoffs])))
    shifted = shifted.withColumn("age", F.col("age") - F.col("cutoff")).where(F.col("age") >= -WEEKS_AHEAD)

    def revenue(first: int, weeks: int = 1) -> Column:
        return F.sum(F.when(F.col("age").between(first, first + weeks - 1), F.col("revenue")).otherwise(0.0))

    ahead = range(1, WEEKS_AHEAD + 1)
    weeks = F.array(*[
        F.struct(F.lit(h).alias("week_ahead"), revenue(52 - h).alias("year_ago"), revenue(-h).alias("actual")) for h in ahead
    ])
    known = shifted.groupBy("store_id", "department", "cutoff").agg(
        F.count_if(F.col("age") >= 0).alias("past"),
        *[revenue(0, n).alias(name) for name, n in HISTORY.items()], weeks.alias("weeks"),
    ).where(F.col("past") > 0).withColumn("length", length - F.col("cutoff"))
    means = {name: F.col(name) / F.least(F.lit(n), "length") for name, n in HISTORY.items()}
    rows = known.withColumns(means).select("store_id", "department", "length", *HISTORY, F.inline("weeks"))
    # Without sales a year earlier, the mean of the weeks there are stands in.
    return rows.withColumn("year_ago", F.when(F.col("length") >= 52, F.col("year_ago")).otherwise(F.col("year")))


def store_demand_forecast(wh: Warehouse, periods: int = 12) -> DataFrame:
    """Revenue expected per store and department in each of the last four weeks, judged from before them.

    A linear model weighs recent, older and last year's revenue. It learns the weights from
    the ``periods`` four-week spans before those weeks. With too little history for that,
    the forecast is the mean of the last four weeks.
    """
    start = F.date_sub(wh.sales.agg(F.max("date_key")).scalar(), 7 * WEEKS_AHEAD - 1)
    past = wh.sales.where(F.col("date_key") < start).select("store_id", "product_id", "date_key", "sales_value")
    age = F.floor((F.datediff(start, "date_key") - 1) / 7).cast("int")
    weekly = past.join(wh.dim_product.select("product_id", "department"), "product_id").groupBy(
        "store_id", "department", age.alias("age")
    ).agg(F.sum("sales_value").cast("double").alias("revenue")).checkpoint()
    today = _signals(weekly, range(1))
    examples = stored(_signals(weekly, range(1, periods + 1)), "demand-examples")
    forecast = F.col("month")
    if not examples.isEmpty():
        assembled = VectorAssembler(inputCols=SIGNALS, outputCol="features").transform(examples)
        model = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01, solver="normal").fit(assembled)
        forecast = F.lit(float(model.intercept))
        for name, weight in zip(SIGNALS, model.coefficients):
            forecast = forecast + F.col(name) * F.lit(float(weight))
    return today.select("store_id", "department", "week_ahead", forecast.alias("revenue_forecast")).orderBy(
        "store_id", "department", "week_ahead"
    )


def run_commodity_price_elasticity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price elasticity of each commodity."""
    return commodity_price_elasticity(published_warehouse(spark, feed_dir))


def run_store_demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekly revenue forecast per store and department."""
    return store_demand_forecast(published_warehouse(spark, feed_dir))


# DuckDB check SQL: slope of log units on log price within products, per commodity.
COMMODITY_PRICE_ELASTICITY_SQL = f"""
WITH {FACT_SALES_DUCKDB_CTE}, {DIM_PRODUCT_DUCKDB_CTE},
weeks AS (SELECT date_key, min(week_no) AS week FROM fact_sales GROUP BY date_key),
weekly AS (SELECT product_id, week, sum(quantity) AS units,
                  -- Cents times 10000 are millionths; adding half a unit before whole division rounds half up.
                  ((CAST(sum(sales_value) * 100 AS HUGEINT) * 20000 + sum(quantity)) // (2 * sum(quantity))) / 1e6 AS price
           FROM fact_sales JOIN weeks USING (date_key) WHERE quantity > 0 AND sales_value > 0 GROUP BY product_id, week),
logs AS (SELECT product_id, ln(price) - avg(ln(price)) OVER p AS x, ln(units) - avg(ln(units)) OVER p AS y,
                min(price) OVER p < max(price) OVER p AS varied
         FROM weekly WHERE price > 0 WINDOW p AS (PARTITION BY product_id))
SELECT commodity_desc, count(DISTINCT product_id) AS products, count(*) AS product_weeks,
       sum(x * y) FILTER (varied) / sum(x * x) FILTER (varied) AS elasticity
FROM logs JOIN dim_product USING (product_id) WHERE commodity_desc <> 'UNKNOWN'
GROUP BY commodity_desc ORDER BY commodity_desc"""
