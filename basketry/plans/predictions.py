"""Forecasts for each household: the risk that it stops shopping, and what it buys next.

Both treat the last four weeks of the sales fact as the future: nothing dated in them is
read for training, features or candidates. The sales are reduced to household and day, or
household and product, before anything else happens.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.plans.build import published_warehouse
from basketry.plans.models import logistic_score
from basketry.plans.warehouse import Warehouse
from basketry.session import stored

# Days of one outlook.
OUTLOOK = 28

HABITS = ["recency", "tenure", "days_28", "days_84", "days_all", "revenue_84", "usual_gap", "overdue"]


def _outlook_start(wh: Warehouse) -> Column:
    """First of the last ``OUTLOOK`` days of the sales."""
    last = wh.sales.agg(F.max("date_key")).first()[0]
    return F.date_sub(F.lit(last).cast("date"), OUTLOOK - 1)


def shopping_habits(daily: DataFrame) -> DataFrame:
    """Habits of each household before ``cutoff``, from rows of household, cutoff, age in days and revenue."""
    past = F.col("age") > 0

    def days_within(n: int) -> Column:
        return F.count_if(past & (F.col("age") <= n)).cast("double")

    seen = daily.groupBy("cutoff", "household_key").agg(
        F.min(F.when(past, F.col("age"))).cast("double").alias("recency"),
        F.max("age").cast("double").alias("tenure"),
        days_within(28).alias("days_28"),
        days_within(84).alias("days_84"),
        F.count_if(past).cast("double").alias("days_all"),
        F.sum(F.when(past & (F.col("age") <= 84), F.col("revenue")).otherwise(0.0)).alias("revenue_84"),
        F.max(F.when(past, 0.0).otherwise(1.0)).alias("came_back"),
    ).where(F.col("recency").isNotNull())
    gap = F.col("tenure") / F.col("days_all")
    habits = seen.withColumns({"usual_gap": gap, "overdue": F.col("recency") / gap})
    return habits.withColumns({c: F.log1p(F.greatest(c, F.lit(0.0))) for c in HABITS})


def household_lapse_risk(wh: Warehouse, periods: int = 6) -> DataFrame:
    """Probability that each household has no sale in the last four weeks, judged from before them.

    A logistic model learns from the ``periods`` four-week spans before those weeks, each
    with the habits known at its start and whether the household came back in it. Without
    any earlier span to learn from, every household gets 0.5.
    """
    daily = wh.sales.groupBy("household_key", "date_key").agg(F.sum("sales_value").cast("double").alias("revenue"))
    start = _outlook_start(wh)
    daily = stored(daily.where(F.col("date_key") < start), "shopping-days")

    def at(shifts: range) -> DataFrame:
        """Each day once per cutoff that it lies before, or at most one outlook after."""
        cutoffs = F.explode(F.array(*[F.date_sub(start, OUTLOOK * k) for k in shifts]))
        aged = daily.withColumn("cutoff", cutoffs).withColumn("age", F.datediff("cutoff", "date_key"))
        return shopping_habits(aged.where(F.col("age") > -OUTLOOK))

    examples = stored(at(range(1, periods + 1)).withColumn("label", F.lit(1.0) - F.col("came_back")), "lapse-examples")
    today = at(range(1))
    if examples.isEmpty():
        return today.select("household_key", F.lit(0.5).alias("risk")).orderBy("household_key")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=HABITS, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    ).fit(examples)
    scaled = PipelineModel(stages=model.stages[:-1]).transform(today)
    return scaled.select("household_key", logistic_score(model.stages[-1]).alias("risk")).orderBy("household_key")


def product_recommendations(wh: Warehouse, n: int = 10, half_life: int = 60) -> DataFrame:
    """The ``n`` products that each household is likeliest to buy next.

    First come the household's own products, by the days it bought them on, a day counting
    half after ``half_life`` days. A household with fewer than ``n`` products goes on with the
    best sellers of the commodities it buys, then with the best sellers of all.
    """
    start = _outlook_start(wh)
    bought = wh.sales.where((F.col("quantity") > 0) & (F.col("date_key") < start))
    # Dealt by household and product once, for the distinct days as well as for their sum.
    days = bought.select("household_key", "product_id", "date_key").repartition("household_key", "product_id").distinct()
    weight = F.pow(F.lit(0.5), F.datediff(start, F.col("date_key")) / F.lit(half_life))
    own = stored(days.groupBy("household_key", "product_id").agg(F.sum(weight).alias("weight")), "household-products")
    sellers = own.groupBy("product_id").agg(F.sum("weight").alias("sold")).join(
        wh.dim_product.select("product_id", "commodity_desc"), "product_id", "left"
    )

    def best(df: DataFrame, key: str, *order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order, "product_id"))
        return df.withColumn("rank", place).where(F.col("rank") <= n)

    mine = stored(
        best(own, "household_key", F.desc("weight")).select("household_key", "product_id", F.lit(0).alias("tier"), "weight"), "favourites"
    )
    # Only households with fewer than n products need more, so each brings less than n commodities.
    short = mine.groupBy("household_key").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") < n).select("household_key")
    wanted = mine.join(short, "household_key", "left_semi").join(sellers.select("product_id", "commodity_desc"), "product_id")
    related = wanted.groupBy("household_key", "commodity_desc").agg(F.sum("weight").alias("interest")).join(
        best(sellers, "commodity_desc", F.desc("sold")), "commodity_desc"
    ).select("household_key", "product_id", F.lit(1).alias("tier"), (F.col("interest") * F.col("sold")).alias("weight"))
    top = sellers.orderBy(F.desc("sold"), "product_id").limit(n).agg(F.collect_list(F.struct("product_id", "sold")).alias("top"))
    popular = short.withColumn("top", top.scalar()).select("household_key", F.explode("top").alias("p")).select(
        "household_key", "p.product_id", F.lit(2).alias("tier"), F.col("p.sold").alias("weight")
    )
    offers = mine.unionByName(related).unionByName(popular).groupBy("household_key", "product_id").agg(
        F.min(F.struct("tier", (-F.col("weight")).alias("order"))).alias("place")
    )
    return best(offers, "household_key", F.col("place")).select("household_key", F.col("rank").cast("int"), "product_id").orderBy(
        "household_key", "rank"
    )


def run_household_lapse_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Risk of each household to stop shopping."""
    return household_lapse_risk(published_warehouse(spark, feed_dir))


def run_product_recommendations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ten products for each household."""
    return product_recommendations(published_warehouse(spark, feed_dir))
