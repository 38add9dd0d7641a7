"""Learned models over the warehouse: household segments and coupon response scores.

Both use Spark MLlib, so feature building, fitting and scoring are distributed jobs.
Features are built by reducing the sales fact to household (or household-day) grain
before any join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.plans.build import published_warehouse
from basketry.plans.silver import HOUSEHOLD_TEXT
from basketry.plans.warehouse import Warehouse
from basketry.session import stored

# Demographic descriptors used as categorical features.
DEMOGRAPHICS = HOUSEHOLD_TEXT


def logistic_score(model: LogisticRegressionModel, features: str = "features") -> Column:
    """Probability of label 1 as a column expression over a feature vector.

    The fitted model keeps its training summary, which cannot be shipped to tasks in every
    session; its weights can.
    """
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    products = F.zip_with(vector_to_array(features), weights, lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(float(model.intercept)), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


# ---------------------------------------------------------------------------
# Segments

def household_features(wh: Warehouse) -> DataFrame:
    """Spend, frequency, recency and department revenue mix per shopping household.

    The mix is the share of the household's revenue in each department of the catalogue.
    """
    sales = wh.sales.select("household_key", "basket_id", "date_key", "product_id", "sales_value")
    as_of = sales.agg(F.max("date_key")).scalar()
    base = sales.groupBy("household_key").agg(
        F.sum("sales_value").cast("double").alias("revenue"),
        F.count_distinct("basket_id").alias("frequency"),
        F.datediff(as_of, F.max("date_key")).alias("recency_days"),
    )
    # A household rarely has many lines of one product, so adding them up before the join would save nothing.
    with_dept = sales.join(wh.dim_product.select("product_id", "department"), "product_id")
    dept_rev = with_dept.groupBy("household_key", "department").agg(F.sum("sales_value").cast("double").alias("v"))
    departments = [r["department"] for r in wh.dim_product.select("department").distinct().orderBy("department").collect()]
    in_department = [F.sum(F.when(F.col("department").eqNullSafe(d), F.col("v")).otherwise(0.0)).alias(f"dept_{i}") for i, d in enumerate(departments)]
    mix = dept_rev.groupBy("household_key").agg(*in_department)
    feats = base.join(mix, "household_key", "left").na.fill(0.0)
    shares = [
        (F.col(f"dept_{i}") / F.when(F.col("revenue") > 0, F.col("revenue")).otherwise(F.lit(None))).alias(f"share_{i}")
        for i in range(len(departments))
    ]
    return feats.select(
        "household_key", "revenue", "frequency", "recency_days",
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        *shares,
    ).na.fill(0.0)


def household_segments(wh: Warehouse, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster shopping households into ``k`` behavioural segments with k-means.

    Features are standardised so spend, frequency, recency and mix weigh alike.
    Output: household_key, segment, and the raw behaviour it was clustered on.
    """
    # Every step of the fit reads the features again.
    feats = stored(household_features(wh), "household-features")
    cols = [c for c in feats.columns if c.startswith("share_")] + ["log_revenue", "log_frequency", "recency_days"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(feats)
    out = model.transform(feats)
    return out.select(
        "household_key", F.col("segment").cast("int"), F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        "frequency", "recency_days",
    ).orderBy("household_key")


def run_household_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Behavioural segments of the shopping households."""
    return household_segments(published_warehouse(spark, feed_dir))


# ---------------------------------------------------------------------------
# Coupon response

def campaign_split(wh: Warehouse, held_out: int = 10) -> DataFrame:
    """Campaigns ordered by start date then id; the last ``held_out`` are marked for scoring.

    The window runs over the campaign dimension, one row per campaign.
    """
    order = Window.orderBy(F.desc("start_date"), F.desc("campaign"))
    return wh.dim_campaign.select(
        "campaign", "campaign_type", "start_date", (F.row_number().over(order) <= held_out).alias("held_out")
    )


def response_examples(wh: Warehouse, held_out: int = 10) -> DataFrame:
    """One row per enrolment with its label and leakage-free features.

    Features: demographics, campaign type and the household's sales before the campaign's
    start. The label is whether the household redeemed in that campaign.
    """
    split = campaign_split(wh, held_out)
    enrol = wh.enrolments.join(split, "campaign")
    redeemed = wh.redemptions.select("campaign", "household_key").distinct().withColumn("label", F.lit(1.0))
    ex = enrol.join(redeemed, ["campaign", "household_key"], "left").withColumn("label", F.coalesce("label", F.lit(0.0)))

    daily = wh.sales.groupBy("household_key", "date_key").agg(
        F.sum("sales_value").cast("double").alias("rev"), F.count_distinct("basket_id").alias("bsk"), F.count(F.lit(1)).alias("ln")
    )
    before = ex.select("campaign", "household_key", "start_date").join(daily, "household_key").where(F.col("date_key") < F.col("start_date"))
    history = before.groupBy("campaign", "household_key").agg(
        F.sum("rev").alias("pre_revenue"),
        F.sum("bsk").alias("pre_baskets"),
        F.sum("ln").alias("pre_lines"),
        F.count(F.lit(1)).alias("pre_days"),
        F.min(F.datediff(F.col("start_date"), F.col("date_key"))).alias("pre_recency"),
    )
    recent = before.where(F.datediff(F.col("start_date"), F.col("date_key")) <= 90).groupBy("campaign", "household_key").agg(
        F.sum("rev").alias("recent_revenue"), F.sum("bsk").alias("recent_baskets")
    )
    demo = wh.dim_household.select("household_key", *DEMOGRAPHICS)
    out = (
        ex.join(history, ["campaign", "household_key"], "left")
        .join(recent, ["campaign", "household_key"], "left")
        .join(demo, "household_key", "left")
    )
    numeric = ["pre_revenue", "pre_baskets", "pre_lines", "pre_days", "recent_revenue", "recent_baskets"]
    out = out.na.fill(0, numeric).withColumn("pre_recency", F.coalesce(F.col("pre_recency"), F.lit(999)))
    out = out.withColumns({c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in numeric})
    out = out.na.fill("Unknown", DEMOGRAPHICS + ["campaign_type"])
    # Category labels must be non-empty to name one-hot features.
    return out.withColumns({c: F.when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c)) for c in DEMOGRAPHICS + ["campaign_type"]})


def coupon_response_model(wh: Warehouse, held_out: int = 10) -> DataFrame:
    """Train on earlier campaigns' enrolments and score the held-out campaigns' enrolments.

    Logistic regression over one-hot demographics and campaign type plus purchase
    history; the score is the predicted probability of redeeming.
    """
    # Every step of the fit reads the examples again.
    ex = stored(response_examples(wh, held_out), "response-examples")
    cats = DEMOGRAPHICS + ["campaign_type"]
    numeric = ["pre_revenue", "pre_baskets", "pre_lines", "pre_days", "recent_revenue", "recent_baskets", "pre_recency"]
    idx = [f"{c}_idx" for c in cats]
    vec = [f"{c}_vec" for c in cats]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=numeric, outputCol="num"),
            StandardScaler(inputCol="num", outputCol="num_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=vec + ["num_scaled"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(ex.where(~F.col("held_out")))
    features = PipelineModel(stages=model.stages[:-1]).transform(ex.where(F.col("held_out")))
    return features.select(
        F.col("campaign").cast("int"), "household_key", logistic_score(model.stages[-1]).alias("score")
    ).orderBy("campaign", "household_key")


def run_coupon_response_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Redemption scores for enrolments of the ten latest campaigns."""
    return coupon_response_model(published_warehouse(spark, feed_dir))
