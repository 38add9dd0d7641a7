from pyspark.sql import functions as F

from basketry.plans.warehouse import Warehouse
from basketry.sources.feeds import read_feed
from basketry.streaming import jobs


def test_landing_resumes_without_loss_or_duplicates(spark, data_dir, tmp_path):
    feed = read_feed(spark, f"{data_dir}/sf0.001", "transaction_data")
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    day = F.col("DAY").cast("int")
    feed.where(day <= 300).write.parquet(f"{landing}/part1")
    # First run sees only the first file; the second picks up the new one after a restart.
    src = jobs.read_feed_stream(spark, landing + "/*", "transaction_data")
    jobs.land_transactions(src, sink, ckpt).awaitTermination()
    feed.where(day > 300).write.parquet(f"{landing}/part2")
    jobs.land_transactions(jobs.read_feed_stream(spark, landing + "/*", "transaction_data"), sink, ckpt).awaitTermination()
    # A third run finds nothing new.
    jobs.land_transactions(jobs.read_feed_stream(spark, landing + "/*", "transaction_data"), sink, ckpt).awaitTermination()
    landed = spark.read.parquet(sink).drop("_source_file")
    assert landed.count() == feed.count()
    assert landed.exceptAll(feed).count() == 0 and feed.exceptAll(landed).count() == 0


def test_running_store_revenue_equals_batch(spark, data_dir, tmp_path):
    feeds = f"{data_dir}/sf0.001"
    src = jobs.read_feed_stream(spark, feeds, "transaction_data", file_glob="transaction_data.parquet")
    partials = str(tmp_path / "partials")
    jobs.accumulate_store_day(src, partials, str(tmp_path / "ckpt"), "2024-01-01").awaitTermination()
    streamed = jobs.daily_store_revenue(spark.read.parquet(partials))
    tx = Warehouse.from_feeds(spark, feeds).transactions
    batch = tx.groupBy("transaction_date", "store_id").agg(
        F.count("*").alias("lines"), F.count_distinct("basket_id").alias("baskets"),
        F.sum(F.col("sales_value").cast("decimal(12,2)")).cast("decimal(22,2)").alias("revenue"),
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
