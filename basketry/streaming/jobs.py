"""Streaming counterparts of the batch jobs.

Feeds arrive as files in a landing folder. Each job reads them with a declared all-text
schema, applies the same column rules as the batch cleaners, and writes through a
checkpointed query, so a stopped job resumes where it left off:

* landing and cleaning append to Parquet through the file sink, whose commit log makes
  every micro-batch visible whole or not at all and never twice;
* running aggregates keep their state as a table of per-batch partial aggregates,
  written by ``foreachBatch`` into a partition named by the batch id. A replayed batch
  overwrites its own partition, so each batch counts exactly once, late rows included
  however late they are. The current totals are an aggregate over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.cleaning import DAY_ONE, day_to_date, strict_long, strip_whitespace
from basketry.plans import silver
from basketry.plans.analytics import REVENUE
from basketry.session import configure, path_join, run_date, work_root
from basketry.sources.feeds import FEED_COLUMNS, feed_path, read_feed, text_schema, source_file_name

BATCH = "batch_id"


def read_feed_stream(spark: SparkSession, landing_dir: str, feed: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Rows of a feed as they arrive in ``landing_dir``, as text, with the name of their file."""
    reader = spark.readStream.schema(text_schema(FEED_COLUMNS[feed]))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing_dir)
    return stream.select(*FEED_COLUMNS[feed], source_file_name().alias("_source_file"))


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df_writer, trigger_once: bool):
    if trigger_once:
        df_writer = df_writer.trigger(availableNow=True)
    return df_writer.start()


def land_transactions(stream: DataFrame, sink_dir: str, checkpoint_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Append arriving basket lines unchanged, as text with ``_source_file``, to a bronze table."""
    writer = stream.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _start(writer, trigger_once)


def clean_transactions_stream(stream: DataFrame, processed_at: str, anchor: str = DAY_ONE) -> DataFrame:
    """The batch transaction cleaner applied to a stream; an unparsable value stops the query."""
    df = silver.restamp_lineage(stream, processed_at)
    typed = silver.typed_transactions(df, anchor)
    return typed.where(~silver.is_non_sale(typed)).select(*silver.TRANSACTION_COLUMNS, *silver.LINEAGE)


def clean_silver_transactions(stream: DataFrame, sink_dir: str, checkpoint_dir: str, processed_at: str, trigger_once: bool = True) -> StreamingQuery:
    """Append cleaned lines to the silver transactions table."""
    cleaned = clean_transactions_stream(stream, processed_at)
    writer = cleaned.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _start(writer, trigger_once)


def _partials_writer(partials_dir: str, reduce):
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(BATCH).parquet(partials_dir)
    return write


def basket_partials(lines: DataFrame) -> DataFrame:
    """Lines and exact revenue per (date, store, basket) within one micro-batch."""
    return lines.groupBy("transaction_date", "store_id", "basket_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales_value").cast("decimal(12,2)")).alias("revenue")
    )


def accumulate_store_day(stream: DataFrame, partials_dir: str, checkpoint_dir: str, processed_at: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep per-batch (date, store, basket) partials of cleaned lines as the running state."""
    cleaned = clean_transactions_stream(stream, processed_at)
    writer = cleaned.writeStream.foreachBatch(_partials_writer(partials_dir, basket_partials)).option(
        "checkpointLocation", checkpoint_dir
    )
    return _start(writer, trigger_once)


def daily_store_revenue(partials: DataFrame) -> DataFrame:
    """Current lines, distinct baskets and revenue per (date, store) from the partials."""
    return partials.groupBy("transaction_date", "store_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_distinct("basket_id").alias("baskets"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )


def redemption_partials(rows: DataFrame) -> DataFrame:
    """Redemptions and latest date per (campaign, household) within one micro-batch."""
    return rows.groupBy("campaign", "household_key").agg(
        F.count(F.lit(1)).alias("redemptions"), F.max("redemption_date").alias("last_redemption_date")
    )


def accumulate_campaign_redemptions(stream: DataFrame, partials_dir: str, checkpoint_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep per-batch (campaign, household) partials of arriving redemptions."""
    typed = stream.select(
        strict_long("CAMPAIGN").alias("campaign"),
        strict_long("household_key").alias("household_key"),
        day_to_date(strict_long("DAY")).alias("redemption_date"),
    )
    writer = typed.writeStream.foreachBatch(_partials_writer(partials_dir, redemption_partials)).option(
        "checkpointLocation", checkpoint_dir
    )
    return _start(writer, trigger_once)


def campaign_redemptions(partials: DataFrame, campaign_desc: DataFrame) -> DataFrame:
    """Current redemptions, distinct households and latest date per campaign, with its type."""
    totals = partials.groupBy("campaign").agg(
        F.sum("redemptions").cast("bigint").alias("redemptions"),
        F.count_distinct("household_key").alias("households"),
        F.max("last_redemption_date").alias("last_redemption_date"),
    )
    types = campaign_desc.select(strict_long("CAMPAIGN").alias("campaign"), strip_whitespace("DESCRIPTION").alias("campaign_type"))
    joined = totals.join(types, "campaign", "left")
    return joined.select(
        F.col("campaign").cast("int").alias("campaign"), "campaign_type", "redemptions", "households", "last_redemption_date"
    ).orderBy("campaign")


# ---------------------------------------------------------------------------
# Entry points: stream the feed file of a feed folder through to the end

def _stream_dirs(spark: SparkSession, feed_dir: str, name: str) -> tuple[str, str]:
    base = path_join(work_root(spark, feed_dir), "stream", name)
    return path_join(base, "table"), path_join(base, "_checkpoint")


def _feed_stream(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    # As a pattern, the path may be a single file or a folder of part files.
    path = feed_path(feed_dir, feed)
    return read_feed_stream(configure(spark), f"{path[:-1]}[{path[-1]}]", feed)


def run_stream_land_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land the basket-line feed through a checkpointed stream; the bronze table it built."""
    table, checkpoint = _stream_dirs(spark, feed_dir, "land_transactions")
    _run_to_end(land_transactions(_feed_stream(spark, feed_dir, "transaction_data"), table, checkpoint))
    return spark.read.parquet(table).select(*FEED_COLUMNS["transaction_data"], "_source_file")


def run_stream_silver_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean the basket-line feed through a checkpointed stream; the silver lines it appended."""
    table, checkpoint = _stream_dirs(spark, feed_dir, "silver_transactions")
    _run_to_end(clean_silver_transactions(_feed_stream(spark, feed_dir, "transaction_data"), table, checkpoint, run_date()))
    return spark.read.parquet(table).select(*silver.TRANSACTION_COLUMNS)


def run_stream_daily_store_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running revenue per store and day over the streamed basket lines."""
    table, checkpoint = _stream_dirs(spark, feed_dir, "daily_store_revenue")
    _run_to_end(accumulate_store_day(_feed_stream(spark, feed_dir, "transaction_data"), table, checkpoint, run_date()))
    return daily_store_revenue(spark.read.parquet(table))


def run_stream_campaign_redemptions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running redemption counts per campaign over the streamed redemptions."""
    table, checkpoint = _stream_dirs(spark, feed_dir, "campaign_redemptions")
    _run_to_end(accumulate_campaign_redemptions(_feed_stream(spark, feed_dir, "coupon_redempt"), table, checkpoint))
    return campaign_redemptions(spark.read.parquet(table), read_feed(spark, feed_dir, "campaign_desc"))
