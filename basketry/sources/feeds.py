"""The seven raw grocery feeds and how to scan them as text.

Feeds are declared here with their column names, so every scan uses a fixed all-text
schema: nothing is inferred, blanks stay '', nulls stay null and padding is kept.
Feeds may be Parquet files (the default) or headed CSV files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of each raw feed, in file order and in the feeds' own case.
FEED_COLUMNS: dict[str, list[str]] = {
    "transaction_data": [
        "household_key", "BASKET_ID", "DAY", "PRODUCT_ID", "QUANTITY", "SALES_VALUE",
        "STORE_ID", "RETAIL_DISC", "TRANS_TIME", "WEEK_NO", "COUPON_DISC", "COUPON_MATCH_DISC",
    ],
    "product": [
        "PRODUCT_ID", "MANUFACTURER", "DEPARTMENT", "BRAND", "COMMODITY_DESC",
        "SUB_COMMODITY_DESC", "CURR_SIZE_OF_PRODUCT",
    ],
    "hh_demographic": [
        "household_key", "AGE_DESC", "MARITAL_STATUS_CODE", "INCOME_DESC", "HOMEOWNER_DESC",
        "HH_COMP_DESC", "HOUSEHOLD_SIZE_DESC", "KID_CATEGORY_DESC",
    ],
    "campaign_desc": ["CAMPAIGN", "DESCRIPTION", "START_DAY", "END_DAY"],
    "campaign_table": ["household_key", "DESCRIPTION", "CAMPAIGN"],
    "coupon": ["COUPON_UPC", "PRODUCT_ID", "CAMPAIGN"],
    "coupon_redempt": ["household_key", "DAY", "COUPON_UPC", "CAMPAIGN"],
}

FEEDS = list(FEED_COLUMNS)

# Declared unique keys of the feeds that should have one.
FEED_KEYS: dict[str, list[str]] = {
    "product": ["PRODUCT_ID"],
    "hh_demographic": ["household_key"],
    "campaign_desc": ["CAMPAIGN"],
    "campaign_table": ["household_key", "CAMPAIGN"],
}


def text_schema(columns: list[str]) -> T.StructType:
    """An all-string schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def feed_path(feed_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a feed inside a feed folder."""
    return f"{feed_dir.rstrip('/')}/{name}.{fmt}"


def source_file_name() -> Column:
    """The base name of each row's file as it is in the folder; Spark gives it URL-encoded, but for '+'."""
    name = F.col("_metadata.file_name")
    # Decoding takes long in each row, and few names need it.
    return F.when(name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)


def read_feed(
    spark: SparkSession, feed_dir: str, name: str, fmt: str = "parquet", source_file: str | None = None, line_breaks: bool = True
) -> DataFrame:
    """Scan one feed as text with its declared schema.

    Parquet feeds are projected onto the declared names and cast to string; CSV feeds are
    parsed with the raw-text options of ``read_csv_text``. A missing feed or column fails
    the scan. With ``source_file``, a column of that name holds the name of each row's file.
    ``line_breaks`` is for CSV feeds, as in ``read_csv_text``.
    """
    path = feed_path(feed_dir, name, fmt)
    columns = FEED_COLUMNS[name]
    df = read_csv_text(spark, path, columns, line_breaks) if fmt == "csv" else spark.read.parquet(path)
    if fmt == "csv":
        # The reader gives null for an empty field; CSV has no other null.
        df = df.select(*[F.coalesce(c, F.lit("")).alias(c) for c in columns], "_metadata")
    file = [source_file_name().alias(source_file)] if source_file else []
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns], *file)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Read headed CSV as raw text: empty fields stay '', 'NA' and 'null' stay literal,
    padding is kept, doubled quotes unescape, and malformed rows fail the scan.

    With ``line_breaks``, quoted values may hold line breaks, and each file is read by one
    task. Without, every line is a row, and large files are split over many tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", line_breaks)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", False)
    return reader.csv(path)
