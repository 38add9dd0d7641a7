"""Bronze to silver: one cleaning job per feed.

Every cleaner is a lazy ``DataFrame -> DataFrame`` function: names lower-cased, the
bronze load stamp replaced by one ``_processed_at`` per run, then the feed's rules.
Only the coupon cleaner shuffles (to drop identical rows); the others are narrow
projections and filters that stream through the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.cleaning import (
    DAY_ONE,
    day_to_date,
    fill_blank,
    lowercase_columns,
    negate_positive,
    round_cents,
    strict_double,
    strict_long,
    strip_whitespace,
)

# Silver table name produced from each bronze feed.
SILVER_TABLES = {
    "transaction_data": "transactions",
    "product": "products",
    "hh_demographic": "households",
    "campaign_desc": "campaign_desc",
    "campaign_table": "campaign_table",
    "coupon": "coupon",
    "coupon_redempt": "coupon_redempt",
}

LINEAGE = ["_source_file", "_processed_at"]

TRANSACTION_LONGS = ["household_key", "basket_id", "product_id", "quantity", "store_id", "trans_time", "week_no"]
TRANSACTION_MONEY = ["sales_value", "retail_disc", "coupon_disc", "coupon_match_disc"]
TRANSACTION_COLUMNS = [
    "household_key", "basket_id", "product_id", "quantity", "sales_value", "store_id",
    "retail_disc", "trans_time", "week_no", "coupon_disc", "coupon_match_disc", "transaction_date",
]
PRODUCT_TEXT = ["department", "brand", "commodity_desc", "sub_commodity_desc", "curr_size_of_product"]
HOUSEHOLD_TEXT = [
    "age_desc", "marital_status_code", "income_desc", "homeowner_desc", "hh_comp_desc",
    "household_size_desc", "kid_category_desc",
]


def restamp_lineage(df: DataFrame, processed_at: str) -> DataFrame:
    """Lower-case names, keep ``_source_file``, replace ``_loaded_at`` by ``_processed_at``."""
    df = lowercase_columns(df)
    if "_loaded_at" in df.columns:
        df = df.drop("_loaded_at")
    if "_source_file" not in df.columns:
        df = df.withColumn("_source_file", F.lit(None).cast("string"))
    return df.withColumn("_processed_at", F.lit(processed_at))


def _with_lineage(df: DataFrame, columns: list[str], lineage: bool) -> DataFrame:
    return df.select(*columns, *(LINEAGE if lineage else []))


def typed_transactions(df: DataFrame, anchor: str = DAY_ONE) -> DataFrame:
    """Cast, round, fix signs and date raw basket lines, before the non-sale filter."""
    df = df.withColumns({c: strict_long(c) for c in TRANSACTION_LONGS + ["day"]})
    df = df.withColumns({c: round_cents(strict_double(c)) for c in TRANSACTION_MONEY})
    return df.withColumns(
        {"retail_disc": negate_positive("retail_disc"), "transaction_date": day_to_date(F.col("day"), anchor)}
    ).drop("day")


def is_non_sale(df: DataFrame) -> F.Column:
    """A line with no units and no (cent-rounded) money charged."""
    return (F.col("quantity") == 0) & (F.col("sales_value") == 0.0)


def silver_transactions(bronze: DataFrame, processed_at: str, anchor: str = DAY_ONE, lineage: bool = True) -> DataFrame:
    """Typed basket lines; lines with quantity 0 and rounded sales 0 are dropped, returns stay."""
    df = typed_transactions(restamp_lineage(bronze, processed_at), anchor)
    return _with_lineage(df.where(~is_non_sale(df)), TRANSACTION_COLUMNS, lineage)


def silver_products(bronze: DataFrame, processed_at: str, lineage: bool = True) -> DataFrame:
    """Integer ids; descriptive text stripped, blank or null text becomes UNKNOWN; all rows kept."""
    df = restamp_lineage(bronze, processed_at)
    df = df.withColumns({"product_id": strict_long("product_id"), "manufacturer": strict_long("manufacturer")})
    df = df.withColumns({c: fill_blank(c) for c in PRODUCT_TEXT})
    return _with_lineage(df, ["product_id", "manufacturer", *PRODUCT_TEXT], lineage)


def silver_households(bronze: DataFrame, processed_at: str, lineage: bool = True) -> DataFrame:
    """Integer key; category text stripped of surrounding white space, nothing filled."""
    df = restamp_lineage(bronze, processed_at)
    df = df.withColumn("household_key", strict_long("household_key"))
    df = df.withColumns({c: strip_whitespace(c) for c in HOUSEHOLD_TEXT})
    return _with_lineage(df, ["household_key", *HOUSEHOLD_TEXT], lineage)


def silver_campaign_desc(bronze: DataFrame, processed_at: str, anchor: str = DAY_ONE, lineage: bool = True) -> DataFrame:
    """Stripped campaign type, integer id, start and end day indexes as dates."""
    df = restamp_lineage(bronze, processed_at)
    df = df.withColumns(
        {
            "description": strip_whitespace("description"),
            "campaign": strict_long("campaign"),
            "start_date": day_to_date(strict_long("start_day"), anchor),
            "end_date": day_to_date(strict_long("end_day"), anchor),
        }
    )
    return _with_lineage(df, ["campaign", "description", "start_date", "end_date"], lineage)


def silver_campaign_table(bronze: DataFrame, processed_at: str, lineage: bool = True) -> DataFrame:
    """Stripped type text and integer keys; repeated enrolments stay."""
    df = restamp_lineage(bronze, processed_at)
    df = df.withColumns(
        {
            "description": strip_whitespace("description"),
            "household_key": strict_long("household_key"),
            "campaign": strict_long("campaign"),
        }
    )
    return _with_lineage(df, ["household_key", "description", "campaign"], lineage)


def typed_coupon(bronze: DataFrame, processed_at: str) -> DataFrame:
    """Coupon rows with integer keys and lineage, before duplicate removal."""
    df = restamp_lineage(bronze, processed_at)
    df = df.withColumns({c: strict_long(c) for c in ["coupon_upc", "product_id", "campaign"]})
    return df.select("coupon_upc", "product_id", "campaign", *LINEAGE)


def silver_coupon(bronze: DataFrame, processed_at: str, lineage: bool = True) -> DataFrame:
    """Integer keys; rows with the same three keys are kept once, with the first file's name.

    The aggregate runs map-side first, so a hot repeated row is collapsed in each task
    before the shuffle.
    """
    keys = ["coupon_upc", "product_id", "campaign"]
    df = typed_coupon(bronze, processed_at).groupBy(*keys).agg(*[F.min(c).alias(c) for c in LINEAGE])
    return _with_lineage(df, ["coupon_upc", "product_id", "campaign"], lineage)


def silver_coupon_redempt(bronze: DataFrame, processed_at: str, anchor: str = DAY_ONE, lineage: bool = True) -> DataFrame:
    """Integer keys and a redemption date; identical redemptions all stay."""
    df = restamp_lineage(bronze, processed_at)
    df = df.withColumns(
        {
            "household_key": strict_long("household_key"),
            "coupon_upc": strict_long("coupon_upc"),
            "campaign": strict_long("campaign"),
            "redemption_date": day_to_date(strict_long("day"), anchor),
        }
    )
    return _with_lineage(df, ["household_key", "coupon_upc", "campaign", "redemption_date"], lineage)


# Cleaner for each bronze feed; transaction, campaign and redemption cleaners take the anchor date.
CLEANERS = {
    "transaction_data": silver_transactions,
    "product": silver_products,
    "hh_demographic": silver_households,
    "campaign_desc": silver_campaign_desc,
    "campaign_table": silver_campaign_table,
    "coupon": silver_coupon,
    "coupon_redempt": silver_coupon_redempt,
}
