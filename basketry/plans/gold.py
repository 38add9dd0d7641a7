"""Silver to gold: the dimensional model of sales and coupon redemptions.

Six dimensions, two facts and two bridges, each a DataFrame function of silver tables.
Column order and types follow ``GOLD_SCHEMAS``; ``conform`` enforces them so an
overflowing value stops the build rather than being cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.cleaning import UNICODE_WHITESPACE
from basketry.operators.conform import cents_to_decimal, conform
from basketry.operators.keys import number_stored_rows, with_row_ids
from basketry.plans.silver import HOUSEHOLD_TEXT, PRODUCT_TEXT, TRANSACTION_MONEY

# Declared gold schemas; the first column is the primary key.
GOLD_SCHEMAS: dict[str, str] = {
    "dim_date": "date_key date, year int, month int, month_name string, quarter int, week_no int",
    "dim_product": (
        "product_id bigint, manufacturer bigint, department string, brand string, "
        "commodity_desc string, sub_commodity_desc string, curr_size_of_product string"
    ),
    "dim_household": (
        "household_key bigint, age_desc string, marital_status_code string, income_desc string, "
        "homeowner_desc string, hh_comp_desc string, household_size_desc string, kid_category_desc string"
    ),
    "dim_store": "store_id bigint",
    "dim_campaign": "campaign int, campaign_type string, start_date date, end_date date",
    "dim_coupon": "coupon_upc bigint",
    "fact_sales": (
        "sale_id bigint, household_key bigint, product_id bigint, store_id bigint, date_key date, "
        "basket_id bigint, week_no int, quantity bigint, sales_value decimal(12,2), "
        "retail_disc decimal(12,2), coupon_disc decimal(12,2), coupon_match_disc decimal(12,2)"
    ),
    "fact_coupon_redemption": (
        "redemption_id bigint, household_key bigint, coupon_upc bigint, campaign int, date_key date"
    ),
    "bridge_campaign_household": "campaign_household_id bigint, campaign int, household_key bigint",
    "bridge_coupon_product": "coupon_product_id bigint, coupon_upc bigint, product_id bigint, campaign int",
}

GOLD_TABLES = list(GOLD_SCHEMAS)

# Primary key of each gold table.
PRIMARY_KEYS = {name: ddl.split()[0] for name, ddl in GOLD_SCHEMAS.items()}

# Declared non-null columns other than primary keys.
NOT_NULL_COLUMNS: list[tuple[str, str]] = [
    ("dim_date", "year"), ("dim_date", "month"), ("dim_date", "month_name"), ("dim_date", "quarter"),
    ("fact_sales", "household_key"), ("fact_sales", "product_id"), ("fact_sales", "store_id"),
    ("fact_sales", "date_key"),
    ("fact_coupon_redemption", "household_key"), ("fact_coupon_redemption", "coupon_upc"),
    ("fact_coupon_redemption", "campaign"), ("fact_coupon_redemption", "date_key"),
    ("bridge_campaign_household", "campaign"), ("bridge_campaign_household", "household_key"),
    ("bridge_coupon_product", "coupon_upc"), ("bridge_coupon_product", "product_id"),
    ("bridge_coupon_product", "campaign"),
]

# Foreign keys: (child table, column, parent table); the parent key has the same name.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("fact_sales", "household_key", "dim_household"),
    ("fact_sales", "product_id", "dim_product"),
    ("fact_sales", "store_id", "dim_store"),
    ("fact_sales", "date_key", "dim_date"),
    ("fact_coupon_redemption", "household_key", "dim_household"),
    ("fact_coupon_redemption", "coupon_upc", "dim_coupon"),
    ("fact_coupon_redemption", "campaign", "dim_campaign"),
    ("fact_coupon_redemption", "date_key", "dim_date"),
    ("bridge_campaign_household", "campaign", "dim_campaign"),
    ("bridge_campaign_household", "household_key", "dim_household"),
    ("bridge_coupon_product", "coupon_upc", "dim_coupon"),
    ("bridge_coupon_product", "product_id", "dim_product"),
    ("bridge_coupon_product", "campaign", "dim_campaign"),
]

# Surrogate id column of the tables that carry one.
SURROGATE_IDS = {
    "fact_sales": "sale_id",
    "fact_coupon_redemption": "redemption_id",
    "bridge_campaign_household": "campaign_household_id",
    "bridge_coupon_product": "coupon_product_id",
}

# Descriptor value for households without demographics.
UNKNOWN_HOUSEHOLD = "Unknown"


def _ddl_without(table: str, column: str) -> str:
    return ", ".join(p.strip() for p in GOLD_SCHEMAS[table].split(", ") if not p.strip().startswith(column + " "))


def dim_date(transactions: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """One row per date seen in kept sales or redemptions, with calendar parts.

    week_no is the smallest week among the date's sale lines, null for redemption-only
    dates. The union is reduced by a partial aggregate per date before the shuffle.
    """
    dates = transactions.select(F.col("transaction_date").alias("date_key"), F.col("week_no")).unionByName(
        coupon_redempt.select(F.col("redemption_date").alias("date_key"), F.lit(None).cast("bigint").alias("week_no"))
    )
    per_date = dates.groupBy("date_key").agg(F.min("week_no").alias("week_no"))
    df = per_date.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "MMM").alias("month_name"),
        F.quarter("date_key").alias("quarter"),
        "week_no",
    )
    return conform(df, GOLD_SCHEMAS["dim_date"], "dim_date")


def dim_product(products: DataFrame) -> DataFrame:
    """Every cleaned catalogue product with its seven descriptive columns, sold or not."""
    return conform(products.select("product_id", "manufacturer", *PRODUCT_TEXT), GOLD_SCHEMAS["dim_product"], "dim_product")


def active_households(transactions: DataFrame, campaign_table: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Distinct households with a kept sale, an enrolment or a redemption."""
    keys = (
        transactions.select("household_key")
        .unionByName(campaign_table.select("household_key"))
        .unionByName(coupon_redempt.select("household_key"))
    )
    return keys.distinct()


def dim_household(
    transactions: DataFrame, campaign_table: DataFrame, coupon_redempt: DataFrame, households: DataFrame
) -> DataFrame:
    """Active households with their trimmed demographics; missing or null values are 'Unknown'.

    Demographics-only households are left out. An empty descriptor stays empty.
    """
    active = active_households(transactions, campaign_table, coupon_redempt)
    demo = households.select("household_key", *HOUSEHOLD_TEXT)
    joined = active.join(demo, "household_key", "left")
    df = joined.select(
        "household_key", *[F.coalesce(F.col(c), F.lit(UNKNOWN_HOUSEHOLD)).alias(c) for c in HOUSEHOLD_TEXT]
    )
    return conform(df, GOLD_SCHEMAS["dim_household"], "dim_household")


def dim_store(transactions: DataFrame) -> DataFrame:
    """Distinct stores of the kept sale lines."""
    return conform(transactions.select("store_id").distinct(), GOLD_SCHEMAS["dim_store"], "dim_store")


def dim_campaign(campaign_desc: DataFrame) -> DataFrame:
    """Campaign id (32-bit), type and inclusive run dates."""
    df = campaign_desc.select("campaign", F.col("description").alias("campaign_type"), "start_date", "end_date")
    return conform(df, GOLD_SCHEMAS["dim_campaign"], "dim_campaign")


def dim_coupon(coupon: DataFrame, coupon_redempt: DataFrame) -> DataFrame:
    """Every coupon issued or redeemed, including coupons of uncatalogued products."""
    coupons = coupon.select("coupon_upc").unionByName(coupon_redempt.select("coupon_upc")).distinct()
    return conform(coupons, GOLD_SCHEMAS["dim_coupon"], "dim_coupon")


def _sales_money() -> dict[str, Column]:
    """The money of cleaned lines as decimals; it is rounded to cents, so whole cents give its digits."""
    return {c: cents_to_decimal(F.rint(F.col(c) * 100), 12) for c in TRANSACTION_MONEY}


def fact_sales_lines(transactions: DataFrame) -> DataFrame:
    """Every kept line with decimal money and its date key, without the surrogate id."""
    df = transactions.withColumnRenamed("transaction_date", "date_key")
    return conform(df, _ddl_without("fact_sales", "sale_id"), "fact_sales", _sales_money())


def fact_sales(transactions: DataFrame, stored: bool = False) -> DataFrame:
    """Sales fact with ``sale_id`` numbering the lines 1..N in the order of their files.

    ``stored`` says that ``transactions`` is a table as read from its files; its lines are
    then numbered where they stand instead of being written once more.
    """
    if not stored:
        return with_row_ids(fact_sales_lines(transactions), "sale_id")
    numbered = number_stored_rows(transactions, "sale_id").withColumnRenamed("transaction_date", "date_key")
    return conform(numbered, GOLD_SCHEMAS["fact_sales"], "fact_sales", _sales_money())


def fact_coupon_redemption_rows(coupon_redempt: DataFrame) -> DataFrame:
    """Every redemption, repeats kept, without the surrogate id."""
    df = coupon_redempt.withColumnRenamed("redemption_date", "date_key")
    return conform(df, _ddl_without("fact_coupon_redemption", "redemption_id"), "fact_coupon_redemption")


def fact_coupon_redemption(coupon_redempt: DataFrame, stored: bool = False) -> DataFrame:
    """Redemption fact with ``redemption_id`` numbering the rows 1..N in the order of their files."""
    if not stored:
        return with_row_ids(fact_coupon_redemption_rows(coupon_redempt), "redemption_id")
    numbered = number_stored_rows(coupon_redempt, "redemption_id").withColumnRenamed("redemption_date", "date_key")
    return conform(numbered, GOLD_SCHEMAS["fact_coupon_redemption"], "fact_coupon_redemption")


def bridge_campaign_household_pairs(campaign_table: DataFrame) -> DataFrame:
    """Distinct (campaign, household) enrolments."""
    df = campaign_table.select("campaign", "household_key").distinct()
    return conform(df, _ddl_without("bridge_campaign_household", "campaign_household_id"), "bridge_campaign_household")


def bridge_campaign_household(campaign_table: DataFrame) -> DataFrame:
    """Enrolment bridge; ids follow (campaign, household_key) order, so rebuilds repeat them."""
    return with_row_ids(bridge_campaign_household_pairs(campaign_table), "campaign_household_id", ["campaign", "household_key"])


def bridge_coupon_product_triples(coupon: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Distinct (coupon, product, campaign) triples whose product is catalogued."""
    catalogued = coupon.select("coupon_upc", "product_id", "campaign").join(
        dim_product_df.select("product_id"), "product_id", "left_semi"
    )
    df = catalogued.distinct()
    return conform(df, _ddl_without("bridge_coupon_product", "coupon_product_id"), "bridge_coupon_product")


def bridge_coupon_product(coupon: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Coupon-product bridge; ids follow (coupon_upc, product_id, campaign) order."""
    return with_row_ids(
        bridge_coupon_product_triples(coupon, dim_product_df), "coupon_product_id", ["coupon_upc", "product_id", "campaign"]
    )


# DuckDB SQL of the sales fact (without sale_id) over the raw feed view transaction_data,
# as a WITH-clause body, for check queries that test reports end to end.
FACT_SALES_DUCKDB_CTE = """
fact_sales AS (
  SELECT household_key, product_id, store_id, date_key, basket_id, week_no, quantity,
         CAST(sales AS DECIMAL(12,2)) AS sales_value,
         CAST(CASE WHEN retail > 0 THEN -retail ELSE retail END AS DECIMAL(12,2)) AS retail_disc,
         CAST(coupon AS DECIMAL(12,2)) AS coupon_disc,
         CAST(match AS DECIMAL(12,2)) AS coupon_match_disc
  FROM (
    SELECT CAST(household_key AS BIGINT) AS household_key, CAST(PRODUCT_ID AS BIGINT) AS product_id,
           CAST(STORE_ID AS BIGINT) AS store_id,
           DATE '2012-01-01' + CAST(CAST(DAY AS BIGINT) - 1 AS INTEGER) AS date_key,
           CAST(BASKET_ID AS BIGINT) AS basket_id, CAST(WEEK_NO AS INTEGER) AS week_no,
           CAST(QUANTITY AS BIGINT) AS quantity,
           round_even(CAST(SALES_VALUE AS DOUBLE) * 100, 0) / 100 AS sales,
           round_even(CAST(RETAIL_DISC AS DOUBLE) * 100, 0) / 100 AS retail,
           round_even(CAST(COUPON_DISC AS DOUBLE) * 100, 0) / 100 AS coupon,
           round_even(CAST(COUPON_MATCH_DISC AS DOUBLE) * 100, 0) / 100 AS match
    FROM transaction_data) t
  WHERE NOT (quantity = 0 AND sales = 0))"""

# DuckDB SQL of the product dimension over the raw feed view product, as a WITH-clause body.
DIM_PRODUCT_DUCKDB_CTE = """
dim_product AS (
  SELECT CAST(PRODUCT_ID AS BIGINT) AS product_id, CAST(MANUFACTURER AS BIGINT) AS manufacturer,
         {department} AS department, {commodity} AS commodity_desc
  FROM product)""".format(
    **{
        name: "COALESCE(NULLIF(trim({col}, '{ws}'), ''), 'UNKNOWN')".format(col=col, ws=UNICODE_WHITESPACE)
        for name, col in (("department", "DEPARTMENT"), ("commodity", "COMMODITY_DESC"))
    }
)
