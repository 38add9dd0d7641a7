from datetime import date

import pytest
from pyspark.sql import functions as F

from basketry.operators.conform import cents_to_decimal
from basketry.operators.keys import with_row_ids
from basketry.plans import gold
from tests.conftest import DEFAULT_ROWS, tiny_warehouse

LINE = DEFAULT_ROWS["transaction_data"][0]


def test_dim_date_takes_smallest_week_and_null_for_redemption_only_dates(spark):
    lines = [dict(LINE, DAY=5, WEEK_NO=3), dict(LINE, DAY=5, WEEK_NO=2)]
    redemptions = [dict(household_key=1, DAY=9, COUPON_UPC=5000, CAMPAIGN=1)]
    wh = tiny_warehouse(spark, transaction_data=lines, coupon_redempt=redemptions)
    rows = {r.date_key: r for r in wh.dim_date.collect()}
    assert rows[date(2012, 1, 5)].week_no == 2
    assert rows[date(2012, 1, 9)].week_no is None
    assert rows[date(2012, 1, 5)].month_name == "Jan" and rows[date(2012, 1, 5)].quarter == 1


def test_dim_household_fills_unknown_and_leaves_out_demographics_only(spark):
    demo = [dict(household_key=1, AGE_DESC="35-44", INCOME_DESC=None, KID_CATEGORY_DESC=""), dict(household_key=99, AGE_DESC="65+")]
    lines = [LINE, dict(LINE, household_key=2)]
    wh = tiny_warehouse(spark, transaction_data=lines, hh_demographic=demo)
    rows = {r.household_key: r for r in wh.dim_household.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].age_desc == "35-44" and rows[1].income_desc == "Unknown" and rows[1].kid_category_desc == ""
    assert rows[2].age_desc == "Unknown"


def test_repeats_kept_in_fact_and_collapsed_in_bridge(spark):
    red = DEFAULT_ROWS["coupon_redempt"] * 2
    enrol = DEFAULT_ROWS["campaign_table"] * 2
    wh = tiny_warehouse(spark, coupon_redempt=red, campaign_table=enrol)
    assert wh.fact_coupon_redemption.count() == 2
    assert wh.bridge_campaign_household.count() == 1


def test_coupon_of_uncatalogued_product_is_in_dim_coupon_not_in_bridge(spark):
    coupons = [dict(COUPON_UPC=5000, PRODUCT_ID=100, CAMPAIGN=1), dict(COUPON_UPC=6000, PRODUCT_ID=555, CAMPAIGN=1)]
    wh = tiny_warehouse(spark, coupon=coupons)
    assert {r.coupon_upc for r in wh.dim_coupon.collect()} == {5000, 6000}
    assert {r.coupon_upc for r in wh.bridge_coupon_product.collect()} == {5000}


def test_whole_cents_give_the_same_decimals_as_a_cast(spark):
    amounts = [0.0, 0.01, -0.29, 1.1, 4.35, 1234567.89, -9999999999.99, 9999999999.99, 1e10, -1e300, None]
    df = spark.createDataFrame([(a,) for a in amounts], "v double")
    rows = df.select(cents_to_decimal(F.rint(F.col("v") * 100), 12).alias("quick"), F.col("v").try_cast("decimal(12,2)").alias("cast"))
    assert dict(rows.dtypes) == {"quick": "decimal(12,2)", "cast": "decimal(12,2)"}
    assert all(r.quick == r["cast"] for r in rows.collect())


def test_conform_fails_on_overflow(spark):
    with pytest.raises(Exception):
        tiny_warehouse(spark, transaction_data=[dict(LINE, SALES_VALUE="1e10")]).sales.collect()
    with pytest.raises(Exception):
        tiny_warehouse(spark, campaign_desc=[dict(CAMPAIGN=3000000000, DESCRIPTION="TypeA", START_DAY=1, END_DAY=2)]).dim_campaign.collect()


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_row_ids_are_gapless_and_repeatable(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(partitions)
    first = with_row_ids(df, "rid", ["a", "b"])
    second = with_row_ids(df.repartition(partitions + 2), "rid", ["a", "b"])
    ids = sorted(r.rid for r in first.collect())
    assert ids == list(range(1, 1001))
    assert sorted(first.collect()) == sorted(second.collect())
    # Ordered numbering follows the value order.
    ordered = [(r.a, r.b) for r in first.orderBy("rid").collect()]
    assert ordered == sorted(ordered)


def test_scan_order_ids_for_the_sales_fact(spark, data_dir):
    from basketry.plans.warehouse import Warehouse

    wh = Warehouse.from_feeds(spark, f"{data_dir}/sf0.001")
    a = wh.fact_sales
    stats = a.agg(F.count("*"), F.count_distinct("sale_id"), F.min("sale_id"), F.max("sale_id")).first()
    assert stats[0] == stats[1] == stats[3] and stats[2] == 1
    b = Warehouse.from_feeds(spark, f"{data_dir}/sf0.001").fact_sales
    assert a.exceptAll(b).count() == 0


def test_gold_schemas_match_declarations(spark):
    wh = tiny_warehouse(spark)
    for table in gold.GOLD_TABLES:
        got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wh.gold_table(table).schema.fields)
        assert got == gold.GOLD_SCHEMAS[table], table
