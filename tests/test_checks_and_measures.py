"""Quality checks, profiles, validation and dashboard measures on small made-up feeds."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from basketry.operators.profile import TableProfile
from basketry.plans import baskets, measures, quality, validation
from basketry.plans.gold import NOT_NULL_COLUMNS
from tests.conftest import DEFAULT_ROWS, tiny_warehouse

LINE = DEFAULT_ROWS["transaction_data"][0]
PRODUCT = DEFAULT_ROWS["product"][0]
HOUSEHOLD = DEFAULT_ROWS["hh_demographic"][0]


def test_validation_counts_duplicates_nulls_and_orphans(spark):
    wh = tiny_warehouse(spark, transaction_data=[LINE, dict(LINE, STORE_ID=8), dict(LINE, STORE_ID=8)])
    table, column = NOT_NULL_COLUMNS[0]
    nulled = wh.gold_table(table).withColumn(column, F.lit(None))
    broken = {"dim_store": wh.dim_store.where("store_id = 7").union(wh.dim_store.where("store_id = 7"))}
    keys = {r.table_name: r.duplicate_keys for r in validation.check_primary_key(lambda t: broken.get(t, wh.gold_table(t))).collect()}
    assert {t for t, n in keys.items() if n} == {"dim_store"} and keys["dim_store"] == 1
    orphans = validation.check_foreign_keys(lambda t: broken.get(t, wh.gold_table(t))).where("orphan_rows > 0").collect()
    assert [(r.child_table, r.column_name, r.orphan_rows) for r in orphans] == [("fact_sales", "store_id", 2)]
    nulls = validation.check_not_null(lambda t: nulled if t == table else wh.gold_table(t)).where("null_rows > 0").collect()
    assert [(r.table_name, r.column_name, r.null_rows) for r in nulls] == [(table, column, nulled.count())]
    ids = {r.table_name: (r.rows, r.distinct_ids, r.min_id, r.max_id) for r in validation.surrogate_key_report(wh.gold_table).collect()}
    assert len(ids) == 4 and ids["fact_sales"] == (3, 3, 1, 3)


def test_quality_checks_before_and_after_cleaning(spark):
    lines = [dict(LINE, RETAIL_DISC="0.75"), dict(LINE, RETAIL_DISC="-1"), dict(LINE, QUANTITY=0, SALES_VALUE="0"), dict(LINE, QUANTITY=-2, SALES_VALUE="-3")]
    products = [PRODUCT, dict(PRODUCT, PRODUCT_ID=101, DEPARTMENT=" "), dict(PRODUCT, PRODUCT_ID=102, CURR_SIZE_OF_PRODUCT="")]
    wh = tiny_warehouse(spark, transaction_data=lines, product=products, coupon=DEFAULT_ROWS["coupon"] * 3)
    assert tuple(quality.dq_bronze_positive_discount(wh.bronze("transaction_data")).first()) == (1, Decimal("0.75"))
    assert quality.dq_silver_positive_discount(wh.transactions).first()[0] == 0
    assert quality.dq_silver_duplicates(wh.coupon).first()[0] == 0
    assert quality.dq_silver_duplicates(wh.coupon.union(wh.coupon)).first()[0] == 1
    assert tuple(quality.dq_silver_unknowns(wh.products).first()) == (1, 1)
    audit = {r.table_name: (r.rows_before, r.rows_dropped, r.rows_after) for r in quality.load_audit(wh).collect()}
    assert audit == {"transactions": (4, 1, 3), "coupon": (3, 2, 1)}


def test_gold_report_counts_each_orphan_row(spark):
    lines = [dict(LINE, PRODUCT_ID=999), dict(LINE, PRODUCT_ID=999), dict(LINE, QUANTITY=-2, SALES_VALUE="-3")]
    redemptions = [dict(household_key=1, DAY=3, COUPON_UPC=5000, CAMPAIGN=77)]
    report = quality.dq_gold_report(tiny_warehouse(spark, transaction_data=lines, coupon_redempt=redemptions)).collect()
    assert len(report) == 11
    assert [tuple(r) for r in report if r.issues] == [
        ("orphan_product_fk", 2), ("negative_quantity", 1), ("negative_sales", 1), ("orphan_redemption_campaign_fk", 1)
    ]


def test_profile_of_numbers_and_duplicates(spark):
    rows = [("1", "2.5"), ("01", "2.5"), ("2", "4"), ("3", None)]
    profile = TableProfile(spark.createDataFrame(rows, "k string, v string"), "t")
    assert [tuple(r) for r in profile.shape().collect()] == [("t", "k", 1, "bigint", 4, 4), ("t", "v", 2, "double", 3, 4)]
    numbers = {r.column_name: r for r in profile.numeric().collect()}
    v = numbers["v"]
    assert (v["count"], v["mean"], v["min"], v["p25"], v["p50"], v["p75"], v["max"]) == (3, 3.0, 2.5, 2.5, 2.5, 3.25, 4.0)
    assert profile.duplicate_keys(["k"]).first().surplus_rows == 1
    assert tuple(profile.duplicate_rows().first()) == ("t", 4, 1)


def test_trend_leaves_out_a_partial_last_month(spark):
    def months(*days):
        return [(r.month, r.revenue) for r in measures.revenue_trend(tiny_warehouse(spark, transaction_data=[dict(LINE, DAY=d) for d in days])).collect()]

    assert months(1, 2, 41) == [(1, Decimal("5.00"))]
    assert months(1, 60) == [(1, Decimal("2.50")), (2, Decimal("2.50"))]


def test_income_bands_and_slices(spark):
    incomes = {1: "50-74K", 2: "Under 15K", 3: "250K+", 4: None}
    people = [dict(HOUSEHOLD, household_key=h, INCOME_DESC=i) for h, i in incomes.items()]
    lines = [dict(LINE, household_key=h, BASKET_ID=h, STORE_ID=h % 2, SALES_VALUE=str(h)) for h in incomes]
    enrolled = [dict(household_key=h, DESCRIPTION="TypeA", CAMPAIGN=1) for h in incomes]
    wh = tiny_warehouse(spark, hh_demographic=people, transaction_data=lines, campaign_table=enrolled)
    assert [tuple(r) for r in measures.revenue_by_income_band(wh).collect()] == [("200K+", Decimal("3.00"), 1), ("Under 100K", Decimal("3.00"), 2)]
    assert [tuple(r) for r in measures.response_by_income_band(wh).collect()] == [("200K+", 1, 0, 0.0), ("Under 100K", 2, 1, 0.5)]
    known = measures.slice_warehouse(wh, {"dim_household": F.col("income_desc") != "Unknown"})
    assert [tuple(r) for r in measures.top_stores(known).collect()] == [(1, Decimal("4.00")), (0, Decimal("2.00"))]
    assert tuple(measures.redemption_rate(known).first()) == (3, 1, 1 / 3)
    one_store = measures.sliced_measures(wh, {"dim_store": F.col("store_id") == 0}).first()
    assert (one_store.revenue, one_store.baskets) == (Decimal("6.00"), 2)


def test_pairs_bought_together(spark):
    products = [dict(PRODUCT, PRODUCT_ID=100 + i, COMMODITY_DESC=c) for i, c in enumerate(["SOUP", "TEA", "MILK", " "])]
    contents = {1: [0, 1, 1], 2: [0, 1, 2], 3: [0, 3], 4: [3]}
    lines = [dict(LINE, BASKET_ID=b, PRODUCT_ID=100 + i) for b, items in contents.items() for i in items]
    rows = baskets.commodity_pair_affinity(tiny_warehouse(spark, product=products, transaction_data=lines), 0.5).collect()
    assert [tuple(r) for r in rows] == [("SOUP", "TEA", 2, 0.5, 2 / 3, 1.0, 4 / 3)]


def test_campaign_feeds_are_cleaned(spark):
    wh = tiny_warehouse(
        spark, campaign_desc=[dict(CAMPAIGN=1, DESCRIPTION=" TypeA ", START_DAY=1, END_DAY=32)],
        campaign_table=[dict(household_key=1, DESCRIPTION=" TypeA", CAMPAIGN=1)] * 2, coupon_redempt=DEFAULT_ROWS["coupon_redempt"] * 2,
    )
    campaign = wh.dim_campaign.first()
    assert set(campaign) == {1, "TypeA", date(2012, 1, 1), date(2012, 2, 1)}
    assert wh.campaign_table.count() == 2 and "TypeA" in tuple(wh.campaign_table.first())
    assert wh.coupon_redempt.count() == 2 and date(2012, 1, 3) in tuple(wh.coupon_redempt.first())
    assert [r.store_id for r in wh.dim_store.collect()] == [7]
