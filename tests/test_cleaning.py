from datetime import date

import pytest
from pyspark.sql import functions as F

from basketry.functions import cleaning
from basketry.functions.cleaning import day_to_date, fill_blank, negate_positive, round_cents, strict_double, strict_long, strip_whitespace
from tests.conftest import tiny_warehouse


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strict_long_parses_plain_digits(spark):
    rows = one_col(spark, ["0042", "-7", " 9 "]).select(strict_long("v").alias("x")).collect()
    assert [r.x for r in rows] == [42, -7, 9]


@pytest.mark.parametrize("bad", ["", "1.0", "abc", "99999999999999999999", None])
def test_strict_long_rejects_malformed_text(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad]).select(strict_long("v")).collect()


def test_round_cents_is_half_even_on_the_scaled_double(spark):
    values = ["0.125", "1.015", "0.545", "2.220446049250313e-16", "-0.001", "3.99"]
    df = one_col(spark, values).select(round_cents(F.col("v").cast("double")).alias("x"))
    got = [r.x for r in df.collect()]
    assert got == [0.12, 1.01, 0.55, 0.0, 0.0, 3.99]
    # Zero is always positive zero.
    assert all(str(x) != "-0.0" for x in got)


def test_negate_positive_only_flips_positive_values(spark):
    df = one_col(spark, [3.99, -1.0, 0.0], "double").select(negate_positive("v").alias("x"))
    assert [r.x for r in df.collect()] == [-3.99, -1.0, 0.0]


def test_day_index_to_date(spark):
    df = one_col(spark, [1, 60, 289, 711], "int").select(day_to_date(F.col("v")).alias("d"))
    assert [r.d for r in df.collect()] == [date(2012, 1, 1), date(2012, 2, 29), date(2012, 10, 15), date(2013, 12, 11)]


def test_whitespace_rules(spark):
    df = one_col(spark, ["\t", "  x  ", "", None, " y　"])
    out = df.select(fill_blank("v").alias("f"), strip_whitespace("v").alias("s")).collect()
    assert [r.f for r in out] == ["UNKNOWN", "x", "UNKNOWN", "UNKNOWN", "y"]
    assert [r.s for r in out] == ["", "x", "", None, "y"]


def test_silver_transactions_drops_only_non_sale_lines(spark):
    base = dict(household_key=1, BASKET_ID=10, DAY=1, PRODUCT_ID=100, STORE_ID=7, RETAIL_DISC="3.99",
                TRANS_TIME=900, WEEK_NO=1, COUPON_DISC="1.00", COUPON_MATCH_DISC="0")
    lines = [
        dict(base, QUANTITY=0, SALES_VALUE="0"),
        dict(base, QUANTITY=0, SALES_VALUE="0.004"),
        dict(base, QUANTITY=0, SALES_VALUE="1"),
        dict(base, QUANTITY=1, SALES_VALUE="0"),
        dict(base, QUANTITY=-1, SALES_VALUE="-2"),
    ]
    wh = tiny_warehouse(spark, transaction_data=lines)
    rows = wh.transactions.orderBy("quantity", "sales_value").collect()
    assert [(r.quantity, r.sales_value) for r in rows] == [(-1, -2.0), (0, 1.0), (1, 0.0)]
    assert {r.retail_disc for r in rows} == {-3.99}
    assert {r.coupon_disc for r in rows} == {1.0}
    assert rows[0]._processed_at == "2024-01-02" and rows[0]._source_file == "transaction_data.csv"


def test_silver_fails_on_unparsable_money(spark):
    line = dict(household_key=1, BASKET_ID=10, DAY=1, PRODUCT_ID=100, QUANTITY=1, SALES_VALUE="", STORE_ID=7,
                RETAIL_DISC="0", TRANS_TIME=900, WEEK_NO=1, COUPON_DISC="0", COUPON_MATCH_DISC="0")
    with pytest.raises(Exception):
        tiny_warehouse(spark, transaction_data=[line]).transactions.collect()


def test_silver_coupon_collapses_rows_equal_after_casting(spark):
    rows = [dict(COUPON_UPC="01", PRODUCT_ID=100, CAMPAIGN=1), dict(COUPON_UPC="1", PRODUCT_ID=100, CAMPAIGN=1)]
    wh = tiny_warehouse(spark, coupon=rows)
    assert wh.coupon.count() == 1
    from basketry.plans.quality import dq_bronze_duplicates

    assert dq_bronze_duplicates(wh.bronze("coupon")).first().distinct_rows == 2


def test_product_and_household_text_rules(spark):
    product = [dict(PRODUCT_ID=100, MANUFACTURER=5, DEPARTMENT="\t", BRAND=" National ", COMMODITY_DESC=None,
                    SUB_COMMODITY_DESC="A  B", CURR_SIZE_OF_PRODUCT=" ")]
    demo = [dict(household_key=1, AGE_DESC=" 35-44 ", INCOME_DESC="\t", MARITAL_STATUS_CODE=None)]
    wh = tiny_warehouse(spark, product=product, hh_demographic=demo)
    p = wh.products.first()
    assert (p.department, p.brand, p.commodity_desc, p.sub_commodity_desc, p.curr_size_of_product) == (
        "UNKNOWN", "National", "UNKNOWN", "A  B", "UNKNOWN")
    h = wh.households.first()
    assert (h.age_desc, h.income_desc, h.marital_status_code) == ("35-44", "", None)


def test_long_generated_code_is_left_to_the_compiler_in_parts(spark):
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_money_text_is_a_decimal_number(spark):
    # Made-up values: the parser of doubles alone would take most of the bad ones.
    good = {"1.5": 1.5, " -2. ": -2.0, "+.5": 0.5, "1e2": 100.0, "007": 7.0}
    df = spark.createDataFrame([(v,) for v in good], "v string")
    assert [r[0] for r in df.select(strict_double("v")).collect()] == list(good.values())
    for bad in ("1d", "0x1p3", "1e999", "9" * 400, "NaN", "-Infinity", "\t1", "1-", ".", "", None):
        with pytest.raises(Exception, match="finite double"):
            spark.createDataFrame([(bad,)], "v string").select(strict_double("v")).collect()


def test_plain_money_text_skips_the_full_pattern(spark, monkeypatch):
    # A pattern that no text matches.
    monkeypatch.setattr(cleaning, "DECIMAL_PATTERN", "(?!)")
    df = spark.createDataFrame([("-12.50",)], "v string")
    assert df.select(cleaning.strict_double("v")).first()[0] == -12.5
