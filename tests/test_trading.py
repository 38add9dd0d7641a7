"""Trading reports, campaign lift and household forecasts on small made-up sales."""

from decimal import Decimal

from basketry.plans import campaigns, predictions, trading
from tests.conftest import DEFAULT_ROWS, tiny_warehouse

LINE = DEFAULT_ROWS["transaction_data"][0]
PRODUCT = DEFAULT_ROWS["product"][0]


def test_store_weeks_follow_the_calendar(spark):
    lines = [dict(LINE, DAY=6, WEEK_NO=2, BASKET_ID=1), dict(LINE, DAY=6, WEEK_NO=1, BASKET_ID=2, QUANTITY=3),
             dict(LINE, DAY=7, WEEK_NO=1, BASKET_ID=2), dict(LINE, DAY=9, WEEK_NO=2, BASKET_ID=3)]
    rows = trading.store_week_basket_trend(tiny_warehouse(spark, transaction_data=lines)).collect()
    assert [tuple(r) for r in rows] == [(7, 1, 2, 2, Decimal("7.50"), 3.75, 5), (7, 2, 1, 1, Decimal("2.50"), 2.5, 1)]


def test_returns_are_negative_quantities(spark):
    lines = [dict(LINE, QUANTITY=4, SALES_VALUE="8"), dict(LINE, QUANTITY=-1, SALES_VALUE="-2"),
             dict(LINE, PRODUCT_ID=101, QUANTITY=-2, SALES_VALUE="-3")]
    products = [PRODUCT, dict(PRODUCT, PRODUCT_ID=101, COMMODITY_DESC="Soup")]
    rows = trading.product_return_rates(tiny_warehouse(spark, transaction_data=lines, product=products)).collect()
    assert [tuple(r) for r in rows] == [
        ("GROCERY", "SOUP", 4, 1, 0.25, Decimal("8.00"), Decimal("2.00"), 0.25),
        ("GROCERY", "Soup", 0, 2, None, Decimal("0.00"), Decimal("3.00"), None),
    ]


def test_repurchase_gaps_per_commodity(spark):
    days = {1: [1, 1, 4, 10], 2: [5, 6], 3: [8]}
    lines = [dict(LINE, household_key=h, DAY=d) for h, ds in days.items() for d in ds]
    lines += [dict(LINE, household_key=3, DAY=9, QUANTITY=-1), dict(LINE, PRODUCT_ID=101), dict(LINE, PRODUCT_ID=102)]
    products = [PRODUCT, dict(PRODUCT, PRODUCT_ID=101, COMMODITY_DESC=" "), dict(PRODUCT, PRODUCT_ID=102, COMMODITY_DESC="TEA")]
    rows = trading.commodity_repurchase_cycle(tiny_warehouse(spark, transaction_data=lines, product=products)).collect()
    assert [tuple(r) for r in rows] == [("SOUP", 3, 2, 3, 3.0), ("TEA", 1, 0, 0, None)]


def test_lift_compares_with_the_covered_days_before(spark):
    runs = [dict(CAMPAIGN=1, DESCRIPTION="TypeA", START_DAY=11, END_DAY=20), dict(CAMPAIGN=2, DESCRIPTION="TypeB", START_DAY=1, END_DAY=5)]
    lines = [dict(LINE, DAY=d, SALES_VALUE=v) for d, v in [(6, "10"), (10, "20"), (11, "90"), (30, "7")]]
    lines.append(dict(LINE, household_key=2, DAY=12, SALES_VALUE="1000"))
    wh = tiny_warehouse(spark, transaction_data=lines, campaign_desc=runs)
    first, second = campaigns.campaign_incremental_lift(wh).collect()
    assert tuple(first) == (1, "TypeA", 1, 10, 5, Decimal("90.00"), Decimal("30.00"), 60.0, 30.0, 0.5)
    assert tuple(second) == (2, "TypeB", 0, 0, 0, Decimal("0.00"), Decimal("0.00"), None, None, None)


def test_lapse_risk_is_higher_for_households_that_stopped(spark):
    """Households 1 to 20 shop weekly; 21 to 40 came weekly until a day of their own."""
    lines = [dict(LINE, household_key=h, DAY=d, BASKET_ID=d) for h in range(1, 41) for d in range(1 + h % 7, 300, 7)
             if h <= 20 or d < 60 + 8 * (h - 20)]
    risk = dict(predictions.household_lapse_risk(tiny_warehouse(spark, transaction_data=lines)).collect())
    assert len(risk) == 40 and min(risk[h] for h in range(21, 38)) > max(risk[h] for h in range(1, 21))
    short = tiny_warehouse(spark, transaction_data=[LINE, dict(LINE, DAY=40)])
    assert dict(predictions.household_lapse_risk(short).collect()) == {1: 0.5}


def test_recommendations_start_with_own_products_and_fill_up(spark):
    products = [dict(PRODUCT, PRODUCT_ID=100 + i, COMMODITY_DESC=f"C{i // 6}") for i in range(12)]
    lines = [dict(LINE, household_key=1, PRODUCT_ID=100 + i, DAY=d) for i in range(12) for d in range(1, 3 + i)]
    lines += [dict(LINE, household_key=2, PRODUCT_ID=101, DAY=5), dict(LINE, household_key=2, PRODUCT_ID=111, DAY=60)]
    rows = predictions.product_recommendations(tiny_warehouse(spark, transaction_data=lines, product=products)).collect()
    lists = {h: [r.product_id for r in rows if r.household_key == h] for h in (1, 2)}
    assert lists[1] == list(range(111, 101, -1))
    assert lists[2] == [101, 105, 104, 103, 102, 100, 111, 110, 109, 108]
