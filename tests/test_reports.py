from datetime import date
from decimal import Decimal

import pytest

from basketry.plans import analytics, measures
from basketry.plans.build import single_day_revenue
from tests.conftest import DEFAULT_ROWS, tiny_warehouse

LINE = DEFAULT_ROWS["transaction_data"][0]


def products(commodity_count):
    return [
        dict(PRODUCT_ID=100 + i, MANUFACTURER=1, DEPARTMENT="D", BRAND="National", COMMODITY_DESC=f"C{i}",
             SUB_COMMODITY_DESC="x", CURR_SIZE_OF_PRODUCT="1 OZ")
        for i in range(commodity_count)
    ]


def test_top_commodities_keeps_ties_and_totals_every_commodity(spark):
    revenues = [9, 8, 7, 6, 5, 5, 4]
    lines = [dict(LINE, PRODUCT_ID=100 + i, SALES_VALUE=str(v)) for i, v in enumerate(revenues)]
    wh = tiny_warehouse(spark, transaction_data=lines, product=products(len(revenues)))
    rows = analytics.top_commodities(wh).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5, 5]
    total = measures.revenue_by_department(wh).first().revenue
    assert total == Decimal("44.00")


def test_month_over_month_skips_missing_months_and_guards_zero(spark):
    lines = [dict(LINE, DAY=1, SALES_VALUE="100"), dict(LINE, DAY=61, SALES_VALUE="0", QUANTITY=1),
             dict(LINE, DAY=92, SALES_VALUE="50")]
    rows = analytics.revenue_month_over_month(tiny_warehouse(spark, transaction_data=lines)).collect()
    assert [r.month for r in rows] == [1, 3, 4]
    assert [r.mom_change for r in rows] == [None, Decimal("-100.00"), Decimal("50.00")]
    assert [r.mom_pct for r in rows] == [None, -100.0, None]


def test_largest_lines_break_ties_with_remaining_columns(spark):
    lines = [dict(LINE, SALES_VALUE="5", QUANTITY=q, DAY=d) for q, d in [(3, 2), (1, 2), (2, 1)]]
    rows = analytics.top_sales_lines(tiny_warehouse(spark, transaction_data=lines), limit=2).collect()
    assert [(r.date_key, r.quantity) for r in rows] == [(date(2012, 1, 1), 2), (date(2012, 1, 2), 1)]


def test_redemption_detail_shows_window_without_filtering(spark):
    red = [dict(household_key=1, DAY=200, COUPON_UPC=5000, CAMPAIGN=1)]
    row = analytics.redemption_detail(tiny_warehouse(spark, coupon_redempt=red)).first()
    assert row.redeemed_on == date(2012, 7, 18) and row.campaign_end == date(2012, 1, 30)


def test_rates_count_matching_enrolments_only(spark):
    enrol = [dict(household_key=1, DESCRIPTION="TypeA", CAMPAIGN=1), dict(household_key=2, DESCRIPTION="TypeA", CAMPAIGN=1)]
    red = [dict(household_key=1, DAY=3, COUPON_UPC=5000, CAMPAIGN=1), dict(household_key=3, DAY=3, COUPON_UPC=5000, CAMPAIGN=1)]
    lines = [LINE, dict(LINE, household_key=2), dict(LINE, household_key=3)]
    wh = tiny_warehouse(spark, campaign_table=enrol, coupon_redempt=red, transaction_data=lines)
    r = measures.redemption_rate(wh).first()
    assert (r.enrolled, r.redeemed, r.rate) == (2, 1, 0.5)
    t = measures.campaign_type_effectiveness(wh).first()
    assert (t.campaign_type, t.enrolled, t.redeemed, t.redemptions) == ("TypeA", 2, 1, 2)


def test_value_rank_is_competition_rank(spark):
    lines = [dict(LINE, household_key=h, SALES_VALUE=v) for h, v in [(1, "5"), (2, "9"), (3, "5"), (4, "1")]]
    rows = {r.household_key: r.value_rank for r in measures.household_value_ranking(tiny_warehouse(spark, transaction_data=lines)).collect()}
    assert rows == {2: 1, 1: 2, 3: 2, 4: 4}


def test_rfm_scores_follow_positions(spark):
    lines = [dict(LINE, household_key=h, BASKET_ID=h, SALES_VALUE=str(h), DAY=h) for h in range(1, 11)]
    rows = measures.household_rfm_scores(tiny_warehouse(spark, transaction_data=lines)).collect()
    by_key = {r.household_key: r for r in rows}
    assert by_key[10].r_score == 5 and by_key[1].r_score == 1
    assert by_key[10].m_score == 5 and by_key[1].m_score == 1
    assert sorted(r.m_score for r in rows) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_single_day_reads_null_for_a_day_without_sales(spark, warehouse_dir):
    from basketry.plans.build import date_layout
    from basketry.sources.store import LayerStore

    wh = tiny_warehouse(spark)
    store = LayerStore(spark, warehouse_dir)
    date_layout(store, wh.fact_sales)
    assert single_day_revenue(store, "2012-01-01").first().revenue == Decimal("2.50")
    assert single_day_revenue(store, "2012-10-15").first().revenue is None
    plan = single_day_revenue(store, "2012-01-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan
