"""Campaign diagnostics, estimates and segments on small made-up sales."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from basketry.plans import campaigns, demand, estimates, models, predictions
from tests.conftest import DEFAULT_ROWS, tiny_warehouse

LINE = DEFAULT_ROWS["transaction_data"][0]
PRODUCT = DEFAULT_ROWS["product"][0]
RUNS = [dict(CAMPAIGN=1, DESCRIPTION="TypeA", START_DAY=10, END_DAY=20), dict(CAMPAIGN=2, DESCRIPTION="TypeB", START_DAY=15, END_DAY=30)]


def _redeemed(household: int, day: int, campaign: int) -> dict:
    return dict(household_key=household, DAY=day, COUPON_UPC=5000, CAMPAIGN=campaign)


def test_redemptions_outside_window_and_without_enrolment(spark):
    redeemed = [_redeemed(1, 9, 1), _redeemed(1, 10, 1), _redeemed(1, 20, 1), _redeemed(2, 21, 1), _redeemed(2, 22, 1), _redeemed(1, 30, 2)]
    enrolled = [dict(household_key=1, DESCRIPTION="TypeA", CAMPAIGN=1), dict(household_key=2, DESCRIPTION="TypeB", CAMPAIGN=2)]
    wh = tiny_warehouse(spark, campaign_desc=RUNS, coupon_redempt=redeemed, campaign_table=enrolled)
    assert [tuple(r) for r in campaigns.redemptions_outside_window(wh).collect()] == [(1, 5, 1, 2), (2, 1, 0, 0)]
    assert [tuple(r) for r in campaigns.redemptions_without_enrolment(wh).collect()] == [(1, 5, 2, 1), (2, 1, 1, 1)]


def test_coupon_sales_count_a_line_once_per_campaign(spark):
    coupons = [dict(COUPON_UPC=u, PRODUCT_ID=100, CAMPAIGN=1) for u in (5000, 5001)]
    lines = [dict(LINE, DAY=d, SALES_VALUE="3") for d in (9, 10, 20, 21)]
    lines += [dict(LINE, DAY=12, PRODUCT_ID=101), dict(LINE, DAY=12, household_key=2)]
    products = [PRODUCT, dict(PRODUCT, PRODUCT_ID=101)]
    wh = tiny_warehouse(spark, campaign_desc=RUNS, coupon=coupons, transaction_data=lines, product=products)
    found = [tuple(r) for r in campaigns.coupon_product_sales_in_campaign(wh).collect()]
    assert found == [(1, "TypeA", 2, 1, Decimal("6.00")), (2, "TypeB", 0, 0, Decimal("0.00"))]


def test_estimates_stay_near_exact_values(spark):
    lines = [dict(LINE, household_key=i, BASKET_ID=i, SALES_VALUE=i, PRODUCT_ID=100 + (i % 200 == 0)) for i in range(1, 1001)]
    wh = tiny_warehouse(spark, transaction_data=lines, product=[PRODUCT, dict(PRODUCT, PRODUCT_ID=101)])
    (month,) = estimates.approx_households_by_store_month(wh).collect()
    assert (month.store_id, month.lines) == (7, 1000) and abs(month.households_est - 1000) <= 100
    found = estimates.approx_basket_value_quantiles(wh).collect()
    assert [r.q for r in found] == estimates.BASKET_QUANTILES
    assert all(r.baskets == 1000 and abs(float(r.value_est) - 1000 * r.q) <= 1 for r in found)
    assert [tuple(r) for r in estimates.approx_top_products(wh).collect()] == [(100, 995.0)]


def test_segments_part_frequent_from_rare_shoppers(spark):
    lines = [dict(LINE, household_key=h, BASKET_ID=1000 * h + d, DAY=d, SALES_VALUE="9") for h in range(1, 11) for d in range(1, 100, 2 if h <= 5 else 49)]
    rows = models.household_segments(tiny_warehouse(spark, transaction_data=lines), k=2).collect()
    assert [r.household_key for r in rows] == list(range(1, 11))
    often, seldom = {r.segment for r in rows[:5]}, {r.segment for r in rows[5:]}
    assert len(often) == len(seldom) == 1 and often != seldom


@pytest.mark.parametrize(
    "report, scans",
    [
        (models.household_segments, 3), (models.coupon_response_model, 2), (predictions.household_lapse_risk, 2),
        (predictions.product_recommendations, 2), (demand.store_demand_forecast, 2),
    ],
)
def test_learned_reports_read_the_sales_a_few_times_only(spark, tmp_path, report, scans):
    lines = [
        dict(LINE, household_key=h, BASKET_ID=1000 * h + d, DAY=d, WEEK_NO=d // 7 + 1, SALES_VALUE=h + d % 5, PRODUCT_ID=100 + d % 3)
        for h in range(1, 9) for d in range(h, 190 - 9 * h, 5 + h)
    ]
    campaigns_run = [dict(CAMPAIGN=c, DESCRIPTION="TypeA", START_DAY=20 + c, END_DAY=60) for c in range(1, 13)]
    enrolled = [dict(household_key=h, DESCRIPTION="TypeA", CAMPAIGN=c) for h in range(1, 9) for c in range(1, 13)]
    products = [dict(PRODUCT, PRODUCT_ID=100 + i) for i in range(3)]
    wh = tiny_warehouse(
        spark, transaction_data=lines, product=products, campaign_desc=campaigns_run, campaign_table=enrolled,
        coupon_redempt=[_redeemed(h, 30, c) for h in (1, 3, 5) for c in (1, 2, 12)],
    )
    reads = str(tmp_path)

    def noted(batches):
        tempfile.mkstemp(dir=reads)
        yield from batches

    sales = wh.sales.coalesce(1)
    wh.sales = sales.mapInArrow(noted, sales.schema)
    assert report(wh).count() > 0
    # One more reading finds the last day of the sales.
    assert len(list(tmp_path.iterdir())) <= scans + 1


def test_sales_are_not_exchanged_to_find_the_days_of_redemptions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = campaigns.redeemed_coupon_purchases(tiny_warehouse(spark))
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [line.split()[0] for line in plan.replace("+-", "").replace(":-", "").replace(":", "").splitlines() if "LeftSemi, BuildRight" in line] == ["BroadcastHashJoin"]
