"""Cohorts, redemption days, price elasticity and demand forecasts on small made-up sales."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from basketry.plans import campaigns, cohorts, demand
from tests.conftest import DEFAULT_ROWS, tiny_warehouse

LINE = DEFAULT_ROWS["transaction_data"][0]
PRODUCT = DEFAULT_ROWS["product"][0]


@pytest.mark.parametrize("last_day,months", [(91, 3), (90, 2)])
def test_cohorts_keep_months_without_sales(spark, last_day, months):
    """Day 91 is the last of March 2012; the other sales fall into January."""
    lines = [dict(LINE, DAY=3), dict(LINE, household_key=2, DAY=31), dict(LINE, DAY=last_day, SALES_VALUE="4")]
    lines.append(dict(LINE, household_key=3, DAY=last_day))
    rows = [tuple(r) for r in cohorts.household_cohort_retention(tiny_warehouse(spark, transaction_data=lines)).collect()]
    january, march = datetime.date(2012, 1, 1), datetime.date(2012, 3, 1)
    expected = [
        (january, 0, 2, 2, 1.0, Decimal("5.00")), (january, 1, 2, 0, 0.0, Decimal("0.00")),
        (january, 2, 2, 1, 0.5, Decimal("4.00")), (march, 0, 1, 1, 1.0, Decimal("2.50")),
    ]
    assert rows == (expected if months == 3 else expected[:2])


def test_redemption_days_count_each_line_once(spark):
    redeemed = [dict(household_key=1, DAY=3, COUPON_UPC=5000, CAMPAIGN=1)] * 2 + [dict(household_key=1, DAY=4, COUPON_UPC=5000, CAMPAIGN=1)]
    lines = [dict(LINE, DAY=3, COUPON_DISC="-1")] * 2 + [dict(LINE, DAY=3, BASKET_ID=11, PRODUCT_ID=101, SALES_VALUE="7"), dict(LINE, DAY=5)]
    coupons = [dict(COUPON_UPC=5000, PRODUCT_ID=100, CAMPAIGN=1)] * 2
    wh = tiny_warehouse(spark, coupon_redempt=redeemed, transaction_data=lines, coupon=coupons)
    first, second = campaigns.redeemed_coupon_purchases(wh).collect()
    assert tuple(first)[4:] == (2, 2, Decimal("12.00"), 2, Decimal("5.00"), Decimal("-2.00"))
    assert tuple(second)[4:] == (1, 0, Decimal("0.00"), 0, Decimal("0.00"), Decimal("0.00"))


def test_elasticity_compares_a_product_with_itself(spark):
    """Product 100 sells a quarter at twice the price; the dearer product 101 sells more at one price."""
    weeks = [(100, 1, 16, "16"), (100, 8, 4, "8"), (101, 1, 90, "900"), (101, 8, 30, "300"), (102, 1, 3, "3")]
    lines = [dict(LINE, PRODUCT_ID=p, DAY=d, WEEK_NO=1 + d // 7, QUANTITY=n, SALES_VALUE=v) for p, d, n, v in weeks]
    products = [PRODUCT, dict(PRODUCT, PRODUCT_ID=101), dict(PRODUCT, PRODUCT_ID=102, COMMODITY_DESC="TEA")]
    rows = demand.commodity_price_elasticity(tiny_warehouse(spark, transaction_data=lines, product=products)).collect()
    assert [tuple(r) for r in rows] == [("SOUP", 2, 4, pytest.approx(-2.0)), ("TEA", 1, 1, None)]


def test_forecast_learns_levels_and_ignores_the_weeks_ahead(spark):
    """Store k sells k each day for 30 weeks; what it sells in the last four weeks must not matter."""
    def forecast(last: str, stores=range(1, 9), days: int = 210) -> dict:
        lines = [dict(LINE, STORE_ID=k, DAY=d, SALES_VALUE=str(k) if d <= days - 28 else last) for k in stores for d in range(1, days + 1)]
        rows = demand.store_demand_forecast(tiny_warehouse(spark, transaction_data=lines)).collect()
        assert all(r.department == "GROCERY" for r in rows)
        return {(r.store_id, r.week_ahead): r.revenue_forecast for r in rows}

    found = forecast("900")
    assert found == {(k, h): pytest.approx(7 * k, rel=0.02) for k in range(1, 9) for h in range(1, 5)}
    assert forecast("0.5") == {key: pytest.approx(value) for key, value in found.items()}
    assert forecast("1", [2], 56) == {(2, h): pytest.approx(14.0) for h in range(1, 5)}
