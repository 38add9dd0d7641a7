"""Reports compared with their DuckDB check SQL over the raw feeds."""

from decimal import Decimal

import duckdb
import pytest

from basketry.plans import analytics, campaigns, cohorts, demand, measures, quality, trading
from basketry.plans.warehouse import Warehouse
from basketry.sources.feeds import FEEDS

CASES = [
    ("revenue_by_department_month", analytics.revenue_by_department_month, analytics.REVENUE_BY_DEPARTMENT_MONTH_SQL),
    ("revenue_kpis", measures.revenue_kpis, measures.REVENUE_KPIS_SQL),
    ("top_stores", measures.top_stores, measures.TOP_STORES_SQL),
    ("store_week_basket_trend", trading.store_week_basket_trend, trading.STORE_WEEK_BASKET_TREND_SQL),
    ("coupon_discount_share", measures.coupon_discount_share, measures.COUPON_DISCOUNT_SHARE_SQL),
    ("household_cohort_retention", cohorts.household_cohort_retention, cohorts.HOUSEHOLD_COHORT_RETENTION_SQL),
    ("redeemed_coupon_purchases", campaigns.redeemed_coupon_purchases, campaigns.REDEEMED_COUPON_PURCHASES_SQL),
    ("commodity_price_elasticity", demand.commodity_price_elasticity, demand.COMMODITY_PRICE_ELASTICITY_SQL),
    ("dq_bronze_duplicates", lambda wh: quality.dq_bronze_duplicates(wh.bronze("coupon")), quality.DQ_BRONZE_DUPLICATES_SQL),
    ("dq_bronze_blanks", lambda wh: quality.dq_bronze_blanks(wh.bronze("product")), quality.DQ_BRONZE_BLANKS_SQL),
]


def normalise(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(pytest.approx(v, rel=1e-12))
        elif isinstance(v, Decimal):
            out.append(Decimal(v))
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_duckdb_sql(spark, data_dir, folder, name, query, sql):
    feeds = f"{data_dir}/{folder}"
    got = [tuple(r) for r in query(Warehouse.from_feeds(spark, feeds)).collect()]
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{feeds}/{feed}.parquet')")
    want = [normalise(r) for r in con.execute(sql).fetchall()]
    assert got == want
