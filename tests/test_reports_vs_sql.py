"""Business reports equal their reference SQL on the regular and odd tables."""

import pytest

from conftest import assert_same
from orderlake.plans import analytics as A, analytics_sql as S

REPORTS = {
    "monthly_revenue": (A.monthly_revenue, S.MONTHLY_REVENUE_SQL),
    "cumulative_monthly_revenue": (A.cumulative_monthly_revenue, S.CUMULATIVE_MONTHLY_REVENUE_SQL),
    "status_mix_by_month": (A.status_mix_by_month, S.STATUS_MIX_BY_MONTH_SQL),
    "weekday_sales": (A.weekday_sales, S.WEEKDAY_SALES_SQL),
    "holiday_sales_effect": (A.holiday_sales_effect, S.HOLIDAY_SALES_EFFECT_SQL),
    "late_delivery_rate_by_state": (A.late_delivery_rate_by_state, S.LATE_DELIVERY_RATE_BY_STATE_SQL),
    "delivery_days_by_state": (A.delivery_days_by_state, S.DELIVERY_DAYS_BY_STATE_SQL),
    "freight_share_by_state": (A.freight_share_by_state, S.FREIGHT_SHARE_BY_STATE_SQL),
    "city_revenue_rank": (A.city_revenue_rank, S.CITY_REVENUE_RANK_SQL),
    "order_value_quantiles": (A.order_value_quantiles, S.ORDER_VALUE_QUANTILES_SQL),
    "seller_monthly_revenue": (A.seller_monthly_revenue, S.SELLER_MONTHLY_REVENUE_SQL),
    "top_sellers_by_month": (A.top_sellers_by_month, S.TOP_SELLERS_BY_MONTH_SQL),
    "top_products_by_state": (A.top_products_by_state, S.TOP_PRODUCTS_BY_STATE_SQL),
    "seller_shipping_limit_breaches": (A.seller_shipping_limit_breaches, S.SELLER_SHIPPING_LIMIT_BREACHES_SQL),
    "seller_late_delivery_share": (A.seller_late_delivery_share, S.SELLER_LATE_DELIVERY_SHARE_SQL),
    "seller_delivery_scorecard": (A.seller_delivery_scorecard, S.SELLER_DELIVERY_SCORECARD_SQL),
    "customer_lifetime_value": (A.customer_lifetime_value, S.CUSTOMER_LIFETIME_VALUE_SQL),
    "repeat_buyer_summary": (A.repeat_buyer_summary, S.REPEAT_BUYER_SUMMARY_SQL),
    "repeat_purchase_gaps": (A.repeat_purchase_gaps, S.REPEAT_PURCHASE_GAPS_SQL),
    "monthly_cohort_retention": (A.monthly_cohort_retention, S.MONTHLY_COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, sf001, duck_sf001, name):
    fn, sql = REPORTS[name]
    assert_same(fn(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    fn, sql = REPORTS[name]
    assert_same(fn(spark, odd), duck_odd, sql)
