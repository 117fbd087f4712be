"""Plans of the batch queries: no cartesian products or nested-loop joins, no
row-at-a-time Python, filters and projections reaching the scans."""

import pytest

from orderlake.plans import analytics, bronze, checks, gold, landing, silver

QUERIES = {
    "fact_orders": gold.fact_orders,
    "fact_orders_one_holiday": gold.fact_orders_one_holiday,
    "dim_date": gold.dim_date,
    "dim_order_status": gold.dim_order_status,
    "silver_order_items": silver.silver_order_items,
    "bronze_holidays": bronze.bronze_holidays,
    "monthly_revenue": analytics.monthly_revenue,
    "holiday_sales_effect": analytics.holiday_sales_effect,
    "repeat_purchase_gaps": analytics.repeat_purchase_gaps,
    "monthly_cohort_retention": analytics.monthly_cohort_retention,
    "top_sellers_by_month": analytics.top_sellers_by_month,
    "customer_lifetime_value": analytics.customer_lifetime_value,
    "duplicate_keys_report": checks.duplicate_keys_report,
    "unparseable_values": checks.unparseable_values,
    "header_conformance": landing.header_conformance,
    "late_landings": landing.late_landings,
    "first_rows": landing.first_rows,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_cartesian_or_python(spark, sf001, name):
    plan = _plan(QUERIES[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_dedupe_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(silver.silver_orders(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_without_places_skip_the_customer_join(spark, sf001):
    plan = _plan(analytics.weekday_sales(spark, sf001))
    assert "raw_orders" in plan and "raw_customers" not in plan
    assert "raw_customers" in _plan(analytics.late_delivery_rate_by_state(spark, sf001))


def test_filters_reach_the_parquet_scan(spark, sf001):
    from pyspark.sql import functions as F

    from orderlake.sources.tables import read_table

    df = read_table(spark, sf001, "landed_files").where(F.col("kind") == "orders").select("source_file")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,orders)]" in plan
    assert "ReadSchema: struct<source_file:string,kind:string>" in plan
