"""Each table model equals its reference SQL, on the regular and on the odd tables."""

import pytest

from conftest import assert_same
from orderlake.plans import bronze, gold, reference_sql as R, silver

MODELS = {
    "bronze_orders": (bronze.bronze_orders, R.BRONZE_ORDERS_SQL),
    "bronze_customers": (bronze.bronze_customers, R.BRONZE_CUSTOMERS_SQL),
    "bronze_order_items": (bronze.bronze_order_items, R.BRONZE_ORDER_ITEMS_SQL),
    "bronze_holidays": (bronze.bronze_holidays, R.BRONZE_HOLIDAYS_SQL),
    "silver_orders": (silver.silver_orders, R.SILVER_ORDERS_SQL),
    "silver_customers": (silver.silver_customers, R.SILVER_CUSTOMERS_SQL),
    "silver_order_items": (silver.silver_order_items, R.SILVER_ORDER_ITEMS_SQL),
    "silver_holidays": (silver.silver_holidays, R.SILVER_HOLIDAYS_SQL),
    "order_item_totals": (gold.order_item_totals, R.ORDER_ITEM_TOTALS_SQL),
    "dim_customer": (gold.dim_customer, R.DIM_CUSTOMER_SQL),
    "dim_date": (gold.dim_date, R.DIM_DATE_SQL),
    "dim_date_one_holiday": (gold.dim_date_one_holiday, R.DIM_DATE_ONE_HOLIDAY_SQL),
    "dim_order_status": (gold.dim_order_status, R.DIM_ORDER_STATUS_SQL),
    "fact_orders": (gold.fact_orders, R.FACT_ORDERS_SQL),
    "fact_orders_one_holiday": (gold.fact_orders_one_holiday, R.FACT_ORDERS_ONE_HOLIDAY_SQL),
}


@pytest.mark.parametrize("name", sorted(MODELS))
def test_model_matches_sql(spark, sf001, duck_sf001, name):
    fn, sql = MODELS[name]
    assert_same(fn(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name", sorted(MODELS))
def test_model_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    fn, sql = MODELS[name]
    assert_same(fn(spark, odd), duck_odd, sql)
