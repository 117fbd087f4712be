"""Hand-worked expectations on the edge landing (see edge_rows)."""

import datetime as dt

import pytest

from edge_rows import raw_frames
from orderlake.plans import bronze, gold, silver


@pytest.fixture(scope="module")
def edge(spark):
    orders, customers, items, landed, payloads = raw_frames(spark)
    so = silver.build_silver_orders(bronze.build_bronze_orders(orders))
    sc = silver.build_silver_customers(bronze.build_bronze_customers(customers))
    si = silver.build_silver_order_items(bronze.build_bronze_order_items(items))
    sh = silver.build_silver_holidays(bronze.build_bronze_holidays(payloads))
    return so, sc, si, sh


def test_silver_counts(edge):
    so, sc, si, sh = edge
    assert (so.count(), sc.count(), si.count(), sh.count()) == (4, 2, 4, 4)


def test_fact_rows(edge):
    so, sc, si, sh = edge
    fact = gold.build_fact_orders(so, sc, si, sh)
    rows = sorted(
        (
            r.order_id, r.status_id, r.customer_state, r.item_count, r.product_value, r.freight_value,
            r.total_value, r.days_to_deliver, r.is_delivered, r.is_late, r.is_holiday_purchase,
        )
        for r in fact.collect()
    )
    assert rows == [
        ("o1", "delivered", "SP", 2, 10.5, 3.25, 13.75, 6, True, True, True),
        ("o2", "canceled", "PE", 0, 0.0, 0.0, 0.0, None, False, False, False),
        ("o3", "returned", None, 0, 0.0, 0.0, 0.0, None, False, False, False),
        ("o4", None, "SP", 1, 20.0, 0.0, 20.0, -1, False, False, True),
        ("o4", None, "SP", 1, 20.0, 0.0, 20.0, -1, False, False, True),
    ]
    one = gold.build_fact_orders(so, sc, si, sh, one_holiday_per_date=True)
    assert one.count() == 4
    assert one.select("order_id").distinct().count() == 4


def test_dimensions(edge):
    so, sc, si, sh = edge
    cust = sorted(tuple(r) for r in gold.build_dim_customer(sc).collect())
    assert cust == [("c1", "u1", 1310, "são paulo", "SP"), ("c2", "u3", None, "recife", "PE")]
    dates = sorted(
        (r.date_id, r.iso_weekday, r.is_weekend, r.is_holiday, r.holiday_name)
        for r in gold.build_dim_date(so, sh).collect()
    )
    assert dates == [
        (dt.date(2018, 1, 1), 1, False, True, "New Year"),
        (dt.date(2018, 1, 6), 6, True, False, None),
        (dt.date(2018, 4, 21), 6, True, True, "A"),
        (dt.date(2018, 4, 21), 6, True, True, "B"),
        (dt.date(2018, 12, 25), 2, False, True, "Christmas"),
    ]
    one = gold.build_dim_date(so, sh, one_holiday_per_date=True)
    assert one.count() == 4
    status = sorted(tuple(r) for r in gold.build_dim_order_status(so).collect())
    assert status == [("canceled", "Cancelado"), ("delivered", "Entregue"), ("returned", "Outro")]


def test_dedupe_ignores_row_order_and_partitioning(spark, edge):
    orders, customers, items, landed, payloads = raw_frames(spark)
    so = edge[0]
    shuffled = orders.repartition(5).orderBy("line_no", ascending=False)
    again = silver.build_silver_orders(bronze.build_bronze_orders(shuffled))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, so.collect()))
    twice = silver.build_silver_orders(
        bronze.build_bronze_orders(orders.unionByName(orders))
    )
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, so.collect()))
