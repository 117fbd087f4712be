"""Buyer and sales reports against figures worked out by hand, and the laws that tie them to the order fact."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderlake.plans import buyers, sales
from orderlake.plans.analytics import customer_lifetime_value
from orderlake.plans.bronze import bronze_order_items
from orderlake.plans.gold import GoldTables


def test_scores_count_the_fifths_that_are_worse(spark, sf0001):
    people = [r for r in customer_lifetime_value(spark, sf0001).collect() if r.last_purchase]
    latest = max(r.last_purchase.date() for r in people)
    measures = {
        r.customer_unique_id: (-(latest - r.last_purchase.date()).days, r.orders, round(r.total_value, 2)) for r in people
    }

    def score(place, value):
        return 1 + 5 * sum(m[place] < value for m in measures.values()) // len(people)

    got = buyers.buyer_segments(spark, sf0001).collect()
    assert len(got) == len(people)
    for r in got:
        expected = tuple(score(i, v) for i, v in enumerate(measures[r.customer_unique_id]))
        assert (r.recency_score, r.frequency_score, r.value_score) == expected


def test_state_changes_follow_the_purchases(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c3", "u2", "SP"), ("c4", "u2", "SP"), ("c5", "u3", "BA"),
         ("c6", "u3", "AC"), ("c7", "u1", ""), ("c8", None, "RJ")],
        "customer_id string, customer_unique_id string, customer_state string",
    )
    at = datetime
    orders = spark.createDataFrame(
        # Two purchases at the same time follow their order ids; the one without a time doesn't count.
        [("o1", "c1", at(2018, 1, 1, 9)), ("o3", "c1", at(2018, 1, 1, 10)), ("o2", "c2", at(2018, 1, 1, 10)),
         ("o4", "c2", at(2018, 1, 5)), ("o5", "c2", at(2018, 1, 6)), ("o6", "c1", None), ("o7", "c3", at(2018, 1, 1))],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz",
    )
    got = {tuple(r) for r in buyers.build_buyer_state_migration(customers, orders).collect()}
    assert got == {("u1", 2, 2, "RJ,SP", "SP", "RJ", 3), ("u3", 2, 2, "AC,BA", None, None, 0)}


def test_business_days_leave_out_weekends_and_holidays(spark):
    friday, monday = datetime(2018, 1, 5, 23), datetime(2018, 1, 8, 1)
    rows = [
        ("monday", friday, monday, datetime(2018, 1, 12)),
        ("holiday", datetime(2018, 1, 12), datetime(2018, 1, 15), None),
        ("sunday", datetime(2018, 1, 6), datetime(2018, 1, 7), datetime(2018, 1, 4)),
        ("backwards", monday, friday, friday),
        ("open", friday, None, monday),
    ]
    fact = spark.createDataFrame(
        rows, "order_id string, purchased_at timestamp_ntz, delivered_at timestamp_ntz, estimated_delivery_at timestamp_ntz"
    )
    # Two holidays on a Monday count once; one on a Saturday changes nothing.
    holidays = spark.createDataFrame([(date(2018, 1, 15),), (date(2018, 1, 15),), (date(2018, 1, 6),), (None,)], "holiday_date date")
    got = {r[0]: tuple(r)[1:] for r in sales.build_delivery_business_days(fact, holidays).collect()}
    assert got == {"monday": (1, -4), "holiday": (0, None), "sunday": (0, 1), "backwards": (-1, 0)}


def test_every_line_has_one_fate(spark):
    line = ("o1", "1", "p1", "s1", "2018-01-02 00:00:00", "10", "1")
    older = ("o1", "1", "p1", "s1", "2018-01-01 00:00:00", "7", "x")
    lines = spark.createDataFrame(
        [(*line, "a"), (*line, "b"), (*line, "c"), (*older, "a"), (*older, "a"), (None, *line[1:], "a"),
         ("o9", "1", None, None, None, None, "2", "a")],
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string,"
        " price string, freight_value string, _ingestion_source_file string",
    )
    orders = spark.createDataFrame([("o1",)], "order_id string")
    got = {r[0]: tuple(r)[1:] for r in sales.build_item_value_reconciliation(lines, orders).collect()}
    assert got == {
        "null_key": (1, 0, 11.0),
        "repeated": (2, 0, 22.0),
        "superseded": (2, 2, 14.0),
        "orphan": (1, 0, 2.0),
        "in_fact": (1, 0, 11.0),
    }


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_reports_agree_with_the_order_fact(spark, tables, request):
    folder = request.getfixturevalue(tables)
    fact = GoldTables(spark, folder).fact_orders(one_holiday_per_date=True).persist()
    value = fact.agg(F.sum("total_value")).first()[0]
    fates = {r.fate: r for r in sales.item_value_reconciliation(spark, folder).collect()}
    assert sum(r.lines for r in fates.values()) == bronze_order_items(spark, folder).count()
    assert fates["in_fact"].total_value == pytest.approx(value)

    cube = {tuple(r)[:6]: r for r in sales.dashboard_cube(spark, folder).collect()}
    total = cube[None, None, None, True, True, True]
    assert total.orders == fact.count() and total.total_value == pytest.approx(value)
    by_state = {k[1]: r for k, r in cube.items() if k[3:] == (True, False, True)}
    assert {s: r.orders for s, r in by_state.items()} == {r[0]: r[1] for r in fact.groupBy("customer_state").count().collect()}
    assert total.late_orders == fact.where("is_delivered and is_late").count()
    assert total.buyers <= sum(r.buyers for r in by_state.values())


def test_cube_counts_a_buyer_once_in_every_subtotal_without_multiplying_the_orders(spark):
    day, later = date(2018, 1, 5), date(2018, 2, 5)
    fact = spark.createDataFrame(
        [("c1", day, "delivered"), ("c1", later, "delivered"), ("c2", day, "shipped"), ("c3", day, None), ("c4", None, "shipped"), ("c9", day, "shipped")],
        "customer_id string, purchase_date_id date, status_id string",
    ).selectExpr("*", "status_id <=> 'delivered' AS is_delivered", "false AS is_late", "1D AS total_value")
    customers = spark.createDataFrame(
        [("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c3", "u2", None), ("c4", None, "SP")],
        "customer_id string, customer_unique_id string, customer_state string",
    )
    cube = sales.build_dashboard_cube(fact, customers)
    buyers = {tuple(r)[:6]: (r.orders, r.buyers) for r in cube.collect()}
    january, february = day.replace(day=1), later.replace(day=1)
    assert buyers[None, None, None, True, True, True] == (6, 2)
    assert {k[0]: v for k, v in buyers.items() if k[3:] == (False, True, True)} == {january: (4, 2), february: (1, 1), None: (1, 0)}
    assert {k[1]: v for k, v in buyers.items() if k[3:] == (True, False, True)} == {"SP": (3, 1), "RJ": (1, 1), None: (2, 1)}
    assert {k[2]: v for k, v in buyers.items() if k[3:] == (True, True, False)} == {"delivered": (2, 1), "shipped": (3, 1), None: (1, 1)}
    plan = cube._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("Expand" in step and "customer_unique_id" in step for step in plan)
