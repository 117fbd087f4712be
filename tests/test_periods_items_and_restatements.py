"""Buyers of any period, the item-level fact, and monthly figures that later files change."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlake import published
from orderlake.plans import activity, analytics, changes, gold, restatements
from orderlake.plans.silver import SilverTables


def test_buyers_of_a_period_count_once(spark):
    start = datetime(2018, 1, 1)
    # Person p buys every day, and on each third day someone new does too.
    bought = [("p", f"o{n}", start + timedelta(days=n, hours=5)) for n in range(0, 40)]
    bought += [(f"q{n}", f"r{n}", start + timedelta(days=n)) for n in range(0, 40, 3)]
    bought = [row for row in bought if row[2].date() != date(2018, 1, 20)]
    schema = "customer_unique_id string, order_id string, purchased_at timestamp_ntz"
    daily = activity.build_daily_buyers(spark.createDataFrame(bought, schema)).persist()
    got = {(r["date"], r.window_days): (r.orders, r.buyers_estimate) for r in activity.build_active_buyers(daily, (1, 5, 30)).collect()}
    expected = {}
    for day in {row[2].date() for row in bought}:
        for length in (1, 5, 30):
            inside = [row[0] for row in bought if timedelta(0) <= day - row[2].date() < timedelta(days=length)]
            expected[day, length] = (len(inside), len(set(inside)))
    assert got == expected
    assert activity.buyers_between(daily, date(2018, 1, 2), date(2018, 1, 8)) == 3
    assert activity.buyers_between(daily, date(2019, 1, 1), date(2019, 1, 8)) == 0
    assert activity.build_active_buyers(daily.limit(0)).isEmpty()


def test_estimated_buyers_are_close(spark, sf001):
    tables = gold.GoldTables(spark, sf001)
    fact = tables.fact_orders(one_holiday_per_date=True, customer_place=False)
    persons = analytics.purchases(fact, tables.silver.customers()).select("customer_unique_id", F.to_date("purchased_at").alias("day")).toPandas()
    rows = published.active_buyers(spark, sf001).where("dayofmonth(date) = 15").collect()
    assert len(rows) > 90
    for r in rows:
        inside = persons[(persons.day <= r["date"]) & (persons.day > r["date"] - timedelta(days=r.window_days))]
        exact = inside.customer_unique_id.nunique()
        assert abs(r.buyers_estimate - exact) <= 0.05 * exact and r.buyers_estimate <= r.orders == len(inside)


def test_items_add_up_to_their_order(spark, odd):
    items = published.fact_order_items(spark, odd)
    amounts = ("price", "freight_value", "total_value")
    sums = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in amounts])
    fact = gold.fact_orders_one_holiday(spark, odd).select(
        "order_id", "item_count", F.col("product_value").alias("fact_price"), F.col("freight_value").alias("fact_freight_value"), F.col("total_value").alias("fact_total_value")
    )
    both = fact.where("item_count > 0").join(sums, "order_id", "full")
    same = [F.abs(F.col(c) - F.col(f"fact_{c}")) < 1e-6 for c in amounts]
    assert both.count() > 0
    assert both.where(~F.coalesce((F.col("n") == F.col("item_count")) & same[0] & same[1] & same[2], F.lit(False))).isEmpty()


@pytest.fixture(scope="module")
def restated(spark):
    """Made-up order lines: one order moves to another month, its item gets dearer, and one file is not listed."""
    text = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, _ingestion_source_file string"
    order = lambda i, at, file: (i, "c", "created", at, None, None, None, None, file)
    orders = [
        order("moves", "2018-01-05 10:00:00", "jan"), order("moves", "2018-02-05 10:00:00", "mar"), order("moves", "2017-12-05 10:00:00", "apr"),
        order("stays", "2018-01-07 10:00:00", "jan"), order("hidden", "2018-01-07 10:00:00", "unlisted"),
        order("no time", None, "jan"), order(None, "2018-01-07 10:00:00", "jan"),
    ]
    item = lambda i, limit, price, file: (i, "1", "p", "s", limit, price, "1.00", file)
    items = [
        item("moves", "2018-01-10", "9.00", "feb"), item("stays", "2018-01-10", "4.00", "jan"), item("stays", "2018-01-11", "2.00", "apr"),
        item("stays", "2018-01-09", "99.00", "apr"), item("nobody", "2018-01-09", "99.00", "jan"),
    ]
    # The file of March landed at the very time of a report, which it therefore misses.
    files = [("jan", datetime(2018, 1, 31, 23)), ("feb", datetime(2018, 2, 3)), ("mar", datetime(2018, 3, 1)), ("apr", datetime(2018, 4, 9))]
    columns = "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string, _ingestion_source_file string"
    return restatements.build_revenue_restatements(
        spark.createDataFrame(orders, text), spark.createDataFrame(items, columns),
        spark.createDataFrame(files, "source_file string, landed_at timestamp_ntz"),
    )


def test_each_changed_month_is_restated(restated):
    jan, feb = date(2018, 1, 1), date(2018, 2, 1)
    assert sorted(tuple(r) for r in restated.collect()) == [
        (jan, date(2018, 2, 1), 2, 5.0, 0, 0.0),
        (jan, date(2018, 3, 1), 2, 15.0, 2, 5.0),
        (jan, date(2018, 4, 1), 1, 5.0, 2, 15.0),
        (jan, date(2018, 5, 1), 1, 3.0, 1, 5.0),
        (feb, date(2018, 4, 1), 1, 10.0, 0, 0.0),
    ]


@pytest.mark.parametrize("report", [datetime(2017, 6, 1), datetime(2018, 3, 1), None])
def test_a_report_equals_tables_built_from_the_lines_landed_by_then(spark, odd, report):
    found = restatements.revenue_restatements(spark, odd).where(F.lit(report is None) | (F.col("report_date") <= F.lit(report)))
    found = found.groupBy("month").agg(*[F.max_by(c, "report_date").alias(c) for c in ("orders", "total_value")])
    built = analytics.build_monthly_revenue(changes.fact_as_of(SilverTables(spark, odd), report))
    got, expected = [{r.month: (r.orders, round(r.total_value, 2)) for r in df.collect()} for df in (found, built)]
    assert len(expected) > 10
    assert {m: v for m, v in got.items() if v[0]} == expected
