"""Customer versions, orders with the version of their time, and the differences between two versions of a table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators.versions import changed_rows
from orderlake.plans import changes, gold, history
from orderlake.plans.silver import SilverTables

CUSTOMERS = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string,"
    " customer_state string, _ingestion_source_file string, _ingestion_layer string"
)


def day(n):
    return datetime(2018, 1, n)


@pytest.fixture(scope="module")
def versions(spark):
    def line(customer, city, state, file, person="u"):
        return (customer, person, "1", city, state, file, "bronze")

    lines = [
        line("moves", "a", "SP", "day1"), line("moves", " A ", "sp", "day2"), line("moves", "b", "SP", "day3"),
        line("moves", "b", "SP", "day4"), line("moves", "a", "SP", "day5"), line("moves", "never", "SP", "unlisted"),
        line("same day", "z", "RJ", "day2", "u2"), line("same day", "y", "RJ", "day2b", "u1"),
        line("unknown place", None, None, "day1"), line("unknown place", None, None, "day2"), line(None, "a", "SP", "day1"),
    ]
    files = [("day1", day(1)), ("day2", day(2)), ("day2b", day(2)), ("day3", day(3)), ("day4", day(4)), ("day5", day(5))]
    landed = spark.createDataFrame(files, "source_file string, landed_at timestamp_ntz")
    return history.build_dim_customer_history(spark.createDataFrame(lines, CUSTOMERS), landed).persist()


def test_a_version_begins_where_cleaned_attributes_change(versions):
    got = sorted((r.customer_id, r.valid_from, r.valid_to, r.customer_unique_id, r.city, r.is_current) for r in versions.collect())
    assert got == [
        ("moves", day(1), day(3), "u", "a", False),
        ("moves", day(3), day(5), "u", "b", False),
        ("moves", day(5), None, "u", "a", True),
        ("same day", day(2), None, "u1", "y", True),
        ("unknown place", day(1), None, "u", None, True),
    ]


def test_an_order_keeps_the_place_of_its_time(spark, versions):
    orders = [("before", "moves", datetime(2017, 1, 1)), ("first", "moves", day(1)), ("second", "moves", day(3)), ("last", "moves", day(9))]
    orders += [("no time", "moves", None), ("no customer", None, day(1)), ("stranger", "other", day(1))]
    silver = spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    found = history.build_fact_orders_at_purchase(silver, versions).collect()
    assert len(found) == len(orders)
    assert {r.order_id: (r.city, r.valid_from) for r in found} == {
        "before": ("a", day(1)), "first": ("a", day(1)), "second": ("b", day(3)), "last": ("a", day(5)),
        "no time": ("a", day(5)), "no customer": (None, None), "stranger": (None, None),
    }


def test_versions_of_landed_customers_leave_no_gaps(spark, sf0001):
    rows = history.dim_customer_history(spark, sf0001).orderBy("customer_id", "valid_from").collect()
    assert len(rows) > 300
    for row, following in zip(rows, [*rows[1:], None]):
        last = following is None or following.customer_id != row.customer_id
        assert row.is_current == last and row.valid_to == (None if last else following.valid_from)
        if not last:
            assert row[1:5] != following[1:5]
    orders = SilverTables(spark, sf0001).orders()
    assert history.fact_orders_at_purchase(spark, sf0001).count() == orders.count()


def test_changed_rows_name_the_columns_that_differ(spark):
    schema = "id int, b string, amount double, a string"
    old = spark.createDataFrame([(1, "x", 1.0, None), (2, "x", 1.0, "y"), (3, "x", None, "y"), (4, "x", 1.0, "y")], schema)
    new = spark.createDataFrame([(1, "x", 1.004, None), (2, "z", 1.01, None), (3, "x", 0.0, "y"), (5, "x", None, None)], schema)
    got = {r.id: (r.change, r.changed_columns) for r in changed_rows(old, new, "id", {"amount": 0.005}).collect()}
    assert got == {2: ("changed", "a,amount,b"), 3: ("changed", "amount"), 5: ("new", None)}


def test_the_old_fact_with_its_changes_is_the_new_fact(spark, sf0001):
    tables = SilverTables(spark, sf0001)
    old, new = changes.fact_as_of(tables, changes.CUTOFF).persist(), gold.fact_orders_one_holiday(spark, sf0001).persist()
    changed = changes.fact_orders_changes(spark, sf0001).persist()
    kinds = {r["change"]: r["count"] for r in changed.groupBy("change").count().collect()}
    assert kinds["new"] == new.count() - old.count() and kinds["changed"] > 0
    amounts = list(changes.AMOUNTS)
    patched = old.join(changed, "order_id", "left_anti").unionByName(changed.drop("change", "changed_columns"))
    rounded = [df.withColumns({c: F.round(c, 1) for c in amounts}) for df in (patched, new)]
    assert rounded[0].exceptAll(rounded[1]).isEmpty() and rounded[1].exceptAll(rounded[0]).isEmpty()
    assert changes.build_fact_orders_changes(new, new).isEmpty()
