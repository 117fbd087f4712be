"""The weekly forecast on weeks it hasn't seen, and erasure checked in every file of a warehouse."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators.dedupe import keep_first
from orderlake.operators.key_filter import choose_among_repeated, without_keys
from orderlake.erasure import erase_persons
from orderlake.plans import forecast, gold, silver
from orderlake.sources.tables import RawTables
from orderlake.warehouse import Warehouse

FACT = "purchased_at timestamp_ntz, customer_state string"


@pytest.mark.parametrize("cutoff", [date(2018, 10, 1), date(2018, 4, 2)])
def test_forecast_is_close_on_unseen_weeks(spark, sf001, cutoff):
    fact = gold.fact_orders_one_holiday(spark, sf001).select("purchased_at", "customer_state").persist()
    holidays = silver.silver_holidays(spark, sf001)
    found = {(r[0], r[1]): r[2] for r in forecast.build_weekly_order_forecast(fact, holidays, cutoff).collect()}
    week = F.date_trunc("week", "purchased_at").cast("date").alias("week")
    actual = {(r[0], r[1]): r[2] for r in fact.where("purchased_at is not null").groupBy(week, "customer_state").count().collect()}
    states = {state for week, state in actual if week < cutoff}
    assert set(found) == {(cutoff + timedelta(weeks=n), state) for n in range(13) for state in states}
    error = sum(abs(value - actual.get(place, 0)) for place, value in found.items())
    assert error <= sum(0.05 * a + 0.8 * (a + 1) ** 0.5 for a in (actual.get(place, 0) for place in found))
    earlier = fact.where(F.col("purchased_at") < F.lit(cutoff))
    assert found == {(r[0], r[1]): r[2] for r in forecast.build_weekly_order_forecast(earlier, holidays, cutoff).collect()}


def test_forecast_of_few_or_no_orders(spark):
    holidays = spark.createDataFrame([], "holiday_date date")
    assert forecast.build_weekly_order_forecast(spark.createDataFrame([], FACT), holidays).isEmpty()
    one = spark.createDataFrame([(datetime(2018, 9, 25), None), (None, "SP"), (datetime(2019, 1, 1), "RJ")], FACT)
    rows = forecast.build_weekly_order_forecast(one, holidays).collect()
    assert len(rows) == 13 and {r.customer_state for r in rows} == {None} and all(r.orders_forecast >= 0 for r in rows)


def texts_in_files(root):
    """Every text of every Parquet file under ``root``."""
    found = set()
    for file in Path(root).rglob("*.parquet"):
        for column in pq.read_table(file, partitioning=None).columns:
            if str(column.type) == "string":
                found.update(column.to_pylist())
    return found


def test_erased_persons_are_in_no_file_of_the_warehouse(spark, sf0001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    jobs.run_full_refresh(warehouse, RawTables(spark, sf0001), None, None)
    customers, orders = warehouse.table("bronze", "customers").toPandas(), warehouse.table("bronze", "orders").toPandas()
    persons = {p for p in customers["customer_unique_id"].dropna() if p.startswith(("0", "f"))}
    customer_ids = set(customers[customers["customer_unique_id"].isin(persons)]["customer_id"].dropna())
    order_ids = set(orders[orders["customer_id"].isin(customer_ids)]["order_id"].dropna())
    assert persons and order_ids and (persons | customer_ids | order_ids) <= texts_in_files(warehouse.root)

    requests = spark.createDataFrame([(p,) for p in [*persons, None, "nobody"]], "customer_unique_id string")
    counts = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in erase_persons(warehouse, requests).collect()}
    assert len(counts) == 12 and counts["bronze", "holidays"][0] == counts["bronze", "holidays"][1]
    assert not (persons | customer_ids | order_ids) & texts_in_files(warehouse.root)
    for (layer, table), (before, after) in counts.items():
        assert warehouse.table(layer, table).count() == after <= before
    kept = warehouse.table("bronze", "order_items").toPandas()["order_id"]
    assert len(kept) == counts["bronze", "order_items"][1] < counts["bronze", "order_items"][0]

    files = sorted(map(str, Path(warehouse.root).rglob("*.parquet")))
    again = erase_persons(warehouse, requests).collect()
    assert all(r.rows_before == r.rows_after == counts[r.layer, r.table_name][1] for r in again)
    assert files == sorted(map(str, Path(warehouse.root).rglob("*.parquet")))


def test_rows_of_few_keys_are_taken_out(spark):
    rows = spark.range(2000).selectExpr("cast(id % 1000 AS string) AS k", "id").unionByName(spark.sql("SELECT cast(NULL AS string) AS k, -1L AS id"))
    left = without_keys(rows, spark.createDataFrame([("7",), ("12",)], "k string"))
    assert sorted(r.id for r in left.collect()) == [i for i in range(-1, 2000) if i % 1000 not in (7, 12) or i < 0]


def test_only_repeated_keys_are_chosen_among(spark):
    rows = spark.createDataFrame([("a", "1", 1), ("a", "1", 2), ("a", "2", 3), ("b", "1", 4), ("b", "1", 4)], "k string, n string, v int")
    seen = []

    def choose(some):
        seen.append(some)
        return keep_first(some, ["k", "n"], [some["v"].desc()])

    chosen = choose_among_repeated(rows, ["k", "n"], choose, many_rows=0)
    assert sorted(map(tuple, chosen.collect())) == [("a", "1", 2), ("a", "2", 3), ("b", "1", 4)]
    assert ("a", "2", 3) not in map(tuple, seen[0].collect())
