"""Layer jobs and their failure paths, on temporary warehouses."""

import json
import os

import pytest
from pyspark.sql import functions as F

from edge_rows import raw_frames
from orderlake import jobs
from orderlake.operators.quality import QualityGateError
from orderlake.plans import bronze, checks, gold, landing, silver
from orderlake.sources.holidays import check_holiday_columns
from orderlake.sources.tables import RawTables
from orderlake.warehouse import EmptyTableError, Warehouse, publish_staged


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_silver_gate_fails_on_first_broken_rule(spark, sf001, warehouse):
    raw = RawTables(spark, sf001)
    jobs.run_bronze_file_ingest(warehouse, raw, sample_limit=None)
    jobs.run_holiday_ingest(warehouse, raw.holiday_payloads(), 2015, 2019)
    with pytest.raises(QualityGateError, match="order_items_preco_negativo"):
        jobs.run_silver_refresh(warehouse)
    # The tables stay written and the report is available without the gate.
    report = jobs.run_silver_refresh(warehouse, fail_on_violation=False)
    assert [r.rule_order for r in report.orderBy("rule_order").collect()] == [1, 2, 3, 4]
    assert warehouse.table("silver", "orders").count() > 0


def test_full_refresh_twice_gives_same_tables(spark, sf0001, warehouse):
    raw = RawTables(spark, sf0001)
    first, _ = jobs.run_full_refresh(warehouse, raw)
    a = sorted(map(tuple, first.collect()))
    fact_a = sorted(map(tuple, warehouse.table("gold", "fact_orders").collect()))
    second, _ = jobs.run_full_refresh(warehouse, raw)
    assert sorted(map(tuple, second.collect())) == a
    assert sorted(map(tuple, warehouse.table("gold", "fact_orders").collect())) == fact_a
    assert len(a) == 12 and all(r[3] for r in a)


def test_missing_inputs_names_every_absent_kind(spark):
    landed = spark.createDataFrame(
        [("a.csv", "orders", 10), ("b.csv", "customers", 0)], "source_file string, kind string, byte_size long"
    )
    report = landing.build_missing_inputs(spark, landed)
    rows = {r.kind: (r.files, r.present) for r in report.collect()}
    assert rows == {"orders": (1, True), "customers": (0, False), "order_items": (0, False)}
    with pytest.raises(landing.MissingInputError, match="customers, order_items"):
        landing.check_inputs(report)


def test_sample_without_items_fails_before_writing(spark, warehouse):
    orders, customers, items, landed, payloads = raw_frames(spark)

    class Raw:
        def orders(self):
            return orders

        def customers(self):
            return customers

        def order_items(self):
            return items.where(F.lit(False))

        def landed_files(self):
            return landed

    with pytest.raises(landing.EmptySampleError, match="order_items"):
        jobs.run_bronze_file_ingest(warehouse, Raw(), sample_limit=2)
    assert not os.path.exists(os.path.join(warehouse.root, "_staging"))


def test_non_array_payload_fails_naming_year(spark):
    payloads = spark.createDataFrame(
        [(2017, "u", json.dumps({"date": "2017-01-01"})), (2018, "u", "[]")], "year int, url string, body string"
    )
    with pytest.raises(ValueError, match="2017"):
        bronze.build_bronze_holidays(payloads)


def test_all_empty_payloads_fail(spark):
    payloads = spark.createDataFrame([(2018, "u", "[]"), (2019, "u", "[]")], "year int, url string, body string")
    with pytest.raises(ValueError, match="no holiday rows"):
        bronze.build_bronze_holidays(payloads)


def test_holiday_without_date_fails_silver_rule(spark):
    payloads = spark.createDataFrame(
        [(2018, "u", json.dumps([{"name": "No Date", "type": "national"}]))], "year int, url string, body string"
    )
    b = bronze.build_bronze_holidays(payloads)
    assert b.first().holiday_date == "None"
    sh = silver.build_silver_holidays(b)
    assert sh.count() == 1 and sh.first().holiday_date is None


def test_missing_year_column_fails(spark):
    df = spark.createDataFrame([("2018-01-01", "x", "national", "s", "bronze")],
                               "holiday_date string, holiday_name string, holiday_type string,"
                               " _ingestion_source string, _ingestion_layer string")
    with pytest.raises(ValueError, match="year"):
        check_holiday_columns(df)


def test_missing_year_in_range_fails(spark, sf0001, warehouse):
    raw = RawTables(spark, sf0001)
    with pytest.raises(ValueError, match="2020"):
        jobs.run_holiday_ingest(warehouse, raw.holiday_payloads(), 2019, 2020)


def test_publishing_empty_staged_data_keeps_old_table(spark, tmp_path, warehouse):
    good = str(tmp_path / "good")
    spark.createDataFrame([(1, "a")], "n int, s string").write.parquet(good)
    published = publish_staged(warehouse, good, "t", "bronze")
    assert [tuple(r) for r in published.collect()] == [("1", "a")]
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], "n int, s string").write.parquet(empty)
    with pytest.raises(EmptyTableError):
        publish_staged(warehouse, empty, "t", "bronze")
    with pytest.raises(FileNotFoundError):
        publish_staged(warehouse, str(tmp_path / "absent"), "t", "bronze")
    assert [tuple(r) for r in warehouse.table("bronze", "t").collect()] == [("1", "a")]


def test_negative_price_breaks_both_amount_rules(spark):
    orders, customers, items, landed, payloads = raw_frames(spark)
    neg = spark.createDataFrame(
        [("o2", "1", "p9", "s9", "2018-01-07 00:00:00", "-5", "1", "x.csv")], items.schema
    )
    so = silver.build_silver_orders(bronze.build_bronze_orders(orders))
    sc = silver.build_silver_customers(bronze.build_bronze_customers(customers))
    si = silver.build_silver_order_items(bronze.build_bronze_order_items(neg))
    sh = silver.build_silver_holidays(bronze.build_bronze_holidays(payloads))
    s = {r.check_name: r.observed for r in checks.build_silver_quality_report(so, sc, si, sh).collect()}
    fact = gold.build_fact_orders(so, sc, si, sh)
    g = {r.check_name: r.observed for r in checks.build_gold_quality_report(
        fact, gold.build_dim_customer(sc), gold.build_dim_date(so, sh)).collect()}
    assert s["order_items_preco_negativo"] == 1
    assert g["fato_pedidos_valor_total_negativo"] == 1


def test_header_rules(spark):
    from orderlake.functions.text import normalize_name

    names = spark.createDataFrame([("Order ID",), ("Preço (R$)",), ("__a--b__",)], "name string")
    assert [r[0] for r in names.select(normalize_name("name")).collect()] == ["order_id", "pre_o_r", "a_b"]


def test_sample_has_no_orphans_and_grows_with_n(spark, sf001):
    raw = RawTables(spark, sf001)
    small = landing.related_sample_parts(raw, 100)
    large = landing.related_sample_parts(raw, 400)
    orphans = small["order_items"].join(small["orders"].select("order_id"), "order_id", "left_anti")
    assert orphans.where(F.col("order_id").isNotNull()).count() == 0
    for part in small:
        assert large[part].count() >= small[part].count()


def test_holiday_source_fetches_one_response_per_year(spark, tmp_path):
    # Responses are made-up files served from the local file system.
    for year in (2016, 2017):
        (tmp_path / f"{year}.json").write_text(json.dumps([{"date": f"{year}-01-01", "name": "Ano Novo", "type": "national"}]))
    from orderlake.sources.holidays import fetch_payloads

    template = "file://" + str(tmp_path) + "/{year}.json"

    def read(url):
        with open(url[len("file://"):]) as f:
            return f.read()

    payloads = fetch_payloads(spark, 2016, 2017, template, fetch=read)
    rows = sorted((r.year, r.url.endswith(f"{r.year}.json")) for r in payloads.collect())
    assert rows == [(2016, True), (2017, True)]
    assert bronze.build_bronze_holidays(payloads).count() == 2


def test_quarantine_tables(spark, sf001, warehouse):
    from orderlake.plans.checks import unparseable_values
    from orderlake.quarantine import quarantine_negative_amounts, quarantine_unparseable_lines

    raw = RawTables(spark, sf001)
    written = quarantine_unparseable_lines(warehouse, raw)
    report = {(r.table_name, r.column_name): r.unparseable for r in unparseable_values(spark, sf001).collect()}
    assert written["raw_orders"].count() >= max(v for (t, _), v in report.items() if t == "raw_orders")
    assert written["raw_orders"].count() <= sum(v for (t, _), v in report.items() if t == "raw_orders")
    neg = quarantine_negative_amounts(warehouse, silver.silver_order_items(spark, sf001))
    q = {r.check_name: r.observed for r in checks.silver_quality_report(spark, sf001).collect()}
    assert neg.count() == q["order_items_preco_negativo"]


def test_incremental_ingest_quarantines_bad_headers_and_survives_stops(spark, tmp_path):
    from datetime import datetime

    from orderlake.incremental import IncrementalIngest

    orders, customers, items, landed, payloads = raw_frames(spark)
    extra = spark.createDataFrame(
        [("orders_b.csv", "orders", "order id,customer id", 50, datetime(2018, 7, 1))], landed.schema
    )

    class Raw(RawTables):
        def __init__(self):
            pass

        def landed_files(self):
            return landed.unionByName(extra)

        def lines(self, kind):
            return {"orders": orders, "customers": customers, "order_items": items}[kind]

    job = IncrementalIngest(spark, str(tmp_path / "inc"), Raw())

    def stop(batch):
        # Simulated crash after the lines were written, before the log entry.
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        job.run(max_files=2, before_commit=stop)
    job.run_all(max_files=2)
    summary = {r.kind: (r.files_loaded, r.lines_loaded) for r in job.summary().collect()}
    assert summary == {"orders": (1, 7), "customers": (1, 4), "order_items": (1, 6)}
    assert job.bronze("orders").count() == 7
    assert [r.source_file for r in job.quarantined().collect()] == ["orders_b.csv"]


def test_csv_reader_parses_quotes_breaks_tokens_and_short_rows(spark, tmp_path):
    from orderlake.operators.dedupe import multiset_difference
    from orderlake.sources.csv import read_landed_csv

    # A made-up orders file with a quoted comma, doubled quotes, a quoted line
    # break, missing-value tokens (quoted and padded) and a short row.
    text = (
        "Order ID,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
        'o1,c1,"a, b",2018-01-01 00:00:00,,,,\n'
        'o2,c2,"say ""hi""",NA,"null", NA,,\n'
        'o3,c3,"two\nlines",2018-01-02 00:00:00,,,,\n'
        "o4,c4\n"
    )
    path = tmp_path / "orders_x.csv"
    path.write_text(text, encoding="utf-8")
    got = read_landed_csv(spark, str(path), "orders")
    rows = {r.order_id: r for r in got.collect()}
    assert rows["o1"].order_status == "a, b"
    assert rows["o2"].order_status == 'say "hi"'
    assert rows["o2"].order_purchase_timestamp is None and rows["o2"].order_approved_at is None
    assert rows["o2"].order_delivered_carrier_date == " NA"
    assert rows["o3"].order_status == "two\nlines"
    assert rows["o4"].order_status is None and rows["o4"].customer_id == "c4"
    assert {r._ingestion_source_file for r in rows.values()} == {"orders_x.csv"}
    assert multiset_difference(got, got.unionByName(got.limit(1))).count() == 1
    assert multiset_difference(got, got).isEmpty()


def test_missing_files_names_every_absent_input(spark, tmp_path):
    from orderlake.sources.csv import missing_files

    (tmp_path / "orders.csv").write_text("order_id\no1\n")
    (tmp_path / "empty.csv").write_text("")
    assert missing_files(spark, str(tmp_path), ["orders.csv", "customers.csv", "empty.csv"]) == [
        "customers.csv",
        "empty.csv",
    ]


def test_single_file_load_stages_and_counts(spark, sf0001, warehouse):
    from orderlake.plans.landing import first_orders_file

    raw = RawTables(spark, sf0001)
    name = first_orders_file(raw)
    path, n = jobs.run_single_file_load(warehouse, raw, name, 5)
    assert n == 5 and spark.read.parquet(path).count() == 5
    with pytest.raises(FileNotFoundError):
        jobs.run_single_file_load(warehouse, raw, "no_such_file.csv", 5)


def test_hot_key_join_equals_plain_join(spark, sf001):
    from orderlake.operators.joins import hot_key_left_join
    from orderlake.testing import rows_differ, spark_rows

    s = silver.SilverTables(spark, sf001)
    orders = s.orders().select("order_id", "customer_id")
    customers = s.customers().select("customer_id", "customer_state")
    split = hot_key_left_join(orders, customers, "customer_id", share=0.01)
    plain = orders.join(customers, "customer_id", "left")
    assert rows_differ(spark_rows(split.select(*plain.columns)), spark_rows(plain)) is None
    # The shared guest-checkout id is among the split keys.
    from orderlake.operators.sketches import heavy_hitters

    hot = {r[0] for r in heavy_hitters(orders, "customer_id", 0.01).collect()}
    top = orders.groupBy("customer_id").count().orderBy(F.col("count").desc()).first()[0]
    assert top in hot


def test_fact_with_split_hot_customers_equals_fact(spark, sf001):
    from orderlake.testing import rows_differ, spark_rows

    s = silver.SilverTables(spark, sf001)
    args = (s.orders(), s.customers(), s.order_items(), s.holidays())
    a = gold.build_fact_orders(*args, split_hot_customers=True)
    b = gold.build_fact_orders(*args)
    assert rows_differ(spark_rows(a), spark_rows(b)) is None


def test_header_conformance_reports_missing_extra_and_repeated_names(spark):
    from datetime import datetime

    from orderlake.sources.tables import KIND_COLUMNS

    good = ",".join(KIND_COLUMNS["customers"])
    # Made-up header lines: a repeated and an empty name, a renamed column, and
    # spellings that normalise to the expected names.
    rows = [
        ("a.csv", "customers", good, 1, datetime(2018, 1, 1)),
        ("b.csv", "customers", "Customer ID,customer_id,,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state", 1, datetime(2018, 1, 1)),
        ("c.csv", "customers", "customer_id,customer_unique_id,zip,customer_city,customer_state", 1, datetime(2018, 1, 1)),
        ("d.csv", "customers", " CUSTOMER-ID ,__customer_unique_id__,Customer Zip Code Prefix,customer city,Customer_State", 1, datetime(2018, 1, 1)),
    ]
    landed = spark.createDataFrame(rows, "source_file string, kind string, header_line string, byte_size long, landed_at timestamp_ntz")
    got = {r.source_file: (r.missing, r.extra, r.duplicated) for r in landing.build_header_conformance(landed).collect()}
    assert got == {
        "b.csv": ("", "", ",customer_id"),
        "c.csv": ("customer_zip_code_prefix", "zip", ""),
    }


def test_full_refresh_on_odd_tables_matches_row_counts(spark, odd, duck_odd, warehouse):
    from conftest import assert_same
    from orderlake.plans.checks_sql import TABLE_ROW_COUNTS_SQL

    counts, reports = jobs.run_full_refresh(warehouse, RawTables(spark, odd), 2015, 2019)
    assert_same(counts, duck_odd, TABLE_ROW_COUNTS_SQL)
    assert set(reports) == {"silver", "gold"}
    assert warehouse.table("silver", "_quality_report").count() == 4


def test_multisets_are_compared_in_one_grouping(spark):
    from orderlake.operators.dedupe import multiset_difference

    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, n int")
    right = spark.createDataFrame([("a", None), ("b", 1), ("c", 2)], "k string, n int")
    differing = multiset_difference(left, right)
    assert sorted(map(tuple, differing.collect())) == [("a", None, 2, 1), ("c", 2, 0, 1)]
    assert "Join" not in differing._jdf.queryExecution().optimizedPlan().toString()
