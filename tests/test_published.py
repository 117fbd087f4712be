"""Jobs that keep what they build: tables, quarantined rows and fetched holidays."""

import json

import pytest

from orderlake import published
from orderlake.jobs import run_holiday_api_load
from orderlake.operators.quality import QualityGateError
from orderlake.plans import checks, silver
from orderlake.warehouse import Warehouse


def test_tables_are_published(spark, sf0001):
    for namespace, table, job in [
        ("bronze", "orders", published.bronze_orders),
        ("silver", "order_items", published.silver_order_items),
        ("gold", "dim_order_status", published.dim_order_status),
    ]:
        returned = job(spark, sf0001)
        assert returned.count() == spark.table(f"{namespace}.{table}").count() > 0


def test_bad_rows_are_set_aside(spark, sf001):
    negative = published.negative_amount_items(spark, sf001).count()
    assert negative == spark.table("quarantine.negative_amount_items").count()
    assert negative == silver.silver_order_items(spark, sf001).where("price < 0 or freight_value < 0").count()
    counts = {(r[0], r[1]): r for r in published.unparseable_values(spark, sf001).collect()}
    lines = spark.table("quarantine.unparseable_raw_customers")
    assert lines.count() == counts["raw_customers", "customer_zip_code_prefix"][3] > 0
    assert "_ingestion_source_file" in lines.columns


def test_reports_fail_on_a_broken_rule_unless_told_otherwise(spark, odd):
    broken = checks.silver_quality_report(spark, odd).where("not passed").orderBy("rule_order").first()
    with pytest.raises(QualityGateError, match=broken.check_name):
        published.silver_quality_report(spark, odd)
    assert published.silver_quality_report(spark, odd, fail_on_violation=False).count() == 4


def test_holidays_are_fetched_and_every_bad_year_named(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    template = f"file://{tmp_path}/{{year}}.json"
    # Made-up responses; the year after the range must never be fetched.
    body = json.dumps([{"date": "2016-01-01", "name": "Ano Novo", "type": "national"}]) + "\n"
    (tmp_path / "2016.json").write_text(body)
    (tmp_path / "2017.json").write_text("[]")
    (tmp_path / "2018.json").write_text("{}")
    got = run_holiday_api_load(warehouse, template, 2016, 2017).orderBy("year").collect()
    assert [tuple(r) for r in got] == [(2016, template.format(year=2016), body, 1), (2017, template.format(year=2017), "[]", 0)]
    assert [r.holiday_name for r in warehouse.table("bronze", "holidays").collect()] == ["Ano Novo"]
    with pytest.raises(ValueError, match="2018, 2019"):
        run_holiday_api_load(warehouse, template, 2016, 2019)
