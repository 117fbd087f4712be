"""Layer jobs: file ingestion, holiday ingestion, silver refresh, gold refresh.

Each job reads its inputs, builds its tables with the models of
``orderlake.plans``, publishes them to a ``Warehouse`` and checks them after
writing. Jobs run in layer order; each reads only what the previous layer
published.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.quality import QualityGateError, row_count_report
from orderlake.plans import checks
from orderlake.plans.bronze import build_bronze_holidays
from orderlake.plans.gold import build_dim_customer, build_dim_date, build_dim_order_status, build_fact_orders
from orderlake.plans.landing import (
    DEFAULT_SAMPLE_LIMIT,
    build_missing_inputs,
    check_inputs,
    check_parts,
    related_sample_parts,
)
from orderlake.plans.silver import (
    build_silver_customers,
    build_silver_holidays,
    build_silver_order_items,
    build_silver_orders,
)
from orderlake.sources.holidays import (
    DEFAULT_SOURCE_TAG,
    STANDARD_RUN_TIME,
    array_length,
    check_holiday_columns,
    fetch_payloads,
    payloads_for_years,
)
from orderlake.sources.tables import RawTables
from orderlake.warehouse import EmptyTableError, Warehouse, publish_staged

LINE_TABLES = ("orders", "customers", "order_items")
SILVER_TABLES = ("orders", "customers", "order_items", "holidays")
GOLD_TABLES = ("dim_customer", "dim_date", "dim_order_status", "fact_orders")


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyTableError(f"{what} has no rows")


def run_bronze_file_ingest(
    warehouse: Warehouse, raw: RawTables, sample_limit: int | None = DEFAULT_SAMPLE_LIMIT
) -> DataFrame:
    """Check inputs, sample, stage and publish the three bronze line tables.

    Returns (table_name, row_count) of the published tables.
    """
    spark = warehouse.spark
    check_inputs(build_missing_inputs(spark, raw.landed_files()))
    return publish_parts(warehouse, related_sample_parts(raw, sample_limit), keep=sample_limit is not None)


def publish_parts(warehouse: Warehouse, parts: dict[str, DataFrame], keep: bool) -> DataFrame:
    """Stage and publish related bronze line tables; fails before writing if one is empty.

    With ``keep`` the parts, such as a sample, are computed once and kept until they are
    written. Returns (table_name, row_count), counted during the writes.
    """
    if keep:
        parts = {name: df.persist() for name, df in parts.items()}
    try:
        check_parts(parts)
        staged = {name: warehouse.stage(f"bronze_{name}", df) for name, df in parts.items()}
    finally:
        for df in parts.values() if keep else ():
            df.unpersist()
    for name, path in staged.items():
        publish_staged(warehouse, path, name, "bronze")
    counts = [(f"bronze_{name}", warehouse.rows("bronze", name)) for name in parts]
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count long")


def run_holiday_ingest(
    warehouse: Warehouse,
    payloads: DataFrame,
    start_year: int | None = 2016,
    end_year: int | None = 2018,
    run_time: datetime = STANDARD_RUN_TIME,
    source_tag: str = DEFAULT_SOURCE_TAG,
) -> DataFrame:
    """Flatten the responses of the years of the range (None: all), stage, validate and publish ``bronze.holidays``."""
    spark = warehouse.spark
    selected = payloads_for_years(payloads, start_year, end_year)
    rows = build_bronze_holidays(selected, run_time, source_tag)
    path = warehouse.stage("bronze_holidays", rows)
    staged = spark.read.parquet(path)
    _require_rows(staged, "staged bronze holidays")
    check_holiday_columns(staged)
    return publish_staged(warehouse, path, "holidays", "bronze")


def run_holiday_api_load(
    warehouse: Warehouse,
    url_template: str,
    start_year: int = 2016,
    end_year: int = 2018,
    run_time: datetime = STANDARD_RUN_TIME,
) -> DataFrame:
    """Fetch each year's holidays from the API and publish ``bronze.holidays``.

    ``url_template`` is the address with a ``{year}`` placeholder. Fails naming every year
    without a JSON array as its response. Returns each year's address, response and number
    of holidays; the responses are kept in ``bronze._holiday_responses``.
    """
    fetched = fetch_payloads(warehouse.spark, start_year, end_year, url_template)
    responses = warehouse.replace_table("bronze", "_holiday_responses", fetched)
    run_holiday_ingest(warehouse, responses, start_year, end_year, run_time)
    return responses.select("year", "url", "body", array_length().cast("long").alias("holidays"))


def run_silver_refresh(
    warehouse: Warehouse, fail_on_violation: bool = True, bronze: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Rebuild the four silver tables from bronze, check them and gate on the silver rules.

    ``bronze`` may give lines that take the place of published bronze tables.
    """
    b = {t: warehouse.table("bronze", t) for t in SILVER_TABLES} | (bronze or {})
    built = {
        "orders": build_silver_orders(b["orders"], stored=True),
        "customers": build_silver_customers(b["customers"], stored=True),
        "order_items": build_silver_order_items(b["order_items"], stored=True),
        "holidays": build_silver_holidays(b["holidays"]),
    }
    written = {t: warehouse.replace_table("silver", t, df) for t, df in built.items()}
    warehouse.fail_on_empty("silver", SILVER_TABLES)
    report = checks.build_silver_quality_report(
        written["orders"], written["customers"], written["order_items"], written["holidays"]
    )
    return checks.gated(report, fail_on_violation)


def run_gold_refresh(
    warehouse: Warehouse, one_holiday_per_date: bool = False, fail_on_violation: bool = True
) -> DataFrame:
    """Rebuild the dimensions and the order fact from silver, check them and gate on the gold rules."""
    s = {t: warehouse.table("silver", t) for t in SILVER_TABLES}
    built = {
        "dim_customer": build_dim_customer(s["customers"]),
        "dim_date": build_dim_date(s["orders"], s["holidays"], one_holiday_per_date),
        "dim_order_status": build_dim_order_status(s["orders"]),
        "fact_orders": build_fact_orders(
            s["orders"], s["customers"], s["order_items"], s["holidays"], one_holiday_per_date,
            split_hot_customers=True,
        ),
    }
    written = {t: warehouse.replace_table("gold", t, df) for t, df in built.items()}
    warehouse.fail_on_empty("gold", GOLD_TABLES)
    report = checks.build_gold_quality_report(
        written["fact_orders"], written["dim_customer"], written["dim_date"]
    )
    return checks.gated(report, fail_on_violation)


def published_row_counts(warehouse: Warehouse) -> DataFrame:
    """(layer, table_name, row_count, not_empty) of all twelve published tables."""
    tables = [("bronze", t, warehouse.table("bronze", t)) for t in (*LINE_TABLES, "holidays")]
    tables += [("silver", t, warehouse.table("silver", t)) for t in SILVER_TABLES]
    tables += [("gold", t, warehouse.table("gold", t)) for t in GOLD_TABLES]
    return row_count_report(tables)


def run_full_refresh(
    warehouse: Warehouse,
    raw: RawTables,
    start_year: int | None = 2016,
    end_year: int | None = 2018,
    run_time: datetime = STANDARD_RUN_TIME,
    fail_on_violation: bool = False,
    one_holiday_per_date: bool = False,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All four jobs in layer order over the whole input; returns the row counts
    of every published table and each layer's quality report."""
    run_bronze_file_ingest(warehouse, raw, sample_limit=None)
    run_holiday_ingest(warehouse, raw.holiday_payloads(), start_year, end_year, run_time)
    reports = {
        "silver": run_silver_refresh(warehouse, fail_on_violation),
        "gold": run_gold_refresh(warehouse, one_holiday_per_date, fail_on_violation),
    }
    from orderlake.quarantine import store_report

    for layer, report in reports.items():
        store_report(warehouse, layer, report)
    return published_row_counts(warehouse), reports


# --- (spark, folder) entry points -----------------------------------------


def _publish_unsampled_bronze(warehouse: Warehouse, raw: RawTables, run_time: datetime = STANDARD_RUN_TIME) -> None:
    run_bronze_file_ingest(warehouse, raw, sample_limit=None)
    run_holiday_ingest(warehouse, raw.holiday_payloads(), None, None, run_time)


def bronze_file_ingest(spark: SparkSession, folder: str, sample_limit: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """Ingest the landed files' lines into the three bronze tables (sampled by default)."""
    return run_bronze_file_ingest(Warehouse.from_session(spark), RawTables(spark, folder), sample_limit)


def holiday_ingest(
    spark: SparkSession, folder: str, start_year: int = 2016, end_year: int = 2018
) -> DataFrame:
    """Ingest the stored holiday responses of a year range into ``bronze.holidays``."""
    return run_holiday_ingest(
        Warehouse.from_session(spark), RawTables(spark, folder).holiday_payloads(), start_year, end_year
    )


def silver_refresh(spark: SparkSession, folder: str, fail_on_violation: bool = True) -> DataFrame:
    """Publish unsampled bronze, then rebuild silver and report the silver rules."""
    wh = Warehouse.from_session(spark)
    _publish_unsampled_bronze(wh, RawTables(spark, folder))
    return run_silver_refresh(wh, fail_on_violation)


def gold_refresh(
    spark: SparkSession, folder: str, one_holiday_per_date: bool = False, fail_on_violation: bool = True
) -> DataFrame:
    """Publish unsampled bronze and silver, then rebuild gold and report the gold rules."""
    wh = Warehouse.from_session(spark)
    _publish_unsampled_bronze(wh, RawTables(spark, folder))
    run_silver_refresh(wh, fail_on_violation=False)
    return run_gold_refresh(wh, one_holiday_per_date, fail_on_violation)


def full_refresh(spark: SparkSession, folder: str, start_year: int = 2016, end_year: int = 2018) -> DataFrame:
    """Every layer in order over the whole input; row counts of the twelve published tables."""
    counts, _ = run_full_refresh(Warehouse.from_session(spark), RawTables(spark, folder), start_year, end_year)
    return counts


# A question answered from the published star schema: value and lateness by status label.
STATUS_SUMMARY_SQL = """
SELECT s.status_label, count(*) AS orders, sum(f.total_value) AS total_value,
       avg(CAST(f.is_late AS INT)) AS late_share
FROM gold.fact_orders f JOIN gold.dim_order_status s ON f.status_id = s.status_id
GROUP BY s.status_label
"""


def warehouse_sql(spark: SparkSession, folder: str, text: str = STATUS_SUMMARY_SQL) -> DataFrame:
    """Refresh every layer, then run SQL text over the published tables."""
    wh = Warehouse.from_session(spark)
    run_full_refresh(wh, RawTables(spark, folder), start_year=None, end_year=None)
    return wh.sql(text)


__all__ = [
    "QualityGateError",
    "bronze_file_ingest",
    "full_refresh",
    "gold_refresh",
    "holiday_ingest",
    "run_bronze_file_ingest",
    "run_full_refresh",
    "run_gold_refresh",
    "run_holiday_ingest",
    "run_silver_refresh",
    "silver_refresh",
    "warehouse_sql",
]


def run_single_file_load(
    warehouse: Warehouse, raw: RawTables, source_file: str, sample_limit: int | None = DEFAULT_SAMPLE_LIMIT
) -> tuple[str, int]:
    """Stage the first ``sample_limit`` lines of one orders file in bronze form; returns
    the staged path and its row count."""
    from orderlake.plans.landing import build_single_file_load

    path = warehouse.stage("bronze_orders_file", build_single_file_load(raw.orders(), source_file, sample_limit))
    return path, warehouse.staged_rows(path)
