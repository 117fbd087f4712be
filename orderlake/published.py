"""Jobs that build one table or check, write what they find to the session's warehouse, and return it.

The plans in ``orderlake.plans`` only describe the data; these functions also keep it, as
tables of the bronze, silver, gold and quarantine namespaces that other jobs and SQL can read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import activity, bronze, checks, cities, gold, history, items, landing, silver
from orderlake.quarantine import quarantine_headers, quarantine_negative_amounts, quarantine_unparseable_lines
from orderlake.sources.tables import RawTables
from orderlake.warehouse import Warehouse


logger = logging.getLogger(__name__)


def _table(namespace: str, table: str, rows: DataFrame) -> DataFrame:
    return Warehouse.from_session(rows.sparkSession).replace_table(namespace, table, rows)


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every landed order line as bronze text with its file."""
    return _table("bronze", "orders", bronze.bronze_orders(spark, folder))


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every landed customer line as bronze text with its file."""
    return _table("bronze", "customers", bronze.bronze_customers(spark, folder))


def bronze_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every landed order-item line as bronze text with its file."""
    return _table("bronze", "order_items", bronze.bronze_order_items(spark, folder))


def bronze_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every holiday of the stored API responses as bronze text."""
    return _table("bronze", "holidays", bronze.bronze_holidays(spark, folder))


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per order."""
    return _table("silver", "orders", silver.silver_orders(spark, folder))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per customer id."""
    return _table("silver", "customers", silver.silver_customers(spark, folder))


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per order line."""
    return _table("silver", "order_items", silver.silver_order_items(spark, folder))


def silver_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed row per holiday."""
    return _table("silver", "holidays", silver.silver_holidays(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the customer dimension."""
    return _table("gold", "dim_customer", gold.dim_customer(spark, folder))


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the versions of every customer."""
    return _table("gold", "dim_customer_history", history.dim_customer_history(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the date dimension."""
    return _table("gold", "dim_date", gold.dim_date(spark, folder))


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order-status dimension."""
    return _table("gold", "dim_order_status", gold.dim_order_status(spark, folder))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order fact."""
    return _table("gold", "fact_orders", gold.fact_orders(spark, folder))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the item-level sales fact."""
    return _table("gold", "fact_order_items", items.fact_order_items(spark, folder))


def active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a summary of each day's buyers, and estimate from it the buyers of the week, month and year up to each date."""
    return activity.build_active_buyers(_table("gold", "daily_buyers", activity.daily_buyers(spark, folder)))


def city_name_repair(silver_customers: DataFrame) -> DataFrame:
    """Publish the corrections of misspelt cities, and return each customer's city as typed and as corrected."""
    corrections = _table("silver", "city_corrections", cities.build_city_corrections(silver_customers))
    return cities.repair_cities(silver_customers, corrections)


def header_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Set landed files with unexpected headers aside, and return why."""
    warehouse = Warehouse.from_session(spark)
    quarantine_headers(warehouse, RawTables(spark, folder).landed_files())
    return warehouse.table("quarantine", "nonconforming_files")


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Set lines aside that hold a value silver typing can't read, and count such values per column."""
    quarantine_unparseable_lines(Warehouse.from_session(spark), RawTables(spark, folder))
    return checks.unparseable_values(spark, folder)


def negative_amount_items(spark: SparkSession, folder: str) -> DataFrame:
    """Set silver items with a negative price or freight aside, and return them."""
    return quarantine_negative_amounts(Warehouse.from_session(spark), silver.silver_order_items(spark, folder))


def missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Files per expected kind of input; fails naming all kinds that have none."""
    report = landing.missing_inputs(spark, folder)
    landing.check_inputs(report)
    return report


def related_sample(spark: SparkSession, folder: str, n: int | None = landing.DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """Stage the first n order lines with their customers and items, and count each part; fails if one is empty."""
    warehouse = Warehouse.from_session(spark)
    parts = landing.related_sample_parts(RawTables(spark, folder), n)
    parts = {name: rows.persist() for name, rows in parts.items()} if n is not None else parts
    landing.check_parts(parts)
    counts = [(name, warehouse.staged_rows(warehouse.stage(f"sample_{name}", rows))) for name, rows in parts.items()]
    for rows in parts.values():
        rows.unpersist()
    return spark.createDataFrame(counts, "part string, lines long")


def single_file_load(
    spark: SparkSession, folder: str, source_file: str | None = None, sample_limit: int | None = landing.DEFAULT_SAMPLE_LIMIT
) -> DataFrame:
    """Stage the first lines of one orders file, by default the first landed one, report their number and return them."""
    warehouse = Warehouse.from_session(spark)
    path = warehouse.stage("bronze_orders_file", landing.single_file_load(spark, folder, source_file, sample_limit))
    logger.info("staged %d lines of an orders file in %s", warehouse.staged_rows(path), path)
    return spark.read.parquet(path)


def silver_quality_report(spark: SparkSession, folder: str, fail_on_violation: bool = True) -> DataFrame:
    """Bad rows per silver rule; fails on the first broken rule unless told otherwise."""
    return checks.gated(checks.silver_quality_report(spark, folder), fail_on_violation)


def gold_quality_report(spark: SparkSession, folder: str, fail_on_violation: bool = True) -> DataFrame:
    """Bad rows per gold rule; fails on the first broken rule unless told otherwise."""
    return checks.gated(checks.gold_quality_report(spark, folder), fail_on_violation)
