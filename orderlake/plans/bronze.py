"""Bronze layer: landed text with missing-value tokens as NULL and lineage added.

Every line is kept, repeats and NULL ids included; values are not typed or
trimmed here. File tables get ``_ingestion_source_file`` and
``_ingestion_layer``; holidays get API lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import null_missing
from orderlake.sources.holidays import (
    DEFAULT_SOURCE_TAG,
    STANDARD_RUN_TIME,
    check_holiday_columns,
    flatten_holiday_payloads,
    reject_non_array_payloads,
)
from orderlake.sources.tables import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS, RawTables

LAYER = "bronze"


def build_bronze_lines(raw: DataFrame, columns: Sequence[str], source_column: str = "source_file") -> DataFrame:
    """Data columns with missing tokens as NULL, then file lineage."""
    return raw.select(
        *[null_missing(c).alias(c) for c in columns],
        F.col(source_column).alias("_ingestion_source_file"),
        F.lit(LAYER).alias("_ingestion_layer"),
    )


def build_bronze_orders(raw_orders: DataFrame) -> DataFrame:
    return build_bronze_lines(raw_orders, ORDER_COLUMNS)


def build_bronze_customers(raw_customers: DataFrame) -> DataFrame:
    return build_bronze_lines(raw_customers, CUSTOMER_COLUMNS)


def build_bronze_order_items(raw_items: DataFrame) -> DataFrame:
    return build_bronze_lines(raw_items, ITEM_COLUMNS)


def build_bronze_holidays(
    payloads: DataFrame,
    run_time: datetime = STANDARD_RUN_TIME,
    source_tag: str = DEFAULT_SOURCE_TAG,
    validate: bool = True,
) -> DataFrame:
    """Holiday rows of every payload, after the payload checks.

    With ``validate`` the bodies are checked to be JSON arrays (failing with
    the offending years) and the result to be non-empty with its required
    columns; both checks are small actions over the payload table.
    """
    if validate:
        reject_non_array_payloads(payloads)
    rows = flatten_holiday_payloads(payloads, run_time, source_tag)
    if validate:
        check_holiday_columns(rows)
        if rows.isEmpty():
            raise ValueError("holiday payloads gave no holiday rows")
    return rows


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed order line as bronze text with file lineage."""
    return build_bronze_orders(RawTables(spark, folder).orders())


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed customer line as bronze text with file lineage."""
    return build_bronze_customers(RawTables(spark, folder).customers())


def bronze_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed order-item line as bronze text with file lineage."""
    return build_bronze_order_items(RawTables(spark, folder).order_items())


def bronze_holidays(
    spark: SparkSession,
    folder: str,
    run_time: datetime = STANDARD_RUN_TIME,
    source_tag: str = DEFAULT_SOURCE_TAG,
) -> DataFrame:
    """Every holiday of every stored API response, all text, with API lineage."""
    return build_bronze_holidays(RawTables(spark, folder).holiday_payloads(), run_time, source_tag)
