"""Quarantine tables: landed files with bad headers, lines with unparseable
values, and order items breaking the amount rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.bronze import build_bronze_customers, build_bronze_order_items, build_bronze_orders
from orderlake.plans.checks import build_negative_amount_items, build_unparseable_lines
from orderlake.plans.landing import build_header_conformance
from orderlake.sources.tables import RawTables
from orderlake.warehouse import Warehouse

NAMESPACE = "quarantine"


def quarantine_headers(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Record landed files whose headers do not conform; return the files that pass."""
    failing = warehouse.replace_table(NAMESPACE, "nonconforming_files", build_header_conformance(landed))
    return landed.join(failing.select("source_file"), "source_file", "left_anti")


def quarantine_unparseable_lines(warehouse: Warehouse, raw: RawTables) -> dict[str, DataFrame]:
    """Write, per raw table, the lines holding a value that silver typing turns into NULL."""
    lines = {
        "raw_orders": build_bronze_orders(raw.orders()),
        "raw_customers": build_bronze_customers(raw.customers()),
        "raw_order_items": build_bronze_order_items(raw.order_items()),
    }
    return {
        name: warehouse.replace_table(NAMESPACE, f"unparseable_{name}", build_unparseable_lines(name, df))
        for name, df in lines.items()
    }


def quarantine_negative_amounts(warehouse: Warehouse, silver_items: DataFrame) -> DataFrame:
    """Write silver items with a negative price or freight to their own table."""
    return warehouse.replace_table(NAMESPACE, "negative_amount_items", build_negative_amount_items(silver_items))


def store_report(warehouse: Warehouse, layer: str, report: DataFrame) -> DataFrame:
    """Keep a layer's quality report as a table of that layer, stamped with its run."""
    return warehouse.replace_table(layer, "_quality_report", report.withColumn("checked_at", F.current_timestamp()))
