"""What a refresh adds to the order fact or changes in it, for readers that hold the earlier version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.versions import changed_rows
from orderlake.plans.bronze import build_bronze_customers, build_bronze_order_items, build_bronze_orders
from orderlake.plans.gold import build_fact_orders
from orderlake.plans.silver import SilverTables, build_silver_customers, build_silver_order_items, build_silver_orders

CUTOFF = datetime(2018, 7, 1)
# Sums of the same amounts may differ in their last digits, so smaller differences than half a cent don't count.
AMOUNT_TOLERANCE = 0.005
AMOUNTS = ("product_value", "freight_value", "total_value")


def fact_as_of(tables: SilverTables, cutoff: datetime | None = None) -> DataFrame:
    """The one-holiday order fact from all lines, or from those whose file had landed by ``cutoff``."""
    raw = tables.raw
    lines = raw.orders(), raw.customers(), raw.order_items()
    if cutoff is not None:
        landed = raw.landed_files().where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz")).select("source_file")
        lines = tuple(df.join(landed, "source_file", "left_semi") for df in lines)
    return build_fact_orders(
        build_silver_orders(build_bronze_orders(lines[0])),
        build_silver_customers(build_bronze_customers(lines[1])),
        build_silver_order_items(build_bronze_order_items(lines[2])),
        tables.holidays(),
        one_holiday_per_date=True,
    )


def build_fact_orders_changes(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """The orders that the new version of the fact adds or changes, and which columns differ."""
    return changed_rows(old_fact, new_fact, "order_id", dict.fromkeys(AMOUNTS, AMOUNT_TOLERANCE))


def fact_orders_changes(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """What the files that landed after ``cutoff`` add to the order fact or change in it."""
    tables = SilverTables(spark, folder)
    return build_fact_orders_changes(fact_as_of(tables, cutoff), fact_as_of(tables))
