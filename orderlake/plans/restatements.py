"""How each month's reported orders and revenue changed afterwards, as late files landed.

A report is made at the start of every month from the lines landed by then. Rebuilding all tables
for every report would read everything once a month; here each order line and item counts from
the report in which it first is the preferred line of its key, and reports are running sums of such changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_double, parse_timestamp
from orderlake.operators.dedupe import drop_null_keys, keep_first
from orderlake.plans.bronze import build_bronze_order_items, build_bronze_orders
from orderlake.plans.silver import item_preference, order_preference
from orderlake.sources.tables import RawTables

SMALLEST_CHANGE = 0.005  # of a month's value that counts as a restatement


def report_dates(landed: DataFrame) -> DataFrame:
    """Each landed file with the first report that includes it: that of the month after it landed."""
    first = F.add_months(F.trunc("landed_at", "month"), 1)
    return landed.select(F.col("source_file").alias("_ingestion_source_file"), first.alias("report_date"))


def leading_lines(lines: DataFrame, keys: Sequence[str], preference: Callable) -> DataFrame:
    """The lines that took over as their key's preferred one, with the ``report_date`` since which they are.

    Lines are first reduced to one per key and report, also before the shuffle, so however many
    lines a key has, its window holds a row per month at most.
    """
    lines = drop_null_keys(lines, keys)
    lines = keep_first(lines, [*keys, "report_date"], preference(lines))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*preference(lines)))
    best = F.min("_place").over(Window.partitionBy(*keys).orderBy("report_date"))
    return lines.withColumn("_place", place).withColumn("_best", best).where("_place = _best").drop("_place", "_best")


def item_value_changes(bronze_items: DataFrame) -> DataFrame:
    """Per order and report, by how much the value of the order's items changed."""
    keys = ["order_id", "order_item_id"]
    amount = lambda c: F.coalesce(parse_double(c), F.lit(0.0))
    items = leading_lines(bronze_items, keys, item_preference).withColumn("value", amount("price") + amount("freight_value"))
    before = F.lag("value", 1, 0.0).over(Window.partitionBy(*keys).orderBy("report_date"))
    return items.withColumn("change", F.col("value") - before).groupBy("order_id", "report_date").agg(F.sum("change").alias("change"))


def build_revenue_restatements(bronze_orders: DataFrame, bronze_items: DataFrame, landed: DataFrame) -> DataFrame:
    """Each report that gives a purchase month other orders or another value than the report before.

    A month that a report lacks counts as 0. Lines of files that ``landed`` doesn't list never count.
    """
    reports = report_dates(landed)
    orders = leading_lines(bronze_orders.join(reports, "_ingestion_source_file"), ["order_id"], order_preference)
    month = F.trunc(parse_timestamp("order_purchase_timestamp"), "month")
    orders = orders.select("order_id", "report_date", F.struct(month.alias("month")).alias("purchase"), F.lit(0.0).alias("change"))
    items = item_value_changes(bronze_items.join(reports, "_ingestion_source_file"))
    events = orders.unionByName(items, allowMissingColumns=True).groupBy("order_id", "report_date")
    # An order has one purchase a report at most; items that land before their order wait for it.
    events = events.agg(F.max("purchase").alias("purchase"), F.sum("change").alias("change"))
    in_time = Window.partitionBy("order_id").orderBy("report_date")
    standing = events.select(
        "order_id",
        "report_date",
        F.last("purchase", ignorenulls=True).over(in_time)["month"].alias("month"),
        F.sum("change").over(in_time).alias("value"),
    )
    before = F.lag(F.struct("month", "value")).over(in_time)
    moves = F.array(
        F.struct("month", F.lit(1).alias("orders"), "value"),
        F.struct(F.col("before.month").alias("month"), F.lit(-1).alias("orders"), (-F.col("before.value")).alias("value")),
    )
    changes = standing.withColumn("before", before).select("report_date", F.inline(moves)).where("month is not null")
    changes = changes.groupBy("month", "report_date").agg(F.sum("orders").alias("more_orders"), F.sum("value").alias("more_value"))
    by_report = Window.partitionBy("month").orderBy("report_date")
    totals = changes.where((F.col("more_orders") != 0) | (F.abs("more_value") > 0)).select(
        "month",
        "report_date",
        F.sum("more_orders").over(by_report).alias("orders"),
        F.sum("more_value").over(by_report).alias("total_value"),
        "more_orders",
        "more_value",
    )
    return totals.where((F.col("more_orders") != 0) | (F.abs("more_value") >= SMALLEST_CHANGE)).select(
        "month",
        "report_date",
        "orders",
        "total_value",
        (F.col("orders") - F.col("more_orders")).alias("previous_orders"),
        (F.col("total_value") - F.col("more_value")).alias("previous_value"),
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """All changes of the monthly figures from one report to the next."""
    raw = RawTables(spark, folder)
    return build_revenue_restatements(
        build_bronze_orders(raw.orders()), build_bronze_order_items(raw.order_items()), raw.landed_files()
    )
