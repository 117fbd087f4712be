"""Buyers active in any period, estimated from one stored summary per day.

A day's buyers are kept as a HyperLogLog sketch. Merging sketches counts a person who bought on
several days once, so the buyers of a period follow from its days alone, and dashboards needn't
read the orders again for each date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.analytics import purchases
from orderlake.plans.gold import GoldTables

WINDOW_DAYS = (7, 30, 365)
SKETCH_BITS = 14  # 2^14 counters: at most 16 KB a day, and a standard error of 0.8%


def build_daily_buyers(purchases: DataFrame) -> DataFrame:
    """Per purchase date: its number of orders, and a sketch of the persons who placed them."""
    return purchases.groupBy(F.to_date("purchased_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_BITS)).alias("buyers")
    )


def buyers_between(daily: DataFrame, first, last) -> int:
    """The estimated number of persons who bought from ``first`` to ``last``, both included."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return daily.where(F.col("date").between(F.lit(first), F.lit(last))).agg(merged).first()[0] or 0


def build_active_buyers(daily: DataFrame, window_days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Orders and estimated buyers of the ``window_days`` calendar days up to each date with an order.

    Merging a sketch twice changes nothing, so two overlapping windows make a longer one: windows
    double in length until the wanted one is reached, instead of merging each of its days. All
    of this handles one row per day.
    """
    windows, days, parts = daily.select("date", "buyers"), 1, []
    for wanted in sorted(window_days):
        while days < wanted:
            step = min(days, wanted - days)
            reached = F.explode(F.array("date", F.date_add("date", step))).alias("date")
            windows = windows.select(reached, "buyers").groupBy("date").agg(F.hll_union_agg("buyers").alias("buyers"))
            days += step
        past = Window.orderBy(F.unix_date("date")).rangeBetween(1 - wanted, Window.currentRow)
        orders = daily.select("date", F.lit(wanted).alias("window_days"), F.sum("orders").over(past).alias("orders"))
        estimate = F.least(F.hll_sketch_estimate("buyers"), "orders").cast("double")
        parts.append(orders.join(windows, "date").select("date", "window_days", "orders", estimate.alias("buyers_estimate")))
    return reduce(DataFrame.unionByName, parts)


def daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The orders and the sketch of buyers of each purchase date."""
    gold = GoldTables(spark, folder)
    return build_daily_buyers(purchases(gold.fact_orders(one_holiday_per_date=True, customer_place=False), gold.silver.customers()))
