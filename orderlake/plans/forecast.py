"""Forecast of weekly orders per customer state.

Orders of all states together follow a level that grows over time, moves with the season and
with public holidays. The square root of a count varies equally at any level, so the model is
a straight regression on it. Each state gets its share of past orders, recent ones counting more.
Spark totals the orders; what is left for the regression has one row per week.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.gold import GoldTables

CUTOFF = date(2018, 10, 1)
WEEKS = 13
HALF_LIFE_WEEKS = 104  # after which a past order counts half in its state's share
SEASONS = 2  # waves a year that the level may follow
SHRINKAGE = 1.0  # of the effects of seasons and holidays towards none


def effects(weeks: np.ndarray, holidays: dict[date, int], cutoff: date) -> np.ndarray:
    """A row per week: level, years from the cutoff, holidays, and waves of the year."""
    years = np.array([(week - cutoff).days / 365.25 for week in weeks])
    waves = [wave(2 * np.pi * n * years) for n in range(1, SEASONS + 1) for wave in (np.sin, np.cos)]
    return np.stack([np.ones(len(years)), years, [holidays.get(week, 0) for week in weeks], *waves], axis=1)


def forecast_totals(counts: dict[date, int], holidays: dict[date, int], cutoff: date, weeks: int) -> dict[date, float]:
    """Orders expected in each of the ``weeks`` from ``cutoff`` on, given those of each earlier week."""
    coming = np.array([cutoff + timedelta(weeks=n) for n in range(weeks)])
    if not counts:
        return dict.fromkeys(coming, 0.0)
    # The first week may have begun before the first order, so it counts only if there is no other.
    first = min(counts) if len(counts) == 1 else min(counts) + timedelta(weeks=1)
    past = np.array([first + timedelta(weeks=n) for n in range((cutoff - first).days // 7)])
    rows = effects(past, holidays, cutoff)
    penalty = np.diag([0.0, 1e-6, *[SHRINKAGE] * (rows.shape[1] - 2)]) * len(past)
    roots = np.sqrt([counts.get(week, 0) + 0.375 for week in past])
    found = np.linalg.solve(rows.T @ rows + penalty, rows.T @ roots)
    return dict(zip(coming, np.maximum(effects(coming, holidays, cutoff) @ found, 0.0) ** 2))


def build_weekly_order_forecast(
    fact: DataFrame, silver_holidays: DataFrame, cutoff: date = CUTOFF, weeks: int = WEEKS
) -> DataFrame:
    """Expected orders per week from ``cutoff``, a Monday, on, and per state with an order before it.

    Orders purchased from the cutoff on are ignored. NULL is a state of its own.
    """
    week = lambda day: F.date_trunc("week", day).cast("date")
    orders = fact.where(F.col("purchased_at") < F.lit(cutoff).cast("timestamp_ntz"))
    orders = orders.groupBy(week("purchased_at").alias("week"), "customer_state").agg(F.count(F.lit(1)).alias("orders"))
    orders = orders.persist()  # a row per week and state, read twice
    counts = {r["week"]: r["orders"] for r in orders.groupBy("week").agg(F.sum("orders").alias("orders")).collect()}
    days = silver_holidays.select("holiday_date").where("holiday_date is not null").distinct()
    holidays = {r["week"]: r["count"] for r in days.groupBy(week("holiday_date").alias("week")).count().collect()}
    totals = forecast_totals(counts, holidays, cutoff, weeks)

    age = F.datediff(F.lit(cutoff), "week") / F.lit(7.0 * HALF_LIFE_WEEKS)
    weights = orders.groupBy("customer_state").agg(F.sum(F.col("orders") * F.pow(F.lit(0.5), age)).alias("weight"))
    states = sorted(weights.collect(), key=lambda r: (r["customer_state"] is None, r["customer_state"]))
    orders.unpersist()
    whole = sum(r["weight"] for r in states)
    rows = [(w, r["customer_state"], float(total * r["weight"] / whole)) for w, total in totals.items() for r in states]
    return fact.sparkSession.createDataFrame(rows, "week date, customer_state string, orders_forecast double")


def weekly_order_forecast(spark: SparkSession, folder: str, cutoff: date = CUTOFF, weeks: int = WEEKS) -> DataFrame:
    """Expected orders of each customer state in each of the coming weeks."""
    gold = GoldTables(spark, folder)
    return build_weekly_order_forecast(gold.fact_orders(one_holiday_per_date=True), gold.silver.holidays(), cutoff, weeks)
