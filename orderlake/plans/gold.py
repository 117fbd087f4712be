"""Gold layer: customer, date and status dimensions and the order fact.

The fact reads silver, not the dimensions, so the four gold tables are
independent. Holidays are unique on date and name but matched on date alone:
two holidays on one date give that date two calendar rows and every order
bought on it two fact rows. ``one_holiday_per_date`` keeps only the holiday
with the smallest name per date instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.labels import status_label
from orderlake.operators.dedupe import keep_first
from orderlake.operators.joins import bounded_broadcast, hot_key_left_join
from orderlake.plans.silver import SilverTables
from orderlake.sources.holidays import STANDARD_RUN_TIME

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "purchase_date_id",
    "status_id",
    "customer_state",
    "customer_city",
    "item_count",
    "product_value",
    "freight_value",
    "total_value",
    "purchased_at",
    "approved_at",
    "handed_to_carrier_at",
    "delivered_at",
    "estimated_delivery_at",
    "days_to_deliver",
    "is_delivered",
    "is_late",
    "is_holiday_purchase",
)

# Rows of a holiday side that may be broadcast; holidays grow with years, not orders.
HOLIDAY_BROADCAST_ROWS = 100_000


def holidays_by_date(silver_holidays: DataFrame, one_holiday_per_date: bool = False) -> DataFrame:
    """Holiday rows keyed by date; with the option, the smallest name (NULL last) per date."""
    h = silver_holidays.where(F.col("holiday_date").isNotNull()).select(
        "holiday_date", "holiday_name"
    )
    if one_holiday_per_date:
        h = keep_first(h, ["holiday_date"], [F.col("holiday_name").asc_nulls_last()])
    return h.withColumn("_holiday_match", F.lit(True))


def build_order_item_totals(silver_items: DataFrame) -> DataFrame:
    """Per order: item rows, product value, freight and their total, NULL amounts as 0.

    The total is summed per row (price plus freight), not made of the two sums.
    Partial aggregation runs before the shuffle, so a hot order id is reduced
    map-side.
    """
    price = F.coalesce(F.col("price"), F.lit(0.0))
    freight = F.coalesce(F.col("freight_value"), F.lit(0.0))
    return silver_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(price).alias("product_value"),
        F.sum(freight).alias("freight_value"),
        F.sum(price + freight).alias("total_value"),
    )


def build_dim_customer(silver_customers: DataFrame, *also: str) -> DataFrame:
    return silver_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        *also,
    )


def calendar_attributes(date_col: str = "date_id") -> list:
    """Calendar parts of a date column: year, month, day, quarter, ISO weekday, weekend."""
    d = F.col(date_col)
    iso = (F.weekday(d) + 1).cast("long")
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.quarter(d).cast("long").alias("quarter"),
        iso.alias("iso_weekday"),
        iso.isin(6, 7).alias("is_weekend"),
    ]


def date_union(silver_orders: DataFrame, silver_holidays: DataFrame) -> DataFrame:
    """Each purchase date and holiday date once. Each side is reduced to distinct
    dates before the union, so only days cross the shuffle."""
    purchase = (
        silver_orders.select(F.to_date("order_purchase_timestamp").alias("date_id"))
        .where(F.col("date_id").isNotNull())
        .distinct()
    )
    holiday = (
        silver_holidays.select(F.col("holiday_date").alias("date_id"))
        .where(F.col("date_id").isNotNull())
        .distinct()
    )
    return purchase.unionByName(holiday).distinct()


def build_dim_date(
    silver_orders: DataFrame, silver_holidays: DataFrame, one_holiday_per_date: bool = False
) -> DataFrame:
    """Calendar rows of purchase and holiday dates, one per matching holiday."""
    dates = date_union(silver_orders, silver_holidays)
    h = bounded_broadcast(holidays_by_date(silver_holidays, one_holiday_per_date), HOLIDAY_BROADCAST_ROWS)
    joined = dates.join(h, dates["date_id"] == h["holiday_date"], "left")
    return joined.select(
        "date_id",
        *calendar_attributes("date_id"),
        F.coalesce(F.col("_holiday_match"), F.lit(False)).alias("is_holiday"),
        "holiday_name",
    )


def build_dim_order_status(silver_orders: DataFrame) -> DataFrame:
    statuses = silver_orders.select(F.col("order_status").alias("status_id")).where(
        F.col("status_id").isNotNull()
    ).distinct()
    return statuses.select("status_id", status_label("status_id").alias("status_label"))


def build_fact_orders(
    silver_orders: DataFrame,
    silver_customers: DataFrame,
    silver_items: DataFrame,
    silver_holidays: DataFrame,
    one_holiday_per_date: bool = False,
    customer_place: bool = True,
    split_hot_customers: bool = False,
) -> DataFrame:
    """One row per silver order (and per holiday on its purchase date).

    Silver customers hold one row per customer id, so the customer join never
    changes the rows; with ``customer_place`` False it is left out together
    with the two place columns, for readers that do not need them. With
    ``split_hot_customers`` the customer ids of many orders (such as a shared
    guest checkout) are joined by broadcast apart from the rest, at the cost of
    one sketch pass over the orders; use it when silver is stored.

    Items are totalled per order before joining, so the fact stays at order
    grain. Silver orders and the totals are both hash-partitioned by order id,
    so their join needs no further exchange. The customer join is a shuffle
    join: a shared guest-checkout id makes its key hot, which adaptive
    execution splits. Holidays are broadcast after a size check.
    """
    totals = build_order_item_totals(silver_items)
    customers = silver_customers.select(
        "customer_id",
        F.col("customer_state").alias("_state"),
        F.col("customer_city").alias("_city"),
    )
    h = bounded_broadcast(holidays_by_date(silver_holidays, one_holiday_per_date), HOLIDAY_BROADCAST_ROWS)
    o = silver_orders.withColumn("purchase_date_id", F.to_date("order_purchase_timestamp"))
    joined = o.join(totals, "order_id", "left")
    if customer_place and split_hot_customers:
        joined = hot_key_left_join(joined, customers, "customer_id")
    elif customer_place:
        joined = joined.join(customers, "customer_id", "left")
    joined = joined.join(h, F.col("purchase_date_id") == h["holiday_date"], "left")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    place = [F.col("_state").alias("customer_state"), F.col("_city").alias("customer_city")] if customer_place else []
    return joined.select(
        "order_id",
        "customer_id",
        "purchase_date_id",
        F.col("order_status").alias("status_id"),
        *place,
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(F.col("product_value"), F.lit(0.0)).alias("product_value"),
        F.coalesce(F.col("freight_value"), F.lit(0.0)).alias("freight_value"),
        F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_value"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("handed_to_carrier_at"),
        delivered.alias("delivered_at"),
        estimated.alias("estimated_delivery_at"),
        F.datediff(F.to_date(delivered), F.col("purchase_date_id")).cast("long").alias("days_to_deliver"),
        F.coalesce(F.col("order_status") == "delivered", F.lit(False)).alias("is_delivered"),
        F.coalesce(delivered > estimated, F.lit(False)).alias("is_late"),
        F.coalesce(F.col("_holiday_match"), F.lit(False)).alias("is_holiday_purchase"),
    )


class GoldTables:
    """Gold tables of one landing folder, planned lazily from silver."""

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime = STANDARD_RUN_TIME):
        self.silver = SilverTables(spark, folder, run_time)

    def order_item_totals(self) -> DataFrame:
        return build_order_item_totals(self.silver.order_items())

    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.silver.customers())

    def dim_date(self, one_holiday_per_date: bool = False) -> DataFrame:
        return build_dim_date(self.silver.orders(), self.silver.holidays(), one_holiday_per_date)

    def dim_order_status(self) -> DataFrame:
        return build_dim_order_status(self.silver.orders())

    def fact_orders(self, one_holiday_per_date: bool = False, customer_place: bool = True) -> DataFrame:
        s = self.silver
        return build_fact_orders(
            s.orders(), s.customers(), s.order_items(), s.holidays(), one_holiday_per_date, customer_place
        )


def order_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Item totals per order over all silver order items."""
    return GoldTables(spark, folder).order_item_totals()


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: key, person id, zip prefix, city and state."""
    return GoldTables(spark, folder).dim_customer()


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension with one row per date and matching holiday."""
    return GoldTables(spark, folder).dim_date()


def dim_date_one_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension with exactly one row per date."""
    return GoldTables(spark, folder).dim_date(one_holiday_per_date=True)


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned status seen on a silver order, with its display label."""
    return GoldTables(spark, folder).dim_order_status()


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact, repeated once per holiday on the purchase date."""
    return GoldTables(spark, folder).fact_orders()


def fact_orders_one_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact with exactly one row per silver order."""
    return GoldTables(spark, folder).fact_orders(one_holiday_per_date=True)
