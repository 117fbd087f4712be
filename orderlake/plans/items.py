"""The item-level sales fact: what the order fact can't tell, sales by product and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.gold import GoldTables

ORDER_ATTRIBUTES = (
    "customer_id",
    "purchase_date_id",
    "status_id",
    "customer_state",
    "customer_city",
    "is_delivered",
    "is_late",
    "is_holiday_purchase",
)


def build_fact_order_items(silver_items: DataFrame, fact: DataFrame) -> DataFrame:
    """Each item of an order in ``fact`` (one row per order) with its amounts and the order's attributes.

    Missing amounts count as 0, as in the order fact, so that the items of an order add up to
    its totals. Items are not merged, even if their typed numbers are equal.
    """
    amounts = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("price", "freight_value")}
    items = silver_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", *[v.alias(c) for c, v in amounts.items()]
    ).withColumn("total_value", F.col("price") + F.col("freight_value"))
    return items.join(fact.select("order_id", *ORDER_ATTRIBUTES), "order_id")


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver item of a known order, with the order's attributes."""
    gold = GoldTables(spark, folder)
    return build_fact_order_items(gold.silver.order_items(), gold.fact_orders(one_holiday_per_date=True))
