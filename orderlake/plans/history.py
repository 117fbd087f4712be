"""Customers over time: their versions, and what was known of each order's customer when it was placed.

A customer's attributes change as later lines land. The customer dimension holds the
preferred line only, so reports by state would move past sales along with a customer. Here every
change opens a version with the time from which it was valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.dedupe import drop_null_keys, keep_first
from orderlake.plans.bronze import build_bronze_customers
from orderlake.plans.gold import build_dim_customer
from orderlake.plans.silver import SilverTables, customer_preference, type_customers
from orderlake.sources.tables import RawTables

ATTRIBUTES = ("customer_unique_id", "zip_prefix", "city", "state")


def build_dim_customer_history(bronze_customers: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per version of a customer: each run of equal attributes in landing order, with its validity.

    Lines of files that ``landed`` doesn't list have no time and are left out. Of lines that
    landed at the same time, the one that silver prefers counts. They are reduced to one per
    customer and landing time before the shuffle, so a customer on very many lines leaves a
    task no more rows than there were landings.
    """
    times = landed.select(F.col("source_file").alias("_ingestion_source_file"), "landed_at")
    lines = drop_null_keys(bronze_customers, ["customer_id"]).join(times, "_ingestion_source_file")
    lines = keep_first(lines, ["customer_id", "landed_at"], customer_preference(lines))
    seen = build_dim_customer(type_customers(lines, "landed_at"), "landed_at")
    in_time = Window.partitionBy("customer_id").orderBy("landed_at")
    attributes = F.struct(*ATTRIBUTES)
    changed = seen.withColumn("changed", ~F.lag(attributes).over(in_time).eqNullSafe(attributes)).where("changed")
    versions = changed.select("customer_id", *ATTRIBUTES, F.col("landed_at").alias("valid_from"))
    until = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", until).withColumn("is_current", F.col("valid_to").isNull())


def build_fact_orders_at_purchase(silver_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the version of its customer that was valid when it was purchased.

    An order from before the first version takes the first, as customer files often land
    after the purchase, and one without a purchase time takes the current version. Versions
    neither overlap nor leave gaps, so an order meets at most one. Customers are joined by
    a shuffle on their id, in which adaptive execution splits a shared guest account.
    """
    orders = silver_orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at"))
    first = F.lag("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from")).isNull()
    versions = history.select(F.col("customer_id").alias("version_of"), *ATTRIBUTES, "valid_from", "valid_to", first.alias("is_first"))
    at = F.col("purchased_at")
    valid = (F.col("is_first") | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    known = F.when(at.isNull(), F.col("valid_to").isNull()).otherwise(valid)
    joined = orders.join(versions, (F.col("customer_id") == F.col("version_of")) & known, "left")
    return joined.select("order_id", "customer_id", "purchased_at", *ATTRIBUTES, "valid_from")


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of every landed customer."""
    raw = RawTables(spark, folder)
    return build_dim_customer_history(build_bronze_customers(raw.customers()), raw.landed_files())


def fact_orders_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver order with its customer's person and place as known at the purchase."""
    return build_fact_orders_at_purchase(SilverTables(spark, folder).orders(), dim_customer_history(spark, folder))
