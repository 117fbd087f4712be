"""Reports on persons: who to win back or reward, and whose customer records disagree."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.quantiles import exact_percentiles
from orderlake.plans.analytics import customer_lifetime_value
from orderlake.plans.silver import SilverTables
from orderlake.session import checkpoint_dir


def build_buyer_segments(lifetime: DataFrame) -> DataFrame:
    """Recency, frequency and value scores from 1 to 5 of every person with a dated purchase.

    A score is 1 plus the number of fifths of all persons that are strictly worse. At least
    k fifths are worse than a person exactly if the person is better than the k-fifths
    percentile, so four exact percentiles of each measure replace a ranking of all persons.
    """
    buyers = lifetime.where(F.col("last_purchase").isNotNull())
    latest = buyers.agg(F.max(F.to_date("last_purchase"))).first()[0]
    buyers = buyers.select(
        "customer_unique_id",
        F.datediff(F.lit(latest), F.to_date("last_purchase")).cast("long").alias("recency_days"),
        "orders",
        "total_value",
    )
    fifths = (0.2, 0.4, 0.6, 0.8)

    def score(measure: str, name: str):
        value = F.expr(measure)
        limits = exact_percentiles(buyers.select(value.alias("measure")), "measure", fifths)
        return reduce(add, [(value > F.lit(limits[q])).cast("int") for q in fifths], F.lit(1)).alias(name)

    return buyers.select(
        "*",
        score("-recency_days", "recency_score"),
        score("orders", "frequency_score"),
        score("round(total_value, 2)", "value_score"),
    )


def build_buyer_state_migration(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Persons recorded in several states, and how often their purchases changed state.

    One change suggests a move, many suggest careless data entry. A person may hold a large
    share of all orders, so changes are counted within each day and then between days.
    """
    placed = customers.select("customer_id", "customer_unique_id", "customer_state").where(
        F.col("customer_unique_id").isNotNull() & (F.col("customer_state") != "")
    )
    persons = (
        placed.groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("customer_ids"), F.sort_array(F.collect_set("customer_state")).alias("all_states"))
        .where(F.size("all_states") > 1)
    )
    purchases = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
        .join(placed.join(persons, "customer_unique_id", "left_semi"), "customer_id")
        .withColumn("day", F.to_date("at"))
    )
    in_day = Window.partitionBy("customer_unique_id", "day").orderBy("at", "order_id")
    days = (
        purchases.withColumn("before", F.lag("customer_state").over(in_day))
        .groupBy("customer_unique_id", "day")
        .agg(
            F.count_if(F.col("customer_state") != F.col("before")).alias("changes"),
            F.min_by("customer_state", F.struct("at", "order_id")).alias("first"),
            F.max_by("customer_state", F.struct("at", "order_id")).alias("last"),
        )
    )
    by_day = Window.partitionBy("customer_unique_id").orderBy("day")
    moves = (
        days.withColumn("before", F.lag("last").over(by_day))
        .groupBy("customer_unique_id")
        .agg(
            F.min_by("first", "day").alias("first_state"),
            F.max_by("last", "day").alias("last_state"),
            (F.sum("changes") + F.count_if(F.col("first") != F.col("before"))).alias("state_changes"),
        )
    )
    return persons.join(moves, "customer_unique_id", "left").select(
        "customer_unique_id",
        "customer_ids",
        F.size("all_states").cast("long").alias("states"),
        F.array_join("all_states", ",").alias("state_list"),
        "first_state",
        "last_state",
        F.coalesce("state_changes", F.lit(0).cast("long")).alias("state_changes"),
    )


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's recency, frequency and value of purchases, each scored from 1 to 5."""
    checkpoint_dir(spark)
    return build_buyer_segments(customer_lifetime_value(spark, folder).checkpoint())


def buyer_state_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose customer ids carry different states, with the changes between their purchases."""
    silver = SilverTables(spark, folder)
    return build_buyer_state_migration(silver.customers(), silver.orders())
