"""Sales figures for dashboards, their reconciliation with the landed lines, and delivery in business days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_double
from orderlake.operators.dedupe import drop_null_keys, keep_first
from orderlake.plans.analytics import month_of
from orderlake.plans.bronze import bronze_order_items
from orderlake.plans.gold import GoldTables
from orderlake.plans.silver import SilverTables, item_preference
from orderlake.sources.tables import ITEM_COLUMNS

ITEM_KEY = ["order_id", "order_item_id"]
LINE_FATES = ("null_key", "repeated", "superseded", "orphan", "in_fact")


CUBE_DIMENSIONS = ("month", "customer_state", "status_id")
# Orders of the dimensions in which every set of them leads one.
CUBE_SORTS = (CUBE_DIMENSIONS, ("customer_state", "status_id", "month"), ("status_id", "month", "customer_state"))


def first_of_buyer(kept: frozenset[str]) -> Column:
    """Whether a row is its buyer's first with its values of the ``kept`` dimensions.

    Rows of unknown buyers are spread by ``_spread``, which is NULL for all others.
    """
    order = next(o for o in CUBE_SORTS if kept == set(o[: len(kept)]))
    rows = Window.partitionBy("customer_unique_id", "_spread").orderBy(*order)
    values = F.struct(F.lit(True), *order[: len(kept)])
    return F.col("customer_unique_id").isNotNull() & ~values.eqNullSafe(F.lag(values).over(rows))


def build_dashboard_cube(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, buyers, lateness and value for each mix of month, state and status, with all subtotals.

    ``fact`` needs no customer place. Buyers of a subtotal can't be added up from its details, so
    each buyer's rows are brought together and marked where they are the first for a subtotal.
    All measures are then sums: the rows are added up per detail, and only the details are cubed.
    """
    measures = ["orders", "delivered_orders", "late_orders", "total_value"]
    per_customer = fact.groupBy("customer_id", month_of("purchase_date_id").alias("month"), "status_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.count_if(F.col("is_delivered") & F.col("is_late")).alias("late_orders"),
        F.sum("total_value").alias("total_value"),
    )
    spread = F.when(F.col("customer_unique_id").isNull(), F.xxhash64("customer_id", "month", "status_id"))
    rows = per_customer.join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left"
    ).select("customer_unique_id", *CUBE_DIMENSIONS, *measures, spread.alias("_spread"))
    # As grouping_id() numbers them: a bit for each dimension that is totalled, the last dimension's the lowest.
    kept_sets = [frozenset(d for bit, d in zip((4, 2, 1), CUBE_DIMENSIONS, strict=True) if not totalled & bit) for totalled in range(8)]
    buyers = [f"_buyers_{totalled}" for totalled in range(8)]
    details = (
        rows.select("*", *[first_of_buyer(kept).alias(name) for kept, name in zip(kept_sets, buyers, strict=True)])
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*[F.sum(m).alias(m) for m in measures], *[F.count_if(name).alias(name) for name in buyers])
    )
    return (
        details.cube(*CUBE_DIMENSIONS)
        .agg(
            (F.grouping("month") == 1).alias("all_months"),
            (F.grouping("customer_state") == 1).alias("all_states"),
            (F.grouping("status_id") == 1).alias("all_statuses"),
            F.get(F.array(*[F.sum(name) for name in buyers]), F.grouping_id().cast("int")).alias("buyers"),
            *[F.sum(m).alias(m) for m in measures],
        )
        .select(
            "month", "customer_state", "status_id", "all_months", "all_states", "all_statuses",
            "orders", "buyers", "delivered_orders", "late_orders", "total_value",
        )
    )


def build_item_value_reconciliation(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What became of every bronze order-item line, and its value, on the way to the order fact.

    ``orders`` are the silver orders. Equal lines are counted together first, so a line that
    is sent again and again is one row in everything that follows.
    """
    variants = lines.groupBy(*ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    keyed = drop_null_keys(variants, ITEM_KEY).withColumn("_ingestion_source_file", F.lit(None).cast("string"))
    kept = keep_first(keyed, ITEM_KEY, item_preference(keyed)).select(
        *[F.col(c).alias(f"kept_{c}") for c in ITEM_COLUMNS]
    )
    known = orders.select(F.col("order_id").alias("known_order"))
    is_kept = F.col("kept_order_id").isNotNull()
    amounts = [parse_double(c) for c in ("price", "freight_value")]
    unreadable = [F.col(c).isNotNull() & parse_double(c).isNull() for c in ("price", "freight_value")]

    def share(fate: Column, lines: Column) -> Column:
        return F.struct(fate.alias("fate"), lines.cast("long").alias("lines"))

    fates = (
        F.when(F.col("order_id").isNull() | F.col("order_item_id").isNull(), F.array(share(F.lit("null_key"), F.col("lines"))))
        .when(~is_kept, F.array(share(F.lit("superseded"), F.col("lines"))))
        .otherwise(
            F.array(
                share(F.lit("repeated"), F.col("lines") - 1),
                share(F.when(F.col("known_order").isNull(), "orphan").otherwise("in_fact"), F.lit(1)),
            )
        )
    )
    totals = (
        variants.join(kept, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in ITEM_COLUMNS], "left")
        .join(known, F.col("kept_order_id") == F.col("known_order"), "left")
        .select(
            (unreadable[0] | unreadable[1]).cast("long").alias("unreadable"),
            (F.coalesce(amounts[0], F.lit(0.0)) + F.coalesce(amounts[1], F.lit(0.0))).alias("value"),
            F.inline(fates),
        )
        .groupBy("fate")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.col("lines") * F.col("unreadable")).alias("unreadable_lines"),
            F.sum(F.col("lines") * F.col("value")).alias("total_value"),
        )
    )
    all_fates = lines.sparkSession.createDataFrame([(f,) for f in LINE_FATES], "fate string")
    return all_fates.join(totals, "fate", "left").na.fill(0)


def build_delivery_business_days(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Business days from purchase and from the estimate to delivery, per delivered order.

    Every date gets the number of business days up to it, so that a span is a difference
    of two numbers. The calendar holds the dates that occur, however many orders there are.
    """
    spans = fact.where(F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull()).select(
        "order_id",
        F.to_date("purchased_at").alias("purchased"),
        F.to_date("delivered_at").alias("delivered"),
        F.to_date("estimated_delivery_at").alias("estimated"),
    )
    days_off = holidays.where(F.weekday("holiday_date") < 5).select(F.col("holiday_date").alias("day"), F.lit(1).alias("off"))
    used = spans.select(F.explode(F.array("purchased", "delivered", "estimated")).alias("day"), F.lit(0).alias("off"))
    dates = used.unionByName(days_off).where(F.col("day").isNotNull()).groupBy("day").agg(F.max("off").alias("off"))
    since_monday = F.datediff("day", F.lit("1970-01-05").cast("date"))
    weekdays = F.floor(since_monday / 7) * 5 + F.least(F.weekday("day") + 1, F.lit(5))
    calendar = dates.select("day", (weekdays - F.sum("off").over(Window.orderBy("day"))).alias("count"))
    for name in ("purchased", "delivered", "estimated"):
        spans = spans.join(calendar.select(F.col("day").alias(name), F.col("count").alias(f"{name}_count")), name, "left")
    return spans.select(
        "order_id",
        (F.col("delivered_count") - F.col("purchased_count")).cast("long").alias("business_days_to_deliver"),
        (F.col("delivered_count") - F.col("estimated_count")).cast("long").alias("business_days_late"),
    )


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The sales dashboard's dataset: all subtotals over purchase month, customer state and order status."""
    gold = GoldTables(spark, folder)
    return build_dashboard_cube(gold.fact_orders(one_holiday_per_date=True, customer_place=False), gold.silver.customers())


def item_value_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and value of all landed order items by what became of them, to reconcile revenue with its source."""
    return build_item_value_reconciliation(bronze_order_items(spark, folder), SilverTables(spark, folder).orders())


def delivery_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time and delay without weekends and public holidays, per delivered order."""
    gold = GoldTables(spark, folder)
    return build_delivery_business_days(
        gold.fact_orders(one_holiday_per_date=True, customer_place=False), gold.silver.holidays()
    )
