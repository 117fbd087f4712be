"""Business reports over the order fact and the silver tables.

Every report reads the one-holiday order fact (one row per silver order) or the
silver tables, aggregates with partial (map-side) aggregation before any
shuffle, and ranks only after the data is reduced to the grain of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.quantiles import exact_percentiles
from orderlake.plans.gold import GoldTables
from orderlake.plans.silver import SilverTables

def month_of(c) -> F.Column:
    return F.trunc(c, "month")


def _ratio(num, den) -> F.Column:
    return F.when(den != 0, num.cast("double") / den)


def _nearest_rank(q: float, col: str) -> F.Column:
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


# --- builders over the fact -------------------------------------------------


def build_monthly_revenue(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("purchase_date_id").isNotNull())
        .groupBy(month_of("purchase_date_id").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("is_delivered").alias("delivered_orders"),
            F.sum("item_count").alias("items"),
            F.sum("product_value").alias("product_value"),
            F.sum("freight_value").alias("freight_value"),
            F.sum("total_value").alias("total_value"),
        )
    )


def build_cumulative_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Running totals over months. The window spans all months, one row per
    calendar month, so its single partition is bounded by the date range."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month",
        "total_value",
        F.sum("orders").over(w).alias("running_orders"),
        F.sum("total_value").over(w).alias("running_total_value"),
    )


def build_status_mix_by_month(fact: DataFrame) -> DataFrame:
    counts = (
        fact.where(F.col("purchase_date_id").isNotNull())
        .groupBy(month_of("purchase_date_id").alias("month"), "status_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.select("month", "status_id", "orders", (F.col("orders") / month_total).alias("share"))


def build_weekday_sales(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("purchase_date_id").isNotNull())
        .groupBy((F.weekday("purchase_date_id") + 1).cast("long").alias("iso_weekday"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("total_value"))
        .withColumn("avg_order_value", F.col("total_value") / F.col("orders"))
    )


def build_holiday_sales_effect(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders are first reduced to one row per purchase day, then matched to
    the calendar's flags, then grouped by flag pair."""
    per_day = (
        fact.where(F.col("purchase_date_id").isNotNull())
        .groupBy("purchase_date_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("total_value"))
    )
    # Both sides hold one row per day; adaptive execution picks the join.
    cal = dim_date.select(F.col("date_id"), "is_holiday", "is_weekend")
    joined = per_day.join(cal, per_day["purchase_date_id"] == cal["date_id"], "inner")
    return (
        joined.groupBy("is_holiday", "is_weekend")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("orders").alias("orders"),
            F.sum("total_value").alias("total_value"),
        )
        .select(
            "is_holiday",
            "is_weekend",
            "days",
            "orders",
            (F.col("orders") / F.col("days")).alias("orders_per_day"),
            "total_value",
            (F.col("total_value") / F.col("orders")).alias("avg_order_value"),
        )
    )


def build_late_delivery_rate_by_state(fact: DataFrame) -> DataFrame:
    return (
        fact.where("is_delivered")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("is_late").alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def build_delivery_days_by_state(fact: DataFrame) -> DataFrame:
    """Median is the nearest-rank value (position ceil(n/2)); percentile_disc
    keeps a count per distinct value, so its state grows with the number of
    distinct day counts, not with orders."""
    d = F.col("days_to_deliver")
    return (
        fact.where(d.isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(d).alias("avg_days"),
            _nearest_rank(0.5, "days_to_deliver").cast("long").alias("median_days"),
            F.min(d).alias("min_days"),
            F.max(d).alias("max_days"),
        )
    )


def build_freight_share_by_state(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_value").alias("product_value"),
        F.sum("freight_value").alias("freight_value"),
    )
    both = F.col("product_value") + F.col("freight_value")
    return agg.withColumn("freight_share", F.when(both != 0, F.col("freight_value") / both))


def build_city_revenue_rank(fact: DataFrame) -> DataFrame:
    cities = (
        fact.where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("total_value"))
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("total_value").desc())
    return cities.withColumn("city_rank", F.rank().over(w).cast("int"))


def build_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of order value over orders with items.

    Computed by ``exact_percentiles``: values are counted per distinct value and
    range-partitioned, and only the partitions holding the wanted ranks are
    scanned in order, so no task holds the whole column. The one result row is
    made from the few numbers found.
    """
    values = fact.where(F.col("item_count") > 0).select("total_value")
    p = exact_percentiles(values, "total_value", (0.5, 0.9, 0.99))
    schema = "orders long, p50 double, p90 double, p99 double, max_value double"
    return fact.sparkSession.createDataFrame([(p["n"], p[0.5], p[0.9], p[0.99], p["max"])], schema)


# --- builders over silver items --------------------------------------------


def items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver items with their order's purchase time and carrier time; items
    without an order are dropped."""
    o = orders.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("_purchased_at"),
        F.col("order_delivered_carrier_date").alias("_carrier_at"),
    )
    return items.join(o, "order_id", "inner")


def build_seller_monthly_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per seller and purchase month. The marketplace seller's lines are
    reduced map-side by the partial aggregate; the distinct order count is
    planned as an aggregate on (seller, month, order) first, which spreads that
    seller over many tasks."""
    j = items_with_orders(items, orders).where(F.col("_purchased_at").isNotNull())
    return j.groupBy("seller_id", month_of("_purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("revenue"),
        F.sum(F.coalesce(F.col("freight_value"), F.lit(0.0))).alias("freight"),
    )


def build_top_sellers_by_month(seller_monthly: DataFrame, top: int = 10) -> DataFrame:
    """The first ``top`` sellers per month; row_number <= top is planned as a
    group limit on both sides of the shuffle."""
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return (
        seller_monthly.where(F.col("seller_id").isNotNull())
        .withColumn("seller_rank", F.row_number().over(w))
        .where(F.col("seller_rank") <= top)
        .select("month", F.col("seller_rank").cast("int"), "seller_id", "revenue", "item_lines")
    )


def build_top_products_by_state(items: DataFrame, fact: DataFrame, top: int = 5) -> DataFrame:
    states = fact.select("order_id", "customer_state").where(F.col("customer_state").isNotNull())
    j = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").join(states, "order_id")
    counts = j.groupBy("customer_state", "product_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.count_distinct("order_id").alias("orders")
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("item_lines").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= top)
        .select("customer_state", F.col("product_rank").cast("int"), "product_id", "item_lines", "orders")
    )


def build_seller_shipping_limit_breaches(items: DataFrame, orders: DataFrame) -> DataFrame:
    j = items_with_orders(items, orders).where(
        F.col("seller_id").isNotNull()
        & F.col("shipping_limit_date").isNotNull()
        & F.col("_carrier_at").isNotNull()
    )
    return (
        j.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("checked_lines"),
            F.count_if(F.col("_carrier_at") > F.col("shipping_limit_date")).alias("breached_lines"),
        )
        .withColumn("breach_share", F.col("breached_lines") / F.col("checked_lines"))
    )


def build_seller_late_delivery_share(items: DataFrame, fact: DataFrame) -> DataFrame:
    delivered = fact.where("is_delivered").select("order_id", "is_late")
    pairs = (
        items.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
        .join(delivered, "order_id")
    )
    return (
        pairs.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("is_late").alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def build_seller_delivery_scorecard(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, revenue, shipping-limit breaches and
    the late share of delivered orders, in one table.

    Lines are first reduced to one row per (seller, month, order), so the
    order counts need no distinct aggregate and a seller's lines are combined
    map-side before the second grouping.
    """
    f = fact.where(F.col("purchased_at").isNotNull()).select(
        "order_id", "purchased_at", "handed_to_carrier_at", "is_delivered", "is_late"
    )
    j = items.where(F.col("seller_id").isNotNull()).join(f, "order_id")
    checked = F.col("shipping_limit_date").isNotNull() & F.col("handed_to_carrier_at").isNotNull()
    per_order = j.groupBy("seller_id", month_of("purchased_at").alias("month"), "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("revenue"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (F.col("handed_to_carrier_at") > F.col("shipping_limit_date"))).alias("breached"),
        F.max("is_delivered").alias("delivered"),
        F.max("is_late").alias("late"),
    )
    out = per_order.groupBy("seller_id", "month").agg(
        F.sum("lines").alias("item_lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("checked").alias("checked_lines"),
        F.sum("breached").alias("breached_lines"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if(F.col("delivered") & F.col("late")).alias("late_orders"),
    )
    return out.select(
        "seller_id",
        "month",
        F.col("item_lines").cast("long"),
        F.col("orders").cast("long"),
        "revenue",
        F.col("checked_lines").cast("long"),
        F.col("breached_lines").cast("long"),
        _ratio(F.col("breached_lines"), F.col("checked_lines")).alias("breach_share"),
        F.col("delivered_orders").cast("long"),
        F.col("late_orders").cast("long"),
        _ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
    )


# --- buyers ---------------------------------------------------------------


def orders_with_person(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with the person id of their customer; orders without a matching
    customer or person id are dropped. The guest-checkout customer id is a hot
    join key; adaptive execution splits its partition."""
    c = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    return fact.join(c, "customer_id", "inner")


def build_customer_lifetime_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders are totalled per customer id before the join, so that a customer id with
    very many orders (the shared guest checkout) joins its person as a single row."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_value").alias("total_value"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    )
    return (
        orders_with_person(per_customer, customers)
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("customer_ids"),
            F.sum("orders").alias("orders"),
            F.sum("total_value").alias("total_value"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )


def build_repeat_buyer_summary(lifetime: DataFrame) -> DataFrame:
    return lifetime.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        F.sum("orders").alias("orders"),
    ).select(
        "buyers",
        "repeat_buyers",
        _ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_share"),
        "orders",
    )


def purchases(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """(person, order, purchase time) of orders with a person and a purchase time."""
    return (
        orders_with_person(fact, customers)
        .where(F.col("purchased_at").isNotNull())
        .select("customer_unique_id", "order_id", "purchased_at")
    )


def build_repeat_purchase_gaps(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order's predecessor among the same person's orders.

    A person may hold a large share of all orders (a shared guest id), so no
    window spans a whole person: predecessors are found within each
    (person, purchase day), and the first order of a day takes the last order
    of the person's previous purchase day from a per-day summary, whose window
    holds at most one row per calendar day.
    """
    p = purchases(fact, customers).withColumn("_day", F.to_date("purchased_at"))
    in_day = Window.partitionBy("customer_unique_id", "_day").orderBy("purchased_at", "order_id")
    p = p.withColumn("_prev_in_day", F.lag("order_id").over(in_day))
    days = p.groupBy("customer_unique_id", "_day").agg(
        F.max_by("order_id", F.struct("purchased_at", "order_id")).alias("_last_of_day")
    )
    by_day = Window.partitionBy("customer_unique_id").orderBy("_day")
    days = days.select(
        "customer_unique_id",
        "_day",
        F.lag("_last_of_day").over(by_day).alias("_prev_day_last"),
        F.lag("_day").over(by_day).alias("_prev_day"),
    )
    first_of_day = p.where(F.col("_prev_in_day").isNull()).join(days, ["customer_unique_id", "_day"])
    from_prev_day = first_of_day.where(F.col("_prev_day_last").isNotNull()).select(
        "customer_unique_id",
        "order_id",
        F.col("_prev_day_last").alias("previous_order_id"),
        F.datediff("_day", "_prev_day").cast("long").alias("gap_days"),
    )
    same_day = p.where(F.col("_prev_in_day").isNotNull()).select(
        "customer_unique_id",
        "order_id",
        F.col("_prev_in_day").alias("previous_order_id"),
        F.lit(0).cast("long").alias("gap_days"),
    )
    return same_day.unionByName(from_prev_day)


def build_monthly_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers are first reduced to distinct (person, month) pairs, so the
    cohort window holds at most one row per calendar month of a person."""
    active = purchases(fact, customers).select(
        "customer_unique_id", month_of("purchased_at").alias("month")
    ).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = active.withColumn("cohort_month", cohort)
    active = active.withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_buyers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_buyers", "cohort_size"
    )


def build_approx_distinct_buyers_by_month(fact: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate (relative standard deviation ``rsd``) per month;
    the sketch is fixed-size per group and merged across tasks."""
    p = purchases(fact, customers)
    return (
        p.groupBy(month_of("purchased_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", rsd).alias("_estimate"),
        )
        .select(
            "month",
            "orders",
            F.least(F.col("_estimate"), F.col("orders")).cast("double").alias("buyers_estimate"),
        )
    )


def build_approx_delivery_days_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna summaries per state; rank error is at most 1/accuracy of
    the state's rows, and each answer is a value of the data."""
    d = F.col("days_to_deliver")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (
        fact.where(d.isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "customer_state",
            "orders",
            F.col("_q")[0].cast("long").alias("p50_days"),
            F.col("_q")[1].cast("long").alias("p90_days"),
        )
    )


# --- (spark, folder) entry points ------------------------------------------


def _fact(spark: SparkSession, folder: str, customer_place: bool = True) -> DataFrame:
    return GoldTables(spark, folder).fact_orders(one_holiday_per_date=True, customer_place=customer_place)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items and value per purchase month."""
    return build_monthly_revenue(_fact(spark, folder, customer_place=False))


def cumulative_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Month value with running order and value totals."""
    return build_cumulative_monthly_revenue(build_monthly_revenue(_fact(spark, folder, customer_place=False)))


def status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cleaned status among the orders of each month."""
    return build_status_mix_by_month(_fact(spark, folder, customer_place=False))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and value per ISO weekday of purchase."""
    return build_weekday_sales(_fact(spark, folder, customer_place=False))


def holiday_sales_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume and value on holidays, weekends and ordinary days."""
    g = GoldTables(spark, folder)
    return build_holiday_sales_effect(
        g.fact_orders(one_holiday_per_date=True, customer_place=False), g.dim_date(one_holiday_per_date=True)
    )


def late_delivery_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of delivered orders that arrived late, per customer state."""
    return build_late_delivery_rate_by_state(_fact(spark, folder))


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median, min and max delivery days per customer state."""
    return build_delivery_days_by_state(_fact(spark, folder))


def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Freight's share of order value per customer state."""
    return build_freight_share_by_state(_fact(spark, folder))


def city_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Cities of each state ranked by order value."""
    return build_city_revenue_rank(_fact(spark, folder))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of order value over orders with items."""
    return build_order_value_quantiles(_fact(spark, folder, customer_place=False))


def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines, orders and revenue per seller and purchase month."""
    s = SilverTables(spark, folder)
    return build_seller_monthly_revenue(s.order_items(), s.orders())


def top_sellers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue sellers of each month."""
    return build_top_sellers_by_month(seller_monthly_revenue(spark, folder))


def top_products_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The five most ordered products of each customer state."""
    g = GoldTables(spark, folder)
    return build_top_products_by_state(g.silver.order_items(), g.fact_orders(one_holiday_per_date=True))


def seller_shipping_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each seller's lines handed to the carrier after the shipping limit."""
    s = SilverTables(spark, folder)
    return build_seller_shipping_limit_breaches(s.order_items(), s.orders())


def seller_late_delivery_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each seller's delivered orders that arrived late."""
    g = GoldTables(spark, folder)
    return build_seller_late_delivery_share(
        g.silver.order_items(), g.fact_orders(one_holiday_per_date=True, customer_place=False)
    )


def seller_delivery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and month: revenue, shipping-limit breaches and late deliveries."""
    g = GoldTables(spark, folder)
    return build_seller_delivery_scorecard(
        g.silver.order_items(), g.fact_orders(one_holiday_per_date=True, customer_place=False)
    )


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spend and first and last purchase per person."""
    g = GoldTables(spark, folder)
    return build_customer_lifetime_value(g.fact_orders(one_holiday_per_date=True, customer_place=False), g.silver.customers())


def repeat_buyer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and the share who ordered more than once."""
    return build_repeat_buyer_summary(customer_lifetime_value(spark, folder))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the same person's previous order, for every repeat purchase."""
    g = GoldTables(spark, folder)
    return build_repeat_purchase_gaps(g.fact_orders(one_holiday_per_date=True, customer_place=False), g.silver.customers())


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each first-purchase month who buy again in later months."""
    g = GoldTables(spark, folder)
    return build_monthly_cohort_retention(g.fact_orders(one_holiday_per_date=True, customer_place=False), g.silver.customers())


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct buyers per purchase month."""
    g = GoldTables(spark, folder)
    return build_approx_distinct_buyers_by_month(g.fact_orders(one_holiday_per_date=True, customer_place=False), g.silver.customers())


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state."""
    return build_approx_delivery_days_quantiles(_fact(spark, folder))
