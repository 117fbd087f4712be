"""Quality reports and diagnostics of the silver and gold tables and raw inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_double, parse_int, parse_timestamp
from orderlake.operators.quality import Rule, fail_on_empty, gate, row_count_report, rule_report
from orderlake.plans import bronze
from orderlake.plans.gold import GoldTables, build_dim_customer, build_dim_date, build_dim_order_status, build_fact_orders
from orderlake.plans.silver import SilverTables
from orderlake.sources.holidays import STANDARD_RUN_TIME, payload_check
from orderlake.sources.tables import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS, ORDER_TIMESTAMP_COLUMNS, RawTables

# The four silver rules, in gate order.
SILVER_RULES = (
    Rule("orders", "orders_sem_order_id", "order_id IS NULL"),
    Rule("customers", "customers_sem_customer_id", "customer_id IS NULL"),
    Rule("order_items", "order_items_preco_negativo", "price < 0 OR freight_value < 0"),
    Rule("holidays", "holidays_sem_data", "holiday_date IS NULL"),
)

# The four gold rules, in gate order.
GOLD_RULES = (
    Rule("fact_orders", "fato_pedidos_sem_pedido_id", "order_id IS NULL"),
    Rule("fact_orders", "fato_pedidos_valor_total_negativo", "total_value < 0"),
    Rule("dim_customer", "dim_cliente_sem_cliente_id", "customer_id IS NULL"),
    Rule("dim_date", "dim_tempo_sem_data_id", "date_id IS NULL"),
)


def build_silver_quality_report(orders, customers, items, holidays) -> DataFrame:
    tables = {"orders": orders, "customers": customers, "order_items": items, "holidays": holidays}
    return rule_report(tables, SILVER_RULES)


def build_gold_quality_report(fact, dim_customer, dim_date) -> DataFrame:
    return rule_report({"fact_orders": fact, "dim_customer": dim_customer, "dim_date": dim_date}, GOLD_RULES)


def gated(report: DataFrame, fail_on_violation: bool = True) -> DataFrame:
    """The small ``report`` evaluated once; fails on its first broken rule if asked to."""
    stored = report.sparkSession.createDataFrame(report.collect(), report.schema)
    if fail_on_violation:
        gate(stored)
    return stored


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of bad rows for the four silver rules."""
    s = SilverTables(spark, folder)
    return build_silver_quality_report(s.orders(), s.customers(), s.order_items(), s.holidays())


def gold_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of bad rows for the four gold rules."""
    g = GoldTables(spark, folder)
    return build_gold_quality_report(g.fact_orders(), g.dim_customer(), g.dim_date())


def layer_tables(spark: SparkSession, folder: str, run_time: datetime = STANDARD_RUN_TIME):
    """(layer, table_name, DataFrame) of all twelve published tables, unsampled."""
    raw = RawTables(spark, folder)
    bo = bronze.build_bronze_orders(raw.orders())
    bc = bronze.build_bronze_customers(raw.customers())
    bi = bronze.build_bronze_order_items(raw.order_items())
    bh = bronze.build_bronze_holidays(raw.holiday_payloads(), run_time)
    from orderlake.plans.silver import (
        build_silver_customers,
        build_silver_holidays,
        build_silver_order_items,
        build_silver_orders,
    )

    so, sc, si, sh = (
        build_silver_orders(bo),
        build_silver_customers(bc),
        build_silver_order_items(bi),
        build_silver_holidays(bh),
    )
    return [
        ("bronze", "orders", bo),
        ("bronze", "customers", bc),
        ("bronze", "order_items", bi),
        ("bronze", "holidays", bh),
        ("silver", "orders", so),
        ("silver", "customers", sc),
        ("silver", "order_items", si),
        ("silver", "holidays", sh),
        ("gold", "dim_customer", build_dim_customer(sc)),
        ("gold", "dim_date", build_dim_date(so, sh)),
        ("gold", "dim_order_status", build_dim_order_status(so)),
        ("gold", "fact_orders", build_fact_orders(so, sc, si, sh)),
    ]


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and emptiness of every table of a full unsampled refresh; fails
    naming every empty table. The twelve counted rows are returned as computed."""
    report = row_count_report(layer_tables(spark, folder))
    rows = fail_on_empty(report)
    return spark.createDataFrame(rows, report.schema)


# --- diagnostics ----------------------------------------------------------


def build_orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Silver items whose order id is not a silver order: they vanish from the fact."""
    return items.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    )


def build_orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is NULL or unknown to silver customers."""
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    j = orders.join(known, "customer_id", "left")
    return j.where(F.col("_known").isNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        F.when(F.col("customer_id").isNull(), "null_customer_id").otherwise("unknown_customer").alias("reason"),
    )


def build_milestone_order_violations(orders: DataFrame) -> DataFrame:
    """Orders whose milestones run backwards (both sides known, second strictly earlier)."""

    def before(later: str, earlier: str):
        return F.coalesce(F.col(later) < F.col(earlier), F.lit(False))

    flags = orders.select(
        "order_id",
        before("order_approved_at", "order_purchase_timestamp").alias("approved_before_purchase"),
        before("order_delivered_carrier_date", "order_approved_at").alias("carrier_before_approval"),
        before("order_delivered_customer_date", "order_purchase_timestamp").alias("delivered_before_purchase"),
        before("order_delivered_customer_date", "order_delivered_carrier_date").alias("delivered_before_carrier"),
    )
    return flags.where(
        F.col("approved_before_purchase")
        | F.col("carrier_before_approval")
        | F.col("delivered_before_purchase")
        | F.col("delivered_before_carrier")
    )


def build_negative_amount_items(items: DataFrame) -> DataFrame:
    """Items breaking the silver amount rule; NULL amounts never qualify."""
    return items.where((F.col("price") < 0) | (F.col("freight_value") < 0)).select(
        "order_id", "order_item_id", "seller_id", "price", "freight_value", "_ingestion_source_file"
    )


def build_holiday_date_conflicts(holidays: DataFrame) -> DataFrame:
    """Dates with two or more silver holiday rows; their names and types are
    collected per date, which holds only that date's few holidays."""
    return (
        holidays.where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(
            F.count(F.lit(1)).alias("holidays"),
            F.array_join(F.array_sort(F.collect_set("holiday_name")), " | ").alias("names"),
            F.array_join(F.array_sort(F.collect_set("holiday_type")), " | ").alias("types"),
        )
        .where(F.col("holidays") >= 2)
    )


# Typed raw columns and the silver rule that types them.
TYPED_COLUMNS = {
    "raw_orders": [(c, parse_timestamp) for c in ORDER_TIMESTAMP_COLUMNS],
    "raw_customers": [("customer_zip_code_prefix", parse_int)],
    "raw_order_items": [
        ("order_item_id", parse_int),
        ("shipping_limit_date", parse_timestamp),
        ("price", parse_double),
        ("freight_value", parse_double),
    ],
}
_DATA_COLUMNS = {"raw_orders": ORDER_COLUMNS, "raw_customers": CUSTOMER_COLUMNS, "raw_order_items": ITEM_COLUMNS}


def build_unparseable_values(table_name: str, bronze_lines: DataFrame) -> DataFrame:
    """Per typed column: present values and those the silver typing turns into NULL,
    with the smallest such value as an example. One aggregate per table."""
    aggs = []
    cols = TYPED_COLUMNS[table_name]
    for i, (c, rule) in enumerate(cols):
        bad = F.col(c).isNotNull() & rule(c).isNull()
        aggs += [
            F.count(c).alias(f"p{i}"),
            F.count_if(bad).alias(f"u{i}"),
            F.min(F.when(bad, F.col(c))).alias(f"e{i}"),
        ]
    stack = ", ".join(f"'{c}', p{i}, u{i}, e{i}" for i, (c, _) in enumerate(cols))
    return bronze_lines.agg(*aggs).selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {stack}) AS (column_name, present, unparseable, example)",
    ).select(
        "table_name",
        "column_name",
        F.col("present").cast("long"),
        F.col("unparseable").cast("long"),
        "example",
    )


def build_unparseable_lines(table_name: str, bronze_lines: DataFrame) -> DataFrame:
    """Lines holding at least one unparseable typed value, with their file, for quarantine."""
    cols = TYPED_COLUMNS[table_name]
    bad = None
    for c, rule in cols:
        b = F.col(c).isNotNull() & rule(c).isNull()
        bad = b if bad is None else bad | b
    return bronze_lines.where(bad)


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values present as text that silver typing turns into NULL, per raw column."""
    raw = RawTables(spark, folder)
    lines = {
        "raw_orders": bronze.build_bronze_orders(raw.orders()),
        "raw_customers": bronze.build_bronze_customers(raw.customers()),
        "raw_order_items": bronze.build_bronze_order_items(raw.order_items()),
    }
    out = None
    for name, df in lines.items():
        part = build_unparseable_values(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def build_duplicate_key_stats(table_name: str, lines: DataFrame, keys, data_columns) -> DataFrame:
    """Lines, NULL-key lines, keys, repeated keys, exact copies and lines that
    deduplication drops, from two partially aggregated group-bys."""
    has_key = None
    for k in keys:
        c = F.col(k).isNotNull()
        has_key = c if has_key is None else has_key & c
    per_key = (
        lines.where(has_key)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") >= 2).alias("repeated_keys"))
    )
    copies = (
        lines.groupBy(*data_columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("exact_copies"))
    )
    totals = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~has_key).alias("null_key_lines"))
    # Three one-row aggregates, stacked and folded into one row.
    one_row = totals.unionByName(per_key, allowMissingColumns=True).unionByName(
        copies, allowMissingColumns=True
    ).agg(*[F.max(c).alias(c) for c in ("lines", "null_key_lines", "keys", "repeated_keys", "exact_copies")])
    return one_row.select(
        F.lit(table_name).alias("table_name"),
        F.col("lines").cast("long"),
        F.col("null_key_lines").cast("long"),
        F.coalesce(F.col("keys"), F.lit(0)).cast("long").alias("keys"),
        F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("long").alias("repeated_keys"),
        F.coalesce(F.col("exact_copies"), F.lit(0)).cast("long").alias("exact_copies"),
        (F.col("lines") - F.col("null_key_lines") - F.coalesce(F.col("keys"), F.lit(0)))
        .cast("long")
        .alias("dropped"),
    )


def duplicate_keys_report(spark: SparkSession, folder: str, run_time: datetime = STANDARD_RUN_TIME) -> DataFrame:
    """How many keys arrive on several lines and how many lines deduplication drops."""
    raw = RawTables(spark, folder)
    holidays = bronze.build_bronze_holidays(raw.holiday_payloads(), run_time)
    parts = [
        build_duplicate_key_stats("orders", bronze.build_bronze_orders(raw.orders()), ["order_id"], ORDER_COLUMNS),
        build_duplicate_key_stats(
            "customers", bronze.build_bronze_customers(raw.customers()), ["customer_id"], CUSTOMER_COLUMNS
        ),
        build_duplicate_key_stats(
            "order_items",
            bronze.build_bronze_order_items(raw.order_items()),
            ["order_id", "order_item_id"],
            ITEM_COLUMNS,
        ),
        build_duplicate_key_stats(
            "holidays", holidays, ["holiday_date", "holiday_name"], list(holidays.columns)
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items without a silver order."""
    s = SilverTables(spark, folder)
    return build_orphan_order_items(s.order_items(), s.orders())


def orders_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders with a NULL or unknown customer id."""
    s = SilverTables(spark, folder)
    return build_orders_without_customer(s.orders(), s.customers())


def milestone_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders whose milestone timestamps run backwards."""
    return build_milestone_order_violations(SilverTables(spark, folder).orders())


def negative_amount_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items with a negative price or freight."""
    return build_negative_amount_items(SilverTables(spark, folder).order_items())


def holiday_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates carrying more than one silver holiday row."""
    return build_holiday_date_conflicts(SilverTables(spark, folder).holidays())


def holiday_payload_check(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and content checks of each stored holiday response."""
    return payload_check(RawTables(spark, folder).holiday_payloads())
