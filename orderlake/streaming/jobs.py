"""Structured Streaming jobs that keep silver and gold current as lines land.

Landed lines arrive as files (one per landed file) under a folder per kind and
are read with Spark's file source, oldest file first. Each micro-batch is
handled by ``foreachBatch``: it appends the batch's lines to the keyed tables
and recomputes only the derived rows the batch touched. Progress is checkpointed by the stream, and every write of a
batch can be repeated without changing the result, so a stop and restart
neither loses nor repeats a line.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.dedupe import drop_null_keys
from orderlake.operators.key_filter import KeyFilter
from orderlake.plans.bronze import build_bronze_lines
from orderlake.plans.gold import FACT_COLUMNS, build_fact_orders
from orderlake.plans.silver import (
    customer_preference,
    item_preference,
    order_preference,
    type_customers,
    type_order_items,
    type_orders,
)
from orderlake.session import bound_listing_tasks, checkpoint_dir
from orderlake.sources.tables import CUSTOMER_COLUMNS, ITEM_COLUMNS, KIND_COLUMNS, ORDER_COLUMNS
from orderlake.streaming.keyed import CandidateTable, LatestTable

_LINEAGE = [T.StructField("_ingestion_source_file", T.StringType()), T.StructField("_ingestion_layer", T.StringType())]


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns] + _LINEAGE)


ORDER_CANDIDATES = _text_schema(ORDER_COLUMNS)
CUSTOMER_CANDIDATES = _text_schema(CUSTOMER_COLUMNS)
ITEM_CANDIDATES = _text_schema(ITEM_COLUMNS)

# Batches between snapshots of each table a stream keeps.
COMPACT_EVERY = 8

# Every column of every kind, as in a mixed stream.
ALL_COLUMNS = tuple(dict.fromkeys([*ORDER_COLUMNS, *CUSTOMER_COLUMNS, *ITEM_COLUMNS]))

LINE_KEYS = {"orders": ["order_id"], "customers": ["customer_id"], "order_items": ["order_id", "order_item_id"]}


def line_schema(kind: str) -> T.StructType:
    """Schema of landed line files of a kind: text columns, source file, line position."""
    fields = [T.StructField(c, T.StringType()) for c in KIND_COLUMNS[kind]]
    fields.append(T.StructField("source_file", T.StringType()))
    if kind == "orders":
        fields.append(T.StructField("line_no", T.LongType()))
    return T.StructType(fields)


def read_line_stream(spark: SparkSession, path: str, kind: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landed line files of one kind as a stream, oldest file first."""
    bound_listing_tasks(spark)
    return (
        spark.readStream.schema(line_schema(kind))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(path)
    )


def candidate_tables(spark: SparkSession, root: str) -> dict[str, CandidateTable]:
    return {
        "orders": CandidateTable(spark, f"{root}/orders", ORDER_CANDIDATES, ["order_id"], order_preference),
        "customers": CandidateTable(spark, f"{root}/customers", CUSTOMER_CANDIDATES, ["customer_id"], customer_preference),
        "order_items": CandidateTable(
            spark, f"{root}/order_items", ITEM_CANDIDATES, ["order_id", "order_item_id"], item_preference
        ),
    }


def _bronze(kind: str, lines: DataFrame) -> DataFrame:
    rows = build_bronze_lines(lines, KIND_COLUMNS[kind])
    return drop_null_keys(rows, LINE_KEYS[kind])


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- silver upserts -------------------------------------------------------


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("estimated_delivery_at", T.TimestampNTZType()),
        T.StructField("days_late", T.LongType()),
        T.StructField("withdrawn", T.BooleanType()),
    ]
)


@dataclass
class OrderUpsert:
    """Silver orders kept current from a stream of order lines, with late-delivery alerts."""

    spark: SparkSession
    root: str
    compact_every: int = COMPACT_EVERY

    def __post_init__(self):
        self.orders = candidate_tables(self.spark, self.root)["orders"]
        self.alerts = LatestTable(self.spark, f"{self.root}/alerts", ALERT_SCHEMA, ["order_id"], deleted="withdrawn")

    def initialize(self) -> None:
        self.orders.initialize()
        self.alerts.initialize()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.append(_bronze("orders", batch), batch_id)
        # The ids are read from the stored lines, so that the landed files are read only once.
        ids = self.orders.written(batch_id).select("order_id")
        touched = KeyFilter(ids, ids.count())
        before = self.alerts.current_for(touched, before_batch=batch_id).select("order_id")
        now = self.current_alerts(self.orders.current_for(touched)).withColumn("withdrawn", F.lit(False))
        # New or still-active alerts of touched orders, and withdrawals of alerts they no longer meet.
        alerts = now.join(before, "order_id", "full_outer")
        self.alerts.upsert(alerts.withColumn("withdrawn", F.coalesce("withdrawn", F.lit(True))), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.orders.compact(batch_id)
            self.alerts.compact(batch_id)

    @staticmethod
    def current_alerts(order_candidates: DataFrame) -> DataFrame:
        o = type_orders(order_candidates)
        delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        return o.where(delivered > estimated).select(
            "order_id",
            delivered.alias("delivered_at"),
            estimated.alias("estimated_delivery_at"),
            F.datediff(F.to_date(delivered), F.to_date(estimated)).cast("long").alias("days_late"),
        )

    def silver_orders(self) -> DataFrame:
        return type_orders(self.orders.current())

    def late_alerts(self) -> DataFrame:
        return self.alerts.current()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True):
        return _run(lines.writeStream.foreachBatch(self.process), checkpoint, available_now)


@dataclass
class ItemUpsert:
    """Silver order items kept current from a stream of item lines."""

    spark: SparkSession
    root: str
    compact_every: int = COMPACT_EVERY

    def __post_init__(self):
        self.items = candidate_tables(self.spark, self.root)["order_items"]

    def initialize(self) -> None:
        self.items.initialize()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.items.append(_bronze("order_items", batch), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.items.compact(batch_id)

    def silver_order_items(self) -> DataFrame:
        return type_order_items(self.items.current())

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True):
        return _run(lines.writeStream.foreachBatch(self.process), checkpoint, available_now)


# --- gold upkeep ----------------------------------------------------------


def _fact_schema() -> T.StructType:
    types = {
        "item_count": T.LongType(), "product_value": T.DoubleType(), "freight_value": T.DoubleType(),
        "total_value": T.DoubleType(), "days_to_deliver": T.LongType(), "purchase_date_id": T.DateType(),
        "is_delivered": T.BooleanType(), "is_late": T.BooleanType(), "is_holiday_purchase": T.BooleanType(),
    }
    ts = {"purchased_at", "approved_at", "handed_to_carrier_at", "delivered_at", "estimated_delivery_at"}
    fields = [
        T.StructField(c, types.get(c, T.TimestampNTZType() if c in ts else T.StringType())) for c in FACT_COLUMNS
    ]
    return T.StructType(fields + [T.StructField("removed", T.BooleanType())])


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("delivered_orders", T.LongType()),
        T.StructField("late_orders", T.LongType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("empty", T.BooleanType()),
    ]
)


def tag_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of one kind in the common shape of a mixed stream: kind plus every column of every kind."""
    cols = [F.lit(kind).alias("kind")]
    for c in ALL_COLUMNS:
        cols.append(F.col(c) if c in lines.columns and c in KIND_COLUMNS[kind] else F.lit(None).cast("string").alias(c))
    cols.append(F.col("source_file"))
    return lines.select(*cols)


def daily_figures(fact: DataFrame, sign: int) -> DataFrame:
    """Per purchase date: orders, delivered, late and value of fact rows, times ``sign``."""
    return (
        fact.where(F.col("purchase_date_id").isNotNull())
        .groupBy(F.col("purchase_date_id").alias("purchase_date"))
        .agg(
            (F.count(F.lit(1)) * sign).alias("orders"),
            (F.count_if("is_delivered") * sign).alias("delivered_orders"),
            (F.count_if("is_late") * sign).alias("late_orders"),
            (F.sum("total_value") * sign).alias("total_value"),
        )
    )


@dataclass
class FactUpkeep:
    """The one-holiday order fact and its daily metrics, kept current from a
    mixed stream of order, item and customer lines.

    Per batch: candidates are appended to the three silver tables, the orders
    the batch touched are found (its orders, the orders of its items, and the
    orders of its customers), only their fact rows are recomputed and upserted,
    and the daily table is corrected by the difference between those orders'
    new and previous rows. Joins, shuffles and writes grow with the batch; to find
    the touched rows, each batch still scans the stored tables, and drops all others
    where it reads them.
    """

    spark: SparkSession
    root: str
    holidays: DataFrame
    compact_every: int = COMPACT_EVERY

    def __post_init__(self):
        checkpoint_dir(self.spark)
        self.tables = candidate_tables(self.spark, self.root)
        self.fact = LatestTable(self.spark, f"{self.root}/fact", _fact_schema(), ["order_id"], deleted="removed")
        self.daily = LatestTable(self.spark, f"{self.root}/daily", DAILY_SCHEMA, ["purchase_date"], deleted="empty")

    def initialize(self) -> None:
        for t in self.tables.values():
            t.initialize()
        self.fact.initialize()
        self.daily.initialize()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as kept:
            self._process(batch, batch_id, kept)
        if (batch_id + 1) % self.compact_every == 0:
            for t in (*self.tables.values(), self.fact, self.daily):
                t.compact(batch_id)

    def _process(self, batch: DataFrame, batch_id: int, kept: ExitStack) -> None:
        def keep(rows: DataFrame) -> DataFrame:
            kept.callback(rows.persist().unpersist)
            return rows

        keep(batch)
        by_kind = {k: _bronze(k, batch.where(F.col("kind") == k)) for k in KIND_COLUMNS}
        for k, rows in by_kind.items():
            self.tables[k].append(rows, batch_id)
        lines = batch.count()
        # Orders of changed customers: any order line ever naming them (a superset is harmless).
        changed_customers = KeyFilter(by_kind["customers"].select("customer_id"), lines)
        touched = KeyFilter(
            by_kind["orders"].select("order_id")
            .unionByName(by_kind["order_items"].select("order_id"))
            .unionByName(self.tables["orders"].candidates(changed_customers).select("order_id")),
            lines,
        )
        # Daily figures of the touched orders as they were before this batch, taken
        # out below; read from rows written before the batch, so a replay is exact.
        old = daily_figures(self.fact.current_for(touched, before_batch=batch_id), -1)
        order_lines = keep(self.tables["orders"].candidates(touched))
        named = KeyFilter(order_lines.select("customer_id"), lines)
        o = type_orders(self.tables["orders"].current_among(order_lines))
        items = type_order_items(self.tables["order_items"].current_among(keep(self.tables["order_items"].candidates(touched))))
        customers = type_customers(self.tables["customers"].current_among(keep(self.tables["customers"].candidates(named))))
        fact = build_fact_orders(o, customers, items, self.holidays, one_holiday_per_date=True)
        self.fact.upsert(fact.withColumn("removed", F.lit(False)), batch_id)
        delta = (
            old.unionByName(daily_figures(self.fact.batch(batch_id), 1))
            .groupBy("purchase_date")
            .agg(*[F.sum(c).alias(c) for c in ("orders", "delivered_orders", "late_orders", "total_value")])
        )
        before = self.daily.current(before_batch=batch_id)
        b = before.select("purchase_date", *[F.col(c).alias(f"_{c}") for c in ("orders", "delivered_orders", "late_orders", "total_value")])
        summed = delta.join(b, "purchase_date", "left").select(
            "purchase_date",
            *[
                (F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).alias(c)
                for c in ("orders", "delivered_orders", "late_orders", "total_value")
            ],
        )
        self.daily.upsert(summed.withColumn("empty", F.col("orders") == 0), batch_id)

    def fact_orders(self) -> DataFrame:
        return self.fact.current()

    def daily_metrics(self) -> DataFrame:
        return self.daily.current()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True):
        return _run(lines.writeStream.foreachBatch(self.process), checkpoint, available_now)


def mixed_line_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """Order, item and customer line files as one stream of tagged lines, oldest file first whatever its kind.

    So the lines of an order mostly come in one batch, as they land about the same time.
    ``paths`` gives each kind's folder; the folders lie side by side. A batch takes up to
    ``max_files_per_trigger`` files times the number of kinds.
    """
    parents = {path.rstrip("/").rpartition("/")[0] for path in paths.values()}
    if len(parents) != 1:
        raise ValueError(f"the folders of a mixed stream must lie side by side: {', '.join(paths.values())}")
    kinds = {path.rstrip("/").rpartition("/")[2]: kind for kind, path in paths.items()}
    bound_listing_tasks(spark)
    lines = (
        spark.readStream.schema(T.StructType([T.StructField(c, T.StringType()) for c in (*ALL_COLUMNS, "source_file")]))
        .option("maxFilesPerTrigger", max_files_per_trigger * len(paths))
        .option("latestFirst", "false")
        .parquet(f"{parents.pop()}/{{{','.join(kinds)}}}")
    )
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    kind = F.coalesce(*[F.when(folder == name, F.lit(kind)) for name, kind in kinds.items()])
    return lines.select(kind.alias("kind"), *ALL_COLUMNS, "source_file")


@dataclass
class CustomerMerge:
    """Silver customers merged batch by batch from landed customer lines.

    The table keeps, per customer id, the line the silver rule prefers among
    the kept line and every merged line; merging the same batch twice changes
    nothing.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.customers = candidate_tables(self.spark, self.root)["customers"]

    def initialize(self) -> None:
        self.customers.initialize()

    def merge(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Merge raw customer lines as batch ``batch_id``; returns the merged silver table."""
        self.customers.append(_bronze("customers", lines), batch_id)
        return self.silver_customers()

    def silver_customers(self) -> DataFrame:
        return type_customers(self.customers.current())
