"""Streaming upkeep of the order fact, batch by batch, on made-up lines."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators.key_filter import KeyFilter
from orderlake.session import LISTING_TASKS
from orderlake.sources.tables import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS
from orderlake.streaming.jobs import FactUpkeep, OrderUpsert, mixed_line_stream, read_line_stream, tag_kind


def lines(spark, kind, columns, *rows):
    schema = ", ".join(f"{c} string" for c in (*columns, "source_file"))
    return tag_kind(spark.createDataFrame([(*r, f"{kind}.csv") for r in rows], schema), kind)


def order(order_id, day):
    return (order_id, "c1", "delivered", f"2018-01-0{day} 08:00:00", None, None, "2018-01-09 08:00:00", "2018-01-08 00:00:00")


@pytest.fixture
def job(spark, tmp_path):
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string, holiday_type string, year int")
    job = FactUpkeep(spark, str(tmp_path / "tables"), holidays)
    job.initialize()
    return job


def daily(job):
    return {r.purchase_date.day: (r.orders, r.delivered_orders, r.late_orders, r.total_value) for r in job.daily_metrics().collect()}


def test_daily_figures_stay_right_when_replayed_sums_differ_in_the_last_bit(spark, job):
    first = lines(spark, "orders", ORDER_COLUMNS, order("o1", 1), order("o2", 1)).unionByName(
        lines(spark, "order_items", ITEM_COLUMNS, ("o1", "1", "p", "s", None, "0.1", "0.2"), ("o2", "1", "p", "s", None, "5", "0"))
    )
    job.process(first, 0)
    # What a replay leaves behind when it adds the same amounts in another order.
    earlier = job.fact.batch(0).withColumn("total_value", F.col("total_value") - F.lit(2.0**-54))
    job.fact.upsert(earlier, 0)
    job.process(first, 0)
    assert job.fact.batch(0).count() == 2
    assert daily(job) == {1: (2, 2, 2, pytest.approx(5.3))}


def test_late_lines_correct_earlier_days(spark, job):
    job.process(lines(spark, "orders", ORDER_COLUMNS, order("o1", 1), order("o2", 1)), 0)
    # A later purchase time replaces the order's line, so its day changes; its item arrives last.
    job.process(lines(spark, "orders", ORDER_COLUMNS, order("o2", 3)), 1)
    job.process(lines(spark, "order_items", ITEM_COLUMNS, ("o2", "1", "p", "s", None, "7", "1")), 2)
    job.process(lines(spark, "customers", CUSTOMER_COLUMNS, ("c1", "u1", "1", "X", "sp")), 3)
    assert daily(job) == {1: (1, 1, 1, 0.0), 3: (1, 1, 1, 8.0)}
    assert {(r.order_id, r.customer_state, r.total_value) for r in job.fact_orders().collect()} == {("o1", "SP", 0.0), ("o2", "SP", 8.0)}


def test_reads_of_many_rows_choose_among_repeated_keys_only(spark, job):
    for table in (job.fact, job.daily, *job.tables.values()):
        table.many_rows = 0
    job.process(lines(spark, "orders", ORDER_COLUMNS, order("o1", 1), order("o2", 1), order("o2", 2)), 0)
    job.process(lines(spark, "order_items", ITEM_COLUMNS, ("o2", "1", "p", "s", None, "7", "1")), 1)
    assert daily(job) == {1: (1, 1, 1, 0.0), 2: (1, 1, 1, 8.0)}
    assert sorted((r.order_id, r.total_value) for r in job.fact_orders().collect()) == [("o1", 0.0), ("o2", 8.0)]
    assert job.tables["orders"].current().count() == 2


def test_lines_of_a_batch_are_chosen_by_shuffling_repeated_keys_only(spark, job):
    items = job.tables["order_items"]
    items.many_rows = 0
    rows = [("o1", "1", "p", "s", "2018-01-02", "7", "1"), ("o1", "1", "q", "s", "2018-01-03", "8", "1"), ("o2", "1", "p", "s", None, "5", "1")]
    items.append(lines(spark, "order_items", ITEM_COLUMNS, *rows).select(*ITEM_COLUMNS, *[F.lit("f").alias(c) for c in ("_ingestion_source_file", "_ingestion_layer")]), 0)
    chosen = items.current_among(items.candidates(KeyFilter(spark.createDataFrame([("o1",), ("o2",)], "order_id string"), 2)))
    assert sorted((r.order_id, r.product_id) for r in chosen.collect()) == [("o1", "q"), ("o2", "p")]
    repeated, single = chosen._jdf.queryExecution().optimizedPlan().children().mkString("\n---\n").split("\n---\n")
    assert "Window" in repeated and "Window" not in single


def test_rows_of_other_keys_are_dropped_without_a_shuffle(spark):
    keys = spark.range(0, 1000, 10).selectExpr("cast(id as string) AS k")
    rows = spark.range(1000).selectExpr("cast(id as string) AS k", "id").unionByName(spark.sql("SELECT cast(NULL AS string) AS k, -1L AS id"))
    wanted = KeyFilter(keys, 100)
    kept, left = ({r.id for r in part(rows).collect()} for part in (wanted.keep, wanted.leave))
    assert set(range(0, 1000, 10)) <= kept and len(kept) < 120
    assert kept | left == {-1, *range(1000)} and not kept & left and -1 in left
    assert "hashpartitioning" not in wanted.keep(rows)._jdf.queryExecution().executedPlan().toString()


def test_a_mixed_stream_takes_the_oldest_files_whatever_their_kind(spark, tmp_path):
    columns = {"orders": ORDER_COLUMNS, "customers": CUSTOMER_COLUMNS, "order_items": ITEM_COLUMNS}
    landed = [("orders", "a"), ("orders", "b"), ("order_items", "c"), ("customers", "d")]
    for at, (kind, name) in enumerate(landed):
        row = spark.createDataFrame([("x",) * len(columns[kind]) + (name,)], [*columns[kind], "source_file"])
        (tmp_path / kind).mkdir(exist_ok=True)
        row.toPandas().to_parquet(tmp_path / kind / f"{name}.parquet")
        os.utime(tmp_path / kind / f"{name}.parquet", (1_000_000 + at,) * 2)
    batches = []
    stream = mixed_line_stream(spark, {kind: str(tmp_path / kind) for kind in columns})
    stream.writeStream.foreachBatch(lambda df, _: batches.append(sorted((r.kind, r.source_file) for r in df.collect()))).trigger(
        availableNow=True
    ).option("checkpointLocation", str(tmp_path / "checkpoint")).start().awaitTermination()
    assert batches == [[("order_items", "c"), ("orders", "a"), ("orders", "b")], [("customers", "d")]]


def order_lines(spark, *rows):
    return spark.createDataFrame([(*r, "orders.csv") for r in rows], ", ".join(f"{c} string" for c in (*ORDER_COLUMNS, "source_file")))


def test_alerts_are_raised_and_withdrawn_from_one_choice_of_the_orders(spark, tmp_path, monkeypatch):
    job = OrderUpsert(spark, str(tmp_path / "tables"))
    job.initialize()
    choices = []
    upsert = job.alerts.upsert

    def counted(rows, batch_id):
        choices.append(rows._jdf.queryExecution().optimizedPlan().toString().count("Window [row_number"))
        upsert(rows, batch_id)

    monkeypatch.setattr(job.alerts, "upsert", counted)

    def process(batch_id, *rows):
        job.process(order_lines(spark, *rows), batch_id)
        return {(r.order_id, r.days_late) for r in job.late_alerts().collect()}

    on_time = ("o1", "c1", "delivered", "2018-01-02 08:00:00", None, None, "2018-01-07 08:00:00", "2018-01-08 00:00:00")
    assert process(0, order("o1", 1), order("o2", 1), (None, *order("o3", 1)[1:])) == {("o1", 1), ("o2", 1)}
    # A later purchase time replaces the first order's line, which withdraws its alert.
    assert process(1, on_time, order("o4", 1)) == {("o2", 1), ("o4", 1)}
    assert process(1, on_time, order("o4", 1)) == {("o2", 1), ("o4", 1)}
    assert choices == [2, 2, 2]  # of the orders and of the earlier alerts


def test_files_of_a_stream_are_looked_up_in_few_tasks(spark, tmp_path):
    folder = str(tmp_path / "orders")
    order_lines(spark, *[order(f"o{i}", 1) for i in range(80)]).withColumn("line_no", F.lit(1).cast("long")).repartition(80).write.parquet(folder)
    tasks = []
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.unset(LISTING_TASKS)
    try:
        stream = read_line_stream(spark, folder, "orders", 100)
        tasks.append(int(spark.conf.get(LISTING_TASKS)))
        spark.conf.set(LISTING_TASKS, "7")
        read_line_stream(spark, folder, "orders", 100)
        tasks.append(int(spark.conf.get(LISTING_TASKS)))
    finally:
        spark.conf.unset(LISTING_TASKS) if before is None else spark.conf.set(LISTING_TASKS, before)
    assert stream.isStreaming
    assert tasks == [4 * spark.sparkContext.defaultParallelism, 7]
