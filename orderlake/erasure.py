"""Erasing persons from every layer of the warehouse.

A person's lines are found through the keys that tie the tables together: the person's
customer ids, all orders of those ids and all items of those orders. The bronze tables are
rewritten without them, and silver and gold are rebuilt from what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.jobs import GOLD_TABLES, LINE_TABLES, SILVER_TABLES, run_gold_refresh, run_silver_refresh
from orderlake.operators.key_filter import KeyFilter, without_keys
from orderlake.warehouse import Warehouse

LAYERS = {"bronze": (*LINE_TABLES, "holidays"), "silver": SILVER_TABLES, "gold": GOLD_TABLES}


def keys(lines: DataFrame, key: str) -> DataFrame:
    return lines.select(key).where(F.col(key).isNotNull()).distinct()


def remaining_lines(customers: DataFrame, orders: DataFrame, items: DataFrame, persons: DataFrame) -> dict[str, DataFrame]:
    """The bronze lines that have nothing to do with ``persons`` (customer_unique_id).

    Erased are the customer lines of a person and all others of the same customer id, the
    order lines of those customers and all others of the same order, and the items of those
    orders. Ids match as exact text; a missing id ties nothing together.
    """
    persons = keys(persons, "customer_unique_id")
    named = KeyFilter(persons, persons.count()).keep(customers)
    customer_ids = keys(named.join(persons, "customer_unique_id", "left_semi"), "customer_id")
    bought = KeyFilter(customer_ids, customer_ids.count()).keep(orders)
    order_ids = keys(bought.join(customer_ids, "customer_id", "left_semi"), "order_id")
    return {
        "customers": without_keys(without_keys(customers, persons), customer_ids),
        "orders": without_keys(without_keys(orders, customer_ids), order_ids),
        "order_items": without_keys(items, order_ids),
    }


def erase_persons(warehouse: Warehouse, persons: DataFrame) -> DataFrame:
    """Erase ``persons`` (customer_unique_id) from all published tables; returns each table's rows before and after.

    Bronze is replaced last: until then its lines tell what to erase, so a run that stops can be
    repeated. Afterwards the folders of all earlier versions that this ``warehouse`` object
    wrote are deleted, staged copies included. Versions that another process left under the
    warehouse's root must be deleted by whoever keeps them. If nobody is found, nothing is written.
    """
    before = {(layer, t): warehouse.rows(layer, t) for layer, tables in LAYERS.items() for t in tables}
    lines = {t: warehouse.table("bronze", t) for t in LINE_TABLES}
    if not lines["customers"].join(keys(persons, "customer_unique_id"), "customer_unique_id", "left_semi").isEmpty():
        left = remaining_lines(lines["customers"], lines["orders"], lines["order_items"], persons)
        staged = {t: warehouse.stage(f"bronze_{t}", left[t].select(lines[t].columns)) for t in LINE_TABLES}
        kept = {t: warehouse.spark.read.parquet(path) for t, path in staged.items()}
        run_silver_refresh(warehouse, fail_on_violation=False, bronze=kept)
        run_gold_refresh(warehouse, fail_on_violation=False)
        for t, path in staged.items():
            warehouse.point_table("bronze", t, path)
        warehouse.remove_superseded()
    rows = [(layer, t, count, warehouse.rows(layer, t)) for (layer, t), count in before.items()]
    return warehouse.spark.createDataFrame(rows, "layer string, table_name string, rows_before long, rows_after long")
