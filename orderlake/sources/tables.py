"""Raw input tables as landed, read lazily from one folder of Parquet datasets.

Every raw table is stored as ``<folder>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Data columns of each landed CSV kind, in file order.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_TIMESTAMP_COLUMNS = ORDER_COLUMNS[3:]
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)

# Kind of a landed file -> its expected data columns.
KIND_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "order_items": ITEM_COLUMNS,
}
KINDS = tuple(KIND_COLUMNS)

# Kind of a landed file -> its raw line table.
KIND_TABLES = {
    "orders": "raw_orders",
    "customers": "raw_customers",
    "order_items": "raw_order_items",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet dataset of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw inputs of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    def order_items(self) -> DataFrame:
        return self.table("raw_order_items")

    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    def holiday_payloads(self) -> DataFrame:
        return self.table("holiday_payloads")

    def lines(self, kind: str) -> DataFrame:
        return self.table(KIND_TABLES[kind])
