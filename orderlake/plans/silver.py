"""Silver layer: one typed row per key, chosen on raw text before cleaning.

Deduplication runs before trimming and casting, so the winner of a key is
decided on the bronze text: a purchase time 'bad' sorts above any digit and
wins, then becomes NULL; item numbers '1' and '01' are separate keys. Every
order ends in enough tie-breakers to be total, so the result does not depend on
line order or partitioning.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_date, parse_double, parse_int, parse_timestamp
from orderlake.functions.text import clean_lower, clean_trim, clean_upper
from orderlake.operators.dedupe import asc_last, drop_null_keys, keep_first
from orderlake.operators.key_filter import choose_among_repeated
from orderlake.plans import bronze
from orderlake.sources.holidays import DEFAULT_SOURCE_TAG, STANDARD_RUN_TIME
from orderlake.sources.tables import ORDER_TIMESTAMP_COLUMNS, RawTables

LINEAGE = ("_ingestion_source_file", "_ingestion_layer")


def _tail(df: DataFrame) -> list[str]:
    # A line position, when the input still has one, breaks the last ties.
    return ["line_no"] if "line_no" in df.columns else []


def order_preference(df: DataFrame):
    """Greatest raw purchase time (NULL lowest), then the smallest other fields."""
    return [F.col("order_purchase_timestamp").desc_nulls_last()] + asc_last(
        "customer_id",
        "order_status",
        *[c for c in ORDER_TIMESTAMP_COLUMNS if c != "order_purchase_timestamp"],
        "_ingestion_source_file",
        *_tail(df),
    )


def customer_preference(df: DataFrame):
    """Smallest raw person id (NULL last), then the smallest other fields."""
    return asc_last(
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "_ingestion_source_file",
        *_tail(df),
    )


def item_preference(df: DataFrame):
    """Greatest raw shipping limit (NULL lowest), then the smallest other fields."""
    return [F.col("shipping_limit_date").desc_nulls_last()] + asc_last(
        "product_id", "seller_id", "price", "freight_value", "_ingestion_source_file", *_tail(df)
    )


def holiday_preference(df: DataFrame):
    """Smallest raw year text (NULL last), then the smallest type."""
    return asc_last("year", "holiday_type", "_ingestion_source", "_ingestion_url")


def type_orders(df: DataFrame) -> DataFrame:
    """Cleaned status and typed milestones of bronze order rows."""
    return df.select(
        "order_id",
        "customer_id",
        clean_lower("order_status").alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMP_COLUMNS],
        *LINEAGE,
    )


def type_customers(df: DataFrame, *also: str) -> DataFrame:
    """Cleaned and typed attributes of bronze customer rows, with the columns ``also`` as they are."""
    return df.select(
        "customer_id",
        "customer_unique_id",
        parse_int("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        clean_lower("customer_city").alias("customer_city"),
        clean_upper("customer_state").alias("customer_state"),
        *LINEAGE,
        *also,
    )


def type_order_items(df: DataFrame) -> DataFrame:
    return df.select(
        "order_id",
        parse_int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_double("price").alias("price"),
        parse_double("freight_value").alias("freight_value"),
        *LINEAGE,
    )


def _preferred(rows: DataFrame, keys: list[str], preference, stored: bool) -> DataFrame:
    def choose(some: DataFrame) -> DataFrame:
        return keep_first(some, keys, preference(some))

    return choose_among_repeated(rows, keys, choose) if stored else choose(rows)


def build_silver_orders(bronze_orders: DataFrame, stored: bool = False) -> DataFrame:
    """One row per order id: the preferred raw line, then cleaned and typed.

    With ``stored``, as for the other line tables, the lines are scanned first for the
    keys that are repeated, and only their lines are shuffled; use it when bronze is stored.
    """
    rows = drop_null_keys(bronze_orders, ["order_id"])
    return type_orders(_preferred(rows, ["order_id"], order_preference, stored))


def build_silver_customers(bronze_customers: DataFrame, stored: bool = False) -> DataFrame:
    """One row per customer id with integer zip prefix, lower-case city, upper-case state."""
    rows = drop_null_keys(bronze_customers, ["customer_id"])
    return type_customers(_preferred(rows, ["customer_id"], customer_preference, stored))


def build_silver_order_items(bronze_items: DataFrame, stored: bool = False) -> DataFrame:
    """One row per raw (order id, item number) text pair, typed after the choice."""
    rows = drop_null_keys(bronze_items, ["order_id", "order_item_id"])
    return type_order_items(_preferred(rows, ["order_id", "order_item_id"], item_preference, stored))


def build_silver_holidays(bronze_holidays: DataFrame) -> DataFrame:
    """One row per raw (date, name) text pair with a typed date and year.

    The text 'None' written for an absent date is not NULL, so it stays through
    the filter and becomes a NULL date, which the silver quality rule reports.
    """
    rows = drop_null_keys(bronze_holidays, ["holiday_date"])
    kept = keep_first(rows, ["holiday_date", "holiday_name"], holiday_preference(rows))
    return kept.select(
        parse_date("holiday_date").alias("holiday_date"),
        clean_trim("holiday_name").alias("holiday_name"),
        clean_lower("holiday_type").alias("holiday_type"),
        parse_int("year").alias("year"),
        "_ingestion_source",
        "_ingestion_url",
        "_ingestion_layer",
        parse_timestamp(F.regexp_replace("_ingestion_timestamp_utc", r"(\+00:00|Z)$", "")).alias(
            "_ingestion_timestamp_utc"
        ),
    )


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders from all landed order lines."""
    return build_silver_orders(bronze.bronze_orders(spark, folder))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers from all landed customer lines."""
    return build_silver_customers(bronze.bronze_customers(spark, folder))


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver order items from all landed order-item lines."""
    return build_silver_order_items(bronze.bronze_order_items(spark, folder))


def silver_holidays(
    spark: SparkSession,
    folder: str,
    run_time: datetime = STANDARD_RUN_TIME,
    source_tag: str = DEFAULT_SOURCE_TAG,
) -> DataFrame:
    """Silver holidays from every stored API response."""
    return build_silver_holidays(bronze.bronze_holidays(spark, folder, run_time, source_tag))


class SilverTables:
    """The four silver tables of one landing folder, planned lazily."""

    def __init__(self, spark: SparkSession, folder: str, run_time: datetime = STANDARD_RUN_TIME):
        self.raw = RawTables(spark, folder)
        self.run_time = run_time

    def orders(self) -> DataFrame:
        return build_silver_orders(bronze.build_bronze_orders(self.raw.orders()))

    def customers(self) -> DataFrame:
        return build_silver_customers(bronze.build_bronze_customers(self.raw.customers()))

    def order_items(self) -> DataFrame:
        return build_silver_order_items(bronze.build_bronze_order_items(self.raw.order_items()))

    def holidays(self) -> DataFrame:
        return build_silver_holidays(
            bronze.build_bronze_holidays(self.raw.holiday_payloads(), self.run_time)
        )
