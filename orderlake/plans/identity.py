"""Buyer identity: person ids linked through shared customer ids, and seller heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.graph import connected_components
from orderlake.operators.sketches import heavy_hitters
from orderlake.plans.bronze import bronze_customers
from orderlake.plans.silver import SilverTables
from orderlake.session import checkpoint_dir


def build_customer_identity_groups(bronze_customers_df: DataFrame) -> DataFrame:
    """Connected components of person ids linked by a common customer id, over all lines."""
    return connected_components(bronze_customers_df, "customer_unique_id", "customer_id")


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids grouped transitively through shared customer ids."""
    checkpoint_dir(spark)
    return build_customer_identity_groups(bronze_customers(spark, folder))


def build_approx_top_sellers(silver_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers with at least ``share`` of the item lines, counted in bounded memory."""
    return heavy_hitters(silver_items, "seller_id", share)


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter sellers over silver item lines."""
    return build_approx_top_sellers(SilverTables(spark, folder).order_items())
