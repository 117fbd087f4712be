"""Heavy hitters in one pass and bounded memory.

Spark's ``approx_top_k`` keeps a frequent-items sketch of fixed size per task and merges
them. Its estimates never fall below a value's true count and exceed it by at most
``overcount(tracked)`` of all rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overcount(tracked: int) -> float:
    """The largest overcount of a sketch that tracks ``tracked`` values, as a share of all rows."""
    return 3.5 * 0.75 / tracked


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with estimated counts.

    Every such value is reported, and none below ``share - overcount(tracked)``.
    """
    most = ceil(1 / (share - overcount(tracked)))
    return (
        df.where(F.col(column).isNotNull())
        .agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_rows"))
        .select(F.inline("_top"), "_rows")
        .where(F.col("count") >= share * F.col("_rows"))
        .select(F.col("item").alias(column), F.col("count").cast("double").alias("lines_estimate"))
    )
