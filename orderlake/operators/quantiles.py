"""Exact nearest-rank percentiles of a column without gathering it in one task.

Values are first counted per distinct value (partial aggregation), the counts
are range-partitioned by value and stored, and each task's total is read back
(one row per partition). The partition holding each wanted rank is then
scanned alone with a running sum. The q-percentile is the smallest value v
such that at least q times n values are at most v.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir


def nearest_rank(q: float, n: int) -> int:
    """1-based rank of the q-percentile among n values, in exact arithmetic."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def exact_percentiles(df: DataFrame, column: str, qs: Sequence[float], partitions: int | None = None) -> dict:
    """{q: value} for each q in ``qs``, plus 'n' (non-NULL values) and 'max'."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("c")
    )
    # Stored so that partition ids stay fixed between the reads below.
    ranged = counts.repartitionByRange(parts, "v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    per_part = ranged.groupBy("_pid").agg(F.sum("c").alias("c"), F.max("v").alias("top")).orderBy("_pid").collect()
    n = sum(r["c"] for r in per_part)
    out: dict = {"n": n, "max": max((r["top"] for r in per_part), default=None)}
    offsets, total = [], 0
    for r in per_part:
        offsets.append((r["_pid"], total, total + r["c"]))
        total += r["c"]
    running = F.sum("c").over(Window.partitionBy("_pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    for q in qs:
        if n == 0:
            out[q] = None
            continue
        rank = nearest_rank(q, n)
        pid, before, _ = next(o for o in offsets if o[1] < rank <= o[2])
        hit = (
            ranged.where(F.col("_pid") == pid)
            .withColumn("_cum", running + F.lit(before))
            .where(F.col("_cum") >= rank)
            .agg(F.min("v"))
            .first()[0]
        )
        out[q] = hit
    return out
