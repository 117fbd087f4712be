"""Keep one row per key by a total order, and drop rows with NULL keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``.

    ``order`` should be total (end with enough tie-breakers) so that the result
    does not depend on row order or partitioning. Catalyst plans
    ``row_number() = 1`` as a WindowGroupLimit on both sides of the shuffle, so
    each map task forwards at most one row per key: a key holding a large share
    of the rows is reduced before it reaches a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def asc_last(*cols: str) -> list[Column]:
    """Ascending, NULLs last, for each column."""
    return [F.col(c).asc_nulls_last() for c in cols]


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose count differs between ``left`` and ``right`` (both directions), with
    the side holding the extra copies. Empty exactly when the two are equal as
    multisets. Both sides are counted in one grouping, so each row is shuffled once and
    none travels to the driver."""
    cols = list(left.columns)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = left.select(*cols, one.alias("_left"), none.alias("_right")).unionByName(
        right.select(*cols, none.alias("_left"), one.alias("_right"))
    )
    counts = both.groupBy(*cols).agg(F.sum("_left").alias("left_count"), F.sum("_right").alias("right_count"))
    return counts.where(F.col("left_count") != F.col("right_count"))
