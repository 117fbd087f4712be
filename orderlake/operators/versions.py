"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, key: str, tolerances: Mapping[str, float] | None = None) -> DataFrame:
    """The rows of ``new`` that ``old`` lacks or holds with another value.

    Rows are matched by ``key``, which each version holds at most once. NULL equals NULL;
    a column in ``tolerances`` differs only if its values are at least that far apart. Adds
    ``change`` ('new' or 'changed') and ``changed_columns``, the names of the columns that differ,
    sorted by code point and comma-joined, NULL for new rows. Putting the rows into ``old``
    by key gives ``new``, as long as no key was dropped.
    """
    tolerances = tolerances or {}
    before = {c: f"__old_{i}" for i, c in enumerate(new.columns)}
    earlier = old.select(*[F.col(c).alias(name) for c, name in before.items()], F.lit(True).alias("__held"))

    def differs(c: str) -> Column:
        now, then = F.col(c), F.col(before[c])
        if c not in tolerances:
            return ~now.eqNullSafe(then)
        return F.coalesce(F.abs(now - then) >= tolerances[c], now.isNull() != then.isNull())

    names = [F.when(differs(c), F.lit(c)) for c in sorted(new.columns) if c != key]
    joined = new.join(earlier, F.col(key) == F.col(before[key]), "left").withColumn("changed_columns", F.concat_ws(",", *names))
    is_new = F.col("__held").isNull()
    return joined.where(is_new | (F.col("changed_columns") != "")).select(
        *new.columns,
        F.when(is_new, "new").otherwise("changed").alias("change"),
        F.when(~is_new, F.col("changed_columns")).alias("changed_columns"),
    )
