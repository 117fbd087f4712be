"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sketches import heavy_hitters

# Rows a side may hold and still be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a large
    side; a side over the bound is returned unmarked and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_key_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    share: float = 0.01,
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, with hot keys split off.

    ``right`` must hold at most one row per key (a dimension). Keys carrying at
    least ``share`` of the left rows are found with a frequent-items sketch and
    collected, which fixes them for all branches of the plan: there are hardly
    more than 1/share. Left rows with those keys are joined to the matching right
    rows by broadcast, and all other rows by the usual shuffle join. No task
    receives a hot key's rows, however many there are. Costs one extra pass over
    ``left``, so use it on stored inputs.
    """
    hot_keys = [row[0] for row in heavy_hitters(left, key, share).collect()]
    if not hot_keys:
        return left.join(right, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot_keys), F.lit(False))
    hot_rows = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, "left")
    return hot_rows.unionByName(left.where(~is_hot).join(right, key, "left"))
