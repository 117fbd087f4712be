"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _sort_key(row: Sequence) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6e}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def canonical_rows(rows: Iterable[Sequence]) -> list[tuple]:
    canon = [tuple(_canon(v) for v in r) for r in rows]
    return sorted(canon, key=_sort_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return canonical_rows(tuple(r) for r in df.collect())


def rows_differ(left: list[tuple], right: list[tuple], rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when the two sorted row lists are equal (floats within tolerance), else a description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b):
            return f"row {i} widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"row {i} differs: {a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol):
                    return f"row {i} differs: {a} vs {b}"
            elif x != y:
                return f"row {i} differs: {a} vs {b}"
    return None
