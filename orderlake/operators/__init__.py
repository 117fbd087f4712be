"""Composable DataFrame -> DataFrame operators."""

from orderlake.operators.dedupe import drop_null_keys, keep_first
from orderlake.operators.joins import bounded_broadcast

__all__ = ["bounded_broadcast", "drop_null_keys", "keep_first"]
