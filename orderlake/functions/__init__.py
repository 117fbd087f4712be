"""Column expressions shared by every layer: text cleaning, safe casts, labels."""

from orderlake.functions.casts import parse_date, parse_double, parse_int, parse_timestamp
from orderlake.functions.labels import STATUS_LABELS, status_label
from orderlake.functions.text import (
    MISSING_TOKENS,
    clean_lower,
    clean_trim,
    clean_upper,
    normalize_name,
    null_missing,
)

__all__ = [
    "MISSING_TOKENS",
    "STATUS_LABELS",
    "clean_lower",
    "clean_trim",
    "clean_upper",
    "normalize_name",
    "null_missing",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "status_label",
]
