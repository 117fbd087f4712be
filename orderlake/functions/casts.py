"""Safe casts from raw text: a value that does not have the exact shape is NULL.

Each rule trims the text (clean_trim), checks its shape with an anchored pattern,
and only then casts. Text that has the shape as it stands needs no trimming, which
costs more than the other two steps together. The shape check keeps loose inputs that
Spark's own cast would accept (such as '2018' as a date) out of typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import clean_trim

# YYYY-MM-DD, optionally a space or 'T' and HH:MM or HH:MM:SS with up to six
# fraction digits. Day-of-month validity is left to the cast.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?\z"
)
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _shaped(c: str | Column, pattern: str, to: str) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    trimmed = clean_trim(text)
    return F.when(text.rlike(pattern), text.try_cast(to)).when(trimmed.rlike(pattern), trimmed.try_cast(to))


def parse_timestamp(c: str | Column) -> Column:
    """Timestamp without zone, or NULL for text that is not a real date and time."""
    return _shaped(c, TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_date(c: str | Column) -> Column:
    """Date from exactly YYYY-MM-DD forming a real date, else NULL."""
    return _shaped(c, DATE_PATTERN, "date")


def parse_int(c: str | Column) -> Column:
    """32-bit integer from an optional sign and digits ('01310' is 1310), else NULL."""
    return _shaped(c, INT_PATTERN, "int")


def parse_double(c: str | Column) -> Column:
    """Double from decimal text with a point and optional exponent; '49,90' is NULL."""
    return _shaped(c, DOUBLE_PATTERN, "double")
