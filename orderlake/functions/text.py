"""Text rules: missing-value tokens, whitespace trimming and header names."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a CSV read treats as missing (the pandas default NA values),
# plus the empty field. Matching is exact: case and padding count.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters stripped from both ends of text: tab, line breaks, the separators
# U+001C-U+001F and the Unicode space separators, except the no-break spaces
# U+00A0, U+2007 and U+202F, which stay.
TRIM_CHARS = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f"
    " \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: str | Column) -> Column:
    """NULL when the text is NULL or exactly a missing-value token, else the text unchanged."""
    col = _col(c)
    return F.when(~col.isin(*MISSING_TOKENS), col)


def clean_trim(c: str | Column) -> Column:
    """Strip leading and trailing whitespace (see TRIM_CHARS); blank text becomes ''."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def clean_lower(c: str | Column) -> Column:
    return F.lower(clean_trim(c))


def clean_upper(c: str | Column) -> Column:
    return F.upper(clean_trim(c))


def normalize_name(c: str | Column) -> Column:
    """Header name to a lower-case snake name.

    Strip, lower-case, turn each run of characters outside a-z, 0-9 and '_' into
    one '_', collapse runs of '_', then strip '_' from both ends. Accented
    letters are outside a-z, so 'Preço (R$)' gives 'pre_o_r'.
    """
    name = F.lower(clean_trim(c))
    name = F.regexp_replace(name, r"[^a-z0-9_]+", "_")
    name = F.regexp_replace(name, r"_+", "_")
    return F.regexp_replace(name, r"^_+|_+$", "")


def normalized_names(header_line: str | Column) -> Column:
    """The normalised names of a comma-separated header line, in order, trailing empties kept."""
    return F.transform(F.split(_col(header_line), ",", -1), normalize_name)
