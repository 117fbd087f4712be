"""Public-holiday API responses: fetching, checking and flattening.

A response is one JSON array of objects with ``date``, ``name`` and ``type``
per requested calendar year. Responses are stored as rows of
``(year, url, body)``; flattening is a Spark job (``from_json`` + ``explode``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SOURCE_TAG = "holiday_api"
# Fixed ingestion instant used when a run does not pass its own, so that
# rebuilding the same inputs gives identical tables.
STANDARD_RUN_TIME = datetime(2020, 1, 1, tzinfo=timezone.utc)

# Text written for a field that is absent from a holiday object or JSON null.
ABSENT_FIELD_TEXT = "None"

HOLIDAY_ELEMENT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

HOLIDAY_COLUMNS = (
    "holiday_date",
    "holiday_name",
    "holiday_type",
    "year",
    "_ingestion_source",
    "_ingestion_url",
    "_ingestion_layer",
    "_ingestion_timestamp_utc",
)
# Columns a staged holiday table must have before it is published.
REQUIRED_HOLIDAY_COLUMNS = (
    "holiday_date",
    "holiday_name",
    "holiday_type",
    "year",
    "_ingestion_source",
    "_ingestion_layer",
)

PAYLOAD_SCHEMA = "year int, url string, body string"


def iso_utc(run_time: datetime) -> str:
    """ISO-8601 text with microseconds and '+00:00'."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


def flatten_holiday_payloads(
    payloads: DataFrame,
    run_time: datetime = STANDARD_RUN_TIME,
    source_tag: str = DEFAULT_SOURCE_TAG,
) -> DataFrame:
    """One all-text row per array element of each payload row.

    An absent key or JSON null gives the text 'None', and so do all keys of an
    element that isn't an object. Extra keys are ignored, an empty array gives no
    rows, and a year fetched twice gives its rows twice.
    """
    # Elements are parsed one by one, so that an odd one doesn't spoil the whole array.
    elements = F.explode(F.from_json("body", "array<string>"))
    h = F.col("h")

    def field(name: str):
        return F.coalesce(h.getField(name), F.lit(ABSENT_FIELD_TEXT))

    return payloads.select("year", "url", elements.alias("element")).withColumn(
        "h", F.from_json("element", HOLIDAY_ELEMENT)
    ).select(
        field("date").alias("holiday_date"),
        field("name").alias("holiday_name"),
        field("type").alias("holiday_type"),
        F.col("year").cast("string").alias("year"),
        F.lit(source_tag).alias("_ingestion_source"),
        F.col("url").alias("_ingestion_url"),
        F.lit("bronze").alias("_ingestion_layer"),
        F.lit(iso_utc(run_time)).alias("_ingestion_timestamp_utc"),
    )


def array_length(body: str = "body") -> Column:
    """Elements of a body that is a JSON array, NULL for any other body.

    ``json_array_length`` overlooks text after the array, so the end is checked too.
    """
    return F.when(F.rtrim(body, F.lit(" \t\r\n")).endswith("]"), F.json_array_length(body))


def reject_non_array_payloads(payloads: DataFrame) -> None:
    """Fail, naming every such year, if any body is absent or not a JSON array."""
    bad = (
        payloads.where(array_length().isNull())
        .select("year")
        .distinct()
        .orderBy("year")
        .collect()
    )
    if bad:
        years = ", ".join(str(r["year"]) for r in bad)
        raise ValueError(f"holiday payload is not a JSON array for year(s): {years}")


def check_holiday_columns(df: DataFrame) -> None:
    """Fail if a required holiday column is absent."""
    missing = [c for c in REQUIRED_HOLIDAY_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"holiday table lacks required column(s): {', '.join(missing)}")


def payloads_for_years(payloads: DataFrame, start_year: int | None, end_year: int | None) -> DataFrame:
    """Payload rows of an inclusive year range; fail if a year of the range has none. Without a range, all rows."""
    if start_year is None or end_year is None:
        return payloads
    selected = payloads.where(F.col("year").between(start_year, end_year))
    have = {r["year"] for r in selected.select("year").distinct().collect()}
    missing = [y for y in range(start_year, end_year + 1) if y not in have]
    if missing:
        raise ValueError(f"no holiday response for year(s): {', '.join(map(str, missing))}")
    return selected


def fetch_payloads(
    spark: SparkSession,
    start_year: int,
    end_year: int,
    url_template: str,
    fetch: Callable[[str], str] | None = None,
    timeout: float = 30.0,
) -> DataFrame:
    """Fetch one response per year, one task per year, as ``(year, url, body)`` rows.

    ``url_template`` is the API's address with a ``{year}`` placeholder.

    ``fetch`` maps a URL to the response text; by default an HTTP GET with a
    timeout. A year whose response is missing or an error gets a NULL body, so that
    the check of the bodies can name all such years. Each action fetches again, so
    stage the result before using it twice.
    """
    years = end_year - start_year + 1
    get = fetch
    template = url_template

    def fetch_years(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.request

        def http_get(url: str) -> str:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.read().decode("utf-8")

        for pdf in batches:
            rows = []
            for year in pdf["id"].tolist():
                url = template.format(year=int(year))
                try:
                    body = (get or http_get)(url)
                except (OSError, UnicodeDecodeError):  # which include HTTP errors and timeouts
                    body = None
                rows.append((int(year), url, body))
            yield pd.DataFrame(rows, columns=["year", "url", "body"])

    ids = spark.range(start_year, end_year + 1, 1, max(1, years))
    return ids.mapInPandas(fetch_years, PAYLOAD_SCHEMA)


def payload_check(payloads: DataFrame) -> DataFrame:
    """Per payload row: is the body an array, its length, elements lacking a date or a
    name, and elements whose date text does not start with the requested year."""
    n = array_length()
    elems = F.from_json("body", T.ArrayType(T.StringType()))
    is_array = n.isNotNull()

    def lacking(key: str):
        # An element lacks a key when it is not an object, the key is absent or holds JSON null.
        return F.aggregate(
            elems,
            F.lit(0).cast("long"),
            lambda acc, e: acc
            + F.when(F.get_json_object(e, f"$.{key}").isNull(), 1).otherwise(0).cast("long"),
        )

    def outside_year():
        # Elements without a date text are counted under without_date, not here.
        prefix = F.format_string("%04d", F.col("year"))
        return F.aggregate(
            elems,
            F.lit(0).cast("long"),
            lambda acc, e: acc
            + F.when(~F.get_json_object(e, "$.date").startswith(prefix), 1).otherwise(0).cast("long"),
        )

    return payloads.select(
        F.col("year").cast("int").alias("year"),
        is_array.alias("is_array"),
        n.cast("long").alias("elements"),
        F.when(is_array, lacking("date")).alias("without_date"),
        F.when(is_array, lacking("name")).alias("without_name"),
        F.when(is_array, outside_year()).alias("outside_year"),
    )
