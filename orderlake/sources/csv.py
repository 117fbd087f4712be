"""Landed CSV files: header row, every column text, missing tokens as NULL.

Each file's values are placed by the names in its own header row, so files of one kind
may order and spell their columns differently. Quoted commas, doubled quotes and line
breaks inside quotes are parsed, and a short row is padded with NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import normalized_names, null_missing
from orderlake.sources.tables import KIND_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# The SQL expression that names a line's file, unless the caller gives another.
SOURCE_NAME = "_metadata.file_name"


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def landed_headers(spark: SparkSession, paths: str | Sequence[str], source_name: str = SOURCE_NAME) -> DataFrame:
    """(path, source_file, byte_size, landed_at, header_line) of each CSV file, its first line that isn't blank.

    Folders are searched at any depth. Empty files aren't listed.
    """
    lines = (
        spark.read.schema("value string")
        .option("recursiveFileLookup", "true")
        .text(paths)
        .where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
        .select(
            "value",
            F.monotonically_increasing_id().alias("position"),
            F.col("_metadata.file_path").alias("path"),
            F.expr(source_name).alias("source_file"),
            F.col("_metadata.file_size").alias("byte_size"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    # The first block of a file is read by one task, in which positions follow the lines.
    return lines.groupBy("path", "source_file", "byte_size", "landed_at").agg(F.min_by("value", "position").alias("header_line"))


def read_landed_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    kind: str,
    source_name: str = SOURCE_NAME,
    multi_line: bool = True,
    headers: DataFrame | None = None,
    position: str | None = None,
) -> DataFrame:
    """Lines of the CSV files at ``paths`` in bronze form for ``kind``.

    ``source_name`` is the SQL expression that names a line's file in
    ``_ingestion_source_file``. ``headers`` lists the files to read, as
    ``landed_headers`` gives them; by default all. A column that a file's header
    lacks is NULL; leave files with more columns than the kind has out of ``headers``.
    ``multi_line`` keeps quoted line breaks intact; it reads each file in one
    task, so parallelism comes from the number of files. Feeds known to have
    no line breaks inside quotes can pass False, which lets Spark split large
    files across tasks. ``position`` names an extra column by which lines sort in landing
    order: by their file's time and name, then by their place in it.
    """
    columns = KIND_COLUMNS[kind]
    if headers is None:
        headers = landed_headers(spark, paths, source_name)
    names = normalized_names("header_line")
    places = headers.select("path", *[(F.array_position(names, c) - 1).cast("int").alias(f"at_{c}") for c in columns])
    fields = [f"field_{i}" for i in range(len(columns))]
    lines = (
        spark.read.options(**CSV_OPTIONS, multiLine=str(multi_line).lower(), recursiveFileLookup="true")
        .schema(text_schema(fields))
        .csv(paths)
        .select(
            F.array(*fields).alias("fields"),
            F.col("_metadata.file_path").alias("path"),
            F.expr(source_name).alias("_ingestion_source_file"),
            F.struct(
                "_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("position"),
        )
    )
    return lines.join(places, "path").select(
        *[null_missing(F.get("fields", F.col(f"at_{c}"))).alias(c) for c in columns],
        "_ingestion_source_file",
        F.lit("bronze").alias("_ingestion_layer"),
        *([F.col("position").alias(position)] if position else []),
    )


def csv_field(c: str) -> F.Column:
    """A value as one CSV field: empty for NULL, quoted with doubled quotes when it
    holds a comma, quote or line break."""
    col = F.col(c)
    needs_quotes = col.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
    return F.when(col.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(col)


def file_line_counts(lines: DataFrame, kind: str) -> DataFrame:
    """(table_name, _ingestion_source_file, row_count) of bronze-form lines read from files."""
    return lines.groupBy("_ingestion_source_file").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(kind).alias("table_name"), "_ingestion_source_file", "row_count"
    )


def landed_file_listing(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """(path, length) of the files under ``folder`` matching ``pattern``, listed by
    Spark's file index; only the listing columns are selected, so no file
    content is read. Zero-byte files are not listed."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )


def missing_files(spark: SparkSession, folder: str, expected: list[str]) -> list[str]:
    """Expected file names absent (or empty) under ``folder``, all at once."""
    listed = landed_file_listing(spark, folder).select(F.element_at(F.split("path", "/"), -1).alias("name"))
    want = spark.createDataFrame([(n,) for n in expected], "name string")
    return sorted(r["name"] for r in want.join(listed, "name", "left_anti").collect())
