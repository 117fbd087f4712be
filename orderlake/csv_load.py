"""Load a folder of landed CSV files into the three bronze line tables.

The job lists the files with their headers, fails if a kind of input is missing, sets
files with unexpected headers aside in ``quarantine.nonconforming_files``, and publishes
the lines of all others. It returns a receipt of what each column of each file held.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.jobs import publish_parts
from orderlake.plans.landing import build_missing_inputs, build_sample_customers, build_sample_order_items, check_inputs
from orderlake.quarantine import quarantine_headers
from orderlake.sources.csv import SOURCE_NAME, landed_headers, read_landed_csv
from orderlake.sources.tables import KIND_COLUMNS
from orderlake.warehouse import Warehouse

# The SQL expression that tells a file's kind from its name: order_items_2018.csv holds order items.
KIND_OF_FILE = r"regexp_extract(lower(source_file), '(order_items|orders|customers)', 1)"


def load_csv_folder(
    warehouse: Warehouse,
    folder: str,
    kind_of_file: str = KIND_OF_FILE,
    source_name: str = SOURCE_NAME,
    multi_line: bool = True,
    sample_limit: int | None = None,
    kind_folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the bronze tables of the CSV files in ``folder`` and return the load's receipt.

    ``kind_of_file`` is an SQL expression over a file's ``path`` and ``source_file``; files of other
    kinds are ignored. See ``read_landed_csv`` for ``source_name`` and ``multi_line``. With
    ``sample_limit`` only that many order lines are taken, the first in landing order, with
    all lines of their customers and items; the receipt then covers these. Where kinds have their own
    folders inside ``folder``, name them in ``kind_folders``: else each file is read once per kind.
    """
    spark = warehouse.spark
    files = landed_headers(spark, folder, source_name).withColumn("kind", F.expr(kind_of_file))
    # Stored, so that Spark knows how small the list is when it joins the lines to it.
    files = warehouse.replace_table("bronze", "_landed_files", files.where(F.col("kind").isin(*KIND_COLUMNS)))
    check_inputs(build_missing_inputs(spark, files))
    loadable = quarantine_headers(warehouse, files)
    def lines(kind: str, files: DataFrame, paths: list[str] | None = None, position: str | None = None) -> DataFrame:
        return read_landed_csv(spark, paths or (kind_folders or {}).get(kind, folder), kind, source_name, multi_line, files, position)

    of_kind = {kind: loadable.where(F.col("kind") == kind) for kind in KIND_COLUMNS}
    if sample_limit is None:
        parts = {kind: lines(kind, files) for kind, files in of_kind.items()}
    else:
        first = first_lines(of_kind["orders"], sample_limit, lambda *of: lines("orders", *of)).persist()
        parts = {
            "orders": first,
            "customers": build_sample_customers(first, lines("customers", of_kind["customers"]), sample_limit),
            "order_items": build_sample_order_items(first, lines("order_items", of_kind["order_items"]), sample_limit),
        }
    publish_parts(warehouse, parts, keep=sample_limit is not None)
    tables = {kind: warehouse.table("bronze", kind) for kind in KIND_COLUMNS}
    receipts = [load_receipt(loadable.where(F.col("kind") == kind), lines, kind) for kind, lines in tables.items()]
    return reduce(DataFrame.unionByName, receipts)


def first_lines(files: DataFrame, n: int, lines: Callable[[DataFrame, list[str], str], DataFrame]) -> DataFrame:
    """The first ``n`` lines of ``files`` in landing order.

    Files are read in that order, each time four times as many, until they hold ``n`` lines, so a
    sample of a large folder reads only its first files.
    """
    in_order = files.orderBy("landed_at", "path")
    count, wanted = files.count(), 1
    while True:
        first = in_order.limit(wanted)
        found = lines(first, [row["path"] for row in first.select("path").collect()], "position")
        if wanted >= count or found.limit(n).count() == n:
            return found.orderBy("position").limit(n).drop("position")
        wanted *= 4


def load_receipt(files: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Per file and column: data lines, values that aren't NULL, and the smallest and greatest value.

    Files that hold only a header are listed with no lines.
    """
    columns = KIND_COLUMNS[kind]
    held = lines.groupBy(F.col("_ingestion_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.count(c).alias("filled"),
                    F.min(c).alias("smallest"),
                    F.max(c).alias("greatest"),
                )
                for c in columns
            ]
        ).alias("held"),
    )
    listed = files.select("source_file", F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return listed.join(
        held.select("source_file", "lines", F.inline("held")), ["source_file", "column_name"], "left"
    ).select(
        "source_file",
        "column_name",
        F.lit(kind).alias("kind"),
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("filled", F.lit(0).cast("long")).alias("filled"),
        "smallest",
        "greatest",
    )
