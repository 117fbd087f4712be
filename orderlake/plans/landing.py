"""Landing-side jobs: header checks, input presence, landing order and samples.

Landed files are listed in ``landed_files`` (one row per CSV file, with its
header line, size and landing time). The line tables hold each file's lines
with ``source_file`` and, for orders, ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import parse_timestamp
from orderlake.functions.text import normalize_name, normalized_names, null_missing
from orderlake.operators.joins import bounded_broadcast
from orderlake.plans import bronze
from orderlake.sources.tables import KIND_COLUMNS, KINDS, ORDER_COLUMNS, RawTables

DEFAULT_SAMPLE_LIMIT = 2000
# Files listed in a manifest that may be broadcast to every task.
MANIFEST_BROADCAST_ROWS = 200_000
# A sample of at most this many lines is broadcast as a semi-join key set.
SAMPLE_BROADCAST_LINES = 1_000_000


# --- headers --------------------------------------------------------------


def header_names(header_line: str | Column = "header_line") -> Column:
    """The comma-separated names of a header line, in order, trailing empties kept."""
    col = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.split(col, ",", -1)


def build_header_normalization(landed: DataFrame) -> DataFrame:
    """One row per file and header position with the raw and normalised name."""
    return landed.select(
        "source_file", "kind", F.posexplode(header_names()).alias("_pos", "raw_name")
    ).select(
        "source_file",
        "kind",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name("raw_name").alias("name"),
    )


def _expected_names(kind: Column) -> Column:
    expr = None
    for k, cols in KIND_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in cols])
        expr = F.when(kind == k, arr) if expr is None else expr.when(kind == k, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def build_header_conformance(landed: DataFrame) -> DataFrame:
    """Files whose normalised headers are not exactly the expected set of their
    kind, or repeat a name, or have an empty name. Works per file on its own
    header array, so no shuffle is needed."""
    expected = _expected_names(F.col("kind"))
    f = landed.select("source_file", "kind", normalized_names("header_line").alias("_names"), expected.alias("_expected"))
    missing = F.array_sort(F.array_except("_expected", "_names"))
    extra = F.array_sort(
        F.filter(F.array_except("_names", "_expected"), lambda n: n != F.lit(""))
    )
    duplicated = F.array_sort(
        F.filter(
            F.array_distinct("_names"),
            lambda n: (F.size(F.filter("_names", lambda m: m == n)) >= 2) | (n == F.lit("")),
        )
    )
    checked = f.select(
        "source_file",
        "kind",
        F.array_join(missing, ",").alias("missing"),
        F.array_join(extra, ",").alias("extra"),
        F.array_join(duplicated, ",").alias("duplicated"),
        (F.size(missing) + F.size(extra) + F.size(duplicated)).alias("_problems"),
    )
    return checked.where(F.col("_problems") > 0).drop("_problems")


def build_missing_inputs(spark: SparkSession, landed: DataFrame, kinds=KINDS) -> DataFrame:
    """Per expected kind, the count of non-empty landed files and whether any exists."""
    expected = spark.createDataFrame([(k,) for k in kinds], "kind string")
    counts = (
        landed.where((F.col("byte_size") > 0) & F.col("kind").isin(*kinds))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    return expected.join(counts, "kind", "left").select(
        "kind",
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("present"),
    )


class MissingInputError(RuntimeError):
    pass


def check_inputs(report: DataFrame) -> list:
    """Collect the small presence report and fail naming every absent kind at once."""
    rows = report.collect()
    absent = sorted(r["kind"] for r in rows if not r["present"])
    if absent:
        raise MissingInputError(f"no non-empty landed file for: {', '.join(absent)}")
    return rows


# --- landing order and samples --------------------------------------------


def _landing_keys() -> list:
    return [F.col("landed_at").asc_nulls_last(), F.col("source_file").asc()]


def files_with_lines(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per file of ``lines``: its line count and landing time (NULL when unlisted).

    Lines are counted per file with partial aggregation before the shuffle.
    """
    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_lines"))
    manifest = bounded_broadcast(landed.select("source_file", "landed_at"), MANIFEST_BROADCAST_ROWS)
    return counts.join(manifest, "source_file", "left")


def file_order(lines: DataFrame, landed: DataFrame, first_files: int) -> DataFrame:
    """The first ``first_files`` files of ``lines`` in landing order, each with its
    line count and the lines of the files landed before it.

    Files are ordered by landing time, then name; files missing from the
    manifest come last. Only the first files are kept (an ordered limit, whose
    tasks each hold at most that many rows) before the running sum, so the
    window runs over at most ``first_files`` rows however many files landed.
    """
    first = files_with_lines(lines, landed).orderBy(*_landing_keys()).limit(first_files)
    w = Window.orderBy(*_landing_keys()).rowsBetween(Window.unboundedPreceding, -1)
    return first.withColumn("_before", F.coalesce(F.sum("_lines").over(w), F.lit(0)))


def build_first_rows(raw_orders: DataFrame, landed: DataFrame, n: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """The first ``n`` order lines in landing order (all lines when ``n`` is None).

    Whole files before the cut are kept by a semi join with their names (at
    most ``n`` files, as each holds a line). Of the one file holding the cut,
    the first lines are taken by an ordered limit, whose tasks each keep at
    most that many rows, however large the file. No global sort is needed.
    """
    values = [null_missing(c).alias(c) for c in ORDER_COLUMNS]
    if n is None:
        return raw_orders.select("source_file", "line_no", *values)
    # Every file holds a line, so the first n files hold at least n lines.
    files = file_order(raw_orders, landed, n).where(F.col("_before") < n)
    whole = files.where(F.col("_before") + F.col("_lines") <= n).select("source_file")
    out = raw_orders.join(F.broadcast(whole), "source_file", "left_semi")
    cut = files.where(F.col("_before") + F.col("_lines") > n).select("source_file", "_before").first()
    if cut is not None:
        # The row limit is the feature: the first lines of the file holding the cut.
        head = (
            raw_orders.where(F.col("source_file") == cut["source_file"])
            .orderBy("line_no")
            .limit(n - cut["_before"])
        )
        out = out.unionByName(head)
    return out.select("source_file", "line_no", *values)


def _sample_keys(sample: DataFrame, key: str, n: int | None) -> DataFrame:
    keys = sample.select(key).where(F.col(key).isNotNull()).distinct()
    # The key set holds at most n values, so its size is bounded by the sample limit.
    return F.broadcast(keys) if n is not None and n <= SAMPLE_BROADCAST_LINES else keys


def build_sample_customers(sample: DataFrame, bronze_customers: DataFrame, n: int | None) -> DataFrame:
    """Every customer line whose id is referenced by a sampled order line."""
    return bronze_customers.join(_sample_keys(sample, "customer_id", n), "customer_id", "left_semi")


def build_sample_order_items(sample: DataFrame, bronze_items: DataFrame, n: int | None) -> DataFrame:
    """Every item line of a sampled order."""
    return bronze_items.join(_sample_keys(sample, "order_id", n), "order_id", "left_semi")


class EmptySampleError(RuntimeError):
    pass


def related_sample_parts(raw: RawTables, n: int | None = DEFAULT_SAMPLE_LIMIT) -> dict[str, DataFrame]:
    """The three parts of a referentially consistent sample, in bronze form.

    With ``n`` None nothing is sampled and the parts are the whole bronze tables.
    """
    if n is None:
        return {
            "orders": bronze.build_bronze_orders(raw.orders()),
            "customers": bronze.build_bronze_customers(raw.customers()),
            "order_items": bronze.build_bronze_order_items(raw.order_items()),
        }
    first = build_first_rows(raw.orders(), raw.landed_files(), n)
    orders = first.select(
        *ORDER_COLUMNS,
        F.col("source_file").alias("_ingestion_source_file"),
        F.lit(bronze.LAYER).alias("_ingestion_layer"),
    )
    return {
        "orders": orders,
        "customers": build_sample_customers(first, bronze.build_bronze_customers(raw.customers()), n),
        "order_items": build_sample_order_items(first, bronze.build_bronze_order_items(raw.order_items()), n),
    }


def part_counts(parts: dict[str, DataFrame]) -> DataFrame:
    """(part, lines) of each part, in one job."""
    out = None
    for name, df in parts.items():
        c = df.agg(F.count(F.lit(1)).alias("lines")).select(F.lit(name).alias("part"), "lines")
        out = c if out is None else out.unionByName(c)
    return out


def check_parts(parts: dict[str, DataFrame]) -> None:
    """Fail naming every part without lines; reads no more than it takes to find one line of each."""
    empty = [name for name, df in parts.items() if df.isEmpty()]
    if empty:
        raise EmptySampleError(f"sample part(s) without lines: {', '.join(empty)}")


def build_late_landings(raw_orders: DataFrame, landed: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Order lines that landed more than ``max_delay_days`` days after their purchase time."""
    manifest = bounded_broadcast(landed.select("source_file", "landed_at"), MANIFEST_BROADCAST_ROWS)
    purchased = parse_timestamp(null_missing("order_purchase_timestamp"))
    lines = raw_orders.select(
        "source_file", "line_no", null_missing("order_id").alias("order_id"), purchased.alias("purchased_at")
    ).where(F.col("purchased_at").isNotNull())
    j = lines.join(manifest, "source_file", "inner")
    micros = F.expr("timestampdiff(MICROSECOND, purchased_at, landed_at)")
    limit = max_delay_days * 86_400_000_000
    return j.where(micros > F.lit(limit)).select(
        "source_file",
        "line_no",
        "order_id",
        "purchased_at",
        "landed_at",
        F.floor(micros / F.lit(86_400_000_000)).cast("long").alias("delay_days"),
    )


def build_single_file_load(raw_orders: DataFrame, source_file: str, sample_limit: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """The first ``sample_limit`` lines of one orders file, in bronze form."""
    lines = raw_orders.where(F.col("source_file") == source_file)
    if lines.limit(1).count() == 0:
        raise FileNotFoundError(f"no landed order lines for file {source_file!r}")
    if sample_limit is not None:
        # The row limit is the feature: a sample of the file's first lines.
        lines = lines.orderBy("line_no").limit(sample_limit)
    return bronze.build_bronze_orders(lines)


def first_orders_file(raw: RawTables) -> str:
    """Name of the first orders file in landing order."""
    first = files_with_lines(raw.orders(), raw.landed_files()).orderBy(*_landing_keys()).select("source_file").first()
    if first is None:
        raise FileNotFoundError("no landed orders file")
    return first["source_file"]


# --- (spark, folder) entry points -----------------------------------------


def header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised header names of every landed file."""
    return build_header_normalization(RawTables(spark, folder).landed_files())


def header_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose headers do not give exactly the expected columns."""
    return build_header_conformance(RawTables(spark, folder).landed_files())


def missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of a non-empty landed file for each expected kind."""
    return build_missing_inputs(spark, RawTables(spark, folder).landed_files())


def first_rows(spark: SparkSession, folder: str, n: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """The first n order lines in landing order."""
    raw = RawTables(spark, folder)
    return build_first_rows(raw.orders(), raw.landed_files(), n)


def sample_customers(spark: SparkSession, folder: str, n: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """Customer lines referenced by the first n order lines."""
    return related_sample_parts(RawTables(spark, folder), n)["customers"]


def sample_order_items(spark: SparkSession, folder: str, n: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """Item lines of the orders among the first n order lines."""
    return related_sample_parts(RawTables(spark, folder), n)["order_items"]


def related_sample(spark: SparkSession, folder: str, n: int | None = DEFAULT_SAMPLE_LIMIT) -> DataFrame:
    """Line counts of a referentially consistent sample; fails if a part is empty."""
    parts = related_sample_parts(RawTables(spark, folder), n)
    check_parts(parts)
    return part_counts(parts)


def late_landings(spark: SparkSession, folder: str, max_delay_days: int = 30) -> DataFrame:
    """Order lines landed more than max_delay_days after purchase."""
    raw = RawTables(spark, folder)
    return build_late_landings(raw.orders(), raw.landed_files(), max_delay_days)


def single_file_load(
    spark: SparkSession, folder: str, source_file: str | None = None, sample_limit: int | None = DEFAULT_SAMPLE_LIMIT
) -> DataFrame:
    """One orders file in bronze form, by default the first landed one."""
    raw = RawTables(spark, folder)
    name = source_file or first_orders_file(raw)
    return build_single_file_load(raw.orders(), name, sample_limit)
