"""Drift of landed files: which ones depart from the files before them, in size or in missing values.

Every file is profiled once. The profiles are kept in a Parquet folder with one row per file, so a
run reads only the lines of new files, and a run that stopped leaves files either profiled or not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.text import null_missing
from orderlake.sources.tables import KIND_COLUMNS, KINDS, RawTables
from orderlake.warehouse import Warehouse, new_version

PROFILE_SCHEMA = "source_file string, kind string, landed_at timestamp_ntz, lines long, missing map<string, long>"
COMPARED_FILES = 11  # odd, so that a median is one of the values
LEAST_DISTANCE = 20  # from the usual value, for an alert
LEAST_SPREADS = 6  # the same, in units of the usual distance


def build_file_profiles(files: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Lines of each file of one kind, and per data column how many of 1,000 lines lack a value.

    Missing-value tokens count as missing. A file without lines has no shares.
    """
    columns = KIND_COLUMNS[kind]
    files = files.where(F.col("kind") == kind).select("source_file", "kind", "landed_at")
    counts = lines.join(files, "source_file", "left_semi").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(null_missing(c).isNull()).alias(c) for c in columns]
    )
    shares = F.create_map(*[x for c in columns for x in (F.lit(c), F.floor(F.col(c) * 1000 / F.col("lines")))])
    profiles = counts.select("source_file", "lines", shares.alias("missing"))
    return files.join(profiles, "source_file", "left").select(
        "source_file",
        "kind",
        "landed_at",
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        F.coalesce("missing", F.expr("cast(map() as map<string, long>)")).alias("missing"),
    )


def update_profiles(raw: RawTables, store: str) -> DataFrame:
    """Profile the landed files that ``store`` lacks, add them to it, and return all profiles."""
    spark = raw.spark
    spark.createDataFrame([], PROFILE_SCHEMA).write.mode("append").parquet(store)  # so that there is one to read
    known = spark.read.schema(PROFILE_SCHEMA).parquet(store)
    files = raw.landed_files().where(F.col("kind").isin(*KINDS)).join(known.select("source_file"), "source_file", "left_anti")
    new_kinds = [r["kind"] for r in files.select("kind").distinct().collect()]
    if new_kinds:
        profiles = [build_file_profiles(files, raw.lines(kind), kind) for kind in sorted(new_kinds)]
        reduce(DataFrame.unionByName, profiles).write.mode("append").parquet(store)
    return spark.read.schema(PROFILE_SCHEMA).parquet(store)


def build_feed_drift_alerts(profiles: DataFrame) -> DataFrame:
    """Values far from those of the files of the same kind that landed before.

    A value is compared with the median of the last 11 files that have the measure. The
    distance must exceed both a fixed one and a multiple of the median distance of those
    files. Medians hardly move with single odd files, so these stay in later comparisons. As
    only earlier files count, later ones never change an alert. A window holds one row per file.
    """
    measured = F.explode(F.map_concat(F.create_map(F.lit("lines"), F.col("lines")), "missing")).alias("measure", "value")
    before = Window.partitionBy("kind", "measure").orderBy("landed_at", "source_file").rowsBetween(-COMPARED_FILES, -1)
    middle = F.lit(COMPARED_FILES // 2)
    judged = (
        profiles.select("source_file", "kind", "landed_at", measured)
        .withColumn("earlier", F.collect_list("value").over(before))
        .where(F.size("earlier") == COMPARED_FILES)
        .withColumn("usual", F.get(F.sort_array("earlier"), middle))
        .withColumn("spread", F.get(F.sort_array(F.transform("earlier", lambda v: F.abs(v - F.col("usual")))), middle))
    )
    distance = F.abs(F.col("value") - F.col("usual"))
    alerts = judged.where((distance > LEAST_DISTANCE) & (distance > LEAST_SPREADS * F.col("spread")))
    return alerts.select("source_file", "measure", "kind", "value", "usual", "spread")


def feed_drift_alerts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Profile a folder's landed files and return their alerts.

    ``store`` is the folder of profiles that runs on this landing share; without one, a new one is begun.
    """
    store = store or Warehouse.from_session(spark).location("monitoring", f"file_profiles/v={new_version()}")
    return build_feed_drift_alerts(update_profiles(RawTables(spark, folder), store))
