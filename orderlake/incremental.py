"""Restartable, append-only ingestion of landed files into bronze.

Each run takes the landed files not yet in the ingestion log, in landing order
(landed_at, then source_file), writes their lines in bronze form to a new batch
folder of each kind's table, and then commits the batch by appending the files
to the log. Only files whose (file, batch) pair is in the log are part of the
bronze tables, so a stop between the two writes leaves lines that are never
read; the next run loads those files again, whole, into a new batch. Files
whose headers do not conform to their kind are logged as quarantined and not
loaded. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.bronze import build_bronze_lines
from orderlake.plans.landing import build_header_conformance
from orderlake.sources.tables import KIND_COLUMNS, KINDS, RawTables
from orderlake.warehouse import new_version

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)


class IncrementalIngest:
    """Bronze tables of one root folder, fed file by file from a landing."""

    def __init__(self, spark: SparkSession, root: str, raw: RawTables):
        from orderlake.session import checkpoint_dir

        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = raw
        checkpoint_dir(spark)

    def quarantined(self) -> DataFrame:
        """Files logged as quarantined, with the reasons their headers failed."""
        q = self.log().where(F.col("status") == "quarantined").select("source_file")
        return build_header_conformance(self.raw.landed_files()).join(q, "source_file", "left_semi")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_ingestion_log"

    def initialize(self) -> None:
        """Create an empty log if none exists yet (appending no rows is harmless)."""
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def pending(self, max_files: int | None = None) -> DataFrame:
        """Landed files not yet logged, the first ``max_files`` in landing order."""
        files = self.raw.landed_files().join(self.log().select("source_file"), "source_file", "left_anti")
        if max_files is not None:
            # An ordered limit: each task keeps at most max_files files.
            files = files.orderBy("landed_at", "source_file").limit(max_files)
        return files

    def run(self, max_files: int | None = None, before_commit: Callable[[str], None] | None = None) -> int:
        """Load one batch of pending files; returns the number of files handled."""
        self.initialize()
        batch = new_version()
        files = self.pending(max_files).select("source_file", "kind", "header_line", "landed_at", "byte_size")
        files = files.checkpoint()
        bad = build_header_conformance(files).select("source_file")
        good = files.join(bad, "source_file", "left_anti")
        entries = []
        for kind in KINDS:
            mine = good.where(F.col("kind") == kind).select("source_file")
            lines = self.raw.lines(kind).join(F.broadcast(mine), "source_file", "left_semi")
            bronze = build_bronze_lines(lines, KIND_COLUMNS[kind]).withColumn("source_file", F.col("_ingestion_source_file"))
            bronze.write.mode("append").parquet(f"{self.root}/{kind}/batch={batch}")
            written = self.spark.read.parquet(f"{self.root}/{kind}/batch={batch}")
            counts = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
            entries.append(
                mine.join(counts, "source_file", "left").select(
                    "source_file",
                    F.lit(kind).alias("kind"),
                    F.lit("loaded").alias("status"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.lit(batch).alias("batch"),
                )
            )
        entries.append(
            files.join(bad, "source_file", "left_semi").select(
                "source_file", "kind", F.lit("quarantined").alias("status"), F.lit(0).cast("long").alias("lines"), F.lit(batch).alias("batch")
            )
        )
        log_rows = entries[0]
        for e in entries[1:]:
            log_rows = log_rows.unionByName(e)
        log_rows = log_rows.checkpoint()
        if before_commit is not None:
            before_commit(batch)
        # The commit: appending the batch's entries makes its lines visible.
        log_rows.write.mode("append").parquet(self.log_path)
        return log_rows.count()

    def run_all(self, max_files: int | None = None) -> None:
        """Run batches until every landed file is logged."""
        while self.run(max_files) > 0:
            pass

    def bronze(self, kind: str) -> DataFrame:
        """The committed bronze lines of one kind."""
        schema = T.StructType(
            [T.StructField(c, T.StringType()) for c in KIND_COLUMNS[kind]]
            + [
                T.StructField("_ingestion_source_file", T.StringType()),
                T.StructField("_ingestion_layer", T.StringType()),
                T.StructField("source_file", T.StringType()),
                T.StructField("batch", T.StringType()),
            ]
        )
        data = self.spark.read.schema(schema).parquet(f"{self.root}/{kind}")
        committed = self.log().where(F.col("status") == "loaded").select("source_file", "batch")
        return data.join(committed, ["source_file", "batch"], "left_semi").drop("source_file", "batch")

    def summary(self) -> DataFrame:
        """Per kind: files loaded and lines loaded, from the log."""
        kinds = self.spark.createDataFrame([(k,) for k in KINDS], "kind string")
        loaded = self.log().where(F.col("status") == "loaded").groupBy("kind").agg(
            F.count(F.lit(1)).alias("files_loaded"), F.sum("lines").alias("lines_loaded")
        )
        return kinds.join(loaded, "kind", "left").select(
            "kind",
            F.coalesce(F.col("files_loaded"), F.lit(0)).cast("long").alias("files_loaded"),
            F.coalesce(F.col("lines_loaded"), F.lit(0)).cast("long").alias("lines_loaded"),
        )


def incremental_bronze_ingest(spark: SparkSession, folder: str, files_per_run: int | None = None) -> DataFrame:
    """Load every landed file of a folder into a new incremental bronze store in
    several runs (by default four), and report files and lines loaded per kind."""
    from orderlake.session import checkpoint_dir

    raw = RawTables(spark, folder)
    if files_per_run is None:
        files_per_run = max(1, -(-raw.landed_files().count() // 4))
    root = f"{checkpoint_dir(spark)}/incremental-bronze-{new_version()}"
    job = IncrementalIngest(spark, root, raw)
    job.run_all(files_per_run)
    return job.summary()
