"""Spark session defaults and shared locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings this library relies on: adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions; a UTC
# session zone keeps dates of zone-less timestamps fixed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# In how many tasks Spark looks up the files of a read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str | None = None, app_name: str = "orderlake", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a ``_checkpoints`` folder in its warehouse; a
    cluster must name one, as its machines don't share the default folders.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.partition("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def bound_listing_tasks(spark: SparkSession) -> None:
    """Look up the files of a read in a few tasks a core, unless the session sets their number.

    By default Spark starts a task for each of up to 10,000 files, which costs more than the look-up.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
