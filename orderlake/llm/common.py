"""Shared helpers: tables kept in the cluster's shared folder, and the tables of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder, not made yet, that every executor can reach."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend on
    blocks of an executor that may be lost.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores before them as long as ``df`` has columns of such names."""
    taken = {column.lower() for column in df.columns}
    while taken.intersection(names):
        names = tuple(f"_{name}" for name in names)
    return list(names)


def drawn(key: str, wanted: int, rows: Column | int) -> Column:
    """Whether a row is among about twice ``wanted`` of ``rows``, by a hash of ``key``: the same in every run.

    Before an exact choice of the first ones, this leaves each task a share of the sample that
    shrinks as tasks are added.
    """
    place = F.pmod(F.xxhash64(F.lit("draw"), key), F.lit(1 << 40))
    return place * rows < F.lit(float(2 * wanted * (1 << 40)))
