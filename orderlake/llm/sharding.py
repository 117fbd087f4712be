"""Dealing rows to shards of nearly equal size, with groups that stay together.

Longest-processing-time scheduling: groups, largest first, go to the shard with the least
in it, which a heap tells. Only groups that hold a fair part of a shard are scheduled one
by one. All smaller ones are first joined into parcels, which are scheduled like groups, so
that the schedule's length depends on the number of shards and not on the rows.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import free_names, stored, table

SHARDS = 24
PARCELS = 1000  # per shard; a group larger than one such part of a shard is scheduled on its own
BY_BYTES = "bytes"  # the rule by which the shards of the query are made: near equal sizes


def least_loaded(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item. Larger items come first, and each goes to the shard with the least in it."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[at], shard))
        chosen[at] = shard
    return chosen


def add_shards(rows: DataFrame, group: str | Column, size: str | Column, shards: int = SHARDS, parcels: int = PARCELS) -> DataFrame:
    """``rows`` with a column ``shard``, from 0, such that equal values of ``group`` share a shard and shards have near equal sizes.

    A column of that name is replaced. Rows without a group form one group, and a size that is
    null counts as 0. A group that is larger than a fair share fills a shard by itself. The
    same rows get the same shards in every run. Two reads of ``rows`` are made, so give stored ones.
    ``rows`` aren't shuffled: at most 2 * shards * parcels places are sent to all tasks.
    """
    spark, count = rows.sparkSession, shards * parcels
    group, size = (F.col(c) if isinstance(c, str) else c for c in (group, size))
    key = F.xxhash64(group)  # different groups of equal hash just stay together too
    sizes = rows.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sizes = stored(sizes.groupBy("key").agg(F.sum("size").alias("size")), "group-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * F.lit(float(count)) > F.lit(float(total))
    items = sizes.groupBy(alone.alias("alone"), F.when(alone, F.col("key")).otherwise(F.pmod("key", F.lit(count))).alias("item"))
    items = items.agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "alone", "item").toPandas()
    items["shard"] = least_loaded(items["size"].tolist(), shards)

    def places(of: pd.DataFrame, item: str, shard: str) -> DataFrame:
        found = list(zip(of["item"].tolist(), of["shard"].tolist()))
        return F.broadcast(spark.createDataFrame(found, f"{item} long, {shard} int"))

    hashed, parcel, own, shared = free_names(rows, "hashed", "parcel", "own_shard", "parcel_shard")
    placed = rows.withColumns({hashed: key, parcel: F.pmod(key, F.lit(count))})
    placed = placed.join(places(items[items["alone"]], hashed, own), hashed, "left")
    placed = placed.join(places(items[~items["alone"]], parcel, shared), parcel, "left")
    return placed.withColumn("shard", F.coalesce(own, shared)).drop(hashed, parcel, own, shared)


def add_slots(rows: DataFrame, order: str, shard: str = "shard") -> DataFrame:
    """``rows`` with a column ``slot`` that numbers the rows of each shard from 0 without gaps.

    The rows that one task reads are numbered by ``order``, after all rows of the tasks before,
    so that no task has to hold a whole shard. A column named ``slot`` is replaced.
    """
    part, held, before = free_names(rows, "part", "held", "before")
    parts = stored(rows.withColumn(part, F.spark_partition_id()), "shard-parts")
    counts = parts.groupBy(shard, part).agg(F.count(F.lit(1)).alias(held))
    earlier = F.sum(held).over(Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(shard, part, F.coalesce(earlier, F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy(shard, part).orderBy(order)) - 1
    numbered = parts.withColumn("slot", place).join(counts, [shard, part])
    return numbered.withColumn("slot", F.col("slot") + F.col(before)).drop(part, before)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every row of ``documents`` in 24 shards of near equal bytes.

    A document takes the bytes of its text and 8 for its id; a null text counts as empty.
    Equal texts share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = add_slots(add_shards(stored(documents, "document-sizes"), "text_hash", "size"), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit(BY_BYTES).alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
