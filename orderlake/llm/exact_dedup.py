"""Exact deduplication through an extendible-hash index of texts on shared files.

The index has one entry for each distinct text: its 64-bit key, its SHA-256, the
document that stays and the number of copies. A directory maps the leading bits of a key
to a bucket; a bucket with too many entries is split by one more bit, which doubles the
directory where that bit is new. The directory is made from the keys alone; copies are then
merged within their buckets. Everything is built-in DataFrame work.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import new_folder, stored, table

BUCKET_ENTRIES = 1_000_000
# Bits by which the directory may be deeper than evenly spread keys would need.
SPARE_BITS = 3


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(slow)


def text_key(text: Column) -> Column:
    """The 64-bit key that places a text in the index. Different texts may share one."""
    return F.xxhash64(text)


def directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The directory (slot, depth) of an index of distinct ``keys``, and the number of leading key bits that a slot stands for.

    A slot's bucket is named by its first ``depth`` bits: one more than those of the
    longest name that still has more than ``bucket_entries`` entries.
    """
    bits = max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_entries))) + SPARE_BITS
    slots = keys.groupBy(slot(F.col("key"), bits).alias("slot")).count()
    named = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(slot, {bits} - depth)")
    )
    overfull = named.groupBy("depth", "bucket").agg(F.sum("count").alias("n")).where(F.col("n") > bucket_entries)
    split = named.join(overfull, ["depth", "bucket"]).groupBy("slot").agg(F.max("depth").alias("deepest"))
    depth = F.least(F.coalesce(F.col("deepest") + 1, F.lit(0)), F.lit(bits))
    return slots.join(split, "slot", "left").select("slot", depth.alias("depth")), bits


def slot(key: Column, bits: int) -> Column:
    """The leading ``bits`` of a 64-bit key."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - bits)


def entries(texts: DataFrame, slots: DataFrame, bits: int) -> DataFrame:
    """One row per distinct text of ``texts`` (doc_id, text, key), with the bucket that the directory names.

    Copies are merged in each task before the shuffle, so a text that a third of all
    documents share arrives as one row per task. Within a bucket, texts whose keys are
    equal are told apart by their bytes.
    """
    bucket = F.concat_ws("-", "depth", F.expr(f"shiftright(slot, {bits} - depth)"))
    placed = texts.withColumn("slot", slot(F.col("key"), bits)).join(F.broadcast(slots), "slot").withColumn("bucket", bucket)
    groups = placed.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", "bucket")


def build_index(documents: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``documents`` to the shared folder, a folder per bucket, and return it read back.

    The task that owns a bucket sorts its entries by key, so that different texts with
    one key follow each other as a chain. Each task holds the directory, which has fewer
    than 16 rows for every ``bucket_entries`` entries.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", text_key(F.col("text")))
    found = entries(texts, *directory(stored(texts.select("key").distinct(), "text-keys"), bucket_entries))
    folder = new_folder(spark, "text-index")
    found.repartition("bucket").sortWithinPartitions("bucket", "key", "text_sha256").write.partitionBy("bucket").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def mark_duplicates(documents: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Which of ``documents`` (doc_id, text) stay when only one of equal texts does: the one with the largest doc_id.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns
    one row per row of ``documents``. Of rows that repeat both doc_id and text, one is
    kept. Rows without doc_id lose to any row with one; if no row of a group has one,
    keep_id is null and one of them is kept.
    """
    index = build_index(documents, bucket_entries)
    text = normalised(F.col("text"))
    rows = documents.select("doc_id", text_key(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    counted = rows.groupBy("doc_id", "key", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
    return (
        counted.join(index, ["key", "text_sha256"])
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """``documents``, all columns, with one document for each distinct text.

    Rows without doc_id can't be told apart and stay.
    """
    marked = stored(mark_duplicates(documents).where("not kept").select("doc_id", "keep_id"), "dropped")
    kept = documents.join(marked.where("doc_id < keep_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = marked.where("doc_id = keep_id").select("doc_id").distinct()
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(*documents.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays among those with the same text."""
    return mark_duplicates(table(spark, folder, "documents"))
