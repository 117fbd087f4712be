"""Keyed tables kept current by appending rows per batch.

A silver table keeps, per key, the row that comes first under a total
preference order (the silver rule). Choosing the first is associative and
idempotent, so the current table is the first row per key over the union of
every batch's candidates: a late line wins only when the rule prefers it, and
a batch applied twice (after a restart) changes nothing.

Each batch writes to its own folder and nothing is deleted. ``compact`` writes
the current state up to a batch as a snapshot and records it in a small log
after it is complete; reads then take the latest recorded snapshot plus the
batches after it, so their cost follows the table's size and recent batches,
not its whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.dedupe import keep_first
from orderlake.operators.key_filter import MANY_ROWS, KeyFilter, choose_among_repeated

BATCH = "batch_id"
SNAPSHOT_LOG_SCHEMA = T.StructType([T.StructField("upto", T.LongType()), T.StructField("path", T.StringType())])


class _BatchFolders:
    """Batch folders under a root, with optional snapshots (folders starting
    with '_' are not read as batches)."""

    spark: SparkSession
    root: str
    schema: T.StructType
    keys: list[str]

    # From so many rows on, a read first finds the keys that are stored more than once.
    many_rows = MANY_ROWS

    @property
    def _stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])

    def initialize(self) -> None:
        """Create the table with no rows, so that it can be read before the first batch."""
        self.spark.createDataFrame([], self.schema).write.mode("append").parquet(f"{self.root}/{BATCH}=-1")
        self.spark.createDataFrame([], SNAPSHOT_LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_snapshot_log")

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        # Ids are random text, which the default codec hardly shortens.
        rows.select(*self.schema.fieldNames()).write.mode("append").option("compression", "zstd").parquet(f"{self.root}/{BATCH}={batch_id}")

    def _latest_snapshot(self):
        # Read once per table object: snapshots are recorded only by ``compact``
        # of the job that owns the table, which updates this pointer itself.
        if not hasattr(self, "_snapshot"):
            log = self.spark.read.schema(SNAPSHOT_LOG_SCHEMA).parquet(f"{self.root}/_snapshot_log")
            self._snapshot = log.orderBy(F.col("upto").desc()).first()
        return self._snapshot

    def _stored(self, before_batch: int | None = None) -> DataFrame:
        """Stored rows with their batch id: the latest snapshot and the batches after it."""
        rows = self.spark.read.schema(self._stored_schema).parquet(self.root)
        snap = self._latest_snapshot()
        if snap is not None and (before_batch is None or snap["upto"] < before_batch):
            rows = rows.where(F.col(BATCH) > snap["upto"]).unionByName(
                self.spark.read.schema(self._stored_schema).parquet(snap["path"])
            )
        if before_batch is not None:
            rows = rows.where(F.col(BATCH) < before_batch)
        return rows

    def written(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote, again for each time that it was replayed."""
        return self.spark.read.schema(self._stored_schema).parquet(self.root).where(F.col(BATCH) == batch_id)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _choose(self, rows: DataFrame) -> DataFrame:
        """As ``_resolve``, but of many rows it shuffles only those whose key has several: most keys are written once."""
        return choose_among_repeated(rows, self.keys, self._resolve, self.many_rows)

    def compact(self, upto_batch: int) -> None:
        """Snapshot the state of batches up to ``upto_batch``, then record it."""
        state = self._choose(self._stored(before_batch=upto_batch + 1))
        path = f"{self.root}/_snapshots/upto={upto_batch}-{uuid.uuid4().hex[:8]}"
        state.write.option("compression", "zstd").parquet(path)
        self.spark.createDataFrame([(upto_batch, path)], SNAPSHOT_LOG_SCHEMA).write.mode("append").parquet(
            f"{self.root}/_snapshot_log"
        )
        self._snapshot = {"upto": upto_batch, "path": path}


class CandidateTable(_BatchFolders):
    """Candidates of a keyed table, one folder per batch, resolved on read."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: Sequence[str],
        preference: Callable[[DataFrame], list[Column]],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.preference = preference

    def append(self, candidates: DataFrame, batch_id: int) -> None:
        """Add a batch's candidates as they are: reads choose the first row per key, so nothing is shuffled here."""
        self._write(candidates, batch_id)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        # Keeps the batch id of each winner, so a snapshot can be read like a batch.
        return keep_first(rows, self.keys, self.preference(rows))

    def candidates(self, keys: KeyFilter) -> DataFrame:
        """All stored rows that pass ``keys``, a filter on any column."""
        return keys.keep(self._stored()).select(*self.schema.fieldNames())

    def current(self) -> DataFrame:
        """The first row per key over all batches."""
        return self._choose(self._stored()).select(*self.schema.fieldNames())

    def current_for(self, keys: KeyFilter) -> DataFrame:
        """Current rows that pass ``keys``, a filter on key columns (applied before the choice)."""
        return self._resolve(keys.keep(self._stored())).select(*self.schema.fieldNames())

    def current_among(self, candidates: DataFrame) -> DataFrame:
        """The first row per key of ``candidates``, which hold all stored rows of their keys.

        They are read several times if there are many, so persist them first. Columns that only
        the choice needs are then shuffled for repeated keys alone.
        """
        return self._choose(candidates)


class LatestTable(_BatchFolders):
    """Rows upserted by key: each batch writes the new rows of the keys it
    touched, and the current row of a key is the one of its latest batch.
    Rows flagged by ``deleted`` remove their key."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], deleted: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.deleted = deleted

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, batch_id)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        # A batch replayed after a restart writes its rows again, and sums of doubles can then differ
        # in the last bit. A hash of the whole row picks the same one of them in every read, also in
        # reads of a few columns, which then needn't shuffle the others.
        hashed = rows.withColumn("_row", F.xxhash64(*self.schema.fieldNames()))
        return keep_first(hashed, self.keys, [F.col(BATCH).desc(), F.col("_row")]).drop("_row")

    def _visible(self, latest: DataFrame) -> DataFrame:
        if self.deleted:
            latest = latest.where(~F.col(self.deleted))
        return latest.select(*[c for c in self.schema.fieldNames() if c != self.deleted])

    def current(self, before_batch: int | None = None) -> DataFrame:
        """Current rows, or the rows as they were before batch ``before_batch``."""
        return self._visible(self._choose(self._stored(before_batch)))

    def current_for(self, keys: KeyFilter, before_batch: int | None = None) -> DataFrame:
        """Current rows that pass ``keys``, a filter on the key (applied before the choice)."""
        return self._visible(self._resolve(keys.keep(self._stored(before_batch))))

    def batch(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote, one per key however often it was replayed."""
        return self._choose(self.written(batch_id)).select(*self.schema.fieldNames())
