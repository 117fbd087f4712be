"""A catalog of layer namespaces whose tables are versioned Parquet folders.

Each write goes to a new version folder under ``<root>/<namespace>/<table>/``;
only after the data is complete is the catalog entry pointed at it. A failed
write therefore leaves the previous table as it was and readers never see a half
written table. Earlier versions stay until ``remove_superseded`` is asked to
remove those that the same ``Warehouse`` object wrote. Rows are counted while they are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.quality import QualityGateError


def new_version() -> str:
    """A sortable, unique version name."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class EmptyTableError(RuntimeError):
    pass


class Warehouse:
    """Layer namespaces and their tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: dict[str, int] = {}  # of each folder that this object wrote
        self._published: dict[tuple[str, str], str] = {}  # the folder that this object pointed each table at

    @classmethod
    def from_session(cls, spark: SparkSession, name: str = "orderlake") -> "Warehouse":
        """A warehouse under the session's ``spark.sql.warehouse.dir``."""
        base = spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/{name}")

    def location(self, namespace: str, table: str | None = None) -> str:
        return f"{self.root}/{namespace}" + (f"/{table}" if table else "")

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace at its location if absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.location(namespace)}'")

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new staged Parquet dataset and return its path."""
        path = f"{self.root}/_staging/{name}/v={new_version()}"
        self._write(df, path)
        return path

    def _write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        counted = Observation()
        writer: DataFrameWriter = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        writer = writer.option("compression", "zstd")  # ids are random text, which the default codec hardly shortens
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        self._rows[path] = counted.get["rows"]

    def staged_rows(self, path: str) -> int:
        """The rows of a dataset that this object staged, as counted while it was written."""
        return self._rows[path]

    def rows(self, namespace: str, table: str) -> int:
        """The rows of a published table, counted during its write where this object wrote it."""
        path = self._published.get((namespace, table))
        return self._rows[path] if path in self._rows else self.table(namespace, table).count()

    def fail_on_empty(self, namespace: str, tables: Sequence[str]) -> None:
        """Fail naming every one of the tables that has no rows."""
        empty = [f"{namespace}.{table}" for table in tables if not self.rows(namespace, table)]
        if empty:
            raise QualityGateError(f"empty table(s): {', '.join(empty)}")

    def remove_superseded(self) -> list[str]:
        """Delete the folders that this object wrote and whose rows no table that it published holds any more."""
        current = set(self._published.values())
        removed = [path for path in self._rows if path not in current]
        for path in removed:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            del self._rows[path]
        return removed

    def replace_table(self, namespace: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``namespace.table`` and return it as read back."""
        self.create_namespace(namespace)
        path = f"{self.location(namespace, table)}/v={new_version()}"
        self._write(df, path, partition_by or ())
        return self.point_table(namespace, table, path)

    def point_table(self, namespace: str, table: str, path: str) -> DataFrame:
        """Point the catalog entry of ``namespace.table`` at a complete Parquet folder."""
        name = f"`{namespace}`.`{table}`"
        new = self.spark.read.parquet(path)
        if self.has_table(namespace, table) and self.spark.table(name).dtypes == new.dtypes:
            # With the same columns the entry changes in one step, so readers always find a table.
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(f"{namespace}.{table}", path=path, source="parquet")
        self._published[namespace, table] = path
        return self.spark.table(name)

    def table(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(f"`{namespace}`.`{table}`")

    def has_table(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{namespace}.{table}")

    def sql(self, text: str) -> DataFrame:
        """Run SQL text over the published tables (``layer.table`` names)."""
        return self.spark.sql(text)

    def first(self, text: str):
        """The first row of a query, or None."""
        return self.sql(text).first()


def publish_staged(
    warehouse: Warehouse, staged_path: str, table: str, namespace: str = "bronze"
) -> DataFrame:
    """Publish a staged Parquet dataset as ``namespace.table`` with every column as nullable text.

    The staged data must exist and hold a row, else this fails before writing
    and any earlier table of that name stays. Column names and order are kept.
    Data that the warehouse staged itself and that is all text is published where it
    lies; other data is copied.
    """
    spark = warehouse.spark
    try:
        staged = spark.read.parquet(staged_path)
    except Exception as exc:
        raise FileNotFoundError(f"staged dataset {staged_path} is missing: {exc}") from exc
    if staged.isEmpty():
        raise EmptyTableError(f"staged dataset {staged_path} has no rows")
    warehouse.create_namespace(namespace)
    if staged_path.startswith(f"{warehouse.root}/") and all(t == "string" for _, t in staged.dtypes):
        return warehouse.point_table(namespace, table, staged_path)
    text = staged.select([F.col(c).cast("string").alias(c) for c in staged.columns])
    published = warehouse.replace_table(namespace, table, text)
    if published.isEmpty():
        raise EmptyTableError(f"published table {namespace}.{table} is empty")
    return published
