"""Data-quality rules as counts of bad rows, reported in one pass and gated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "check_name", "observed", "passed", "rule_order")


@dataclass(frozen=True)
class Rule:
    """A named rule: rows of ``table_name`` for which the SQL predicate ``bad`` holds
    are violations; a NULL predicate is not a violation."""

    table_name: str
    check_name: str
    bad: str

    def column(self) -> Column:
        return F.coalesce(F.expr(self.bad), F.lit(False))


class QualityGateError(RuntimeError):
    pass


def rule_report(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with the count of bad rows, in rule order.

    Rules on the same table are counted in a single aggregate, and the per-table
    aggregates are unioned, so one Spark job scans each table once.
    """
    parts = []
    for name, df in tables.items():
        mine = [(i + 1, r) for i, r in enumerate(rules) if r.table_name == name]
        if not mine:
            continue
        counts = df.agg(*[F.count_if(r.column()).alias(f"r{i}") for i, r in mine])
        stack = ", ".join(f"'{r.check_name}', {i}, r{i}" for i, r in mine)
        parts.append(
            counts.selectExpr(f"stack({len(mine)}, {stack}) AS (check_name, rule_order, observed)")
            .withColumn("table_name", F.lit(name))
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "table_name",
        "check_name",
        F.col("observed").cast("long").alias("observed"),
        (F.col("observed") == 0).alias("passed"),
        F.col("rule_order").cast("int").alias("rule_order"),
    )


def gate(report: DataFrame) -> list:
    """Collect the small report and fail on the first broken rule in rule order."""
    rows = sorted(report.collect(), key=lambda r: r["rule_order"])
    for r in rows:
        if not r["passed"]:
            raise QualityGateError(
                f"quality rule {r['check_name']} on {r['table_name']} failed: {r['observed']} bad row(s)"
            )
    return rows


def row_count_report(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """(layer, table_name, row_count, not_empty) for each table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, df in tables
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("not_empty", F.col("row_count") > 0)


def fail_on_empty(report: DataFrame) -> list:
    """Collect a row-count report and fail naming every empty table."""
    rows = report.collect()
    empty = [f"{r['layer']}.{r['table_name']}" for r in rows if not r["not_empty"]]
    if empty:
        raise QualityGateError(f"empty table(s): {', '.join(empty)}")
    return rows
