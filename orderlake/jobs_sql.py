"""Reference SQL (DuckDB dialect) for what the layer jobs publish and report."""

from __future__ import annotations

from orderlake.plans.checks_sql import GOLD_QUALITY_REPORT_SQL, SILVER_QUALITY_REPORT_SQL, TABLE_ROW_COUNTS_SQL
from orderlake.plans.landing_sql import RELATED_SAMPLE_SQL
from orderlake.plans.reference_sql import BRONZE_HOLIDAYS_SQL


def _holiday_years(sql: str, start: int, end: int) -> str:
    return sql.replace(
        "FROM holiday_payloads)", f"FROM holiday_payloads WHERE year BETWEEN {start} AND {end})"
    )


BRONZE_FILE_INGEST_SQL = f"""
SELECT 'bronze_' || part AS table_name, lines AS row_count FROM ({RELATED_SAMPLE_SQL})
"""

HOLIDAY_INGEST_SQL = _holiday_years(BRONZE_HOLIDAYS_SQL, 2016, 2018)

SILVER_REFRESH_SQL = SILVER_QUALITY_REPORT_SQL

GOLD_REFRESH_SQL = GOLD_QUALITY_REPORT_SQL

FULL_REFRESH_SQL = _holiday_years(TABLE_ROW_COUNTS_SQL, 2016, 2018)
