"""Reference SQL (DuckDB dialect) for incremental ingestion's per-kind summary."""

from orderlake.plans.landing_sql import HEADER_CONFORMANCE_SQL

INCREMENTAL_BRONZE_INGEST_SQL = f"""
WITH bad AS (SELECT source_file FROM ({HEADER_CONFORMANCE_SQL})),
good AS (SELECT source_file, kind FROM landed_files WHERE source_file NOT IN (SELECT source_file FROM bad)),
lines AS (
  SELECT source_file, count(*) AS n FROM raw_orders GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM raw_customers GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM raw_order_items GROUP BY 1)
SELECT k.kind, count(g.source_file) AS files_loaded, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines_loaded
FROM (VALUES ('orders'), ('customers'), ('order_items')) k(kind)
LEFT JOIN good g ON g.kind = k.kind
LEFT JOIN lines l ON l.source_file = g.source_file
GROUP BY k.kind
"""
