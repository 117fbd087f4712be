"""Reference SQL (DuckDB dialect) for the landing-side jobs."""

from __future__ import annotations

from orderlake.plans.reference_sql import LAYER_CTES, nm, trim, ts
from orderlake.sources.tables import KIND_COLUMNS, ORDER_COLUMNS


def _normalized(c: str) -> str:
    x = f"lower({trim(c)})"
    x = f"regexp_replace({x}, '[^a-z0-9_]+', '_', 'g')"
    x = f"regexp_replace({x}, '_+', '_', 'g')"
    return f"regexp_replace({x}, '^_+|_+$', '', 'g')"


_NORM = f"""
SELECT source_file, kind, CAST(position AS INTEGER) AS position, raw_name, {_normalized('raw_name')} AS name
FROM (
  SELECT source_file, kind, unnest(string_split(header_line, ',')) AS raw_name,
    unnest(generate_series(1, len(string_split(header_line, ',')))) AS position
  FROM landed_files)
"""

HEADER_NORMALIZATION_SQL = _NORM

_EXPECTED = ", ".join(f"('{k}', '{c}')" for k, cols in KIND_COLUMNS.items() for c in cols)

HEADER_CONFORMANCE_SQL = f"""
WITH n AS ({_NORM}),
names AS (SELECT source_file, name, count(*) AS c FROM n GROUP BY 1, 2),
exp AS (SELECT * FROM (VALUES {_EXPECTED}) t(kind, name)),
files AS (SELECT source_file, kind FROM landed_files),
miss AS (
  SELECT f.source_file, string_agg(e.name, ',' ORDER BY e.name) AS m
  FROM files f JOIN exp e ON f.kind = e.kind
  LEFT JOIN names x ON x.source_file = f.source_file AND x.name = e.name
  WHERE x.name IS NULL GROUP BY 1),
extra AS (
  SELECT x.source_file, string_agg(x.name, ',' ORDER BY x.name) AS x
  FROM names x JOIN files f ON x.source_file = f.source_file
  LEFT JOIN exp e ON e.kind = f.kind AND e.name = x.name
  WHERE e.name IS NULL AND x.name <> '' GROUP BY 1),
dup AS (
  SELECT source_file, string_agg(name, ',' ORDER BY name) AS d FROM names WHERE c >= 2 OR name = '' GROUP BY 1)
SELECT f.source_file, f.kind, coalesce(miss.m, '') AS missing, coalesce(extra.x, '') AS extra,
  coalesce(dup.d, '') AS duplicated
FROM files f
LEFT JOIN miss ON miss.source_file = f.source_file
LEFT JOIN extra ON extra.source_file = f.source_file
LEFT JOIN dup ON dup.source_file = f.source_file
WHERE miss.m IS NOT NULL OR extra.x IS NOT NULL OR dup.d IS NOT NULL
"""

MISSING_INPUTS_SQL = """
SELECT k.kind, count(l.source_file) AS files, count(l.source_file) > 0 AS present
FROM (VALUES ('orders'), ('customers'), ('order_items')) k(kind)
LEFT JOIN landed_files l ON l.kind = k.kind AND l.byte_size > 0
GROUP BY k.kind
"""

_VALUES = ", ".join(f"{nm(c)} AS {c}" for c in ORDER_COLUMNS)

_FIRST_ROWS = f"""
SELECT source_file, line_no, {_VALUES} FROM (
  SELECT r.*, row_number() OVER (ORDER BY l.landed_at ASC NULLS LAST, r.source_file, r.line_no) AS rk
  FROM raw_orders r LEFT JOIN landed_files l ON r.source_file = l.source_file)
WHERE rk <= 2000
"""

FIRST_ROWS_SQL = _FIRST_ROWS

SAMPLE_CUSTOMERS_SQL = f"""WITH {LAYER_CTES}, s AS ({_FIRST_ROWS})
SELECT * FROM bronze_customers
WHERE customer_id IN (SELECT customer_id FROM s WHERE customer_id IS NOT NULL)
"""

SAMPLE_ORDER_ITEMS_SQL = f"""WITH {LAYER_CTES}, s AS ({_FIRST_ROWS})
SELECT * FROM bronze_order_items
WHERE order_id IN (SELECT order_id FROM s WHERE order_id IS NOT NULL)
"""

RELATED_SAMPLE_SQL = f"""WITH {LAYER_CTES}, s AS ({_FIRST_ROWS})
SELECT 'orders' AS part, count(*) AS lines FROM s
UNION ALL SELECT 'customers', count(*) FROM bronze_customers
  WHERE customer_id IN (SELECT customer_id FROM s WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'order_items', count(*) FROM bronze_order_items
  WHERE order_id IN (SELECT order_id FROM s WHERE order_id IS NOT NULL)
"""

LATE_LANDINGS_SQL = f"""
WITH x AS (
  SELECT r.source_file, r.line_no, {nm('r.order_id')} AS order_id,
    {ts(nm('r.order_purchase_timestamp'))} AS purchased_at, l.landed_at
  FROM raw_orders r JOIN landed_files l ON r.source_file = l.source_file)
SELECT source_file, line_no, order_id, purchased_at, landed_at,
  CAST(floor(date_diff('microsecond', purchased_at, landed_at) / 86400000000) AS BIGINT) AS delay_days
FROM x WHERE purchased_at IS NOT NULL AND date_diff('microsecond', purchased_at, landed_at) > 30 * 86400000000
"""

SINGLE_FILE_LOAD_SQL = f"""
WITH f AS (
  SELECT r.source_file FROM (SELECT DISTINCT source_file FROM raw_orders) r
  LEFT JOIN landed_files l ON r.source_file = l.source_file
  ORDER BY l.landed_at ASC NULLS LAST, r.source_file LIMIT 1),
lines AS (SELECT * FROM raw_orders WHERE source_file = (SELECT source_file FROM f) ORDER BY line_no LIMIT 2000)
SELECT {_VALUES}, source_file AS _ingestion_source_file, 'bronze' AS _ingestion_layer FROM lines
"""
