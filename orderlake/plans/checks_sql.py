"""Reference SQL (DuckDB dialect) for the quality reports and diagnostics."""

from __future__ import annotations

from orderlake.plans.reference_sql import FACT_CTES, LAYER_CTES, f64, i32, ts
from orderlake.sources.tables import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS

_W = f"WITH {FACT_CTES}"

SILVER_QUALITY_REPORT_SQL = f"""WITH {LAYER_CTES}
SELECT 'orders' AS table_name, 'orders_sem_order_id' AS check_name, CAST(count_if(coalesce(order_id IS NULL, false)) AS BIGINT) AS observed,
  CAST(count_if(coalesce(order_id IS NULL, false)) AS BIGINT) = 0 AS passed, 1 AS rule_order FROM silver_orders
UNION ALL
SELECT 'customers', 'customers_sem_customer_id', CAST(count_if(coalesce(customer_id IS NULL, false)) AS BIGINT), CAST(count_if(coalesce(customer_id IS NULL, false)) AS BIGINT) = 0, 2
FROM silver_customers
UNION ALL
SELECT 'order_items', 'order_items_preco_negativo', CAST(count_if(coalesce(price < 0 OR freight_value < 0, false)) AS BIGINT),
  CAST(count_if(coalesce(price < 0 OR freight_value < 0, false)) AS BIGINT) = 0, 3 FROM silver_order_items
UNION ALL
SELECT 'holidays', 'holidays_sem_data', CAST(count_if(coalesce(holiday_date IS NULL, false)) AS BIGINT), CAST(count_if(coalesce(holiday_date IS NULL, false)) AS BIGINT) = 0, 4
FROM silver_holidays
"""

GOLD_QUALITY_REPORT_SQL = f"""{_W}
SELECT 'fact_orders' AS table_name, 'fato_pedidos_sem_pedido_id' AS check_name, CAST(count_if(coalesce(order_id IS NULL, false)) AS BIGINT) AS observed,
  CAST(count_if(coalesce(order_id IS NULL, false)) AS BIGINT) = 0 AS passed, 1 AS rule_order FROM fact_all
UNION ALL
SELECT 'fact_orders', 'fato_pedidos_valor_total_negativo', CAST(count_if(coalesce(total_value < 0, false)) AS BIGINT), CAST(count_if(coalesce(total_value < 0, false)) AS BIGINT) = 0, 2
FROM fact_all
UNION ALL
SELECT 'dim_customer', 'dim_cliente_sem_cliente_id', CAST(count_if(coalesce(customer_id IS NULL, false)) AS BIGINT), CAST(count_if(coalesce(customer_id IS NULL, false)) AS BIGINT) = 0, 3
FROM silver_customers WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'dim_date', 'dim_tempo_sem_data_id', CAST(count_if(coalesce(date_id IS NULL, false)) AS BIGINT), CAST(count_if(coalesce(date_id IS NULL, false)) AS BIGINT) = 0, 4
FROM dim_date_all
"""

TABLE_ROW_COUNTS_SQL = f"""{_W},
c AS (
  SELECT 'bronze' AS layer, 'orders' AS table_name, (SELECT count(*) FROM bronze_orders) AS row_count
  UNION ALL SELECT 'bronze', 'customers', (SELECT count(*) FROM bronze_customers)
  UNION ALL SELECT 'bronze', 'order_items', (SELECT count(*) FROM bronze_order_items)
  UNION ALL SELECT 'bronze', 'holidays', (SELECT count(*) FROM bronze_holidays)
  UNION ALL SELECT 'silver', 'orders', (SELECT count(*) FROM silver_orders)
  UNION ALL SELECT 'silver', 'customers', (SELECT count(*) FROM silver_customers)
  UNION ALL SELECT 'silver', 'order_items', (SELECT count(*) FROM silver_order_items)
  UNION ALL SELECT 'silver', 'holidays', (SELECT count(*) FROM silver_holidays)
  UNION ALL SELECT 'gold', 'dim_customer', (SELECT count(*) FROM silver_customers)
  UNION ALL SELECT 'gold', 'dim_date', (SELECT count(*) FROM dim_date_all)
  UNION ALL SELECT 'gold', 'dim_order_status', (SELECT count(DISTINCT order_status) FROM silver_orders)
  UNION ALL SELECT 'gold', 'fact_orders', (SELECT count(*) FROM fact_all))
SELECT layer, table_name, row_count, row_count > 0 AS not_empty FROM c
"""

ORPHAN_ORDER_ITEMS_SQL = f"""WITH {LAYER_CTES}
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM silver_order_items i WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
"""

ORDERS_WITHOUT_CUSTOMER_SQL = f"""WITH {LAYER_CTES}
SELECT order_id, customer_id, order_status,
  CASE WHEN customer_id IS NULL THEN 'null_customer_id' ELSE 'unknown_customer' END AS reason
FROM silver_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
"""

MILESTONE_ORDER_VIOLATIONS_SQL = f"""WITH {LAYER_CTES},
f AS (
  SELECT order_id,
    coalesce(order_approved_at < order_purchase_timestamp, false) AS approved_before_purchase,
    coalesce(order_delivered_carrier_date < order_approved_at, false) AS carrier_before_approval,
    coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS delivered_before_purchase,
    coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS delivered_before_carrier
  FROM silver_orders)
SELECT * FROM f
WHERE approved_before_purchase OR carrier_before_approval OR delivered_before_purchase OR delivered_before_carrier
"""

NEGATIVE_AMOUNT_ITEMS_SQL = f"""WITH {LAYER_CTES}
SELECT order_id, order_item_id, seller_id, price, freight_value, _ingestion_source_file
FROM silver_order_items WHERE price < 0 OR freight_value < 0
"""

HOLIDAY_DATE_CONFLICTS_SQL = f"""WITH {LAYER_CTES}
SELECT holiday_date, count(*) AS holidays,
  coalesce(string_agg(DISTINCT holiday_name, ' | ' ORDER BY holiday_name), '') AS names,
  coalesce(string_agg(DISTINCT holiday_type, ' | ' ORDER BY holiday_type), '') AS types
FROM silver_holidays WHERE holiday_date IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def _unparseable(table: str, source: str, column: str, rule) -> str:
    bad = f"({column} IS NOT NULL AND ({rule(column)}) IS NULL)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS present, "
        f"CAST(count_if(coalesce({bad}, false)) AS BIGINT) AS unparseable, min({column}) FILTER (WHERE {bad}) AS example FROM {source}"
    )


_TYPED = [
    *[("raw_orders", "bronze_orders", c, ts) for c in ORDER_COLUMNS[3:]],
    ("raw_customers", "bronze_customers", "customer_zip_code_prefix", i32),
    ("raw_order_items", "bronze_order_items", "order_item_id", i32),
    ("raw_order_items", "bronze_order_items", "shipping_limit_date", ts),
    ("raw_order_items", "bronze_order_items", "price", f64),
    ("raw_order_items", "bronze_order_items", "freight_value", f64),
]

UNPARSEABLE_VALUES_SQL = f"WITH {LAYER_CTES} " + " UNION ALL ".join(_unparseable(*t) for t in _TYPED)


def _dup(name: str, source: str, keys, data) -> str:
    k = ", ".join(keys)
    nonnull = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    d = ", ".join(data)
    return f"""SELECT '{name}' AS table_name, l AS lines, nk AS null_key_lines, k AS keys, rk AS repeated_keys,
  ec AS exact_copies, l - nk - k AS dropped FROM (
  SELECT (SELECT count(*) FROM {source}) AS l,
    (SELECT count(*) FROM {source} WHERE NOT ({nonnull})) AS nk,
    (SELECT count(*) FROM (SELECT {k} FROM {source} WHERE {nonnull} GROUP BY {k})) AS k,
    (SELECT count(*) FROM (SELECT {k} FROM {source} WHERE {nonnull} GROUP BY {k} HAVING count(*) >= 2)) AS rk,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {source} GROUP BY {d})) AS ec)"""


_HOLIDAY_COLUMNS = (
    "holiday_date", "holiday_name", "holiday_type", "year",
    "_ingestion_source", "_ingestion_url", "_ingestion_layer", "_ingestion_timestamp_utc",
)

DUPLICATE_KEYS_REPORT_SQL = f"WITH {LAYER_CTES} " + " UNION ALL ".join(
    [
        _dup("orders", "bronze_orders", ["order_id"], ORDER_COLUMNS),
        _dup("customers", "bronze_customers", ["customer_id"], CUSTOMER_COLUMNS),
        _dup("order_items", "bronze_order_items", ["order_id", "order_item_id"], ITEM_COLUMNS),
        _dup("holidays", "bronze_holidays", ["holiday_date", "holiday_name"], _HOLIDAY_COLUMNS),
    ]
)

HOLIDAY_PAYLOAD_CHECK_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS pid, year, body,
    coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false) AS is_array
  FROM holiday_payloads),
e AS (
  SELECT pid, unnest(CAST(json(body) AS JSON[])) AS e FROM p WHERE is_array),
c AS (
  SELECT p.pid,
    count(e.e) AS n,
    CAST(count_if(coalesce(e.e IS NOT NULL AND json_extract_string(e.e, '$.date') IS NULL, false)) AS BIGINT) AS without_date,
    CAST(count_if(coalesce(e.e IS NOT NULL AND json_extract_string(e.e, '$.name') IS NULL, false)) AS BIGINT) AS without_name,
    CAST(count_if(coalesce(e.e IS NOT NULL AND NOT starts_with(json_extract_string(e.e, '$.date'), lpad(CAST(p.year AS VARCHAR), 4, '0')), false)) AS BIGINT) AS outside_year
  FROM p LEFT JOIN e ON p.pid = e.pid GROUP BY p.pid)
SELECT p.year, p.is_array,
  CASE WHEN p.is_array THEN c.n END AS elements,
  CASE WHEN p.is_array THEN c.without_date END AS without_date,
  CASE WHEN p.is_array THEN c.without_name END AS without_name,
  CASE WHEN p.is_array THEN c.outside_year END AS outside_year
FROM p JOIN c ON p.pid = c.pid
"""
