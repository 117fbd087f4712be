"""Reference SQL (DuckDB dialect) stating what each table model returns.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``raw_orders``, ``raw_customers``,
``raw_order_items``, ``landed_files``, ``holiday_payloads``). The tests compare
the Spark models with these queries. The text is assembled from the helpers
below so that every query spells the same cleaning rules.
"""

from __future__ import annotations

from orderlake.functions.text import MISSING_TOKENS
from orderlake.sources.holidays import DEFAULT_SOURCE_TAG, STANDARD_RUN_TIME, iso_utc
from orderlake.sources.tables import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS

# Whitespace stripped by the trim rule, as an RE2 character class body.
_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INT = r"[+-]?[0-9]+"
_DOUBLE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
RUN_TIME_TEXT = iso_utc(STANDARD_RUN_TIME)


def nm(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def trim(c: str) -> str:
    return f"regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _shaped(c: str, pattern: str, to: str) -> str:
    t = trim(c)
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS {to}) END"


def ts(c: str) -> str:
    return _shaped(c, _TS, "TIMESTAMP")


def dt(c: str) -> str:
    return _shaped(c, _DATE, "DATE")


def i32(c: str) -> str:
    return _shaped(c, _INT, "INTEGER")


def f64(c: str) -> str:
    return _shaped(c, _DOUBLE, "DOUBLE")


def _bronze(table: str, columns) -> str:
    cols = ", ".join(f"{nm(c)} AS {c}" for c in columns)
    return f"SELECT {cols}, source_file AS _ingestion_source_file, 'bronze' AS _ingestion_layer FROM {table}"


BRONZE_ORDERS_SQL = _bronze("raw_orders", ORDER_COLUMNS)
BRONZE_CUSTOMERS_SQL = _bronze("raw_customers", CUSTOMER_COLUMNS)
BRONZE_ORDER_ITEMS_SQL = _bronze("raw_order_items", ITEM_COLUMNS)

BRONZE_HOLIDAYS_SQL = f"""
SELECT
  coalesce(json_extract_string(e, '$.date'), 'None') AS holiday_date,
  coalesce(json_extract_string(e, '$.name'), 'None') AS holiday_name,
  coalesce(json_extract_string(e, '$.type'), 'None') AS holiday_type,
  CAST(year AS VARCHAR) AS year,
  '{DEFAULT_SOURCE_TAG}' AS _ingestion_source,
  url AS _ingestion_url,
  'bronze' AS _ingestion_layer,
  '{RUN_TIME_TEXT}' AS _ingestion_timestamp_utc
FROM (SELECT year, url, unnest(CAST(json(body) AS JSON[])) AS e FROM holiday_payloads)
"""

_ORDER_TS = ORDER_COLUMNS[3:]
_SILVER_ORDERS = f"""
SELECT order_id, customer_id, lower({trim('order_status')}) AS order_status,
  {", ".join(f"{ts(c)} AS {c}" for c in _ORDER_TS)},
  _ingestion_source_file, _ingestion_layer
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
    order_purchase_timestamp DESC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
    order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST,
    order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST,
    _ingestion_source_file ASC NULLS LAST) AS rn
  FROM bronze_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

_SILVER_CUSTOMERS = f"""
SELECT customer_id, customer_unique_id, {i32('customer_zip_code_prefix')} AS customer_zip_code_prefix,
  lower({trim('customer_city')}) AS customer_city, upper({trim('customer_state')}) AS customer_state,
  _ingestion_source_file, _ingestion_layer
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST,
    customer_state ASC NULLS LAST, _ingestion_source_file ASC NULLS LAST) AS rn
  FROM bronze_customers WHERE customer_id IS NOT NULL
) WHERE rn = 1
"""

_SILVER_ITEMS = f"""
SELECT order_id, {i32('order_item_id')} AS order_item_id, product_id, seller_id,
  {ts('shipping_limit_date')} AS shipping_limit_date, {f64('price')} AS price,
  {f64('freight_value')} AS freight_value, _ingestion_source_file, _ingestion_layer
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
    shipping_limit_date DESC NULLS LAST, product_id ASC NULLS LAST, seller_id ASC NULLS LAST,
    price ASC NULLS LAST, freight_value ASC NULLS LAST, _ingestion_source_file ASC NULLS LAST) AS rn
  FROM bronze_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
) WHERE rn = 1
"""

_SILVER_HOLIDAYS = f"""
SELECT {dt('holiday_date')} AS holiday_date, {trim('holiday_name')} AS holiday_name,
  lower({trim('holiday_type')}) AS holiday_type, {i32('year')} AS year,
  _ingestion_source, _ingestion_url, _ingestion_layer,
  TRY_CAST(replace(replace(_ingestion_timestamp_utc, '+00:00', ''), 'T', ' ') AS TIMESTAMP) AS _ingestion_timestamp_utc
FROM (
  SELECT *, row_number() OVER (PARTITION BY holiday_date, holiday_name ORDER BY
    year ASC NULLS LAST, holiday_type ASC NULLS LAST) AS rn
  FROM bronze_holidays WHERE holiday_date IS NOT NULL
) WHERE rn = 1
"""

# Common table expressions of the bronze and silver layers, for queries built on them.
LAYER_CTES = f"""
bronze_orders AS ({BRONZE_ORDERS_SQL}),
bronze_customers AS ({BRONZE_CUSTOMERS_SQL}),
bronze_order_items AS ({BRONZE_ORDER_ITEMS_SQL}),
bronze_holidays AS ({BRONZE_HOLIDAYS_SQL}),
silver_orders AS ({_SILVER_ORDERS}),
silver_customers AS ({_SILVER_CUSTOMERS}),
silver_order_items AS ({_SILVER_ITEMS}),
silver_holidays AS ({_SILVER_HOLIDAYS})
"""

SILVER_ORDERS_SQL = f"WITH {LAYER_CTES} SELECT * FROM silver_orders"
SILVER_CUSTOMERS_SQL = f"WITH {LAYER_CTES} SELECT * FROM silver_customers"
SILVER_ORDER_ITEMS_SQL = f"WITH {LAYER_CTES} SELECT * FROM silver_order_items"
SILVER_HOLIDAYS_SQL = f"WITH {LAYER_CTES} SELECT * FROM silver_holidays"

_TOTALS = """
SELECT order_id, CAST(count(*) AS BIGINT) AS item_count,
  sum(coalesce(price, 0)) AS product_value, sum(coalesce(freight_value, 0)) AS freight_value,
  sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS total_value
FROM silver_order_items GROUP BY order_id
"""

_HOLIDAYS_ALL = "SELECT holiday_date, holiday_name FROM silver_holidays WHERE holiday_date IS NOT NULL"
_HOLIDAYS_ONE = """
SELECT holiday_date, holiday_name FROM (
  SELECT holiday_date, holiday_name, row_number() OVER (PARTITION BY holiday_date ORDER BY holiday_name ASC NULLS LAST) AS rn
  FROM silver_holidays WHERE holiday_date IS NOT NULL) WHERE rn = 1
"""


def _dim_date(holidays: str) -> str:
    return f"""WITH {LAYER_CTES},
h AS ({holidays}),
d AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS date_id FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL
  UNION
  SELECT holiday_date FROM silver_holidays WHERE holiday_date IS NOT NULL)
SELECT d.date_id,
  CAST(year(d.date_id) AS BIGINT) AS year, CAST(month(d.date_id) AS BIGINT) AS month,
  CAST(day(d.date_id) AS BIGINT) AS day, CAST(quarter(d.date_id) AS BIGINT) AS quarter,
  CAST(isodow(d.date_id) AS BIGINT) AS iso_weekday, isodow(d.date_id) IN (6, 7) AS is_weekend,
  h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name
FROM d LEFT JOIN h ON d.date_id = h.holiday_date
"""


def _fact(holidays: str) -> str:
    return f"""WITH {LAYER_CTES},
h AS ({holidays}),
t AS ({_TOTALS})
SELECT o.order_id, o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date_id,
  o.order_status AS status_id, c.customer_state, c.customer_city,
  coalesce(t.item_count, 0) AS item_count, coalesce(t.product_value, 0) AS product_value,
  coalesce(t.freight_value, 0) AS freight_value, coalesce(t.total_value, 0) AS total_value,
  o.order_purchase_timestamp AS purchased_at, o.order_approved_at AS approved_at,
  o.order_delivered_carrier_date AS handed_to_carrier_at, o.order_delivered_customer_date AS delivered_at,
  o.order_estimated_delivery_date AS estimated_delivery_at,
  CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS BIGINT) AS days_to_deliver,
  coalesce(o.order_status = 'delivered', false) AS is_delivered,
  coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
  h.holiday_date IS NOT NULL AS is_holiday_purchase
FROM silver_orders o
LEFT JOIN t ON o.order_id = t.order_id
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
LEFT JOIN h ON CAST(o.order_purchase_timestamp AS DATE) = h.holiday_date
"""


ORDER_ITEM_TOTALS_SQL = f"WITH {LAYER_CTES} {_TOTALS}"
DIM_CUSTOMER_SQL = f"""WITH {LAYER_CTES}
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_prefix,
  customer_city AS city, customer_state AS state FROM silver_customers WHERE customer_id IS NOT NULL
"""
DIM_DATE_SQL = _dim_date(_HOLIDAYS_ALL)
DIM_DATE_ONE_HOLIDAY_SQL = _dim_date(_HOLIDAYS_ONE)
DIM_ORDER_STATUS_SQL = f"""WITH {LAYER_CTES}
SELECT status_id, CASE status_id
  WHEN 'delivered' THEN 'Entregue' WHEN 'shipped' THEN 'Enviado' WHEN 'canceled' THEN 'Cancelado'
  WHEN 'invoiced' THEN 'Faturado' WHEN 'processing' THEN 'Processando' WHEN 'unavailable' THEN 'Indisponível'
  WHEN 'approved' THEN 'Aprovado' WHEN 'created' THEN 'Criado' ELSE 'Outro' END AS status_label
FROM (SELECT DISTINCT order_status AS status_id FROM silver_orders WHERE order_status IS NOT NULL)
"""
FACT_ORDERS_SQL = _fact(_HOLIDAYS_ALL)
FACT_ORDERS_ONE_HOLIDAY_SQL = _fact(_HOLIDAYS_ONE)



def _as_cte(sql: str) -> str:
    return sql.replace("WITH " + LAYER_CTES + ",", "WITH ", 1)


# Gold tables as named expressions, for queries built on them: ``fact`` is the
# one-holiday order fact, ``fact_all`` the fact with holiday repeats and
# ``dim_date_all`` the date dimension with holiday repeats.
FACT_CTES = f"""{LAYER_CTES},
fact AS ({_as_cte(FACT_ORDERS_ONE_HOLIDAY_SQL)}),
fact_all AS ({_as_cte(FACT_ORDERS_SQL)}),
dim_date_all AS ({_as_cte(DIM_DATE_SQL)})
"""
