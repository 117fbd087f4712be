"""Reference SQL (DuckDB dialect) for the business reports, over the raw tables.

Built on the one-holiday order fact and silver tables of ``reference_sql``.
"""

from __future__ import annotations

from orderlake.plans.reference_sql import FACT_CTES

_W = f"WITH {FACT_CTES}"

MONTHLY_REVENUE_SQL = f"""{_W},
m AS (
  SELECT CAST(date_trunc('month', purchase_date_id) AS DATE) AS month, count(*) AS orders,
    CAST(count_if(coalesce(is_delivered, false)) AS BIGINT) AS delivered_orders, CAST(sum(item_count) AS BIGINT) AS items,
    sum(product_value) AS product_value, sum(freight_value) AS freight_value, sum(total_value) AS total_value
  FROM fact WHERE purchase_date_id IS NOT NULL GROUP BY 1)
SELECT * FROM m
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""{_W},
m AS (
  SELECT CAST(date_trunc('month', purchase_date_id) AS DATE) AS month, count(*) AS orders, sum(total_value) AS total_value
  FROM fact WHERE purchase_date_id IS NOT NULL GROUP BY 1)
SELECT month, total_value,
  CAST(sum(orders) OVER (ORDER BY month) AS BIGINT) AS running_orders,
  sum(total_value) OVER (ORDER BY month) AS running_total_value
FROM m
"""

STATUS_MIX_BY_MONTH_SQL = f"""{_W},
m AS (
  SELECT CAST(date_trunc('month', purchase_date_id) AS DATE) AS month, status_id, count(*) AS orders
  FROM fact WHERE purchase_date_id IS NOT NULL GROUP BY 1, 2)
SELECT month, status_id, orders, orders / sum(orders) OVER (PARTITION BY month) AS share FROM m
"""

WEEKDAY_SALES_SQL = f"""{_W}
SELECT CAST(isodow(purchase_date_id) AS BIGINT) AS iso_weekday, count(*) AS orders,
  sum(total_value) AS total_value, sum(total_value) / count(*) AS avg_order_value
FROM fact WHERE purchase_date_id IS NOT NULL GROUP BY 1
"""

HOLIDAY_SALES_EFFECT_SQL = f"""{_W},
hd AS (SELECT DISTINCT holiday_date FROM silver_holidays WHERE holiday_date IS NOT NULL),
f AS (
  SELECT f.purchase_date_id, f.total_value, hd.holiday_date IS NOT NULL AS is_holiday,
    isodow(f.purchase_date_id) IN (6, 7) AS is_weekend
  FROM fact f LEFT JOIN hd ON f.purchase_date_id = hd.holiday_date
  WHERE f.purchase_date_id IS NOT NULL)
SELECT is_holiday, is_weekend, count(DISTINCT purchase_date_id) AS days, count(*) AS orders,
  count(*) / count(DISTINCT purchase_date_id) AS orders_per_day, sum(total_value) AS total_value,
  sum(total_value) / count(*) AS avg_order_value
FROM f GROUP BY 1, 2
"""

LATE_DELIVERY_RATE_BY_STATE_SQL = f"""{_W}
SELECT customer_state, count(*) AS delivered_orders, CAST(count_if(coalesce(is_late, false)) AS BIGINT) AS late_orders,
  CAST(count_if(coalesce(is_late, false)) AS BIGINT) / count(*) AS late_share
FROM fact WHERE is_delivered GROUP BY 1
"""

DELIVERY_DAYS_BY_STATE_SQL = f"""{_W},
r AS (
  SELECT customer_state, days_to_deliver,
    row_number() OVER (PARTITION BY customer_state ORDER BY days_to_deliver) AS rk,
    count(*) OVER (PARTITION BY customer_state) AS n
  FROM fact WHERE days_to_deliver IS NOT NULL)
SELECT customer_state, count(*) AS orders, avg(days_to_deliver) AS avg_days,
  max(CASE WHEN rk = (n + 1) // 2 THEN days_to_deliver END) AS median_days,
  min(days_to_deliver) AS min_days, max(days_to_deliver) AS max_days
FROM r GROUP BY 1
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""{_W}
SELECT customer_state, count(*) AS orders, sum(product_value) AS product_value, sum(freight_value) AS freight_value,
  CASE WHEN sum(product_value) + sum(freight_value) <> 0
    THEN sum(freight_value) / (sum(product_value) + sum(freight_value)) END AS freight_share
FROM fact GROUP BY 1
"""

CITY_REVENUE_RANK_SQL = f"""{_W},
c AS (
  SELECT customer_state, customer_city, count(*) AS orders, sum(total_value) AS total_value
  FROM fact WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL GROUP BY 1, 2)
SELECT customer_state, customer_city, orders, total_value,
  CAST(rank() OVER (PARTITION BY customer_state ORDER BY total_value DESC) AS INTEGER) AS city_rank
FROM c
"""

ORDER_VALUE_QUANTILES_SQL = f"""{_W},
r AS (
  SELECT total_value, row_number() OVER (ORDER BY total_value) AS rk, count(*) OVER () AS n
  FROM fact WHERE item_count > 0)
SELECT count(*) AS orders,
  min(total_value) FILTER (WHERE rk * 100 >= 50 * n) AS p50,
  min(total_value) FILTER (WHERE rk * 100 >= 90 * n) AS p90,
  min(total_value) FILTER (WHERE rk * 100 >= 99 * n) AS p99,
  max(total_value) AS max_value
FROM r
"""

_ITEMS_ORDERS = """
SELECT i.*, o.order_purchase_timestamp AS purchased_at, o.order_delivered_carrier_date AS carrier_at
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
"""

_SELLER_MONTHLY = f"""
SELECT seller_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(*) AS item_lines,
  count(DISTINCT order_id) AS orders, sum(coalesce(price, 0)) AS revenue, sum(coalesce(freight_value, 0)) AS freight
FROM ({_ITEMS_ORDERS}) WHERE purchased_at IS NOT NULL GROUP BY 1, 2
"""

SELLER_MONTHLY_REVENUE_SQL = f"{_W} {_SELLER_MONTHLY}"

TOP_SELLERS_BY_MONTH_SQL = f"""{_W},
s AS ({_SELLER_MONTHLY}),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, seller_id ASC) AS rk
      FROM s WHERE seller_id IS NOT NULL)
SELECT month, CAST(rk AS INTEGER) AS seller_rank, seller_id, revenue, item_lines FROM r WHERE rk <= 10
"""

TOP_PRODUCTS_BY_STATE_SQL = f"""{_W},
c AS (
  SELECT f.customer_state, i.product_id, count(*) AS item_lines, count(DISTINCT i.order_id) AS orders
  FROM silver_order_items i JOIN fact f ON i.order_id = f.order_id
  WHERE f.customer_state IS NOT NULL AND i.product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY item_lines DESC, product_id ASC) AS rk FROM c)
SELECT customer_state, CAST(rk AS INTEGER) AS product_rank, product_id, item_lines, orders FROM r WHERE rk <= 5
"""

SELLER_SHIPPING_LIMIT_BREACHES_SQL = f"""{_W}
SELECT seller_id, count(*) AS checked_lines, CAST(count_if(coalesce(carrier_at > shipping_limit_date, false)) AS BIGINT) AS breached_lines,
  CAST(count_if(coalesce(carrier_at > shipping_limit_date, false)) AS BIGINT) / count(*) AS breach_share
FROM ({_ITEMS_ORDERS})
WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL AND carrier_at IS NOT NULL
GROUP BY 1
"""

SELLER_LATE_DELIVERY_SHARE_SQL = f"""{_W},
p AS (
  SELECT DISTINCT i.seller_id, f.order_id, f.is_late
  FROM silver_order_items i JOIN fact f ON i.order_id = f.order_id
  WHERE i.seller_id IS NOT NULL AND f.is_delivered)
SELECT seller_id, count(*) AS delivered_orders, CAST(count_if(coalesce(is_late, false)) AS BIGINT) AS late_orders,
  CAST(count_if(coalesce(is_late, false)) AS BIGINT) / count(*) AS late_share
FROM p GROUP BY 1
"""

_PERSON_ORDERS = """
SELECT f.*, c.customer_unique_id FROM fact f JOIN silver_customers c ON f.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL
"""

_LIFETIME = f"""
SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids, count(*) AS orders,
  sum(total_value) AS total_value, min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase
FROM ({_PERSON_ORDERS}) GROUP BY 1
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"{_W} {_LIFETIME}"

REPEAT_BUYER_SUMMARY_SQL = f"""{_W}
SELECT count(*) AS buyers, CAST(count_if(coalesce(orders >= 2, false)) AS BIGINT) AS repeat_buyers,
  CAST(count_if(coalesce(orders >= 2, false)) AS BIGINT) / count(*) AS repeat_share, CAST(sum(orders) AS BIGINT) AS orders
FROM ({_LIFETIME})
"""

_PURCHASES = f"SELECT customer_unique_id, order_id, purchased_at FROM ({_PERSON_ORDERS}) WHERE purchased_at IS NOT NULL"

REPEAT_PURCHASE_GAPS_SQL = f"""{_W},
p AS ({_PURCHASES}),
s AS (
  SELECT customer_unique_id, order_id, purchased_at,
    lag(order_id) OVER w AS previous_order_id, lag(purchased_at) OVER w AS previous_at
  FROM p WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id))
SELECT customer_unique_id, order_id, previous_order_id,
  CAST(date_diff('day', CAST(previous_at AS DATE), CAST(purchased_at AS DATE)) AS BIGINT) AS gap_days
FROM s WHERE previous_order_id IS NOT NULL
"""

MONTHLY_COHORT_RETENTION_SQL = f"""{_W},
p AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM ({_PURCHASES})),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM p GROUP BY 1),
a AS (
  SELECT c.cohort_month,
    CAST(date_diff('month', c.cohort_month, p.month) AS INTEGER) AS months_since, p.customer_unique_id
  FROM p JOIN c USING (customer_unique_id)),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_month, a.months_since, count(DISTINCT a.customer_unique_id) AS active_buyers, sz.cohort_size
FROM a JOIN sz USING (cohort_month) GROUP BY a.cohort_month, a.months_since, sz.cohort_size
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""{_W},
j AS (
  SELECT i.seller_id, CAST(date_trunc('month', f.purchased_at) AS DATE) AS month, i.order_id, i.price,
    i.shipping_limit_date, f.handed_to_carrier_at, f.is_delivered, f.is_late
  FROM silver_order_items i JOIN fact f ON i.order_id = f.order_id
  WHERE i.seller_id IS NOT NULL AND f.purchased_at IS NOT NULL),
o AS (SELECT DISTINCT seller_id, month, order_id, is_delivered, is_late FROM j),
l AS (
  SELECT seller_id, month, count(*) AS item_lines, sum(coalesce(price, 0)) AS revenue,
    CAST(count_if(coalesce(shipping_limit_date IS NOT NULL AND handed_to_carrier_at IS NOT NULL, false)) AS BIGINT) AS checked_lines,
    CAST(count_if(coalesce(handed_to_carrier_at > shipping_limit_date, false)) AS BIGINT) AS breached_lines
  FROM j GROUP BY 1, 2),
d AS (
  SELECT seller_id, month, count(*) AS orders, CAST(count_if(coalesce(is_delivered, false)) AS BIGINT) AS delivered_orders,
    CAST(count_if(coalesce(is_delivered AND is_late, false)) AS BIGINT) AS late_orders
  FROM o GROUP BY 1, 2)
SELECT l.seller_id, l.month, l.item_lines, d.orders, l.revenue, l.checked_lines, l.breached_lines,
  CASE WHEN l.checked_lines > 0 THEN l.breached_lines / l.checked_lines END AS breach_share,
  d.delivered_orders, d.late_orders,
  CASE WHEN d.delivered_orders > 0 THEN d.late_orders / d.delivered_orders END AS late_share
FROM l JOIN d ON l.seller_id = d.seller_id AND l.month = d.month
"""
