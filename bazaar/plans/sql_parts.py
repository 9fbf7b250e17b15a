"""Building blocks of the DuckDB SQL that states what each query returns.

The statements run over views named after the raw tables.  They are written
independently of the Spark plans and serve as their test oracle.  DuckDB divides
decimals in doubles, so rounded means are computed in integer hundredths.
"""

from __future__ import annotations


def div_round_sql(num: str, den: str) -> str:
    """round(num / den, 2) half away from zero, exact for decimal or integer num."""
    cents = f"CAST(ROUND(({num}) * 100) AS HUGEINT)"
    n = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE "
            f"CAST(SIGN({cents}) * ((2 * ABS({cents}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 100 END)")


def pct_round_sql(part: str, whole: str) -> str:
    return div_round_sql(f"100 * ({part})", whole)


# Loaded orders (with customer attributes) and loaded lines.
LOADED = """
c AS (SELECT DISTINCT * FROM customers),
o AS (
  SELECT so.*, c.customer_unique_id, c.customer_city, c.customer_state
  FROM (SELECT DISTINCT * FROM shop_orders) so JOIN c USING (customer_id)
),
l AS (
  SELECT DISTINCT i.*
  FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM o)
    AND i.product_id IN (SELECT product_id FROM products)
    AND i.seller_id IN (SELECT seller_id FROM sellers)
),
lo AS (SELECT l.*, o.customer_id, o.order_status, o.order_purchase_timestamp,
              o.order_estimated_delivery_date, o.customer_unique_id, o.customer_city, o.customer_state
       FROM l JOIN o USING (order_id)),
s AS (
  SELECT DISTINCT sh.* FROM shipments sh
  WHERE sh.order_id IN (SELECT order_id FROM o)
    AND sh.warehouse_id IN (SELECT warehouse_id FROM warehouses)
),
w AS (SELECT DISTINCT * FROM warehouses),
tr AS (SELECT DISTINCT * FROM category_translation),
pe AS (
  SELECT p.product_id, COALESCE(p.product_category_name, 'unknown') AS src, tr.product_category_name_english AS eng
  FROM (SELECT DISTINCT product_id, product_category_name FROM products) p
  LEFT JOIN tr ON tr.product_category_name = COALESCE(p.product_category_name, 'unknown')
),
pe_drop AS (SELECT product_id, COALESCE(eng, CASE WHEN src = 'unknown' THEN 'unknown' END) AS english
            FROM pe WHERE eng IS NOT NULL OR src = 'unknown'),
pe_all AS (SELECT product_id, COALESCE(eng, 'unknown') AS english FROM pe),
cal AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS full_date FROM shop_orders)
"""


def with_loaded(body: str) -> str:
    return "WITH " + LOADED.strip() + body
