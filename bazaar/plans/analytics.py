"""The analytic queries over the conformed mart.

Each function takes a :class:`~bazaar.plans.conform.Mart` and returns a
DataFrame.  Aggregations are pushed below joins wherever the grain allows it
(per order first, then per reporting group), so the wide joins carry one row
per order instead of one per line, and no distinct count needs its own
shuffle.  Each query has a DuckDB statement beside it that states the same
result independently.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import div_round, pct_round
from bazaar.operators.baskets import order_baskets, pair_counts
from bazaar.operators.keys import top_fraction
from bazaar.plans.conform import Mart
from bazaar.plans.sql_parts import div_round_sql, pct_round_sql, with_loaded
from bazaar.settings import CHURN_AS_OF, CHURN_DAYS


# --------------------------------------------------------------------------
def monthly_sales_by_region(mart: Mart) -> DataFrame:
    """Delivered sales and distinct orders per purchase (year, month) and state.

    Lines are summed per order before they meet the orders, so every join and
    the final aggregate carry one row per order.
    """
    orders = mart.delivered_orders.select("order_id", "order_purchase_timestamp", "customer_state")
    per_order = mart.per_order(orders, F.sum("price").alias("order_sales"))
    return (per_order
            .groupBy(F.year("order_purchase_timestamp").alias("year"),
                     F.month("order_purchase_timestamp").alias("month"),
                     "customer_state")
            .agg(F.sum("order_sales").cast("decimal(20,2)").alias("total_sales"),
                 F.count(F.lit(1)).alias("order_count")))


MONTHLY_SALES_BY_REGION_SQL = with_loaded("""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       customer_state,
       CAST(SUM(price) AS DECIMAL(20,2)) AS total_sales,
       COUNT(DISTINCT order_id) AS order_count
FROM lo WHERE order_status = 'delivered'
GROUP BY ALL
""")


# --------------------------------------------------------------------------
def customer_churn(mart: Mart, as_of: _dt.date = CHURN_AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Churned and active customers per state.

    A customer is a (unique id, city, state) triple; churned when more than
    ``days`` days passed between its last delivered purchase and ``as_of``.
    """
    per_customer = (mart.delivered_orders
                    .groupBy("customer_unique_id", "customer_city", "customer_state")
                    .agg(F.max(F.to_date("order_purchase_timestamp")).alias("last_order"),
                         F.count(F.lit(1)).alias("orders")))
    since = F.datediff(F.lit(as_of), F.col("last_order"))
    status = F.when(since > days, F.lit("Churned")).otherwise(F.lit("Active"))
    return (per_customer
            .select("customer_state", "orders", since.alias("since"), status.alias("churn_status"))
            .groupBy("churn_status", "customer_state")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("orders").alias("_orders"), F.sum("since").alias("_since"))
            .select("churn_status", "customer_state", "customer_count",
                    div_round("_orders", "customer_count").alias("avg_orders_per_customer"),
                    div_round("_since", "customer_count").alias("avg_days_since_last_order")))


CUSTOMER_CHURN_SQL = with_loaded(f"""
, pc AS (
  SELECT customer_unique_id, customer_city, customer_state,
         COUNT(DISTINCT order_id) AS orders,
         DATE '2024-09-01' - MAX(CAST(order_purchase_timestamp AS DATE)) AS since
  FROM o WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT CASE WHEN since > 90 THEN 'Churned' ELSE 'Active' END AS churn_status,
       customer_state,
       COUNT(*) AS customer_count,
       {div_round_sql('SUM(orders)', 'COUNT(*)')} AS avg_orders_per_customer,
       {div_round_sql('SUM(since)', 'COUNT(*)')} AS avg_days_since_last_order
FROM pc GROUP BY ALL
""")


# --------------------------------------------------------------------------
def warehouse_cost_rank(mart: Mart) -> DataFrame:
    """Warehouses ranked by their rounded mean shipping cost over all shipments."""
    per_wh = (mart.shipments.groupBy("warehouse_id")
              .agg(F.sum("shipping_cost").alias("_sum"), F.count("shipping_cost").alias("_n"),
                   F.count(F.lit(1)).alias("shipments_count")))
    # One row per warehouse: a bounded, one-task ranking.
    by_cost = Window.orderBy(F.col("avg_shipping_cost").asc_nulls_last())
    return (per_wh.join(mart.warehouses, "warehouse_id")
            .select("warehouse_id", "warehouse_name", "warehouse_location",
                    div_round("_sum", "_n").alias("avg_shipping_cost"), "shipments_count")
            .withColumn("cost_rank", F.rank().over(by_cost)))


WAREHOUSE_COST_RANK_SQL = with_loaded(f"""
, agg AS (
  SELECT warehouse_id, {div_round_sql('SUM(shipping_cost)', 'COUNT(shipping_cost)')} AS avg_shipping_cost,
         COUNT(*) AS shipments_count
  FROM s GROUP BY warehouse_id
)
SELECT agg.warehouse_id, w.warehouse_name, w.warehouse_location, avg_shipping_cost, shipments_count,
       CAST(RANK() OVER (ORDER BY avg_shipping_cost ASC NULLS LAST) AS INTEGER) AS cost_rank
FROM agg JOIN w USING (warehouse_id)
""")


# --------------------------------------------------------------------------
def _delivered_shipments(mart: Mart, calendar_only: bool) -> DataFrame:
    """Loaded shipments of delivered orders, with the order's estimate and state."""
    orders = mart.delivered_orders.select(
        "order_id", "customer_state",
        F.to_date("order_estimated_delivery_date").alias("estimated_date"))
    if calendar_only:
        orders = orders.join(mart.calendar.withColumnRenamed("full_date", "estimated_date"),
                             "estimated_date", "left_semi")
    return mart.shipments.join(orders, "order_id")


def _on_time(estimated_date="estimated_date"):
    # Delivered no later than midnight starting the estimated day; NULL is late.
    return F.coalesce(F.col("delivery_date") <= F.col(estimated_date).cast("timestamp_ntz"), F.lit(False))


def warehouse_efficiency(mart: Mart) -> DataFrame:
    """Cost per delivered order and on-time share per warehouse name, ranked."""
    ships = _delivered_shipments(mart, calendar_only=True).join(
        mart.warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
    per_wh = (ships.groupBy("warehouse_name")
              .agg(F.count_distinct("order_id").alias("total_orders"),
                   F.sum("shipping_cost").cast("decimal(20,2)").alias("total_shipping_cost"),
                   F.count_if(_on_time()).alias("_on_time"), F.count(F.lit(1)).alias("_n")))
    scored = per_wh.select(
        "warehouse_name", "total_orders", "total_shipping_cost",
        div_round("total_shipping_cost", "total_orders").alias("cost_per_order"),
        pct_round("_on_time", "_n").alias("on_time_delivery_pct"))
    # One row per warehouse name: a bounded, one-task ranking.
    order = Window.orderBy(F.col("cost_per_order").asc_nulls_last(),
                           F.col("on_time_delivery_pct").desc_nulls_last())
    return scored.withColumn("efficiency_rank", F.rank().over(order))


WAREHOUSE_EFFICIENCY_SQL = with_loaded(f"""
, ds AS (
  SELECT s.*, w.warehouse_name, CAST(o.order_estimated_delivery_date AS DATE) AS est
  FROM s JOIN o USING (order_id) JOIN w USING (warehouse_id)
  WHERE o.order_status = 'delivered'
    AND CAST(o.order_estimated_delivery_date AS DATE) IN (SELECT full_date FROM cal)
), agg AS (
  SELECT warehouse_name, COUNT(DISTINCT order_id) AS total_orders,
         CAST(SUM(shipping_cost) AS DECIMAL(20,2)) AS total_shipping_cost,
         {div_round_sql('SUM(shipping_cost)', 'COUNT(DISTINCT order_id)')} AS cost_per_order,
         {pct_round_sql('COUNT(*) FILTER (WHERE delivery_date <= CAST(est AS TIMESTAMP))', 'COUNT(*)')}
           AS on_time_delivery_pct
  FROM ds GROUP BY warehouse_name
)
SELECT *, CAST(RANK() OVER (ORDER BY cost_per_order ASC NULLS LAST, on_time_delivery_pct DESC NULLS LAST)
               AS INTEGER) AS efficiency_rank
FROM agg
""")


# --------------------------------------------------------------------------
def _line_total():
    return F.col("price") + F.col("freight_value")


def top_spenders(mart: Mart, tiles: int = 10) -> DataFrame:
    """The top ``1/tiles`` of customer ids by price plus freight over all statuses."""
    orders = mart.orders.select("order_id", "customer_id", "customer_city")
    per_order = mart.per_order(orders, F.sum(_line_total()).alias("_value"))
    per_customer = (per_order.groupBy("customer_id", "customer_city")
                    .agg(F.sum("_value").cast("decimal(20,2)").alias("total_spend")))
    return top_fraction(per_customer,
                        [F.col("total_spend").desc_nulls_first(), F.col("customer_id").asc()], tiles)


TOP_SPENDERS_SQL = with_loaded("""
, t AS (SELECT customer_id, customer_city, CAST(SUM(price + freight_value) AS DECIMAL(20,2)) AS total_spend
        FROM lo GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_spend DESC NULLS FIRST, customer_id) AS pos,
             COUNT(*) OVER () AS n FROM t)
SELECT customer_id, customer_city, total_spend FROM r WHERE pos <= CEIL(n / 10.0)
""")


def top_lifetime_value(mart: Mart, tiles: int = 10) -> DataFrame:
    """The top ``1/tiles`` of customer ids by delivered price plus freight, with order counts."""
    orders = mart.delivered_orders.select(
        "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state")
    per_order = mart.per_order(orders, F.sum(_line_total()).alias("_value"))
    per_customer = (per_order
                    .groupBy("customer_id", "customer_unique_id", "customer_city", "customer_state")
                    .agg(F.sum("_value").cast("decimal(20,2)").alias("lifetime_value"),
                         F.count(F.lit(1)).alias("order_count")))
    return top_fraction(per_customer,
                        [F.col("lifetime_value").desc_nulls_first(), F.col("customer_id").asc()], tiles)


TOP_LIFETIME_VALUE_SQL = with_loaded("""
, t AS (SELECT customer_id, customer_unique_id, customer_city, customer_state,
               CAST(SUM(price + freight_value) AS DECIMAL(20,2)) AS lifetime_value,
               COUNT(DISTINCT order_id) AS order_count
        FROM lo WHERE order_status = 'delivered' GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY lifetime_value DESC NULLS FIRST, customer_id) AS pos,
             COUNT(*) OVER () AS n FROM t)
SELECT customer_id, customer_unique_id, customer_city, customer_state, lifetime_value, order_count
FROM r WHERE pos <= CEIL(n / 10.0)
""")


# --------------------------------------------------------------------------
def rolling_product_sales(mart: Mart, rows: int = 7) -> DataFrame:
    """Daily delivered revenue per product with the mean over its last ``rows`` selling days."""
    english = mart.product_english(untranslated_as_unknown=False)
    orders = mart.delivered_orders.select("order_id", F.to_date("order_purchase_timestamp").alias("full_date"))
    per_order_product = mart.per_order(orders, F.sum("price").alias("_rev"), by=("product_id",))
    daily = (per_order_product.groupBy("product_id", "full_date")
             .agg(F.sum("_rev").cast("decimal(20,2)").alias("daily_revenue"),
                  F.count(F.lit(1)).alias("daily_orders"))
             .join(english, "product_id"))
    frame = Window.partitionBy("product_id").orderBy("full_date").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "full_date", "product_id", F.col("english").alias("product_category_name"), "daily_revenue",
        div_round(F.sum("daily_revenue").over(frame), F.count("daily_revenue").over(frame))
        .alias("rolling_7day_avg_revenue"),
        "daily_orders")


ROLLING_PRODUCT_SALES_SQL = with_loaded(f"""
, d AS (
  SELECT lo.product_id, CAST(order_purchase_timestamp AS DATE) AS full_date, pe_drop.english,
         CAST(SUM(price) AS DECIMAL(20,2)) AS daily_revenue, COUNT(DISTINCT order_id) AS daily_orders
  FROM lo JOIN pe_drop USING (product_id)
  WHERE order_status = 'delivered' GROUP BY ALL
), r AS (
  SELECT *, SUM(daily_revenue) OVER wnd AS s7, COUNT(daily_revenue) OVER wnd AS n7 FROM d
  WINDOW wnd AS (PARTITION BY product_id ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT full_date, product_id, english AS product_category_name, daily_revenue,
       {div_round_sql('s7', 'n7')} AS rolling_7day_avg_revenue, daily_orders
FROM r
""")


# --------------------------------------------------------------------------
def product_shipping_time(mart: Mart) -> DataFrame:
    """Mean transit seconds per product over every (line, shipment of its order) pair.

    Shipments are reduced per order and lines counted per (order, product)
    before the join, so no pair is materialised.
    """
    english = mart.product_english(untranslated_as_unknown=False)
    transit = F.timestamp_diff("MICROSECOND", F.col("ship_date"), F.col("delivery_date"))
    per_order_ship = (mart.shipments.groupBy("order_id")
                      .agg(F.sum(transit.cast("decimal(38,0)")).alias("_micros"),
                           F.count(transit).alias("_timed"), F.count(F.lit(1)).alias("_ships")))
    per_order_product = (mart.items_of(mart.orders).groupBy("order_id", "product_id")
                         .agg(F.count(F.lit(1)).alias("_lines")))
    weighted = (per_order_product.join(per_order_ship, "order_id")
                .groupBy("product_id")
                .agg(F.sum(F.col("_lines") * F.col("_micros")).alias("_micros"),
                     F.sum(F.col("_lines") * F.col("_timed")).alias("_timed")))
    mean = F.when(F.col("_timed") > 0,
                  (F.col("_micros") / F.col("_timed").cast("decimal(38,0)")).cast("double") / F.lit(1e6))
    return weighted.join(english, "product_id").select(
        "product_id", F.col("english").alias("product_category_name"), mean.alias("avg_shipping_time"))


PRODUCT_SHIPPING_TIME_SQL = with_loaded("""
SELECT lo.product_id, pe_drop.english AS product_category_name,
       AVG(epoch_us(s.delivery_date) - epoch_us(s.ship_date)) / 1e6 AS avg_shipping_time
FROM lo JOIN s USING (order_id) JOIN pe_drop USING (product_id)
GROUP BY ALL
""")


# --------------------------------------------------------------------------
def orders_above_category_avg(mart: Mart) -> DataFrame:
    """Delivered (order, category) spends above the category's mean item price.

    Both levels come from one per-(order, category) aggregate; the category
    totals are one row per category and joined back by broadcast.
    """
    english = mart.product_english(untranslated_as_unknown=False)
    per_order_product = mart.per_order(
        mart.delivered_orders.select("order_id"),
        F.sum("price").alias("_sum"), F.count("price").alias("_cnt"), by=("product_id",))
    per_pair = (per_order_product.join(english, "product_id")
                .groupBy("order_id", "english")
                .agg(F.sum("_sum").cast("decimal(20,2)").alias("order_value"),
                     F.sum("_cnt").alias("_n")))
    # One row per English category (a fixed list): safe to broadcast.
    per_category = F.broadcast(per_pair.groupBy("english")
                               .agg(F.sum("order_value").alias("_cat_sum"), F.sum("_n").alias("_cat_n")))
    above = F.col("order_value") * F.col("_cat_n").cast("decimal(20,0)") > F.col("_cat_sum")
    return (per_pair.join(per_category, "english").where(above)
            .select("order_id", F.col("english").alias("product_category_name"), "order_value",
                    div_round("_cat_sum", "_cat_n").alias("avg_category_order_value")))


ORDERS_ABOVE_CATEGORY_AVG_SQL = with_loaded(f"""
, dl AS (SELECT lo.*, pe_drop.english FROM lo JOIN pe_drop USING (product_id) WHERE order_status = 'delivered'),
cat AS (SELECT english, SUM(price) AS cs, COUNT(price) AS cn FROM dl GROUP BY english),
oc AS (SELECT order_id, english, SUM(price) AS order_value FROM dl GROUP BY ALL)
SELECT order_id, english AS product_category_name, CAST(order_value AS DECIMAL(20,2)) AS order_value,
       {div_round_sql('cs', 'cn')} AS avg_category_order_value
FROM oc JOIN cat USING (english)
WHERE order_value * cn > cs
""")


# --------------------------------------------------------------------------
def basket_pairs(mart: Mart, more_than: int = 5) -> DataFrame:
    """Product pairs (a < b) in more than ``more_than`` delivered orders, ranked per a."""
    baskets = order_baskets(mart.items_of(mart.delivered_orders))
    pairs = pair_counts(baskets, min_count=more_than + 1)
    per_a = Window.partitionBy("product_a").orderBy(F.col("co_occurrence_count").desc())
    return pairs.withColumn("rank", F.rank().over(per_a))


BASKET_PAIRS_SQL = with_loaded("""
, b AS (SELECT DISTINCT order_id, product_id FROM lo WHERE order_status = 'delivered'),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS co_occurrence_count
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY ALL HAVING COUNT(*) > 5)
SELECT *, CAST(RANK() OVER (PARTITION BY product_a ORDER BY co_occurrence_count DESC) AS INTEGER) AS rank
FROM p
""")


__all__ = [
    "monthly_sales_by_region", "customer_churn", "warehouse_cost_rank", "warehouse_efficiency",
    "top_spenders", "top_lifetime_value", "rolling_product_sales", "product_shipping_time",
    "orders_above_category_avg", "basket_pairs",
]
