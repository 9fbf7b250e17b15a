"""Fact loads and the first-generation flat tables.

Facts hold the loaded rows of the conformed mart (see
:mod:`bazaar.plans.conform`) with their own surrogate keys.  Role dates are
resolved against the purchase calendar: a date that is not the purchase date
of some order is not in the calendar and resolves to NULL.  The calendar is
one row per day of the order history, so it is broadcast.  Rows
that the mart has dealt out by bucket are numbered where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.keys import assign_keys, bucket_of
from bazaar.plans.conform import Mart, unique_rows
from bazaar.plans.sql_parts import with_loaded

ORDER_DATE_ROLES = {
    "order_purchase_date": "order_purchase_timestamp",
    "order_approved_date": "order_approved_at",
    "order_delivered_date": "order_delivered_customer_date",
    "order_estimated_delivery_date": "order_estimated_delivery_date",
}


def _resolve_roles(df: DataFrame, calendar: DataFrame, roles: dict[str, str]) -> DataFrame:
    """Add one calendar date per role and drop the role timestamps."""
    for i, (alias, ts) in enumerate(roles.items()):
        day = calendar.select(F.col("full_date").alias(f"_cal{i}"))
        df = df.join(F.broadcast(day), F.to_date(F.col(ts)) == F.col(f"_cal{i}"), "left")
    df = df.drop(*roles.values())
    for i, alias in enumerate(roles):
        df = df.withColumnRenamed(f"_cal{i}", alias)
    return df


def fact_orders(mart: Mart) -> DataFrame:
    """Loaded orders with the four role dates resolved against the calendar."""
    orders = mart.orders.select(*bucket_of(mart.orders), "order_id", "customer_id", "order_status", *ORDER_DATE_ROLES.values())
    resolved = _resolve_roles(orders, mart.calendar, ORDER_DATE_ROLES)
    return assign_keys(resolved, ["order_id"], "order_key").select(
        "order_key", "order_id", "customer_id", "order_status", *ORDER_DATE_ROLES)


FACT_ORDERS_SQL = with_loaded("""
SELECT order_id, customer_id, order_status,
  (SELECT full_date FROM cal WHERE full_date = CAST(order_purchase_timestamp AS DATE)) AS order_purchase_date,
  (SELECT full_date FROM cal WHERE full_date = CAST(order_approved_at AS DATE)) AS order_approved_date,
  (SELECT full_date FROM cal WHERE full_date = CAST(order_delivered_customer_date AS DATE)) AS order_delivered_date,
  (SELECT full_date FROM cal WHERE full_date = CAST(order_estimated_delivery_date AS DATE))
    AS order_estimated_delivery_date
FROM o
""")


def fact_order_items(mart: Mart) -> DataFrame:
    """Loaded order lines with price and freight as given."""
    lines = mart.loaded_items.select(
        *bucket_of(mart.loaded_items), "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return assign_keys(lines, ["order_id", "order_item_id"], "order_item_key").select(
        "order_item_key", "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


FACT_ORDER_ITEMS_SQL = with_loaded("""
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM l
""")


def fact_payments(mart: Mart) -> DataFrame:
    """Payment lines of loaded orders."""
    pays = mart.payments.select(*bucket_of(mart.payments), "order_id", "payment_sequential", "payment_type", "payment_installments",
                                "payment_value")
    return assign_keys(pays, ["order_id", "payment_sequential"], "payment_key").select(
        "payment_key", "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value")


FACT_PAYMENTS_SQL = with_loaded("""
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments WHERE order_id IN (SELECT order_id FROM o)
""")


def fact_reviews(mart: Mart) -> DataFrame:
    """Reviews of loaded orders; the creation date resolved against the calendar."""
    reviews = mart.reviews.select(*bucket_of(mart.reviews), "review_id", "order_id", "review_score",
                                  F.col("review_comment_message").alias("review_comment"),
                                  "review_creation_date")
    resolved = _resolve_roles(reviews, mart.calendar, {"review_creation_date": "review_creation_date"})
    return assign_keys(resolved, ["review_id", "order_id"], "review_key").select(
        "review_key", "review_id", "order_id", "review_score", "review_comment", "review_creation_date")


FACT_REVIEWS_SQL = with_loaded("""
SELECT DISTINCT review_id, order_id, review_score, review_comment_message AS review_comment,
  (SELECT full_date FROM cal WHERE full_date = CAST(r.review_creation_date AS DATE)) AS review_creation_date
FROM order_reviews r WHERE order_id IN (SELECT order_id FROM o)
""")


def fact_shipments(mart: Mart) -> DataFrame:
    """Shipments of loaded orders from known warehouses."""
    ships = mart.shipments.select(*bucket_of(mart.shipments), "shipment_id", "order_id", "warehouse_id", "carrier", "ship_date",
                                  "delivery_date", "shipping_cost")
    return assign_keys(ships, ["shipment_id"], "shipment_key").select(
        "shipment_key", "shipment_id", "order_id", "warehouse_id", "carrier", "ship_date", "delivery_date",
        "shipping_cost")


FACT_SHIPMENTS_SQL = with_loaded("""
SELECT shipment_id, order_id, warehouse_id, carrier, ship_date, delivery_date, shipping_cost FROM s
""")


# -- first-generation tables ------------------------------------------------
def flat_orders(mart: Mart) -> DataFrame:
    """Orders of known customers with plain calendar dates (no calendar lookup)."""
    return mart.orders.select(
        "order_id", "customer_id", "order_status",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_approved_at").alias("approved_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"))


FLAT_ORDERS_SQL = with_loaded("""
SELECT order_id, customer_id, order_status, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(order_approved_at AS DATE) AS approved_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date
FROM o
""")


def flat_order_items(mart: Mart) -> DataFrame:
    """Lines with a known product and seller, whether or not their order exists."""
    return mart.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")


FLAT_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items
WHERE product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers)
"""


def flat_payments(mart: Mart) -> DataFrame:
    """Distinct payment lines, no order check."""
    return unique_rows(mart.raw["order_payments"], "order_payments").select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


FLAT_PAYMENTS_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
"""


def flat_reviews(mart: Mart) -> DataFrame:
    """Distinct reviews with score, message and creation date, no order check."""
    return unique_rows(mart.raw["order_reviews"], "order_reviews").select(
        "review_id", "order_id", "review_score", "review_comment_message",
        F.to_date("review_creation_date").alias("review_date"))


FLAT_REVIEWS_SQL = """
SELECT DISTINCT review_id, order_id, review_score, review_comment_message,
       CAST(review_creation_date AS DATE) AS review_date
FROM order_reviews
"""
