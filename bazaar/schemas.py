"""Declared schemas of the raw staging tables and of the published tables.

Raw files are read with these schemas and a file whose columns or types differ
fails the load instead of being coerced.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_DDL = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value decimal(10,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "category_translation": "product_category_name string, product_category_name_english string",
    "warehouses": "warehouse_id bigint, warehouse_name string, warehouse_location string, capacity int",
    "shipments": (
        "shipment_id bigint, order_id string, warehouse_id bigint, carrier string, "
        "ship_date timestamp_ntz, delivery_date timestamp_ntz, shipping_cost decimal(10,2)"
    ),
    "customer_updates": (
        "customer_id string, customer_unique_id string, customer_city string, customer_state string, "
        "seq bigint, effective_date date"
    ),
    "customer_corrections": (
        "customer_id string, customer_unique_id string, customer_city string, customer_state string, "
        "seq bigint, effective_date date"
    ),
}

# The eleven tables a warehouse build reads (the change feed is applied later).
BUILD_TABLES = (
    "shop_orders", "order_items", "customers", "products", "sellers", "geolocation",
    "order_payments", "order_reviews", "category_translation", "warehouses", "shipments",
)
RAW_TABLES = BUILD_TABLES + ("customer_updates",)

# Natural key of each raw table: rows equal in these columns are copies.
NATURAL_KEYS = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "category_translation": ("product_category_name",),
    "warehouses": ("warehouse_id",),
    "shipments": ("shipment_id",),
    "customer_updates": ("seq",),
    "customer_corrections": ("seq",),
}

_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
}


def _data_type(text: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[text]


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL string such as 'a string, b decimal(10,2)'."""
    return [tuple(part.strip().split(" ", 1)) for part in re.split(r",\s+(?![^()]*\))", ddl)]


def ddl_schema(ddl: str) -> StructType:
    return StructType([StructField(n, _data_type(t), True) for n, t in ddl_columns(ddl)])


def raw_columns(name: str) -> list[str]:
    return [n for n, _ in ddl_columns(RAW_DDL[name])]


def raw_schema(name: str) -> StructType:
    return ddl_schema(RAW_DDL[name])
