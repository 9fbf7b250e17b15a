"""Dimension builds: customer, product, seller, date, location, category, warehouse.

Every dimension gets a repeatable surrogate key from
:func:`bazaar.operators.keys.assign_keys`.  Snowflaked lookups (product ->
category, seller -> location) resolve by exact name or zip and fall back to the
dimension's 'unknown' member.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import day_name_padded
from bazaar.operators.cleanse import clean_products
from bazaar.operators.keys import assign_keys
from bazaar.operators.scd import scd2_init
from bazaar.plans.conform import UNKNOWN, Mart, zip_points
from bazaar.settings import LOAD_DATE


def dim_customer(mart: Mart, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    """One current version per customer id with unique id, city and state."""
    base = mart.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    keyed = assign_keys(base, ["customer_id"], "customer_key")
    return scd2_init(keyed, load_date).select(
        "customer_key", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "effective_start_date", "effective_end_date", "is_current")


def dim_category(mart: Mart) -> DataFrame:
    """Distinct (source, English) category pairs plus an 'unknown' member."""
    pairs = mart.raw["category_translation"].distinct()
    unknown = (pairs.sparkSession.createDataFrame(
        [(UNKNOWN, UNKNOWN)], "product_category_name string, product_category_name_english string")
        .join(pairs.select("product_category_name"), "product_category_name", "left_anti"))
    return assign_keys(pairs.unionByName(unknown),
                       ["product_category_name", "product_category_name_english"], "category_key") \
        .select("category_key", "product_category_name", "product_category_name_english")


def lookup_key(df: DataFrame, dim: DataFrame, on_left: str, on_dim: str, key: str,
               unknown_value: str) -> DataFrame:
    """Add ``key`` from ``dim`` by exact match of ``on_left`` to ``on_dim``; rows
    without a match point to the dimension row whose ``on_dim`` is ``unknown_value``.

    ``on_dim`` identifies a dimension row, so the fallback side is the single
    unknown member and is broadcast.
    """
    found = dim.select(F.col(on_dim).alias("_lk"), F.col(key).alias("_found"))
    member = F.broadcast(dim.where(F.col(on_dim) == unknown_value)
                         .select(F.lit(unknown_value).alias("_uk"), F.col(key).alias("_unknown")))
    return (df.join(found, F.col(on_left) == F.col("_lk"), "left")
            .withColumn("_uk", F.lit(unknown_value))
            .join(member, "_uk", "left")
            .withColumn(key, F.coalesce(F.col("_found"), F.col("_unknown")).cast("bigint"))
            .drop("_lk", "_found", "_uk", "_unknown"))


def dim_product(mart: Mart, load_date: _dt.date = LOAD_DATE, category: DataFrame | None = None) -> DataFrame:
    """Cleaned products, one current version per id, with the category key."""
    cleaned = clean_products(mart.raw["products"]).distinct()
    keyed = scd2_init(assign_keys(cleaned, ["product_id"], "product_key"), load_date)
    category = category if category is not None else dim_category(mart)
    with_cat = lookup_key(keyed, category, "product_category_name", "product_category_name",
                          "category_key", UNKNOWN)
    return with_cat.select(
        "product_key", "product_id", "product_category_name", "product_name_length",
        "product_description_length", "product_photos_qty", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "effective_start_date", "effective_end_date",
        "is_current", "category_key")


def dim_geolocation(mart: Mart) -> DataFrame:
    """One location per zip: its smallest (lat, lng, city, state) point, plus 'unknown'."""
    geo = mart.raw["geolocation"]
    point = F.min(F.struct("geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"))
    per_zip = (geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
               .agg(point.alias("p"))
               .select("zip_code_prefix",
                       F.col("p.geolocation_lat").cast("decimal(10,6)").alias("latitude"),
                       F.col("p.geolocation_lng").cast("decimal(10,6)").alias("longitude"),
                       F.col("p.geolocation_city").alias("city"),
                       F.col("p.geolocation_state").alias("state")))
    unknown = geo.sparkSession.createDataFrame(
        [(UNKNOWN, 0, 0, UNKNOWN, UNKNOWN)],
        "zip_code_prefix string, latitude int, longitude int, city string, state string",
    ).select("zip_code_prefix", F.col("latitude").cast("decimal(10,6)"),
             F.col("longitude").cast("decimal(10,6)"), "city", "state")
    unknown = unknown.join(per_zip.select("zip_code_prefix"), "zip_code_prefix", "left_anti")
    return assign_keys(per_zip.unionByName(unknown), ["zip_code_prefix"], "geolocation_key").select(
        "geolocation_key", "zip_code_prefix", "latitude", "longitude", "city", "state")


def dim_seller(mart: Mart, geolocation: DataFrame | None = None) -> DataFrame:
    """Sellers with their zip and the key of their location ('unknown' when absent)."""
    geolocation = geolocation if geolocation is not None else dim_geolocation(mart)
    keyed = assign_keys(mart.sellers, ["seller_id"], "seller_key")
    with_geo = lookup_key(keyed, geolocation, "seller_zip_code_prefix", "zip_code_prefix",
                          "geolocation_key", UNKNOWN)
    zips = geolocation.select(F.col("geolocation_key").alias("_gk"), F.col("zip_code_prefix").alias("location_zip"))
    return (with_geo.join(zips, F.col("geolocation_key") == F.col("_gk"), "left")
            .select("seller_key", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                    "geolocation_key", "location_zip"))


def calendar_attributes(dates: DataFrame) -> DataFrame:
    """Calendar columns for a DataFrame of distinct ``full_date`` values, keyed."""
    d = F.col("full_date")
    attrs = dates.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), day_name_padded(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"))
    return assign_keys(attrs, ["full_date"], "date_key").select(
        "date_key", "full_date", "year", "quarter", "month", "day", "day_of_week", "is_weekend")


def dim_date(mart: Mart) -> DataFrame:
    """Calendar of the days on which orders were purchased (any status)."""
    return calendar_attributes(mart.calendar)


def dim_date_dense(mart: Mart) -> DataFrame:
    """Gap-free calendar from the earliest to the latest date of any date role."""
    orders = mart.raw["shop_orders"]
    roles = ["order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
             "order_estimated_delivery_date"]
    order_bounds = orders.agg(F.least(*[F.min(F.to_date(c)) for c in roles]).alias("lo"),
                              F.greatest(*[F.max(F.to_date(c)) for c in roles]).alias("hi"))
    reviews = mart.raw["order_reviews"]
    review_bounds = reviews.agg(F.min(F.to_date("review_creation_date")).alias("lo"),
                                F.max(F.to_date("review_creation_date")).alias("hi"))
    bounds = order_bounds.unionByName(review_bounds).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    # One row of bounds; the exploded sequence is one row per calendar day of the span.
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date")))
    return calendar_attributes(days)


def dim_warehouse(mart: Mart, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    """Versioned copy of the distinct warehouse rows."""
    rows = mart.raw["warehouses"].distinct()
    keyed = assign_keys(rows, ["warehouse_id", "warehouse_name", "warehouse_location", "capacity"],
                        "warehouse_key")
    return scd2_init(keyed, load_date).select(
        "warehouse_key", "warehouse_id", "warehouse_name", "warehouse_location", "capacity",
        "effective_start_date", "effective_end_date", "is_current")


def products_with_english_category(mart: Mart) -> DataFrame:
    """Each product with its source category ('unknown' for NULL) and English name or NULL."""
    source = F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
    products = mart.products.select("product_id", source.alias("product_category_name"))
    return products.join(mart.translation, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english")


# -- SQL statements of the same dimensions (surrogate keys left out), for testing --
_CLEAN_PRODUCTS = """
WITH m AS (SELECT ROUND_EVEN(MEDIAN(product_weight_g), 0) AS w FROM products)
SELECT product_id, COALESCE(product_category_name, 'unknown') AS product_category_name,
       product_name_length, product_description_length, product_photos_qty,
       CAST(COALESCE(product_weight_g, (SELECT w FROM m)) AS INTEGER) AS product_weight_g,
       product_length_cm, product_height_cm, product_width_cm
FROM products
"""

CLEAN_PRODUCTS_SQL = _CLEAN_PRODUCTS

EXACT_MEDIAN_WEIGHT_SQL = """
SELECT CAST(MEDIAN(product_weight_g) AS DOUBLE) AS median_weight,
       CAST(ROUND_EVEN(MEDIAN(product_weight_g), 0) AS INTEGER) AS imputed_weight
FROM products
"""

DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state,
       DATE '2021-09-01' AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date, TRUE AS is_current
FROM customers
"""

DIM_PRODUCT_SQL = f"""
SELECT DISTINCT *, DATE '2021-09-01' AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date,
       TRUE AS is_current
FROM ({_CLEAN_PRODUCTS})
"""

_CALENDAR_COLUMNS = """
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       rpad(dayname(full_date), 9, ' ') AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend
"""

DIM_DATE_SQL = _CALENDAR_COLUMNS + """
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS full_date FROM shop_orders)
"""

DIM_DATE_DENSE_SQL = _CALENDAR_COLUMNS + """
FROM (
  SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS full_date FROM (
    SELECT CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders
    UNION ALL SELECT CAST(order_approved_at AS DATE) FROM shop_orders
    UNION ALL SELECT CAST(order_delivered_customer_date AS DATE) FROM shop_orders
    UNION ALL SELECT CAST(order_estimated_delivery_date AS DATE) FROM shop_orders
    UNION ALL SELECT CAST(review_creation_date AS DATE) FROM order_reviews
  )
)
"""

DIM_GEOLOCATION_SQL = """
WITH first AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix,
         MIN((geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)) AS p
  FROM geolocation GROUP BY 1
)
SELECT zip_code_prefix,
       CAST(ROUND(CAST(CAST(p[1] AS VARCHAR) AS DECIMAL(30,12)), 6) AS DECIMAL(10,6)) AS latitude,
       CAST(ROUND(CAST(CAST(p[2] AS VARCHAR) AS DECIMAL(30,12)), 6) AS DECIMAL(10,6)) AS longitude,
       p[3] AS city, p[4] AS state FROM first
UNION ALL
SELECT 'unknown', 0, 0, 'unknown', 'unknown' WHERE 'unknown' NOT IN (SELECT zip_code_prefix FROM first)
"""

DIM_CATEGORY_SQL = """
SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation
UNION ALL
SELECT 'unknown', 'unknown'
WHERE 'unknown' NOT IN (SELECT product_category_name FROM category_translation)
"""

DIM_SELLER_SQL = """
SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       CASE WHEN seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
            THEN seller_zip_code_prefix ELSE 'unknown' END AS location_zip
FROM sellers
"""

DIM_WAREHOUSE_SQL = """
SELECT DISTINCT warehouse_id, warehouse_name, warehouse_location, capacity,
       DATE '2021-09-01' AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date, TRUE AS is_current
FROM warehouses
"""

PRODUCTS_WITH_ENGLISH_CATEGORY_SQL = """
SELECT p.product_id, p.src AS product_category_name, t.product_category_name_english
FROM (SELECT DISTINCT product_id, COALESCE(product_category_name, 'unknown') AS src FROM products) p
LEFT JOIN (SELECT DISTINCT * FROM category_translation) t ON t.product_category_name = p.src
"""


# -- previews -------------------------------------------------------------------
def preview_products(mart: Mart, n: int = 10) -> DataFrame:
    """The ``n`` smallest product ids with source and English category.

    A NULL category reads as 'unknown', which maps to 'unknown'; other
    untranslated names get NULL.  ``orderBy(...).limit(n)`` runs as a top-n per
    partition followed by one merge of at most n rows per partition.
    """
    source = F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
    first = (mart.products.select("product_id", source.alias("product_category_name"))
             .orderBy("product_id").limit(n))
    english = F.coalesce(F.col("product_category_name_english"),
                         F.when(F.col("product_category_name") == UNKNOWN, F.lit(UNKNOWN)))
    return first.join(mart.translation, "product_category_name", "left").select(
        "product_id", "product_category_name", english.alias("product_category_name_english"))


PREVIEW_PRODUCTS_SQL = """
SELECT p.product_id, p.src AS product_category_name,
       COALESCE(t.product_category_name_english, CASE WHEN p.src = 'unknown' THEN 'unknown' END)
         AS product_category_name_english
FROM (SELECT DISTINCT product_id, COALESCE(product_category_name, 'unknown') AS src FROM products
      ORDER BY product_id LIMIT 10) p
LEFT JOIN (SELECT DISTINCT * FROM category_translation) t ON t.product_category_name = p.src
"""


def preview_sellers(mart: Mart, n: int = 5) -> DataFrame:
    """The ``n`` smallest seller ids with their zip's location (0, 0 when the zip has no point)."""
    first = mart.sellers.orderBy("seller_id").limit(n)
    points = zip_points(mart)
    located = first.join(points, F.col("seller_zip_code_prefix") == F.col("zip"), "left")
    zero = F.lit(0).cast("decimal(10,6)")
    return located.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
                          F.coalesce(F.col("latitude"), zero).alias("latitude"),
                          F.coalesce(F.col("longitude"), zero).alias("longitude"))


PREVIEW_SELLERS_SQL = """
WITH zp AS (
  SELECT geolocation_zip_code_prefix AS zip,
         MIN((geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)) AS p
  FROM geolocation GROUP BY 1
)
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       COALESCE(CAST(ROUND(CAST(CAST(p[1] AS VARCHAR) AS DECIMAL(30,12)), 6) AS DECIMAL(10,6)), 0) AS latitude,
       COALESCE(CAST(ROUND(CAST(CAST(p[2] AS VARCHAR) AS DECIMAL(30,12)), 6) AS DECIMAL(10,6)), 0) AS longitude
FROM (SELECT DISTINCT * FROM sellers ORDER BY seller_id LIMIT 5) s LEFT JOIN zp ON zp.zip = s.seller_zip_code_prefix
"""
