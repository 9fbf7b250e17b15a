"""Conformed staging: the cleaned, deduplicated view every job starts from.

Rules shared by the warehouse loads and the analytic queries:

* exact repeated rows count once.  Rows equal in a table's natural key are
  copies, so deduplicating on the key gives the same rows as ``distinct``;
  unlike ``distinct`` it lets Catalyst prune every column a query does not
  use down to the Parquet scan;
* an order is loaded only if its customer_id is a known customer;
* an order line is loaded only if its order is loaded and its product and
  seller exist;
* payments, reviews and shipments load only for loaded orders, shipments only
  from known warehouses.

The two small fixed lookup tables (category translations, warehouses) are
broadcast; every other join is left to adaptive execution, which broadcasts a
side only when its measured size is under the threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.keys import BUCKET, DIGEST, deal_by, key_digest
from bazaar.schemas import NATURAL_KEYS
from bazaar.settings import new_work_dir
from bazaar.sources.raw import RawTables

UNKNOWN = "unknown"
DELIVERED = "delivered"


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per value of ``keys``, like ``dropDuplicates``; plans that use the result twice can share its shuffles."""
    others = [F.first(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*others).select(*df.columns) if others else df.distinct()


def unique_rows(df: DataFrame, table: str) -> DataFrame:
    """Exact repeats once: one row per natural key (rows equal in it are copies)."""
    return one_per_key(df, NATURAL_KEYS[table])


class Mart:
    """Conformed tables over one set of raw tables; every property is lazy."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    # -- reference data -------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return unique_rows(self.raw["customers"], "customers")

    # One product or seller may hold a large share of all lines.  Deduplicated on a column more than
    # the id, these tables are shuffled for a join by id, which lets Spark split the lines of a hot id.
    @cached_property
    def products(self) -> DataFrame:
        return one_per_key(self.raw["products"], ["product_id", "product_category_name"])

    @cached_property
    def sellers(self) -> DataFrame:
        return one_per_key(self.raw["sellers"], ["seller_id", "seller_zip_code_prefix"])

    @cached_property
    def translation(self) -> DataFrame:
        # A fixed list of category names (tens of rows): safe to broadcast.
        return F.broadcast(unique_rows(self.raw["category_translation"], "category_translation"))

    @cached_property
    def warehouses(self) -> DataFrame:
        # A fixed list of warehouses (a dozen rows): safe to broadcast.
        return F.broadcast(unique_rows(self.raw["warehouses"], "warehouses"))

    # -- facts ----------------------------------------------------------
    def _orders(self, status: str | None) -> DataFrame:
        raw = self.raw["shop_orders"]
        if status is not None:
            # Copies are identical, so filtering before deduplication keeps the
            # same rows and lets the filter reach the Parquet scan.
            raw = raw.where(F.col("order_status") == status)
        people = self.customers.select(
            "customer_id", "customer_unique_id", "customer_city", "customer_state")
        return unique_rows(raw, "shop_orders").join(people, "customer_id")

    @cached_property
    def orders(self) -> DataFrame:
        """Loaded orders of any status with the attributes of their customer."""
        return self._orders(None)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Loaded orders with status 'delivered'."""
        return self._orders(DELIVERED)

    @cached_property
    def order_ids(self) -> DataFrame:
        """(order_id) of the loaded orders."""
        return self.orders.select("order_id")

    @cached_property
    def calendar(self) -> DataFrame:
        """Distinct purchase dates over all raw order rows, any status or customer."""
        # One row per day of the order history: safe to broadcast.
        return F.broadcast(self.raw["shop_orders"]
                           .select(F.to_date("order_purchase_timestamp").alias("full_date")).distinct())

    @cached_property
    def items(self) -> DataFrame:
        """Distinct order lines whose product and seller exist; the order is not checked yet.

        Repeated lines are dropped first, with a map-side partial aggregation,
        so even a line copied very many times shrinks to one row per task
        before any shuffle.
        """
        return (unique_rows(self.raw["order_items"], "order_items")
                .join(self.raw["products"].select("product_id"), "product_id", "left_semi")
                .join(self.raw["sellers"].select("seller_id"), "seller_id", "left_semi"))

    def items_of(self, orders: DataFrame) -> DataFrame:
        """Items of the given orders (a semi join on order_id)."""
        return self.items.join(orders.select("order_id"), "order_id", "left_semi")

    @cached_property
    def lines(self) -> DataFrame:
        """Loaded order lines with the columns of their order."""
        return self.items.join(self.orders, "order_id")

    def per_order(self, orders: DataFrame, *aggs, by: tuple = ()) -> DataFrame:
        """Aggregate items per (order_id, *by) first, then attach the given orders' columns.

        Lines meet order attributes one row per order (or per order and key),
        so a very large order is reduced map-side before any join.
        """
        return self.items.groupBy("order_id", *by).agg(*aggs).join(orders, "order_id")

    # Repeats of these rows are dropped after the join with the orders: dealt out by order for that join,
    # the rows need no shuffle of their own to find repeats.
    @cached_property
    def loaded_items(self) -> DataFrame:
        """Order lines of loaded orders whose product and seller exist."""
        return unique_rows(self.raw["order_items"]
                           .join(self.raw["products"].select("product_id"), "product_id", "left_semi")
                           .join(self.raw["sellers"].select("seller_id"), "seller_id", "left_semi")
                           .join(self.order_ids, "order_id", "left_semi"), "order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return unique_rows(self.raw["order_payments"].join(self.order_ids, "order_id", "left_semi"), "order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return unique_rows(self.raw["order_reviews"].join(self.order_ids, "order_id", "left_semi"), "order_reviews")

    @cached_property
    def shipments(self) -> DataFrame:
        """Loaded shipments: order loaded, warehouse known."""
        return unique_rows(self.raw["shipments"]
                           .join(self.warehouses.select("warehouse_id"), "warehouse_id", "left_semi")
                           .join(self.order_ids, "order_id", "left_semi"), "shipments")

    # -- derived lookups ------------------------------------------------
    def product_english(self, untranslated_as_unknown: bool) -> DataFrame:
        """(product_id, english): a NULL source category reads as 'unknown'.

        With ``untranslated_as_unknown`` every product gets a name, 'unknown'
        when there is no translation; otherwise untranslated products other
        than 'unknown' itself drop out.
        """
        source = F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN))
        products = self.products.select("product_id", source.alias("product_category_name"))
        joined = products.join(self.translation, "product_category_name", "left")
        english = F.col("product_category_name_english")
        if untranslated_as_unknown:
            name = F.coalesce(english, F.lit(UNKNOWN))
            return joined.select("product_id", name.alias("english"))
        name = F.coalesce(english, F.when(F.col("product_category_name") == UNKNOWN, F.lit(UNKNOWN)))
        return joined.select("product_id", name.alias("english")).where(F.col("english").isNotNull())


def with_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Rows whose ``column`` is found in the column of the same name of ``parents``.

    Distinct references without a parent are stored first, so Spark sees how many they are.  If they are few, as in
    sound tables, they are broadcast and the rows are not shuffled, however large the tables.
    """
    rows, folder = rows.where(F.col(column).isNotNull()), new_work_dir(rows.sparkSession, "missing-parents")
    references, known = (df.select(*key_digest(column)).distinct() for df in (rows, parents))
    references.join(known, DIGEST, "left_anti").write.parquet(folder)
    missing = rows.sparkSession.read.parquet(folder)
    return rows.select("*", *key_digest(column)).join(missing, DIGEST, "left_anti").drop(*DIGEST)


class LoadingMart(Mart):
    """Conformed tables for loads that store whole facts: each row is shuffled once.

    ``numbered`` says that all rows get new numbers.  They are then dealt out by bucket, in which repeats are found
    and rows numbered; otherwise by natural key, by which they are compared with stored rows.
    """

    def __init__(self, raw: RawTables, numbered: bool = True, orders: DataFrame | None = None):
        super().__init__(raw)
        self.numbered = numbered
        if orders is not None:
            self.order_ids = orders.select("order_id")

    def _unique(self, rows: DataFrame, table: str) -> DataFrame:
        keys = NATURAL_KEYS[table]
        return one_per_key(deal_by(rows, *keys), [BUCKET, *keys]) if self.numbered else one_per_key(rows, keys)

    def _of_loaded_orders(self, rows: DataFrame, table: str) -> DataFrame:
        return self._unique(with_parent(rows, "order_id", self.order_ids), table)

    @cached_property
    def orders(self) -> DataFrame:
        """Loaded orders, without the attributes of their customer."""
        return self._unique(with_parent(self.raw["shop_orders"], "customer_id", self.raw["customers"]), "shop_orders")

    @cached_property
    def loaded_items(self) -> DataFrame:
        lines = with_parent(self.raw["order_items"], "product_id", self.raw["products"])
        return self._of_loaded_orders(with_parent(lines, "seller_id", self.raw["sellers"]), "order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self._of_loaded_orders(self.raw["order_payments"], "order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._of_loaded_orders(self.raw["order_reviews"], "order_reviews")

    @cached_property
    def shipments(self) -> DataFrame:
        known = self.raw["shipments"].join(self.warehouses.select("warehouse_id"), "warehouse_id", "left_semi")
        return self._of_loaded_orders(known, "shipments")


def zip_points(mart: Mart) -> DataFrame:
    """Per zip prefix its smallest (lat, lng, city, state) point, coordinates to six places."""
    point = F.min(F.struct("geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"))
    return (mart.raw["geolocation"].groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
            .agg(point.alias("p"))
            .select("zip", F.col("p.geolocation_lat").cast("decimal(10,6)").alias("latitude"),
                    F.col("p.geolocation_lng").cast("decimal(10,6)").alias("longitude")))
