"""Type 2 history of customers, warehouses and products.

The first history of each dimension is one version per distinct row, opened on
the load date.  Change tables are applied with
:func:`bazaar.operators.scd.scd2_merge`; the result is the whole new history
table, ready to publish as one table version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.asof import as_of_join
from bazaar.operators.cleanse import clean_products
from bazaar.operators.keys import append_keys, assign_keys
from bazaar.operators.scd import MergeResult, scd2_as_of, scd2_current, scd2_history, scd2_merge
from bazaar.operators.upsert import upsert
from bazaar.plans.conform import UNKNOWN, Mart, unique_rows
from bazaar.plans.dimensions import dim_category, lookup_key
from bazaar.plans.erasure import ERASED_CUSTOMERS, without_erased
from bazaar.settings import CUSTOMERS_AS_OF, LOAD_DATE
from bazaar.sources.store import TableStore

CUSTOMER_VERSION_COLUMNS = (
    "customer_id", "version", "customer_unique_id", "customer_city", "customer_state",
    "effective_start_date", "effective_end_date", "is_current")
WAREHOUSE_VERSION_COLUMNS = (
    "warehouse_id", "version", "warehouse_name", "warehouse_location", "capacity",
    "effective_start_date", "effective_end_date", "is_current")
PRODUCT_VERSION_COLUMNS = (
    "product_id", "version", "product_category_name", "product_weight_g", "product_name_length",
    "product_description_length", "product_photos_qty", "product_length_cm", "product_height_cm",
    "product_width_cm", "effective_start_date", "effective_end_date", "is_current")


# -- customers ------------------------------------------------------------
def customer_history_start(mart: Mart, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    people = mart.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return scd2_history(people, load_date)


def apply_customer_changes(history: DataFrame, updates: DataFrame, applied: DataFrame | None = None) -> MergeResult:
    """City and state are tracked; a new unique id alone is not a change."""
    changes = updates.select("customer_id", "customer_unique_id", "customer_city", "customer_state",
                             "seq", "effective_date")
    return scd2_merge(history, changes, "customer_id", ["customer_city", "customer_state"], applied=applied)


def customer_merge(mart: Mart) -> MergeResult:
    return apply_customer_changes(customer_history_start(mart), mart.raw["customer_updates"])


def publish_history(store: TableStore, name: str, result: MergeResult, natural: str,
                    batch: str | None = None) -> DataFrame:
    """Publish the new history and the change outcomes (rejections with their reason) together.

    Every version has a surrogate key, ``customer_key`` for ``dim_customer``; published versions keep theirs, and
    only files that hold a changed version are written again.
    ``store.read_all(f"{name}_changes")`` returns the outcomes of all batches.
    """
    key, identity, version = surrogate_key(name), [natural, "version"], store.new_version()
    rows, kept = without_erased(result.history.drop(key), name, store.read(ERASED_CUSTOMERS)), store.current_paths(name)
    if kept:
        change = upsert(store.spark, kept, rows, identity, key)
        rows, kept = change.rows, change.kept
    else:
        rows = assign_keys(rows, identity, key)
    written = store.write_all({name: rows, f"{name}_changes": result.outcomes}, version)
    store.commit(version, {name: [*kept, written[name]], f"{name}_changes": [written[f"{name}_changes"]]}, batch)
    return store.read(name)


def surrogate_key(dimension: str) -> str:
    return dimension.removeprefix("dim_") + "_key"


def customer_second_delivery(mart: Mart, store: TableStore) -> DataFrame:
    """Apply two deliveries of customer changes one after the other; the outcome of every change of both.

    Each delivery has its own seq numbers.  The history is published after
    each; a delivery that was published before is not applied again.
    """
    deliveries = {1: "customer_updates", 2: "customer_corrections"}
    for number, name in deliveries.items():
        if not store.batch_published(name):
            published = store.read("dim_customer")
            history = published.drop("customer_key") if published else customer_history_start(mart)
            merged = apply_customer_changes(history, mart.raw[name])
            outcomes = merged.outcomes.withColumn("delivery", F.lit(number))
            publish_history(store, "dim_customer", MergeResult(merged.history, outcomes), "customer_id", name)
    return store.read_all("dim_customer_changes").select("delivery", "seq", "customer_id", "outcome", "version")


def customer_versions(history: DataFrame) -> DataFrame:
    return history.select(*CUSTOMER_VERSION_COLUMNS)


def customer_change_report(mart: Mart) -> DataFrame:
    """Every distinct change row labelled new, changed, unchanged or rejected."""
    return customer_merge(mart).outcomes.select("seq", "customer_id", "outcome")


def current_customers(mart: Mart) -> DataFrame:
    return scd2_current(customer_merge(mart).history).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "effective_start_date")


def customers_as_of(mart: Mart, as_of: _dt.date = CUSTOMERS_AS_OF) -> DataFrame:
    return scd2_as_of(customer_merge(mart).history, "customer_id", as_of).select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state")


def keyed_customer_versions(history: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """Customer versions with a ``customer_key`` of their own; a published version keeps its key."""
    version = ["customer_id", "version"]
    if published is None:
        return assign_keys(history, version, "customer_key")
    keys = published.select(*version, "customer_key")
    return history.join(keys, version).unionByName(append_keys(keys, history, version, "customer_key"))


def orders_by_customer_version(mart: Mart, store: TableStore) -> DataFrame:
    """Each order with the version of its customer that was valid on the purchase date.

    Versions follow each other without gaps, and the first one also covers
    earlier purchases, so exactly one version of a known customer fits an order.
    """
    history = customer_merge(mart).history
    store.publish({"dim_customer": keyed_customer_versions(history, store.read("dim_customer"))})
    people = store.read("dim_customer")
    current = scd2_current(people).select("customer_id", F.col("customer_state").alias("current_state"))
    orders = unique_rows(mart.raw["shop_orders"], "shop_orders").select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    day = F.col("purchase_date")
    valid = (((F.col("version") == 1) | (F.col("effective_start_date") <= day))
             & (F.col("effective_end_date").isNull() | (day < F.col("effective_end_date"))))
    return orders.join(people, "customer_id").where(valid).join(current, "customer_id").select(
        "order_id", "customer_key", "customer_id", "version", "purchase_date", "customer_city", "customer_state",
        "current_state")


# -- warehouses -----------------------------------------------------------
def warehouse_history_start(mart: Mart, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    rows = mart.raw["warehouses"].distinct()
    return scd2_history(rows, load_date)


def apply_warehouse_changes(history: DataFrame, changes: DataFrame) -> MergeResult:
    """Location and capacity are tracked; a rename alone is not a change."""
    return scd2_merge(history, changes, "warehouse_id", ["warehouse_location", "capacity"])


def shipments_by_warehouse_version(mart: Mart, warehouses: DataFrame) -> DataFrame:
    """Each shipment with the location and capacity its warehouse had when it left.

    ``warehouses`` is the published dimension with ``warehouse_key`` and version.  Shipments of loaded orders count,
    if their warehouse has a version.
    """
    shipments = (unique_rows(mart.raw["shipments"], "shipments").join(mart.order_ids, "order_id", "left_semi")
                 .select("shipment_id", "warehouse_id", F.to_date("ship_date").alias("shipped_on")))
    return as_of_join(shipments, warehouses, "warehouse_id", "shipped_on",
                      ["warehouse_key", "version", "warehouse_location", "capacity"]).select(
        "shipment_id", "warehouse_key", "warehouse_id", "version", "shipped_on", "warehouse_location", "capacity")


def warehouse_versions(history: DataFrame) -> DataFrame:
    return history.select(*WAREHOUSE_VERSION_COLUMNS)


# -- products -------------------------------------------------------------
def product_history_start(mart: Mart, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    cleaned = clean_products(mart.raw["products"]).distinct()
    return scd2_history(cleaned, load_date)


def apply_product_changes(history: DataFrame, changes: DataFrame) -> MergeResult:
    """Category and weight are tracked; the other attributes carry forward."""
    return scd2_merge(history, changes, "product_id", ["product_category_name", "product_weight_g"])


def order_items_by_product_version(mart: Mart, products: DataFrame) -> DataFrame:
    """Each loaded order line with the category and weight its product had when sold.

    ``products`` is the published dimension with ``product_key`` and version.
    """
    bought = mart.orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    lines = mart.items.select("order_id", "order_item_id", "product_id").join(bought, "order_id")
    return as_of_join(lines, products, "product_id", "purchase_date",
                      ["product_key", "version", "product_category_name", "product_weight_g"]).select(
        "order_id", "order_item_id", "product_key", "product_id", "version", "purchase_date", "product_category_name",
        "product_weight_g")


def product_versions(history: DataFrame) -> DataFrame:
    return history.select(*PRODUCT_VERSION_COLUMNS)


def product_versions_with_category(mart: Mart, history: DataFrame) -> DataFrame:
    """Product versions with their category key resolved afresh by source name."""
    return lookup_key(history, dim_category(mart), "product_category_name", "product_category_name",
                      "category_key", UNKNOWN)
