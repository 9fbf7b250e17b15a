"""Erase what identifies a person from the published warehouse, while its sales figures stay the same.

Rows, keys and states stay.  The ids of erased customers are published too, and later deliveries are held against
them, so their names do not come back.  A customer id that the same person gets later counts as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.quality import union_all
from bazaar.operators.upsert import upsert
from bazaar.sources.store import TableStore

ERASED = "erased"
ERASED_CUSTOMERS = "erased_customers"
# What each table gets in place of identifying values, and the surrogate and natural key of its rows.
IDENTIFYING = {
    "dim_customer": {"customer_unique_id": ERASED, "customer_city": ERASED},
    "fact_reviews": {"review_comment": None},
}
ROW_KEYS = {
    "dim_customer": ("customer_key", ("customer_id", "version")),
    "fact_reviews": ("review_key", ("review_id", "order_id")),
}


def _concerned(rows: DataFrame, erased: DataFrame, orders: DataFrame | None) -> DataFrame:
    """The customers, or for rows without a customer their orders, that are erased."""
    if "customer_id" in rows.columns:
        return erased.select("customer_id")
    return orders.join(erased, "customer_id", "left_semi").select("order_id")


def without_erased(rows: DataFrame, name: str, erased: DataFrame | None, orders: DataFrame | None = None) -> DataFrame:
    """Rows of the table ``name`` with the identifying values of ``erased`` customers replaced.

    ``orders`` tells whose the rows of a table without customers are.
    """
    if erased is None or name not in IDENTIFYING:
        return rows
    found = _concerned(rows, erased, orders)
    marked = rows.join(found.withColumn("_erased", F.lit(True)), found.columns, "left")
    return marked.withColumns({
        column: F.when(F.col("_erased"), F.lit(value)).otherwise(F.col(column))
        for column, value in IDENTIFYING[name].items()}).select(*rows.columns)


def erase_customers(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase every customer of whom any version has one of the requested ``customer_unique_id`` values.

    Only files with a row to change are written again.  Older publications are then removed; files that an earlier
    run has stored are beyond this one, and ``rows_left`` counts the rows in them that still identify someone.
    Returns (table_name, rows_total, rows_erased, rows_left).
    """
    spark, changed = store.spark, {}
    while True:
        number, version = store.latest(), store.new_version()
        earlier, orders = store.read(ERASED_CUSTOMERS), store.read("fact_orders")
        ids = store.read("dim_customer").join(requests, "customer_unique_id", "left_semi").select("customer_id")
        listed = store.write(ERASED_CUSTOMERS, (ids if earlier is None else ids.unionByName(earlier)).distinct(), version)
        erased = spark.read.parquet(listed)
        # All tables are named again, so that no older publication is needed for any of them.
        paths = {name: store.all_paths(name) if name.endswith("_changes") else store.current_paths(name)
                 for name in store.table_names()} | {ERASED_CUSTOMERS: [listed]}
        for name, (key, natural) in ROW_KEYS.items():
            stored = store.read(name)
            change = upsert(spark, paths[name], without_erased(stored, name, erased, orders),
                            [column for column in natural if column in stored.columns], key)
            changed[name] = change.updated
            if change.updated:
                paths[name] = [*change.kept, store.write(name, change.rows, version)]
        if store.commit(version, paths, after=number):
            break
    store.clean_up(keep=1)
    return union_all(
        store.read(name).agg(F.count("*").alias("rows_total")).select(
            F.lit(name).alias("table_name"), "rows_total", F.lit(changed[name]).cast("bigint").alias("rows_erased"),
            F.lit(_rows_left(store, name, erased, orders)).cast("bigint").alias("rows_left"))
        for name in ROW_KEYS)


def _rows_left(store: TableStore, name: str, erased: DataFrame, orders: DataFrame) -> int:
    """Rows in any stored file of the table that still hold a value that had to go."""
    files = [file for file in store.files(f"{store.root}/{name}") if file.endswith(".parquet")]
    rows = store.spark.read.parquet(*files)
    found = _concerned(rows, erased, orders)
    kept = [~F.col(column).eqNullSafe(F.lit(value)) for column, value in IDENTIFYING[name].items()]
    return rows.join(found, found.columns, "left_semi").where(F.array_contains(F.array(*kept), True)).count()
