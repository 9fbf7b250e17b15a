"""Warehouse build, publication and maintenance jobs.

``publish_star`` builds the twelve warehouse tables from one set of raw tables,
and ``load_delivery`` brings the published tables up to date.  Both check
the written rows and publish them together through a
:class:`~bazaar.sources.store.TableStore`, or not at all.  The other jobs export
tables as CSV, keep a stored aggregate fresh, lay facts out for key joins, load
orders incrementally and migrate dimensions to snowflaked lookups.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import quality as q
from bazaar.operators.keys import DIGEST, append_keys, assign_keys, key_digest
from bazaar.operators.upsert import upsert
from bazaar.plans import analytics, dimensions, facts, profiling
from bazaar.plans.conform import DELIVERED, UNKNOWN, LoadingMart, Mart, unique_rows
from bazaar.plans.erasure import ERASED_CUSTOMERS, without_erased
from bazaar.plans.history import customer_merge, customer_versions
from bazaar.schemas import BUILD_TABLES, raw_schema
from bazaar.sources.csv import read_csv, write_csv
from bazaar.sources.layout import candidates, write_by_keys
from bazaar.sources.store import PUBLICATIONS, TableStore, write_clustered, write_partitioned

# Surrogate key and natural key of each warehouse table.
STAR_KEYS = {
    "dim_customer": ("customer_key", ["customer_id"]),
    "dim_product": ("product_key", ["product_id"]),
    "dim_seller": ("seller_key", ["seller_id"]),
    "dim_date": ("date_key", ["full_date"]),
    "dim_geolocation": ("geolocation_key", ["zip_code_prefix"]),
    "dim_category": ("category_key", ["product_category_name"]),
    "dim_warehouse": ("warehouse_key", ["warehouse_id"]),
    "fact_orders": ("order_key", ["order_id"]),
    "fact_order_items": ("order_item_key", ["order_id", "order_item_id"]),
    "fact_payments": ("payment_key", ["order_id", "payment_sequential"]),
    "fact_reviews": ("review_key", ["review_id", "order_id"]),
    "fact_shipments": ("shipment_key", ["shipment_id"]),
}
STAR_TABLES = tuple(STAR_KEYS)

# Foreign keys of the star: (fact, column, dimension, column).
STAR_REFERENCES = (
    ("fact_orders", "customer_id", "dim_customer", "customer_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_product", "product_id"),
    ("fact_order_items", "seller_id", "dim_seller", "seller_id"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
    ("fact_reviews", "order_id", "fact_orders", "order_id"),
    ("fact_shipments", "order_id", "fact_orders", "order_id"),
    ("fact_shipments", "warehouse_id", "dim_warehouse", "warehouse_id"),
    ("dim_product", "category_key", "dim_category", "category_key"),
    ("dim_seller", "geolocation_key", "dim_geolocation", "geolocation_key"),
    *(("fact_orders", role, "dim_date", "full_date") for role in facts.ORDER_DATE_ROLES),
    ("fact_reviews", "review_creation_date", "dim_date", "full_date"),
)


class ValidationFailed(RuntimeError):
    """The stored star breaks a key rule; nothing was published."""


def star_violations(parts: dict[str, DataFrame], tables: dict[str, DataFrame],
                    kept: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, rule) of orphan references and repeated keys among the rows just written; empty if they are sound.

    ``parts`` holds these rows, ``tables`` the whole tables and ``kept`` what was stored before and stays.
    Rows stored before keep their parents, so they are only looked up, not checked again.
    """
    def keys(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*key_digest(*columns))

    orphans = [keys(parts[c].where(F.col(cc).isNotNull()), cc).distinct().join(keys(tables[p], pc).distinct(), DIGEST, "left_anti")
               .select(F.lit(c).alias("table_name"), F.lit(f"orphan {cc}").alias("rule"))
               for c, cc, p, pc in STAR_REFERENCES if c in parts]
    repeats = [keys(parts[name], *STAR_KEYS[name][1]).groupBy(*DIGEST).count().where("count > 1") for name in parts]
    repeats += [keys(parts[name], *STAR_KEYS[name][1]).join(keys(rows, *STAR_KEYS[name][1]), DIGEST, "left_semi")
                for name, rows in (kept or {}).items() if name in parts]
    names = [*parts, *[name for name in kept or {} if name in parts]]
    return q.union_all(orphans + [found.select(F.lit(name).alias("table_name"), F.lit("repeated key").alias("rule"))
                                  for name, found in zip(names, repeats)])


# Rows of these facts change for a while after they are loaded: orders are delivered, shipments arrive.
# Stored by date, later deliveries find them in few files.
CHANGING = {"fact_orders": "order_purchase_date", "fact_shipments": "ship_date"}
GROWTH = "table_name string, rows_added long, rows_updated long, rows_total long"


def _load_star(mart: Mart, store: TableStore, stored: dict[str, list[str]], batch: str | None,
               after: int | None = None) -> DataFrame | None:
    """Bring the ``stored`` tables up to date with the mart, check what was written and publish all tables together.

    Lookups come first, then the dimensions that point to them and the orders,
    then the facts that need the loaded orders, so nothing is derived twice.
    Returns (table_name, rows_added, rows_updated, rows_total), or None if ``after`` is no longer the newest publication.
    """
    spark, version = mart.spark, store.new_version()
    surrogates = [key for key, _ in STAR_KEYS.values()]
    tables, paths, parts, kept, growth = {}, {}, {}, {}, []
    erased = store.read(ERASED_CUSTOMERS)

    def load(name: str, derive: Callable[[], DataFrame]) -> None:
        key, natural = STAR_KEYS[name]
        rows = without_erased(derive(), name, erased, tables.get("fact_orders"))
        before, added, updated = stored.get(name) or [], None, 0
        if before:
            change = upsert(spark, before, rows, natural, key, surrogates)
            rows, before, added, updated = change.rows, change.kept, change.added, change.updated
            if before:
                kept[name] = spark.read.parquet(*before)
        if added != 0 or updated or before != (stored.get(name) or []):
            rows = rows.repartitionByRange(CHANGING[name]) if name in CHANGING else rows
            path = store.write(name, rows, version)
            parts[name] = spark.read.parquet(path)
            before = [*before, path]
        paths[name], tables[name] = before, spark.read.parquet(*before)
        total = tables[name].count()
        growth.append((name, total if added is None else added, updated, total))

    def add(rows: dict[str, Callable[[], DataFrame]]) -> None:
        # Independent tables: loaded as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(rows)) as pool:
            list(pool.map(load, rows.keys(), rows.values()))

    add({"dim_category": lambda: dimensions.dim_category(mart), "dim_geolocation": lambda: dimensions.dim_geolocation(mart)})
    add({"dim_customer": lambda: dimensions.dim_customer(mart),
         "dim_product": lambda: dimensions.dim_product(mart, category=tables["dim_category"]),
         "dim_seller": lambda: dimensions.dim_seller(mart, geolocation=tables["dim_geolocation"]),
         "dim_date": lambda: dimensions.dim_date(mart),
         "dim_warehouse": lambda: dimensions.dim_warehouse(mart),
         "fact_orders": lambda: facts.fact_orders(LoadingMart(mart.raw, not stored.get("fact_orders")))})

    def fact(name: str) -> Callable[[], DataFrame]:
        return lambda: getattr(facts, name)(LoadingMart(mart.raw, not stored.get(name), tables["fact_orders"]))

    add({name: fact(name) for name in ("fact_order_items", "fact_payments", "fact_reviews", "fact_shipments")})

    if parts and not star_violations(parts, tables, kept).isEmpty():
        raise ValidationFailed(f"star version {version} has orphan or repeated keys; not published")
    report = profiling.check_violations(mart.raw).unionByName(
        profiling.key_violations(mart.raw).select(
            "table_name", "column_name", (F.col("repeated_values") + F.col("null_rows")).alias("violations")))
    paths["load_report"] = [store.write("load_report", report, version)]
    return spark.createDataFrame(growth, GROWTH) if store.commit(version, paths, batch, after) else None


def publish_star(mart: Mart, store: TableStore) -> DataFrame:
    """Build the whole star, check its keys and publish it with a report on the raw load.

    Returns (table_name, row_count) of the published tables.
    """
    return _load_star(mart, store, {}, None).select("table_name", F.col("rows_total").alias("row_count"))


def load_delivery(mart: Mart, store: TableStore, delivery: str) -> DataFrame:
    """Bring the published star up to date with the next delivery of the raw tables.

    Rows whose natural key is new are added with keys above the published ones.  Rows that changed, such as
    orders delivered since, take their new values and keep their key.  Only files that hold
    a changed row are written again.  A delivery that was published before is not read again.
    Returns (table_name, rows_added, rows_updated, rows_total).
    """
    while not store.batch_published(delivery):
        newest = store.latest()
        stored = {name: store.current_paths(name) for name in STAR_TABLES}
        growth = _load_star(mart, store, stored, delivery, newest)
        if growth is not None:  # else another delivery came first, and this one starts from its result
            return growth
    return mart.spark.createDataFrame([(name, 0, 0, store.read(name).count()) for name in STAR_TABLES], GROWTH)


# -- exports ------------------------------------------------------------------
def export_csv(mart: Mart, store: TableStore, out_dir: str) -> DataFrame:
    """Write the raw tables and the published star as headed CSV folders.

    Returns (table_name, row_count) of the rows read back from each folder.
    """
    tables = {name: mart.raw[name] for name in BUILD_TABLES}
    for name in STAR_TABLES:
        tables[name] = store.read(name)

    def export(name: str) -> DataFrame:
        write_csv(tables[name], f"{out_dir}/{name}")
        return read_csv(mart.spark, f"{out_dir}/{name}", tables[name].schema)

    # Independent tables: written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = dict(zip(tables, pool.map(export, tables)))
    return q.row_counts(counts)


def load_staging_csv(spark, csv_dir: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Load each ``<csv_dir>/<table>`` CSV with its declared schema and compare it with
    ``sources[table]``: (table_name, row_count, differing_rows)."""
    out = []
    for name, source in sources.items():
        loaded = read_csv(spark, f"{csv_dir}/{name}", raw_schema(name))
        differing = loaded.exceptAll(source).unionByName(source.exceptAll(loaded))
        out.append(loaded.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count",
                           F.lit(differing.count()).cast("bigint").alias("differing_rows")))
    return q.union_all(out)


# -- stored aggregate ----------------------------------------------------------
def refresh_monthly_sales(mart: Mart, store: TableStore) -> DataFrame:
    """Recompute monthly sales by region in full and publish it as a new version."""
    result = analytics.monthly_sales_by_region(mart)
    store.publish({"monthly_sales_by_region": result})
    return store.read("monthly_sales_by_region")


# -- physical layout ------------------------------------------------------------
def write_clustered_facts(mart: Mart, root: str, buckets: int, suffix: str) -> DataFrame:
    """Store the line and shipment facts bucketed and sorted by order id."""
    stored = {
        "fact_order_items": write_clustered(facts.fact_order_items(mart), f"fact_order_items_{suffix}",
                                            f"{root}/fact_order_items", "order_id", buckets),
        "fact_shipments": write_clustered(facts.fact_shipments(mart), f"fact_shipments_{suffix}",
                                          f"{root}/fact_shipments", "order_id", buckets),
    }
    return q.row_counts(stored)


def delivered_read_report(mart: Mart, root: str) -> DataFrame:
    """Which stored files a delivered-only read of the order fact opens.

    Orders are stored by status.  A filter on the status picks folders and is not
    applied to rows again, so the rows of the delivered-only read name every file it
    opened.  Returns (order_status, stored_rows, stored_files, touched_files, touched_rows).
    """
    orders = write_partitioned(facts.fact_orders(mart), f"{root}/fact_orders", "order_status")
    file = F.col("_metadata.file_path").alias("file")
    stored = orders.select("order_status", file).groupBy("order_status", "file").agg(
        F.count(F.lit(1)).alias("rows"))
    opened = orders.where(F.col("order_status") == DELIVERED).select(file).distinct().withColumn("opened", F.lit(True))
    return stored.join(opened, "file", "left").groupBy("order_status").agg(
        F.sum("rows").alias("stored_rows"), F.count(F.lit(1)).alias("stored_files"),
        F.count("opened").alias("touched_files"),
        F.coalesce(F.sum(F.when(F.col("opened"), F.col("rows"))), F.lit(0)).alias("touched_rows"))


# Foreign keys by which each fact is looked up.
LOOKUP_KEYS = {
    "fact_orders": ("customer_id", *facts.ORDER_DATE_ROLES),
    "fact_order_items": ("order_id", "product_id", "seller_id"),
    "fact_payments": ("order_id",),
    "fact_reviews": ("order_id", "review_creation_date"),
    "fact_shipments": ("order_id", "warehouse_id"),
}


def fact_key_lookups(mart: Mart, root: str) -> DataFrame:
    """Store the five facts for lookups by any foreign key, and look up the smallest value of each.

    The rows of a lookup name every file that it opened, before they are compared with the value.
    Returns (table_name, key_column, rows_found, stored_files, touched_files).
    """
    def store(name: str, source: Mart) -> DataFrame:
        return write_by_keys(getattr(facts, name)(source), f"{root}/{name}", LOOKUP_KEYS[name])

    # The other facts take the loaded orders from the stored ones, so these are derived once.
    stored = {"fact_orders": store("fact_orders", mart)}
    loaded, others = LoadingMart(mart.raw, orders=stored["fact_orders"]), [name for name in LOOKUP_KEYS if name not in stored]
    with ThreadPoolExecutor(max_workers=len(others)) as pool:
        stored |= zip(others, pool.map(lambda name: store(name, loaded), others))
    lookups = []
    for name, keys in LOOKUP_KEYS.items():
        smallest = stored[name].agg(*[F.min(key).alias(key) for key in keys]).first()
        files = len(stored[name].inputFiles())
        for key in keys:
            opened = candidates(stored[name], keys, key, smallest[key])
            lookups.append(opened.select(key, F.col("_metadata.file_path").alias("file")).agg(
                F.count_if(F.col(key) == F.lit(smallest[key])).alias("rows_found"),
                F.count_distinct("file").alias("touched_files")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows_found",
                F.lit(files).cast("bigint").alias("stored_files"), "touched_files"))
    return q.union_all(lookups)


def write_partitioned_tables(mart: Mart, root: str) -> DataFrame:
    """Store orders by status and customer history by current flag; count each partition."""
    orders = write_partitioned(facts.fact_orders(mart), f"{root}/fact_orders", "order_status")
    people = write_partitioned(customer_versions(customer_merge(mart).history), f"{root}/dim_customer",
                               "is_current")
    return (orders.groupBy(F.col("order_status").cast("string").alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("fact_orders").alias("table_name"), "*")
            .unionByName(people.groupBy(F.lower(F.col("is_current").cast("string")).alias("partition_value"))
                         .agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("dim_customer").alias("table_name"), "*")))


# -- incremental loads ------------------------------------------------------------
ORDER_LOAD_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")


def merge_order_batch(loaded: DataFrame | None, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of ``batch`` not yet loaded, keyed from the current maximum.

    Only orders of known customers load; exact repeats count once; an order id
    already loaded is left as it is.  Returns the rows to append.
    """
    fresh = (unique_rows(batch, "shop_orders")
             .join(unique_rows(customers, "customers").select("customer_id"), "customer_id", "left_semi")
             .select(*ORDER_LOAD_COLUMNS))
    if loaded is None:
        return assign_keys(fresh, ["order_id"], "order_key")
    return append_keys(loaded, fresh, ["order_id"], "order_key")


def load_order_batch(store: TableStore, batch_name: str, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Append a batch to the published order table; a batch already published is skipped.

    Several loads may run at once: each adds the orders that are not yet published when it gets its turn.
    """
    store.append("orders_loaded", lambda loaded: merge_order_batch(loaded, batch, customers).select(
        "order_key", *ORDER_LOAD_COLUMNS), batch=batch_name)
    return store.read("orders_loaded").select(*ORDER_LOAD_COLUMNS, "order_key")


def storage_report(store: TableStore, name: str, keep: int) -> DataFrame:
    """What the newest ``keep`` publications of a table hold, and how many of its stored files none of them needs.

    Returns (batch, row_count, stored_files, unneeded_files).
    """
    kept = [row for row in store.kept_publications(keep) if row.table_name == name]
    parts = {}
    for row in kept:
        parts.setdefault((row.number, row.batch), []).append(row.path)
    publications = {f"{number:012d}.json" for number, _ in parts}
    unneeded = len(store.unneeded_files(f"{store.root}/{name}", kept)) + sum(
        path.rsplit("/", 1)[-1] not in publications for path in store.files(f"{store.root}/{PUBLICATIONS}"))
    tables = {batch: store.spark.read.parquet(*paths) for (_, batch), paths in parts.items()}
    return q.union_all(
        table.agg(F.count("*").alias("row_count")).select(
            F.lit(batch).alias("batch"), "row_count", F.lit(len(table.inputFiles())).cast("bigint").alias("stored_files"),
            F.lit(unneeded).cast("bigint").alias("unneeded_files"))
        for batch, table in tables.items())


# -- snowflake migration ------------------------------------------------------------
def migrate_snowflake_keys(mart: Mart, store: TableStore, backup_suffix: str) -> DataFrame:
    """Give products a category key and sellers a location key, with unknown members.

    Before the rebuild the current seller dimension is copied aside.  Key
    columns are added as NULL, filled by exact lookup and otherwise pointed to
    the unknown member, which is added to its dimension only if absent.
    Published keys of products and sellers are kept.  Returns the coverage:
    (dimension, total_rows, matched_rows, unknown_rows).
    """
    products = store.read("dim_product")
    if products is None:
        products = dimensions.dim_product(mart).drop("category_key")
    sellers = store.read("dim_seller")
    if sellers is None:
        sellers = dimensions.dim_seller(mart).drop("geolocation_key", "location_zip")
    category = store.read("dim_category")
    if category is None:
        category = dimensions.dim_category(mart)
    geolocation = store.read("dim_geolocation")
    if geolocation is None:
        geolocation = dimensions.dim_geolocation(mart)
    category = ensure_unknown_member(category, "product_category_name", "category_key",
                                     {"product_category_name": UNKNOWN, "product_category_name_english": UNKNOWN})
    geolocation = ensure_unknown_member(geolocation, "zip_code_prefix", "geolocation_key",
                                        {"zip_code_prefix": UNKNOWN, "latitude": 0, "longitude": 0,
                                         "city": UNKNOWN, "state": UNKNOWN})
    store.snapshot("dim_seller", backup_suffix)
    # The key columns start empty and are then filled from the lookups.
    products = products.drop("category_key")
    sellers = sellers.drop("geolocation_key", "location_zip")
    products = dimensions.lookup_key(products, category, "product_category_name",
                                     "product_category_name", "category_key", UNKNOWN)
    sellers = dimensions.lookup_key(sellers, geolocation, "seller_zip_code_prefix",
                                    "zip_code_prefix", "geolocation_key", UNKNOWN)
    store.publish({"dim_product": products, "dim_seller": sellers, "dim_category": category,
                   "dim_geolocation": geolocation})
    unknown_category = category.where(F.col("product_category_name") == UNKNOWN).agg(F.min("category_key"))
    unknown_location = geolocation.where(F.col("zip_code_prefix") == UNKNOWN).agg(F.min("geolocation_key"))
    return coverage(store.read("dim_product"), "dim_product", "category_key", unknown_category.first()[0]) \
        .unionByName(coverage(store.read("dim_seller"), "dim_seller", "geolocation_key",
                              unknown_location.first()[0]))


def ensure_unknown_member(dim: DataFrame, natural: str, key: str, row: dict) -> DataFrame:
    """Add the 'unknown' row with key max + 1 unless the dimension already has it."""
    if dim.where(F.col(natural) == UNKNOWN).limit(1).count() > 0:
        return dim
    next_key = (dim.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] or 0) + 1
    member = dim.limit(0).unionByName(
        dim.sparkSession.range(1).select(*[
            (F.lit(next_key) if c == key else F.lit(row.get(c))).cast(dim.schema[c].dataType).alias(c)
            for c in dim.columns]))
    return dim.unionByName(member)


def coverage(dim: DataFrame, name: str, key: str, unknown_key) -> DataFrame:
    unknown = F.col(key) == F.lit(unknown_key)
    return dim.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(~unknown).alias("matched_rows"),
                   F.count_if(unknown).alias("unknown_rows")) \
        .select(F.lit(name).alias("dimension"), "total_rows", "matched_rows", "unknown_rows")


MIGRATE_SNOWFLAKE_KEYS_SQL = """
WITH p AS (SELECT DISTINCT product_id, COALESCE(product_category_name, 'unknown') AS c FROM products),
t AS (SELECT DISTINCT product_category_name FROM category_translation WHERE product_category_name <> 'unknown'),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix AS z FROM sellers)
SELECT 'dim_product' AS dimension, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE c IN (SELECT * FROM t)) AS matched_rows,
       COUNT(*) FILTER (WHERE c NOT IN (SELECT * FROM t)) AS unknown_rows FROM p
UNION ALL
SELECT 'dim_seller', COUNT(*),
       COUNT(*) FILTER (WHERE z IN (SELECT geolocation_zip_code_prefix FROM geolocation)),
       COUNT(*) FILTER (WHERE z NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)) FROM s
"""



# -- SQL statements of the same counts, for testing ------------------------------
def _star_count_sql(names) -> str:
    from bazaar.plans import dimensions as d
    from bazaar.plans import facts as f
    sql = {
        "dim_customer": d.DIM_CUSTOMER_SQL, "dim_product": d.DIM_PRODUCT_SQL, "dim_seller": d.DIM_SELLER_SQL,
        "dim_date": d.DIM_DATE_SQL, "dim_geolocation": d.DIM_GEOLOCATION_SQL, "dim_category": d.DIM_CATEGORY_SQL,
        "dim_warehouse": d.DIM_WAREHOUSE_SQL, "fact_orders": f.FACT_ORDERS_SQL,
        "fact_order_items": f.FACT_ORDER_ITEMS_SQL, "fact_payments": f.FACT_PAYMENTS_SQL,
        "fact_reviews": f.FACT_REVIEWS_SQL, "fact_shipments": f.FACT_SHIPMENTS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM ({sql[n]})" for n in names)


WAREHOUSE_BUILD_SQL = _star_count_sql(STAR_TABLES)

EXPORT_WAREHOUSE_CSV_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in BUILD_TABLES]
    + [WAREHOUSE_BUILD_SQL])

REFRESH_MONTHLY_SALES_SQL = analytics.MONTHLY_SALES_BY_REGION_SQL

WRITE_CLUSTERED_FACTS_SQL = _star_count_sql(("fact_order_items", "fact_shipments"))
