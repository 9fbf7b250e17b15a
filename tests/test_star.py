"""Keys between published tables point where they should."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.plans import dimensions, facts, history, warehouse
from bazaar.plans.conform import LoadingMart
from bazaar.sources.store import TableStore
from tests.builder import customer, line, order, product, write_source
from tests.oracle import data_dir

SRC = "odd"


def test_product_category_keys(spark):
    src = data_dir(SRC)
    products = jobs.dim_product(spark, src)
    category = jobs.dim_category(spark, src)
    joined = products.join(category.select("category_key", F.col("product_category_name").alias("cat_name")),
                           "category_key", "left")
    assert joined.where(F.col("cat_name").isNull()).count() == 0
    names = {r.product_category_name for r in category.collect()}
    for r in joined.select("product_category_name", "cat_name").distinct().collect():
        expected = r.product_category_name if r.product_category_name in names else "unknown"
        assert r.cat_name == expected


def test_seller_location_keys(spark):
    src = data_dir(SRC)
    sellers = jobs.dim_seller(spark, src)
    geo = jobs.dim_geolocation(spark, src)
    joined = sellers.join(geo.select("geolocation_key", "zip_code_prefix"), "geolocation_key", "left")
    assert joined.where(F.col("zip_code_prefix") != F.col("location_zip")).count() == 0
    assert joined.where(F.col("zip_code_prefix").isNull()).count() == 0
    assert geo.where(F.col("zip_code_prefix") == "unknown").count() == 1


def test_partitioned_layouts_hold_every_row(spark):
    src = data_dir(SRC)
    counts = {(r.table_name, r.partition_value): r.row_count
              for r in jobs.write_partitioned_orders(spark, src).collect()}
    by_status = {r.order_status: r["count"] for r in jobs.fact_orders(spark, src).groupBy("order_status").count().collect()}
    assert {k[1]: v for k, v in counts.items() if k[0] == "fact_orders"} == by_status
    history = jobs.customer_scd2_batch(spark, src)
    flags = {str(r.is_current).lower(): r["count"] for r in history.groupBy("is_current").count().collect()}
    assert {k[1]: v for k, v in counts.items() if k[0] == "dim_customer"} == flags


def test_migration_is_repeatable(spark):
    first = sorted(map(tuple, jobs.migrate_snowflake_keys(spark, data_dir(SRC)).collect()))
    second = sorted(map(tuple, jobs.migrate_snowflake_keys(spark, data_dir(SRC)).collect()))
    assert first == second


def test_build_counts_equal_the_jobs(spark):
    src = data_dir(SRC)
    counts = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, src).collect()}
    assert len(counts) == 12
    for name in ("dim_customer", "fact_orders", "fact_order_items", "dim_geolocation"):
        assert counts[name] == getattr(jobs, name)(spark, src).count()


def test_migration_twice_on_one_store(spark):
    m = jobs.mart(spark, data_dir(SRC))
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    warehouse.publish_star(m, store)
    keys_before = {r.seller_id: r.seller_key for r in store.read("dim_seller").collect()}
    first = sorted(map(tuple, warehouse.migrate_snowflake_keys(m, store, "a").collect()))
    second = sorted(map(tuple, warehouse.migrate_snowflake_keys(m, store, "b").collect()))
    assert first == second
    assert store.read("dim_category").where(F.col("product_category_name") == "unknown").count() == 1
    assert {r.seller_id: r.seller_key for r in store.read("dim_seller").collect()} == keys_before


def test_clustered_facts_read_back_whole(spark):
    from bazaar.plans import facts
    from bazaar.sources.store import write_clustered

    m = jobs.mart(spark, data_dir(SRC))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    original = facts.fact_shipments(m)
    stored = write_clustered(original, "clustered_check_" + root.rsplit("-", 1)[-1].lower(),
                             root + "/t", "order_id", 4)
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)
    assert rows(stored.select(*original.columns)) == rows(original)


def test_csv_export_round_trip_of_the_star(spark):
    from bazaar.sources.csv import read_csv

    m = jobs.mart(spark, data_dir(SRC))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root + "/w")
    warehouse.publish_star(m, store)
    warehouse.export_csv(m, store, root + "/csv")
    for name in ("dim_date", "dim_customer", "dim_geolocation", "fact_reviews", "order_reviews", "customers"):
        source = store.read(name) if name.startswith(("dim_", "fact_")) else m.raw[name]
        back = read_csv(spark, f"{root}/csv/{name}", source.schema)
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0, name


def test_order_batches_merge_idempotently(spark):
    raw = jobs.mart(spark, data_dir(SRC)).raw
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = warehouse.load_order_batch(store, "b", raw["shop_orders"], raw["customers"])
    keys = sorted(map(tuple, first.select("order_id", "order_key").collect()))
    again = warehouse.load_order_batch(store, "b", raw["shop_orders"], raw["customers"])
    assert sorted(map(tuple, again.select("order_id", "order_key").collect())) == keys
    assert warehouse.merge_order_batch(first, raw["shop_orders"], raw["customers"]).count() == 0


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_next_delivery_adds_what_is_missing_and_keeps_keys(spark):
    seller = dict(seller_id="s1", seller_zip_code_prefix="01001", seller_city="city", seller_state="ST")
    first = {"customers": [customer("c1")], "products": [product("p1")], "sellers": [seller],
             "shop_orders": [order("o2", "c1")], "order_items": [line("o2", 1, "p1", 5)]}
    second = {"customers": [customer("c1"), customer("c0")], "products": [product("p0"), product("p1")],
              "sellers": [seller], "shop_orders": [order("o1", "c0"), order("o2", "c1")],
              "order_items": [line("o1", 1, "p0", 7), line("o2", 1, "p1", 5), line("o2", 2, "p0", 7)]}
    store = new_store(spark)
    marts = [jobs.mart(spark, write_source(spark, tables)) for tables in (first, second)]

    def load(mart, delivery):
        return {r.table_name: (r.rows_added, r.rows_total)
                for r in warehouse.load_delivery(mart, store, delivery).collect()}

    def keys(name):
        key, natural = warehouse.STAR_KEYS[name]
        return {tuple(r)[1:]: r[key] for r in store.read(name).select(key, *natural).collect()}

    assert load(marts[0], "monday")["fact_order_items"] == (1, 1)
    published = {name: keys(name) for name in warehouse.STAR_TABLES}
    added = load(marts[1], "tuesday")
    assert (added["dim_customer"], added["fact_orders"], added["fact_order_items"]) == ((1, 2), (1, 2), (2, 3))
    assert added["dim_seller"] == (0, 1)
    for name, before in published.items():
        after = keys(name)
        assert before.items() <= after.items() and len(set(after.values())) == len(after)
    folders = store.current_paths("fact_orders")
    for repeat in ("tuesday", "tuesday again"):
        assert {n for n, _ in load(marts[1], repeat).values()} == {0}
        assert store.current_paths("fact_orders") == folders


def test_changed_rows_take_new_values_in_place(spark):
    """An order delivered after it was loaded changes; its key and the files without changed rows stay."""
    seller = dict(seller_id="s1", seller_zip_code_prefix="01001", seller_city="city", seller_state="ST")
    days = [dt.datetime(2024, month, 5) for month in range(1, 9)]
    people = [customer(f"c{n}") for n in range(len(days))]
    fixed = {"customers": people, "products": [product("p1")], "sellers": [seller]}
    before = [order(f"o{n}", f"c{n}", "shipped" if n == 6 else "delivered", day, day) for n, day in enumerate(days)]
    # Delivered on a day that only the new order brings into the calendar.
    late = dt.datetime(2024, 9, 20)
    after = [*before[:6], order("o6", "c6", "delivered", days[6], late), before[7], order("o8", "c1", bought=late)]
    marts = [jobs.mart(spark, write_source(spark, {**fixed, "shop_orders": orders})) for orders in (before, after)]
    store = new_store(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warehouse.load_delivery(marts[0], store, "first")
        old = {r.order_id: r for r in store.read("fact_orders").collect()}
        files = set(store.read("fact_orders").inputFiles())
        growth = {r.table_name: tuple(r)[1:] for r in warehouse.load_delivery(marts[1], store, "second").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert growth["fact_orders"] == (1, 1, 9) and growth["dim_date"] == (1, 0, 9) and growth["dim_customer"] == (0, 0, 8)
    new = {r.order_id: r for r in store.read("fact_orders").collect()}
    assert len(files) > 2 and len(files - set(store.read("fact_orders").inputFiles())) == 1
    assert new.pop("o8").order_key == 9
    assert new["o6"].order_key == old["o6"].order_key and new["o6"].order_delivered_date == late.date()
    assert {k: v for k, v in new.items() if k != "o6"} == {k: v for k, v in old.items() if k != "o6"}


def test_star_with_broken_keys_is_not_published(spark, monkeypatch):
    build = dimensions.dim_seller
    monkeypatch.setattr(dimensions, "dim_seller", lambda mart, **lookups: build(mart, **lookups).limit(0))
    store = new_store(spark)
    with pytest.raises(warehouse.ValidationFailed):
        warehouse.publish_star(jobs.mart(spark, data_dir(SRC)), store)
    assert store.publications() is None


def test_orders_keep_the_address_at_purchase(spark):
    def move(seq, day, state, cid="c1"):
        return dict(customer_id=cid, customer_unique_id=cid, customer_city="city", customer_state=state, seq=seq,
                    effective_date=day)

    days = {"before_all": dt.datetime(2020, 1, 1), "first": dt.datetime(2023, 3, 31, 23), "moved": dt.datetime(2023, 4, 1),
            "last": dt.datetime(2024, 1, 1)}
    source = write_source(spark, {
        "customers": [customer("c1", state="AA")],
        "shop_orders": [order(oid, "c1", bought=day) for oid, day in days.items()] * 2
        + [order("new", "c2", bought=dt.datetime(2022, 1, 1)), order("nobody", "c3")],
        # Two moves on one day: the first of them was never in force.
        "customer_updates": [move(1, dt.date(2023, 4, 1), "BB"), move(2, dt.date(2023, 4, 1), "CC"),
                             move(3, dt.date(2023, 12, 1), "DD"), move(4, dt.date(2023, 1, 1), "EE", "c2")]})
    store, mart = new_store(spark), jobs.mart(spark, source)
    rows = history.orders_by_customer_version(mart, store).collect()
    assert {(r.order_id, r.version, r.customer_state, r.current_state) for r in rows} == {
        ("before_all", 1, "AA", "DD"), ("first", 1, "AA", "DD"), ("moved", 3, "CC", "DD"), ("last", 4, "DD", "DD"),
        ("new", 1, "EE", "EE")}
    assert len(rows) == 5 and len({r.customer_key for r in rows}) == 4
    again = history.orders_by_customer_version(mart, store).collect()
    assert {(r.order_id, r.customer_key) for r in again} == {(r.order_id, r.customer_key) for r in rows}


def test_delivered_read_opens_only_delivered_files(spark):
    src = data_dir(SRC)
    expected = {r.order_status: r["count"] for r in jobs.fact_orders(spark, src).groupBy("order_status").count().collect()}
    report = jobs.write_partitioned_orders_pruning(spark, src).collect()
    assert {r.order_status: r.stored_rows for r in report} == expected
    for r in report:
        opened = r.order_status == "delivered"
        assert (r.touched_files, r.touched_rows) == ((r.stored_files, r.stored_rows) if opened else (0, 0))


def test_backup_keeps_the_rows_it_copied(spark):
    store = new_store(spark)
    assert store.snapshot("numbers", "a") is None
    store.publish({"numbers": spark.range(3)})
    path = store.snapshot("numbers", "a")
    store.append("numbers", lambda published: spark.range(3, 5))
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    assert sorted(r.id for r in store.read("numbers").collect()) == [0, 1, 2, 3, 4]


def test_loads_shuffle_each_fact_row_once(spark):
    seller = dict(seller_id="s1", seller_zip_code_prefix="01001", seller_city="city", seller_state="ST")
    lines = [line("o1", 1, "p1", 5), line("o1", 2, "p1", 6), line("o1", 2, "p1", 6), line("o1", 3, "gone", 7),
             line("gone", 1, "p1", 8), line("o2", 1, "p1", 9)]
    raw = jobs.mart(spark, write_source(spark, {
        "customers": [customer("c1")], "products": [product("p1")], "sellers": [seller],
        "shop_orders": [order("o1", "c1"), order("o1", "c1"), order("o2", "gone")], "order_items": lines})).raw
    stored = facts.fact_orders(LoadingMart(raw))
    assert [r.order_id for r in stored.collect()] == ["o1"]
    for numbered in (True, False):
        items = facts.fact_order_items(LoadingMart(raw, numbered, stored))
        items = items if numbered else items.drop("order_item_key")
        assert sorted((r.order_id, r.order_item_id, int(r.price)) for r in items.collect()) == [("o1", 1, 5), ("o1", 2, 6)]
        final = items._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        shuffles = [at for at in final.splitlines() if " Exchange hashpartitioning" in at and "ReusedExchange" not in at]
        assert len(shuffles) == 1
