"""Streams over landing folders that receive files in several steps, with restarts."""

import os
import tempfile

import pyarrow.parquet as pq

from bazaar import jobs
from bazaar.sources.raw import RawTables
from bazaar.sources.store import TableStore
from bazaar.streaming.customer_changes import stream_customer_changes
from bazaar.streaming.monthly_sales import stream_monthly_sales
from bazaar.streaming.order_ingest import ingest_order_lines
from tests.builder import D, customer, line, money, order, product, write_source
from tests.oracle import data_dir


def land(folder, table, source, parts, upto):
    """Split a raw table into ``parts`` files in file order and land the first ``upto``."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    if table == "customer_updates":
        rows = rows.sort_by("seq")
    step = -(-rows.num_rows // parts)
    for i in range(upto):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(rows.slice(i * step, step), path)
            # Streams take files in modification-time order: make arrival order explicit.
            stamp = 1_700_000_000 + i
            os.utime(path, (stamp, stamp))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_ingest_survives_restarts(spark):
    source = data_dir("odd")
    raw = RawTables(spark, source)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    args = (raw["customers"], raw["products"], raw["sellers"], f"{work}/fact", f"{work}/cp")
    land(landing, "order_items", source, 4, 2)   # lines first: their orders come later
    ingest_order_lines(spark, landing, *args, files_per_trigger=1)
    land(landing, "shop_orders", source, 3, 1)
    ingest_order_lines(spark, landing, *args, files_per_trigger=1)
    land(landing, "order_items", source, 4, 4)
    land(landing, "shop_orders", source, 3, 3)
    got = ingest_order_lines(spark, landing, *args, files_per_trigger=1)
    again = ingest_order_lines(spark, landing, *args, files_per_trigger=1)
    want = jobs.fact_order_items(spark, source).drop("order_item_key")
    assert sorted_rows(got) == sorted_rows(want)
    assert again.count() == got.count()


def test_customer_changes_independent_of_batches(spark):
    source = data_dir("odd")
    raw = RawTables(spark, source)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    land(landing, "customer_updates", source, 5, 2)
    stream_customer_changes(spark, landing, raw["customers"], f"{work}/store", f"{work}/cp", 1)
    land(landing, "customer_updates", source, 5, 5)
    got = stream_customer_changes(spark, landing, raw["customers"], f"{work}/store", f"{work}/cp", 2)
    want = jobs.customer_scd2_batch(spark, source)
    assert sorted_rows(got) == sorted_rows(want)


def test_monthly_sales_counts_late_rows(spark):
    source = data_dir("odd")
    raw = RawTables(spark, source)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    land(landing, "order_items", source, 3, 1)
    land(landing, "shop_orders", source, 3, 2)
    stream_monthly_sales(spark, landing, raw["customers"], raw["products"], raw["sellers"], work, 1)
    land(landing, "order_items", source, 3, 3)
    land(landing, "shop_orders", source, 3, 3)
    got = stream_monthly_sales(spark, landing, raw["customers"], raw["products"], raw["sellers"], work, 1)
    want = jobs.monthly_sales_by_region(spark, source)
    assert sorted_rows(got.select(*want.columns)) == sorted_rows(want)


def test_streams_read_tables_stored_as_folders(spark):
    source = write_source(spark, {
        "customers": [customer("c1")], "products": [product("p1")], "sellers": [dict(seller_id="s1")],
        "shop_orders": [order("o1", "c1")], "order_items": [line("o1", 1, "p1", 5), line("o2", 1, "p1", 7)],
        "customer_updates": [dict(customer_id="c2", customer_unique_id="u2", customer_city="city", customer_state="ST",
                                  seq=1, effective_date=D(2024, 2, 1))]})
    assert [(r.order_id, r.price) for r in jobs.stream_order_ingest(spark, source).collect()] == [("o1", money(5))]
    assert sorted_rows(jobs.stream_monthly_sales(spark, source)) == sorted_rows(jobs.monthly_sales_by_region(spark, source)) != []
    assert {r.customer_id for r in jobs.stream_customer_changes(spark, source).collect()} == {"c1", "c2"}


def test_ingest_without_a_loaded_line_is_empty(spark):
    assert jobs.stream_order_ingest(spark, write_source(spark, {"order_items": [line("o1", 1, "p1", 5)]})).count() == 0


def test_jobs_continue_from_a_fixed_store(spark):
    source = data_dir("odd")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.bazaar.store.dir", store)
    try:
        for job in (jobs.stream_order_ingest, jobs.stream_customer_changes, jobs.refresh_monthly_sales,
                    jobs.customer_second_delivery):
            first = sorted_rows(job(spark, source))
            assert first and sorted_rows(job(spark, source)) == first, job.__name__
    finally:
        spark.conf.unset("spark.bazaar.store.dir")
    versions = {name: TableStore(spark, f"{store}/{name}").publications().select("version").distinct().count()
                for name in ("aggregates", "customer-deliveries")}
    # The aggregate is refreshed by each run; both deliveries of changes were applied once.
    assert versions == {"aggregates": 2, "customer-deliveries": 2}
