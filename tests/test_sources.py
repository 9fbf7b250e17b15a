"""Typed reads, CSV round trips and versioned publishing."""

import threading
import datetime as dt
import os
import tempfile
import uuid

import pytest
from concurrent.futures import ThreadPoolExecutor
from pyspark.sql import functions as F

from bazaar.operators.scd import scd2_current, scd2_history
from bazaar.schemas import ddl_schema
from bazaar.settings import new_work_dir
from bazaar.sources.csv import read_csv, write_csv
from bazaar.sources.raw import SchemaMismatch, read_raw
from bazaar.plans.warehouse import storage_report
from bazaar.sources.store import TableStore, write_clustered, write_partitioned
from tests.oracle import data_dir


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_raw_tables_read_with_declared_schema(spark):
    df = read_raw(spark, data_dir("sf0.001"), "order_items")
    assert df.schema["price"].dataType.simpleString() == "decimal(10,2)"


def test_schema_mismatch_fails(spark):
    folder = scratch()
    spark.createDataFrame([("a", 1.5)], "order_id string, price double").write.parquet(
        os.path.join(folder, "order_items.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, folder, "order_items")


def test_csv_round_trip_keeps_text(spark):
    # Made-up text with the awkward cases a CSV file must survive.
    rows = [("01001", "", None, ' a "quoted" \r\nline ', True, "12.30"),
            (None, "x", "", "  ", False, "-0.01"),
            ("00000", None, "ÉMOJI 😀 ação", "LINE1\nLINE2", None, None)]
    schema = ddl_schema("zip string, a string, b string, c string, flag boolean, money string")
    df = spark.createDataFrame(rows, schema).withColumn("money", F.col("money").cast("decimal(10,2)"))
    path = os.path.join(scratch(), "t")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_export_writes_t_and_f_and_padded_names(spark):
    df = spark.createDataFrame([("Sunday   ", True), ("Monday   ", False)], "day string, weekend boolean")
    path = os.path.join(scratch(), "d")
    write_csv(df.coalesce(1), path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "Sunday   ,t" in text and "Monday   ,f" in text


def test_malformed_csv_fails(spark):
    path = os.path.join(scratch(), "bad.csv")
    with open(path, "w") as fh:
        fh.write("order_id,order_item_id\nabc,notanumber\n")
    with pytest.raises(Exception):
        read_csv(spark, path, ddl_schema("order_id string, order_item_id int")).collect()


def test_store_publishes_together_and_skips_replayed_batches(spark):
    store = TableStore(spark, scratch())
    assert store.read("a") is None
    a1 = spark.createDataFrame([(1,)], "x int")
    store.publish({"a": a1, "b": a1}, batch="b1")
    assert store.batch_published("b1") and not store.batch_published("b2")
    # A write that was never committed is not visible.
    store.write("a", spark.createDataFrame([(9,)], "x int"), store.new_version())
    assert [r.x for r in store.read("a").collect()] == [1]
    store.publish({"a": spark.createDataFrame([(2,)], "x int")})
    assert [r.x for r in store.read("a").collect()] == [2]
    assert [r.x for r in store.read("b").collect()] == [1]


def test_published_tables_as_sql_views(spark):
    store = TableStore(spark, scratch())
    store.publish({"dim_a": spark.createDataFrame([(1,), (2,)], "x int")})
    assert store.register_views("mart_") == ["mart_dim_a"]
    assert spark.sql("SELECT SUM(x) AS s FROM mart_dim_a").first().s == 3


def test_stored_layouts_read_back_as_written(spark):
    history = scd2_history(spark.createDataFrame([("a", "01"), ("b", None)], "k string, zip string"), dt.date(2024, 1, 1))
    folder = new_work_dir(spark, "layouts")
    for column in ("is_current", "zip"):
        stored = write_partitioned(history, f"{folder}/{column}", column)
        assert stored.dtypes == history.dtypes
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, history.collect()))
        assert scd2_current(stored).count() == 2
    rows = spark.range(1000).repartition(7)
    clustered = write_clustered(rows, f"clustered_{uuid.uuid4().hex}", f"{folder}/clustered", "id", 4)
    assert clustered.count() == 1000 and len(clustered.inputFiles()) <= 4


def test_a_log_keeps_every_publication(spark):
    store = TableStore(spark, new_work_dir(spark, "log"))
    assert store.read_all("log") is None
    for number in (1, 2):
        store.publish({"log": spark.range(number)})
    assert store.read_all("log").count() == 3


def test_writers_at_the_same_time_lose_nothing(spark):
    """Each of four writers adds the next free numbers to one table."""
    store = TableStore(spark, scratch())
    together, ready = threading.Barrier(4), set()

    def write(writer):
        def rows(published):
            if writer not in ready:  # at first all derive their rows from the same state
                ready.add(writer)
                together.wait()
            taken = 0 if published is None else published.count()
            return spark.range(taken, taken + 5).selectExpr("id", f"{writer} AS writer")

        store.append("numbers", rows, batch=f"writer {writer}")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    found = store.read("numbers").collect()
    assert sorted(r.id for r in found) == list(range(20)) and {r.writer for r in found} == {0, 1, 2, 3}
    store.append("numbers", lambda published: published, batch="writer 1")
    assert store.read("numbers").count() == 20
    newest = store.latest()
    assert not store.commit("late", {"numbers": []}, after=newest - 1) and store.latest() == newest


def test_a_growing_table_stays_in_few_files_and_sheds_old_publications(spark):
    store = TableStore(spark, scratch())
    other = TableStore(spark, store.root)
    other.append("numbers", lambda _: spark.range(1).coalesce(1), batch="0")
    for number in range(1, 30):
        store.append("numbers", lambda _, n=number: spark.range(n, n + 1).coalesce(1), batch=str(number))
    reader = store.read("numbers")
    for _ in range(2):  # the second time changes nothing
        store.clean_up(keep=2)
        report = sorted(storage_report(store, "numbers", keep=2).collect())
        assert [(r.batch, r.row_count) for r in report] == [("28", 29), ("29", 30)]
        assert all(r.stored_files < 15 for r in report)
        # What another writer has stored is left alone: its folder with two files, and its publication.
        assert {r.unneeded_files for r in report} == {3}
    assert sorted(r.id for r in reader.collect()) == list(range(30))
    assert store.batch_published("3") and not store.batch_published("30")


def test_clean_up_keeps_single_files_of_older_folders(spark):
    store = TableStore(spark, scratch())
    store.publish({"t": spark.range(4).repartitionByRange(2, "id")})
    first, second = sorted(store.read("t").inputFiles())
    store.commit(store.new_version(), {"t": [second]})
    store.clean_up(keep=1)
    assert store.read("t").count() == 2 and first not in spark.read.parquet(store.root + "/t").inputFiles()
