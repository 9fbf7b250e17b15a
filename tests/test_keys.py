"""Surrogate keys and global positions: exact, repeatable and partition-independent."""

import math

import pandas as pd
from pyspark.sql import functions as F

from bazaar import jobs
from bazaar.operators.keys import append_keys, assign_keys, global_positions, top_fraction
from tests.oracle import data_dir


def _keys(df, key):
    return {r[0]: r[1] for r in df.collect()}


def test_keys_are_one_to_n_and_repeatable(spark):
    ids = spark.range(0, 5000).select(F.format_string("id%05d", "id").alias("nid"))
    a = _keys(assign_keys(ids.repartition(3), ["nid"], "k").select("nid", "k"), "k")
    b = _keys(assign_keys(ids.repartition(11).orderBy(F.rand(7)), ["nid"], "k").select("nid", "k"), "k")
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))


def test_small_bucket_count_still_exact(spark):
    ids = spark.range(0, 777).select(F.col("id").cast("string").alias("nid"))
    keys = _keys(assign_keys(ids, ["nid"], "k", buckets=3).select("nid", "k"), "k")
    assert sorted(keys.values()) == list(range(1, 778))


def test_append_keys_numbers_only_new_rows(spark):
    first = assign_keys(spark.createDataFrame([("a",), ("b",), ("c",)], "nid string"), ["nid"], "k")
    incoming = spark.createDataFrame([("b",), ("d",), ("e",), ("d",)], "nid string").distinct()
    added = _keys(append_keys(first, incoming, ["nid"], "k").select("nid", "k"), "k")
    assert set(added) == {"d", "e"}
    assert sorted(added.values()) == [4, 5]


def test_customer_keys_are_distinct_and_dense(spark):
    df = jobs.assign_surrogate_keys(spark, data_dir("odd"))
    rows = df.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert sorted(r.customer_key for r in rows) == list(range(1, len(rows) + 1))


def test_global_positions_follow_the_sort(spark):
    # Values with ties and NULLs, broken by the unique id.
    data = [(i, None if i % 17 == 0 else (i * 7919) % 101) for i in range(600)]
    df = spark.createDataFrame(data, "id int, v int").repartition(5)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.position for r in global_positions(df, order, "position").collect()}
    pdf = pd.DataFrame(data, columns=["id", "v"])
    pdf["null_first"] = pdf["v"].isna()
    want = pdf.sort_values(["null_first", "v", "id"], ascending=[False, False, True]).id.tolist()
    assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1])] == want


def test_top_fraction_is_first_tile(spark):
    for n in (1, 3, 10, 23, 101):
        df = spark.createDataFrame([(i, float(i % 7)) for i in range(n)], "id int, v double")
        kept = top_fraction(df, [F.col("v").desc(), F.col("id")], 10).collect()
        assert len(kept) == math.ceil(n / 10)
        best = sorted(((-(i % 7), i) for i in range(n)))[: math.ceil(n / 10)]
        assert sorted(r.id for r in kept) == sorted(i for _, i in best)


def test_fact_keys_distinct(spark):
    for name in ["fact_orders", "fact_order_items", "fact_payments", "fact_reviews", "fact_shipments",
                 "dim_customer", "dim_product", "dim_seller", "dim_geolocation", "dim_category"]:
        df = getattr(jobs, name)(spark, data_dir("odd"))
        key = [c for c in df.columns if c.endswith("_key")][0]
        stats = df.agg(F.count(key).alias("n"), F.count_distinct(key).alias("d"), F.count("*").alias("rows")).first()
        assert stats.n == stats.d == stats.rows, name


def test_keys_do_not_depend_on_partitioning_randomised(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(ids=st.sets(st.text(min_size=0, max_size=4), min_size=1, max_size=60),
           parts=st.integers(1, 7), buckets=st.sampled_from([1, 2, 5, 1 << 16]))
    def check(ids, parts, buckets):
        df = spark.createDataFrame([(i,) for i in sorted(ids)], "nid string")
        one = _keys(assign_keys(df.coalesce(1), ["nid"], "k", buckets=buckets).select("nid", "k"), "k")
        many = _keys(assign_keys(df.repartition(parts), ["nid"], "k", buckets=buckets).select("nid", "k"), "k")
        assert one == many
        assert sorted(one.values()) == list(range(1, len(ids) + 1))

    check()


def test_rows_are_shuffled_once_to_be_numbered(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("nid"), (F.col("id") % 7).alias("v"))
    keyed = assign_keys(rows.groupBy("nid").agg(F.first("v").alias("v")), ["nid"], "k")
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 2001))
    final = keyed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange [nid" in final
    # Without the key nothing is numbered.
    assert "Window" not in keyed.drop("k")._jdf.queryExecution().optimizedPlan().toString()
