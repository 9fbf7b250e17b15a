"""Queries with approximate or open results, checked against exact brute-force versions."""

import itertools
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from bazaar import jobs
from tests.oracle import data_dir, duckdb_rows
from bazaar.plans.sql_parts import with_loaded


def test_approx_buyers_within_five_percent(spark):
    src = data_dir("sf0.01")
    exact_sql = with_loaded("""
      SELECT CAST(year(order_purchase_timestamp) AS INTEGER) y, CAST(month(order_purchase_timestamp) AS INTEGER) m,
             customer_state, COUNT(DISTINCT customer_unique_id) n
      FROM lo WHERE order_status = 'delivered' GROUP BY ALL""")
    _, exact = duckdb_rows(exact_sql, src)
    got = {(r.year, r.month, r.customer_state): r.buyers_estimate
           for r in jobs.approx_monthly_buyers(spark, src).collect()}
    assert set(got) == {(y, m, s) for y, m, s, _ in exact}
    for y, m, s, n in exact:
        assert abs(got[(y, m, s)] - n) <= 0.05 * n


def test_approx_transit_quantiles_rank_error(spark):
    src = data_dir("sf0.01")
    sql = with_loaded("""
      SELECT lower(trim(s.carrier)) c, (epoch_us(s.delivery_date) - epoch_us(s.ship_date)) / 1e6 v
      FROM s JOIN o USING (order_id) WHERE o.order_status = 'delivered' AND s.delivery_date IS NOT NULL""")
    _, rows = duckdb_rows(sql, src)
    values = {}
    for c, v in rows:
        values.setdefault(c, []).append(v)
    for r in jobs.approx_transit_quantiles(spark, src).collect():
        vals = sorted(values[r.carrier])
        assert r.shipments == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            lo, hi = vals.index(got), len(vals) - 1 - vals[::-1].index(got)
            target = q * len(vals)
            assert min(abs(lo - target), abs(hi + 1 - target)) <= 0.01 * len(vals) + 1


def _baskets(src):
    sql = with_loaded("SELECT DISTINCT order_id, product_id FROM lo WHERE order_status = 'delivered'")
    _, rows = duckdb_rows(sql, src)
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    return list(baskets.values())


def test_frequent_itemsets_match_brute_force(spark):
    src = data_dir("sf0.01")
    counts = Counter()
    for basket in _baskets(src):
        items = sorted(basket)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    want = {c: n for c, n in counts.items() if n >= 6}
    got = {tuple(r["items"]): r["support"] for r in jobs.frequent_itemsets(spark, src).collect()}
    assert got == want
    for items in got:
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert got[sub] >= got[items]


def test_segments_cover_every_buyer(spark):
    src = data_dir("odd")
    seg = jobs.customer_segments(spark, src)
    people = jobs.mart(spark, src).lines.where(F.col("order_status") == "delivered") \
        .select("customer_unique_id").distinct().count()
    assert seg.count() == people
    assert seg.where((F.col("r_score") < 1) | (F.col("r_score") > 5)).count() == 0


def test_dashboard_slice_is_consistent_with_filters(spark):
    src = data_dir("sf0.01")
    sliced = jobs.dashboard_slice(spark, src)
    total = sliced.where(F.col("dataset") == "category_revenue").agg(F.sum("amount")).first()[0]
    con = duckdb.connect()
    sql = with_loaded("SELECT SUM(price) FROM lo WHERE order_status = 'delivered' "
                      "AND year(order_purchase_timestamp) = 2023")
    _, rows = duckdb_rows(sql, src)
    assert float(total) == float(rows[0][0])
    con.close()
