"""Type 2 merge against a plain sequential model of the rules, on built and given rows."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from bazaar import jobs
from bazaar.operators.scd import scd2_as_of, scd2_history, scd2_merge
from tests.oracle import data_dir

D = dt.date


def sequential(start_rows, changes, tracked, attrs, null_safe=True):
    """Reference model: walk each key's changes in seq order, one at a time."""
    versions = {}
    for r in start_rows:
        versions[r["k"]] = [dict(r, version=1, start=D(2021, 9, 1), end=None)]
    outcomes = {}
    seen = set()
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        if c["k"] is None:
            outcomes[c["seq"]] = "rejected"
            continue
        hist = versions.get(c["k"])
        if not hist:
            versions[c["k"]] = [dict({a: c.get(a) for a in attrs}, k=c["k"], version=1, start=c["eff"], end=None)]
            outcomes[c["seq"]] = "new"
            continue
        cur = hist[-1]
        if c["eff"] < cur["start"]:
            outcomes[c["seq"]] = "rejected"
            continue
        same = all(cur[t] == c[t] and (null_safe or cur[t] is not None) for t in tracked)
        if same:
            outcomes[c["seq"]] = "unchanged"
            continue
        cur["end"] = c["eff"]
        new = {a: (c[a] if a in c else cur[a]) for a in attrs}
        hist.append(dict(new, k=c["k"], version=cur["version"] + 1, start=c["eff"], end=None))
        outcomes[c["seq"]] = "changed"
    rows = sorted((v["k"], v["version"], *[v[a] for a in attrs], v["start"], v["end"], v is h[-1])
                  for h in versions.values() for v in h)
    return rows, outcomes


def run_merge(spark, start_rows, changes, tracked, attrs, null_safe=True):
    start = spark.createDataFrame([tuple(r[a] for a in ["k", *attrs]) for r in start_rows],
                                  "k string, " + ", ".join(f"{a} string" for a in attrs))
    history = scd2_history(start, D(2021, 9, 1))
    delta_attrs = [a for a in attrs if any(a in c for c in changes)]
    delta = spark.createDataFrame(
        [(c["k"], *[c.get(a) for a in delta_attrs], c["seq"], c["eff"]) for c in changes],
        "k string, " + "".join(f"{a} string, " for a in delta_attrs) + "seq bigint, eff date")
    result = scd2_merge(history, delta, "k", tracked, effective="eff", null_safe=null_safe)
    rows = sorted(tuple(r) for r in result.history.select(
        "k", "version", *attrs, "effective_start_date", "effective_end_date", "is_current").collect())
    outcomes = {r.seq: r.outcome for r in result.outcomes.collect()}
    return rows, outcomes, result


# Made-up customers and changes covering each rule.
START = [dict(k="c1", city="A", state="X", uid="u1"), dict(k="c2", city=None, state="Y", uid="u2"),
         dict(k="c3", city="B", state="Z", uid="u3")]
CHANGES = [
    dict(k="c1", city="B", state="X", uid="u1", seq=1, eff=D(2024, 1, 5)),   # move
    dict(k="c1", city="B", state="X", uid="u9", seq=2, eff=D(2024, 1, 6)),   # unique id only
    dict(k="c1", city="A", state="X", uid="u1", seq=3, eff=D(2024, 1, 6)),   # back, same day
    dict(k="c1", city="C", state="X", uid="u1", seq=4, eff=D(2024, 1, 1)),   # dated before start
    dict(k="c2", city=None, state="Y", uid="u2", seq=5, eff=D(2024, 2, 1)),  # NULL equals NULL
    dict(k="c4", city="D", state="W", uid="u4", seq=6, eff=D(2024, 3, 1)),   # new customer
    dict(k="c4", city="d", state="W", uid="u4", seq=7, eff=D(2024, 3, 2)),   # case only
    dict(k="c4", city="d", state="W", uid="u4", seq=7, eff=D(2024, 3, 2)),   # exact repeat
    dict(k=None, city="E", state="V", uid="u5", seq=8, eff=D(2024, 3, 3)),   # no key
    dict(k="c3", city="B ", state="Z", uid="u3", seq=9, eff=D(2021, 9, 1)),  # trailing space, start day
]
ATTRS = ["city", "state", "uid"]


@pytest.mark.parametrize("null_safe", [True, False])
def test_merge_matches_sequential_model(spark, null_safe):
    rows, outcomes, _ = run_merge(spark, START, CHANGES, ["city", "state"], ATTRS, null_safe)
    want_rows, want_outcomes = sequential(START, CHANGES, ["city", "state"], ATTRS, null_safe)
    assert rows == want_rows
    assert outcomes == want_outcomes


@pytest.mark.parametrize("null_safe", [True, False])
def test_a_key_spread_over_many_partitions(spark, null_safe):
    """One key holds most changes, many dated before the version current by then."""
    rng = random.Random(12)
    changes = [dict(k="hot" if rng.random() < 0.7 else f"c{rng.randrange(9)}", city=rng.choice("AB") if rng.random() < 0.9 else None,
                    state="X", uid="u", seq=seq, eff=D(2022, 1, 1) + dt.timedelta(seq // 4 + rng.randrange(40)))
               for seq in range(2500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows, outcomes, _ = run_merge(spark, START, changes, ["city", "state"], ATTRS, null_safe)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (rows, outcomes) == sequential(START, changes, ["city", "state"], ATTRS, null_safe)
    assert sum(outcome == "rejected" for outcome in outcomes.values()) > 500


def test_merge_rules_on_built_rows(spark):
    rows, outcomes, _ = run_merge(spark, START, CHANGES, ["city", "state"], ATTRS)
    assert outcomes[2] == "unchanged" and outcomes[4] == "rejected" and outcomes[5] == "unchanged"
    assert outcomes[6] == "new" and outcomes[7] == "changed" and outcomes[8] == "rejected"
    c1 = [r for r in rows if r[0] == "c1"]
    assert [r[1] for r in c1] == [1, 2, 3]
    # (k, version, city, state, uid, start, end, current)
    assert (c1[1][5], c1[1][6]) == (D(2024, 1, 5), D(2024, 1, 6))
    assert (c1[2][2], c1[2][5], c1[2][6]) == ("A", D(2024, 1, 6), None)
    assert [r[-1] for r in c1] == [False, False, True]


def test_carry_forward_of_missing_attributes(spark):
    start = [dict(k="p1", cat="a", w="10", size="7")]
    changes = [dict(k="p1", cat="a", w="20", seq=1, eff=D(2024, 9, 1))]
    rows, _, _ = run_merge(spark, start, changes, ["cat", "w"], ["cat", "w", "size"])
    assert rows[-1][1:5] == (2, "a", "20", "7")


def test_replaying_a_batch_adds_no_versions(spark):
    _, _, first = run_merge(spark, START, CHANGES, ["city", "state"], ATTRS)
    delta = spark.createDataFrame(
        [(c["k"], c["city"], c["state"], c["uid"], c["seq"], c["eff"]) for c in CHANGES],
        "k string, city string, state string, uid string, seq bigint, eff date")
    again = scd2_merge(first.history, delta, "k", ["city", "state"], effective="eff", applied=first.outcomes)
    assert sorted(map(tuple, again.history.collect())) == sorted(map(tuple, first.history.collect()))
    assert again.outcomes.count() == 0


def test_every_change_of_later_batches_gets_an_outcome(spark):
    big = 2 ** 53
    first = [dict(k="c1", city="B", state="X", uid="u1", seq=big + 3, eff=D(2024, 1, 5))]
    later = [("c1", "C", "X", "u1", big + 4, D(2024, 1, 6)), ("c1", "D", "X", "u1", 1, D(2024, 1, 7)),
             ("c1", "E", "X", "u1", 2, D(2024, 1, 1)), ("c9", "F", "X", "u1", big + 3, D(2024, 1, 1))]
    _, _, result = run_merge(spark, START, first, ["city", "state"], ATTRS)
    delta = spark.createDataFrame(later, "k string, city string, state string, uid string, seq bigint, eff date")
    again = scd2_merge(result.history, delta, "k", ["city", "state"], effective="eff")
    found = {(r.k, r.seq): (r.outcome, r.version) for r in again.outcomes.collect()}
    assert found == {("c1", 1): ("changed", 3), ("c1", 2): ("rejected", 3), ("c1", big + 4): ("rejected", 3),
                     ("c9", big + 3): ("new", 1)}


def _given(scale):
    src = data_dir(scale)
    people = pq.read_table(f"{src}/customers.parquet").to_pylist()
    updates = pq.read_table(f"{src}/customer_updates.parquet").to_pylist()
    start = {p["customer_id"]: dict(k=p["customer_id"], city=p["customer_city"], state=p["customer_state"],
                                    uid=p["customer_unique_id"]) for p in people}
    changes = [dict(k=u["customer_id"], city=u["customer_city"], state=u["customer_state"],
                    uid=u["customer_unique_id"], seq=u["seq"], eff=u["effective_date"]) for u in updates]
    return list(start.values()), changes


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_customer_feed_matches_sequential_model(spark, scale):
    start, changes = _given(scale)
    want_rows, want_outcomes = sequential(start, changes, ["city", "state"], ["uid", "city", "state"])
    got = jobs.customer_scd2_batch(spark, data_dir(scale)).collect()
    rows = sorted((r.customer_id, r.version, r.customer_unique_id, r.customer_city, r.customer_state,
                   r.effective_start_date, r.effective_end_date, r.is_current) for r in got)
    assert rows == want_rows
    report = {r.seq: r.outcome for r in jobs.customer_change_report(spark, data_dir(scale)).collect()}
    assert report == want_outcomes


def test_current_and_as_of(spark):
    src = data_dir("odd")
    history = jobs.customer_scd2_batch(spark, src)
    current = {r.customer_id: r for r in jobs.current_customers(spark, src).collect()}
    assert len(current) == history.select("customer_id").distinct().count()
    as_of = {r.customer_id: r for r in jobs.customers_as_of(spark, src).collect()}
    day = D(2024, 6, 1)
    for r in history.collect():
        valid = r.effective_start_date <= day and (r.effective_end_date is None or day < r.effective_end_date)
        if valid:
            assert r.customer_id in as_of
    brute = scd2_as_of(history.withColumnRenamed("customer_id", "k"), "k", day).count()
    assert brute == len(as_of)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_current_and_as_of_match_the_model(spark, scale):
    start, changes = _given(scale)
    rows, _ = sequential(start, changes, ["city", "state"], ["uid", "city", "state"])
    want_current = sorted((k, uid, city, state, s) for k, v, uid, city, state, s, e, cur in rows if cur)
    got_current = sorted(tuple(r) for r in jobs.current_customers(spark, data_dir(scale)).collect())
    assert got_current == want_current
    day = D(2024, 6, 1)
    best = {}
    for k, v, uid, city, state, s, e, cur in rows:
        if s <= day and (e is None or day < e) and (k not in best or v > best[k][0]):
            best[k] = (v, uid, city, state)
    want_as_of = sorted((k, uid, city, state) for k, (v, uid, city, state) in best.items())
    got_as_of = sorted(tuple(r) for r in jobs.customers_as_of(spark, data_dir(scale)).collect())
    assert got_as_of == want_as_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_two_deliveries_match_a_plain_loop(spark, scale):
    start, first = _given(scale)
    rows = pq.read_table(f"{data_dir(scale)}/customer_corrections.parquet").to_pylist()
    second = [dict(k=u["customer_id"], city=u["customer_city"], state=u["customer_state"], seq=u["seq"],
                   eff=u["effective_date"]) for u in rows]
    current = {s["k"]: (D(2021, 9, 1), s["city"], s["state"], 1) for s in start}
    expected = {}
    for delivery, changes in ((1, first), (2, second)):
        for c in sorted({c["seq"]: c for c in changes}.values(), key=lambda c: c["seq"]):
            day, city, state, version = current.get(c["k"], (None, None, None, 0))
            if version and c["eff"] < day:
                outcome = "rejected"
            elif version and (city, state) == (c["city"], c["state"]):
                outcome = "unchanged"
            else:
                outcome, version = ("changed" if version else "new"), version + 1
                current[c["k"]] = (c["eff"], c["city"], c["state"], version)
            expected[delivery, c["seq"]] = (c["k"], outcome, version)
    found = jobs.customer_second_delivery(spark, data_dir(scale)).collect()
    assert {(r.delivery, r.seq): (r.customer_id, r.outcome, r.version) for r in found} == expected
    assert len(found) == len(expected)
