"""Shard placement: even, stable when shards change, and the same for equal keys."""

from collections import Counter

import pytest

from bazaar.llm.sharding import assign_shards, fill_slots

NAMES = [f"s{n}" for n in range(20)]


def test_slots_are_shared_out_evenly_and_move_little():
    before, after = fill_slots(NAMES, 4099), fill_slots(NAMES[:-1], 4099)
    sizes = Counter(before).values()
    assert len(sizes) == 20 and max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.1 * 4099


@pytest.mark.parametrize("shards,slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        fill_slots(shards, slots)


def test_rows_keep_their_columns_and_null_keys_spread(spark):
    rows = spark.range(4000).selectExpr("id % 1000 as key", "id", "'clash' as shard")
    placed = assign_shards(rows, "key", NAMES, 4099)
    assert placed.columns == ["key", "id", "slot", "shard"] and placed.count() == 4000
    assert placed.groupBy("key").agg({"shard": "approx_count_distinct"}).where("`approx_count_distinct(shard)` > 1").count() == 0
    assert max(r["count"] for r in placed.groupBy("shard").count().collect()) < 400
    unknown = assign_shards(rows.selectExpr("cast(null as long) as key", "id"), "key", NAMES, 4099)
    assert max(r["count"] for r in unknown.groupBy("shard").count().collect()) < 400
    assert assign_shards(rows.limit(0), "key", NAMES, 4099).count() == 0
    assert "Python" not in placed._jdf.queryExecution().toString()
