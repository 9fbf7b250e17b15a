"""Approximate neighbours against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import neighbours
from bazaar.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_neighbours(rows, wanted, step):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    return {q: sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q)[:wanted]
            for q in good if q % step == 0}


def search(spark, rows, wanted=10, step=5):
    result = {}
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    for row in nearest_neighbours(frame, F.col("vec_id") % step == 0, wanted).orderBy("query_id", "rank").collect():
        result.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(result[row.query_id])
    return result


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(n, rng.integers(-3, 4, 4).astype(float).tolist()) for n in range(400)]
    rows += [(n, [1.0, 2.0, 3.0, 4.0]) for n in range(1000, 1100)]
    rows += [(2000, None), (2005, [0.0] * 4), (2010, [1.0, None, 1.0, 1.0]), (2015, [float("nan")] * 4),
             (2020, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    found, expected = search(spark, rows), plain_neighbours(rows, 10, 5)
    assert found.keys() == expected.keys()
    for query, near in expected.items():
        assert [i for _, i in found[query]] == [i for _, i in near]
        assert np.allclose([s for s, _ in found[query]], [s for s, _ in near], rtol=1e-12)


@pytest.mark.parametrize("count", [0, 1, 4])
def test_few_rows(spark, count):
    rows = [(n, [1.0, float(n)]) for n in range(count)]
    assert search(spark, rows, step=1) == {q: near for q, near in plain_neighbours(rows, 10, 1).items() if near}


def test_graph_search_finds_nine_in_ten(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.normal(size=(3000, 24)).astype("f4").tolist()))
    found, expected = search(spark, rows, step=20), plain_neighbours(rows, 10, 20)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in near}) for q, near in expected.items())
    assert hits >= 0.9 * 10 * len(expected)


def test_search_ends_only_when_all_near_links_are_followed(spark):
    places = [(n, np.array([n, 1], "<f4").tobytes()) for n in range(9)]
    nodes = spark.createDataFrame([(n, bytearray(vector)) for n, vector in places], "node long, vector binary")
    links = spark.createDataFrame([(n, n + 1, 1.0) for n in range(8)], neighbours.LINKS)
    neighbours.ensure_checkpoint_dir(spark)
    found = neighbours.greedy_search(nodes.where("node = 0"), nodes, links, 9)
    assert sorted(row.node for row in found.collect()) == list(range(9))


def test_cells_grow_in_number_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 12)
    vectors = np.random.default_rng(3).normal(size=(2000, 4)).astype("<f4")
    nodes = spark.createDataFrame([(n, bytearray(v.tobytes())) for n, v in enumerate(vectors)], "node long, vector binary")
    neighbours.ensure_checkpoint_dir(spark)
    assert neighbours.cells(nodes, 2000).select("cell").distinct().count() > 1200
