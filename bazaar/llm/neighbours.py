"""Approximate nearest neighbours through a neighbour graph.

Every vector first joins the cells of its nearest pivots and is linked to its
nearest neighbours there.  Pivots are sampled vectors, as many as keep cells small;
cells that still grow large are split at random.
NN-descent then improves the graph: neighbours of a vector are likely
neighbours of each other, so each round joins every vector's neighbours (in
both directions) with their vectors, compares them with each other, and
keeps the nearest ones found for each.  A query starts at its own place in the graph and
greedily follows the links of the nearest vectors seen so far, until it has
followed them all.

Equal vectors are one node of the graph, so many copies of one vector neither
crowd out other neighbours nor meet in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.settings import ensure_checkpoint_dir

DEGREE = 24  # links of each vector
BLOCK = 4_500  # vectors of one cell compared with each other for the first graph
CELLS = 6  # cells that each vector joins
CENTRES = 500  # vectors whose neighbourhoods are compared in one group
PROPOSALS = 8  # new neighbours that one neighbourhood proposes to a vector
ROUNDS = 2
BEAM = 128  # nearest vectors seen so far whose links a query follows, at least
COMPARED = 1 << 24  # distances to pivots that a task holds at a time

LINKS = "node long, near long, distance float"


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of every vector to every other."""
    products = vectors @ others.T
    lengths = (vectors ** 2).sum(1)[:, None] + (others ** 2).sum(1)
    return np.maximum(lengths - 2 * products, 0, out=products)


def is_usable(vector: Column) -> Column:
    """Not NULL, not zero, and only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per different vector: ``node`` (its smallest id), its ``copies`` smallest ids, the vector and its bytes."""
    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(array, "<f4").tobytes() for array in arrays])

    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = vectors.withColumn("rank", rank).where(F.col("rank") <= copies)
    return (first.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
            .withColumn("vector", packed("embedding")))


def cells(nodes: DataFrame, count: int) -> DataFrame:
    """Rows ``cell, part, node, vector``: each node in its nearest pivots' cells, in parts of bounded size."""
    wanted = max(1, CELLS * count // (BLOCK * 2 // 3))
    pivots = nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").collect()
    shared = nodes.sparkSession.sparkContext.broadcast([bytes(row.vector) for row in pivots])

    @F.pandas_udf("array<int>")
    def nearest_pivots(vectors: pd.Series) -> pd.Series:
        own, others = stacked(vectors), stacked(pd.Series(shared.value))
        step, kept = max(1, COMPARED // len(others)), min(CELLS, len(others))
        return pd.Series([row for start in range(0, len(own), step) for row in np.argpartition(
            squared_distances(own[start:start + step], others), kept - 1, axis=1)[:, :kept].astype(np.int32)])

    joined = nodes.select("node", "vector", F.explode(nearest_pivots("vector")).alias("cell")).checkpoint()
    parts = joined.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return (joined.join(F.broadcast(parts), "cell")
            .select("cell", F.pmod(F.xxhash64("node", "cell"), "parts").alias("part"), "node", "vector"))


def first_graph(nodes: DataFrame, count: int, degree: int) -> DataFrame:
    """Link every node to its nearest ones within its cells."""
    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = block["node"].to_numpy(), stacked(block["vector"])
        kept = min(degree, len(ids) - 1)
        if kept < 1:
            return pd.DataFrame({"node": [], "near": [], "distance": []}).astype("int64")
        parts = []
        for start in range(0, len(ids), 500):
            distances = squared_distances(vectors[start:start + 500], vectors)
            rows = np.arange(len(distances))
            distances[rows, rows + start] = np.inf
            near = np.argpartition(distances, kept - 1, axis=1)[:, :kept]
            parts.append(pd.DataFrame({"node": np.repeat(ids[start:start + 500], kept), "near": ids[near.ravel()],
                                       "distance": np.take_along_axis(distances, near, 1).ravel()}))
        return pd.concat(parts)

    if count <= BLOCK:
        dealt = nodes.select(F.lit(0).alias("cell"), F.lit(0).alias("part"), "node", "vector")
    else:
        dealt = cells(nodes, count)
    links = dealt.groupBy("cell", "part").applyInPandas(link, LINKS)
    return nearest_links(links.groupBy("node", "near").agg(F.min("distance").alias("distance")), "node", degree)


def nearest_links(links: DataFrame, by: str, degree: int) -> DataFrame:
    """The ``degree`` shortest links of each node."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy("distance", "node", "near"))
    return links.withColumn("rank", rank).where(F.col("rank") <= degree).drop("rank")


def descend(links: DataFrame, nodes: DataFrame, count: int, degree: int) -> DataFrame:
    """One round: compare all neighbours of each node with each other, keep each node's nearest."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("centre", kind="stable")
        members, farthest = group["member"].to_numpy(), group["farthest"].to_numpy()
        vectors = stacked(group["vector"])
        bounds = [0, *(np.flatnonzero(np.diff(group["centre"].to_numpy())) + 1), len(group)]
        found = []
        for start, end in zip(bounds, bounds[1:]):
            distances = squared_distances(vectors[start:end], vectors[start:end])
            np.fill_diagonal(distances, np.inf)
            if end - start > PROPOSALS:
                limit = np.partition(distances, PROPOSALS - 1, axis=1)[:, PROPOSALS - 1]
                distances[distances > limit[:, None]] = np.inf
            node, near = np.nonzero(distances < farthest[start:end, None])
            found.append((members[start + node], members[start + near], distances[node, near]))
        columns = [np.concatenate(column) for column in zip(*found)]
        return pd.DataFrame(dict(zip(("node", "near", "distance"), columns))).drop_duplicates(["node", "near"])

    reverse = nearest_links(links, "near", degree)
    around = (links.selectExpr("node as centre", "near as member")
              .union(reverse.selectExpr("near as centre", "node as member")).distinct())
    reach = links.groupBy("node").agg(F.max("distance").alias("farthest"))
    members = nodes.select("node", "vector").join(reach, "node").withColumnRenamed("node", "member")
    groups = max(1, -(-count // CENTRES))
    proposed = (around.join(members, "member")
                .withColumn("group", F.pmod(F.xxhash64("centre"), F.lit(groups)))
                .groupBy("group").applyInPandas(compare, LINKS))
    return nearest_links(links.union(proposed).groupBy("node", "near").agg(F.min("distance").alias("distance")),
                         "node", degree)


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """Links ``node, near, distance`` (squared) of every node to about its ``degree`` nearest."""
    count = nodes.count()
    links = first_graph(nodes, count, degree).checkpoint()
    if count <= BLOCK:
        return links  # all pairs have been compared
    for _ in range(rounds):
        links = descend(links, nodes, count, degree).checkpoint()
    return links


def greedy_search(queries: DataFrame, nodes: DataFrame, links: DataFrame, wanted: int) -> DataFrame:
    """Nearest nodes found for each query node: ``query, node, distance``, itself included.

    Ends when every query has followed all of the nearest nodes it has seen.  How many
    these are grows with the square root of the table, since larger tables hide more near nodes.
    """
    @F.pandas_udf("float")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(((stacked(left) - stacked(right)) ** 2).sum(1))

    places = nodes.select("node", "vector")
    asked = queries.select(F.col("node").alias("query")).distinct()
    asking = asked.join(places.withColumnsRenamed({"node": "query", "vector": "asked"}), "query")
    seen = asked.selectExpr("query", "query as node", "0f as distance", "false as followed")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "node"))
    beam = max(wanted, BEAM, round(nodes.count() ** 0.5))
    while True:
        following = seen.withColumn("rank", rank).where((F.col("rank") <= beam) & ~F.col("followed"))
        if following.isEmpty():
            break
        reached = (following.select("query", "node").join(links.select("node", "near"), "node")
                   .select("query", F.col("near").alias("node")).distinct()
                   .join(seen.select("query", "node"), ["query", "node"], "left_anti"))
        measured = (reached.join(places, "node").join(asking, "query")
                    .select("query", "node", distance("asked", "vector").alias("distance"),
                            F.lit(False).alias("followed")))
        marked = seen.join(following.select("query", "node", F.lit(True).alias("now")), ["query", "node"], "left")
        marked = marked.select("query", "node", "distance", F.coalesce("now", "followed").alias("followed"))
        seen = (marked.union(measured).withColumn("rank", rank)
                .where(F.col("rank") <= 2 * beam).drop("rank").checkpoint())
    return seen.select("query", "node", "distance").withColumn("rank", rank).where(F.col("rank") <= wanted).drop("rank")


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10) -> DataFrame:
    """The nearest other rows found for every row that ``is_query`` selects.

    ``vectors`` has a unique ``vec_id`` and an ``embedding``, an array of numbers of one
    length; other columns are ignored.  Returns ``query_id, rank`` (from 1), ``vec_id, score``:
    the Euclidean distance in double precision, smallest first, ties to the smaller
    vec_id.  Copies of a vector are neighbours at distance 0.  A query gets all other rows if there are
    fewer than ``neighbours``.  Rows whose vec_id is NULL or whose vector is NULL, zero, or has NULL or
    non-finite components take no part.  Rows that repeat a vec_id with its vector count once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding")))
    nodes = distinct_vectors(usable.select("vec_id", "embedding"), neighbours + 1).checkpoint()
    asking = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    asking = asking.join(nodes.select("embedding", "node"), "embedding").checkpoint()
    links = neighbour_graph(nodes, max(DEGREE, neighbours))
    found = greedy_search(asking, nodes, links, neighbours + 1).withColumnRenamed("distance", "about")
    difference = F.zip_with("asked", "embedding", lambda a, b: (a.cast("double") - b.cast("double")) ** 2)
    measured = (found.join(nodes.select("node", "embedding", "ids"), "node")
                .join(asking.selectExpr("node as query", "embedding as asked").distinct(), "query")
                .select("query", "ids", F.sqrt(F.aggregate(difference, F.lit(0.0), lambda a, b: a + b)).alias("score")))
    pairs = (asking.select("query_id", F.col("node").alias("query")).join(measured, "query")
             .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
