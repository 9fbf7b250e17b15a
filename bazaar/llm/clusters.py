"""Clustering of vectors around centroids, exact in whole numbers.

Components are scaled and floored to whole numbers, so distances, sums and means are exact
and do not depend on how the rows are spread over machines.

Most vectors need no look at the other centroids: each one carries a lower bound on its
distance to all but its own.  When the centroids move, the bound is loosened by no more than
the geometry allows.  The vectors of a cluster lie in a sphere around its old centroid.
Seen from the middle of another centroid's step, a vector at angle ``a`` to the step gets nearer to
that centroid by at most ``step * cos(a)``.  The smallest such angle in the sphere follows in the
plane of the three centres, so a step across the line of sight, or away, costs little or nothing.
Only vectors that may now lie nearer to another centroid are compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.settings import new_work_dir

SLACK = 1e-6  # covers rounding in the bounds; distances themselves are whole numbers
LARGEST = 1 << 27  # largest scaled component; squared distances in 64 dimensions then fit in 64 bits
STATE = "vec_id long, point array<int>, cluster int, distance long, lower double, compared boolean"


@dataclass(frozen=True)
class Clustering:
    """Outcome of :func:`cluster_vectors`."""

    members: DataFrame  # vec_id, cluster, distance (squared)
    centroids: list[list[int]]
    inertia: list[int]  # per cluster: the sum of its distances
    compared: list[int]  # per assignment: vectors compared with every centroid


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    ``radius`` is that of the sphere around a cluster's old centroid that holds all its vectors.
    """
    steps = new - old
    lengths = np.linalg.norm(steps, axis=1)
    most = np.zeros(len(old))
    for cluster, centre in enumerate(old):
        for other in np.flatnonzero(lengths):
            if other == cluster:
                continue
            sight = centre - (old[other] + new[other]) / 2
            far = np.linalg.norm(sight)
            nearer = lengths[other]
            if far > radius[cluster]:
                angle = np.arccos(np.clip(sight @ steps[other] / (far * lengths[other]), -1, 1))
                nearer *= max(0.0, np.cos(max(0.0, angle - np.arcsin(radius[cluster] / far))))
            most[cluster] = max(most[cluster], nearer)
    return most


def squared_distance(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gap = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", gap, gap)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of every point (ties: the first), its squared distance, and the distance to the next one."""
    squares = np.stack([squared_distance(points, centroid) for centroid in centroids], axis=1)
    cluster = squares.argmin(1)
    rows = np.arange(len(points))
    others = squares.astype(float)
    others[rows, cluster] = np.inf
    return cluster, squares[rows, cluster], np.sqrt(others.min(1))


def reassign(batch: pa.RecordBatch, centroids: np.ndarray, loosened: np.ndarray | None) -> pa.RecordBatch:
    """A batch of vectors with their nearest centroids; ``loosened`` is None where no bounds are known yet."""
    points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1)
    if loosened is None:
        cluster, distance, lower = nearest(points, centroids)
        compared = np.ones(len(points), bool)
    else:
        cluster = batch.column("cluster").to_numpy().copy()
        lower = batch.column("lower").to_numpy() - loosened[cluster] - SLACK
        distance = squared_distance(points, centroids[cluster])
        compared = np.sqrt(distance) + SLACK >= lower
        cluster[compared], distance[compared], lower[compared] = nearest(points[compared], centroids)
    return pa.RecordBatch.from_arrays(
        [batch.column("vec_id"), batch.column("point"), pa.array(cluster, pa.int32()), pa.array(distance),
         pa.array(lower), pa.array(compared)], ["vec_id", "point", "cluster", "distance", "lower", "compared"])


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, point``: complete finite vectors of the given size in whole numbers.

    A component too large for exact distances is an error.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(F.when(
        F.abs(x) * scale <= LARGEST, x.cast("double") * scale).otherwise(
        F.raise_error(F.lit("a component is too large for exact distances")).cast("double"))).cast("int"))
    return (vectors.where((F.size("embedding") == dimensions) & sound)
            .select(F.col("vec_id").cast("long"), scaled.alias("point")))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3) -> Clustering:
    """Move ``clusters`` centroids ``rounds`` times to the floored mean of their nearest vectors, then assign once more.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that are NULL, of another size,
    or hold a NULL or non-finite component take no part.  Rows that repeat a vec_id count as vectors
    of their own.  The first centroids are the vectors with the smallest digest of ``seed`` and vec_id; with fewer
    vectors there are fewer clusters, and none without vectors.  A centroid without vectors stays where it is.

    Every round's assignments are stored, so a lost machine costs part of one round.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "clusters")
    points = whole_vectors(vectors, dimensions, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), [], [], [])
    centroids = [row.point for row in first]
    loosened, state, compared = None, points, []
    for number in range(rounds + 1):
        path = f"{folder}/{number}"
        state.mapInArrow(assigner(np.array(centroids), loosened), STATE).write.parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        # One row per cluster reaches the driver.
        totals = {row.cluster: row for row in state.groupBy("cluster").agg(
            F.count("*").alias("size"), F.max("distance").alias("farthest"), F.sum("distance").alias("inertia"),
            F.count_if("compared").alias("compared"),
            F.array(*[F.sum(F.col("point")[at]) for at in range(dimensions)]).alias("sums")).collect()}
        compared.append(sum(row.compared for row in totals.values()))
        moved = [[total // totals[at].size for total in totals[at].sums] if at in totals else centroid
                 for at, centroid in enumerate(centroids)]
        if number == rounds or moved == centroids:  # centroids at rest stay there in all further rounds
            break
        radius = np.array([totals[at].farthest if at in totals else 0 for at in range(len(centroids))]) ** 0.5
        loosened = loosening(np.array(centroids, float), np.array(moved, float), radius)
        centroids = moved
    inertia = [totals[at].inertia if at in totals else 0 for at in range(len(centroids))]
    return Clustering(state.select("vec_id", "cluster", "distance"), centroids, inertia, compared)


def assigner(centroids: np.ndarray, loosened: np.ndarray | None):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield reassign(batch, centroids, loosened)

    return assign
