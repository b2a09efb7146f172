"""k-means over vectors of whole numbers, exact to the last digit.

The nearest centroid is found by Orchard's search.  Every centroid has a list of all
others by their distance from it.  A vector walks down the list of its best centroid so
far; when it meets a closer one it jumps to that one's list, and it never measures a
centroid twice.  Once the list has reached centroids more than twice as far from the best
one as the vector is, none of the rest can be closer.

Only sums and counts for each centroid leave the tasks, so a cluster may hold any share of
the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.llm.tables import staged


class OrchardSearch:
    """Nearest of the rows of ``centroids`` by squared Euclidean distance; equal distances go by the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        apart = np.array([((centroids - c) ** 2).sum(1) for c in centroids])
        self._lists = np.argsort(apart, axis=1, kind="stable")
        self._apart = np.take_along_axis(apart, self._lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest centroid, and its squared distance.  All points walk their lists in step."""
        n, k = len(points), len(self._centroids)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((points - self._centroids[0]) ** 2).sum(1)
        visited = np.zeros((n, k), dtype=bool)
        visited[:, 0] = True
        walking = np.arange(n)
        while len(walking):
            walking = walking[place[walking] < k]
            walking = walking[self._apart[best[walking], place[walking]] <= 4 * distance[walking]]
            met = self._lists[best[walking], place[walking]]
            place[walking] += 1
            new = ~visited[walking, met]
            at, met = walking[new], met[new]
            visited[at, met] = True
            measured = ((points[at] - self._centroids[met]) ** 2).sum(1)
            closer = (measured < distance[at]) | ((measured == distance[at]) & (met < best[at]))
            at = at[closer]
            best[at], distance[at], place[at] = met[closer], measured[closer], 0
        return best, distance


def _points(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


@dataclass(frozen=True)
class Clusters:
    """``members``: ``key, cluster, distance`` of every vector; ``centroids``: ``cluster, centroid, n_members, inertia``.

    ``inertia`` is the sum of squared distances, of a cluster or of all vectors.
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without members stays."""
    search = OrchardSearch(centroids)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _points(batch["vector"])
                best, _ = search.nearest(points)
                order = np.argsort(best, kind="stable")
                held, first = np.unique(best[order], return_index=True)
                sums[held] += np.add.reduceat(points[order], first, axis=0)
                counts += np.bincount(best, minlength=len(centroids))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    of_tasks = vectors.select("vector").mapInArrow(summed, "cluster int, n bigint, sums array<bigint>")
    cells = of_tasks.select("cluster", "n", F.posexplode("sums").alias("component", "part"))
    moved = centroids.copy()
    for r in cells.groupBy("cluster", "component").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect():  # a row for each number of a centroid
        moved[r["cluster"], r["component"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, key: str = "vec_id", vector: str = "vector", seed: int = 0) -> Clusters:
    """Part ``vectors`` into at most ``k`` clusters by ``rounds`` rounds of k-means.

    ``vector`` is an array of whole numbers, all of one length, whose squared distances
    stay below 2^63; rows where it is null take no part.  The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<key>``, so a run can be repeated; rows without a key
    come last there, and equal keys go by their vectors.  Each round moves every centroid to the
    mean of its vectors, rounded down.  Repeated rows count each; fewer than ``k`` vectors give
    fewer clusters, and an empty table gives none.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    data = staged(vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector")).filter("vector is not null"), "cluster-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = data.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(k).collect()
    members, about = f"`{key}` {kind}, cluster int, distance bigint", "cluster int, centroid array<bigint>, n_members bigint, inertia bigint"
    if not first:
        return Clusters(spark.createDataFrame([], members), spark.createDataFrame([], about), 0)
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(data, centroids)
    search = OrchardSearch(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = search.nearest(_points(batch["vector"]))
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array(best, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    found = staged(data.mapInArrow(assigned, members), "cluster-members")
    totals = {r["cluster"]: (r["n"], r["d"]) for r in found.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("d")).collect()}
    rows = [(i, c, *totals.get(i, (0, 0))) for i, c in enumerate(centroids.tolist())]
    return Clusters(found, spark.createDataFrame(rows, about), sum(d for _, d in totals.values()))
