"""Exact top-k search by inner product over Voronoi groups.

Vectors are grouped by their nearest pivot.  Of every group only a summary is
needed to bound its inner products with a query q: centre c and radius r give
q.c + |q| r at most.  A first search of the groups that look best gives each
query k scores; a group is then searched for a query only if its bound reaches
the k-th of these.  So vectors never meet queries that they cannot serve, and
the result is exact.

Pivots grow in number with the table, so that groups stay about as large as a task
can search.  Larger groups are cut into blocks: one task searches one block for a
set of queries, so a group that holds most vectors does not end in one task.
Groups that no query asks for are not moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditval.llm.tables import staged

#: Pivots are as many as this at least and at most; they and the groups' summaries go to all tasks.
PIVOTS = 64, 4096
#: Vectors that one task searches at a time; in between, there is a pivot for every so many vectors.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
#: Queries that meet a block in one task.  A group that more queries ask for is copied for every so many of them.
QUERY_TASK_ROWS = 1 << 16


def scaled(vector: str, factor: int) -> F.Column:
    """floor(factor * x) of every component as long; null if the vector is null, empty or has a null or non-finite one."""
    whole = F.expr(f"transform({vector}, x -> cast(floor({factor} * cast(x as double)) as bigint))")
    sound = F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return F.when(F.coalesce(sound, F.lit(False)), whole)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    square = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    at = square.argmin(1)
    return at, np.sqrt(((points - pivots[at]) ** 2).sum(1))


def _copies(queries: int) -> int:
    """How often a group's vectors are sent out for so many queries."""
    return -(-queries // QUERY_TASK_ROWS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    Both tables have ``key`` (long) and ``vector``, an array of whole numbers whose
    products stay below 2^53, all of one length.  Rows with a null key or vector take
    no part.  Equal scores go by the smaller key.  Returns ``query_id, rank`` from 1, vec_id, score``; fewer than ``k`` rows if there are fewer vectors.  With repeated
    keys each row counts as a candidate of its own; a repeated query is asked once.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).filter("id is not null and v is not null")
    data, asked = staged(clean(vectors), "search-vectors"), clean(queries).dropDuplicates(["id"])
    wanted = int(np.clip(data.count() // BLOCK_ROWS, *PIVOTS))
    sample = data.orderBy(F.xxhash64("id", "v")).select("v").limit(wanted).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.unique(np.array([r["v"] for r in sample], dtype=np.float64), axis=0)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, distance = _nearest(_matrix(batch["v"]), pivots)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(at.astype(np.int32)), pa.array(distance)], ["id", "v", "cell", "distance"])

    shape = "id long, v array<bigint>, cell int, distance double"
    data = staged(data.mapInArrow(grouped, shape), "search-cells")
    radius = np.full(len(pivots), -1.0)
    counts = np.zeros(len(pivots))
    for r in data.groupBy("cell").agg(F.max("distance").alias("r"), F.count("*").alias("n")).collect():  # a row for each pivot
        radius[r["cell"]], counts[r["cell"]] = r["r"], r["n"]

    # Blocks of a cell: enough that each holds BLOCK_ROWS or so.
    cuts = np.maximum(1, np.ceil(counts / BLOCK_ROWS)).astype(int).tolist()

    def searched(plan: DataFrame) -> DataFrame:
        """Scores of the best k in each block for the queries sent to its cell; plan: id, v, cell of queries."""
        asks = [(r["cell"], cuts[r["cell"]], _copies(r["count"])) for r in plan.groupBy("cell").count().collect()]  # a row for each pivot at most
        cells = F.broadcast(spark.createDataFrame(asks, "cell int, cuts int, copies int"))
        sent = plan.join(cells, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        sent = sent.select("id", "v", "cell", "part", F.pmod(F.xxhash64("id"), F.col("copies")).cast("int").alias("asked"))

        def local(queries: pa.Table, members: pa.Table) -> pa.Table:
            out = [np.zeros(0, np.int64)] * 3
            if queries.num_rows and members.num_rows:
                ids, points = members["id"].to_numpy(), _matrix(members["v"])
                order = np.argsort(ids, kind="stable")
                ids, points, found = ids[order], points[order], []
                for at in range(0, queries.num_rows, QUERY_ROWS):
                    some = queries.slice(at, QUERY_ROWS)
                    for q, scores in zip(some["id"].to_numpy(), _matrix(some["v"]) @ points.T, strict=True):
                        scores[ids == q] = -np.inf
                        best = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
                        best = best[np.argsort(-scores[best], kind="stable")][:k]
                        best = best[np.isfinite(scores[best])]
                        found.append((np.full(len(best), q), ids[best], scores[best].astype(np.int64)))
                out = [np.concatenate(x) for x in zip(*found, strict=True)]
            return pa.table({"query_id": out[0], "vec_id": out[1], "score": out[2]})

        part = F.pmod(F.xxhash64("id", F.lit(3)), F.col("cuts")).cast("int").alias("part")
        members = data.join(cells, "cell").select("id", "v", "cell", part, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("asked"))
        keys = ("cell", "part", "asked")
        return sent.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(local, "query_id long, vec_id long, score long")

    def best(scores: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    def bounds(points: np.ndarray) -> np.ndarray:
        most = points @ pivots.T + np.sqrt((points**2).sum(1))[:, None] * radius
        most[:, radius < 0] = -np.inf
        return most + 1e-6 * np.abs(most).clip(1)

    def first_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = bounds(_matrix(batch["v"])).argmax(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], pa.array(at)], ["id", "v", "cell"])

    sent = "id long, v array<bigint>, cell int"
    asked = staged(asked.mapInArrow(first_cell, sent), "search-queries")
    begun = staged(best(searched(asked)), "search-first")
    enough = begun.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).filter(F.col("n") == k)

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                least = batch["least"].to_numpy(zero_copy_only=False)
                reach = (bounds(_matrix(batch["v"])) >= np.where(np.isnan(least), -np.inf, least)[:, None]) & (radius >= 0)
                reach[np.arange(len(reach)), batch["cell"].to_numpy()] = False
                row, cell = np.nonzero(reach)
                yield batch.select(["id", "v"]).take(pa.array(row)).append_column("cell", pa.array(cell.astype(np.int32)))

    rest = asked.join(enough.select(F.col("query_id").alias("id"), F.col("least").cast("double")), "id", "left")
    more = searched(rest.mapInArrow(other_cells, sent))
    return best(begun.select("query_id", "vec_id", "score").unionByName(more)).select("query_id", "rank", "vec_id", "score")
