"""Cutting large islands of shingle sets into Voronoi regions that a task can compare.

Each set has its home with the nearest of a few pivots.  With y at home with pivot p and
d(x, y) <= r, the triangle inequality puts x within the window
d(x, p) <= d(x, nearest pivot) + 2 r.  So x visits only the regions whose window it is in, and of
two regions only one hosts the other's sets: every pair within r meets exactly once.
Regions that stay too large are cut again by pivots of their own.

Sets that lie closer together than r are in every window of one another.  No pivot parts them, so
where a cut leaves most sets in one region, the next one deals them by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.llm.exchange import frugal
from creditval.llm.tables import staged

#: Regions that one cut makes at most.
PIVOTS = 16
#: A set counts once for every so many bytes of shingles that it has, so long documents make smaller regions.
SET_BYTES = 8192
_COLUMNS = ("set_id", "n", "copies", "shingles")


def weight() -> Column:
    return F.ceil(F.octet_length("shingles") / SET_BYTES)


def hosts(cell: np.ndarray | int, other: np.ndarray | int) -> np.ndarray | bool:
    """Whether ``cell`` hosts the sets of ``other``, rather than the other way round; each hosts about half of the rest."""
    return (cell < other) == ((cell + other) % 2 == 1)


def distances(pivot: dict, sizes: np.ndarray, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Jaccard distance of each set from a pivot.  ``values`` holds the shared shingles of all sets, from ``starts`` on."""
    own = np.frombuffer(pivot["shingles"], dtype=np.int64)
    both = np.add.reduceat(np.isin(values, own), starts, dtype=np.int64)
    apart = 1 - both / (pivot["n"] + sizes - both)
    apart[ids == pivot["set_id"]] = 0  # its shingles that no other set has are not listed
    return apart


def _assign(reach: float):
    """The home of each set of a region, and the regions that it visits."""
    def run(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        cells = rows["cells"][0].as_py() if rows.num_rows else 0
        home, dealt = rows["home"].to_numpy(), rows["dealt"].to_numpy()
        if rows.num_rows and rows["by_hash"][0].as_py():
            nearest, inside = dealt, np.ones((rows.num_rows, cells), dtype=bool)
        elif rows.num_rows:
            shingles = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in rows["shingles"]]
            counts = np.array([len(s) for s in shingles])
            values, starts = np.concatenate(shingles), np.cumsum(counts) - counts
            about = rows["n"].to_numpy(), rows["set_id"].to_numpy(), values, starts
            apart = np.stack([distances(p, *about) for p in sorted(pivots.to_pylist(), key=lambda p: p["set_id"])], axis=1)
            nearest, inside = apart.argmin(1), apart <= apart.min(1, keepdims=True) + 2 * reach + 1e-9
        visits = []
        for i in range(rows.num_rows):
            at = np.flatnonzero(inside[i])
            visits.append(at[(at != nearest[i]) & hosts(at, nearest[i])] if home[i] else at)
        return pa.table({
            **{c: rows[c] for c in ("region", *_COLUMNS)}, "before": rows["weight"],
            "own": pa.array(nearest if rows.num_rows else [], pa.int32(), mask=~home if rows.num_rows else None),
            "visits": pa.array(visits, pa.list_(pa.int32())),
        })

    return run


def _cut(rows: DataFrame, sizes: DataFrame, level: int, reach: float) -> DataFrame:
    """One cut of the regions in ``sizes``."""
    order = F.xxhash64("set_id", F.lit(level))
    rows = rows.drop("before").join(sizes, "region").withColumn("dealt", F.pmod(order, F.col("cells")).cast("int"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("set_id", F.lit(-1)), F.col("slices")).cast("int"))
    chosen = rows.filter("home and not by_hash").groupBy("region", "dealt").agg(F.min(order).alias("least"))
    pivots = rows.withColumn("least", order).join(chosen, ["region", "dealt", "least"], "left_semi").filter("home")
    pivots = pivots.select("region", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "set_id", "n", "shingles")
    pivots = staged(pivots, "pivots")
    shape = "region bigint, set_id bigint, n bigint, copies bigint, shingles binary, before bigint, own int, visits array<int>"
    sent = rows.groupBy("region", "slice").cogroup(pivots.groupBy("region", "slice")).applyInArrow(_assign(reach), shape)
    home = F.when(F.col("own").isNotNull(), F.array(F.struct(F.col("own").alias("cell"), F.lit(True).alias("home")))).otherwise(F.array())
    cells = F.concat(home, F.transform("visits", lambda v: F.struct(v.alias("cell"), F.lit(False).alias("home"))))
    sent = sent.withColumn("to", F.explode(cells))
    return sent.select(F.xxhash64("region", F.lit(level), "to.cell").alias("region"), "to.home", *_COLUMNS, "before")


def cut_regions(islands: DataFrame, reach: float, limit: int) -> DataFrame:
    """``region, part, home, set_id, n, copies, shingles`` of islands (``island`` and the last four columns) above ``limit`` sets.

    Any two sets of an island within ``reach`` of one another meet in one region and part: either
    both are at home there and the part is 0, or one of them is at home and the other visits.  A part
    holds about ``limit`` sets at home and as many visitors at most.
    """
    rows = islands.select(F.col("island").alias("region"), F.lit(True).alias("home"), *_COLUMNS, F.lit(None).cast("bigint").alias("before"))
    done, level = [], 0
    while True:
        sizes = rows.filter("home").groupBy("region").agg(F.sum(weight()).alias("weight"), F.count("*").alias("sets"), F.first("before").alias("before"))
        cells = F.least(F.lit(PIVOTS), F.ceil(2 * F.col("weight") / limit)).cast("int")
        sizes = sizes.filter((F.col("weight") > limit) & (F.col("sets") > 1)).select(
            "region", "weight", cells.alias("cells"), F.coalesce(2 * F.col("weight") > F.col("before"), F.lit(False)).alias("by_hash"))
        slices = rows.join(sizes, "region").groupBy("region").agg(F.ceil(F.sum(weight()) / limit).cast("int").alias("slices"))
        sizes = staged(sizes.join(slices, "region"), "large-regions")
        if sizes.isEmpty():
            break
        done.append(rows.join(sizes, "region", "left_anti"))
        rows, level = staged(_cut(rows, sizes, level, reach), "regions"), level + 1
    for some in done:
        rows = rows.unionByName(some)
    # Visitors need not meet one another: they are dealt over parts, each with all sets that are at home.
    visitors = rows.groupBy("region").agg(F.count_if("home").alias("hosts"), F.sum(F.when(~F.col("home"), weight())).alias("visitors"))
    visitors = visitors.filter("hosts > 0").select("region", F.greatest(F.lit(1), F.ceil(F.coalesce("visitors", F.lit(0)) / limit)).cast("int").alias("parts"))
    one = F.array(F.pmod(F.xxhash64("set_id", F.lit(-2)), F.col("parts")).cast("int"))
    parts = F.when(F.col("home"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(one)
    return rows.join(visitors, "region").select("region", F.explode(parts).alias("part"), "home", *_COLUMNS)
