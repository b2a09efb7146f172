"""Dealing documents into a fixed number of shards of nearly equal size.

Groups of documents that must stay together are packed by best-fit decreasing:
sorted by size, each enters the shard whose remaining capacity it fills most
tightly.  The capacity is the smallest at which all groups fit the given number
of shards.

Only a bounded number of items is packed on the driver, whatever the number of
documents: groups above a set fraction of a shard one by one, of which there
can be only so many, and all smaller groups in bundles made by hash.  Bundles
have sizes from large to very small, so that the last ones level the shards.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.llm.tables import numbered, staged

#: A group above this fraction of a shard is packed on its own.
SINGLE = 1 / 256
_LEVELS, _BUNDLES = 12, 2048


def best_fit(sizes: list[tuple[int, object]], capacity: int, bins: int) -> tuple[dict, bool]:
    """Pack items, given as (size, key) from large to small, into ``bins`` bins.

    The bins are kept sorted by remaining capacity, so the tightest fit is found by
    bisection.  An item that fits nowhere goes to the emptiest bin.  Returns the
    bin of each key and whether all fitted.
    """
    free, where, fitted = [(capacity, b) for b in range(bins)], {}, True
    for size, key in sizes:
        at = bisect_left(free, (size, -1))
        if at == len(free):
            fitted, at = False, len(free) - 1
        left, b = free.pop(at)
        where[key] = b
        insort(free, (left - size, b))
    return where, fitted


def pack_evenly(sizes: list[tuple[int, object]], bins: int) -> dict:
    """The bin of each item at the smallest capacity, found by halving, at which all fit."""
    sizes = sorted(sizes, key=lambda x: (-x[0], str(x[1])))
    total = sum(s for s, _ in sizes)
    low = max(-(-total // bins), sizes[0][0] if sizes else 0)
    high = low + (sizes[0][0] if sizes else 0)
    best, fitted = best_fit(sizes, low, bins)
    if fitted:
        return best
    best, _ = best_fit(sizes, high, bins)
    while high - low > max(1, low // 100_000):
        middle = (low + high) // 2
        found, fitted = best_fit(sizes, middle, bins)
        low, high, best = (low, middle, found) if fitted else (middle, high, best)
    return best


def _bundle(group: Column) -> Column:
    """A bundle for each small group.  Bundles of the next level are half as large, down to 1/2000 of the first."""
    spread = F.xxhash64(group, F.lit(7))
    level = F.floor(F.log2(F.pmod(spread, F.lit(1 << _LEVELS)) + 1))
    return (level * _BUNDLES + F.pmod(F.shiftright(spread, _LEVELS), F.lit(_BUNDLES))).cast("long")


def shard_by_size(df: DataFrame, size: str, group: str, shards: int, order: str) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to ``df``.

    Rows with equal ``group``, a long column, stay together; sizes are whole numbers
    of 0 or more, null counts as 0.  A group larger than an even share has a shard
    that exceeds the others.  An empty table gives an empty result.  ``df`` is read
    several times, so it should be a table.
    """
    spark = df.sparkSession
    own = df.withColumn("_bundle", _bundle(F.col(group)))
    groups = own.groupBy(group, "_bundle").agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size"))
    groups = staged(groups.select(F.col(group).alias("_key"), "_bundle", "size"), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    single = F.col("size") > total / shards * SINGLE  # at most shards / SINGLE groups
    items = [(r["size"], ("group", r["_key"])) for r in groups.filter(single).collect()]
    bundles = groups.filter(~single).groupBy("_bundle").agg(F.sum("size").alias("size"))  # at most _LEVELS * _BUNDLES
    items += [(r["size"], ("bundle", r["_bundle"])) for r in bundles.collect()]
    where = pack_evenly(items, shards)

    def places(kind: str) -> DataFrame:
        rows = [(k, b) for (of, k), b in where.items() if of == kind]
        return F.broadcast(spark.createDataFrame(rows, f"_{kind}_key long, _{kind}_shard int"))  # bounded as above

    placed = own.join(places("group"), F.col(group).eqNullSafe(F.col("_group_key")), "left").join(places("bundle"), F.col("_bundle") == F.col("_bundle_key"), "left")
    placed = placed.withColumn("shard", F.coalesce("_group_shard", "_bundle_shard"))
    return numbered(placed.drop("_bundle", "_group_key", "_group_shard", "_bundle_key", "_bundle_shard"), "shard", order, "slot", shards)
