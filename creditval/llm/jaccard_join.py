"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, and a join by pivots uses that: where a pivot p is, two
documents can only be within r of one another if their distances from p differ by r at
most.  Pivots drawn from a corpus do not part it, though, since nearly all documents are
at distance 1 from one another.  So the join has two levels.

1. Islands.  A document can link only if enough of its shingles occur elsewhere.  Of
   those that can, the rarest shingles are taken, so many that two documents within r
   must share one.  Documents joined by them form an island, and no link leaves one.
2. Regions.  Within an island, pivots do discriminate.  An island that is too large for
   a task is cut into the regions nearest to each pivot, again and again until they fit.
   Documents near a border also visit the regions within their triangle-inequality
   window, so that each pair within r meets in one region.

Equal sets count as one from the start, so copies cost nothing.  Shingles and sets are
represented by hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.llm.bytetext import mix, shingle_sets
from creditval.llm.components import connected
from creditval.llm.exchange import frugal, packed, schema, unpacked
from creditval.llm.regions import cut_regions, weight
from creditval.llm.tables import partitions, staged

#: Sets at home in a region at most.  Larger islands are cut.
REGION_SETS = 1024
#: Shingles that are packed, or listings that are compared, at a time.
_PACK = 1 << 20


def _set_id(shingles: np.ndarray) -> np.int64:
    return mix(shingles.sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and identity of each document's set."""
    for batch in batches:
        n, ids = [], []
        for s in shingle_sets(batch[1]):
            n.append(len(s))
            ids.append(int(_set_id(s)) if len(s) else None)
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(n, pa.int64()), pa.array(ids, pa.int64())], ["_key", "n_shingles", "set_id"])


def _postings(parts: int):
    """Shingles of each distinct set, dealt by hash."""
    def emit(sets: list[np.ndarray], ids: list[int]) -> pa.RecordBatch | None:
        sizes = np.array([len(s) for s in sets], dtype=np.uint32)
        values = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
        return packed((values >> np.uint64(20)) % np.uint64(parts), owner, {"owners": np.array(ids, np.int64), "sizes": sizes}, {"shingles": values})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, seen, held = [], {}, 0
            for s in shingle_sets(batch[0]):
                if len(s) and (i := int(_set_id(s))) not in seen:
                    seen[i] = True
                    sets.append((s, i))
                    held += len(s)
                    if held > _PACK:
                        yield emit(*map(list, zip(*sets, strict=True)))
                        sets, held = [], 0
            if sets:
                yield emit(*map(list, zip(*sets, strict=True)))

    return run


def _shared(parts: int):
    """Of the shingles of one part, those in two or more sets, with the number of sets, dealt by set."""
    def run(table: pa.Table) -> pa.Table:
        owners, counts, sizes = unpacked(table, "owners", np.int64), unpacked(table, "counts", np.uint32), unpacked(table, "sizes", np.uint32)
        values = unpacked(table, "shingles", np.uint64)
        again = pd.Series(owners).duplicated().to_numpy()  # a set that several tasks met
        owner = np.repeat(np.arange(len(owners), dtype=np.int32), counts)
        if again.any():
            keep = ~again[owner]
            owner, values = owner[keep], values[keep]
        order = np.argsort(values)
        ordered = values[order]
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        runs = np.diff(np.append(first, len(ordered)))
        sets = np.empty(len(values), dtype=np.uint32)
        sets[order] = np.repeat(runs, runs)
        keep = sets > 1
        owner, values, sets = owner[keep], values[keep], sets[keep]
        part = (owners.astype(np.uint64) % np.uint64(parts))[owner]
        out = packed(part, owner, {"owners": owners, "sizes": sizes}, {"shingles": values, "sets": sets})
        return pa.Table.from_batches([out]) if out else _EMPTY_SHARED.to_table()

    return run


class _Empty:
    """An empty table of packed columns."""

    def __init__(self, *columns: str):
        self.columns = columns

    def to_table(self) -> pa.Table:
        return pa.table({"part": pa.array([], pa.int32()), **{c: pa.array([], pa.binary()) for c in ("counts", *self.columns)}})


_EMPTY_SHARED = _Empty("owners", "sizes", "shingles", "sets")


def _candidates(percent: int):
    """Sets that can link, with their shared shingles and the rarest of these."""
    def run(table: pa.Table) -> pa.Table:
        owners, counts, sizes = unpacked(table, "owners", np.int64), unpacked(table, "counts", np.uint32), unpacked(table, "sizes", np.uint32)
        values, sets = unpacked(table, "shingles", np.uint64), unpacked(table, "sets", np.uint32)
        codes, ids = pd.factorize(owners)
        n = np.zeros(len(ids), dtype=np.int64)
        n[codes] = sizes
        owner = np.repeat(codes, counts)
        shared = np.bincount(owner, minlength=len(ids))
        able = 100 * shared >= percent * n
        keep = able[owner]
        owner, values, sets = owner[keep], values[keep], sets[keep]
        order = np.lexsort((values, sets, owner))
        values, ends = values[order].view(np.int64), np.cumsum(np.where(able, shared, 0))
        rows = np.flatnonzero(able)
        # Of n shingles, any n - ceil(n * percent / 100) + 1 include one of every linked set; those in no other set come first.
        rare = n + 1 - -(-n * percent // 100) - (n - shared)
        out = [values[ends[i] - shared[i]: ends[i]] for i in rows.tolist()]
        return pa.table({
            "set_id": pa.array(ids[rows], pa.int64()), "n": pa.array(n[rows], pa.int64()), "shingles": pa.array([x.tobytes() for x in out], pa.binary()),
            "rare": pa.array([x[:k] for x, k in zip(out, rare[rows].tolist(), strict=True)], pa.list_(pa.int64())),
        })

    return run


def overlaps(sets: list[np.ndarray], own: np.ndarray) -> np.ndarray:
    """How many values each set of ``own`` (indices) shares with each of ``sets``.

    A value that most sets have is listed by the sets that lack it, so near copies cost
    little more than their differences.  With k such values, of which x and y lack some,
    x and y share k - lacking(x) - lacking(y) + the listings that they have in common.
    """
    m = len(sets)
    codes, distinct = pd.factorize(np.concatenate(sets))
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    common = 2 * np.bincount(codes, minlength=len(distinct)) > m
    number, held = np.cumsum(common) - 1, common[codes]
    lacks = np.ones((m, int(common.sum())), dtype=bool)
    lacks[owner[held], number[codes[held]]] = False
    lacking = lacks.sum(1)
    without, value = np.nonzero(lacks)
    owner = np.concatenate((owner[~held], without))
    codes = np.concatenate((codes[~held], np.flatnonzero(common)[value]))
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    size = np.bincount(codes, minlength=len(distinct))
    start = np.cumsum(size) - size
    row = np.full(m, -1)
    row[own] = np.arange(len(own))
    listed = np.flatnonzero(row[owner] >= 0)
    row, first, size = row[owner[listed]], start[codes[listed]], size[codes[listed]]
    ends = np.cumsum(size)
    both = np.zeros(len(own) * m, dtype=np.int64)
    at = 0
    while at < len(listed):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + _PACK, side="right")))
        some = size[at:to]
        other = owner[np.repeat(first[at:to] - (ends[at:to] - some - done), some) + np.arange(ends[to - 1] - done)]
        both += np.bincount(np.repeat(row[at:to], some) * m + other, minlength=len(both))
        at = to
    return both.reshape(len(own), m) + lacks.shape[1] - lacking[own][:, None] - lacking


def _least_reached(linked: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The smallest index that links reach from each set.  ``linked``: a row for each of ``own``, a column for each set."""
    m = linked.shape[1]
    group = np.arange(m)
    while True:
        before = group.copy()
        group[own] = np.minimum(group[own], np.where(linked, group, m).min(1))
        group = np.minimum(group, np.where(linked, group[own][:, None], m).min(0))
        group = group[group]
        if (group == before).all():
            return group


def _links(percent: int):
    """Of each set of a region: a set of its group, and the number of documents it links to."""
    def run(table: pa.Table) -> pa.Table:
        home, ids = table["home"].to_numpy(), table["set_id"].to_numpy()
        sizes, copies = table["n"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
        own = np.flatnonzero(home)
        both = overlaps([np.frombuffer(x.as_buffer(), dtype=np.int64) for x in table["shingles"]], own)
        linked = 100 * both >= percent * (sizes[own][:, None] + sizes - both)
        linked[np.arange(len(own)), own] = False
        if table["part"][0].as_py():
            linked[:, own] = False  # these met in part 0
        links = np.where(home, 0, copies[own] @ linked)
        links[own] += linked @ copies
        return pa.table({"set_id": ids, "tie": ids[_least_reached(linked, own)], "links": links.astype(np.int64)})

    return run


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, region_sets: int = REGION_SETS) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more.

    Returns ``key, n_shingles, component_id, n_links``, a row for each row of ``docs``.
    ``component_id`` is the smallest key that links reach, the document itself included;
    ``n_links`` counts the other rows that the document links to, its copies among them.
    Null and empty texts have no shingles and link with nothing; a null key is never the
    smallest.  Repeated rows link like any others.
    """
    parts = partitions(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    sets = staged(docs.select(key, text).mapInArrow(_describe, f"_key {kind}, n_shingles bigint, set_id bigint"), "shingle-sets")
    postings = docs.select(text).mapInArrow(_postings(parts), schema("owners", "sizes", "shingles"))
    shared = postings.groupBy("part").applyInArrow(frugal(_shared(parts)), schema("owners", "sizes", "shingles", "sets"))
    able = shared.groupBy("part").applyInArrow(frugal(_candidates(percent)), "set_id bigint, n bigint, shingles binary, rare array<bigint>")
    able = staged(able, "candidate-sets")

    rare = able.select("set_id", F.explode("rare").alias("shingle"))
    least = rare.groupBy("shingle").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    islands = connected(rare.join(least, "shingle").select(F.col("set_id").alias("a"), "b"))
    copies = staged(sets.filter("set_id is not null").groupBy("set_id").agg(F.min("_key").alias("first"), F.count("*").alias("copies")), "set-copies")
    islands = islands.select(F.col("component").alias("island"), F.col("node").alias("set_id")).join(copies.drop("first"), "set_id")
    islands = staged(able.drop("rare").join(islands, "set_id"), "islands")
    large = islands.groupBy("island").agg(F.sum(weight()).alias("weight")).filter(F.col("weight") > region_sets).select("island")
    large = staged(large, "large-islands")
    regions = islands.join(large, "island", "left_anti").withColumnRenamed("island", "region").withColumns({"part": F.lit(0), "home": F.lit(True)})
    cut = not large.isEmpty()
    if cut:
        regions = regions.unionByName(cut_regions(islands.join(large, "island", "left_semi"), 1 - percent / 100, region_sets))
    found = regions.groupBy("region", "part").applyInArrow(frugal(_links(percent)), "set_id bigint, tie bigint, links bigint")
    if cut:  # a set may have been in several regions
        found = staged(found, "region-links")
        ties = connected(found.select(F.col("set_id").alias("a"), F.col("tie").alias("b"))).select(F.col("node").alias("set_id"), F.col("component").alias("tie"))
        found = found.groupBy("set_id").agg(F.sum("links").alias("links")).join(ties, "set_id", "left")

    links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    groups = staged(copies.join(found, "set_id", "left").select("set_id", "first", F.coalesce("tie", "set_id").alias("group"), links.alias("n_links")), "set-groups")
    first = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "group").select(F.col("set_id").alias("_of"), "component_id", "n_links")
    return sets.join(named, F.col("set_id") == F.col("_of"), "left").select(
        F.col("_key").alias(key), "n_shingles", F.coalesce("component_id", "_key").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
