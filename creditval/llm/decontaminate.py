"""Finding passages of benchmark items in documents, with built-in functions only.

A document holds an item if a window of the item's size is similar to it by 0.8 or more.

1. Windows.  Only those that share a run of five words with the item, in the same
   place, can be similar; a join on the hashes of these runs finds them.
2. SimHash.  Each window and each item has a fingerprint of 64 bits.  It is cut into one
   block more than bits may differ, so fingerprints within the radius share a block;
   an index of the blocks finds them, and the number of differing bits is then counted.
3. Similarity.  What remains is compared exactly: the shingles that both have, each
   weighted by how often it occurs, against those that either has.

An item of fewer than five words is one shingle, its whole word sequence: documents that have it word for word hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.llm.tables import staged

SHINGLE_WORDS = 5
#: Bits by which fingerprints may differ.  At a similarity of 0.8 about 10 do, so over 31 practically never.
RADIUS = 31
#: Benchmarks of up to so many shingles are sent to all tasks; larger ones are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000
_SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Lower-cased words, parted by white space."""
    return F.split(F.btrim(F.lower(text), F.lit(_SPACES)), r"[ \t-\r]+")


def shingles(array: str) -> Column:
    """Hashes of the runs of five words, in order; the array needs five words or more."""
    run = ", ".join(f"{array}[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(f"transform(sequence(0, size({array}) - {SHINGLE_WORDS}), i -> xxhash64({run}))")


def simhash(array: str) -> Column:
    """64 bits: each is set if it is set in most of the hashes; repeated hashes count as often as they occur."""
    ones = f"aggregate({array}, 0, (n, h) -> n + cast(shiftright(h, b) & 1L as int))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (f, b) -> f | shiftleft(if(2 * {ones} > size({array}), 1L, 0L), b))")


def _blocks(fingerprint: str) -> Column:
    """(number, bits) of each of RADIUS + 1 blocks of two bits."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.expr(f"shiftright({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("bits")) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over all shingles of two arrays, each counted as often as it occurs."""
    count = lambda array: f"size(filter({array}, y -> y = x))"
    shared = f"aggregate(array_intersect({a}, {b}), 0, (n, x) -> n + least({count(a)}, {count(b)}))"
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", least: float = 0.8) -> DataFrame:
    """Items found in documents: ``key, item, start_word, n_words, bits_apart, similarity``, the best window for each pair.

    Null and empty texts and null keys of items take no part.  Documents with the same key and text count as one.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    wanted = benchmark.select(F.col(item).alias("item"), words(F.col(item_text)).alias("words")).filter("item is not null and words[0] != ''")
    wanted = staged(wanted.dropDuplicates(["item", "words"]), "benchmark-words")
    items = wanted.filter(F.size("words") >= SHINGLE_WORDS).withColumn("own", shingles("words")).select("item", "own", simhash("own").alias("mark"))
    items = staged(items, "benchmark-items")
    runs = items.select("item", F.size("own").alias("n"), F.posexplode("own").alias("at", "shingle"))
    few = (items.agg(F.sum(F.size("own"))).first()[0] or 0) <= BROADCAST_SHINGLES
    known = F.broadcast if few else lambda df: df

    body = docs.select(row.alias("row"), words(F.col(text)).alias("words")).filter(F.size("words") >= SHINGLE_WORDS)
    seen = body.select("row", (F.size("words") - SHINGLE_WORDS + 1).alias("runs"), F.posexplode(shingles("words")).alias("place", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("runs") - F.col("n")))
    windows = seen.join(known(runs), "shingle").select("row", "item", start.alias("start"), "n").distinct()
    windows = staged(windows.groupBy("row").agg(F.collect_set(F.struct("item", "start", "n")).alias("windows")), "benchmark-windows")

    suspects = docs.select(F.col(key).alias("_key"), row.alias("row"), F.col(text).alias("_text")).join(windows, "row").dropDuplicates(["row"])
    suspects = suspects.select("_key", "row", "windows", words(F.col("_text")).alias("words")).withColumn("all", shingles("words"))
    cut = suspects.select("_key", "row", F.explode(F.expr("transform(windows, w -> struct(w.item as item, w.start as start, slice(all, w.start + 1, w.n) as seen))")).alias("w"))
    cut = cut.select("_key", "row", "w.*").withColumn("print", simhash("seen"))
    index = items.select(F.col("item").alias("of"), "own", "mark", F.explode(_blocks("mark")).alias("b"))
    near = cut.withColumn("b", F.explode(_blocks("print"))).join(known(index.withColumnRenamed("b", "c")), (F.col("item") == F.col("of")) & (F.col("b") == F.col("c")))
    apart = F.expr("bit_count(print ^ mark)")
    near = near.filter(apart <= RADIUS).dropDuplicates(["row", "item", "start"]).withColumn("similarity", weighted_similarity("seen", "own"))
    found = F.struct("similarity", (-F.col("start")).alias("before"), (F.size("seen") + SHINGLE_WORDS - 1).alias("n_words"), apart.alias("bits_apart"))
    best = near.filter(F.col("similarity") >= least).groupBy("row", "item").agg(F.first("_key").alias(key), F.max(found).alias("f"))
    best = best.select(key, F.col("item").alias(item), (-F.col("f.before")).alias("start_word"), "f.n_words", "f.bits_apart", "f.similarity")
    for n in [r[0] for r in wanted.select(F.size("words")).distinct().collect() if r[0] < SHINGLE_WORDS]:
        short = wanted.filter(F.size("words") == n).select("item", F.xxhash64("words").alias("shingle"))
        runs = docs.select(F.col(key).alias("_key"), row.alias("row"), words(F.col(text)).alias("words")).filter(F.size("words") >= n)
        runs = runs.select("_key", "row", F.posexplode(F.expr(f"transform(sequence(0, size(words) - {n}), i -> xxhash64(slice(words, i + 1, {n})))")).alias("place", "shingle"))
        held = runs.join(known(short), "shingle").groupBy("row", "item").agg(F.first("_key").alias(key), F.min("place").alias("start_word"))
        best = best.unionByName(held.select(
            key, F.col("item").alias(item), "start_word", F.lit(n).alias("n_words"), F.lit(0).alias("bits_apart"), F.lit(1.0).cast("double").alias("similarity")
        ))
    return best
