"""Ranking documents for text queries by the words they share, without scoring all of them.

A document's score for an item is the sum of what each of the item's terms adds (its
impact).  Lists of impacts are read from the top down, as in the NRA algorithm ("no random
access"): what was read of a document is the lower end of its score, and what its other terms
could still add, judged by how far their lists have been read, gives the upper end.
Reading goes on until no other document can enter the best ``k`` and the scores of those
that can are known exactly.

Documents are never shuffled.  A first pass keeps the items' terms of each document and
counts over the whole table; each task then reads the lists of its own documents, batch by
batch, and what it found so far spares the later batches most of their lists.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from creditval.llm.bytetext import RangeHashes, blocks
from creditval.llm.tables import staged

_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Items are ranked together until their terms are this many; tasks hold that much vocabulary.  More items take more passes.
BLOCK_TERMS = 200_000
#: First stretch read of every list; each further one is twice as long.
FIRST_READ = 64


def _hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (A-Z lower-cased), and the index of each row's first one."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_TERM[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # terms do not run on from one row into the next
    begins[inner] = inside[inner + 1]
    ends[inner] = inside[inner]
    starts = np.flatnonzero(begins)
    return RangeHashes(_LOWER[data]).of(starts, np.flatnonzero(ends)), np.searchsorted(starts, offsets)


def _item_terms(text: str | None) -> np.ndarray:
    """The distinct terms of an item, as hashes."""
    found = b" ".join({t.lower() for t in _TERM.findall((text or "").encode())})
    return np.unique(_hashed_terms(np.frombuffer(found, np.uint8), np.array([0, len(found)]))[0])


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[Row, np.ndarray]]]:
    """The items with their terms, a bounded number of terms at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        terms = _item_terms(row[1])
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        block.append((row, terms))
        size += len(terms)
    if block:
        yield block


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Of each document its number of terms, and which of ``vocabulary`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                hashes, first = _hashed_terms(data, offsets)
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[term] == hashes
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                cells, counts = np.unique(owner[hit] * len(vocabulary) + term[hit], return_counts=True)
                borders = pa.array(np.searchsorted(cells, np.arange(len(offsets)) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(row, len(offsets) - 1), pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(borders, pa.array(cells % len(vocabulary), pa.int32())), pa.ListArray.from_arrays(borders, pa.array(counts, pa.int32()))],
                    ["key", "n", "terms", "counts"],
                )

    return docs.mapInArrow(run, "key bigint, n bigint, terms array<int>, counts array<int>")


class ImpactLists:
    """What each term adds to the scores of a batch of documents, from the most down."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        length = 10 + 90 * batch["n"].to_numpy() * n_docs // n_terms
        doc = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
        term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
        order = np.lexsort((-impact, term))
        self.n_docs, self._doc, self._impact = batch.num_rows, doc[order], impact[order]
        self._ends = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score is among the ``k`` best and at least ``least``, ties included, and these scores."""
        at, ends = self._ends[terms], self._ends[terms + 1]
        terms, at, ends = terms[at < ends], at[at < ends], ends[at < ends]
        low, seen = np.zeros(self.n_docs, np.int64), np.zeros((self.n_docs, len(terms)), dtype=bool)
        able, step = np.arange(self.n_docs), FIRST_READ
        while True:
            most = np.array([self._impact[a] if a < b else 0 for a, b in zip(at, ends, strict=True)], dtype=np.float64)
            high = low[able] + (~seen[able] @ most).astype(np.int64)  # whole numbers below 2^53
            if self.n_docs > k:
                least = max(least, int(np.partition(low, -k)[-k]))
            able, high = able[high >= least], high[high >= least]
            if (high == low[able]).all():
                return able, low[able]
            for i in np.flatnonzero(at < ends):
                read = slice(at[i], min(at[i] + step, ends[i]))
                doc = self._doc[read]
                low[doc] += self._impact[read]
                seen[doc, i] = True
            at, step = np.minimum(at + step, ends), 2 * step


def _ranked(index: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each task for every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            if not batch.num_rows:
                continue
            lists, keys = ImpactLists(batch, weights, n_docs, n_terms), batch["key"].to_numpy()
            for i, terms in enumerate(items):
                own, scores = held[i]
                found, new = lists.best(terms, k, max(1, int(scores[k - 1])) if len(scores) == k else 1)
                if len(found):
                    own, scores = np.append(own, keys[found]), np.append(scores, new)
                    order = np.lexsort((own, -scores))[:k]
                    held[i] = own[order], scores[order]
        item = np.repeat(np.arange(len(items)), [len(own) for own, _ in held])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), *(pa.array(np.concatenate(x), pa.int64()) for x in zip(*held, strict=True))], ["item", "doc_id", "score"]
        )

    return index.mapInArrow(run, "item int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest score for each item: ``item, rank`` from 1, ``doc_id, score``.

    Both tables have ``text``; ``key`` is a long.  Terms are runs of ASCII letters, digits and
    characters beyond ASCII, with A-Z lower-cased.  A term that few documents hold weighs more, a
    document that repeats it gains less each time, and long documents need more repeats.
    Scores are whole numbers; equal ones go by the smaller key, and documents with score 0 are left
    out.  Null texts have no terms.  Documents without a key count in the statistics but are not
    returned.  Equal rows of ``items`` count once; repeated documents count each.
    """
    spark, kind = docs.sparkSession, items.schema[item].dataType.simpleString()
    out = None
    for block in _item_blocks(items.select(F.col(item), F.col(text)).distinct()):
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        if not len(vocabulary):
            continue
        index = staged(_index(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")), vocabulary), "term-index")
        n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, held in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # bounded by the block's terms
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        wanted = [np.searchsorted(vocabulary, terms) for _, terms in block]
        found = _ranked(index.filter("key is not null"), wanted, weights, n_docs, max(1, n_terms), k)
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row[0]) for i, (row, _) in enumerate(block)], f"item int, name {kind}")
        found = found.join(F.broadcast(names), "item").select(F.col("name").alias(item), "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], f"`{item}` {kind}, rank int, doc_id bigint, score bigint")
