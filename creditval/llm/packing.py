"""Packing tokenised documents into sequences of fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that still
fits; then its smallest piece gives way to two others if these fill the widened gap
more tightly.  Pieces of equal length are alike, so the plan is made for the counts
of each length - a table no longer than a sequence, whatever the corpus - and one
pattern serves as many sequences as the counts allow.  Tasks then look up the place of
each piece by its number among those of its length.  The token ids stay with their piece.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditval.llm.byte_bpe import encoder
from creditval.llm.tables import staged

#: Numbers within a length stay below this; (length, number) is looked up as one long.
_RANKS = 1 << 44
#: Up to so many counts of tasks and lengths are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def fill(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Patterns of lengths that use up ``counts``: how many sequences follow each, and how often each length is in it."""
    counts = {s: n for s, n in counts.items() if n}
    sizes, patterns = sorted(counts), []
    while sizes:
        used: Counter = Counter()
        gap = capacity
        at = len(sizes)
        while gap and at:
            at = bisect_right(sizes, gap, 0, at)
            if at:
                size = sizes[at - 1]
                n = min(counts[size] - used[size], gap // size) if used else 1
                used[size] += n
                gap -= n * size
                if counts[size] == used[size] or size > gap:
                    at -= 1
        if gap and used.total() > 1:
            smallest = min(used)
            two = _two_that_fit(sizes, counts, used - Counter([smallest]), gap + smallest)
            if sum(two) > smallest:
                used = used - Counter([smallest]) + Counter(two)
        times = min(counts[s] // n for s, n in used.items())
        patterns.append((times, dict(used)))
        for s, n in used.items():
            counts[s] -= n * times
            if not counts[s]:
                sizes.remove(s)
    return patterns


def _two_that_fit(sizes: list[int], counts: dict[int, int], used: Counter, gap: int) -> tuple[int, ...]:
    """The two unpacked lengths with the largest sum up to ``gap``."""
    best, low, high = (), 0, bisect_right(sizes, gap) - 1
    while low <= high:
        a, b = sizes[low], sizes[high]
        if used[b] >= counts[b]:
            high -= 1
        elif used[a] >= counts[a] or (low == high and used[a] + 2 > counts[a]):
            low += 1
        elif a + b > gap:
            high -= 1
        else:
            if a + b > sum(best):
                best = (a, b)
            if a + b == gap:
                break
            low += 1
    return best


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, read on the driver.  Every
    document ends with ``end_id``; null texts count as empty.  Only the first piece of a
    document can be shorter than ``capacity``.  Returns ``key, piece, start, length, ids``
    and, for :func:`pack`, ``_task`` and ``_number``: each task numbers its pieces of equal length.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = encoder(definition), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            row, piece, start, length, number, tokens = [], [], [], [], [], [np.zeros(0, np.int32)]
            for i, ids in enumerate(bpe.encode_column(batch[1])):
                tokens.append(np.append(ids, np.uint32(end_id)).astype(np.int32))
                total = len(tokens[-1])
                at = 0
                for n, end in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    row.append(i)
                    piece.append(n)
                    start.append(at)
                    length.append(end - at)
                    number.append(seen[end - at])
                    seen[end - at] += 1
                    at = end
            borders = pa.array(np.append(0, np.cumsum(length, dtype=np.int64)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.ListArray.from_arrays(borders, pa.array(np.concatenate(tokens))), pa.array([task] * len(row), pa.int32()), pa.array(number, pa.int64())],
                [key, "piece", "start", "length", "ids", "_task", "_number"],
            )

    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids array<int>, _task int, _number bigint")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``: no sequence is longer than ``capacity``, none has a gap.

    ``pieces`` is a written table of :func:`token_pieces`.  The numbers that tasks gave to
    their pieces are carried on from task to task, so the ids need no shuffle.
    """
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    of_tasks = staged(pieces.groupBy("length", "_task").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    counts = {r[0]: r[1] for r in of_tasks.groupBy("length").agg(F.sum("count")).collect()}  # a row for each length
    runs, given, sequence = [], Counter(), 0
    for times, used in fill(counts, capacity):
        place = 0
        for size, n in used.items():
            runs.append((size * _RANKS + given[size], n, sequence, place))
            given[size] += n * times
            place += n * size
        sequence += times
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    firsts = of_tasks.drop("count")
    if firsts.count() <= BROADCAST_ROWS:
        firsts = F.broadcast(firsts)
    ranked = pieces.join(firsts, ["length", "_task"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place_of(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy().astype(np.int64), rank.to_numpy()
        first, n, sequence, place = runs[np.searchsorted(runs[:, 0], size * _RANKS + rank, side="right") - 1].T
        number = rank - first % _RANKS
        return pa.StructArray.from_arrays([pa.array(sequence + number // n), pa.array(place + number % n * size)], ["sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("_task", "_number")]
    return ranked.withColumn("_place", place_of("length", F.col("_before") + F.col("_number"))).select(*kept, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise, cut and pack ``docs``: ``key, piece, start, length, ids, sequence_id, offset``."""
    pieces = staged(token_pieces(docs, tokenizer, end_id, capacity, key, text), "token-pieces")
    return pack(pieces, capacity)
