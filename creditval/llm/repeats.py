"""Removing long strings that a corpus repeats, within and across documents.

Every byte goes that is covered by a string of ``length`` bytes which also starts
elsewhere.  A suffix array of the whole corpus would show such strings side by side;
this job builds it in blocks and only where it matters:

1. Difference cover.  Positions whose number modulo 91 is in a set of 10 are the cover
   sample: for any two suffixes there is an offset below 91 at which both are in it.  So
   if two strings of 400 bytes are equal, so are two sampled strings of 310 bytes inside
   them.  The samples are ranked by hash, bucket by bucket; a suffix without a repeated
   sample in reach cannot be repeated, and is never sorted.  Copies of a whole text do not
   make its samples repeated, and only texts with repeated samples are shuffled.
2. Buckets.  The other suffixes are dealt into buckets by the hash of their first 400
   bytes and sorted one bucket at a time.  Neighbours with equal hashes are repeats.

Strings are told apart by hashes of 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.llm.bytetext import RangeHashes, blocks, column_bytes
from creditval.llm.exchange import packed, schema, unpacked
from creditval.llm.tables import partitions, staged

PERIOD = 91
#: A perfect difference set: every number below 91 is the difference, modulo 91, of two members.
COVER = np.array([0, 1, 3, 9, 27, 49, 56, 61, 77, 81])
_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: Up to so many ids of texts with repeated samples are sent to all tasks; more are joined by a shuffle.
BROADCAST_TEXTS = 1_000_000
#: Positions are kept as 16-bit numbers within segments of this length.
_SEGMENT = 1 << 16


def _owned_ranges(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from ``first[i]`` on, ``counts[i]`` of them, for all i in turn, and each one's i."""
    owner = np.repeat(np.arange(len(first), dtype=np.int32), counts)
    return np.arange(len(owner)) + np.repeat(first - np.cumsum(counts) + counts, counts), owner


def _sampled(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the cover sample of a block's texts, their positions in the text and their owners."""
    size = length - PERIOD + 1
    at, owner = _owned_ranges(offsets[:-1], np.maximum(0, np.diff(offsets) - size + 1))
    place = at - offsets[:-1][owner]
    keep = _IN_COVER[place % PERIOD]
    at, owner, place = at[keep], owner[keep], place[keep]
    return RangeHashes(data).of(at, at + size), place, owner


def _repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _shared(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each value occurs with more than one owner."""
    order = np.argsort(values)
    first = np.flatnonzero(np.concatenate(([True], values[order][1:] != values[order][:-1])))[: len(values)]
    out = np.zeros(len(values), dtype=bool)
    if len(values):
        several = np.minimum.reduceat(owner[order], first) != np.maximum.reduceat(owner[order], first)
        out[order] = np.repeat(several, np.diff(np.append(first, len(values))))
    return out


def _witnesses(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values a task knows to be repeated, and which to send on: one of each."""
    known = _repeated(values)
    return known, ~pd.Series(values).duplicated().to_numpy()


def _samples(parts: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                values, _, owner = _sampled(data, offsets, length)
                ids = {"owners": batch["text_id"].to_numpy()[row: row + len(offsets) - 1]}
                known, sent = _witnesses(values)
                short = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                part = ((values >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                home = parts + (ids["owners"].astype(np.uint64) % np.uint64(parts)).astype(np.int64)
                for to, which in ((part, sent), (home[owner], known)):
                    if (out := packed(to[which], owner[which], ids, {"samples": short[which]})) is not None:
                        yield out

    return run


def _known(table: pa.Table, parts: int) -> pa.Table | None:
    """What tasks already knew to be repeated passes by the buckets."""
    part = table["part"][0].as_py()
    return table.set_column(0, "part", pa.array([part - parts] * table.num_rows, pa.int32())) if part >= parts else None


def _none(*columns: str) -> pa.Table:
    return pa.table({"part": pa.array([], pa.int32()), **{c: pa.array([], pa.binary()) for c in ("counts", *columns)}})


def _bucket(parts: int, value: str, kind: type, owners: dict[str, type], kept: dict[str, type]):
    """Sort one bucket; what occurs more than once goes back to its owner."""
    def run(table: pa.Table) -> pa.Table:
        if (known := _known(table, parts)) is not None:
            return known.select(["part", "counts", *owners, *kept])
        owner = np.repeat(np.arange(sum(len(x.as_buffer()) for x in table["counts"]) // 4, dtype=np.int32), unpacked(table, "counts", np.uint32))
        columns = {n: unpacked(table, n, k) for n, k in owners.items()}
        # Tasks know what a text repeats itself; copies of it come with the same owner.
        again = _shared(unpacked(table, value, kind), columns["owners"][owner])
        home = (columns["owners"].astype(np.uint64) % np.uint64(parts)).astype(np.int64)
        out = packed(home[owner[again]], owner[again], columns, {n: unpacked(table, n, k)[again] for n, k in kept.items()})
        return pa.Table.from_batches([out]) if out else _none(*owners, *kept)

    return run


def _by_text(value: str, kind: type, segments: bool):
    """Gather what came back for each text: its distinct values, sorted."""
    def run(table: pa.Table) -> pa.Table:
        codes, ids = pd.factorize(unpacked(table, "owners", np.int64))
        counts = unpacked(table, "counts", np.uint32)
        owner, values = np.repeat(codes, counts), unpacked(table, value, kind).astype(np.int64)
        if segments:
            values += np.repeat(unpacked(table, "segments", np.uint32).astype(np.int64) * _SEGMENT, counts)
        order = np.lexsort((values, owner))
        owner, values = owner[order], values[order]
        keep = np.concatenate(([True], (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])))
        owner, values = owner[keep], values[keep]
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        found = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        if segments:
            found = [_runs(x) for x in found]
        return pa.table({"text_id": pa.array(ids, pa.int64()), "found": pa.array([x.astype(np.uint32).tobytes() for x in found], pa.binary())})

    return run


def _runs(places: np.ndarray) -> np.ndarray:
    """First and last place of each run of consecutive places, one after the other."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return np.column_stack((places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)])).ravel()


def _windows(parts: int, length: int):
    """Suffixes with a repeated sample in reach, dealt by the hash of their first bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["found"]
            for row, data, offsets in blocks(batch["text"]):
                values, place, owner = _sampled(data, offsets, length)
                values = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                ends = np.searchsorted(owner, np.arange(len(offsets)))
                reach = np.zeros(len(data) + 1, dtype=np.int32)
                for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    own = np.frombuffer(found[row + i].as_buffer(), dtype=np.uint32)
                    at = np.searchsorted(own, values[a:b])
                    hit = place[a:b][own[np.minimum(at, len(own) - 1)] == values[a:b]]
                    last = offsets[i + 1] - offsets[i] - length
                    np.add.at(reach, offsets[i] + np.maximum(0, hit - PERIOD + 1), 1)
                    np.add.at(reach, offsets[i] + np.minimum(hit, last) + 1, -1)
                at = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
                if not len(at):
                    continue
                text = np.searchsorted(offsets, at, side="right") - 1
                place = at - offsets[text]
                new = np.concatenate(([True], (text[1:] != text[:-1]) | (place[1:] // _SEGMENT != place[:-1] // _SEGMENT)))
                owner, first = (np.cumsum(new) - 1).astype(np.int32), np.flatnonzero(new)
                ids = {"owners": batch["text_id"].to_numpy()[row + text[first]], "segments": (place[first] // _SEGMENT).astype(np.uint32)}
                values = RangeHashes(data).of(at, at + length)
                known, sent = _witnesses(values)
                home = parts + (ids["owners"].astype(np.uint64) % np.uint64(parts)).astype(np.int64)
                part = ((values >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
                for to, which in ((part, sent), (home[owner], known)):
                    kept = {"places": (place[which] % _SEGMENT).astype(np.uint16), "strings": values[which] if to is part else values[:0]}
                    if to is not part:
                        kept["strings"] = np.zeros(int(which.sum()), dtype=np.uint8)  # no longer needed
                    if (out := packed(to[which], owner[which], ids, kept)) is not None:
                        yield out

    return run


def _strip(length: int):
    """Cut the strings at the given places out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            removed, spans, kept = [], [], []
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                parts, done, n = [], 0, 0
                for first, last in np.frombuffer(batch["found"][i].as_buffer(), dtype=np.uint32).reshape(-1, 2).tolist():
                    if first > done or not n:
                        n += 1
                        parts.append(data[a + done: a + first].tobytes())
                    done = last + length
                kept.append(b"".join([*parts, data[a + done: b].tobytes()]))
                removed.append(b - a - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["text_id"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array(kept, pa.binary())],
                ["text_id", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, with_text: bool = False) -> DataFrame:
    """What is left of each document without its repeated strings of ``length`` bytes.

    Returns ``key, n_bytes, n_removed, n_spans, kept_sha256``, a row for each row of
    ``docs``, and with ``with_text`` also ``kept``, the remaining bytes.  Strings are judged on
    the input, so all copies of a string go.  Null texts count as empty.  ``length`` must
    exceed 91; shorter documents stay as they are.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    parts = partitions(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(body).alias("text_id"), body.alias("text"))
    about = rows.select("_key", "text_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    long_texts = rows.select("text_id", "text").filter(F.octet_length("text") >= length)

    samples = long_texts.mapInArrow(_once_each(_samples(parts, length)), schema("owners", "samples"))
    flagged = samples.groupBy("part").applyInArrow(_bucket(parts, "samples", np.uint32, {"owners": np.int64}, {"samples": np.uint32}), schema("owners", "samples"))
    flagged = staged(flagged.groupBy("part").applyInArrow(_by_text("samples", np.uint32, False), "text_id bigint, found binary"), "repeated-samples")
    if flagged.count() <= BROADCAST_TEXTS:
        long_texts = long_texts.join(F.broadcast(flagged.select("text_id")), "text_id", "left_semi")
    suspects = staged(long_texts.dropDuplicates(["text_id"]).join(flagged, "text_id"), "texts-with-repeats")

    strings = suspects.mapInArrow(_windows(parts, length), schema("owners", "segments", "places", "strings"))
    kinds = {"owners": np.int64, "segments": np.uint32}
    places = strings.groupBy("part").applyInArrow(_bucket(parts, "strings", np.uint64, kinds, {"places": np.uint16}), schema("owners", "segments", "places"))
    places = places.groupBy("part").applyInArrow(_by_text("places", np.uint16, True), "text_id bigint, found binary")
    cut = suspects.drop("found").join(places, "text_id").mapInArrow(_strip(length), "text_id bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    cut = staged(cut if with_text else cut.drop("kept"), "texts-without-repeats")

    copies = about.groupBy("text_id").agg(F.count("*").alias("copies")).filter("copies > 1")
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)  # the whole text also starts elsewhere
    found = about.join(copies, "text_id", "left").join(cut, "text_id", "left")
    result = found.select(
        F.col("_key").alias(key), "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, hashlib.sha256(b"").hexdigest()).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        *([F.when(whole, F.lit(b"")).otherwise(F.col("kept")).alias("kept"), "text_id"] if with_text else []),
    )
    if with_text:  # texts without any repeat are as they were
        unchanged = rows.select("text_id", F.col("text").cast("binary").alias("_text")).dropDuplicates(["text_id"])
        result = result.join(unchanged, "text_id").withColumn("kept", F.coalesce("kept", "_text")).drop("text_id", "_text")
    return result


def _once_each(run):
    """Let a task send equal texts of a batch on only once."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = ~pd.Series(batch["text_id"].to_numpy()).duplicated().to_numpy()
            yield batch.filter(pa.array(first))

    return lambda batches: run(distinct(batches))
