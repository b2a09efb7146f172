"""Chat conversations as token ids with a mask of what a model is to learn.

Every turn reads ``<turn>role<says>text</turn>``.  The three marks have ids of their own, after those
of the tokenizer.  Roles and texts are encoded one by one and put between them, so no token
spans a border.  Where a text itself holds a mark, a backslash after its ``<`` keeps it apart:
``</turn>`` is written ``<\\/turn>``, and each backslash already there stays.  So the text form can be tokenised
anew, and every text comes back as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.llm.byte_bpe import encoder

MARKS = ("<turn>", "<says>", "</turn>")
#: A conversation of more turns than this takes several rows.
ROW_TURNS = 10_000


class ChatTokens:
    """Ids of marked turns by a byte-level BPE vocabulary, given as the text of its ``tokenizers`` file."""

    def __init__(self, definition: str):
        self._bpe = encoder(definition)
        self.marks = np.arange(self._bpe.size, self._bpe.size + len(MARKS), dtype=np.int32)
        strings = [*MARKS, *self._bpe.special]
        first, rest = ("|".join(sorted({re.escape(x) for x in found})) for found in ((s[0] for s in strings), (s[1:] for s in strings)))
        self._plain, self._escaped = rf"({first})(\\*)({rest})", re.compile(rf"({first})\\(\\*)({rest})")

    def segments(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text alone, its marks escaped; null counts as empty."""
        return [x.astype(np.int32) for x in self._bpe.encode_column(pc.replace_substring_regex(texts, self._plain, r"\1\\\2\3"))]

    def text(self, ids: np.ndarray) -> str:
        """The text of one segment, as it was before it was escaped."""
        return self._escaped.sub(r"\1\2\3", self._bpe.decode(ids))

    def written(self, ids: np.ndarray) -> str:
        """Whole turns with their marks, as text."""
        cuts = np.flatnonzero(ids >= self.marks[0])
        parts = np.split(ids, np.sort(np.append(cuts, cuts + 1)))
        return "".join(MARKS[p[0] - self.marks[0]] if len(p) == 1 and p[0] >= self.marks[0] else self._bpe.decode(p) for p in parts)

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of each turn."""
        opens, says, ends = (np.flatnonzero(ids == m).tolist() for m in self.marks)
        return [(self.text(ids[a + 1: b]), self.text(ids[b + 1: c])) for a, b, c in zip(opens, says, ends, strict=True)]


@lru_cache(maxsize=1)
def chat_tokens(definition: str) -> ChatTokens:
    return ChatTokens(definition)


def _assembled(tokens: ChatTokens, rows: pa.RecordBatch, learned: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all turns, which of them to learn, and where each turn begins."""
    opens, says, ends = (tokens.marks[i: i + 1] for i in range(3))
    roles, texts = tokens.segments(rows["role"]), tokens.segments(rows["text"])
    ids = np.concatenate([x for role, text in zip(roles, texts, strict=True) for x in (opens, role, says, text, ends)])
    n_role, n_text = np.array([len(x) for x in roles]), np.array([len(x) for x in texts])
    borders = np.append(0, np.cumsum(n_role + n_text + 3))
    chosen = pc.fill_null(pc.equal(rows["role"], learned), False).to_numpy(zero_copy_only=False)
    steps = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(steps, (borders[:-1] + n_role + 2)[chosen], 1)
    np.add.at(steps, (borders[1:] - 1)[chosen], -1)
    return ids, np.cumsum(steps[:-1]) > 0, borders


def format_conversations(turns: DataFrame, tokenizer: str, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         learned: str = "assistant") -> DataFrame:
    """The token ids of each conversation and the mask of the texts of role ``learned``.

    ``tokenizer`` is the path of a byte-level BPE file, read on the driver.  Returns ``key, part, n_turns, ids,
    learn, whole``.  Turns go by their number; turns of equal or no number by role, then by a hash of the text.
    Null roles and texts count as empty; turns without a key form one conversation; repeated rows stay.

    A long conversation is spread over tasks and takes several rows, in the order of ``part``; it is ``whole`` if the task
    saw turns of other conversations on both sides, so that no other row can belong to it.
    """
    definition, kind = Path(tokenizer).read_text(encoding="utf-8"), turns.schema[key].dataType.simpleString()
    place = [F.col(c) for c in ("key", "turn", "role", "tie")]
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*place).sortWithinPartitions(*place).select("key", "role", "text")

    def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, bool]]:
        """Batches cut where a conversation ends, the first row of each conversation in them, and whether more rows follow."""
        held = None
        for batch in batches:
            if held is not None:
                batch = pa.concat_batches([held, batch])
            if batch.num_rows:
                codes = batch["key"].dictionary_encode("encode").indices.to_numpy()
                first = np.append(0, np.flatnonzero(np.diff(codes)) + 1)
                cut = int(first[-1]) if batch.num_rows - first[-1] < ROW_TURNS else batch.num_rows
                if cut:
                    yield batch.slice(0, cut), first[first < cut], cut < batch.num_rows
                held = batch.slice(cut)
        if held is not None and held.num_rows:
            yield held, np.zeros(1, np.int64), False

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = chat_tokens(definition), TaskContext.get().partitionId() << 32
        closed = False  # whether the row before ended its conversation
        for batch, first, more in whole_conversations(batches):
            ids, learn, borders = _assembled(tokens, batch, learned)
            n, starts = len(first), pa.array(np.append(borders[first], len(ids)), pa.int32())
            whole = np.ones(n, dtype=bool)
            whole[0], whole[-1] = closed and (n > 1 or more), more and (n > 1 or closed)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(first)), pa.array(np.arange(part, part + n)), pa.array(np.diff(np.append(first, batch.num_rows))),
                 pa.ListArray.from_arrays(starts, pa.array(ids)), pa.ListArray.from_arrays(starts, pa.array(learn)), pa.array(whole)],
                [key, "part", "n_turns", "ids", "learn", "whole"],
            )
            part, closed = part + n, more

    return rows.mapInArrow(formatted, f"`{key}` {kind}, part bigint, n_turns bigint, ids array<int>, learn array<boolean>, whole boolean")


def conversation_digests(formatted: DataFrame, tokenizer: str, key: str = "conv_id") -> DataFrame:
    """What the rows of :func:`format_conversations` say when read back, one row for each conversation.

    Returns ``key, n_turns, turns_sha256`` (role, line feed, text, line feed of every turn), ``loss_chars,
    loss_sha256`` (the texts to learn, one after the other) and ``formatted_chars``.  Tasks digest whole conversations; the
    texts of others meet in one task for each, which hashes them row by row.
    """
    definition, kind = Path(tokenizer).read_text(encoding="utf-8"), formatted.schema[key].dataType.simpleString()
    counts = ("n_turns", "loss_chars", "formatted_chars")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chat_tokens(definition)
        for batch in batches:
            found = []
            for ids, learn, whole in zip(batch["ids"], batch["learn"], batch["whole"].to_pylist(), strict=True):
                ids, learn = ids.values.to_numpy(), learn.values.to_numpy(zero_copy_only=False)
                turns = "".join(f"{role}\n{text}\n" for role, text in tokens.turns(ids))
                runs = np.flatnonzero(np.diff(learn, prepend=False, append=False)).reshape(-1, 2).tolist()
                loss = "".join(tokens.text(ids[a:b]) for a, b in runs)
                texts = [turns.encode(), loss.encode()]
                found.append((int((ids == tokens.marks[0]).sum()), len(loss), len(tokens.written(ids)), *(hashlib.sha256(x).digest() if whole else x for x in texts)))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch[key], batch["part"], batch["whole"], *(pa.array(x, pa.int64()) for x in columns[:3]), *(pa.array(x, pa.binary()) for x in columns[3:])],
                ["key", "part", "whole", *counts, "turns", "loss"],
            )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None  # key, counts and hashes of the conversation whose rows are coming in
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or now[0] != row["key"]:
                    if now:
                        done.append(now)
                    now = (row["key"], [0, 0, 0], [hashlib.sha256(), hashlib.sha256()])
                now[1][:] = [a + row[c] for a, c in zip(now[1], counts, strict=True)]
                for i, c in enumerate(("turns", "loss")):
                    if row["whole"]:
                        now[2][i] = row[c]
                    else:
                        now[2][i].update(row[c])
            yield digests(done, batch.schema)
        if now:
            yield digests([now], batch.schema)

    def digests(found: list, schema: pa.Schema) -> pa.RecordBatch:
        hexed = [[x.hex() if isinstance(x, bytes) else x.hexdigest() for x in f[2]] for f in found]
        columns = {key: [f[0] for f in found], "n_turns": [f[1][0] for f in found], "turns_sha256": [h[0] for h in hexed], "loss_chars": [f[1][1] for f in found],
                   "loss_sha256": [h[1] for h in hexed], "formatted_chars": [f[1][2] for f in found]}
        kinds = [schema.field("key").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns.values(), kinds, strict=True)], list(columns))

    parts = formatted.mapInArrow(read, f"key {kind}, part bigint, whole boolean, n_turns bigint, loss_chars bigint, formatted_chars bigint, turns binary, loss binary")
    return parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(
        joined, f"`{key}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
