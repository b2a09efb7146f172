"""Token ids of many texts at once by a byte-level BPE vocabulary.

Byte-pair merges never cross the borders of pre-tokens (words, numbers, runs of
signs or white space), and most pre-tokens of a corpus repeat.  So the borders of a
whole block of texts are found by array operations, and merges run once for each
distinct pre-token.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken

from creditval.llm.bytetext import RangeHashes, blocks

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts with characters from here on are cut by the pattern itself: the classes below need no newer Unicode tables.
_TABLE_END = 0x250
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
_CLASSES = np.array([
    _SPACE if c in (*range(9, 14), 0x20, 0x85, 0xA0) else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _SIGN)
    for c in range(_TABLE_END)
], dtype=np.uint8)
#: Distinct pre-tokens whose ids are kept; the store starts anew beyond that.
KEPT = 100_000


def _byte_of() -> dict[str, int]:
    """The printable characters that stand for bytes in such vocabularies: printable Latin-1 as is, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for a ``tokenizers`` file, given as text, whose ids follow the order of merges.

    Special tokens that occur in a text get their own ids, as the ``tokenizers`` library does by default.
    """

    def __init__(self, definition: str):
        parsed, byte_of = json.loads(definition), _byte_of()
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self._line_feed = ranks[b"\n"]
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._starts, self._counts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        return self._encoding.decode_bytes(ids.tolist()).decode()

    @property
    def size(self) -> int:
        """Number of ids: they run from 0 up to this."""
        return self._encoding.n_vocab

    def _learn(self, missing: list[bytes]) -> None:
        """Store the ids of new pre-tokens.  Line feeds part them in one call: only white space can join with these."""
        texts = [x.decode() for x in missing]
        words = [i for i, x in enumerate(texts) if not x.isspace()]
        ids = np.array(self._encoding.encode_ordinary("\n".join([*(texts[i] for i in words), ""])), dtype=np.uint32)
        ends = np.flatnonzero(ids == self._line_feed)
        counts, starts = np.zeros(len(missing), np.int64), np.zeros(len(missing), np.int64)
        starts[words] = np.append(0, ends[:-1] + 1)[: len(words)]
        counts[words] = ends - starts[words]
        blank = [(i, self._encoding.encode_ordinary(x)) for i, x in enumerate(texts) if x.isspace()]
        for i, own in blank:
            starts[i], counts[i] = len(ids), len(own)
            ids = np.append(ids, np.array(own, np.uint32))
        self._starts = np.concatenate((self._starts, len(self._ids) + starts))
        self._counts = np.concatenate((self._counts, counts))
        self._ids = np.concatenate((self._ids, ids))

    def encode_column(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each row; null counts as empty."""
        for _, data, offsets in blocks(column):
            text = data.tobytes()
            odd = any(s.encode() in text for s in self.special)
            chars = np.frombuffer(text.decode().encode("utf-32-le"), dtype=np.uint32)
            if odd or (len(chars) and chars.max() >= _TABLE_END):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    yield self.encode(text[a:b].decode())
            else:
                yield from self._encode_block(data, offsets, chars)

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray, chars: np.ndarray) -> Iterator[np.ndarray]:
        rows = len(offsets) - 1
        if not len(chars):
            yield from (np.zeros(0, np.uint32) for _ in range(rows))
            return
        at = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        opens = np.zeros(len(chars) + 1, dtype=bool)  # first character of a text
        opens[np.searchsorted(at, offsets)] = True
        kind = _CLASSES[chars]
        before = np.concatenate((kind[:1], kind[:-1]))
        space = kind == _SPACE
        blank_before = np.zeros(len(chars), dtype=bool)
        blank_before[1:] = (chars[:-1] == 32) & ~opens[1:-1]
        last_space = space & ~opens[1:]
        last_space[:-1] &= ~space[1:]
        starts = np.where(space, (before != _SPACE) | last_space, (before != kind) & ~blank_before) | opens[:-1]
        self._contractions(chars, kind, opens, blank_before, starts)
        first = np.flatnonzero(starts)
        byte_start = at[first]
        byte_end = np.append(byte_start[1:], len(data))
        codes, distinct = pd.factorize(RangeHashes(data).of(byte_start, byte_end))
        if len(self._slots) > KEPT:
            self._forget()
        slots = [self._slots.get(h, -1) for h in distinct.tolist()]
        new = [i for i, s in enumerate(slots) if s < 0]
        added = range(0)
        if new:
            shown = np.zeros(len(distinct), dtype=np.int64)
            shown[codes[::-1]] = np.arange(len(codes))[::-1]  # where each distinct pre-token first occurs
            text = data.tobytes()
            self._learn([text[byte_start[j]: byte_end[j]] for j in shown[new].tolist()])
            added = range(len(self._slots), len(self._slots) + len(new))
            self._slots.update(zip(distinct[new].tolist(), added, strict=True))
        slot = np.array(slots, dtype=np.int64)
        slot[new] = added
        slot = slot[codes]
        counts = self._counts[slot]
        ends = np.cumsum(counts)
        ids = self._ids[np.repeat(self._starts[slot] - ends + counts, counts) + np.arange(ends[-1])]
        borders = np.append(0, ends)[np.searchsorted(byte_start, offsets)].tolist()
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            yield ids[a:b]

    @staticmethod
    def _contractions(chars, kind, opens, blank_before, starts) -> None:
        """'s, 't, 'm, 'd, 're, 've and 'll are pre-tokens of their own where the apostrophe begins one."""
        n = len(chars)
        for q in np.flatnonzero((chars == 39) & starts[:n] & ~blank_before).tolist():
            end = q + 1
            while end < n and end < q + 3 and not opens[end]:
                end += 1
            ending = "".join(map(chr, chars[q + 1: end]))
            length = 1 if ending[:1] and ending[0] in "stmd" else 2 if ending in ("re", "ve", "ll") else 0
            if length:
                starts[q + 1] = False
                if q + 1 + length < n and kind[q + 1 + length] == _LETTER:
                    starts[q + 1 + length] = True


@lru_cache(maxsize=1)
def encoder(definition: str) -> ByteBpe:
    """The encoder of this Python process, with the pre-tokens that earlier tasks have met."""
    return ByteBpe(definition)
