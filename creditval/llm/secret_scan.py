"""Finding secrets in text.

Three patterns find secrets by their form: assignments to names such as
``password``, access keys that begin with ``AKIA`` and long hexadecimal numbers.
A fourth kind, ``random``, needs no such form: two character Markov models, one of
random strings and one of ordinary words and identifiers, are compared by the
log-likelihood ratio of each token that is long enough for them to tell apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditval.llm.tables import row_fraction

KINDS = ("assign", "access", "hex", "random")
#: Rows of the corpus that the models learn from, about, and the ordinary words or found secrets of each, at most.
SAMPLE_ROWS, SAMPLE_WORDS = 2000, 400
#: Random strings that the models learn from.
SAMPLE_STRINGS = 4000
#: Token lengths with a threshold of their own; longer tokens have that of the last.
LENGTHS = range(8, 33)
#: A threshold lies so many standard deviations above ordinary tokens, and counts if this share of random strings exceeds it.
DEVIATIONS, FOUND = 6.0, 0.98

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
_IN_TOKEN = np.array([bool(re.match("[A-Za-z0-9+/_=-]", chr(c))) for c in range(128)])
_ALPHABETS = ("0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8) & 127


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio, random against ordinary, of each pair of characters, and the least mean ratio of a random
    token by its length: infinite where the models cannot tell."""

    ratio: np.ndarray
    least: np.ndarray

    def spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the random tokens in a text."""
        inside = np.concatenate(([False], _IN_TOKEN[codes], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        a, b = edges[::2], edges[1::2]
        least = self.least[np.minimum(b - a, len(self.least) - 1)]
        a, b, least = (x[np.isfinite(least)] for x in (a, b, least))
        if not len(a):
            return a, b
        sums = np.concatenate(([0.0], np.cumsum(self.ratio[codes[:-1], codes[1:]])))
        random = (sums[b - 1] - sums[a]) / (b - a - 1) > least
        return a[random], b[random]

    def is_random(self, token: str) -> bool:
        a, b = self.spans(_codes(token))
        return len(a) == 1 and b[0] - a[0] == len(token)


def _transitions(strings: Iterable[str]) -> np.ndarray:
    counts = np.full((128, 128), 0.05)
    for s in strings:
        c = _codes(s)
        np.add.at(counts, (c[:-1], c[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


def _identifiers(words: list[str], rng: np.random.Generator, n: int) -> list[str]:
    """``n`` strings of ordinary words, joined and written as in identifiers, paths and headings."""
    out = []
    for i in range(n):
        parts = [words[j] for j in rng.integers(0, len(words), 9)]
        style = (str, str, str.upper, str.capitalize)[i % 4]
        out.append(("", "_", "-", "/")[i // 4 % 4].join(map(style, parts)))
    return out


def fit_randomness(random_strings: list[str], ordinary: list[str], seed: int = 11) -> RandomnessModel:
    """Fit both models from four fifths of the labelled strings, and the threshold of each length from the rest."""
    rng = np.random.default_rng(seed)
    words = sorted(set(ordinary))
    rng.shuffle(words)
    held_words = set(words[::5])
    learned, held = [w for w in ordinary if w not in held_words] or ordinary, [w for w in ordinary if w in held_words]
    strings = [s for i, s in enumerate(random_strings) if i % 5] or random_strings
    ratio = _transitions(strings) - _transitions([*learned, *_identifiers(learned, rng, SAMPLE_STRINGS)])
    usual, random = _identifiers(held, rng, SAMPLE_STRINGS), random_strings[::5]
    least = np.full(LENGTHS[-1] + 1, np.inf)
    for n in reversed(LENGTHS):
        a, b = (np.array([ratio[c[:-1], c[1:]].mean() for c in (_codes(s[:n]) for s in x if len(s) >= n)] or [0.0]) for x in (usual, random))
        limit = max(0.0, float(a.mean() + DEVIATIONS * a.std()))
        if (b > limit).mean() < FOUND:
            break  # shorter tokens tell even less
        least[n] = limit
    return RandomnessModel(ratio, least)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings to learn from in each text, spread over all of it: its ordinary words, or its secrets if it has any."""
    def spread(strings: list[str]) -> list[str]:
        return strings[:: -(-len(strings) // SAMPLE_WORDS) or 1]

    for batch in batches:
        ordinary, random_strings = [], []
        for t in batch[0].to_pylist():
            found = list(known_secrets(t))
            random_strings.append(spread([t[a:b] for kind, a, b in found if kind != "assign"]))
            ordinary.append([] if found else spread([w for w in _WORD.findall(t) if sum(c.isdigit() for c in w) < 4]))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.string())) for x in (ordinary, random_strings)], ["ordinary", "random"])


def train_randomness(docs: DataFrame, text: str = "text", seed: int = 11) -> RandomnessModel:
    """Models from a sample: words of about ``SAMPLE_ROWS`` documents without a secret of known form, drawn from the
    whole table whatever its order, and from all of each text, are labelled ordinary, their found secrets and ``SAMPLE_STRINGS`` generated strings random."""
    texts = docs.select(F.col(text).alias("t"), row_fraction(docs).alias("at")).filter(F.length("t") > 0)
    drawn = texts.filter(F.col("at") < SAMPLE_ROWS / max(1, texts.count())).select("t")
    rng, ordinary, random_strings = np.random.default_rng(seed), [], []
    for row in drawn.mapInArrow(_labelled, "ordinary array<string>, random array<string>").collect():
        ordinary += row["ordinary"]
        random_strings += row["random"]
    for i in range(SAMPLE_STRINGS):
        alphabet = _ALPHABETS[i % len(_ALPHABETS)]
        random_strings.append("".join(alphabet[j] for j in rng.integers(0, len(alphabet), 32)))
    return fit_randomness(random_strings, ordinary or ["identifier", "configuration", "documentation"])


def known_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets of known form, kind by kind."""
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def random_tokens(text: str, model: RandomnessModel) -> Iterator[tuple[str, int, int]]:
    """Tokens with letters that the models call random."""
    for a, b in zip(*(x.tolist() for x in model.spans(_codes(text))), strict=True):
        if any(c.isalpha() for c in text[a:b]):
            yield "random", a, b


def _apart(found: Iterable[tuple[str, int, int]], known: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Those of ``found`` that overlap none of ``known``."""
    starts, ends = [], []
    for _, a, b in sorted(known, key=lambda x: x[1]):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    for kind, a, b in found:
        before = bisect_left(starts, b)  # spans that begin before this one ends
        if not before or ends[before - 1] <= a:
            yield kind, a, b


def find_secrets(docs: DataFrame, model: RandomnessModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document: ``key, secrets``, an array of ``(kind, start, end)`` in code points.

    Spans are ordered by start, then by kind in the order of ``KINDS``.  A ``random``
    span that overlaps one of known form is left out.  Null and empty texts have none.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            out = []
            for t in batch[1]:
                t = t.as_py() or ""
                known = list(known_secrets(t))
                found = [*known, *_apart(random_tokens(t, model), known)]
                found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(out, shape)], [key, "secrets"])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def redact(docs: DataFrame, model: RandomnessModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns and rows stay."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            at = batch.schema.get_field_index(text) if at is None else at
            out = []
            for t in batch[at]:
                t = t.as_py()
                if t:
                    parts, done = [], 0
                    for _, a, b in sorted([*known_secrets(t), *random_tokens(t, model)], key=lambda x: x[1]):
                        if b > done:
                            parts += [t[done:a], mark] if a >= done else []
                            done = b
                    t = "".join([*parts, t[done:]])
                out.append(t)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
