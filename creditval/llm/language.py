"""The language of documents and pages, from all evidence at hand.

Bayes' rule joins what the text says (byte-trigram likelihoods), what the document
declares, and where it comes from.  The prior of a host is learned from the texts of
the corpus: the counts of languages of a host are smoothed by those of its registered
domain, these by those of the address suffix, and these by the whole corpus.  So a
host with few pages borrows from its surroundings, and ``.de`` counts for German as
far as the corpus bears it out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.llm.bytetext import _LOWER, blocks
from creditval.llm.tables import row_fraction, staged

UNKNOWN = "und"
#: Labelled rows of each language that the text model learns from, about, and the fewest for a language to count.
SAMPLE_ROWS, LEAST_ROWS = 1000, 5
_CELLS = 1 << 16
#: Trigrams overlap, so a text counts as so many independent ones per trigram, and as this many at most.
_INDEPENDENT, _MOST = 0.2, 60.0
#: Weight of the surroundings in a host's prior, as a number of documents.
SMOOTHING = 20.0
#: Chance that a declared language is wrong.
DECLARED_WRONG = 0.1


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A cell for each run of three bytes, A-Z lower-cased."""
    low = _LOWER[data].astype(np.uint32)
    cells = low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA77) + low[2:] * np.uint32(0xC2B2AE3D)
    cells ^= cells >> np.uint32(15)
    cells *= np.uint32(0x2C1B3C6D)
    return cells >> np.uint32(16)


@dataclass(frozen=True)
class TextModel:
    """``weights[i]``: log-likelihood of each trigram cell in ``languages[i]``; the last language is ``UNKNOWN``, with all cells alike."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, column: pa.Array) -> np.ndarray:
        """Of each text, the probability of each language at equal priors; equal for texts without trigrams."""
        out = []
        for _, data, offsets in blocks(column):
            cells = _trigrams(data) if len(data) > 2 else np.zeros(0, np.uint32)
            a, b = np.minimum(offsets[:-1], len(cells)), np.minimum(np.maximum(offsets[1:] - 2, offsets[:-1]), len(cells))
            n = np.maximum(b - a, 1)
            total = np.empty((len(a), len(self.languages)))
            for i, w in enumerate(self.weights):
                sums = np.concatenate(([0.0], np.cumsum(w[cells], dtype=np.float64)))
                total[:, i] = (sums[b] - sums[a]) / n
            total *= np.minimum(_MOST, (b - a) * _INDEPENDENT)[:, None]
            total = np.exp(total - total.max(1, keepdims=True))
            out.append(total / total.sum(1, keepdims=True))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def _cell_counts(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return np.bincount(_trigrams(data), minlength=_CELLS) if len(data) > 2 else np.zeros(_CELLS, np.int64)


def _model(counts: dict[str, np.ndarray]) -> TextModel:
    """Naive Bayes from how often each trigram cell occurs in each language."""
    names = sorted(counts)
    weights = [np.log((counts[x] + 0.05) / (counts[x] + 0.05).sum()) for x in names]
    return TextModel((*names, UNKNOWN), np.array([*weights, np.full(_CELLS, -np.log(_CELLS))], dtype=np.float32))


def fit_text_model(texts: list[str], languages: list[str]) -> TextModel:
    """Naive Bayes over trigram cells, from labelled texts."""
    names = [x for x in set(languages) if languages.count(x) >= LEAST_ROWS] or set(languages)
    return _model({name: _cell_counts("\n".join(t for t, x in zip(texts, languages, strict=True) if x == name).encode()) for name in names})


def train_text_model(docs: DataFrame, text: str = "text", declared: str = "lang") -> TextModel:
    """A model of every language that at least ``LEAST_ROWS`` documents with text declare.

    The languages are counted over all of ``docs``.  Each is learned from about
    ``SAMPLE_ROWS`` documents, drawn from the whole table whatever its order.  Tasks count the
    trigrams, so no text is sent to the driver.
    """
    rows = docs.select(F.col(text).alias("t"), primary(F.col(declared)).alias("l"), row_fraction(docs).alias("at")).filter("l is not null and length(t) > 20")
    found = {r["l"]: r["count"] for r in rows.groupBy("l").count().collect()}  # a row for each language
    found = {x: n for x, n in found.items() if n >= LEAST_ROWS} or found
    if not found:
        return _model({})
    share = F.create_map(*(F.lit(v) for x, n in found.items() for v in (x, SAMPLE_ROWS / n)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for t, x in zip(batch["t"].to_pylist(), batch["l"].to_pylist(), strict=True):
                texts.setdefault(x, []).append(t)
            for x, own in texts.items():
                counts[x] = counts.get(x, 0) + _cell_counts("\n".join(own).encode())
        for x, n in counts.items():
            cells = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([x] * len(cells), pa.string()), pa.array(cells, pa.int64()), pa.array(n[cells], pa.int64())], ["l", "cell", "n"])

    drawn = rows.filter(F.col("at") < F.element_at(share, F.col("l"))).select("t", "l")
    cells = drawn.mapInArrow(count, "l string, cell bigint, n bigint").groupBy("l", "cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = {x: np.zeros(_CELLS, np.int64) for x in found}
    for x, own in cells.groupby("l"):
        counts[x][own["cell"]] = own["n"]
    return _model(counts)


def primary(declared: Column) -> Column:
    """``de`` of ``de-AT`` or ``DE_at``; null if nothing or ``und`` is declared."""
    tag = F.regexp_extract(F.lower(F.trim(declared)), "^[a-z]{2,3}", 0)
    return F.when(~tag.isin("", UNKNOWN), tag)


def _sums(df: DataFrame, by: list[str], counts: str, n: int) -> DataFrame:
    return df.groupBy(*by).agg(F.array(*(F.sum(F.col(counts)[i]) for i in range(n))).alias(counts))


def _smoothed(own: str, outer: str) -> Column:
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(own, outer, lambda c, p: (c + SMOOTHING * p) / (total + SMOOTHING))


def host_priors(evidence: DataFrame, languages: int) -> DataFrame:
    """``host, prior``: the share of each language for every host, smoothed by its domain, suffix and the corpus."""
    hosts = _sums(evidence, ["host"], "p", languages)
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise(""))
    domains = _sums(hosts, ["domain", "suffix"], "p", languages)
    suffixes = _sums(domains, ["suffix"], "p", languages)
    corpus = F.broadcast(_sums(suffixes, [], "p", languages).select(F.col("p").alias("all")))  # one row
    even = F.array(*[F.lit(1.0 / languages)] * languages)
    suffixes = suffixes.join(corpus.withColumn("even", even).select(_smoothed("all", "even").alias("all")))
    suffixes = suffixes.select(F.col("suffix").alias("of_suffix"), _smoothed("p", "all").alias("outer"))
    domains = domains.join(suffixes, F.col("suffix") == F.col("of_suffix")).select(F.col("domain").alias("of_domain"), _smoothed("p", "outer").alias("outer"))
    return hosts.join(domains, F.col("domain") == F.col("of_domain")).select("host", _smoothed("p", "outer").alias("prior"))


def identify(docs: DataFrame, model: TextModel, key: str = "doc_id", text: str = "text", declared: Column | None = None, host: Column | None = None) -> DataFrame:
    """The most likely language of each row.

    ``declared`` is a language tag and ``host`` a host name or another name of the source;
    null in either is no evidence.  Returns ``key, language, confidence, text_language,
    declared``, a row for each row of ``docs``.  ``language`` is ``und`` where no
    language explains the text better than chance, and for null and empty texts.  A text
    that no language of the model explains has the declared one if the model lacks that.
    """
    kind, n = docs.schema[key].dataType.simpleString(), len(model.languages)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.posteriors(batch["_text"])
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch["_declared"], batch["_host"], pa.array(list(p), pa.list_(pa.float64()))], [key, "_declared", "host", "p"]
            )

    none = F.lit(None).cast("string")
    rows = docs.select(
        key, F.col(text).alias("_text"), primary(none if declared is None else declared).alias("_declared"),
        F.lower(F.coalesce(none if host is None else host, F.lit(""))).alias("_host"),
    )
    evidence = staged(rows.mapInArrow(likelihoods, f"`{key}` {kind}, _declared string, host string, p array<double>"), "language-evidence")
    names = F.array(*map(F.lit, model.languages))
    priors = host_priors(evidence, n).withColumnRenamed("host", "_of_host")
    claims = F.transform(names, lambda x: F.when(F.col("_declared").isNull() | ~F.array_contains(names, F.col("_declared")), 1.0)
                         .when(x == F.col("_declared"), 1.0 - DECLARED_WRONG).otherwise(DECLARED_WRONG / max(1, n - 1)))
    joint = F.zip_with(F.zip_with("p", "prior", lambda a, b: a * b), claims, lambda a, b: a * b)
    best = lambda p: F.element_at(names, F.array_position(p, F.array_max(p)).cast("int"))
    no_text = F.array_max("p") - F.array_min("p") < 1e-9
    judged = evidence.join(priors, F.col("host") == F.col("_of_host")).withColumn("joint", joint)
    unmodelled = (best(F.col("joint")) == UNKNOWN) & F.col("_declared").isNotNull() & ~F.array_contains(names, F.col("_declared"))
    return judged.select(
        key, F.when(no_text, UNKNOWN).when(unmodelled, F.col("_declared")).otherwise(best(F.col("joint"))).alias("language"),
        F.when(no_text, 0.0).otherwise(F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)).alias("confidence"),
        F.when(no_text, UNKNOWN).otherwise(best(F.col("p"))).alias("text_language"), F.col("_declared").alias("declared"),
    )
