"""From raw documents to packed training sequences.

``run`` takes the ``documents`` of a folder through the stages in turn.  Each stage reads
what the one before it wrote, so a failed run can go on from its last table.

Documents need ``text``, ``lang`` and ``source``; further columns pass through.  Those without text in a known
language, null and empty texts among them, go in the first stage.  Keys may be null or repeated: rows are told apart by
all their values, and of equal rows one stays.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditval.llm import decontaminate, jaccard_join, language, packing, queries, secret_scan
from creditval.llm.tables import staged

ROW = "_corpus_row_number"
#: Up to so many rejected rows are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each distinct row: document ids may be null or repeated."""
    return docs.withColumn(ROW, F.xxhash64(*docs.columns))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose number is in the table ``rejected``."""
    rejected = rejected.select(ROW).distinct()
    if rejected.count() <= BROADCAST_ROWS:
        rejected = F.broadcast(rejected)
    return _with_row(docs).join(rejected, ROW, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any known language."""
    model = language.train_text_model(docs)
    found = language.identify(_with_row(docs), model, key=ROW, declared=F.col("lang"), host=F.col("source"))
    return _without(docs, staged(found.filter(F.col("language") == language.UNKNOWN).select(ROW), "rejected-languages"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = staged(jaccard_join.similar_groups(_with_row(docs), key=ROW), "similar-documents")
    kept = _without(docs, groups.filter(F.col(ROW) != F.col("component_id")))
    twice = staged(groups.groupBy(ROW).count().filter("count > 1").select(ROW), "repeated-rows")
    if twice.isEmpty():
        return kept
    repeated = _with_row(kept).join(twice, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)
    return _without(kept, twice).unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(_with_row(docs), queries.read(spark, data_dir, "benchmark"), key=ROW)
    return _without(docs, staged(leaks.select(ROW), "benchmark-leaks"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    clean = secret_scan.redact(docs, secret_scan.train_randomness(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_similar),
    ("benchmark-leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
