"""The operators applied to the whole corpus tables of a folder.

Each function takes a session and the folder that holds ``documents``, ``pages``,
``embeddings`` and ``benchmark`` as Parquet, and returns one row per document, page,
piece or found vector.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from creditval.llm import (
    clustering, decontaminate, jaccard_join, language, lexical, main_text, packing, repeats, secret_scan, sharding, topk, url_filter,
)

SHARDS = 40
NEIGHBOURS, QUERY_EVERY = 5, 50
DIMENSIONS, CLUSTERS, ROUNDS, FIRST_CENTROIDS = 64, 40, 5, 2
BEST_DOCUMENTS = 10
URL_RULES = [
    url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"), url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"), url_filter.Rule("block", "com/de/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC of each row's ids as little-endian 32-bit numbers."""
    values, borders = ids.values.to_numpy().astype("<i4"), ids.offsets.to_pylist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)], pa.int64())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, with a digest of each piece's token ids."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every 50th embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", topk.scaled("embedding", 256).alias("vector"))
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 16).cast("long")
    docs = read(spark, data_dir, "documents").select("doc_id", "text", size.alias("size"), F.xxhash64(text).alias("copies"))
    dealt = sharding.shard_by_size(docs, "size", "copies", SHARDS, "doc_id")  # the shards hold the texts
    return dealt.select(
        "doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by its text, its declared language and its source."""
    docs = read(spark, data_dir, "documents")
    return language.identify(docs, language.train_text_model(docs), declared=F.col("lang"), host=F.col("source"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, by the rules for addresses and its host's reputation."""
    judged = url_filter.filter_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "share")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of the spans of known form, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_randomness(docs))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles with another of the group."""
    return jaccard_join.similar_groups(read(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once in the corpus."""
    return repeats.remove_repeats(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or nearly so."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 numbers among 40, after five rounds of k-means, and how tight the clusters are."""
    vectors = read(spark, data_dir, "embeddings").filter(F.size("embedding") == DIMENSIONS).select("vec_id", topk.scaled("embedding", 256).alias("vector"))
    found = clustering.cluster_vectors(vectors, CLUSTERS, ROUNDS, seed=FIRST_CENTROIDS)
    about = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(found.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return found.members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    return lexical.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), BEST_DOCUMENTS)
