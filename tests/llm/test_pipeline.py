"""What the query functions return and each pipeline stage keeps, on small tables that the tests write.

All texts and credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from creditval.llm import queries, url_filter

DOCS = "doc_id long, text string, lang string, source string, _row int, n_chars long"
KEY = "AKIA" + "ABCDEFGH12345678"
HEXES = "0123456789abcdef" * 2
WORDS = {"en": "the of and water house river stone people light morning".split(), "de": "der und nicht wasser haus fluss stein leute licht morgen".split()}


@pytest.fixture(scope="module")
def folder(spark) -> str:
    rng, path = random.Random(3), tempfile.mkdtemp(prefix="corpus-")
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    item = text("en", 40)
    rows = [(i, text(lang, 60), lang, f"src{i % 3}") for i in range(40) for lang in ("en", "de")]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    copied = rows[0][1]
    rows += [(100, copied, "en", "src0"), (101, copied + " more", "en", "src1"), (102, f"{text('en', 20)} {item} {text('en', 20)}", "en", "src0")]
    rows += [(103, f"{text('en', 30)} password = {HEXES} {text('en', 30)} {KEY}", "en", "src0"), (104, None, "en", "src0"), (105, "", None, None), (106, copied, "en", "src0")]
    docs = spark.createDataFrame([(*r, 1, len(r[1] or "")) for r in rows], DOCS)
    docs.unionByName(docs.filter("doc_id = 5")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = queries.read(spark, folder, "documents")
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.staged(stage(spark, docs, folder), f"test-{name}")
        if name != "packing":
            assert out.columns == docs.columns
        seen.append({r["doc_id"] for r in out.select("doc_id").collect()})
        texts = docs if name == "packing" else out
        docs = out
    known, once, clean, redacted, packed = seen
    everything = set(range(80)) | {100, 101, 102, 103, 106}
    assert known == everything
    assert len(once & {0, 100, 101, 106}) == 1 and once >= everything - {0, 100, 101, 106}
    assert clean == once - {102} and redacted == clean == packed
    (left,) = [r for r in texts.filter("doc_id = 103").collect()]
    assert KEY not in left["text"] and HEXES not in left["text"] and left["n_chars"] == len(left["text"])
    assert texts.filter("doc_id = 5").count() == 1


def test_digests_of_packed_documents(spark, folder):
    plain = Tokenizer.from_file(queries.tokenizer_path())
    texts = Counter((r["doc_id"], r["text"] or "") for r in queries.read(spark, folder, "documents").collect())
    want = Counter()
    for (i, text), n in texts.items():
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        want[i, 0, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))] += n
    got = queries.packed_documents(spark, folder).collect()
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want


def test_shards_hold_the_texts(spark, folder):
    texts = Counter((r["doc_id"], r["text"] or "") for r in queries.read(spark, folder, "documents").collect())
    got = queries.document_shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter({(i, len(t.encode()) + 16, zlib.crc32(t.encode())): n for (i, t), n in texts.items()})
    slots: dict = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(slots) < 40
    assert len({r["shard"] for r in got if r["doc_id"] in (0, 100, 106)}) == 1  # equal texts


def test_spans_of_secrets(spark, folder):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, folder, "documents").collect()}
    for r in queries.document_secrets(spark, folder).collect():
        text, spans = texts[r["doc_id"]], []
        for kind, pattern in (("assign", r"password = \w+"), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}")):
            spans += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, m in enumerate(re.finditer(pattern, text))]
        order = {"assign": 0, "access": 1, "hex": 2}
        known = [s for _, _, s in sorted(spans, key=lambda x: (x[0], order[x[2].split(":")[0]]))]
        assert r["base_sha256"] == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("random")] == known
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s.startswith(k) for s in known) for k in ("assign", "access", "hex"))


def test_reputation_shrinks_towards_the_domain(spark):
    rows = [("a.good.org", 1)] * 30 + [("b.good.org", 1)] * 20 + [("new.good.org", None)] + [("x.bad.com", 0)] * 40 + [("y.bad.com", 1)] + [("z.bad.com", None), ("other.net", None)]
    found = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, good int"), "host", "good").collect()}
    assert found["a.good.org"]["share"] > found["new.good.org"]["share"] > 0.7
    assert found["x.bad.com"]["share"] < found["z.bad.com"]["share"] < 0.3
    assert found["z.bad.com"]["share"] < found["y.bad.com"]["share"] < 1 and found["y.bad.com"]["n_labelled"] == 1
    assert 0.2 < found["other.net"]["share"] < 0.8
    assert all(r["share_low"] <= r["share"] <= r["share_high"] for r in found.values())
