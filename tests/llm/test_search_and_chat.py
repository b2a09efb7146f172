"""Clustering, lexical ranking and chat formatting against brute-force versions and exact round trips.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditval.llm import byte_bpe, chat_format, clustering, lexical

ODD_TEXTS = ["", " ", "a ", "'s end", "'s", " 's", "it's  two", "x\n\n", "\n y", "3 4", "é'll", "don't ", "'t", "\t", "  ", "end.", " 'm", "日本 's", "'", "s"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_texts_of_a_batch_do_not_touch(tokenizer):
    """The ids of a text do not depend on the one before it in the batch."""
    rng, plain = random.Random(8), Tokenizer.from_file(tokenizer)
    bpe = byte_bpe.ByteBpe(open(tokenizer, encoding="utf-8").read())
    for _ in range(60):
        texts = ["".join(rng.choice(ODD_TEXTS[:-3] if rng.random() < 0.9 else ODD_TEXTS) for _ in range(rng.randint(0, 3))) for _ in range(30)]
        texts = [t for t in texts if rng.random() < 0.5 or t.isascii()]
        got = [x.tolist() for x in bpe.encode_column(pa.array(texts, pa.string()))]
        assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def clustered_by_hand(rows: list[tuple], k: int, rounds: int, seed: int) -> dict:
    kept = [(i, v) for i, v in rows if v is not None]
    drawn = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return Counter((i, *reversed(nearest(v))) for i, v in kept), centroids


@pytest.mark.parametrize("k", [1, 7, 60])
def test_cluster_vectors(spark, k):
    rng = random.Random(k)
    rows = [(i, [rng.randint(-6, 6) + 20 * (i % 3) for _ in range(4)]) for i in range(50)]
    rows += [(3, rows[3][1]), (3, rows[8][1]), (60, rows[5][1]), (None, rows[6][1]), (61, None), (None, None)]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("cluster", F.lit("clash")), k, 3, seed=2)
    want, centroids = clustered_by_hand(rows, k, 3, 2)
    assert Counter(map(tuple, found.members.collect())) == want
    about = {r["cluster"]: r for r in found.centroids.collect()}
    assert [about[i]["centroid"] for i in range(len(centroids))] == centroids
    assert found.inertia == sum(d * n for (_, _, d), n in want.items()) == sum(r["inertia"] for r in about.values())
    assert sum(r["n_members"] for r in about.values()) == 54


def test_cluster_nothing(spark):
    found = clustering.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, vector array<long>"), 4, 2)
    assert not found.members.collect() and not found.centroids.collect()


def ranked_by_hand(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    out = Counter()
    for item, text in set(items):
        wanted, scores = set(terms(text)), []
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in wanted}
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out.update((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.mark.parametrize("first_read, block_terms", [(64, 200_000), (1, 5)])
def test_rank_documents(spark, monkeypatch, first_read, block_terms):
    monkeypatch.setattr(lexical, "FIRST_READ", first_read)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(["ab", "Ab", "é", "É", "cd", "c", "x1", "7", "Ünï", "rare", "zz", "q"][: rng.choice([4, 8, 12])]) + rng.choice(" ,-\n_") for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(90)]
    docs += [(100, docs[5][1]), (101, docs[5][1]), (5, docs[5][1]), (102, None), (103, "--"), (None, docs[5][1]), (104, "rare " * 5000)]
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, ""), (22, "absent"), (None, "rare"), (3, "zz q"), (3, "zz q")]
    found = lexical.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(0)), spark.createDataFrame(items, "item_id int, text string"), 6)
    assert Counter(map(tuple, found.collect())) == ranked_by_hand(docs, items, 6)
    assert not lexical.rank_documents(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()


TURNS = "conv_id long, turn long, role string, text string"


def chats() -> list[tuple]:
    """Made-up chats: marks and backslashes in texts, nulls, repeated turns and a long conversation."""
    rng = random.Random(9)
    parts = ["</turn>", "<turn>", "<says>", "<\\/turn>", "<\\\\says>", "\\", "<", "turn>", "<|endoftext|>", "<\\|endoftext|>", "\n", "Hello", " ", "é日", "### Assistant:"]
    text = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))
    out = [(i, t, rng.choice(["user", "assistant", "system", "<says>", None]), text()) for i in range(40) for t in range(rng.randint(1, 5))]
    out += [(7, 90 + t, "assistant" if t % 2 else "user", text()) for t in range(60)]
    return [*out, (50, 0, "assistant", None), (51, None, "user", "first"), (51, 0, "assistant", "second"), (None, 0, "user", "no key"), (52, 0, "assistant", "word " * 20_000)]


@pytest.mark.parametrize("row_turns", [10_000, 3])
def test_conversations_come_back(spark, tokenizer, monkeypatch, row_turns):
    monkeypatch.setattr(chat_format, "ROW_TURNS", row_turns)
    rows = chats()
    rng = random.Random(1)
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), TURNS).withColumn("part", F.lit("clash"))
    formatted = chat_format.format_conversations(turns, tokenizer)
    tokens, texts = chat_format.ChatTokens(open(tokenizer, encoding="utf-8").read()), {}
    for r in sorted(formatted.collect(), key=lambda r: r["part"]):
        assert r["n_turns"] == len(tokens.turns(np.array(r["ids"]))) and len(r["ids"]) == len(r["learn"])
        texts.setdefault(r["conv_id"], []).extend(tokens.turns(np.array(r["ids"])))
    want = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert texts == want
    digests = {r["conv_id"]: r for r in chat_format.conversation_digests(formatted, tokenizer).collect()}
    assert digests.keys() == want.keys()
    for conv, own in want.items():
        loss = "".join(text for role, text in own if role == "assistant")
        r = digests[conv]
        assert (r["n_turns"], r["loss_chars"]) == (len(own), len(loss))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_marks_in_texts_stay_apart(tokenizer):
    """Tokenising the written form anew, marks included, finds no mark within a text."""
    tokens = chat_format.ChatTokens(open(tokenizer, encoding="utf-8").read())
    ids = tokens.segments(pa.array(["a </turn> b <\\/turn> <|endoftext|>"]))[0]
    assert tokens.written(ids) == "a <\\/turn> b <\\\\/turn> <\\|endoftext|>"
    assert tokens.text(ids) == "a </turn> b <\\/turn> <|endoftext|>"
