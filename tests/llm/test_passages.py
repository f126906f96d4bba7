"""Repeated passages against a table of every window in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from lossbook.llm import passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(texts):
    """doc_id -> words that stay, by checking every window of every document."""
    first: dict = {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc_id)
    out = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        gone = {i + k for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < doc_id for k in range(50)}
        out[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return out


def check(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS kind")
    left = {r.doc_id: r for r in passages.without_repeats(rows).collect()}
    want = expected(texts)
    for doc_id, text in texts.items():
        words = words_of(text)
        if doc_id in left:
            assert left[doc_id].n_words == len(words) and left[doc_id].n_removed == len(words) - len(want[doc_id])
            words = words_of(left[doc_id].text)
        assert words == want[doc_id], doc_id


def test_made_up_passages_of_all_lengths(spark):
    rng = random.Random(3)
    new = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [new(n) for n in (49, 50, 51, 80, 130, 700)]
    texts = {i: "  ".join([new(rng.randrange(70)), rng.choice(shared), "\n", new(rng.randrange(70)), rng.choice(shared)]) for i in range(150)}
    texts |= {200: None, 201: "", 202: shared[5], 203: shared[5], 204: new(49), 205: shared[1], 206: "a " * 300, 207: "a " * 60, 208: shared[0]}
    check(spark, texts)


def test_small_documents_table(spark, sf0001):
    check(spark, {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()})


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_kept_words_at_both_ends(spark, tmp_path):
    """Made-up texts that begin and end with the letter f or a form feed, also where a passage was cut out."""
    shared = " ".join(f"w{i}" for i in range(60))
    texts = {0: shared, 1: "for what it is made of", 2: f"\x0cfirst half\x0c{shared}", 3: f"f {shared} f", 4: "\x0c"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.kept_sha256 for r in passages.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(" ".join(words).encode()).hexdigest() for i, words in expected(texts).items()}
