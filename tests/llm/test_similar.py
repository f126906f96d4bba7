"""Near-duplicate components against comparing all pairs in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lossbook.llm import components, similar
from lossbook.llm.frames import saved


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    parent = {d: d for d in texts}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 4 * len(x) <= 5 * len(y) and 4 * len(y) <= 5 * len(x) and root(a) != root(b):
                both = len(x & y)
                if 100 * both >= 80 * (len(x) + len(y) - both):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {(d, len(sets[d]), root(d)) for d in texts}


def check(spark, texts):
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in texts.items()], "doc_id long, text string, component_id string, n long")
    assert {tuple(r) for r in similar.similar_groups(docs.repartition(5)).collect()} == expected(texts)


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    for size in (0, 1, 40, 3000):
        common, one, two = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (size, size // 2, 7))
        a, b = (similar.sketch(np.concatenate([common, own])).view(np.uint8) for own in (one, two))
        assert np.unpackbits(a ^ b).sum() <= len(one) + len(two)


def test_families_of_edited_copies(spark):
    """Made-up documents at all distances from one another, with a passage that most of them share."""
    rng = random.Random(11)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, texts = new(30), {}
    for family in range(25):
        base = new(rng.choice([1, 3, 4, 5, 6, 9, 20, 60, 200])) + (passage if family % 3 else [])
        for _ in range(rng.choice([1, 2, 5, 25])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(words).upper() if rng.random() < 0.2 else "\n".join(words)
    texts |= {900: None, 901: "", 902: " \n", 903: "one", 904: "One", 905: "one two", 906: "a " * 50, 907: "a " * 70}
    check(spark, texts)


def test_barely_similar_family_is_not_paired_throughout(spark, monkeypatch):
    """Made-up copies of one text with one or two other words each, so that most pairs lie near the limit."""
    rng = random.Random(5)
    base, texts, left = [f"b{i}" for i in range(150)], {}, []
    for d in range(200):
        words = list(base)
        for at in rng.sample(range(5, 145), 1 + d % 2):
            words[at] = f"x{d}"
        texts[d] = " ".join(words)
    remaining = similar._remaining

    def counted(*args):
        pairs = remaining(*args)
        left.append(pairs.count())
        return pairs

    monkeypatch.setattr(similar, "_remaining", counted)
    check(spark, texts)
    assert left[0] < len(texts)


def test_no_plan_holds_many_joins(spark, monkeypatch):
    """Spark plans every join again after each stage, which takes memory however few the documents are."""
    joins = []

    def counted(df, *args):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return saved(df, *args)

    monkeypatch.setattr(similar, "saved", counted)
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*words[:58], f"end{i}"])) for i in range(6)], "doc_id long, text string")
    assert {r.component_id for r in similar.similar_groups(docs).collect()} == {0}
    assert max(joins) <= 12


def test_chain_of_links(spark):
    """Each document drops some words of the one before: the ends of the chain are linked only through it."""
    words = [f"c{i}" for i in range(400)]
    check(spark, {i: " ".join(words[8 * i:8 * i + 120]) for i in range(30)})


def test_small_documents_table(spark, sf0001):
    check(spark, {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()})


def test_empty_table(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("one_task", [0, 1000])
@pytest.mark.parametrize("links", [[(i, i + 1) for i in range(40)], [(5, 1), (9, 5), (7, 8)], []])
def test_components(spark, monkeypatch, links, one_task):
    monkeypatch.setattr(components, "ONE_TASK", one_task)
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {40: {n: 0 for n in range(41)}, 3: {1: 1, 5: 1, 9: 1, 7: 7, 8: 7}, 0: {}}[len(links)]
