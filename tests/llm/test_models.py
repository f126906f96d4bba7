"""Classifier and language models: held-out accuracy, odd rows and small exact cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.llm import language, quality_model


def test_tables_learn_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x, y)
    test = rng.random((2000, 4))
    right = (model.score(test) > 0.5) == ((test[:, 0] > 0.5) ^ (test[:, 1] > 0.5))
    assert right.mean() > 0.93 and (0, 1) in model.pairs


def test_quality_of_held_out_documents(spark, sf001):
    scored = quality_model.scored_documents(spark, sf001)
    rows = scored.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    auc = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert auc > 0.9 and np.mean(good >= 0.3) > 0.95


def test_language_of_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").collect()
    assert len(rows) > 200 and np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_probabilities_sum_to_one(spark):
    texts = ["the cat sat on the mat", "a cat and a hat"]
    codes, _, _ = language.letters(texts)
    model = language.learn(spark.createDataFrame([("en", t) for t in texts], "lang string, text string")).models[0]
    alphabet = sorted(set(codes.tolist()))
    for context in ("the", " ca", "zzz"):
        after, where, _ = [np.array([ord(c) for x in alphabet for c in context + chr(x)], np.uint32), np.repeat(np.arange(len(alphabet)), 4), 0]
        spans, _ = language.ngrams(after, where)
        assert model.probability(spans).sum() == pytest.approx(1, abs=1e-3)


def test_models_grow_with_the_ngrams(spark):
    """Made-up letter strings with more different n-grams than 2 ** 20: unseen ones stay unseen, all probabilities below 1."""
    rng = np.random.default_rng(7)
    alphabet = np.array([chr(c) for c in range(0x4E00, 0x4E00 + 3000)])
    learned, other = ["".join(rng.choice(alphabet, 200_000)) for _ in range(8)], "".join(rng.choice(alphabet, 20_000))
    model = language.learn(spark.createDataFrame([("zh", t) for t in learned], "lang string, text string")).models[0]
    codes, row, _ = language.letters([other])
    spans, _ = language.ngrams(codes, row)
    assert len(model.tables["g4"][0]) > 1_500_000
    assert np.mean(model._get("g4", spans["g4"]) > 0) < 0.01 and model.probability(spans).max() <= 1


def test_parts_give_the_same_languages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.unionByName(docs.limit(5))  # rows with a repeated doc_id stay
    rows = lambda **how: sorted((r.doc_id, r.lang_pred, round(r.score, 6), r.accepted) for r in language.identify(docs, F.col("doc_id") % 4 != 2, **how).collect())
    whole = rows()
    tables = language.model_tables(language.count_ngrams(docs.where("doc_id % 4 <> 2"))).count()
    assert len(whole) == docs.count() and rows(part_rows=tables // 3) == whole


def test_odd_texts(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.col("kept"))
    found = {r.doc_id: r for r in language.identify(docs, F.lit(True)).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        assert (found[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= found[doc_id].score <= 1
    assert language.identify(docs, F.lit(False)).where("lang_pred <> 'und'").count() == 0
    scores = quality_model.score(quality_model.text_features(docs), quality_model.fit(np.zeros((0, 15)), np.zeros(0)))
    assert scores.where("score BETWEEN 0 AND 1").count() == len(texts)
