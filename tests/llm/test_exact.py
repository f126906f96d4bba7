"""Exact de-duplication against grouping in plain Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from lossbook.llm import exact


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {(d, max(g), len(g), d == max(g)) for g in groups.values() for d in g}


def found(df):
    return {tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept").collect()}


ROWS = [(1, "a b"), (2, "a b"), (3, "a  b"), (4, None), (5, ""), (6, "x" * 200_000), (7, "x" * 200_000),
        (8, "x" * 199_999 + "y"), (9, "é"), (10, "é")] + [(100 + i, "hot") for i in range(1200)]


def test_groups_of_equal_texts(spark):
    docs = spark.createDataFrame([(d, t, "z") for d, t in ROWS], "doc_id long, text string, keep_id string")
    assert found(exact.exact_groups(docs)) == expected(ROWS)


def test_fingerprints_compose_over_chunks_of_huge_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    whole = {tuple(r) for r in exact.fingerprints(docs).collect()}
    assert {tuple(r) for r in exact.fingerprints(docs, huge_bytes=1000).collect()} == whole
    data = bytes(range(256)) * 700
    left, right = data[:70_001], data[70_001:]
    assert exact.combine(exact.fingerprint(left), exact.fingerprint(right), len(right)) == exact.fingerprint(data)


def test_colliding_fingerprints_do_not_merge_different_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    weak = exact.fingerprints(docs).withColumns({"h0": F.lit(0).cast("long"), "h1": F.lit(0).cast("long"), "n_bytes": F.lit(0).cast("long")})
    assert found(exact.exact_groups(docs.where("doc_id < 11"), weak.where("doc_id < 11"))) == expected(ROWS[:10])


def test_empty_table(spark):
    assert exact.exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
