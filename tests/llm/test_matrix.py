"""The document-term matrix in shards."""

from __future__ import annotations

from lossbook.llm import matrix


def test_tasks_grow_with_the_shards(spark, monkeypatch):
    monkeypatch.setattr(matrix, "TASK_SHARDS", 1)
    docs = spark.range(0, 40, 1, 20).selectExpr("id AS doc_id", "concat('word', id, ' and more') AS text")
    shards = matrix.term_shards(docs)
    assert shards.count() == 20
    assert matrix.encoded_shards(shards).rdd.getNumPartitions() > 20


def test_lists_of_several_values_are_dealt_out_too(spark, monkeypatch):
    monkeypatch.setattr(matrix, "TASK_SHARDS", 1)
    shards = matrix.term_shards(spark.range(0, 40, 1, 20).selectExpr("id AS doc_id", "concat('word', id, ' and more') AS text"), spell=True)
    costs = shards.selectExpr("explode(words) AS word").distinct().selectExpr("word", "1L AS c", "2L AS leaning", "-3D AS cost")
    found = matrix.with_word_values(shards, costs)
    assert found.rdd.getNumPartitions() > 20
    assert {(len(r.at), *map(sum, (r.c, r.leaning, r.cost))) for r in found.collect()} == {(4, 4, 8, -12.0)}
