"""The corpus pipeline stage by stage on the small documents table with odd rows added."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from lossbook.llm.frames import saved


def test_stages_keep_columns_and_take_effect(spark, sf0001, odd_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"kept": F.lit("mine"), "component_id": F.lit(7)})
    odd = odd_docs.select(F.col("doc_id") + 5000, "text", F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("long"), "kept", F.lit(7))
    docs = docs.union(odd).union(docs.limit(20))
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, before, sf0001), "test-stage")
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert 0 < after.count() <= before.count()
        assert after.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        if name == "exact_dedup":
            assert after.count() == before.select("text").distinct().count()
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, sf0001)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
