"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, and all but the last return the columns
of the documents table. ``run`` writes every stage as Parquet below the shared
folder and reads it back, so a restarted task never repeats earlier stages.
Documents are told apart by doc_id; rows without one cannot be judged and go with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm import exact, packing, passages, quality_rules, similar
from lossbook.llm.frames import read_documents, saved


def _only(docs: DataFrame, verdict: DataFrame, kept: str) -> DataFrame:
    return docs.join(verdict.where(kept).select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _only(docs, quality_rules.judge(docs), "kept")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each exact text, and one row of each repeated row."""
    kept = exact.exact_groups(docs).where("kept").select("doc_id", F.col("text_sha256").alias("_sha256"))
    rows = docs.withColumn("_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return rows.join(kept, ["doc_id", "_sha256"], "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return _only(docs, similar.similar_groups(docs), "doc_id = component_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of 50 words and more that an earlier document holds; n_chars follows the new text."""
    changed = passages.without_repeats(docs).select("doc_id", F.col("sig").alias("_sig"), F.col("text").alias("_text_left"))
    joined = docs.withColumn("_sig", F.xxhash64("text")).join(changed, ["doc_id", "_sig"], "left")
    new = {"text": F.coalesce("_text_left", "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_text_left").isNull(), F.col("n_chars")).otherwise(F.length("_text_left")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(new).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return packing.pack_texts(docs)


STAGES = [("quality_rules", reject_low_quality), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("passage_dedup", cut_repeated_passages), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
