"""Quality measures against plain Python, and the thresholds' effect."""

from __future__ import annotations

import re

from lossbook.llm import quality_rules


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen: dict = {}
    for run in runs:
        seen[run] = seen.get(run, 0) + 1
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark, odd_docs, sf0001):
    docs = odd_docs.selectExpr("doc_id", "text", "kept AS lang", "string(null) AS source", "kept", "1 AS n_words")
    real = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text", "lang", "source", "'x' AS kept", "1 AS n_words")
    docs = docs.unionByName(real)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = want[0] < 20 or 100 * want[4] > 30 * want[0]
        assert r.base_failed == failed and not (failed and r.kept)


def test_thresholds_follow_the_source(spark):
    """Symbols are usual in one made-up source and rare in the other; only the rare ones are rejected."""
    words = [f"w{i}x" for i in range(40)]
    rows = [(i, " ".join(f"{w}{i}" for w in words), "en", "plain") for i in range(300)]
    rows += [(1000 + i, " ".join(f"{w}{i} $$" for w in words), "en", "prices") for i in range(300)]
    rows += [(2000, " ".join(f"{w} $$" for w in words), "en", "plain"), (2001, " ".join(f"{w} $$" for w in words), "en", "prices")]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == {r[0] for r in rows} - {2000}


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
