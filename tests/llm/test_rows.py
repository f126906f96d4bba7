"""One output row for each row that comes in, also where rows repeat a doc_id or have none."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from lossbook.llm import exact, passages, token_counts
from lossbook.llm.sentences import read_file

_SHARED = " ".join(f"w{i}" for i in range(70))
#: Made-up rows: the same doc_id with the same text, with another text, and rows without doc_id.
ROWS = [(1, _SHARED), (2, "own " + _SHARED), (2, "own " + _SHARED), (3, _SHARED), (3, "different text"), (3, _SHARED + " end"), (None, _SHARED), (None, None), (None, "different text"), (4, ""), (5, None)]


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_copies(spark, folder):
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    keep = {t: max((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    want = Counter((d, sha(t), keep[t or ""], len(groups[t or ""]), d == keep[t or ""]) for d, t in ROWS)
    assert Counter(tuple(r) for r in exact.exact_duplicates(spark, folder).select("doc_id", "text_sha256", "keep_id", "group_size", "kept").collect()) == want


def test_fingerprints_of_repeated_huge_rows(spark, folder):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert Counter(map(tuple, exact.fingerprints(docs, huge_bytes=50).collect())) == Counter(map(tuple, exact.fingerprints(docs).collect()))


def test_passages(spark, folder):
    want = []
    for doc_id, text in ROWS:
        words = (text or "").split()
        starts = [i for i in range(len(words) - 49) if doc_id is not None and any(
            d is not None and d < doc_id and " ".join(words[i:i + 50]) + " " in (t or "") + " " for d, t in ROWS)]
        gone = {i + k for i in starts for k in range(50)}
        want.append((doc_id, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert Counter(map(tuple, passages.documents_without_repeats(spark, folder).collect())) == Counter(want)


def test_long_white_space(spark, tokenizer_dir):
    """Runs that are split off count as in a text with a run short enough for one search."""
    ranks = read_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encode, sizes = token_counts._load(ranks, token_counts.PATTERN)
    whole = token_counts._load(ranks, "(?:" + token_counts.PATTERN + ")")[0]
    for text in (" " * 20_000, "a" + " " * 20_000 + "b", "a" + "\n" * 15_000 + "b" + " \t" * 9000, "　" * 12_000 + "!" + " " * 11_000 + "\n"):
        assert encode(text) == whole(text)
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 300_000]
    rows = token_counts.section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect()
    for k, text in enumerate(texts):
        assert sum(r.n_tokens for r in rows if r.doc_id == k) == len(encode(text)) and np.sum(sizes[encode(text)]) == len(text)
        assert sum(r.doc_id == k for r in rows) == max(1, text.count("\n"))
