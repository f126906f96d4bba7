"""Hard negatives against comparing every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, v string, bucket int"


def expected(rows):
    usable = [(i, label, [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)]) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, query in usable:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, label, v in usable)
        for s, positive, _ in [r for r in ranked if r[2] == own and r[1] != anchor][:5]:
            fits = [r for r in ranked if r[2] != own and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out |= {(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)}
    return out


def found(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return {tuple(r) for r in hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()}


def clustered(n, dims, labels, spread, seed):
    """Made-up vectors of different lengths around a few centres, with many ties."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = (centres[rng.integers(0, 6, n)] + spread * rng.normal(size=(n, dims))) * rng.choice([0.2, 1, 1, 3], n)[:, None]
    return [(i, np.round(v, 1).tolist(), int(rng.integers(0, labels)), "x", 0) for i, v in enumerate(rows)]


@pytest.mark.parametrize(("dims", "spread"), [(2, 0.05), (8, 0.2), (24, 1.0)])
def test_all_sizes_of_buckets_and_blocks(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 45)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "LIST_ROWS", 16)
    rows = clustered(600, dims, 4, spread, dims)
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    """Rows without label or vector, with odd components, other lengths, zeros and large numbers."""
    rows = clustered(80, 3, 2, 0.5, 1)
    rows += [(100, None, 1, "", 0), (101, [0.1], None, "", 0), (102, [0.1, None], 1, "", 0), (103, [float("nan"), 1.0], 1, "", 0), (104, [float("inf")], 0, "", 0),
             (110, [], 1, "", 0), (120, [0.0, 0.0, 0.0], 1, "", 0), (121, [0.7], 0, "", 0), (130, [1.0, 1.0, 1.0, 2.0, 0.5], 1, "", 0), (None, [1.0], 1, "", 0), (140, [3e5, 1e5], 0, "", 0)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows + rows[:40]) == expected(rows)
    assert found(spark, rows[:0]) == set()


def test_ranges_rule_rows_out_and_never_too_many():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 4)) * 100
    lists = hard_negatives.Lists(vectors)
    pruned = 0
    for query in vectors[:50]:
        products = vectors @ query
        least = np.sort(products)[-20]
        kept = lists.candidates(query, least)
        kept = np.arange(500) if kept is None else kept
        assert set(np.flatnonzero(products >= least)) <= set(kept.tolist())
        pruned += 500 - len(kept)
    assert pruned > 50 * 250
