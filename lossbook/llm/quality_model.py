"""A quality classifier people can read: lookup tables per feature and per pair of features.

The model is a generalised additive model with pairwise interactions. Cyclic boosting
visits one feature at a time and adds a small step of a shallow tree over the
feature's bins to its table; the strongest pairs then get two-dimensional tables in the
same way. A score is the sum of the table entries of a document's bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import read_documents, saved, slices
from lossbook.llm.words import run_hashes, text_bytes, word_hashes, word_spans

FEATURES = ["log_words", "chars_per_word", "longest_word", "upper_share", "digit_share", "mark_share", "symbol_share", "bar_share",
            "wide_share", "words_per_line", "distinct_words", "repeated_lines", "repeated_runs", "capital_words", "marked_words"]
#: Classes of bytes: upper case, lower case, digits, sentence marks, symbols, bars, line breaks, parts of wider characters.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"!?;:,.'\"()-", b"#*$%&<>@^~=+_/\\[]{}`", b"|", b"\n",
            bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[np.frombuffer(_chars, np.uint8)] = _i


def _repeats(keys: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Per row, the number of keys equal to another key of the same row that is counted already."""
    order = np.lexsort((keys, row))
    k, r = keys[order], row[order]
    again = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    return np.bincount(r[1:][again], minlength=n)


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; 0 throughout for null and empty texts."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    byte_row = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(byte_row * 16 + _CLASS[data], minlength=16 * n).reshape(n, 16)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    word_row = np.repeat(np.arange(n), words)
    hashes, lengths = word_hashes(data, starts, ends), ends - starts
    some, lines = np.maximum(words, 1), kinds[:, 6] + 1
    longest = np.zeros(n)
    np.maximum.at(longest, word_row, lengths)
    runs = run_hashes(hashes, 4)
    whole = word_row[:len(runs)] == word_row[3:] if len(runs) else np.empty(0, bool)
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][sizes > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    full = line_ends - line_starts > 1
    line_hashes = word_hashes(data, line_starts[full], line_ends[full])
    line_row = np.searchsorted(offsets, line_starts[full], side="right") - 1
    filled = np.maximum(sizes, 1)
    return np.column_stack([
        np.log1p(words), np.bincount(word_row, lengths, n) / some, np.log1p(longest), kinds[:, 0] / np.maximum(kinds[:, 0] + kinds[:, 1], 1),
        kinds[:, 2] / filled, kinds[:, 3] / some, kinds[:, 4] / some, kinds[:, 5] / some, kinds[:, 7] / filled, words / lines,
        1 - _repeats(hashes, word_row, n) / some, _repeats(line_hashes, line_row, n) / lines, _repeats(runs[whole], word_row[:len(runs)][whole], n) / some,
        np.bincount(word_row, _CLASS[data[starts]] == 0, n) / some, np.bincount(word_row, np.isin(_CLASS[data[ends - 1]], (3, 4)), n) / some,
    ]) * (sizes > 0)[:, None]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables in log odds."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray, penalty: float) -> np.ndarray:
    return g * g / (h + penalty)


def _step(g: np.ndarray, h: np.ndarray, penalty: float, splits: int = 2) -> tuple[np.ndarray, float]:
    """Values of a tree with ``splits`` cuts over ordered bins, and its gain; g and h are the bins' gradient sums."""
    bounds, won = [0, len(g)], 0.0
    cg, ch = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    for _ in range(splits):
        best = (1e-12, None)
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                cut = np.arange(a + 1, b)
                gains = (_gain(cg[cut] - cg[a], ch[cut] - ch[a], penalty) + _gain(cg[b] - cg[cut], ch[b] - ch[cut], penalty)
                         - _gain(cg[b] - cg[a], ch[b] - ch[a], penalty))
                k = int(np.argmax(gains))
                best = max(best, (float(gains[k]), int(cut[k])), key=lambda t: t[0])
        if best[1] is None:
            break
        won += best[0]
        bounds = sorted([*bounds, best[1]])
    values = np.concatenate([np.full(b - a, (cg[b] - cg[a]) / (ch[b] - ch[a] + penalty)) for a, b in zip(bounds, bounds[1:])])
    return values, won


def _pair_step(g: np.ndarray, h: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """The same on a grid: one cut along the first axis, then one cut of each part along the second."""
    best = (np.zeros_like(g), 0.0)
    for cut in range(1, g.shape[0]):
        upper, a = _step(g[:cut].sum(0), h[:cut].sum(0), penalty, 1)
        lower, b = _step(g[cut:].sum(0), h[cut:].sum(0), penalty, 1)
        if a + b > best[1]:
            best = np.vstack([np.tile(upper, (cut, 1)), np.tile(lower, (g.shape[0] - cut, 1))]), a + b
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 25, n_pairs: int = 5, n_bins: int = 24,
        rate: float = 0.1, penalty: float = 5.0) -> AdditiveModel:
    """Boost the tables of single features, then those of the ``n_pairs`` pairs that explain most of what is left."""
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n_bins + 1)[1:-1])) if len(y) else np.empty(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    if not len(y):
        return model
    b, total = model.bins(x), np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            values, _ = _step(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)), penalty)
            table += rate * values
            total += rate * values[b[:, j]]

    def grid(i: int, j: int, weights: np.ndarray) -> np.ndarray:
        shape = len(model.tables[i]), len(model.tables[j])
        return np.bincount(b[:, i] * shape[1] + b[:, j], weights, shape[0] * shape[1]).reshape(shape)

    g, h = slopes()
    strength = {(i, j): _pair_step(grid(i, j, g), grid(i, j, h), penalty)[1] for i, j in combinations(range(x.shape[1]), 2)}
    chosen = [p for p in sorted(strength, key=strength.get, reverse=True)[:n_pairs] if strength[p] > 0]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            g, h = slopes()
            values, _ = _pair_step(grid(i, j, g), grid(i, j, h), penalty)
            table += rate * values
            total += rate * values[b[:, i], b[:, j]]
    return model


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=2 << 20):
        found = features(batch.column("text"))
        values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], names=["doc_id", "features"])


def text_features(docs: DataFrame) -> DataFrame:
    """doc_id and the array FEATURES of every row's whole text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_feature_batches, "doc_id long, features array<double>")


def train(featured: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and quality (0 or 1). More rows than that no longer move tables of two
    dozen bins. Documents without a label, or whose label is null, are left out.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = featured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("features", "quality").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float))


def score(featured: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more like quality 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])
    return featured.mapInArrow(run, "doc_id long, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0 of 5."""
    featured = saved(text_features(read_documents(spark, folder)), "quality-features")
    model = train(featured.where(~held_out(5, 0)), read_documents(spark, folder, "labels"))
    return score(featured, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
