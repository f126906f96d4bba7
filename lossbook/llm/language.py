"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next character given the last three. Its
parameters are looked up in sorted arrays of n-gram hashes. Models that outgrow a
worker's memory are divided by context: each part gives the cost of its own n-grams, and
a text's costs are added up over the parts. A text gets the language whose model needs
the fewest nats per character. How sure that is, and which texts fit no language, is
calibrated on all learned documents.

Texts are read in lower case, with every run of other characters than letters as one space.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import read_documents, saved, slices
from lossbook.llm.quality_model import held_out
from lossbook.llm.words import mix

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Probability of a letter no model has seen.
FLOOR = 1e-6
#: Table rows that a task holds at once, at 12 bytes each; more n-grams make more parts.
PART_ROWS = 8_000_000
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
#: Hashed spans of an n-gram, as (first, last) character: itself, its suffixes, and the context of each.
SPANS = {"g4": (0, 4), "c4": (0, 3), "g3": (1, 4), "c3": (1, 3), "g2": (2, 4), "c2": (2, 3), "g1": (3, 4)}
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters[codes]


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts as the models read them, the text of each, and the letters per text.

    Every text begins with ORDER - 1 spaces, so that all its characters have a context.
    """
    low = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(low)), np.fromiter(map(len, low), np.int64, len(low)))
    is_letter = _is_letter(codes)
    count = np.bincount(row[is_letter], minlength=len(low))
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1] & (row[1:] == row[:-1])
    codes, row = np.where(is_letter, codes, 32)[keep], row[keep]
    at = np.repeat(np.searchsorted(row, np.arange(len(low))), ORDER - 1)
    return np.insert(codes, at, 32), np.insert(row, at, np.repeat(np.arange(len(low)), ORDER - 1)), count


def ngrams(codes: np.ndarray, row: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The hash of every span in SPANS for each run of ORDER characters within a text, and its text."""
    n = max(0, len(codes) - ORDER + 1)
    inside = row[:n] == row[ORDER - 1:] if n else np.empty(0, bool)
    codes = codes.astype(np.uint64) + np.uint64(1)
    columns = {}
    for name, (a, b) in SPANS.items():
        h = np.full(n, b - a, np.uint64)
        for k in range(a, b):
            h = h + codes[k:k + n] * _WEIGHTS[b - 1 - k]
        columns[name] = mix(h[inside])
    return columns, row[:n][inside]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=2 << 20):
        langs = np.array(batch.column("lang").to_pylist(), object)
        codes, row, _ = letters(batch.column("text").to_pylist())
        columns, row = ngrams(codes, row)
        for lang in sorted(set(langs)):
            mine = langs[row] == lang
            _, first, counts = np.unique(columns["g4"][mine], return_index=True, return_counts=True)
            arrays = [pa.array(c[mine][first].view(np.int64)) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), *arrays, pa.array(counts.astype(np.int64))],
                                             names=["lang", *SPANS, "n"])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """lang, the hashes of SPANS and the count n of every n-gram in all of ``docs`` (lang, text)."""
    schema = "lang string, " + ", ".join(f"{s} long" for s in SPANS) + ", n long"
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(_count_batches, schema)
    return rows.groupBy("lang", *SPANS).agg(F.sum("n").alias("n"))


def model_tables(grams: DataFrame) -> DataFrame:
    """lang, table, hash, value and context: all that the models of ``grams`` (from count_ngrams) look up.

    For each order, g holds what an n-gram counts, c what its context counts, and k how many different
    characters follow that context. The highest order counts occurrences; below it, an n-gram counts the
    different characters before it. ``context`` is the hash of the two characters before the last one,
    by which the tables can be divided; it is null for the shorter n-grams, which every part needs.
    """
    names = list(SPANS)
    level, parts = grams.select("lang", *names, "n"), []
    for order in range(ORDER, 1, -1):
        g, c = f"g{order}", f"c{order}"
        below = level.select("lang", *names[names.index(g):]).distinct().withColumn("n", F.lit(1).cast("long"))
        parts += [(level, g, g), (level, c, c), (below, f"k{order}", c)]
        level = below
    parts.append((level, "g1", "g1"))
    tables = []
    for rows, name, key in parts:
        context = F.col("c3") if key in ("g4", "c4", "g3", "c3") else F.lit(None).cast("long")
        tables.append(rows.groupBy("lang", F.lit(name).alias("table"), F.col(key).alias("hash"), context.alias("context")).agg(F.sum("n").alias("value")))
    return reduce(DataFrame.unionAll, tables)


class LanguageModel:
    """Interpolated Kneser-Ney probabilities of one language, from sorted arrays of hashes and their values."""

    def __init__(self, tables: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.tables = tables
        self.total = float(tables["g1"][1].sum(dtype=np.float64))

    def _get(self, table: str, hashes: np.ndarray) -> np.ndarray:
        if table not in self.tables:  # this part has no such n-gram of the language
            return np.zeros(len(hashes), np.float32)
        keys, values = self.tables[table]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, values[at], np.float32(0))

    def probability(self, grams: dict[str, np.ndarray]) -> np.ndarray:
        """Probability of the last character of each n-gram after those before it."""
        p = (1 - FLOOR) * self._get("g1", grams["g1"]) / self.total + FLOOR
        for order in range(2, ORDER + 1):
            context = grams[f"c{order}"]
            seen = self._get(f"c{order}", context)
            some = np.maximum(seen, 1)
            own = np.maximum(self._get(f"g{order}", grams[f"g{order}"]) - DISCOUNT, 0) / some
            p = np.where(seen > 0, own + DISCOUNT * self._get(f"k{order}", context) / some * p, p)
        return p


class Identifier:
    """One part of the models of all languages, and what the n-grams met so far cost under each."""

    def __init__(self, langs: list[str], models: list[LanguageModel], part: int = 0, parts: int = 1, limit: int = 1_000_000):
        self.langs, self.models, self.part, self.parts, self.limit = langs, models, part, parts, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.costs = np.empty(0, np.uint64), np.empty((0, len(self.models)), np.float32)

    def _learn_costs(self, grams: dict[str, np.ndarray]) -> None:
        keys, first = np.unique(grams["g4"], return_index=True)
        different = {s: v[first] for s, v in grams.items()}
        costs = np.column_stack([-np.log(m.probability(different)) for m in self.models]).astype(np.float32)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.keys, self.costs = keys[order], np.concatenate([self.costs, costs])[order]

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the letters of each text.

        Only the n-grams of this part add to the nats; the sum over all parts is the text's entropy.
        """
        codes, row, count = letters(texts)
        columns, row = ngrams(codes, row)
        size = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        if self.parts > 1:
            mine = columns["c3"].view(np.int64) % self.parts == self.part
            columns, row = {s: v[mine] for s, v in columns.items()}, row[mine]
        if len(self.keys) > self.limit:  # bounds a worker's memory
            self._clear()
        wanted = columns["g4"]
        at = np.searchsorted(self.keys, wanted)
        new = np.append(self.keys, np.uint64(0))[at] != wanted
        new |= at == len(self.keys)
        if new.any():
            self._learn_costs({s: v[new] for s, v in columns.items()})
            at = np.searchsorted(self.keys, wanted)
        return np.column_stack([np.bincount(row, self.costs[at, k], len(texts)) / size for k in range(len(self.langs))]), count


def load(tables: DataFrame, part: int = 0, parts: int = 1) -> Identifier | None:
    """The models of ``tables`` (from model_tables), or one of several parts; None if they are empty."""
    mine = tables.where(F.col("context").isNull() | (F.pmod("context", F.lit(parts)) == part))
    found = mine.select(F.concat_ws("/", "table", "lang").alias("name"), "hash", F.col("value").cast("float").alias("value")).toArrow()
    names = found.column("name").combine_chunks().dictionary_encode()
    which, hashes, values = names.indices.to_numpy(), found.column("hash").to_numpy().view(np.uint64), found.column("value").to_numpy()
    order = np.lexsort((hashes, which))
    ends = np.cumsum(np.bincount(which, minlength=len(names.dictionary)))
    models: dict[str, dict[str, tuple[np.ndarray, np.ndarray]]] = {}
    for name, rows in zip(names.dictionary.to_pylist(), np.split(order, ends[:-1])):
        table, lang = name.split("/", 1)
        models.setdefault(lang, {})[table] = hashes[rows], values[rows]
    return Identifier(sorted(models), [LanguageModel(models[lang]) for lang in sorted(models)], part, parts) if models else None


def learn(docs: DataFrame) -> Identifier | None:
    """Count all n-grams of ``docs`` (lang, text) and build the models in one part; None without any labelled text."""
    return load(model_tables(saved(count_ngrams(docs), "language-ngrams")))


def _entropy_batches(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = shared.value
        for batch in slices(batches, limit=2 << 20):
            found, count = identifier.entropies(batch.column("text").to_pylist())
            kept = batch.drop_columns(["text"])
            yield kept.append_column("nats", pa.array(list(found), pa.list_(pa.float64()))).append_column("n_letters", pa.array(count))
    return run


def _costs(docs: DataFrame, tables: DataFrame, part_rows: int) -> tuple[list[str], DataFrame | None]:
    """The languages of ``tables``, and for each of ``docs`` (doc_id, text, lang) its nats under each and its letters."""
    parts = max(1, -(-tables.count() // part_rows))
    if parts > 1:  # the sums over the parts need a number for each row that stays the same
        docs = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "language-texts")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text") + ", nats array<double>, n_letters long"
    found = []
    for part in range(parts):
        identifier = load(tables, part, parts)
        if identifier is None:
            return [], None
        shared = docs.sparkSession.sparkContext.broadcast(identifier)  # about part_rows table rows
        found.append(saved(docs.mapInArrow(_entropy_batches(shared), schema), "language-costs"))
        shared.destroy()
    if parts == 1:
        return identifier.langs, found[0]
    nats = F.array(*(F.sum(F.get("nats", F.lit(i))) for i in range(len(identifier.langs)))).alias("nats")
    return identifier.langs, reduce(DataFrame.unionAll, found).groupBy("_row", "doc_id", "lang", "n_letters").agg(nats)


def identify(docs: DataFrame, learned: Column, part_rows: int = PART_ROWS) -> DataFrame:
    """Learn from the rows where ``learned`` holds and predict every row's language.

    ``docs`` has doc_id, text and lang. Returns doc_id, lang_pred, score (0 to 1: the calibrated
    chance of that language) and accepted, which is false where the text costs more than 99.9 % of
    that language's own learned texts. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if no row has a language to learn from. ``part_rows`` bounds the
    memory of a task, not what the models learn.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", F.coalesce(learned, F.lit(False)).alias("learned"))
    tables = saved(model_tables(saved(count_ngrams(docs.where("learned")), "language-ngrams")), "language-tables")
    teaching = F.when(F.col("learned"), F.col("lang")).alias("lang")
    names, costs = _costs(docs.select("doc_id", "text", teaching), tables, part_rows)
    if costs is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    langs = F.array(*map(F.lit, names))
    best = costs.withColumn("lang_pred", F.when(F.col("n_letters") > 0, F.get(langs, F.array_position("nats", F.array_min("nats")).cast("int") - 1)))
    known = best.where("lang IS NOT NULL AND n_letters > 0")

    def chance(of: Column, sharpness: float) -> Column:
        return 1 / F.aggregate("nats", F.lit(0.0), lambda total, x: total + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), sharpness * (of - x)))))

    own = F.get("nats", F.array_position(langs, F.col("lang")).cast("int") - 1)
    sharpness = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0]
    losses = known.agg(*(F.avg(-F.log(F.greatest(chance(own, s), F.lit(1e-9)))) for s in sharpness)).first()
    chosen = min(zip(losses, sharpness))[1] if losses[0] is not None else sharpness[0]
    limits = known.groupBy(F.col("lang").alias("lang_pred")).agg(F.percentile_approx(own, 0.999, 1000).alias("limit"))
    return best.join(F.broadcast(limits), "lang_pred", "left").select(  # one row per language
        "doc_id", F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(F.col("lang_pred").isNotNull(), chance(F.array_min("nats"), chosen)).otherwise(0.0).alias("score"),
        F.coalesce(F.array_min("nats") <= F.col("limit"), F.lit(False)).alias("accepted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    found = identify(read_documents(spark, folder), ~held_out(4, 2))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")
