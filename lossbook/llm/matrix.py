"""Documents as a sparse document-term matrix, in shards of bounded size.

A shard holds some documents as compressed sparse rows: where each document's cells begin,
and for each cell a word and how often the document has it. Words are places in the
shard's own word list, so a shard is built in one pass without knowing the others.
A table about words (their numbers in a global dictionary, their costs in a language model)
is then joined to the word lists, which hold each word once per shard, never to the documents' words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.frames import saved, slices
from lossbook.llm.words import spellings, text_bytes, word_hashes, word_spans
from lossbook.session import default_partitions

#: Shards whose word lists one task puts together; more shards make more tasks.
TASK_SHARDS = 4


def one_list(values) -> pa.Array:
    """An array with a single list that holds all ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def numbers(column: pa.Array, at: int = 0) -> np.ndarray:
    """The list at row ``at`` as a numpy array."""
    return column[at].values.to_numpy(zero_copy_only=False)


def terms(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The word of each of a shard's cells, as its place in the word list."""
    low, high = (numbers(batch.column(c), row) for c in ("low", "high"))
    return low.view(np.uint16) + (high.astype(np.int64) << 16)


def _cells(texts: pa.Array, lower: bool, spell: bool) -> list:
    """The lists first, low, high, n and words for ``texts``, and with ``spell`` the spelling of each word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    # Words are numbered as they first appear.
    coded = pa.array(word_hashes(data, starts, ends, lower).view(np.int64)).dictionary_encode()
    words, code = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    cells = np.sort((np.repeat(np.arange(len(texts)), np.diff(first)) << 32) | code)
    at = np.flatnonzero(np.diff(cells, prepend=-1))
    n, cells = np.diff(at, append=len(cells)), cells[at]
    rows = np.searchsorted(cells, np.arange(len(texts) + 1) << 32)
    term = cells & 0xFFFFFFFF
    # In two halves, since the upper ones hardly change from cell to cell and take no room when compressed.
    out = [rows.astype(np.int32), term.astype(np.uint16).view(np.int16), (term >> 16).astype(np.int16), n.astype(np.int32), words]
    if spell:
        seen = np.flatnonzero(np.diff(np.maximum.accumulate(code), prepend=-1))
        out.append(spellings(data, starts[seen], ends[seen], lower))
    return out


def _shard_batches(names: list[str], lower: bool, spell: bool, measure: Callable | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            columns = [one_list(batch.column(name)) for name in names]
            if measure:
                columns += map(one_list, measure(batch.column("text")))
            columns += map(one_list, _cells(batch.column("text"), lower, spell))
            yield pa.RecordBatch.from_arrays([pa.array([shard]), *columns], names=[str(i) for i in range(len(columns) + 1)])
            shard += 1
    return run


def term_shards(docs: DataFrame, lower: bool = False, spell: bool = False, measure: Callable | None = None, measures: tuple[str, ...] = ()) -> DataFrame:
    """The shards of ``docs``, written once: shard, one list per column of ``docs`` but text, then the cells.

    ``first`` says where each document's cells begin (one value more than documents). A cell is a word (see ``terms``) and its
    number ``n``; ``words`` holds the words' hashes. With ``lower``, A-Z count as a-z;
    ``spell`` adds the words' bytes as ``spelled``. ``measure`` may give further numbers per text, named
    by ``measures``. Null texts have no cells.
    """
    kept = [c for c in docs.columns if c != "text"]
    kinds = [f"`{c}` array<{docs.schema[c].dataType.simpleString()}>" for c in kept] + [f"{c} array<long>" for c in measures]
    schema = ", ".join(["shard long", *kinds, "first array<int>", "low array<short>", "high array<short>", "n array<int>", "words array<long>"] + ["spelled array<binary>"] * spell)
    return saved(docs.mapInArrow(_shard_batches(kept, lower, spell, measure), schema), "term-shards", codec="zstd")


def dictionary(shards: DataFrame) -> DataFrame:
    """word (its hash) and id for every distinct word of all shards; the ids run from 0 without gaps."""
    words = shards.select(F.explode("words").alias("word")).distinct()
    rough = saved(words.withColumn("rough", F.monotonically_increasing_id()), "term-dictionary")
    part = F.shiftright("rough", 33).alias("part")
    # One row per partition of the dictionary.
    sizes = rough.groupBy(part).count().orderBy("part").collect()
    starts = np.cumsum([0, *(r["count"] for r in sizes)])
    if not sizes:
        return rough.select("word", F.col("rough").alias("id"))
    offsets = rough.sparkSession.createDataFrame([(r["part"], int(s)) for r, s in zip(sizes, starts)], "part long, start long")
    return (rough.withColumn("part", part).join(F.broadcast(offsets), "part")
                 .select("word", (F.col("start") + F.col("rough").bitwiseAND((1 << 33) - 1)).alias("id")))


def with_word_values(shards: DataFrame, table: DataFrame) -> DataFrame:
    """``shards`` with what ``table`` (word and other columns without nulls) says of the words in their lists.

    Each other column comes as a list, and ``at`` says for which word of the shard's list each value is.
    """
    values = [c for c in table.columns if c != "word"]
    each = shards.select("shard", F.posexplode("words").alias("at", "word"))
    # A task holds the lists of all its shards in memory, so the tasks grow in number, not in size.
    tasks = max(default_partitions(shards.sparkSession), shards.count() // TASK_SHARDS + 1)
    found = each.join(table, "word").repartition(tasks, "shard").groupBy("shard").agg(*(F.collect_list(c).alias(c) for c in ("at", *values)))
    return shards.drop("words", "spelled").repartition(tasks, "shard").join(found, "shard", "left")


def values_of(batch: pa.RecordBatch, row: int, value: str) -> np.ndarray:
    """The values that with_word_values found for a shard, in the order of its word list."""
    if not batch.column("at")[row].is_valid:  # no document of the shard has words
        return np.empty(0, np.int64)
    at, held = (numbers(batch.column(c), row) for c in ("at", value))
    out = np.empty_like(held)
    out[at] = held
    return out


def encoded_shards(shards: DataFrame) -> DataFrame:
    """``shards`` with the global id of each word: the document-term matrix over one dictionary."""
    return with_word_values(shards, dictionary(shards))
