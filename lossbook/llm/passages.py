"""Remove passages that an earlier document already holds.

A window is 50 consecutive words. Checking every window of a corpus would shuffle every
word, so recurring text is found first by a few short phrases. Of the phrases in any
window, the one with the smallest hash is chosen; equal windows choose the same one. Phrases
chosen in different texts recur. They go to the blocks of documents they occur in,
and each block compiles its own Aho-Corasick automaton over words, so that no automaton
grows with the corpus. Streaming a block's documents through it locates every occurrence, and
only windows around these are compared across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import read_documents, saved, slices, words_sql
from lossbook.llm.words import run_hashes, sliding, text_bytes, word_hashes, word_spans
from lossbook.session import default_partitions

WINDOW = 50
PHRASE = 8
#: Phrases that one automaton holds at most, on average.
BLOCK_PHRASES = 50_000
#: A word is one letter of the automata's alphabet: 15 bits of its hash, as a character above 0xFF.
_LETTER_BITS = 15
_NONE = np.uint64(2**64 - 1)


def _letters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _LETTER_BITS)).astype(np.int64)


def _pack(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The PHRASE letters from each position on, as two integers of four letters each."""
    n = max(0, len(letters) - PHRASE + 1)
    halves = []
    for at in (0, PHRASE // 2):
        half = np.zeros(n, np.int64)
        for k in range(at, at + PHRASE // 2):
            half = (half << _LETTER_BITS) | letters[k:k + n]
        halves.append(half)
    return halves[0], halves[1]


def _unpack(a: np.ndarray, b: np.ndarray) -> list[str]:
    """Phrases as strings of letters."""
    shifts = np.arange(PHRASE // 2 - 1, -1, -1) * _LETTER_BITS
    letters = np.concatenate([(half[:, None] >> shifts) & ((1 << _LETTER_BITS) - 1) for half in (a, b)], axis=1)
    text = _as_text(letters.ravel())
    return [text[i:i + PHRASE] for i in range(0, len(text), PHRASE)]


def _as_text(letters: np.ndarray) -> str:
    return (letters + 0x100).astype("<u2").tobytes().decode("utf-16-le")


def _rows_of(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _smallest(phrases: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Per window, the smallest phrase hash in it; 0 for windows that reach into the next text."""
    least = sliding(np.minimum, phrases, WINDOW - PHRASE + 1)
    if len(least):
        least = np.where(row[:len(least)] == row[WINDOW - 1:], least, np.uint64(0))
    return least


def _phrase_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        hashes, row = word_hashes(data, starts, ends), _rows_of(first)
        phrases = run_hashes(hashes, PHRASE)
        least = _smallest(phrases, row)
        if not len(least):
            continue
        around = np.zeros(WINDOW - PHRASE, np.uint64)
        chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([around, least, around]), WINDOW - PHRASE + 1) == phrases)
        a, b = _pack(_letters(hashes))
        at = pa.array(row[chosen])
        yield pa.RecordBatch.from_arrays([pa.array(a[chosen]), pa.array(b[chosen]), batch.column("sig").take(at), batch.column("doc_id").take(at)],
                                         names=["a", "b", "sig", "doc_id"])


def _automaton(a: np.ndarray, b: np.ndarray):
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in _unpack(a, b):
        automaton.add_word(phrase)
    automaton.make_automaton()
    return automaton


def _windows(texts: pa.Array, automaton) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words per text, and per text the places and hashes of the windows whose smallest phrase recurs."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes, row = word_hashes(data, starts, ends), _rows_of(first)
    phrases = run_hashes(hashes, PHRASE)
    least = _smallest(phrases, row)
    at = np.empty(0, np.int64)
    if len(least) and len(automaton):
        found = np.fromiter((end for end, _ in automaton.iter(_as_text(_letters(hashes)))), np.int64) - (PHRASE - 1)
        recurring = np.full(len(phrases), _NONE)
        recurring[found] = phrases[found]
        at = np.flatnonzero((sliding(np.minimum, recurring, WINDOW - PHRASE + 1) == least) & (least > 0))
    windows = run_hashes(hashes, WINDOW)[at].view(np.int64) if len(at) else at
    cuts = np.searchsorted(at, first[1:-1])
    place = at - first[:-1][row[at]] if len(at) else at
    return np.diff(first), np.split(place, cuts), np.split(windows, cuts)


_FOUND = "doc_id long, sig long, n_words long, text string, at array<int>, hash array<long>"


def _locate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: first its phrases (kind 0), then its known copies (kind 1), then its documents (kind 2)."""
    block, held, copies, automaton = None, [], set(), None
    for batch in slices(batches):
        blocks, kinds = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(kinds) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
            part = batch.slice(start, end - start)
            if blocks[start] != block:
                block, held, copies, automaton = blocks[start], [], set(), None
            if kinds[start] == 0:
                held.append((part.column("a").to_numpy(), part.column("b").to_numpy()))
            elif kinds[start] == 1:
                copies.update(zip(part.column("doc_id").to_pylist(), part.column("a").to_pylist()))
            else:
                if automaton is None:
                    none = np.empty(0, np.int64)
                    automaton = _automaton(*(np.concatenate([none, *half]) for half in (list(zip(*held)) or ((), ()))))
                    held = []
                words, places, hashes = _windows(part.column("text"), automaton)
                ids, rows = zip(part.column("doc_id").to_pylist(), part.column("a").to_pylist()), []
                for i, row in enumerate(ids):
                    if row in copies:
                        if words[i] >= WINDOW:
                            rows.append((*row, words[i], None, [], []))
                    elif len(places[i]):
                        rows.append((*row, words[i], part.column("text")[i].as_py(), places[i], hashes[i]))
                if rows:
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=["doc_id", "sig", "n_words", "text", "at", "hash"])


def _remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
            if text is None:  # a copy: every word lies in an earlier document
                rows.append(("", None))
                continue
            raw = text.encode()
            starts, _, _ = word_spans(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
            steps = np.zeros(len(starts) + 1, np.int64)
            np.add.at(steps, places, 1)
            np.add.at(steps, np.array(places) + WINDOW, -1)
            gone = np.cumsum(steps[:-1]) > 0
            # What stands between words goes with the word before it.
            bounds = np.append(starts, len(raw)).tolist()
            edges = np.flatnonzero(np.diff(gone)) + 1
            runs = [0, *edges.tolist(), len(starts)]
            kept = raw[:bounds[0]] + b"".join(raw[bounds[i]:bounds[j]] for i, j in zip(runs, runs[1:]) if not gone[i])
            rows.append((kept.decode(), int(gone.sum())))
        removed = [n if gone is None else gone for n, (_, gone) in zip(batch.column("n_words").to_pylist(), rows)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("sig"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array([r[0] for r in rows], pa.string())],
                                         names=["doc_id", "sig", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents that lose words, with what is left of them: doc_id, sig, n_words, n_removed, text.

    A word goes if it lies in a window of 50 words that also starts in a document with a smaller
    doc_id; ``docs`` (doc_id, text) is judged as it comes, not as it is left. Documents that lose
    nothing have no row: among them null texts, texts of fewer than 50 words and rows without doc_id.
    ``sig`` is the xxhash64 of the text as it came. It tells rows apart that repeat a doc_id; rows that
    repeat both are one document, with one row here.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("sig")).where("text IS NOT NULL")
    # Whole copies need no search: each but the first is removed. "sig" keeps them from making phrases recur.
    digests = docs.select("doc_id", "sig", F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = digests.join(firsts, "digest").where("doc_id > first").select("doc_id", "sig")
    phrases = saved(docs.mapInArrow(_phrase_batches, "a long, b long, sig long, doc_id long"), "passage-phrases")
    recurring = saved(phrases.groupBy("a", "b").agg(F.min("sig").alias("low"), F.max("sig").alias("high"), F.count("*").alias("n")).where("low < high").select("a", "b", "n"), "passage-recurring")
    blocks = max(default_partitions(docs.sparkSession), (recurring.agg(F.sum("n")).first()[0] or 0) // BLOCK_PHRASES + 1)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    # However often a phrase occurs, each block needs it once.
    located = phrases.select(block, "a", "b").distinct().join(recurring, ["a", "b"], "left_semi")
    nothing = F.lit(None).cast("long")
    stream = (located.select("block", F.lit(0).alias("kind"), "a", "b", nothing.alias("doc_id"), F.lit(None).cast("string").alias("text"))
              .union(copies.select(block, F.lit(1), "sig", nothing, "doc_id", F.lit(None).cast("string")))
              .union(docs.select(block, F.lit(2), "sig", nothing, "doc_id", "text")))
    found = saved(stream.repartition(blocks, "block").sortWithinPartitions("block", "kind").mapInArrow(_locate_batches, _FOUND), "passage-windows")
    windows = found.select("doc_id", "sig", F.inline(F.arrays_zip("at", "hash")))
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("hash", "first")
    repeated = windows.join(earliest, "hash").where("doc_id > first").groupBy("doc_id", "sig").agg(F.collect_set("at").alias("places"))
    whole = found.where("text IS NULL").dropDuplicates(["doc_id", "sig"]).select("doc_id", "sig", "n_words", "text", F.array().cast("array<int>").alias("places"))
    partly = found.where("text IS NOT NULL").select("doc_id", "sig", "n_words", "text").dropDuplicates(["doc_id", "sig"]).join(repeated, ["doc_id", "sig"])
    return partly.unionByName(whole).mapInArrow(_remove_batches, "doc_id long, sig long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, how many are removed, and the digest of the words that stay."""
    docs = read_documents(spark, folder)

    def digest(words: str) -> F.Column:
        return F.sha2(F.array_join(words, " "), 256)

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("sig"), F.expr(words_sql("text")).alias("words")).select(
        "doc_id", "sig", F.size("words").cast("long").alias("n_words"), digest("words").alias("whole_sha256"))
    changed = without_repeats(docs).select("doc_id", "sig", "n_removed", F.expr(words_sql("text")).alias("words")).select(
        "doc_id", "sig", "n_removed", digest("words").alias("left_sha256"))
    return whole.join(changed, ["doc_id", "sig"], "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                                                                 F.coalesce("left_sha256", "whole_sha256").alias("kept_sha256"))
