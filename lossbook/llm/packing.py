"""Pack tokenised documents into sequences by bin completion.

Only the lengths decide how documents fit together, and a length is at most the
sequence's capacity, so the search works on the number of pieces of each length: a
table of bounded size, whatever the number of documents. Its result is a list of
fillings with the number of sequences that use each. Spark then deals the pieces of
each length out to the places of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossbook.llm.chunks import ChunkTable, ids_by_text
from lossbook.llm.frames import read_documents, saved, slices
from lossbook.llm.sentences import read_file
from lossbook.llm.words import text_bytes, word_spans

CAPACITY = 4096
END_ID = 1


@dataclass
class Filling:
    """Lengths that share a sequence, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    times: int


def dominates(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    """Whether the items of ``b`` fit into places as large as the items of ``a``."""
    room = list(a)
    for item in sorted(b, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= item]
        if not fits:
            return False
        room[min(fits, key=lambda i: room[i])] -= item
    return True


def _completions(counts: np.ndarray, gap: int, width: int) -> list[tuple[int, ...]]:
    """Up to ``width`` undominated fillings of ``gap``, the fullest first.

    One filling is tried for every possible largest item: it, then always the largest
    item that still fits. A single item as large as the gap dominates all others.
    """
    if gap <= 0:
        return [()]
    if counts[gap]:
        return [(gap,)]
    sizes = np.arange(gap + 1)
    fit = np.maximum.accumulate(np.where(counts[:gap + 1] > 0, sizes, 0))
    largest = np.flatnonzero(counts[1:gap + 1]) + 1
    if not len(largest):
        return [()]
    left, last = gap - largest, largest
    while True:
        step = fit[np.minimum(left, last)]
        if not step.any():
            break
        last = np.where(step > 0, step, 0)
        # As many of that item as fit, but no more than there are.
        left = left - last * np.where(last > 0, np.minimum(left // np.maximum(last, 1), np.maximum(counts[last], 1)), 0)
        last = np.maximum(last - 1, 0)
    order = np.lexsort((-largest, left))[:2 * width]
    found: list[tuple[int, ...]] = []
    for first in largest[order].tolist():
        items, room, top = [first], gap - first, first
        while room and (item := int(fit[min(room, top)])):
            n = min(room // item, int(counts[item]) - items.count(item))
            items += [item] * n
            room -= n * item
            top = item - 1
        new = tuple(items)
        if not any(dominates(old, new) for old in found):
            found = [old for old in found if not dominates(new, old)] + [new]
    return sorted(found, key=lambda f: (-sum(f), f))[:width]


def _spread(bits: int, room: int) -> int:
    """Set bits 0 to ``room`` places above every bit that is set."""
    done = 0
    while done < room:
        step = min(done + 1, room - done)
        bits |= bits << step
        done += step
    return bits


def _replaceable(items: tuple[int, ...], room: int, left: int) -> bool:
    """Whether a length in the bit set ``left`` fits in for some of ``items`` that would fit in its own place.

    ``room`` is what the items leave free. Such a filling is dominated by the one with that length.
    """
    one = several = 0
    for n in items:
        several |= (several | one) << n
        one |= 1 << n
    return bool(left & (_spread(several | 1, room) | (_spread(one << 1, room - 1) if room else 0)))


def _all_completions(counts: np.ndarray, gap: int) -> Iterator[tuple[int, ...] | None]:
    """Every undominated filling of ``gap``, and None for each dominated one that was looked at."""
    if gap <= 0 or counts[gap]:
        return iter([(gap,) if gap > 0 else ()])
    sizes = (np.flatnonzero(counts[1:gap + 1])[::-1] + 1).tolist()
    stock = {n: int(counts[n]) for n in sizes}
    every = sum(1 << n for n in sizes)

    def extend(items: tuple[int, ...], room: int, start: int) -> Iterator[tuple[int, ...] | None]:
        for i in range(max(start, bisect_left(sizes, -room, key=lambda n: -n)), len(sizes)):
            n = sizes[i]
            for k in range(min(stock[n], room // n), 0, -1):
                yield from extend(items + (n,) * k, room - n * k, i + 1)
        used_up = sum(1 << n for n in set(items) if items.count(n) == stock[n])
        yield None if _replaceable(items, room, every ^ used_up) else items

    return extend((), gap, 0)


def bin_completion(counts: np.ndarray, capacity: int, nodes: int = 20_000, width: int = 3) -> list[Filling]:
    """Fill as few bins as possible with ``counts[n]`` items of each length n.

    Each step takes the largest item left and an undominated filling around it. The first
    search tries the ``width`` fullest fillings, as often as the counts allow. If it misses
    the lower bound, a second one branches on every undominated filling, also used just once.
    Each search ends when the bound is met, nothing is left to try, or after ``nodes`` steps.
    """
    total = int((counts * np.arange(len(counts))).sum())
    bound = max(-(-total // capacity), int(counts[capacity // 2 + 1:].sum()))
    best = _search(counts, capacity, bound, nodes, lambda left, gap: iter(_completions(left, gap, width)), None, (None,))
    if sum(f.times for f in best) > bound:
        best = _search(counts, capacity, bound, nodes, _all_completions, best, (None, 1))
    return best


def _search(counts: np.ndarray, capacity: int, bound: int, nodes: int,
            completions: Callable[[np.ndarray, int], Iterator[tuple[int, ...] | None]],
            best: list[Filling] | None, repeats: tuple[int | None, ...]) -> list[Filling]:
    """The best packing found by going down and back through ``completions``, or ``best`` if none is better.

    A filling is used as often as each of ``repeats`` says; None stands for as often as the counts allow.
    A branch is left as soon as its waste rules out fewer bins than the best result so far.
    """
    counts = counts.astype(np.int64).copy()
    total = int((counts * np.arange(len(counts))).sum())
    best_bins = None if best is None else sum(f.times for f in best)
    bins, waste, steps = 0, 0, 0
    path: list[tuple[Filling, int, Iterator[Filling | None]]] = []

    def options() -> Iterator[Filling | None]:
        top = int(np.flatnonzero(counts)[-1])
        counts[top] -= 1
        found = completions(counts, capacity - top)
        counts[top] += 1
        for rest in found:
            if rest is None:
                yield None
                continue
            lengths = (top, *rest)
            # Whenever the search comes back here, the counts are what they were: no copy is held for each bin on the way.
            most = min(int(counts[n]) // lengths.count(n) for n in set(lengths))
            yield from (Filling(lengths, times) for times in dict.fromkeys(most if r is None else r for r in repeats))

    def apply(filling: Filling, sign: int) -> int:
        for n in filling.lengths:
            counts[n] -= sign * filling.times
        return filling.times * (capacity - sum(filling.lengths))

    nothing: Iterator[Filling | None] = iter(())
    todo = options() if total else nothing
    while best is None or (best_bins > bound and steps < nodes):
        filling = next(todo, False)
        if filling is None:
            steps += 1
        elif filling:
            lost = apply(filling, 1)
            bins, waste, steps = bins + filling.times, waste + lost, steps + 1
            path.append((filling, lost, todo))
            fits = best_bins is None or total + waste <= (best_bins - 1) * capacity
            if fits and not counts.any():
                best, best_bins = [f for f, _, _ in path], bins
                fits = False
            todo = options() if fits else nothing
        elif path:
            filling, lost, todo = path.pop()
            apply(filling, -1)
            bins, waste = bins - filling.times, waste - lost
        else:
            break
    return best or []


def _places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """One row per place in a filling: which pieces of which length go there, and where that is."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for f in fillings:
        offset = 0
        for n in f.lengths:
            rows.append((n, taken.get(n, 0), sequence, offset))
            taken[n] = taken.get(n, 0) + f.times
            offset += n
        sequence += f.times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def _place_batches(places: dict[str, np.ndarray]):
    shift = np.int64(1) << 48
    keys = places["length"] * shift + places["rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * shift + rank, side="right") - 1
            table = batch.drop_columns(["_rank"])
            yield (table.append_column("sequence_id", pa.array(places["sequence"][at] + rank - places["rank"][at]))
                        .append_column("offset", pa.array(places["offset"][at])))
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, nodes: int = 20_000) -> DataFrame:
    """Add sequence_id and offset to rows that have a long ``length`` from 1 to ``capacity``.

    Every row gets a place of its own; the places of a sequence follow one another from 0
    without gaps. Other columns are kept; ``sequence_id`` and ``offset`` must be new names.
    """
    # Rows are numbered within their length: first within a stored partition, so that a length
    # that many rows share is counted in many tasks, then across partitions by sums of counts.
    stored = saved(pieces.withColumn("_part", F.spark_partition_id()), "pack-pieces")
    per_part = stored.groupBy("length", "_part").count()
    totals = per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()  # one row per length
    counts = np.zeros(capacity + 1, np.int64)
    for row in totals:
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy(F.lit(0))
    ranked = (stored.withColumn("_in_part", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
                    .withColumn("_rank", (F.col("_before") + F.col("_in_part")).cast("long"))
                    .select(*pieces.columns, "_rank"))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(_place_batches(_places(bin_completion(counts, capacity, nodes))), schema)


_TABLES: dict[int, ChunkTable] = {}


def _table(tokenizer: str) -> ChunkTable:
    key = hash(tokenizer)
    if key not in _TABLES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_str(tokenizer)
        _TABLES[key] = ChunkTable(lambda chunks: [
            e.ids for e in loaded.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)])
    return _TABLES[key]


def _piece_batches(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer)
        for batch in slices(batches, limit=4 << 20):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            ids, sizes = table.lookup(data, starts, ends)
            bounds = ids_by_text(sizes, first)
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            lengths = np.diff(bounds)
            pieces = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            raw = ids.astype("<u4").tobytes()
            at = np.append(bounds[:-1][row] + start, len(ids)) * 4
            body = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), body.cast(pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every row's text, closed by ``end_id`` and cut into pieces of ``capacity``.

    ``tokenizer`` is the JSON of a tokenizer that never joins characters across white space.
    Returns doc_id, piece (from 0), start, length and ids (little-endian unsigned 32-bit).
    Null texts count as empty and give the end id alone.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _piece_batches(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's tokens in sequences of 4096."""
    return pack_texts(read_documents(spark, folder), tokenizers)


def pack_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack them; the ids themselves are reduced to their CRC-32."""
    tokenizer = read_file(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").decode()
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
