"""Hard negatives for embedding training, by pruning on single coordinates.

For each anchor the closest rows of its own label are its positives, and rows of other labels that
come close, but not too close, are hard negatives. Rows are held in buckets of similar length. Within a bucket
every coordinate of the normalised vectors has a sorted list. An inner product above a bound is only possible if the
row's value lies in a certain range for each coordinate of the anchor; the ranges of the anchor's
few largest coordinates are cut out of the lists and intersected, and only what is left is compared exactly. The
bound rises as better rows are found.

Buckets and blocks of anchors form a grid whose cells are searched independently, so
no task ever holds more than one bucket and one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.frames import saved
from lossbook.session import default_partitions

#: Rows of one bucket, and anchors of one block, at most on average.
BUCKET_ROWS = 50_000
BLOCK_ANCHORS = 20_000
#: Rows that share sorted coordinate lists; the bound rises between them.
LIST_ROWS = 4096
#: Coordinates of the anchor whose ranges are intersected.
FOCUS = 3


class Lists:
    """Sorted coordinate lists over rows of similar length."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.longest = lengths.max()
        unit = vectors / np.where(lengths == 0, 1, lengths)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.sorted = np.take_along_axis(unit, self.order, axis=0)
        self.unit = unit

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows whose inner product with ``anchor`` may reach ``least``; None stands for all."""
        length = np.sqrt((anchor ** 2).sum())
        if least <= 0 or not length:
            return None
        if not self.longest or least > length * self.longest * (1 + 1e-9):
            return np.empty(0, np.int64)
        wide = np.arccos(min(1.0, least / (length * self.longest)))  # the angle that a row may be away
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(np.pi, angle + wide)) - 1e-6
        high = np.cos(np.maximum(0, angle - wide)) + 1e-6
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, side="right")) for f, a, b in zip(focus, low, high)]
        narrow = int(np.argmin([b - a for a, b in spans]))
        if spans[narrow][1] - spans[narrow][0] == len(self.unit):
            return None
        found = self.order[slice(*spans[narrow]), focus[narrow]]
        for i, f in enumerate(focus):
            if i != narrow:
                value = self.unit[found, f]
                found = found[(value >= low[i]) & (value <= high[i])]
        return found

    def products(self, anchor: np.ndarray, found: np.ndarray | None) -> np.ndarray:
        """Exact inner products of the rows ``found``."""
        if found is None or len(found) * 4 > len(self.vectors):
            scores = self.vectors @ anchor
            return scores if found is None else scores[found]
        return self.vectors[found] @ anchor


def _whole(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of whole numbers as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    # Products of doubles are exact below 2**53 and many times as fast.
    bound = float(np.abs(out).max(initial=0)) ** 2 * dims
    return out.astype(np.float64) if bound < 2**53 else out


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Anchors and rows of each cell, which arrive sorted by cell, the anchors first."""
    held: list[pa.RecordBatch] = []

    def cell():
        table = pa.Table.from_batches(held)
        anchors = table.column("kind").to_numpy() == 0
        return table.filter(pa.array(anchors)).combine_chunks(), table.filter(pa.array(~anchors)).combine_chunks()

    for batch in batches:
        bucket, block = (batch.column(c).to_numpy() for c in ("bucket", "block"))
        cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(block) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if held and any(held[0].column(c)[0] != part.column(c)[0] for c in ("bucket", "block")):
                yield cell()
                held = []
            held.append(part)
    if held:
        yield cell()


def _search(pick: Callable, names: list[str]):
    """Let ``pick`` choose among the rows of each cell for each of its anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, rows in _cells(batches):
            if not len(anchors) or not len(rows):
                continue
            dims = max(max(np.diff(t.column("v").chunk(0).offsets.to_numpy())) for t in (anchors, rows))
            if not dims:  # vectors without components have no products but 0
                dims = 1
            vectors, queries = (_whole(t.column("v").chunk(0), dims) for t in (rows, anchors))
            if vectors.dtype != queries.dtype:
                vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
            longest = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=1), kind="stable")
            ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
            parts = [longest[i:i + LIST_ROWS] for i in range(0, len(longest), LIST_ROWS)]
            lists = [(Lists(vectors[p]), ids[p], labels[p]) for p in parts]
            wanted = anchors.column("wanted").to_pylist()
            found = [pick(lists, queries[i], *row, wanted[i]) for i, row in enumerate(zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist()))]
            for first in range(0, len(found), 1000):
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*found[first:first + 1000])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _pick_positives(k: int):
    def pick(lists, anchor, anchor_id, label, _):
        scores, ids = np.empty(0, anchor.dtype), np.empty(0, np.int64)
        for part, part_ids, labels in lists:
            found = part.candidates(anchor, float(scores[-1])) if len(scores) == k else None
            mine = (labels if found is None else labels[found]) == label
            products = part.products(anchor, found)[mine]
            own = (part_ids if found is None else part_ids[found])[mine]
            other = own != anchor_id
            scores, ids = np.concatenate([scores, products[other]]), np.concatenate([ids, own[other]])
            best = _best(scores, ids, k)
            scores, ids = scores[best], ids[best]
        return np.full(len(ids), anchor_id), ids, scores
    return pick


def _pick_negatives(k: int, low: int, high: int):
    def pick(lists, anchor, anchor_id, label, positives):
        """For each positive's score, the best rows of other labels between ``low`` and ``high`` percent of it."""
        kept = {p: (np.empty(0, anchor.dtype), np.empty(0, np.int64)) for p in set(positives)}
        for part, part_ids, labels in lists:
            least = min(float(s[-1]) if len(s) == k else p * low / 100 for p, (s, _) in kept.items())
            found = part.candidates(anchor, least)
            other = (labels if found is None else labels[found]) != label
            products = part.products(anchor, found)[other]
            ids = (part_ids if found is None else part_ids[found])[other]
            near = products >= np.floor(least)
            products, ids = products[near], ids[near]
            for p, (scores, held) in kept.items():
                # Whole numbers: 100 * s <= high * p holds exactly when s does not exceed the rounded-down bound.
                fits = (products <= high * p // 100) & (products >= -(-low * p // 100))
                scores, held = np.concatenate([scores, products[fits]]), np.concatenate([held, ids[fits]])
                best = _best(scores, held, k)
                kept[p] = scores[best], held[best]
        sizes = [len(s) for s, _ in kept.values()]
        return (np.full(sum(sizes), anchor_id), np.repeat(np.array(list(kept), np.int64), sizes),
                np.concatenate([i for _, i in kept.values()]), np.concatenate([s for s, _ in kept.values()]))
    return pick


def _grid(rows: DataFrame, anchors: DataFrame, buckets: int, blocks: int) -> DataFrame:
    """Every anchor beside every bucket, and every bucket beside every block of anchors."""
    columns = ["bucket", "block", "kind", "vec_id", "label", "v", "wanted"]
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = anchors.withColumns({"bucket": F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))), "block": block, "kind": F.lit(0)})
    held = rows.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "kind": F.lit(1), "wanted": F.lit(None).cast("array<long>")})
    return (asked.select(columns).union(held.select(columns)).repartition(max(default_partitions(rows.sparkSession), buckets * blocks), "bucket", "block")
                 .sortWithinPartitions("bucket", "block", "kind"))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding, ``anchors`` says which of its rows are anchors. Components are scaled and
    rounded down to whole numbers, and scores are their exact inner products; higher ones come first, ties by
    smaller vec_id. An anchor's positives are its first other rows of the same label. For each of them, the first rows of other labels
    are returned whose score is between ``low`` and ``high`` percent of the positive's.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Shorter vectors count as
    if they ended in zeros. Of rows that repeat a vec_id the smallest (by label, then vector) counts.
    """
    spark = vectors.sparkSession
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x AS double)) AS long))")
    rows = (vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("v"), anchors.alias("anchor")).alias("r"))
                   .groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*"))
    rows = saved(rows, "negatives-rows")
    buckets = max(default_partitions(spark), rows.count() // BUCKET_ROWS + 1)
    # Range partitions by length are the buckets; the number is written with the rows.
    length = F.expr("aggregate(v, 0D, (a, x) -> a + double(x) * x)")
    rows = saved(rows.withColumn("length", length).repartitionByRange(buckets, "length", "vec_id").withColumn("bucket", F.spark_partition_id()).drop("length"), "negatives-buckets")
    asking = rows.where("anchor").drop("bucket")
    blocks = asking.count() // BLOCK_ANCHORS + 1
    near = _grid(rows, asking.withColumn("wanted", F.lit(None).cast("array<long>")), buckets, blocks).mapInArrow(
        _search(_pick_positives(positives), ["anchor_id", "positive_id", "positive_score"]), "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = saved(near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place"), "negatives-positives")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    far = _grid(rows, asking.join(wanted, "vec_id"), buckets, blocks).mapInArrow(
        _search(_pick_negatives(negatives, low, high), ["anchor_id", "positive_score", "negative_id", "negative_score"]),
        "anchor_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return near.join(ranked, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
