"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of 0.8 or more. The join finds all links that matter to the components, exactly:

1. Documents with the same set are one. A set can only have a partner if at most a
   fifth of its shingles are found nowhere else, which a fixed band of the hash range
   shows for nearly all documents without shuffling every shingle.
2. The sets that remain are put in one order, rarest shingle first. Linked sets share a
   shingle within their prefixes. Sets of equal size and prefix collapse into one group.
3. Groups that share a prefix shingle are candidates. First each is compared with one
   centre per shingle, which joins families of copies without forming all their pairs;
   documents left outside then meet members of the largest component around them, again as long
   as that joins many; whatever still lies in different components is expanded and compared in full.
   Before that a small sketch of each set rules out most pairs that only share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossbook.llm.components import components
from lossbook.llm.frames import read_documents, saved, slices
from lossbook.llm.words import mix, run_hashes, text_bytes, word_hashes, word_spans

SHINGLE = 5
#: Least similarity in percent.
PERCENT = 80
#: Part of the hash range whose shingles are counted across the corpus.
BAND = np.uint64(int(0.3 * 2**64))
#: Documents searched for very common shingles, and shingles kept from them.
SAMPLE_DOCS = 2000
COMMON = 100_000
#: Ways in which centres are chosen for groups before all remaining pairs are compared.
STAR_TURNS = 2
#: Documents are led to larger components again while at least one in so many of those compared is linked.
WORTHWHILE = 20
#: Bits of the filter that tells candidates from other documents; its size is fixed.
FILTER_BITS = 1 << 25
#: 64-bit words in the sketch of a set.
SKETCH_WORDS = 8
SETS = "doc_id long, shingles array<long>, sketch array<long>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's set; a text of one to four words has the whole sequence as its only one."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=True)
    shingles = run_hashes(words, SHINGLE)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(shingles[a:b - SHINGLE + 1]))
        elif b > a:
            sets.append(mix(run_hashes(words[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether it holds an odd number of the set's shingles.

    Two sketches differ in no more bits than the sets have shingles that only one of them holds.
    """
    parts = 64 * SKETCH_WORDS
    held = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % parts, minlength=parts)
    return np.packbits((held & 1).astype(bool)).view(np.int64)


def _apart(a: str, b: str) -> str:
    """SQL for the number of bits in which the sketches a and b differ."""
    return " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(SKETCH_WORDS))


def _may_link(n: str, m: str, a: str, b: str, spread: str = "0") -> Column:
    """Whether the sketches a and b allow sets of n and m shingles to be similar enough; true without a sketch.

    The sketches of whole groups may be ``spread`` bits closer to each other for some of the members.
    """
    return F.expr(f"coalesce({100 + PERCENT} * ({_apart(a, b)} - ({spread})) <= {100 - PERCENT} * ({n} + {m}), true)")


def _slack(n: str = "n") -> Column:
    """How many shingles of a set of size n may be missing from a partner."""
    return F.expr(f"{n} - ({PERCENT} * {n} + 99) div 100")


def _in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                          pa.array([sketch(s) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "shingles", "sketch"])


def _summary_batches(common: np.ndarray):
    """Size and identity of each set, and its shingles in the band that are not known to be common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for s in shingle_sets(batch.column("text")):
                band = s[s < BAND]
                rows.append((len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s ^ np.uint64(SHINGLE)).sum(dtype=np.uint64).view(np.int64)),
                             len(band) - int(_in(band, common).sum())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                             names=["doc_id", "n", "low", "high", "open"])
    return run


def _posting_batches(common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bands = [s[s < BAND] for s in shingle_sets(batch.column("text"))]
            row = np.repeat(np.arange(len(bands)), [len(b) for b in bands])
            band = np.concatenate(bands)
            rare = ~_in(band, common)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row[rare])), pa.array(band[rare].view(np.int64))],
                                             names=["doc_id", "shingle"])
    return run


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that a bounded sample holds twice: known to be shared, they need no counting.

    This only takes very common shingles out of the shuffle; the result is the same without them.
    """
    every = max(1, docs.count() // SAMPLE_DOCS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = (sample.mapInArrow(_set_batches, SETS).select(F.explode("shingles").alias("shingle"))
                  .groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON).select("shingle").toArrow())
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _filter_of(ids: DataFrame) -> np.ndarray:
    """A bitmap of hashed doc_ids of fixed size: no id is missed, a few others pass."""
    rows = (ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit"))
               .selectExpr("cast(bit div 64 AS int) AS place", "shiftleft(1L, cast(bit % 64 AS int)) AS bit")
               .groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint64)


def _candidate_batches(shared):
    """Shingle sets of the documents that pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            at = batch.column("bit").to_numpy()
            passed = (bits[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1)
            yield from _set_batches([batch.filter(pa.array(passed == 1)).select(["doc_id", "text"])])
    return run


def _candidates(docs: DataFrame, summary: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id, shingles and sketch of one document per set that may have a partner."""
    postings = docs.mapInArrow(_posting_batches(common), "doc_id long, shingle long")
    again = (postings.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")
                     .groupBy("doc_id").agg(F.count("*").alias("found")))
    first = summary.where("n > 0").groupBy("n", "low", "high").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    possible = (summary.join(first, "doc_id").join(again, "doc_id", "left")
                       .where(F.col("open") - F.coalesce("found", F.lit(0)) <= _slack()).select("doc_id"))
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(possible))  # FILTER_BITS / 8 bytes
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    sets = saved(docs.select("doc_id", "text", bit).mapInArrow(_candidate_batches(shared), SETS), "similar-sets")
    shared.destroy()  # the sets are written
    return sets


def _prefixes(sets: DataFrame) -> DataFrame:
    """doc_id, n, sketch, prefix and the shingles that other sets hold too, for sets that can have a partner."""
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    known = each.join(counts, "shingle").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("s"))
    length = _slack() + 1 - (F.col("n") - F.size("s"))
    # Rows that repeat a doc_id with another text have no sketch of their own.
    sketches = sets.groupBy("doc_id").agg(F.when(F.count("*") == 1, F.first("sketch")).alias("sketch"))
    return saved(known.where(length > 0).join(sketches, "doc_id").select("doc_id", "n", "sketch", F.slice("s.shingle", F.lit(1), length.cast("int")).alias("prefix"),
                                                F.col("s.shingle").alias("shingles")), "similar-prefixes")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}"))

    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").withColumn("both", both)
                 .where(100 * F.col("both") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def _close(a: str, b: str) -> Column:
    return F.expr(f"100 * least({a}, {b}) >= {PERCENT} * greatest({a}, {b})")


def _merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the components that ``links`` connect made one.

    Only one link for each pair of components is followed, however many documents it stands for.
    """
    if not links.take(1):
        return members
    label = members.select("doc_id", "component")
    between = (links.join(label.toDF("a", "from"), "a").join(label.toDF("b", "to"), "b")
                    .where("from <> to").select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct())
    joined = components(between).toDF("component", "whole")
    return saved(members.join(joined, "component", "left").select("doc_id", "gid", F.coalesce("whole", "component").alias("component")), "similar-members")


def _stars(lists: DataFrame, turn: int) -> DataFrame:
    """Pairs of each group with the centre of a list it is in.

    A list holds the groups of similar size that share a prefix shingle; sizes are cut elsewhere each turn.
    """
    # After the first turn each group meets several centres.
    kind = F.pmod("shingle", F.lit(8 if turn else 1)).alias("kind")
    size = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / PERCENT)) + turn / 2).alias("size")
    sized = lists.select("shingle", kind, size, "gid", "n")
    order = F.struct(F.xxhash64("gid", "kind", F.lit(turn)).alias("order"), "gid", "n")
    centres = sized.groupBy("shingle", "size").agg(F.min(order).alias("c"), F.count("*").alias("groups")).where("groups > 1")
    # Of the centres of a group's lists, the first of each kind is met.
    return (sized.join(centres, ["shingle", "size"]).where((F.col("c.gid") != F.col("gid")) & _close("n", "c.n"))
                 .groupBy("gid", "kind").agg(F.min(F.struct("c.order", "c.gid")).alias("c"))
                 .select(F.least("c.gid", "gid").alias("a"), F.greatest("c.gid", "gid").alias("b")))


def _mixed(labelled: DataFrame) -> DataFrame:
    """The rows of ``labelled`` whose shingle is shared across components ``low`` to ``high``."""
    mixed = labelled.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most").select("shingle")
    return labelled.join(mixed, "shingle")


def _outsiders(members: DataFrame, lists: DataFrame, turn: int) -> DataFrame:
    """Pairs of documents with members of the largest component in a list they are in, at most eight for each.

    In a family whose members are barely similar enough a single centre misses many; each list picks another member here.
    """
    spans = members.groupBy("gid").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    weights = members.groupBy("component").agg(F.count("*").alias("weight"))
    size = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / PERCENT)) + turn / 2).alias("size")
    rows = saved(_mixed(lists.join(spans, "gid")).select("gid", "shingle", "n", size).join(members.join(weights, "component"), "gid"), "similar-mixed")
    member = F.struct("weight", "component", F.xxhash64("doc_id", "shingle", F.lit(turn)).alias("order"), "doc_id", "n")
    centres = rows.groupBy("shingle", "size").agg(F.max(member).alias("c"))
    return (rows.join(centres, ["shingle", "size"]).where((F.col("c.component") != F.col("component")) & _close("n", "c.n"))
                .groupBy("doc_id", F.pmod("shingle", F.lit(8)).alias("kind")).agg(F.max("c").alias("c"))
                .select(F.least("c.doc_id", "doc_id").alias("a"), F.greatest("c.doc_id", "doc_id").alias("b")).distinct())


def _gathered(members: DataFrame, lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` after documents were led to the largest components around them, as often as that joins many."""
    sketches, turn = sets.select("doc_id", "n", "sketch"), 0
    while True:
        pairs = _outsiders(members, lists, turn)
        for end in "ab":
            pairs = pairs.join(sketches.toDF(end, f"n_{end}", f"of_set_{end}"), end)
        pairs = saved(pairs.where(_may_link("n_a", "n_b", "of_set_a", "of_set_b")).select("a", "b"), "similar-pairs")
        links = saved(_linked(pairs, sets), "similar-links")
        members, turn = _merged(members, links), turn + 1
        if WORTHWHILE * links.count() <= members.count():
            return members


def _remaining(members: DataFrame, lists: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of documents in different components whose groups share a prefix shingle or are one."""
    members = members.join(sets.select("doc_id", "n", "sketch"), "doc_id")
    # How far the sketches of a group's members lie from that of the document it is named after.
    centres = members.where("doc_id = gid").select("gid", F.col("sketch").alias("centre"))
    spans = saved(members.join(centres, "gid").groupBy("gid").agg(F.first("n").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.first("centre").alias("sketch"),
                                                             F.max(F.expr(f"coalesce({_apart('sketch', 'centre')}, {64 * SKETCH_WORDS})")).alias("spread")), "similar-spans")
    left = saved(_mixed(lists.drop("n").join(spans, "gid")), "similar-mixed")
    right = left.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("gid", "n", "after", "low", "high", "sketch", "spread")))
    # Sets have nothing in common before their first common shingle, so what follows it must suffice.
    enough = F.expr(f"{100 + PERCENT} * (1 + least(after, after_2)) >= {PERCENT} * (n + n_2)")
    groups = (left.join(right, "shingle").where((F.col("gid") < F.col("gid_2")) & _close("n", "n_2") & enough & _may_link("n", "n_2", "sketch", "sketch_2", "spread + spread_2"))
                  .where("least(low, low_2) < greatest(high, high_2)").select("gid", "gid_2", "n_2", "sketch_2", "spread_2").distinct()
                  .union(spans.where("low < high").select("gid", "gid", "n", "sketch", "spread")))
    one = members.select("gid", F.col("doc_id").alias("a"), F.col("component").alias("of_a"), F.col("n").alias("n_a"), F.col("sketch").alias("of_set_a"))
    two = members.select(F.col("gid").alias("gid_2"), F.col("doc_id").alias("b"), F.col("component").alias("of_b"), F.col("n").alias("n_b"), F.col("sketch").alias("of_set_b"))
    return (groups.join(one, "gid").where(_may_link("n_a", "n_2", "of_set_a", "sketch_2", "spread_2")).join(two, "gid_2").where("of_a <> of_b AND (gid < gid_2 OR a < b)")
                  .where(_may_link("n_a", "n_b", "of_set_a", "of_set_b")).select("a", "b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) for every row of ``docs``.

    ``docs`` has doc_id and text. A-Z count as a-z. Documents without words have an empty set and are
    linked with nothing, as are null texts. Rows that repeat a doc_id share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = _common_shingles(docs)
    summary = saved(docs.mapInArrow(_summary_batches(common), "doc_id long, n long, low long, high long, open long"), "similar-summary")
    sets = _prefixes(_candidates(docs, summary, common))
    groups = sets.groupBy("n", "prefix").agg(F.min("doc_id").alias("gid"))
    members = saved(sets.join(groups, ["n", "prefix"]).select("doc_id", "gid", F.col("doc_id").alias("component")), "similar-members")
    # "after" is how many shingles follow in the whole set's order; those found nowhere else come first.
    skipped = _slack() + 1 - F.size("prefix")
    lists = saved(groups.select("gid", "n", skipped.alias("skipped"), F.posexplode("prefix").alias("at", "shingle"))
                        .select("gid", "n", (F.col("n") - F.col("skipped") - F.col("at") - 1).alias("after"), "shingle"), "similar-lists")
    pairs = members.where("doc_id <> gid").select(F.col("gid").alias("a"), F.col("doc_id").alias("b"))
    for turn in range(STAR_TURNS):
        pairs = pairs.union(_stars(lists, turn))
    members = _merged(members, saved(_linked(pairs.distinct(), sets), "similar-links"))
    members = _gathered(members, lists, sets)
    members = _merged(members, saved(_linked(_remaining(members, lists, sets), sets), "similar-links"))
    of_set = members.select(F.col("doc_id").alias("first"), "component")
    same = summary.where("n > 0").groupBy("n", "low", "high").agg(F.min("doc_id").alias("first"))
    return (summary.join(same.join(of_set, "first", "left"), ["n", "low", "high"], "left")
                   .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_groups(read_documents(spark, folder))
