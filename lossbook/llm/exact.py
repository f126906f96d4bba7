"""Exact de-duplication by composable polynomial fingerprints.

The fingerprint of a byte string is a polynomial over its bytes, so the
fingerprint of two joined strings follows from theirs:
``f(a + b) = f(a) * BASE**len(b) + f(b)``. Texts are hashed in chunks; the chunks
of huge documents are dealt out to many tasks and combined afterwards.

Equal fingerprints only propose copies. Every proposed copy is then compared
with one member of its group, chunk by chunk, and rows that differ form groups of
their own, so the result never depends on the absence of hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import read_documents, saved

#: Two prime moduli below 2**31 with a base each: products of residues fit in 64 bits.
MODULI = (2147483647, 2147483629)
BASES = (1103515245, 1664525181)
CHUNK_BYTES = 1 << 16
#: Documents above this size are hashed chunk by chunk in many tasks.
HUGE_BYTES = 16 << 20
#: Members compared with one copy of their group's first text by one task.
MEMBERS_PER_SALT = 500

_POWERS = {}


def _powers(k: int) -> np.ndarray:
    """BASES[k] ** (CHUNK_BYTES - 1 ... 0) modulo MODULI[k]."""
    if k not in _POWERS:
        out = np.ones(CHUNK_BYTES, np.uint64)
        for i in range(CHUNK_BYTES - 2, -1, -1):
            out[i] = int(out[i + 1]) * BASES[k] % MODULI[k]
        _POWERS[k] = out
    return _POWERS[k]


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of two strings joined, from theirs and the second one's length."""
    return tuple((a * pow(b, right_bytes, m) + c) % m for a, b, m, c in zip(left, BASES, MODULI, right))


def fingerprint(data: bytes | memoryview) -> tuple[int, int]:
    """Fingerprint of a byte string, in chunks of bounded size."""
    total = (0, 0)
    for at in range(0, len(data), CHUNK_BYTES):
        chunk = np.frombuffer(data[at:at + CHUNK_BYTES], np.uint8).astype(np.uint64)
        part = tuple(int(chunk @ _powers(k)[CHUNK_BYTES - len(chunk):]) % MODULI[k] for k in (0, 1))
        total = combine(total, part, len(chunk)) if at else part
    return total


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(x.as_buffer()) if x.is_valid else (0, 0) for x in batch.column("body")]
        sizes = pc.fill_null(pc.binary_length(batch.column("body")), 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_sha256"), batch.column("part"), pa.array([p[0] for p in prints], pa.int64()),
             pa.array([p[1] for p in prints], pa.int64()), sizes.cast(pa.int64())],
            names=["doc_id", "text_sha256", "part", "h0", "h1", "n_bytes"])


def _pieces(body: str, size: int) -> F.Column:
    """The chunks of binary column ``body`` with their numbers; one empty chunk for an empty body."""
    return F.expr(f"transform(sequence(0, greatest(0, (octet_length({body}) - 1) div {size})), "
                  f"i -> named_struct('part', i, 'body', substring({body}, i * {size} + 1, {size})))")


def fingerprints(docs: DataFrame, huge_bytes: int = HUGE_BYTES) -> DataFrame:
    """doc_id, text_sha256, h0, h1, n_bytes of every row's text (null counts as empty).

    The digest tells rows apart that share a doc_id or have none.
    """
    schema = "doc_id long, text_sha256 string, part long, h0 long, h1 long, n_bytes long"
    body = _rows(docs).select("doc_id", "text_sha256", F.col("text").cast("binary").alias("body"))
    small = body.where(F.octet_length("body") <= huge_bytes).select("doc_id", "text_sha256", F.lit(0).cast("long").alias("part"), "body")
    hashed = small.mapInArrow(_hash_rows, schema).drop("part")
    step = max(1, huge_bytes // 4)
    chunks = (body.where(F.octet_length("body") > huge_bytes)
                  .select("doc_id", "text_sha256", F.explode(_pieces("body", step)).alias("c"))
                  .select("doc_id", "text_sha256", F.col("c.part").cast("long").alias("part"), "c.body")
                  .repartition("doc_id", "part").mapInArrow(_hash_rows, schema))
    # Horner's rule over the chunks in order. The shift is BASE ** step for every chunk but the last.
    parts = chunks.groupBy("doc_id", "text_sha256").agg(F.array_sort(F.collect_set(F.struct("part", "h0", "h1", "n_bytes"))).alias("p"), F.count_if(F.col("part") == 0).alias("rows"))
    joined = parts.select("doc_id", "text_sha256", "p", F.element_at("p", -1).alias("last"), F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    for k, h in enumerate(("h0", "h1")):
        m, shift = MODULI[k], pow(BASES[k], step, MODULI[k])
        front = F.expr(f"aggregate(slice(p, 1, size(p) - 1), 0L, (a, c) -> (a * {shift}L + c.{h}) % {m}L)")
        joined = joined.withColumn(h, (front * _power_of("last.n_bytes", k) + F.col(f"last.{h}")) % F.lit(m))
    joined = joined.select("doc_id", "text_sha256", "h0", "h1", F.expr("aggregate(p, 0L, (a, c) -> a + c.n_bytes)").alias("n_bytes"))
    return hashed.unionByName(joined)


def _power_of(exponent: str, k: int) -> F.Column:
    """BASES[k] ** exponent modulo MODULI[k], by squaring over the exponent's 40 low bits."""
    squares, x = [], BASES[k]
    for _ in range(40):
        squares.append(f"{x}L")
        x = x * x % MODULI[k]
    return F.expr(f"aggregate(sequence(0, 39), 1L, (a, i) -> if(shiftright({exponent}, i) & 1 = 1, "
                  f"a * array({', '.join(squares)})[i] % {MODULI[k]}L, a))")


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))


def _of_rows(df: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join on the identity of rows; a missing doc_id equals another one."""
    same = df["text_sha256"].eqNullSafe(rows["text_sha256"]) & df["doc_id"].eqNullSafe(rows["doc_id"])
    return df.join(rows, same, how)


def exact_groups(docs: DataFrame, prints: DataFrame | None = None) -> DataFrame:
    """Group documents with identical text.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per row: doc_id, text_sha256,
    keep_id (the largest doc_id of its group, the row that stays), group_size and kept.
    Null and empty texts are equal. Rows that repeat a doc_id are judged each by its own text; with the same text they
    count one by one in group_size and are all kept or all dropped. A row without doc_id is only
    kept if no row of its group has one. ``prints`` may give fingerprints computed elsewhere.
    """
    prints = saved(prints if prints is not None else fingerprints(docs), "exact-prints")
    key = ["h0", "h1", "n_bytes"]
    groups = prints.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max(F.struct("doc_id", "text_sha256"))["text_sha256"].alias("first_sha256"))
    repeated = groups.where("group_size > 1")
    members = prints.join(repeated, key)
    differing = _differing(docs, members) if members.take(1) else None
    if differing is None or not differing.take(1):
        found = prints.join(groups, key)
        return found.select("doc_id", "text_sha256", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    # A collision: the rows that differ from their group's first text are grouped among themselves.
    odd = differing.distinct()
    rows = _rows(docs)
    return (exact_groups(_of_rows(rows, odd, "left_anti"), _of_rows(prints, odd, "left_anti"))
            .unionByName(exact_groups(_of_rows(rows, odd, "left_semi"), _of_rows(prints, odd, "left_semi"))))


def _differing(docs: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and text_sha256 of the members whose text is not that of their group's first row.

    Texts are compared chunk by chunk. The first text is sent once to every
    ``MEMBERS_PER_SALT`` members, so that a large group is spread over many tasks.
    """
    salts = F.ceil(F.col("group_size") / MEMBERS_PER_SALT)
    group = F.struct("h0", "h1", "n_bytes").alias("group")
    first_row = (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_sha256") == F.col("first_sha256"))).alias("is_first")
    roles = members.select("doc_id", "text_sha256", group, salts.alias("salts"), first_row).distinct()
    rows = _rows(docs)
    texts = saved(_of_rows(rows, roles, "inner").select(rows["doc_id"], rows["text_sha256"], "group", "salts", "is_first", F.col("text").cast("binary").alias("body")), "exact-texts")
    piece = F.explode(_pieces("body", 1 << 20)).alias("c")
    first = (texts.where("is_first").dropDuplicates(["group"])
                  .select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), "body")
                  .select("group", "salt", piece)
                  .select("group", "salt", F.col("c.part").alias("part"), F.col("c.body").alias("first_body")))
    other = (texts.where("NOT is_first")
                  .select("doc_id", "text_sha256", "group", F.pmod(F.xxhash64("doc_id"), "salts").alias("salt"), piece)
                  .select("doc_id", "text_sha256", "group", "salt", F.col("c.part").alias("part"), F.col("c.body").alias("body")))
    return (other.join(first, ["group", "salt", "part"], "left")
                 .where(~F.col("body").eqNullSafe(F.col("first_body"))).select("doc_id", "text_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents: which row stays, the group's size and the text's SHA-256."""
    return exact_groups(read_documents(spark, folder))
