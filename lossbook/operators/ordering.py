"""Global order over detail rows without a one-partition window.

``row_number() OVER (ORDER BY ...)`` and running sums over a whole table make
Spark move every row into a single task.  These operators instead

1. range-partition the rows on the full sort key (Spark samples the key to pick
   balanced bounds, so a hot leading key is split on the trailing columns),
2. number or scan the rows inside each sorted partition, and
3. add the totals of all earlier partitions, taken from a table with one row per
   partition (its size is bounded by the partition count, so it is broadcast).

Spark seeds the range sample per execution, so two executions of one plan
may choose different bounds.  The numbered or scanned rows are therefore
materialized once with a reliable ``checkpoint()`` in the shared folder, and
the per-partition totals are taken from that same materialized data.  This
also cuts the lineage, so a lost executor re-reads the checkpoint instead of
re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.session import default_partitions, shared_dir

PART = "_range_part"
POS = "_range_pos"


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or default_partitions(df.sparkSession)
    return (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id()))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for plans that read it more than once."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partition_offsets(ranged: DataFrame, value: Column, name: str) -> DataFrame:
    """Exclusive prefix of per-partition totals: one row per range partition."""
    per_part = ranged.groupBy(PART).agg(F.sum(value).alias("_part_total"))
    w = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(PART, F.coalesce(F.sum("_part_total").over(w), F.lit(0)).cast("long").alias(name))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      offset: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = offset + position 1..N of each row in ``order``.

    Keys are gap-free and unique.  Rows equal in ``order`` take consecutive
    numbers in an unspecified order among themselves.
    """
    ranged = _ranged(df, order, partitions)
    numbered = materialize(ranged.withColumn(
        POS, F.monotonically_increasing_id() - F.shiftleft(F.col(PART).cast("long"), 33)))
    offsets = _partition_offsets(numbered, F.lit(1), "_before")
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (numbered.join(F.broadcast(offsets), PART)
                    .withColumn(name, (off + F.col("_before") + F.col(POS) + 1).cast("long"))
                    .drop(PART, POS, "_before"))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str,
                       name: str = "running_sum", partitions: int | None = None) -> DataFrame:
    """Add ``name``, the inclusive running sum of integer column ``value`` in ``order``.

    A NULL adds nothing.  The sums run inside each range partition; the
    partition offsets come from a broadcast table with one row per partition.
    """
    upto = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = _ranged(df, order, partitions).withColumn("_in_part", F.coalesce(F.sum(value).over(upto), F.lit(0)))
    scanned = materialize(ranged)
    offsets = _partition_offsets(scanned, F.col(value), "_before")
    return (scanned.join(F.broadcast(offsets), PART)
                   .withColumn(name, (F.col("_before") + F.col("_in_part")).cast("long"))
                   .drop(PART, "_before", "_in_part"))


def ntile_of_row(i: Column, n_rows: Column, tiles: int) -> Column:
    """Tile 1..tiles of the i-th of n rows, the first (n mod tiles) tiles one row larger."""
    q = F.floor(n_rows / tiles).cast("long")
    r = (n_rows % tiles).cast("long")
    big = r * (q + 1)
    return (F.when(i <= big, F.ceil(i / (q + 1)))
             .otherwise(r + F.ceil((i - big) / q))).cast("int")


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float]) -> DataFrame:
    """Continuous percentiles of decimal column ``value``: one row per p (p, amount).

    Distributed: values are reduced to (value, count) pairs, ranked with a
    global running count, and only the rows holding the two ranks around each
    position are kept.  No task sees more than its range partition.
    """
    spark = df.sparkSession
    pairs = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_cnt"))
    ranked = global_running_sum(pairs, [F.col(value).asc()], "_cnt", "_cum_incl")
    ranked = ranked.withColumn("_cum_excl", F.col("_cum_incl") - F.col("_cnt"))
    n = df.where(F.col(value).isNotNull()).agg(F.count("*").alias("_n"))
    wanted = spark.createDataFrame([(float(p), i) for i, p in enumerate(ps)], "percentile double, _idx int")
    # position h = (n - 1) p counted from 0; ranks are 1-based.
    targets = (wanted.crossJoin(F.broadcast(n)).where(F.col("_n") > 0)
               .withColumn("_h", (F.col("_n") - 1).cast("decimal(20,0)") * F.col("percentile").cast("decimal(20,18)"))
               .withColumn("_lo", F.floor("_h").cast("long"))
               .withColumn("_frac", F.col("_h") - F.col("_lo"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1)))
    probes = targets.select("percentile", "_idx", F.explode(F.array(
        F.struct(F.lit("lo").alias("_side"), (F.col("_lo") + 1).alias("_rank")),
        F.struct(F.lit("hi").alias("_side"), (F.col("_hi") + 1).alias("_rank")))).alias("_p")
    ).select("percentile", "_idx", "_p._side", "_p._rank")
    hits = ranked.join(F.broadcast(probes),
                       (F.col("_rank") > F.col("_cum_excl")) & (F.col("_rank") <= F.col("_cum_incl")))
    picked = hits.groupBy("percentile", "_idx").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value))).alias("_x_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value))).alias("_x_hi"))
    return (picked.join(F.broadcast(targets.select("_idx", "_frac")), "_idx")
                  .select("percentile",
                          (F.col("_x_lo") + F.col("_frac") * (F.col("_x_hi") - F.col("_x_lo")))
                          .cast("double").alias("amount"),
                          "_idx")
                  .orderBy("_idx").drop("_idx"))
