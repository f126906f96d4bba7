"""Joins on keys that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.session import default_partitions

SLOT = "_slot"


def spread_join(facts: DataFrame, side: DataFrame, key: str, by: str, slots: int | None = None) -> DataFrame:
    """Inner join of ``facts`` and ``side`` on ``key`` that deals a hot key's facts over many tasks.

    Facts fall into ``slots`` (by default the shuffle width) by the hash of their column ``by``.
    Rows of ``side`` are copied only to the slots in which their key has facts, so a key with one
    fact keeps one copy.  The rows equal those of the plain join, whatever the session's settings:
    a null ``key`` matches nothing and repeated rows on either side count as often as there.
    """
    slots = slots or default_partitions(facts.sparkSession)
    slot = F.pmod(F.xxhash64(by), F.lit(slots)).cast("int").alias(SLOT)
    used = facts.select(key, slot).distinct()
    return facts.select("*", slot).join(side.join(used, key), [key, SLOT]).drop(SLOT)
