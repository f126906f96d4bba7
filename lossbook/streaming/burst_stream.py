"""Alerts on policies with several claims in quick succession, while claims arrive.

A burst is a chain of a policy's claims, each created at most ``gap_days`` after the one before. Two parts of
a chain can be added up in any order, so nothing depends on when or in which batch a claim arrives:

1. Before the shuffle each task collapses the claims it reads into one row per policy and chain. A policy with a third
   of all claims sends a few rows for each Arrow batch.
2. The state holds one row per chain, not the claims, and never expires: a late claim may extend a
   chain of any age or join two. Policies share BUCKETS states, so a call of the state function handles many policies at once.
3. Every change of a burst is appended to a Parquet folder as an alert with a revision number. An alert with 0 claims
   withdraws one whose first claim is no longer the first. The latest revision is what holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAY = 24 * 3600 * 1_000_000
#: Times in microseconds since 1970 and amounts in cents.
CHAIN = ("first", "last", "claims", "fraud_claims", "cents")
CHAINS = "policy_number long, " + ", ".join(f"{c} long" for c in CHAIN)
ALERTS = f"{CHAINS}, revision long"
#: States that all policies are dealt to. A running query must keep the number.
BUCKETS = 4096


def _add_up(chains: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Rows of ``chains`` (see CHAIN) added up from each row marked ``new`` to the next."""
    at = np.flatnonzero(new)
    return np.column_stack([np.minimum.reduceat(chains[:, 0], at), np.maximum.reduceat(chains[:, 1], at), np.add.reduceat(chains[:, 2:], at)])


def _partial_chains(gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            policy, created, fraud, cents = (batch.column(c).cast(pa.int64()).to_numpy() for c in ("policy_number", "created_at", "fraud", "cents"))
            order = np.lexsort((created, policy))
            policy, created = policy[order], created[order]
            new = np.append(True, (policy[1:] != policy[:-1]) | (created[1:] - created[:-1] > gap))
            chains = _add_up(np.column_stack([created, created, np.ones_like(created), fraud[order], cents[order]]), new)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (policy[new], *chains.T)], names=["policy_number", *CHAIN])
    return run


def joined_chains(chains: np.ndarray, gap: int) -> np.ndarray:
    """``chains`` (policy_number, then CHAIN) in order, a policy's that overlap or lie within ``gap`` of each other made one."""
    chains = chains[np.lexsort((chains[:, 1], chains[:, 0]))]
    other = np.append(True, chains[1:, 0] != chains[:-1, 0])
    # How far a policy's chains reach so far: a running maximum of ranks that starts anew with every policy.
    ends, rank = np.unique(chains[:, 2], return_inverse=True)
    floor = np.cumsum(other) * len(ends)
    reach = ends[np.maximum.accumulate(floor + rank) - floor]
    new = other | np.append(True, chains[1:, 1] - reach[:-1] > gap)
    return np.column_stack([chains[new, 0], _add_up(chains[:, 1:], new)])


def _not_in(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The rows that ``others`` lacks."""
    known = set(map(tuple, others.tolist()))
    return rows[[tuple(r) not in known for r in rows.tolist()]]


def _alerts(gap: int, min_claims: int):
    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        revision, held = state.get if state.exists else (0, b"")
        old = np.frombuffer(held, np.int64).reshape(-1, 1 + len(CHAIN))
        now = joined_chains(np.concatenate([old, *(part[["policy_number", *CHAIN]].to_numpy(np.int64) for part in parts)]), gap)
        state.update((revision + 1, now.tobytes()))
        before, after = (c[c[:, 3] >= min_claims] for c in (old, now))
        gone = _not_in(before[:, :2], after[:, :2])
        withdrawn = np.column_stack([gone, gone[:, 1], np.zeros((len(gone), 3), np.int64)])
        alerts = pd.DataFrame(np.concatenate([_not_in(after, before), withdrawn]), columns=["policy_number", *CHAIN])
        yield alerts.assign(revision=revision + 1)
    return run


def start_burst_alerts(claims: DataFrame, target: str, checkpoint: str, gap_days: int = 30, min_claims: int = 2,
                       once: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append an alert to ``target`` whenever a burst reaches ``min_claims`` or changes after that.

    ``claims`` is a stream of claims; those without policy_number or created_at belong to no burst. A
    restart with the same ``checkpoint`` goes on where the query stopped and must keep both parameters.
    """
    gap = gap_days * DAY
    rows = (claims.where("policy_number IS NOT NULL AND created_at IS NOT NULL")
                  .select("policy_number", "created_at", F.coalesce(F.col("fraud_reported").cast("long"), F.lit(0)).alias("fraud"),
                          F.coalesce((F.col("total_claim_amount") * 100).cast("long"), F.lit(0)).alias("cents")))
    alerts = (rows.mapInArrow(_partial_chains(gap), CHAINS).withColumn("bucket", F.pmod(F.xxhash64("policy_number"), F.lit(BUCKETS))).groupBy("bucket")
                  .applyInPandasWithState(_alerts(gap, min_claims), ALERTS, "revision long, chains binary", "append", GroupStateTimeout.NoTimeout))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", target).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()
    if once:
        query.awaitTermination()
    return query


def current_bursts(spark: SparkSession, target: str) -> DataFrame:
    """The bursts that hold by now, from all alerts in ``target``."""
    def time(micros: str):
        return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(latest.{micros} / 1000000BD AS decimal(18,6)))")

    alerts = spark.read.schema(ALERTS).parquet(target)
    latest = alerts.groupBy("policy_number", "first").agg(F.max(F.struct("revision", *CHAIN)).alias("latest")).where("latest.claims > 0")
    return latest.select("policy_number", time("first").alias("first_created_at"), time("last").alias("last_created_at"), "latest.claims", "latest.fraud_claims",
                         F.expr("cast(latest.cents * 0.01BD AS decimal(22,2))").alias("total_claim_amount"))


def stream_claim_bursts(claims: DataFrame, target: str, checkpoint: str, gap_days: int = 30, min_claims: int = 2) -> DataFrame:
    """Take all claims that have arrived; returns the bursts of everything seen so far."""
    start_burst_alerts(claims, target, checkpoint, gap_days, min_claims)
    return current_bursts(claims.sparkSession, target)
