"""Rings of policies, terms in force and bursts of claims, each against a plain calculation."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from lossbook import jobs
from lossbook.plans import rings
from lossbook.plans.terms import claims_with_terms, policy_terms_history
from lossbook.operators.cleaning import dedupe_lines, stage_extract
from lossbook.schema import FACT_CLAIMS, FACT_INCIDENTS, Star
from lossbook.sources.tables import read_claim_extract, read_star
from lossbook.streaming import burst_stream
from lossbook.streaming.claim_stream import read_claim_stream


def roots(ties):
    """The lowest node that each node reaches, by union and find."""
    up = {}

    def find(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in ties:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(up)}


def test_connected_finds_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(40)]
    rng.shuffle(chain)
    ties = chain + [(100, 100 + i) for i in range(1, 30)] + [(rng.randrange(1000, 1150), rng.randrange(1200, 1350)) for _ in range(120)]
    found = rings.connected(spark.createDataFrame(ties, "low long, high long")).collect()
    assert len(found) == len({r.member for r in found})
    assert {r.member: r.root for r in found} == roots(ties)
    assert rings.connected(spark.createDataFrame([], "low long, high long")).count() == 0


def test_rings_of_random_incidents(spark, sf0001):
    rng = random.Random(7)
    star = read_star(spark, sf0001)
    day = dt.date(2020, 1, 1)
    incidents = [{"incident_id": i, "policy_number": rng.randrange(60), "incident_state": "OH", "incident_city": rng.choice(["Elm", "elm", None]),
                  "incident_location": f"{rng.randrange(12)} Main St", "incident_date": day, "incident_hour_of_the_day": rng.randrange(5)} for i in range(90)]
    claims = [{"claim_id": i, "policy_number": rng.randrange(80), "total_claim_amount": Decimal(i) / 4, "fraud_reported": rng.choice([True, False, None])} for i in range(100)]

    def table(rows, schema):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    events = defaultdict(set)
    for r in incidents:
        if r["incident_city"]:
            events[tuple(r[c] for c in rings.EVENT)].add(r["policy_number"])
    ring = roots([(a, b) for held in events.values() for a in held for b in held if a != b])
    want = set()
    for policy, root in ring.items():
        members = {p for p in ring if ring[p] == root}
        own = [c for c in claims if c["policy_number"] in members]
        want.add((policy, root, len(members), len(own), sum(c["fraud_reported"] is True for c in own), sum((c["total_claim_amount"] for c in own), Decimal(0))))
    made = Star.of(star.tables() | {"fact_incidents": table(incidents, FACT_INCIDENTS), "fact_claims": table(claims, FACT_CLAIMS)})
    found = rings.claim_rings(made)
    assert want and {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def bursts_by_hand(claims, gap, least):
    by_policy, found = defaultdict(list), set()
    for c in claims:
        by_policy[c.policy_number].append(c)
    for policy, own in by_policy.items():
        own.sort(key=lambda c: c.created_at)
        held = []
        for c in [*own, None]:
            if held and (c is None or c.created_at - held[-1].created_at > gap):
                if len(held) >= least:
                    found.add((policy, held[0].created_at, held[-1].created_at, len(held), sum(h.fraud_reported for h in held), sum(h.total_claim_amount for h in held)))
                held = []
            held.append(c)
    return found


def test_bursts_do_not_depend_on_arrival(spark, sf0001, scratch):
    claims = jobs.read_table(spark, sf0001, "fact_claims")
    # Few policies, so that late claims extend and join bursts; one pair lies exactly 30 days apart.
    mixed = claims.withColumn("policy_number", F.col("policy_number") % 40)
    one = claims.limit(1)
    exact = one.withColumns({"policy_number": F.lit(99).cast("long"), "created_at": F.lit("2020-03-01 00:00:00").cast("timestamp_ntz")})
    mixed = mixed.union(exact).union(exact.withColumn("created_at", F.lit("2020-03-31 00:00:00").cast("timestamp_ntz")))
    want = bursts_by_hand(mixed.collect(), dt.timedelta(days=30), 2)
    landing, target, checkpoint = (os.path.join(scratch, n) for n in ("landing", "alerts", "checkpoint"))
    for turn in range(3):  # each turn is a new start of the query
        mixed.where(F.pmod(F.xxhash64("claim_id", "created_at"), F.lit(3)) == turn).write.mode("append").parquet(landing)
        found = burst_stream.stream_claim_bursts(read_claim_stream(spark, landing, claims.schema), target, checkpoint)
        if turn == 0:
            assert 0 < found.count()
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert any(b[0] == 99 for b in want)
    assert spark.read.parquet(target).where("claims = 0").count() > 0  # some alerts were withdrawn


def test_policies_share_states(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(burst_stream, "BUCKETS", 5)
    claims = read_claim_stream(spark, f"{sf0001}/fact_claims.parque[t]", jobs.read_table(spark, sf0001, "fact_claims").schema)
    query = burst_stream.start_burst_alerts(claims, f"{scratch}/alerts", f"{scratch}/checkpoint")
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 5


def test_bursts_of_the_claims_table(spark, sf0001):
    claims = jobs.read_table(spark, sf0001, "fact_claims")
    assert {tuple(r) for r in jobs.stream_claim_bursts(spark, sf0001).collect()} == bursts_by_hand(claims.collect(), dt.timedelta(days=30), 2)
    assert jobs.claims_with_terms_in_force(spark, sf0001).count() == claims.join(read_star(spark, sf0001).incidents, "incident_id").count()
