"""Approximate reports against brute-force bounds, and held-out quality of the fraud scores."""

from __future__ import annotations

import os

import bisect

from pyspark.sql import functions as F
from lossbook.plans import approx as P
from lossbook.plans import scoring as M
from lossbook.sources.tables import read_star


def _rank_ok(sorted_values, value, target_rank, tolerance):
    lo = bisect.bisect_left(sorted_values, value) + 1   # first rank holding value
    hi = bisect.bisect_right(sorted_values, value)      # last rank holding value
    return lo <= hi and lo - tolerance <= target_rank <= hi + tolerance


def test_approx_percentiles_within_rank_error(spark, sf001):
    star = read_star(spark, sf001)
    values = sorted(float(r[0]) for r in star.claims.select("total_claim_amount").collect())
    n = len(values)
    for row in P.approx_claim_amount_percentiles(star).collect():
        assert _rank_ok(values, row.amount, row.percentile * n, 0.01 * n), row


def test_approx_state_medians_within_rank_error(spark, sf001):
    star = read_star(spark, sf001)
    joined = star.claims.join(star.incidents.select("incident_id", "incident_state"), "incident_id")
    by_state = {}
    for r in joined.select("incident_state", "total_claim_amount").collect():
        by_state.setdefault(r.incident_state, []).append(float(r.total_claim_amount))
    out = P.approx_median_claim_by_state(star).collect()
    assert {r.incident_state for r in out} == set(by_state)
    for r in out:
        vals = sorted(by_state[r.incident_state])
        assert r.claim_count == len(vals)
        assert _rank_ok(vals, r.median_amount, len(vals) / 2, 0.01 * len(vals)), r


def test_approx_distinct_policies_within_five_percent(spark, sf001):
    star = read_star(spark, sf001)
    exact = (star.claims.join(star.incidents.select("incident_id", "incident_state"), "incident_id")
             .groupBy("incident_state").agg(F.count_distinct("policy_number").alias("n")))
    exact = {r.incident_state: r.n for r in exact.collect()}
    for r in P.approx_distinct_policies_by_state(star).collect():
        assert abs(r.policies - exact[r.incident_state]) <= 0.05 * exact[r.incident_state]


def test_features_exclude_status_keys_and_load_time():
    banned = {"claim_status", "created_at", "claim_id", "policy_id", "customer_id", "incident_id", "vehicle_id"}
    assert not banned & set(M.CATEGORICAL + M.NUMERIC)
