"""Fraud segments, ultimate claim estimates and the status stream."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from lossbook import jobs
from lossbook.plans import reserving, segments
from lossbook.schema import Star
from lossbook.sources.tables import read_star, read_table

from compare import assert_same, duck


def _two_places(x: Fraction) -> float:
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_segments_equal_a_count_by_hand(spark, sf0001):
    star = read_star(spark, sf0001)
    policies = {r.policy_number: r for r in star.policies.collect()}
    customers = {r.customer_id: r for r in star.customers.collect()}
    incidents = {r.incident_id: r for r in star.incidents.collect()}
    claims, fraud, total, bad = Counter(), Counter(), 0, 0
    for c in star.claims.select("policy_number", "incident_id", "fraud_reported").collect():
        policy, incident = policies.get(c.policy_number), incidents.get(c.incident_id)
        customer = customers.get(policy.customer_id) if policy else None
        value = {a: getattr(row, a) if row else None for row, names in
                 ((incident, segments.INCIDENT_ATTRIBUTES), (customer, segments.CUSTOMER_ATTRIBUTES), (policy, segments.POLICY_ATTRIBUTES)) for a in names}
        keys = [(a, value[a], None, None) for a in value] + [(a, value[a], b, value[b]) for a, b in combinations(sorted(value), 2)]
        claims.update(keys)
        total += 1
        if c.fraud_reported:
            fraud.update(keys)
            bad += 1
    want = {k: (n, fraud[k], _two_places(Fraction(100 * fraud[k], n)), _two_places(fraud[k] - Fraction(n * bad, total))) for k, n in claims.items()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.fraud_segments(spark, sf0001).collect()}
    assert got == want


def test_ultimate_claims_match_check_sql(spark, sf001):
    assert_same(jobs.estimate_ultimate_claims(spark, sf001), duck(sf001), reserving.ESTIMATE_ULTIMATE_CLAIMS_SQL, ordered=True)


def test_ultimate_claims_of_a_small_triangle(spark):
    # (accident year, year recorded, amount): 2018 doubles in its first year, then grows by half.
    rows = [(2018, 2018, 100), (2018, 2019, 100), (2018, 2020, 100), (2019, 2019, 100), (2019, 2020, 100), (2020, 2020, 50), (2020, 2021, 999)]
    incidents = spark.createDataFrame([(i, dt.date(a, 5, 1)) for i, (a, _, _) in enumerate(rows)], "incident_id long, incident_date date")
    claims = spark.createDataFrame([(i, dt.datetime(y, 6, 1), Decimal(m)) for i, (_, y, m) in enumerate(rows)],
                                   "incident_id long, created_at timestamp_ntz, total_claim_amount decimal(12,2)")
    found = reserving.estimate_ultimate_claims(Star(None, None, None, incidents, claims)).collect()
    assert [(r.accident_year, int(r.reported_amount), r.growth_factor, r.ultimate_amount) for r in found] == [
        (2018, 300, 1.0, 300.0), (2019, 200, 1.5, 300.0), (2020, 50, pytest.approx(3.0), pytest.approx(150.0))]
    assert reserving.estimate_ultimate_claims(Star(None, None, None, incidents, claims.limit(0))).count() == 0
