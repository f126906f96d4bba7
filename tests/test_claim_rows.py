"""Reports with one row per claim or policy, against plain Python over the same tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from lossbook import jobs
from lossbook.operators import cleaning as C
from lossbook.sources.tables import read_claim_extract, read_star


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    star = read_star(spark, sf0001)
    return {name: [r.asDict() for r in df.collect()] for name, df in star.tables().items()}


@pytest.fixture(scope="module")
def incidents(tables):
    return {i["incident_id"]: i for i in tables["fact_incidents"]}


def test_running_total(spark, sf0001, tables, incidents):
    claims = sorted((incidents[c["incident_id"]]["incident_date"], c["claim_id"], c["total_claim_amount"])
                    for c in tables["fact_claims"] if c["incident_id"] in incidents)
    total, want = Decimal(0), set()
    for day, claim_id, amount in claims:
        total += amount
        want.add((day, claim_id, amount, total))
    assert {tuple(r) for r in jobs.running_claim_total(spark, sf0001).collect()} == want


def test_rank_in_state(spark, sf0001, tables, incidents):
    states = defaultdict(list)
    for c in tables["fact_claims"]:
        if c["incident_id"] in incidents:
            states[incidents[c["incident_id"]]["incident_state"]].append(c)
    rows = {r.claim_id: r for r in jobs.rank_claims_in_state(spark, sf0001).collect()}
    assert len(rows) == sum(map(len, states.values()))
    for state, claims in states.items():
        for c in claims:
            above = sum(o["total_claim_amount"] > c["total_claim_amount"] for o in claims)
            assert (rows[c["claim_id"]].incident_state, rows[c["claim_id"]].rank_in_state) == (state, above + 1)


def test_claims_of_a_state_and_policies_with_fraud(spark, sf0001, tables, incidents):
    policies = {p["policy_number"] for p in tables["dim_policies"]}
    fraud = {c["policy_number"] for c in tables["fact_claims"] if c["fraud_reported"]}
    assert {r.policy_number for r in jobs.policies_with_fraud(spark, sf0001).collect()} == fraud & policies
    in_state = {c["claim_id"] for c in tables["fact_claims"] if incidents.get(c["incident_id"], {}).get("incident_state") == "OH"}
    assert {r.claim_id for r in jobs.claims_in_incident_state(spark, sf0001).collect()} <= in_state


def test_money_out_of_range_fails_the_strict_cleaning(spark, sf0001):
    """Made-up amounts too large for their columns."""
    line = C.stage_extract(read_claim_extract(spark, sf0001).where("fraud_reported IN ('Y', 'N')").limit(1))
    for column in ("policy_annual_premium", "total_claim_amount"):
        too_large = line.selectExpr(*[f"CAST(123456789012.50 AS DECIMAL(20,6)) AS {c}" if c == column else c for c in line.columns])
        assert C.clean_staged(too_large, strict=False).first()[column] is None
        with pytest.raises(PySparkException):
            C.clean_staged(too_large).collect()


def test_delivered_files_against_the_manifest(spark):
    """Made-up deliveries of each kind."""
    extract = spark.createDataFrame([("full", 2), ("full", 3), ("full", 3), ("cut", 2), ("more", 2), ("more", 3), ("new", 2)], "source_file string, source_line long")
    manifest = spark.createDataFrame([("full", 2), ("cut", 5), ("more", 1), ("gone", 4)], "source_file string, expected_lines long").selectExpr("*", "timestamp_ntz'2021-01-01' AS announced_at")
    from lossbook.operators.validation import reconcile_deliveries

    found = {r.source_file: (r.received_lines, r.status) for r in reconcile_deliveries(extract, manifest).collect()}
    assert found == {"full": (2, "complete"), "cut": (1, "truncated"), "more": (2, "excess"), "gone": (0, "missing"), "new": (1, "unannounced")}
