"""Integrity checks and extract jobs against check SQL, plus dirty-row cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from lossbook import jobs
from lossbook.operators import cleaning as C
from lossbook.operators import validation as V
from lossbook.plans import extract as X

from compare import assert_same, duck

CASES = [
    ("check_star_not_null", V.CHECK_STAR_NOT_NULL_SQL),
    ("check_star_type_limits", V.CHECK_STAR_TYPE_LIMITS_SQL),
    ("check_star_constraints", V.CHECK_STAR_CONSTRAINTS_SQL),
    ("check_star_unique_keys", V.CHECK_STAR_UNIQUE_KEYS_SQL),
    ("check_star_foreign_keys", V.CHECK_STAR_FOREIGN_KEYS_SQL),
    ("orphan_claims", V.ORPHAN_CLAIMS_SQL),
    ("claim_status_mismatches", V.CLAIM_STATUS_MISMATCHES_SQL),
    ("stage_claim_extract", X.STAGE_CLAIM_EXTRACT_SQL),
    ("clean_claim_extract", X.CLEAN_CLAIM_EXTRACT_SQL),
    ("claim_extract_quality_report", X.CLAIM_EXTRACT_QUALITY_REPORT_SQL),
    ("duplicate_extract_policies", X.DUPLICATE_EXTRACT_POLICIES_SQL),
    ("dedupe_claim_extract", X.DEDUPE_CLAIM_EXTRACT_SQL),
    ("extract_surrogate_keys", X.EXTRACT_SURROGATE_KEYS_SQL),
    ("staged_surrogate_keys", X.STAGED_SURROGATE_KEYS_SQL),
    ("link_policies_by_age_zip", X.LINK_POLICIES_BY_AGE_ZIP_SQL),
    ("link_claims_by_incident_policy", X.LINK_CLAIMS_BY_INCIDENT_POLICY_SQL),
    ("append_batch_keys", X.APPEND_BATCH_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_check_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), sql)


def test_checks_find_dirt_in_the_star(spark, sf001):
    rules = {r.rule: r.violations for r in jobs.check_star_constraints(spark, sf001).collect()}
    assert rules["fact_claims.claim_sum"] > 0
    mismatches = jobs.claim_status_mismatches(spark, sf001).count()
    assert mismatches > 0


def _raw_rows(spark, rows):
    """Raw extract lines made up for the test, with per-row overrides (dirty values included)."""
    cols = ["source_file", "source_line"] + [n for n, _ in C.EXTRACT_COLUMNS] + ["c39"]
    data = []
    for i, overrides in enumerate(rows):
        base = {n: None for n in cols}
        base.update({"source_file": "f.csv", "source_line": i + 2, "age": "40", "policy_number": str(100 + i),
                     "fraud_reported": "N", "incident_date": "2015-01-05", "total_claim_amount": "10.005",
                     "injury_claim": "1", "property_claim": "2", "vehicle_claim": "7.005"})
        base.update(overrides)
        data.append(tuple(base[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'source_line' else 'string'}" for c in cols)
    return spark.createDataFrame(data, schema)


def test_staging_turns_null_tokens_and_keeps_other_text(spark):
    raw = _raw_rows(spark, [{"incident_city": "None", "auto_make": "  x ", "policy_bind_date": "2013-12-31 00:00:00",
                             "incident_date": "2015-01-05T10:30:00"},
                            {"incident_city": "", "auto_make": "?", "age": "NA"}])
    rows = C.stage_extract(raw).orderBy("source_line").collect()
    assert rows[0].incident_city is None and rows[0].auto_make == "  x "
    assert rows[0].policy_bind_date == dt.date(2013, 12, 31) and rows[0].incident_date == dt.date(2015, 1, 5)
    assert rows[1].incident_city is None and rows[1].auto_make == "?" and rows[1].age is None
    assert rows[0].total_claim_amount == decimal.Decimal("10.005000")


def test_cleaning_rounds_half_away_and_maps_flags(spark):
    raw = _raw_rows(spark, [{"property_damage": "yes", "collision_type": "?", "authorities_contacted": "?"},
                            {"property_damage": "YES", "police_report_available": "NO", "fraud_reported": "Y"}])
    rows = C.clean_staged(C.stage_extract(raw)).orderBy("source_line").collect()
    assert rows[0].property_damage is None and rows[0].collision_type is None
    assert rows[0].authorities_contacted == "?"
    assert rows[0].total_claim_amount == decimal.Decimal("10.01")
    assert rows[1].property_damage is True and rows[1].police_report_available is False
    assert (rows[1].fraud_reported, rows[1].claim_status) == (True, "Denied")


@pytest.mark.parametrize("flag", ["y", "?", None])
def test_cleaning_refuses_a_bad_fraud_flag(spark, flag):
    raw = _raw_rows(spark, [{"fraud_reported": flag}])
    with pytest.raises(Exception):
        C.clean_staged(C.stage_extract(raw)).collect()


def test_quality_report_counts_each_mutation(spark):
    raw = _raw_rows(spark, [
        {"age": "15"}, {"age": "101"}, {"age": ""},
        {"total_claim_amount": "10.03"},  # off by 0.02: counted
        {"total_claim_amount": "10.015"},  # off by exactly 0.01: not counted
        {"policy_number": "7"}, {"policy_number": "7"}, {"policy_number": "7"},
        {"umbrella_limit": "-1000000", "collision_type": "?", "property_damage": "?"},
    ])
    got = {r.metric: r.value for r in C.quality_report(C.stage_extract(raw)).collect()}
    assert got["age_out_of_range_rows"] == 3
    assert got["claim_sum_mismatches"] == 1
    assert got["duplicate_policy_numbers"] == 2
    assert got["negative_umbrella_limit_rows"] == 1
    assert got["collision_type_placeholders_nulled"] == 1
    assert got["property_damage_placeholders_nulled"] == 1


def test_surrogate_keys_are_gap_free_and_split_independent(spark, sf001):
    extract = jobs.read_claim_extract(spark, sf001)
    a = X.extract_surrogate_keys(extract, offset=10)
    keys = sorted(r.row_key for r in a.collect())
    assert keys == list(range(11, 11 + extract.count()))
    b = X.extract_surrogate_keys(extract.repartition(3), offset=10)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
