"""Dashboard datasets against their check SQL, plus grouping and empty-selection cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lossbook import jobs
from lossbook.plans import dashboard as D
from lossbook.sources.tables import read_star

from compare import assert_same, duck

CASES = [
    ("base_measures", D.BASE_MEASURES_SQL, True),
    ("policy_measures", D.POLICY_MEASURES_SQL, True),
    ("rate_measures", D.RATE_MEASURES_SQL, True),
    ("kpi_rag_status", D.KPI_RAG_STATUS_SQL, True),
    ("overall_book_rag", D.OVERALL_BOOK_RAG_SQL, True),
    ("calendar_month_trend", D.CALENDAR_MONTH_TREND_SQL, True),
    ("ytd_claims", D.YTD_CLAIMS_SQL, True),
    ("region_fraud_ranking", D.REGION_FRAUD_RANKING_SQL, False),
    ("selected_region_kpis", D.SELECTED_REGION_KPIS_SQL, True),
    ("claims_by_policy_type", D.CLAIMS_BY_POLICY_TYPE_SQL, False),
    ("fraud_by_occupation", D.FRAUD_BY_OCCUPATION_SQL, False),
    ("top_fraud_claims", D.TOP_FRAUD_CLAIMS_SQL, True),
    ("approval_by_severity", D.APPROVAL_BY_SEVERITY_SQL, False),
    ("claims_by_age_band", D.CLAIMS_BY_AGE_BAND_SQL, False),
    ("state_fraud_spread", D.STATE_FRAUD_SPREAD_SQL, False),
    ("policy_claim_summary", D.POLICY_CLAIM_SUMMARY_SQL, False),
    ("monthly_state_fraud_matrix", D.MONTHLY_STATE_FRAUD_MATRIX_SQL, False),
    ("severity_state_rag_grid", D.SEVERITY_STATE_RAG_GRID_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_dataset_matches_check_sql(spark, sf001, name, sql, ordered):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck(sf001), sql, ordered=ordered)


def test_grouped_measures_keep_claims_without_lookups(spark, sf001):
    star = read_star(spark, sf001)
    grouped = D.base_measures(star, by=["incident_state"])
    assert grouped.columns[0] == "incident_state"
    total = grouped.agg(F.sum("total_claims")).first()[0]
    assert total == star.claims.count()


def test_empty_selection_gives_zero_rates(spark, sf001):
    star = read_star(spark, sf001)
    row = D.rate_measures(star, filters={"incident_state": "XX"}).first()
    assert (row.fraud_rate_pct, row.approval_rate_pct, row.denial_rate_pct, row.avg_approved_claim) == (0.0, 0.0, 100.0, None)
    rag = D.kpi_rag_status(star, filters={"incident_state": "XX"}).first()
    assert rag.fraud_rate_status is None and rag.fraud_rate_color is None
    assert D.overall_book_rag(star, filters={"incident_state": "XX"}).first().overall_status is None
    sel = D.selected_region_kpis(star, "XX").first()
    assert (sel.incident_state, sel.total_claims, sel.fraud_rate_pct) == ("XX", 0, 0.0)


def test_age_band_labels():
    assert D.age_band_labels([25, 35, 45, 55]) == ["<25", "25-34", "35-44", "45-54", "55+"]
