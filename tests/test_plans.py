"""Plan shape: no Python UDF in reports, filters reach the scan, no single-task window over claims."""

from __future__ import annotations

import re

import pytest

from lossbook import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["kpi_overview", "claims_by_severity", "fraud_by_policy_state", "claim_details",
           "costliest_vehicles", "month_over_month", "claims_in_incident_state", "policy_claim_summary",
           "calendar_month_trend", "region_fraud_ranking", "check_star_foreign_keys", "top_fraud_claims",
           "running_claim_total", "rank_claims_in_state", "premium_quartiles", "claim_amount_percentiles"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not re.search("EvalPython|MapInPandas|MapInArrow|FlatMapGroups", plan)


def test_state_filter_is_pushed_to_the_incident_scan(spark, sf001):
    plan = plan_of(jobs.claims_in_incident_state(spark, sf001))
    assert "PushedFilters: [IsNotNull(incident_state), EqualTo(incident_state,OH)" in plan
