"""SQL table functions over the star tables, for analysts who query in SQL.

``register_functions`` defines two functions that SQL text can call by name:

* ``get_fraud_rate_by_state(state)`` - claims, fraud claims and fraud rate of
  one policy state, no row for an unknown state;
* ``get_kpi_snapshot(start, end)`` - headline KPIs of claims whose incident
  date is in the inclusive range, always one row.

The first reads the library's own report.  The second adds up daily sums, so a
call reads one row per day and not the claims.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.measures import count_where, is_fraud
from lossbook.plans import analytics as A
from lossbook.schema import Star


def _ratio(part: str, whole: str) -> str:
    """part / whole over all days, as an exact decimal quotient rounded to two places."""
    return f"CAST(round(try_divide(CAST(sum({part}) AS DECIMAL(24,2)), CAST(sum({whole}) AS DECIMAL(14,0))), 2) AS DOUBLE)"


def register_functions(spark: SparkSession, star: Star) -> None:
    """Define both functions, and the temporary views they read, on the given tables."""
    A.fraud_by_policy_state(star).createOrReplaceTempView("policy_state_fraud")
    (A._claims_incidents(star, "incident_date").groupBy("incident_date")
     .agg(F.count("*").alias("claims"), F.sum("total_claim_amount").alias("amount"),
          (100 * count_where(is_fraud())).alias("fraud"),
          (100 * count_where(F.col("claim_status") == "Approved")).alias("approved"))
     .createOrReplaceTempView("daily_claim_sums"))
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION get_fraud_rate_by_state(state STRING)
        RETURNS TABLE (policy_state STRING, total_claims BIGINT, fraud_claims BIGINT, fraud_rate_pct DOUBLE)
        RETURN SELECT * FROM policy_state_fraud WHERE policy_state = state""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_kpi_snapshot(first_day DATE, last_day DATE)
        RETURNS TABLE (total_claims BIGINT, avg_claim_amount DOUBLE, fraud_rate_pct DOUBLE, approval_rate_pct DOUBLE)
        RETURN SELECT coalesce(sum(claims), 0), {_ratio('amount', 'claims')}, {_ratio('fraud', 'claims')}, {_ratio('approved', 'claims')}
               FROM daily_claim_sums WHERE incident_date BETWEEN first_day AND last_day""")


def run_for_states_and_years(spark: SparkSession, star: Star, years: Iterable[int] = range(2015, 2022)) -> DataFrame:
    """Call the first function for every policy state and the second for every year; one row per returned row."""
    register_functions(spark, star)
    star.policies.select("policy_state").distinct().createOrReplaceTempView("policy_states")
    calls = ["""SELECT 'get_fraud_rate_by_state' AS report, s.policy_state AS argument, f.total_claims, f.fraud_claims,
                       CAST(NULL AS DOUBLE) AS avg_claim_amount, f.fraud_rate_pct, CAST(NULL AS DOUBLE) AS approval_rate_pct
                FROM policy_states s, LATERAL get_fraud_rate_by_state(s.policy_state) f"""]
    calls += [f"""SELECT 'get_kpi_snapshot', '{year}', total_claims, CAST(NULL AS BIGINT), avg_claim_amount, fraud_rate_pct, approval_rate_pct
                  FROM get_kpi_snapshot(DATE '{year}-01-01', DATE '{year}-12-31')""" for year in years]
    return spark.sql(" UNION ALL ".join(calls))
