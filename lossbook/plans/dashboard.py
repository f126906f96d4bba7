"""Dashboard datasets: measures under groupings and slicers, RAG statuses, trends.

The dashboard's measures are evaluated here as Spark aggregates, so a BI tool
only reads small published results.  ``by`` lists grouping columns and
``filters`` maps columns to the exact values a slicer selects.  Claim rows
look up incident and policy attributes with left joins (a claim without a
match keeps NULLs there), and only the lookups a call needs are joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions import sqltext as S
from lossbook.functions.measures import (
    DEFAULT_COLORS, approval_status, avg_claim_status, count_where, exact_ratio, fraud_status,
    is_approved, is_denied, is_fraud, mean2, money_sum, month_start, pct2, pct_exact, round2,
    status_color, worst_status,
)
from lossbook.plans import analytics as A
from lossbook.schema import DIM_POLICIES, FACT_CLAIMS, FACT_INCIDENTS, Star

CLAIM_COLS = set(FACT_CLAIMS.fieldNames())
INCIDENT_LOOKUP = [c for c in FACT_INCIDENTS.fieldNames() if c not in ("policy_number", "created_at")]
POLICY_LOOKUP = [c for c in DIM_POLICIES.fieldNames() if c != "created_at"]


def claim_rows(star: Star, columns: Sequence[str] = ()) -> DataFrame:
    """Claims with the incident and policy attributes named in ``columns`` looked up.

    Lookups are left joins on incident_id and policy_number; they are added
    only when a requested column lives in that table.
    """
    wanted = [c for c in columns if c not in CLAIM_COLS]
    out = star.claims
    inc = [c for c in wanted if c in INCIDENT_LOOKUP]
    pol = [c for c in wanted if c in POLICY_LOOKUP and c not in inc]
    unknown = set(wanted) - set(inc) - set(pol)
    if unknown:
        raise ValueError(f"unknown columns for claim rows: {sorted(unknown)}")
    if inc:
        out = out.join(star.incidents.select("incident_id", *inc), "incident_id", "left")
    if pol:
        out = out.join(star.policies.select("policy_number", *pol), "policy_number", "left")
    return out


def _where(df: DataFrame, filters: Mapping[str, object] | None) -> DataFrame:
    for col, value in (filters or {}).items():
        df = df.where(F.col(col).isNull() if value is None else F.col(col) == F.lit(value))
    return df


def _grouped(star: Star, by: Sequence[str], filters: Mapping[str, object] | None,
             aggs: list[Column]) -> DataFrame:
    rows = _where(claim_rows(star, list(by) + list((filters or {}).keys())), filters)
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def base_measures(star: Star, by: Sequence[str] = (), filters: Mapping[str, object] | None = None) -> DataFrame:
    """Claim counts by status and exact amount totals per group."""
    n = F.count("*")
    return _grouped(star, by, filters, [
        n.alias("total_claims"),
        money_sum("total_claim_amount").alias("total_claim_amount"),
        mean2(F.sum("total_claim_amount"), n).alias("avg_claim_amount"),
        count_where(is_fraud()).alias("fraud_claims"),
        count_where(is_approved()).alias("approved_claims"),
        count_where(is_denied()).alias("denied_claims"),
        money_sum("injury_claim").alias("total_injury_claim"),
        money_sum("property_claim").alias("total_property_claim"),
        money_sum("vehicle_claim").alias("total_vehicle_claim"),
    ])


BASE_MEASURES_SQL = f"""
SELECT COUNT(*) AS total_claims, SUM(total_claim_amount) AS total_claim_amount,
       {S.mean2('SUM(total_claim_amount)', 'COUNT(*)')} AS avg_claim_amount,
       COUNT(*) FILTER (WHERE fraud_reported) AS fraud_claims,
       COUNT(*) FILTER (WHERE claim_status = 'Approved') AS approved_claims,
       COUNT(*) FILTER (WHERE claim_status = 'Denied') AS denied_claims,
       SUM(injury_claim) AS total_injury_claim, SUM(property_claim) AS total_property_claim,
       SUM(vehicle_claim) AS total_vehicle_claim
FROM fact_claims
"""


def policy_measures(star: Star, by: Sequence[str] = (), filters: Mapping[str, object] | None = None) -> DataFrame:
    """Distinct policies and mean annual premium at policy grain."""
    rows = _where(star.policies, filters)
    n = F.count("*")
    aggs = [F.count_distinct("policy_number").alias("total_policies"),
            mean2(F.sum("policy_annual_premium"), n).alias("avg_annual_premium")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


POLICY_MEASURES_SQL = f"""
SELECT COUNT(DISTINCT policy_number) AS total_policies,
       {S.mean2('SUM(policy_annual_premium)', 'COUNT(*)')} AS avg_annual_premium
FROM dim_policies
"""


def rate_measures(star: Star, by: Sequence[str] = (), filters: Mapping[str, object] | None = None) -> DataFrame:
    """Fraud, approval and denial rates (0, 0 and 100 with no claims) and mean approved claim."""
    n = F.count("*")
    approved = count_where(is_approved())
    approval = pct_exact(approved, n)
    approved_sum = F.sum(F.when(is_approved(), F.col("total_claim_amount")))
    return _grouped(star, by, filters, [
        F.coalesce(pct2(count_where(is_fraud()), n), F.lit(0.0)).alias("fraud_rate_pct"),
        F.coalesce(round2(approval), F.lit(0.0)).alias("approval_rate_pct"),
        F.coalesce(round2(F.lit(100) - approval), F.lit(100.0)).alias("denial_rate_pct"),
        mean2(approved_sum, approved).alias("avg_approved_claim"),
    ])


RATE_MEASURES_SQL = f"""
WITH a AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE fraud_reported) AS f,
         COUNT(*) FILTER (WHERE claim_status = 'Approved') AS ap,
         SUM(total_claim_amount) FILTER (WHERE claim_status = 'Approved') AS aps
  FROM fact_claims)
SELECT COALESCE({S.pct2('f', 'n')}, 0.0) AS fraud_rate_pct,
       COALESCE({S.pct2('ap', 'n')}, 0.0) AS approval_rate_pct,
       COALESCE({S.pct2('n - ap', 'n')}, 100.0) AS denial_rate_pct,
       {S.mean2('aps', 'ap')} AS avg_approved_claim
FROM a
"""


def _statuses(n: Column, fraud: Column, approved: Column, amount_sum: Column) -> dict[str, Column]:
    return {
        "fraud_rate_status": fraud_status(pct_exact(fraud, n)),
        "approval_rate_status": approval_status(pct_exact(approved, n)),
        "avg_claim_status": avg_claim_status(exact_ratio(amount_sum.cast("decimal(22,2)"), n)),
    }


def _status_frame(star: Star, by: Sequence[str], filters: Mapping[str, object] | None) -> DataFrame:
    counts = _grouped(star, by, filters, [
        F.count("*").alias("_n"), count_where(is_fraud()).alias("_f"),
        count_where(is_approved()).alias("_a"), F.sum("total_claim_amount").alias("_s")])
    st = _statuses(F.col("_n"), F.col("_f"), F.col("_a"), F.col("_s"))
    return counts.select(*by, *[c.alias(k) for k, c in st.items()])


def kpi_rag_status(star: Star, by: Sequence[str] = (), filters: Mapping[str, object] | None = None,
                   colors: Mapping[str, str] | None = None) -> DataFrame:
    """Red/Amber/Green status and display colour of fraud rate, approval rate and mean claim."""
    colors = colors or DEFAULT_COLORS
    st = _status_frame(star, by, filters)
    return st.select(*by, "fraud_rate_status", "approval_rate_status", "avg_claim_status",
                     status_color(F.col("fraud_rate_status"), colors).alias("fraud_rate_color"),
                     status_color(F.col("approval_rate_status"), colors).alias("approval_rate_color"),
                     status_color(F.col("avg_claim_status"), colors).alias("avg_claim_color"))


def _sql_status_cases(n: str, f: str, ap: str, s: str) -> dict[str, str]:
    return {
        "fraud": (f"CASE WHEN {n} = 0 THEN NULL WHEN 100 * {f} < 20 * {n} THEN 'Green' "
                  f"WHEN 100 * {f} <= 30 * {n} THEN 'Amber' ELSE 'Red' END"),
        "approval": (f"CASE WHEN {n} = 0 THEN NULL WHEN 100 * {ap} >= 80 * {n} THEN 'Green' "
                     f"WHEN 100 * {ap} >= 60 * {n} THEN 'Amber' ELSE 'Red' END"),
        "avg": (f"CASE WHEN {n} = 0 THEN NULL WHEN {s} < 45000 * {n} THEN 'Green' "
                f"WHEN {s} <= 70000 * {n} THEN 'Amber' ELSE 'Red' END"),
    }


_ST = _sql_status_cases("n", "f", "ap", "s")
_COLOR = ("CASE {x} WHEN 'Green' THEN '" + DEFAULT_COLORS["Green"] + "' WHEN 'Amber' THEN '"
          + DEFAULT_COLORS["Amber"] + "' WHEN 'Red' THEN '" + DEFAULT_COLORS["Red"] + "' END")

KPI_RAG_STATUS_SQL = f"""
WITH a AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE fraud_reported) AS f,
         COUNT(*) FILTER (WHERE claim_status = 'Approved') AS ap, SUM(total_claim_amount) AS s
  FROM fact_claims),
t AS (SELECT {_ST['fraud']} AS fraud_rate_status, {_ST['approval']} AS approval_rate_status,
             {_ST['avg']} AS avg_claim_status FROM a)
SELECT fraud_rate_status, approval_rate_status, avg_claim_status,
       {_COLOR.format(x='fraud_rate_status')} AS fraud_rate_color,
       {_COLOR.format(x='approval_rate_status')} AS approval_rate_color,
       {_COLOR.format(x='avg_claim_status')} AS avg_claim_color
FROM t
"""


def overall_book_rag(star: Star, by: Sequence[str] = (), filters: Mapping[str, object] | None = None) -> DataFrame:
    """Worst of the three KPI statuses for the book or each group."""
    st = _status_frame(star, by, filters)
    return st.select(*by, worst_status(F.col("fraud_rate_status"), F.col("approval_rate_status"),
                                       F.col("avg_claim_status")).alias("overall_status"))


OVERALL_BOOK_RAG_SQL = f"""
WITH a AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE fraud_reported) AS f,
         COUNT(*) FILTER (WHERE claim_status = 'Approved') AS ap, SUM(total_claim_amount) AS s
  FROM fact_claims),
t AS (SELECT {_ST['fraud']} AS x, {_ST['approval']} AS y, {_ST['avg']} AS z FROM a)
SELECT CASE WHEN 'Red' IN (x, y, z) THEN 'Red' WHEN 'Amber' IN (x, y, z) THEN 'Amber'
            WHEN 'Green' IN (x, y, z) THEN 'Green' END AS overall_status
FROM t
"""


def _calendar(star: Star) -> DataFrame:
    """Monthly claim aggregates on a gap-free month spine (empty months count 0).

    The spine spans first to last incident month with claims; it is bounded
    by the calendar, so its windows run over a few hundred rows at most.
    Each month also yields the empty months up to the next one with claims.
    """
    following = F.lead("claim_month").over(Window.orderBy("claim_month"))
    monthly = (A._monthly(star).where(F.col("claim_month").isNotNull())
               .withColumn("_last", F.coalesce(F.add_months(following, -1), "claim_month")))
    months = monthly.select("claim_count", "fraud_claims", F.posexplode(
        F.sequence("claim_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_gap", "claim_month"))
    return months.select("claim_month",
                         F.when(F.col("_gap") == 0, F.col("claim_count")).otherwise(0).cast("long").alias("claim_count"),
                         F.when(F.col("_gap") == 0, F.col("fraud_claims")).alias("fraud_claims"))


def calendar_month_trend(star: Star, months: int = 3) -> DataFrame:
    """Prior month, volume change, fraud-rate change and moving average per calendar month."""
    cal = _calendar(star)
    w = Window.orderBy("claim_month")
    mw = w.rowsBetween(-(months - 1), 0)
    rate = F.when(F.col("claim_count") > 0, pct_exact(F.col("fraud_claims"), F.col("claim_count")))
    cal = (cal.withColumn("_rate", rate)
              .withColumn("prior_month_claims", F.lag("claim_count").over(w))
              .withColumn("_prev_rate", F.lag("_rate").over(w))
              .withColumn("_msum", F.sum("claim_count").over(mw))
              .withColumn("_mcnt", F.count("*").over(mw)))
    change = exact_ratio(((F.col("claim_count") - F.col("prior_month_claims")) * 100).cast("decimal(22,0)"),
                         F.col("prior_month_claims"))
    return cal.select(
        "claim_month", "claim_count", "prior_month_claims",
        round2(change).alias("mom_volume_change_pct"),
        round2(F.col("_rate")).alias("fraud_rate_pct"),
        round2(F.col("_rate") - F.col("_prev_rate")).alias("fraud_rate_change_pp"),
        round2(exact_ratio(F.col("_msum").cast("decimal(22,0)"), F.col("_mcnt"))).alias("moving_avg_3mo"),
    ).orderBy("claim_month")


_SPINE_SQL = f"""
m AS (
  SELECT {S.month('i.incident_date')} AS claim_month, COUNT(*) AS claim_count,
         COUNT(*) FILTER (WHERE c.fraud_reported) AS fraud_claims
  FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id GROUP BY 1),
sp AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(claim_month) AS TIMESTAMP),
                                     CAST(MAX(claim_month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)
         AS claim_month FROM m),
cal AS (
  SELECT sp.claim_month, COALESCE(m.claim_count, 0) AS claim_count, m.fraud_claims
  FROM sp LEFT JOIN m ON sp.claim_month = m.claim_month)
"""

CALENDAR_MONTH_TREND_SQL = f"""
WITH {_SPINE_SQL},
l AS (
  SELECT *, LAG(claim_count) OVER (ORDER BY claim_month) AS prior_month_claims,
         LAG(fraud_claims) OVER (ORDER BY claim_month) AS pf,
         LAG(claim_count) OVER (ORDER BY claim_month) AS pn,
         SUM(claim_count) OVER (ORDER BY claim_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ms,
         COUNT(*) OVER (ORDER BY claim_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mc
  FROM cal)
SELECT claim_month, claim_count, prior_month_claims,
       ({S.round_ratio('10000 * (claim_count - prior_month_claims)', 'prior_month_claims')} / 100.0)
         AS mom_volume_change_pct,
       CASE WHEN claim_count > 0 THEN {S.pct2('fraud_claims', 'claim_count')} END AS fraud_rate_pct,
       CASE WHEN claim_count > 0 AND pn > 0 THEN
         ({S.round_ratio('10000 * (fraud_claims * pn - pf * claim_count)', 'claim_count * pn')} / 100.0)
       END AS fraud_rate_change_pp,
       ({S.round_ratio('100 * ms', 'mc')} / 100.0) AS moving_avg_3mo
FROM l ORDER BY claim_month
"""


def ytd_claims(star: Star) -> DataFrame:
    """Year-to-date cumulative claim count per calendar month."""
    w = (Window.partitionBy(F.year("claim_month")).orderBy("claim_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_calendar(star)
            .select("claim_month", "claim_count", F.sum("claim_count").over(w).cast("long").alias("ytd_claims"))
            .orderBy("claim_month"))


YTD_CLAIMS_SQL = f"""
WITH {_SPINE_SQL}
SELECT claim_month, claim_count,
       SUM(claim_count) OVER (PARTITION BY year(claim_month) ORDER BY claim_month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_claims
FROM cal ORDER BY claim_month
"""


def _incident_state_counts(star: Star) -> DataFrame:
    return (A._claims_incidents(star, "incident_state").groupBy("incident_state")
            .agg(F.count("*").alias("total_claims"), count_where(is_fraud()).alias("fraud_claims")))


def region_fraud_ranking(star: Star) -> DataFrame:
    """Fraud rate, status and rank of every incident state; flags the lowest."""
    rate = pct_exact(F.col("fraud_claims"), F.col("total_claims"))
    states = _incident_state_counts(star).withColumn("_rate", rate)
    everything = Window.partitionBy()
    return (states.select(
        "incident_state", "total_claims", "fraud_claims",
        round2(F.col("_rate")).alias("fraud_rate_pct"),
        fraud_status(F.col("_rate")).alias("fraud_status"),
        F.rank().over(Window.orderBy(F.desc("_rate"))).alias("fraud_rank"),
        (F.col("_rate") == F.min("_rate").over(everything)).alias("is_lowest"))
        .orderBy("fraud_rank", "incident_state"))


REGION_FRAUD_RANKING_SQL = f"""
WITH s AS (
  SELECT i.incident_state, COUNT(*) AS total_claims,
         COUNT(*) FILTER (WHERE c.fraud_reported) AS fraud_claims
  FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id
  GROUP BY i.incident_state)
SELECT a.incident_state, a.total_claims, a.fraud_claims,
       {S.pct2('a.fraud_claims', 'a.total_claims')} AS fraud_rate_pct,
       CASE WHEN 100 * a.fraud_claims < 20 * a.total_claims THEN 'Green'
            WHEN 100 * a.fraud_claims <= 30 * a.total_claims THEN 'Amber' ELSE 'Red' END AS fraud_status,
       CAST(1 + (SELECT COUNT(*) FROM s b WHERE CAST(b.fraud_claims AS HUGEINT) * a.total_claims
                 > CAST(a.fraud_claims AS HUGEINT) * b.total_claims) AS INTEGER) AS fraud_rank,
       NOT EXISTS (SELECT 1 FROM s b WHERE CAST(b.fraud_claims AS HUGEINT) * a.total_claims
                   < CAST(a.fraud_claims AS HUGEINT) * b.total_claims) AS is_lowest
FROM s a
"""


def selected_region_kpis(star: Star, state: str = "OH") -> DataFrame:
    """Claims and fraud rate (0 without claims) in one incident state; always one row."""
    incidents = star.incidents.where(F.col("incident_state") == state).select("incident_id")
    n = F.count("*")
    return star.claims.join(incidents, "incident_id").agg(
        F.lit(state).alias("incident_state"), n.alias("total_claims"),
        F.coalesce(pct2(count_where(is_fraud()), n), F.lit(0.0)).alias("fraud_rate_pct"))


SELECTED_REGION_KPIS_SQL = f"""
WITH a AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE c.fraud_reported) AS f
  FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id
  WHERE i.incident_state = 'OH')
SELECT 'OH' AS incident_state, n AS total_claims, COALESCE({S.pct2('f', 'n')}, 0.0) AS fraud_rate_pct FROM a
"""


def claims_by_policy_type(star: Star) -> DataFrame:
    """Claim volume, amount, fraud and approval per CSL policy type."""
    n = F.count("*")
    return (A._claims_policies(star, "policy_csl").groupBy("policy_csl")
            .agg(n.alias("total_claims"),
                 money_sum("total_claim_amount").alias("total_claim_amount"),
                 mean2(F.sum("total_claim_amount"), n).alias("avg_claim_amount"),
                 pct2(count_where(is_fraud()), n).alias("fraud_rate_pct"),
                 pct2(count_where(is_approved()), n).alias("approval_rate_pct"),
                 F.count_distinct("policy_number").alias("policies"))
            .orderBy("policy_csl"))


CLAIMS_BY_POLICY_TYPE_SQL = f"""
SELECT p.policy_csl, COUNT(*) AS total_claims, SUM(c.total_claim_amount) AS total_claim_amount,
       {S.mean2('SUM(c.total_claim_amount)', 'COUNT(*)')} AS avg_claim_amount,
       {S.pct2('COUNT(*) FILTER (WHERE c.fraud_reported)', 'COUNT(*)')} AS fraud_rate_pct,
       {S.pct2("COUNT(*) FILTER (WHERE c.claim_status = 'Approved')", 'COUNT(*)')} AS approval_rate_pct,
       COUNT(DISTINCT c.policy_number) AS policies
FROM fact_claims c JOIN dim_policies p ON c.policy_number = p.policy_number
GROUP BY p.policy_csl
"""


def _sliced_claims(star: Star, severity: str | None, csl: str | None) -> DataFrame:
    claims = star.claims
    if severity is not None:
        sev = star.incidents.where(F.col("incident_severity") == severity).select("incident_id")
        claims = claims.join(sev, "incident_id", "left_semi")
    if csl is not None:
        pol = star.policies.where(F.col("policy_csl") == csl).select("policy_number")
        claims = claims.join(pol, "policy_number", "left_semi")
    return claims


def fraud_by_occupation(star: Star, severity: str | None = None, csl: str | None = None) -> DataFrame:
    """Fraud rate of claims per insured occupation under optional severity and CSL slicers."""
    claims = _sliced_claims(star, severity, None)
    policies = star.policies.select("policy_number", "customer_id", "policy_csl")
    if csl is not None:
        policies = policies.where(F.col("policy_csl") == csl)
    joined = (claims.join(policies, "policy_number")
              .join(star.customers.select("customer_id", "insured_occupation"), "customer_id"))
    return (joined.groupBy("insured_occupation")
            .agg(F.count("*").alias("total_claims"), count_where(is_fraud()).alias("fraud_claims"))
            .withColumn("fraud_rate_pct", pct2(F.col("fraud_claims"), F.col("total_claims")))
            .orderBy(F.desc("fraud_rate_pct"), "insured_occupation"))


FRAUD_BY_OCCUPATION_SQL = f"""
SELECT cu.insured_occupation, COUNT(*) AS total_claims,
       COUNT(*) FILTER (WHERE c.fraud_reported) AS fraud_claims,
       {S.pct2('COUNT(*) FILTER (WHERE c.fraud_reported)', 'COUNT(*)')} AS fraud_rate_pct
FROM fact_claims c JOIN dim_policies p ON c.policy_number = p.policy_number
JOIN dim_customers cu ON p.customer_id = cu.customer_id
GROUP BY cu.insured_occupation
"""


def top_fraud_claims(star: Star, limit: int | None = 20, severity: str | None = None,
                     csl: str | None = None) -> DataFrame:
    """Highest-value fraud claims, with incident state and severity (NULL if missing)."""
    claims = _sliced_claims(star, severity, csl).where(is_fraud())
    order = F.desc("total_claim_amount"), F.col("claim_id")
    if limit is not None:  # an incident is unique, so the join neither adds nor drops claims
        claims = claims.orderBy(*order).limit(limit)
    return (claims.join(star.incidents.select("incident_id", "incident_state", "incident_severity"),
                        "incident_id", "left")
            .orderBy(*order)
            .select("claim_id", "policy_number", "incident_state", "incident_severity",
                    "total_claim_amount", "claim_status"))


TOP_FRAUD_CLAIMS_SQL = """
SELECT c.claim_id, c.policy_number, i.incident_state, i.incident_severity, c.total_claim_amount,
       c.claim_status
FROM fact_claims c LEFT JOIN fact_incidents i ON c.incident_id = i.incident_id
WHERE c.fraud_reported
ORDER BY c.total_claim_amount DESC, c.claim_id
LIMIT 20
"""


def approval_by_severity(star: Star) -> DataFrame:
    """Approval rate and its RAG status per incident severity."""
    n = F.count("*")
    return (A._claims_incidents(star, "incident_severity").groupBy("incident_severity")
            .agg(n.alias("total_claims"), count_where(is_approved()).alias("approved_claims"))
            .select("incident_severity", "total_claims", "approved_claims",
                    pct2(F.col("approved_claims"), F.col("total_claims")).alias("approval_rate_pct"),
                    approval_status(pct_exact(F.col("approved_claims"), F.col("total_claims")))
                    .alias("approval_status"))
            .orderBy(F.desc("approval_rate_pct"), "incident_severity"))


APPROVAL_BY_SEVERITY_SQL = f"""
SELECT i.incident_severity, COUNT(*) AS total_claims,
       COUNT(*) FILTER (WHERE c.claim_status = 'Approved') AS approved_claims,
       {S.pct2("COUNT(*) FILTER (WHERE c.claim_status = 'Approved')", 'COUNT(*)')} AS approval_rate_pct,
       CASE WHEN 100 * COUNT(*) FILTER (WHERE c.claim_status = 'Approved') >= 80 * COUNT(*) THEN 'Green'
            WHEN 100 * COUNT(*) FILTER (WHERE c.claim_status = 'Approved') >= 60 * COUNT(*) THEN 'Amber'
            ELSE 'Red' END AS approval_status
FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id
GROUP BY i.incident_severity
"""


def claim_drill_through(star: Star, state: str | None = None, csl: str | None = None,
                        severity: str | None = None) -> DataFrame:
    """Flattened claim rows for a drill-through selection; absent parameters do not filter."""
    return A.claim_details(star, state=state, csl=csl, severity=severity)


def age_band_labels(edges: Sequence[int]) -> list[str]:
    """Band labels for ascending edges: '<e0', 'e0-(e1-1)', ..., 'eN+'."""
    labels = [f"<{edges[0]}"]
    labels += [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])]
    labels.append(f"{edges[-1]}+")
    return labels


def claims_by_age_band(star: Star, edges: Sequence[int] = (25, 35, 45, 55)) -> DataFrame:
    """Claim count, amount and share per age band of the insured."""
    labels = age_band_labels(edges)
    age = F.col("age")
    band = F.when(age < edges[0], F.lit(labels[0]))
    for i, hi in enumerate(edges[1:], start=1):
        band = band.when(age < hi, F.lit(labels[i]))
    band = band.when(age >= edges[-1], F.lit(labels[-1]))
    joined = (star.claims.select("policy_number", "total_claim_amount")
              .join(star.policies.select("policy_number", "customer_id"), "policy_number")
              .join(star.customers.select("customer_id", "age"), "customer_id"))
    bands = joined.groupBy(band.alias("age_band")).agg(
        F.count("*").alias("claim_count"), money_sum("total_claim_amount").alias("total_claim_amount"))
    # The window runs over one row per band.
    bands = bands.withColumn("_all", F.sum("claim_count").over(Window.partitionBy()))
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("age_band"))
    return (bands.where(F.col("age_band").isNotNull())
            .select("age_band", "claim_count", "total_claim_amount",
                    pct2(F.col("claim_count"), F.col("_all")).alias("share_pct"))
            .orderBy(order))


CLAIMS_BY_AGE_BAND_SQL = f"""
WITH j AS (
  SELECT CASE WHEN cu.age < 25 THEN '<25' WHEN cu.age < 35 THEN '25-34' WHEN cu.age < 45 THEN '35-44'
              WHEN cu.age < 55 THEN '45-54' ELSE '55+' END AS age_band, c.total_claim_amount
  FROM fact_claims c JOIN dim_policies p ON c.policy_number = p.policy_number
  JOIN dim_customers cu ON p.customer_id = cu.customer_id),
t AS (SELECT COUNT(*) AS n FROM j)
SELECT age_band, COUNT(*) AS claim_count, SUM(total_claim_amount) AS total_claim_amount,
       {S.pct2('COUNT(*)', 'MAX(t.n)')} AS share_pct
FROM j, t GROUP BY age_band
"""


def state_fraud_spread(star: Star) -> DataFrame:
    """Spread of per-state fraud rates by incident state and by policy state."""
    def spread(kind: str, states: DataFrame, state_col: str) -> DataFrame:
        rated = states.withColumn("_rate", pct_exact(F.col("fraud_claims"), F.col("total_claims")))
        return rated.agg(F.lit(kind).alias("state_kind"), F.count(state_col).alias("state_count"),
                         F.max("_rate").alias("_max"), F.min("_rate").alias("_min"))
    by_incident = spread("incident_state", _incident_state_counts(star), "incident_state")
    by_policy = spread("policy_state", A._state_fraud_counts(star), "policy_state")
    return (by_incident.unionByName(by_policy)
            .select("state_kind", "state_count", round2(F.col("_max")).alias("max_fraud_rate_pct"),
                    round2(F.col("_min")).alias("min_fraud_rate_pct"),
                    round2(F.col("_max") - F.col("_min")).alias("spread_pp")))


STATE_FRAUD_SPREAD_SQL = f"""
WITH s AS (
  SELECT 'incident_state' AS state_kind, i.incident_state AS st, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE c.fraud_reported) AS f
  FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id GROUP BY i.incident_state
  UNION ALL
  SELECT 'policy_state', p.policy_state, COUNT(*), COUNT(*) FILTER (WHERE c.fraud_reported)
  FROM fact_claims c JOIN dim_policies p ON c.policy_number = p.policy_number GROUP BY p.policy_state),
r AS (
  SELECT state_kind, COUNT(st) AS state_count,
         arg_max(f, CAST(f AS DOUBLE) / n) AS fmax, arg_max(n, CAST(f AS DOUBLE) / n) AS nmax,
         arg_min(f, CAST(f AS DOUBLE) / n) AS fmin, arg_min(n, CAST(f AS DOUBLE) / n) AS nmin
  FROM s GROUP BY state_kind)
SELECT state_kind, state_count, {S.pct2('fmax', 'nmax')} AS max_fraud_rate_pct,
       {S.pct2('fmin', 'nmin')} AS min_fraud_rate_pct,
       ({S.round_ratio('10000 * (fmax * nmin - fmin * nmax)', 'nmax * nmin')} / 100.0) AS spread_pp
FROM r
"""


def policy_claim_summary(star: Star) -> DataFrame:
    """Per-policy claims, amount and fraud for underwriting review, claimless policies included.

    Claims are aggregated per policy before the join (map-side partial
    aggregation absorbs the fleet policy's skew), so the join is 1:1.
    """
    per_policy = star.claims.groupBy("policy_number").agg(
        F.count("*").alias("claim_count"), money_sum("total_claim_amount").alias("total_claim_amount"),
        count_where(is_fraud()).alias("fraud_claims"))
    out = (star.policies.select("policy_number", "policy_state", "policy_csl", "policy_annual_premium")
           .join(per_policy, "policy_number", "left"))
    return out.select(
        "policy_number", "policy_state", "policy_csl", "policy_annual_premium",
        F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce("total_claim_amount", F.lit(0).cast("decimal(22,2)")).alias("total_claim_amount"),
        F.coalesce("fraud_claims", F.lit(0)).cast("long").alias("fraud_claims"),
        (F.coalesce("fraud_claims", F.lit(0)) > 0).alias("any_fraud"))


POLICY_CLAIM_SUMMARY_SQL = """
WITH c AS (
  SELECT policy_number, COUNT(*) AS claim_count, SUM(total_claim_amount) AS total_claim_amount,
         COUNT(*) FILTER (WHERE fraud_reported) AS fraud_claims
  FROM fact_claims GROUP BY policy_number)
SELECT p.policy_number, p.policy_state, p.policy_csl, p.policy_annual_premium,
       COALESCE(c.claim_count, 0) AS claim_count,
       COALESCE(c.total_claim_amount, 0) AS total_claim_amount,
       COALESCE(c.fraud_claims, 0) AS fraud_claims,
       COALESCE(c.fraud_claims, 0) > 0 AS any_fraud
FROM dim_policies p LEFT JOIN c ON p.policy_number = c.policy_number
"""


def monthly_state_fraud_matrix(star: Star) -> DataFrame:
    """Claims and fraud rate for every (incident month, incident state) with claims."""
    return (A._claims_incidents(star, "incident_date", "incident_state")
            .groupBy(month_start("incident_date").alias("claim_month"), "incident_state")
            .agg(F.count("*").alias("claim_count"), count_where(is_fraud()).alias("fraud_claims"))
            .withColumn("fraud_rate_pct", pct2(F.col("fraud_claims"), F.col("claim_count")))
            .orderBy("claim_month", "incident_state"))


MONTHLY_STATE_FRAUD_MATRIX_SQL = f"""
SELECT {S.month('i.incident_date')} AS claim_month, i.incident_state, COUNT(*) AS claim_count,
       COUNT(*) FILTER (WHERE c.fraud_reported) AS fraud_claims,
       {S.pct2('COUNT(*) FILTER (WHERE c.fraud_reported)', 'COUNT(*)')} AS fraud_rate_pct
FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id
GROUP BY 1, 2
"""


def severity_state_rag_grid(star: Star) -> DataFrame:
    """Fraud and approval rates with RAG statuses per (incident state, severity)."""
    n, f, a = F.col("claim_count"), F.col("_f"), F.col("_a")
    return (A._claims_incidents(star, "incident_state", "incident_severity")
            .groupBy("incident_state", "incident_severity")
            .agg(F.count("*").alias("claim_count"), count_where(is_fraud()).alias("_f"),
                 count_where(is_approved()).alias("_a"))
            .select("incident_state", "incident_severity", "claim_count",
                    pct2(f, n).alias("fraud_rate_pct"), pct2(a, n).alias("approval_rate_pct"),
                    fraud_status(pct_exact(f, n)).alias("fraud_status"),
                    approval_status(pct_exact(a, n)).alias("approval_status"))
            .orderBy("incident_state", "incident_severity"))


SEVERITY_STATE_RAG_GRID_SQL = f"""
WITH g AS (
  SELECT i.incident_state, i.incident_severity, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE c.fraud_reported) AS f,
         COUNT(*) FILTER (WHERE c.claim_status = 'Approved') AS ap
  FROM fact_claims c JOIN fact_incidents i ON c.incident_id = i.incident_id
  GROUP BY 1, 2)
SELECT incident_state, incident_severity, n AS claim_count, {S.pct2('f', 'n')} AS fraud_rate_pct,
       {S.pct2('ap', 'n')} AS approval_rate_pct,
       CASE WHEN 100 * f < 20 * n THEN 'Green' WHEN 100 * f <= 30 * n THEN 'Amber' ELSE 'Red' END AS fraud_status,
       CASE WHEN 100 * ap >= 80 * n THEN 'Green' WHEN 100 * ap >= 60 * n THEN 'Amber' ELSE 'Red' END
         AS approval_status
FROM g
"""


def dashboard_datasets(star: Star) -> dict[str, DataFrame]:
    """Every dataset the dashboard pages read, by name."""
    return {
        "kpi_overview": A.kpi_overview(star),
        "base_measures": base_measures(star),
        "policy_measures": policy_measures(star),
        "rate_measures": rate_measures(star),
        "kpi_rag_status": kpi_rag_status(star),
        "overall_book_rag": overall_book_rag(star),
        "monthly_claim_trend": A.monthly_claim_trend(star),
        "calendar_month_trend": calendar_month_trend(star),
        "ytd_claims": ytd_claims(star),
        "claims_by_severity": A.claims_by_severity(star),
        "region_fraud_ranking": region_fraud_ranking(star),
        "state_fraud_spread": state_fraud_spread(star),
        "fraud_by_occupation": fraud_by_occupation(star),
        "top_fraud_claims": top_fraud_claims(star),
        "approval_by_severity": approval_by_severity(star),
        "severity_state_rag_grid": severity_state_rag_grid(star),
        "claims_by_policy_type": claims_by_policy_type(star),
        "claims_by_age_band": claims_by_age_band(star),
        "claim_tiers": A.claim_tiers(star),
        "claim_amount_percentiles": A.claim_amount_percentiles(star),
        "monthly_state_fraud_matrix": monthly_state_fraud_matrix(star),
        "claim_drill_through": claim_drill_through(star),
    }


def publish_dashboard(star: Star, out_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Recompute every dashboard dataset and write each as Parquet under ``out_dir``.

    Each dataset goes to its own new folder ``<out_dir>/<name>``.  The
    datasets are independent, so up to ``parallel_jobs`` of them are computed
    and written at once as concurrent Spark jobs.  The result lists the
    datasets with their row counts and paths, read back from what was written.
    """
    spark = star.claims.sparkSession
    datasets = dashboard_datasets(star)

    def publish(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(publish, datasets.items()))
    parts = [spark.read.parquet(path).agg(F.lit(name).alias("dataset"), F.count("*").alias("rows"),
                                           F.lit(path).alias("path"))
             for name, path in written]
    return reduce(DataFrame.unionByName, parts)
