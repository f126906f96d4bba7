"""Entry points of every job: each takes a Spark session and a folder of tables.

``folder`` holds one Parquet table per name (``<folder>/<name>.parquet``):
the five star tables, the raw ``claim_extract`` and the typed
``staged_claims``.  Reports use their default parameters here; call the
functions in :mod:`lossbook.plans` directly for other parameters.

Jobs that write (loads, the stored summary, published dashboard data) never
write into ``folder``: they work on a lake in a fresh folder below the
shared folder named by ``spark.checkpoint.dir`` whose first version refers to
``folder``'s star table files (nothing is copied).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans import analytics as A
from lossbook.plans import approx as P
from lossbook.operators import validation as V
from lossbook.plans import dashboard as D
from lossbook.plans import deliveries as N
from lossbook.plans import drift as Q
from lossbook.plans import extract as X
from lossbook.plans import loading as L
from lossbook.plans import reserving as U
from lossbook.plans import routines as R
from lossbook.plans import scoring as M
from lossbook.plans import segments as G
from lossbook.plans import terms as T
from lossbook.session import fresh_work_dir
from lossbook.streaming import burst_stream as B
from lossbook.streaming import claim_stream as K
from lossbook.streaming import extract_stream as S
from lossbook.sources.lake import Lake
from lossbook.schema import STAR_TABLES
from lossbook.sources.tables import read_claim_extract, read_staged_claims, read_star, read_table, table_path


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    return A.kpi_overview(read_star(spark, folder))


def claims_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_by_severity(read_star(spark, folder))


def fraud_by_policy_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.fraud_by_policy_state(read_star(spark, folder))


def premium_vs_claims_by_csl(spark: SparkSession, folder: str) -> DataFrame:
    return A.premium_vs_claims_by_csl(read_star(spark, folder))


def monthly_claim_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_claim_trend(read_star(spark, folder))


def claim_details(spark: SparkSession, folder: str) -> DataFrame:
    return A.claim_details(read_star(spark, folder))


def incidents_without_claims(spark: SparkSession, folder: str) -> DataFrame:
    return A.incidents_without_claims(read_star(spark, folder))


def costliest_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return A.costliest_vehicles(read_star(spark, folder))


def claims_above_occupation_avg(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_above_occupation_avg(read_star(spark, folder))


def states_above_overall_fraud(spark: SparkSession, folder: str) -> DataFrame:
    return A.states_above_overall_fraud(read_star(spark, folder))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.month_over_month(read_star(spark, folder))


def claims_above_median(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_above_median(read_star(spark, folder))


def claim_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return A.claim_tiers(read_star(spark, folder))


def rank_claims_in_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.rank_claims_in_state(read_star(spark, folder))


def running_claim_total(spark: SparkSession, folder: str) -> DataFrame:
    return A.running_claim_total(read_star(spark, folder))


def premium_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.premium_quartiles(read_star(spark, folder))


def moving_avg_claims(spark: SparkSession, folder: str) -> DataFrame:
    return A.moving_avg_claims(read_star(spark, folder))


def fraud_rate_for_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.fraud_rate_for_state(read_star(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return A.kpi_snapshot(read_star(spark, folder))


def claims_in_incident_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_in_incident_state(read_star(spark, folder))


def monthly_incidents_in_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_incidents_in_state(read_star(spark, folder))


def policies_with_fraud(spark: SparkSession, folder: str) -> DataFrame:
    return A.policies_with_fraud(read_star(spark, folder))


def claim_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.claim_amount_percentiles(read_star(spark, folder))


def claims_against_premium_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_against_premium_by_state(read_star(spark, folder))


def claim_reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    return A.claim_reporting_lag(read_star(spark, folder))


def claims_development_triangle(spark: SparkSession, folder: str) -> DataFrame:
    return A.claims_development_triangle(read_star(spark, folder))


def estimate_ultimate_claims(spark: SparkSession, folder: str) -> DataFrame:
    return U.estimate_ultimate_claims(read_star(spark, folder))


def fraud_segments(spark: SparkSession, folder: str) -> DataFrame:
    return G.fraud_segments(read_star(spark, folder))


# --- dashboard datasets -------------------------------------------------------

def base_measures(spark: SparkSession, folder: str) -> DataFrame:
    return D.base_measures(read_star(spark, folder))


def policy_measures(spark: SparkSession, folder: str) -> DataFrame:
    return D.policy_measures(read_star(spark, folder))


def rate_measures(spark: SparkSession, folder: str) -> DataFrame:
    return D.rate_measures(read_star(spark, folder))


def kpi_rag_status(spark: SparkSession, folder: str) -> DataFrame:
    return D.kpi_rag_status(read_star(spark, folder))


def overall_book_rag(spark: SparkSession, folder: str) -> DataFrame:
    return D.overall_book_rag(read_star(spark, folder))


def calendar_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.calendar_month_trend(read_star(spark, folder))


def ytd_claims(spark: SparkSession, folder: str) -> DataFrame:
    return D.ytd_claims(read_star(spark, folder))


def region_fraud_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return D.region_fraud_ranking(read_star(spark, folder))


def selected_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return D.selected_region_kpis(read_star(spark, folder))


def claims_by_policy_type(spark: SparkSession, folder: str) -> DataFrame:
    return D.claims_by_policy_type(read_star(spark, folder))


def fraud_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return D.fraud_by_occupation(read_star(spark, folder))


def top_fraud_claims(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_fraud_claims(read_star(spark, folder))


def approval_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return D.approval_by_severity(read_star(spark, folder))


def claim_drill_through(spark: SparkSession, folder: str) -> DataFrame:
    """The drill-through page before anything is selected: every claim."""
    return D.claim_drill_through(read_star(spark, folder))


def claims_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return D.claims_by_age_band(read_star(spark, folder))


def state_fraud_spread(spark: SparkSession, folder: str) -> DataFrame:
    return D.state_fraud_spread(read_star(spark, folder))


def policy_claim_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.policy_claim_summary(read_star(spark, folder))


def monthly_state_fraud_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return D.monthly_state_fraud_matrix(read_star(spark, folder))


def severity_state_rag_grid(spark: SparkSession, folder: str) -> DataFrame:
    return D.severity_state_rag_grid(read_star(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every dashboard dataset to a fresh folder below the shared folder."""
    return D.publish_dashboard(read_star(spark, folder), fresh_work_dir(spark, "dashboard"))


# --- data quality and integrity ---------------------------------------------

def check_star_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_not_null(read_star(spark, folder))


def check_star_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_type_limits(read_star(spark, folder))


def check_star_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_constraints(read_star(spark, folder))


def check_star_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_unique_keys(read_star(spark, folder))


def check_star_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_foreign_keys(read_star(spark, folder))


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    return V.orphan_claims(read_star(spark, folder))


def claim_status_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return V.claim_status_mismatches(read_star(spark, folder))


# --- raw extract and staging batch -----------------------------------------

def stage_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    return X.stage_claim_extract(read_claim_extract(spark, folder))


def clean_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    return X.clean_claim_extract(read_claim_extract(spark, folder))


def claim_extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return X.claim_extract_quality_report(read_claim_extract(spark, folder))


def duplicate_extract_policies(spark: SparkSession, folder: str) -> DataFrame:
    return X.duplicate_extract_policies(read_claim_extract(spark, folder), read_star(spark, folder).policies)


def dedupe_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    return X.dedupe_claim_extract(read_claim_extract(spark, folder))


def extract_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_surrogate_keys(read_claim_extract(spark, folder))


def staged_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return X.staged_surrogate_keys(read_staged_claims(spark, folder))


def link_policies_by_age_zip(spark: SparkSession, folder: str) -> DataFrame:
    return X.link_policies_by_age_zip(read_staged_claims(spark, folder))


def link_claims_by_incident_policy(spark: SparkSession, folder: str) -> DataFrame:
    return X.link_claims_by_incident_policy(read_staged_claims(spark, folder))


def append_batch_keys(spark: SparkSession, folder: str) -> DataFrame:
    return X.append_batch_keys(read_claim_extract(spark, folder), read_star(spark, folder))


# --- loads and stored tables --------------------------------------------------
# Each job works on a new lake below the shared folder that starts from the
# folder's star table files by reference (nothing is copied); the lake writes
# only new segments of its own, so the folder itself is never written.

def _seeded_lake(spark: SparkSession, folder: str, purpose: str) -> Lake:
    """A new lake whose first version is ``folder``'s star tables."""
    return Lake.create(spark, fresh_work_dir(spark, purpose),
                       adopt={t: table_path(folder, t) for t in STAR_TABLES})


def load_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "load")
    return L.load_claim_extract(lake, read_claim_extract(spark, folder))


def run_claim_etl(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "etl")
    return L.run_claim_etl_report(lake, read_claim_extract(spark, folder))


def quarantine_load_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "quarantine")
    return L.quarantine_load_claim_extract(lake, read_claim_extract(spark, folder))


def resume_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "resume")
    return L.resume_extract_load(lake, read_claim_extract(spark, folder))


def load_staged_claims(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "staged")
    return L.load_staged_claims(lake, read_staged_claims(spark, folder))


def truncate_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "truncate")
    return L.truncate_star_tables(lake)


def refresh_claim_status(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "refresh")
    return L.refresh_claim_status_in_lake(lake)


def monthly_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "summary")
    return L.stored_monthly_kpi_summary(lake)


def reconcile_star_row_counts(spark: SparkSession, folder: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Rows of each star table against the number a load expects: those before it and those it appended.

    Without ``expected`` no load is under way, and the tables are expected to stay as they are.
    """
    star = read_star(spark, folder)
    return V.reconcile_row_counts(star, expected or V.star_row_counts(star).withColumnRenamed("rows", "expected_rows"))


def merge_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "merge")
    return N.merge_claim_extract(lake, read_claim_extract(spark, folder))


def claims_with_terms_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history of all policy terms, then show each claim with the terms of its incident's day."""
    star, path = read_star(spark, folder), f"{fresh_work_dir(spark, 'terms')}/policy_terms"
    T.policy_terms_history(star.policies, read_claim_extract(spark, folder)).write.parquet(path)
    return T.claims_with_terms(star, spark.read.parquet(path))


def extract_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.extract_drift(read_claim_extract(spark, folder), read_star(spark, folder))


def reconcile_extract_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return V.reconcile_deliveries(read_claim_extract(spark, folder), read_table(spark, folder, "delivery_manifest"))


def sql_report_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Define the SQL table functions on the folder's tables and call them for every policy state and year."""
    return R.run_for_states_and_years(spark, read_star(spark, folder))


def build_star_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Key ranges and row counts of the star tables built under both loader profiles."""
    return L.build_summary(read_claim_extract(spark, folder), read_staged_claims(spark, folder),
                           read_star(spark, folder), fresh_work_dir(spark, "built-star"))


# --- approximate aggregates and scoring -------------------------------------

def approx_claim_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_claim_amount_percentiles(read_star(spark, folder))


def approx_median_claim_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_median_claim_by_state(read_star(spark, folder))


def approx_distinct_policies_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_distinct_policies_by_state(read_star(spark, folder))


def fraud_claim_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on incidents before 2020 and score the claims of 2020."""
    return M.fraud_claim_scores(read_star(spark, folder))


# --- streaming ----------------------------------------------------------------
# The folder's claim_extract table is read as a file stream; outputs go to a
# new lake and the stream checkpoint below the shared folder.

def _extract_stream(spark: SparkSession, folder: str) -> DataFrame:
    # A glob path, so that the table may be one file or a folder of part files.
    return S.read_extract_stream(spark, f"{folder.rstrip('/')}/claim_extract.parque[t]", max_files_per_trigger=None)


def stream_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    lake = _seeded_lake(spark, folder, "stream-load")
    return S.stream_extract_load(_extract_stream(spark, folder), lake, f"{lake.root}/_stream_checkpoint")


def stream_extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.create(spark, fresh_work_dir(spark, "stream-quality"))
    return S.stream_extract_quality_report(_extract_stream(spark, folder), lake, f"{lake.root}/_stream_checkpoint")


def stream_monthly_claim_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake.create(spark, fresh_work_dir(spark, "stream-monthly"))
    return S.stream_monthly_claim_counts(_extract_stream(spark, folder), lake, f"{lake.root}/_stream_checkpoint")


def stream_claim_status_refresh(spark: SparkSession, folder: str) -> DataFrame:
    claims = K.read_claim_stream(spark, f"{folder.rstrip('/')}/fact_claims.parque[t]", read_table(spark, folder, "fact_claims").schema)
    work = fresh_work_dir(spark, "stream-status")
    return K.stream_claim_status_refresh(claims, f"{work}/claims", f"{work}/checkpoint")


def stream_claim_bursts(spark: SparkSession, folder: str) -> DataFrame:
    claims = K.read_claim_stream(spark, f"{folder.rstrip('/')}/fact_claims.parque[t]", read_table(spark, folder, "fact_claims").schema)
    work = fresh_work_dir(spark, "stream-bursts")
    return B.stream_claim_bursts(claims, f"{work}/alerts", f"{work}/checkpoint")
