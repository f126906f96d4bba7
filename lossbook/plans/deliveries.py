"""Loads that take deliveries as they come.

``rebuild_star`` replaces everything stored by the lines of a full delivery. ``merge_claim_extract`` keeps what is
stored: renewals update their policy's terms, and new claims on known policies are added.
Both judge every line before they change anything, and publish all tables in one commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators import cleaning as C
from lossbook.operators.ordering import global_row_number
from lossbook.plans import loading as L
from lossbook.plans.extract import SOURCE_ORDER, source_order
from lossbook.schema import EXTRACT_NAMES, LINE_KEY, LOAD_ORDER
from lossbook.sources.lake import Lake, lake_counts, lake_maxima

#: What a renewal can change.
POLICY_TERMS = ("months_as_customer", "policy_bind_date", "policy_state", "policy_csl", "policy_deductable", "policy_annual_premium", "umbrella_limit")


def rebuild_star(lake: Lake, lines: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Replace the star tables by the valid ones of ``lines`` and set the others aside.

    ``lines`` comes from read_delivered_csv. Every line counts, also where two are equal. A line that can't be read
    as its types fails the job; until the final commit the old tables stay as they are. Keys start
    at 1 and the stored monthly summary goes. Returns each line as staged, with outcome and reason.
    """
    load_ts = load_ts or L.now_utc()
    version = lake.version()
    staged = L.materialize(C.stage_extract(lines, L.PROVENANCE))
    L.log.info("quality report: %s", {r.metric: r.value for r in C.quality_report(staged).collect()})  # seven rows
    judged = L.materialize(L.judge_lines(staged, staged.limit(0)))
    loaded = judged.where("reason IS NULL")
    keyed = global_row_number(loaded, source_order(loaded), "_i")
    segments = L.write_star_segments(lake, L.build_star_etl(keyed, {}, load_ts))
    lake.commit(replace=segments | _outcome_segments(lake, judged, version + 1), drop=["monthly_summary"], expect_version=version)
    n = loaded.count()
    L._reconcile_or_fail(lake, {t: n for t in LOAD_ORDER})
    outcome = F.when(F.col("reason").isNull(), L.LOADED).otherwise(L.REJECTED).alias("outcome")
    return staged.join(judged.select(*LINE_KEY, "reason"), list(LINE_KEY)).select("source_file", *EXTRACT_NAMES, outcome, "reason")


def _outcome_segments(lake: Lake, judged: DataFrame, version: int) -> dict[str, list[str]]:
    outcomes = L._outcomes(judged, version)
    return {"quarantine": [lake.write_segment("quarantine", outcomes.where(F.col("outcome") == L.REJECTED))],
            "line_outcomes": [lake.write_segment("line_outcomes", outcomes)]}


def judge_renewals(staged: DataFrame, policies: DataFrame) -> DataFrame:
    """``staged`` lines cleaned, with the reason why a line can't load; a policy may be known or have several lines."""
    reason = F.when(F.col("_bad_flag"), L.BAD_FRAUD_FLAG).when(F.col("_violation"), L.RULE_VIOLATION)
    return L.judge_lines(staged, policies.limit(0)).withColumn("reason", reason)


def merge_claim_extract(lake: Lake, extract: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Merge the distinct lines of ``extract`` that the lake has not seen into the star tables.

    A policy's terms come from its latest valid line (by received_at, source_file, source_line). Known policies keep
    their keys; a new one gets a customer and a vehicle from that line. Each valid line adds an incident and a claim, also
    where many lines share a policy. Invalid lines go to the quarantine. Returns every policy after the merge with
    ``change`` (added, updated or unchanged) and ``new_claims``; a rerun finds no new lines and changes nothing.
    """
    load_ts = load_ts or L.now_utc()
    version, _ = lake.state()
    star = lake.star(version)
    seen = lake.read_or_empty("line_outcomes", version).select(*LINE_KEY)
    staged = C.stage_extract(C.dedupe_lines(extract), L.PROVENANCE).join(seen, list(LINE_KEY), "left_anti")
    judged = L.materialize(judge_renewals(staged, star.policies))
    valid = judged.where("reason IS NULL")
    # The order comes first in the struct and no two lines share it, so the greatest struct is the latest line.
    rest = [c for c in valid.columns if c not in (*SOURCE_ORDER, "policy_number")]
    latest = valid.groupBy("policy_number").agg(F.max(F.struct(*SOURCE_ORDER, *rest)).alias("line"), F.count("*").alias("new_claims"))
    both = star.policies.join(latest, "policy_number", "full")
    known, renewed = F.col("policy_id").isNotNull(), F.col("line").isNotNull()
    differs = F.lit(False)
    for term in POLICY_TERMS:
        differs = differs | ~F.col(term).eqNullSafe(F.col(f"line.{term}"))
    change = F.when(~known, "added").when(renewed & differs, "updated").otherwise("unchanged")
    merged = L.materialize(both.withColumn("change", change)
                               .withColumns({term: F.when(renewed, F.col(f"line.{term}")).otherwise(F.col(term)) for term in POLICY_TERMS}))
    if not judged.isEmpty():
        before, maxima = lake_counts(lake, version), lake_maxima(lake, version)
        new = merged.where("change = 'added'").select("policy_number", "line.*")
        added = L.build_star_etl(global_row_number(new, [F.col("policy_number")], "_i"), maxima, load_ts)
        claimed = L.build_star_etl(global_row_number(valid, source_order(valid), "_i"), maxima, load_ts)
        policies = merged.where("change <> 'added'").select(*star.policies.columns).unionByName(added.policies)
        append = {t: [lake.write_segment(t, rows)] for t, rows in (
            ("dim_customers", added.customers), ("dim_vehicles", added.vehicles), ("fact_incidents", claimed.incidents), ("fact_claims", claimed.claims))}
        lake.commit(append=append | _outcome_segments(lake, judged, version + 1), replace={"dim_policies": [lake.write_segment("dim_policies", policies)]}, expect_version=version)
        n_new, n_claims = new.count(), valid.count()
        L._reconcile_or_fail(lake, {t: before[t] + (n_claims if t.startswith("fact_") else n_new) for t in LOAD_ORDER})
    return merged.select("policy_number", *POLICY_TERMS, "change", F.coalesce("new_claims", F.lit(0)).cast("long").alias("new_claims"))
