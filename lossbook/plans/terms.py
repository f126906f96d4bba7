"""The history of each policy's terms, and the terms that a claim falls under."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators import cleaning as C
from lossbook.plans import loading as L
from lossbook.plans.deliveries import POLICY_TERMS, judge_renewals
from lossbook.plans.extract import SOURCE_ORDER
from lossbook.schema import Star


def policy_terms_history(policies: DataFrame, extract: DataFrame) -> DataFrame:
    """Every version of each policy's terms with ``valid_from`` and ``valid_to`` (NULL: still in force).

    A policy has one version for each policy_bind_date among its stored row and its valid extract lines. On the same
    date a line beats the stored row, and the latest line (by received_at, source_file, source_line) beats the others.
    """
    staged = C.stage_extract(C.dedupe_lines(extract), L.PROVENANCE)
    lines = judge_renewals(staged, policies).where("reason IS NULL").select("policy_number", F.struct(*SOURCE_ORDER).alias("source"), *POLICY_TERMS)
    stored = policies.select("policy_number", F.lit(None).cast(lines.schema["source"].dataType).alias("source"), *POLICY_TERMS)
    # NULL is the smallest source, so lines win over stored rows.
    chosen = (stored.unionByName(lines).where("policy_number IS NOT NULL AND policy_bind_date IS NOT NULL")
                    .groupBy("policy_number", F.col("policy_bind_date").alias("valid_from"))
                    .agg(F.max(F.struct("source", *POLICY_TERMS)).alias("terms")))
    following = F.lead("valid_from").over(Window.partitionBy("policy_number").orderBy("valid_from"))
    return chosen.select("policy_number", "valid_from", F.date_sub(following, 1).alias("valid_to"), *(f"terms.{c}" for c in POLICY_TERMS))


def claims_with_terms(star: Star, history: DataFrame) -> DataFrame:
    """Each claim with the terms of its policy that held on the day of its incident.

    ``in_force`` is false, and the terms NULL, where the incident precedes the policy's first version or the policy
    has none. Terms are looked up once for each policy and day, in one pass over the policy's days in order: a
    policy never has more rows there than days, however many claims it has.
    """
    claims = (star.claims.select("claim_id", "policy_number", "incident_id")
                         .join(star.incidents.select("incident_id", "incident_date"), "incident_id"))
    versions = history.select("policy_number", F.col("valid_from").alias("day"), F.struct(*POLICY_TERMS).alias("terms"))
    asked = claims.select("policy_number", F.col("incident_date").alias("day")).distinct()
    days = asked.withColumn("terms", F.lit(None).cast(versions.schema["terms"].dataType)).withColumn("asked", F.lit(True))
    # Of a version and a question of one day the version comes first.
    so_far = Window.partitionBy("policy_number").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = (versions.withColumn("asked", F.lit(False)).unionByName(days)
                    .withColumn("terms", F.last("terms", ignorenulls=True).over(so_far)).where("asked")
                    .select("policy_number", F.col("day").alias("incident_date"), "terms"))
    return (claims.join(held, ["policy_number", "incident_date"], "left")
                  .select("claim_id", "policy_number", "incident_date", F.col("terms").isNotNull().alias("in_force"), *(f"terms.{c}" for c in POLICY_TERMS)))
