"""Rings of policies that keep meeting at the same incidents, for fraud investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.plans.loading import materialize
from lossbook.schema import Star

#: Two incidents that agree in all of these are one event.
EVENT = ("incident_state", "incident_city", "incident_location", "incident_date", "incident_hour_of_the_day")


def shared_event_ties(incidents: DataFrame) -> DataFrame:
    """``low`` and ``high`` for policies with an incident in the same place, date and hour.

    Each policy is tied to the lowest one of the event, not to every other, so an event adds no more ties
    than it has policies. A NULL in any of the five columns ties nobody.
    """
    at_event = incidents.select("policy_number", *EVENT).dropna().distinct()
    lowest = at_event.groupBy(*EVENT).agg(F.min("policy_number").alias("low"), F.count("*").alias("policies")).where("policies > 1")
    return (at_event.join(lowest, list(EVENT)).where("policy_number > low")
                    .select("low", F.col("policy_number").alias("high")).distinct())


def connected(ties: DataFrame) -> DataFrame:
    """``member`` and ``root`` (the lowest member reachable) for everything in ``ties`` (low, high).

    Every turn hangs the neighbours of each member below the lowest of them, first the higher neighbours and then the
    lower ones, until only stars around the roots are left. Turns grow with the logarithm of the longest chain, and
    the ties never become more than there were.
    """
    state = None
    ties = materialize(ties)
    while True:
        both = ties.select(F.col("low").alias("at"), F.col("high").alias("to")).union(ties.select("high", "low"))
        lowest = both.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("low"))
        higher = both.where("to > at").join(lowest, "at").select("low", F.col("to").alias("high")).distinct()
        lowest = higher.groupBy("high").agg(F.min("low").alias("root"))
        lower = higher.join(lowest, "high").select(F.col("root").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        ties = materialize(lower.where("low < high").distinct())
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return ties.select(F.col("high").alias("member"), F.col("low").alias("root")).union(ties.select("low", "low").distinct())
        state = now


def claim_rings(star: Star) -> DataFrame:
    """Each policy in a ring, with the size of its ring and the ring's claims.

    Policies that share an event, directly or through others, form one ring, named after its lowest policy number.
    Claims are added up per policy before they meet the rings, so a policy with very many claims is no hot key.
    """
    members = connected(shared_event_ties(star.incidents)).toDF("policy_number", "ring_id")
    claims = star.claims.groupBy("policy_number").agg(F.count("*").alias("claims"), F.count_if("fraud_reported").alias("fraud"),
                                                      F.sum("total_claim_amount").alias("amount"))
    rings = members.join(claims, "policy_number", "left").groupBy("ring_id").agg(
        F.count("*").alias("ring_policies"), F.coalesce(F.sum("claims"), F.lit(0)).alias("ring_claims"),
        F.coalesce(F.sum("fraud"), F.lit(0)).alias("ring_fraud_claims"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("ring_claim_amount"))
    return members.join(rings, "ring_id").select("policy_number", *rings.columns)
