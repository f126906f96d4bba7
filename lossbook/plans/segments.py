"""Which customer, policy and incident segments drive fraud."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.measures import count_where, exact_ratio, is_fraud, pct2, round2
from lossbook.schema import Star

INCIDENT_ATTRIBUTES = ["incident_severity", "incident_state", "incident_type"]
CUSTOMER_ATTRIBUTES = ["insured_education_level", "insured_hobbies", "insured_occupation", "insured_relationship", "insured_sex"]
POLICY_ATTRIBUTES = ["policy_csl", "policy_state"]
ATTRIBUTES = sorted(INCIDENT_ATTRIBUTES + CUSTOMER_ATTRIBUTES + POLICY_ATTRIBUTES)


def fraud_segments(star: Star) -> DataFrame:
    """Claims, fraud rate and fraud beyond the average for each attribute value and each pair of values.

    Claims without a policy, customer or incident count with NULL attributes.  Claims are counted per
    policy and incident attributes before they meet policies, so a policy with very many claims brings
    a few rows to that join; segments are counted within each task before they are shuffled.
    """
    claims = (star.claims.join(star.incidents.select("incident_id", *INCIDENT_ATTRIBUTES), "incident_id", "left")
              .groupBy("policy_number", *INCIDENT_ATTRIBUTES)
              .agg(F.count("*").alias("claims"), count_where(is_fraud()).alias("fraud_claims")))
    described = (claims.join(star.policies.select("policy_number", "customer_id", *POLICY_ATTRIBUTES), "policy_number", "left")
                 .join(star.customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id", "left"))
    none = F.lit(None).cast("string")

    def segment(first: str, second: str | None = None):
        return F.struct(F.lit(first).alias("attribute_1"), F.col(first).alias("value_1"),
                        (F.lit(second) if second else none).alias("attribute_2"), (F.col(second) if second else none).alias("value_2"))

    every = F.array(*map(segment, ATTRIBUTES), *(segment(a, b) for a, b in combinations(ATTRIBUTES, 2)))
    key = ["attribute_1", "value_1", "attribute_2", "value_2"]
    counted = (described.select(F.inline(every), "claims", "fraud_claims").groupBy(*key)
               .agg(F.sum("claims").alias("claims"), F.sum("fraud_claims").alias("fraud_claims")))
    # The segments of one attribute, or of one pair, cover every claim once.
    whole = Window.partitionBy("attribute_1", "attribute_2")

    def times(a, b):
        return a.cast("decimal(12,0)") * b.cast("decimal(12,0)")

    all_claims, all_fraud = F.sum("claims").over(whole), F.sum("fraud_claims").over(whole)
    beyond = (times(F.col("fraud_claims"), all_claims) - times(F.col("claims"), all_fraud)).cast("decimal(24,0)")
    return counted.select(*key, "claims", "fraud_claims", pct2(F.col("fraud_claims"), F.col("claims")).alias("fraud_rate_pct"),
                          round2(exact_ratio(beyond, all_claims)).alias("excess_fraud_claims"))
