"""Each integrity check fires on its own mutation of the star tables.

The mutations are made up for the test: a repeated key, a deleted parent,
NULLs, an over-long city, out-of-range values and a wrong claim sum.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lossbook.operators import validation as V
from lossbook.schema import Star
from lossbook.sources.tables import read_star


def _counts(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_each_check_sees_its_mutation(spark, sf0001):
    star = read_star(spark, sf0001)
    base_nn = _counts(V.check_not_null(star), ["table_name", "column_name"], "null_rows")
    base_len = _counts(V.check_type_limits(star), ["table_name", "column_name"], "violations")
    base_rules = _counts(V.check_constraints(star), ["rule"], "violations")
    base_fk = _counts(V.check_foreign_keys(star), ["child_column"], "unresolved_rows")
    base_orphans = V.orphan_claims(star).first().orphan_claims

    one = star.customers.limit(1)
    customers = star.customers.unionByName(one).unionByName(one)  # one key three times
    incidents = star.incidents.where(F.col("incident_id") != star.claims.first().incident_id)
    dirty_inc = incidents.withColumns({
        "incident_city": F.when(F.col("incident_id") % 50 == 1, F.lit("x" * 51)).otherwise(F.col("incident_city")),
        "incident_hour_of_the_day": F.when(F.col("incident_id") % 50 == 2, F.lit(24).cast("smallint"))
        .otherwise(F.col("incident_hour_of_the_day")),
    })
    claims = star.claims.withColumns({
        "total_claim_amount": F.when(F.col("claim_id") % 40 == 3, F.col("total_claim_amount") + F.lit(0.01))
        .otherwise(F.col("total_claim_amount")),
        "fraud_reported": F.when(F.col("claim_id") % 40 == 4, F.lit(None).cast("boolean"))
        .otherwise(F.col("fraud_reported")),
    })
    dirty = Star(customers, star.policies, star.vehicles, dirty_inc, claims)

    keys = _counts(V.check_unique_keys(dirty), ["key_column"], "excess_rows")
    assert keys[("dim_customers.customer_id",)] == 2
    nn = _counts(V.check_not_null(dirty), ["table_name", "column_name"], "null_rows")
    assert nn[("fact_claims", "fraud_reported")] > base_nn[("fact_claims", "fraud_reported")]
    lengths = _counts(V.check_type_limits(dirty), ["table_name", "column_name"], "violations")
    assert lengths[("fact_incidents", "incident_city")] > base_len[("fact_incidents", "incident_city")]
    rules = _counts(V.check_constraints(dirty), ["rule"], "violations")
    assert rules[("fact_incidents.incident_hour_of_the_day",)] > base_rules[("fact_incidents.incident_hour_of_the_day",)]
    assert rules[("fact_claims.claim_sum",)] > base_rules[("fact_claims.claim_sum",)]
    fk = _counts(V.check_foreign_keys(dirty), ["child_column"], "unresolved_rows")
    assert fk[("fact_claims.incident_id",)] > base_fk[("fact_claims.incident_id",)]
    assert V.orphan_claims(dirty).first().orphan_claims > base_orphans
