"""Hot keys: a third of all claims in one state on one date.

The claims are made up for the test.  Results must equal Spark's
one-partition window functions, and no range partition may hold the hot
group alone.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from lossbook.operators import ordering as O
from lossbook.operators.skew import spread_join
from lossbook.schema import STAR_TABLES, Star


def hot_star(spark, n=30000):
    ids = spark.range(1, n + 1).withColumnRenamed("id", "k")
    hot = F.col("k") % 3 == 0
    incidents = ids.select(
        F.col("k").alias("incident_id"), (F.col("k") % 500).alias("policy_number"),
        F.when(hot, F.lit(dt.date(2016, 5, 1))).otherwise(F.date_add(F.lit(dt.date(2015, 1, 1)), (F.col("k") % 700).cast("int"))).alias("incident_date"),
        F.lit("Theft").alias("incident_type"), F.lit(None).cast("string").alias("collision_type"),
        F.lit("Minor Damage").alias("incident_severity"), F.lit(None).cast("string").alias("authorities_contacted"),
        F.when(hot, F.lit("OH")).otherwise(F.element_at(F.array(*[F.lit(s) for s in ("IN", "PA", "NY", "WV")]), (F.col("k") % 4 + 1).cast("int"))).alias("incident_state"),
        F.lit("City").alias("incident_city"), F.lit("1 Main St").alias("incident_location"),
        F.lit(1).cast("smallint").alias("incident_hour_of_the_day"), F.lit(1).cast("smallint").alias("number_of_vehicles_involved"),
        F.lit(None).cast("boolean").alias("property_damage"), F.lit(0).cast("smallint").alias("bodily_injuries"),
        F.lit(0).cast("smallint").alias("witnesses"), F.lit(None).cast("boolean").alias("police_report_available"),
        F.lit(dt.datetime(2021, 1, 1)).alias("created_at"))
    amount = ((F.col("k") * 7919) % 9000 * 10).cast("decimal(12,2)")  # many ties
    claims = ids.select(
        F.col("k").alias("claim_id"), (F.col("k") % 500).alias("policy_number"), F.col("k").alias("incident_id"),
        amount.alias("total_claim_amount"), F.lit(0).cast("decimal(12,2)").alias("injury_claim"),
        F.lit(0).cast("decimal(12,2)").alias("property_claim"), amount.alias("vehicle_claim"),
        (F.col("k") % 4 == 0).alias("fraud_reported"), F.lit("Approved").alias("claim_status"),
        F.lit(dt.datetime(2021, 1, 1)).alias("created_at"))
    empty = {t: spark.createDataFrame([], STAR_TABLES[t]) for t in STAR_TABLES}
    return Star(empty["dim_customers"], empty["dim_policies"], empty["dim_vehicles"],
                incidents.select(*STAR_TABLES["fact_incidents"].fieldNames()),
                claims.select(*STAR_TABLES["fact_claims"].fieldNames()))


def test_hot_date_is_spread_over_range_partitions(spark):
    star = hot_star(spark)
    joined = star.claims.join(star.incidents.select("incident_id", "incident_date"), "incident_id")
    ranged = O._ranged(joined, [F.col("incident_date"), F.col("claim_id")], 8)
    sizes = [r["count"] for r in ranged.groupBy(O.PART).count().collect()]
    hot = joined.where(F.col("incident_date") == dt.date(2016, 5, 1)).count()
    assert max(sizes) < hot  # the hot date's rows are split across partitions


def test_hot_policy_is_dealt_over_tasks_without_session_settings(spark):
    claims = spark.range(30000).select(F.col("id").alias("claim_id"), F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 50 == 1, None)
                                       .otherwise(F.col("id") % 5000).alias("policy_number"))
    claims = claims.union(claims.where("claim_id < 10"))  # repeated rows
    vehicles = spark.range(1, 6000).select((F.col("id") % 4000).alias("policy_number"), F.col("id").alias("vehicle_id"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = spread_join(claims, vehicles, "policy_number", by="claim_id")
        sizes = sorted(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect())
        want = claims.join(vehicles, "policy_number").select(got.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) == 16 and sizes[-1] < 3 * sizes[len(sizes) // 2]


def test_join_with_empty_sides_is_empty(spark):
    some = spark.createDataFrame([(1, 2)], "policy_number long, claim_id long")
    assert spread_join(some.limit(0), some.select("policy_number"), "policy_number", by="claim_id").count() == 0
    assert spread_join(some, some.select("policy_number").limit(0), "policy_number", by="claim_id").count() == 0
