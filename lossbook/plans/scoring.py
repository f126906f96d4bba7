"""Fraud scoring of claims with a gradient-boosted tree model (Spark ML).

Training rows are claims with an incident before a cut-off date, labelled by
``fraud_reported``; scored rows are claims of the following period.  Features
come from the claim's amounts, its incident, policy and customer, and its
policy's vehicles, reduced to one row per policy before the join so that a
fleet policy does not repeat claims.  Keys, ``claim_status`` (derived from the
label) and ``created_at`` are never features.  Training is distributed by
Spark ML (tree statistics are aggregated across partitions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.plans.loading import materialize
from lossbook.schema import Star

CATEGORICAL = (
    "incident_severity", "incident_type", "collision_type", "authorities_contacted", "incident_state",
    "policy_state", "policy_csl", "insured_sex", "insured_education_level",
    "insured_occupation", "insured_hobbies", "insured_relationship",
)
NUMERIC = (
    "total_claim_amount", "injury_claim", "property_claim", "vehicle_claim", "incident_hour_of_the_day",
    "number_of_vehicles_involved", "bodily_injuries", "witnesses", "property_damage_code",
    "police_report_code", "months_as_customer", "policy_deductable", "policy_annual_premium",
    "umbrella_limit", "age", "capital_gains", "capital_loss", "vehicles_on_policy",
    "newest_vehicle_year", "oldest_vehicle_year", "policy_age_days",
)

TRAIN_BEFORE = dt.date(2020, 1, 1)
SCORE_FROM, SCORE_TO = dt.date(2020, 1, 1), dt.date(2020, 12, 31)


def claim_features(star: Star) -> DataFrame:
    """One feature row per claim that has an incident (inner join), keyed by claim_id."""
    vehicles = star.vehicles.groupBy("policy_number").agg(
        F.count("*").alias("vehicles_on_policy"), F.max("auto_year").alias("newest_vehicle_year"),
        F.min("auto_year").alias("oldest_vehicle_year"))
    incidents = star.incidents.drop("policy_number", "created_at")
    policies = star.policies.drop("created_at", "policy_id")
    customers = star.customers.drop("created_at")
    joined = (star.claims.drop("created_at", "claim_status")
              .join(incidents, "incident_id")
              .join(policies, "policy_number", "left")
              .join(customers, "customer_id", "left")
              .join(vehicles, "policy_number", "left"))
    code = lambda c: F.when(F.col(c), 1.0).when(~F.col(c), 0.0).otherwise(-1.0)
    return joined.select(
        "claim_id", "incident_date", F.col("fraud_reported").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        code("property_damage").alias("property_damage_code"),
        code("police_report_available").alias("police_report_code"),
        F.datediff("incident_date", "policy_bind_date").alias("policy_age_days"),
        *[F.col(c) for c in NUMERIC if c not in ("property_damage_code", "police_report_code", "policy_age_days")])


def categorical_levels(train: DataFrame) -> dict[str, int]:
    """Approximate number of distinct values of each categorical feature (one aggregate)."""
    row = train.agg(*[F.approx_count_distinct(c, 0.02).alias(c) for c in CATEGORICAL]).first()
    return {c: int(row[c]) for c in CATEGORICAL}


def fraud_pipeline(max_iter: int = 40, max_depth: int = 5, seed: int = 7,
                   levels: dict[str, int] | None = None, subsampling: float = 0.8) -> Pipeline:
    """Index categoricals, assemble features and fit boosted trees.

    Trees need at least as many bins as a categorical feature has values, so
    the bin count follows the measured levels.  Each tree learns from a random
    share ``subsampling`` of the rows, which keeps the trees different.
    """
    levels = levels or {c: 32 for c in CATEGORICAL}
    bins = max(32, int(max(levels.values()) * 1.05) + 2)
    codes = [f"{c}_idx" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=codes, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=codes + list(NUMERIC), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        maxBins=bins, seed=seed, subsamplingRate=subsampling)
    return Pipeline(stages=[indexer, assembler, gbt])


def fraud_claim_scores(star: Star, train_before: dt.date = TRAIN_BEFORE,
                       score_from: dt.date = SCORE_FROM, score_to: dt.date = SCORE_TO) -> DataFrame:
    """Train on claims with incidents before ``train_before``; score claims in [score_from, score_to].

    Returns (claim_id, fraud_score) with the score in [0, 1], higher meaning
    more likely fraud.
    """
    features = claim_features(star)
    numeric_fill = {c: 0 for c in NUMERIC}
    train = features.where(F.col("incident_date") < F.lit(train_before)).where(F.col("label").isNotNull())
    score = features.where(F.col("incident_date").between(F.lit(score_from), F.lit(score_to)))
    train = materialize(train.fillna(numeric_fill))  # read by the indexer, the level counts and every tree
    model = fraud_pipeline(levels=categorical_levels(train)).fit(train)
    scored = model.transform(score.fillna(numeric_fill))
    return scored.select("claim_id", vector_to_array("probability")[1].alias("fraud_score"))


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``fraud_score`` against the true flag (Spark ML evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = scored.join(labels.select("claim_id", F.col("fraud_reported").cast("double").alias("label")), "claim_id")
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(data)
