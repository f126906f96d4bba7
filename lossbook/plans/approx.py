"""Approximate distribution and distinct-count reports for very large books.

These use Spark's mergeable sketches: ``percentile_approx`` (a
Greenwald-Khanna summary per partition, merged) and
``approx_count_distinct`` (HyperLogLog++).  Partial sketches are built
map-side, so a state holding a third of all claims is summarised in parallel
and no task ever holds all values of a group.  Percentiles returned are
values that occur in the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.plans.analytics import _claims_incidents
from lossbook.schema import Star


def accuracy_for(rank_error: float) -> int:
    """``percentile_approx`` accuracy whose rank error (1/accuracy) is within ``rank_error``."""
    return max(1, int(math.ceil(1.0 / rank_error)))


def approx_claim_amount_percentiles(star: Star, ps: Sequence[float] = (0.25, 0.5, 0.75),
                                    rank_error: float = 0.001) -> DataFrame:
    """Percentiles of claim amount within ``rank_error`` × n ranks, one row per p."""
    ps = [float(p) for p in ps]
    sketch = star.claims.agg(F.percentile_approx("total_claim_amount", ps, accuracy_for(rank_error)).alias("_q"))
    return (sketch.select(F.posexplode("_q").alias("_i", "amount"))
            .select(F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("percentile"),
                    F.col("amount").cast("double").alias("amount"))
            .orderBy("percentile"))


def approx_median_claim_by_state(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Exact claim count and approximate median amount per incident state."""
    return (_claims_incidents(star, "incident_state").groupBy("incident_state")
            .agg(F.count("*").alias("claim_count"),
                 F.percentile_approx("total_claim_amount", 0.5, accuracy_for(rank_error))
                 .cast("double").alias("median_amount"))
            .orderBy("incident_state"))


def approx_distinct_policies_by_state(star: Star, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct claim policies (relative std. error ``rsd``) and exact claims per state."""
    return (_claims_incidents(star, "incident_state").groupBy("incident_state")
            .agg(F.approx_count_distinct("policy_number", rsd).alias("policies"),
                 F.count("*").alias("claim_count"))
            .orderBy("incident_state"))
