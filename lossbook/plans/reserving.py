"""What reported claims are likely to grow to, by the chain-ladder method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.measures import money_sum
from lossbook.schema import Star

VALUATION_YEAR = 2020


def estimate_ultimate_claims(star: Star, valuation_year: int = VALUATION_YEAR) -> DataFrame:
    """Reported and estimated final claim amount per accident year.

    Claims recorded after ``valuation_year`` are left out.  The growth from one delay (in years)
    to the next is that of all accident years old enough to show both; a year's amount then grows
    by the product of the steps it has not yet gone through.  Claims are summed per accident year
    and delay first, so everything after that works on a few rows per year.
    """
    year = F.year("incident_date")
    delay = F.greatest(F.year("created_at") - year, F.lit(0))
    cells = (star.claims.join(star.incidents.select("incident_id", "incident_date"), "incident_id")
             .where(F.col("created_at").isNotNull() & (year + delay <= valuation_year))
             .groupBy(year.alias("accident_year"), delay.alias("delay"))
             .agg(F.coalesce(money_sum("total_claim_amount"), F.lit(0)).alias("amount")))
    by_delay = Window.partitionBy("accident_year").orderBy("delay")
    # A delay without claims still has a total: that of the delays before it.
    every = cells.groupBy("accident_year").agg(F.map_from_entries(F.collect_list(F.struct("delay", "amount"))).alias("amounts"))
    totals = (every.select("accident_year", "amounts", F.explode(F.sequence(F.lit(0), valuation_year - F.col("accident_year"))).alias("delay"))
              .select("accident_year", "delay", F.coalesce(F.try_element_at("amounts", "delay"), F.lit(0)).alias("amount"))
              .withColumn("total", F.sum("amount").over(by_delay).cast("decimal(22,2)"))
              .withColumn("next_total", F.lead("total").over(by_delay)))
    before, after = F.sum("total").cast("double"), F.sum("next_total").cast("double")
    steps = (totals.where(F.col("next_total").isNotNull()).groupBy("delay")
             .agg(F.when(before == 0, 1.0).otherwise(F.try_divide(after, before)).alias("step")))
    still_to_come = Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per delay
    growth = steps.select("delay", F.product("step").over(still_to_come).alias("growth"))
    reported = totals.where(F.col("next_total").isNull()).select("accident_year", "delay", F.col("total").alias("reported_amount"))
    factor = F.coalesce("growth", F.lit(1.0))
    return (reported.join(growth, "delay", "left")
            .select("accident_year", "reported_amount", factor.alias("growth_factor"),
                    (F.col("reported_amount").cast("double") * factor).alias("ultimate_amount"))
            .orderBy("accident_year"))


ESTIMATE_ULTIMATE_CLAIMS_SQL = f"""
WITH c AS (
  SELECT year(i.incident_date) AS a, greatest(year(c.created_at) - year(i.incident_date), 0) AS d, c.total_claim_amount AS amount
  FROM fact_claims c JOIN fact_incidents i USING (incident_id) WHERE c.created_at IS NOT NULL),
k AS (SELECT * FROM c WHERE a + d <= {VALUATION_YEAR}),
t AS (
  SELECT y.a, g.d, (SELECT coalesce(sum(amount), 0) FROM k WHERE k.a = y.a AND k.d <= g.d) AS total
  FROM (SELECT DISTINCT a FROM k) y, range(0, 200) g(d) WHERE y.a + g.d <= {VALUATION_YEAR}),
f AS (
  SELECT x.d, CASE WHEN sum(x.total) = 0 THEN 1 ELSE CAST(sum(n.total) AS DOUBLE) / CAST(sum(x.total) AS DOUBLE) END AS step
  FROM t x JOIN t n ON n.a = x.a AND n.d = x.d + 1 GROUP BY x.d),
r AS (
  SELECT t.a, t.total, coalesce((SELECT product(step) FROM f WHERE f.d >= {VALUATION_YEAR} - t.a), 1) AS growth
  FROM t WHERE t.d = {VALUATION_YEAR} - t.a)
SELECT CAST(a AS INTEGER) AS accident_year, CAST(total AS DECIMAL(22, 2)) AS reported_amount, growth AS growth_factor,
       CAST(total AS DOUBLE) * growth AS ultimate_amount
FROM r ORDER BY a
"""
