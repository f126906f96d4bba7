"""How far each delivered file strays from what is stored, before anything of it is loaded or scored."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossbook.operators.cleaning import PLACEHOLDER, dedupe_lines, parse_text
from lossbook.operators.ordering import global_running_sum, materialize
from lossbook.schema import EXTRACT_COLUMNS, RAW_NUMERIC, STAR_TABLES, Star

TEXTS = ("insured_sex", "insured_occupation", "policy_state", "policy_csl", "auto_make", "incident_type",
         "collision_type", "incident_severity", "incident_state")
NUMBERS = ("age", "policy_annual_premium", "total_claim_amount")


def _value_counts(rows: DataFrame, columns: Sequence[str], dtype: T.DataType, *by: str) -> DataFrame:
    """How many rows hold each value of each of ``columns``, as attribute, value and n."""
    values = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).cast(dtype).alias("value")) for c in columns))
    return rows.select(*by, F.explode(values).alias("v")).select(*by, "v.*").groupBy(*by, "attribute", "value").agg(F.count("*").alias("n"))


def _stored_counts(star: Star, columns: Sequence[str], dtype: T.DataType) -> DataFrame:
    held = {t: [c for c in columns if c in schema.names] for t, schema in STAR_TABLES.items()}
    return reduce(DataFrame.unionByName, [_value_counts(star.table(t), names, dtype) for t, names in held.items() if names])


def _product(a: str, b: str) -> str:
    return f"cast({a} AS decimal(18,0)) * cast({b} AS decimal(18,0))"


def _percent(part: str, whole: str) -> Column:
    """100 * part / whole, rounded half away from zero to 2 places without passing through a float."""
    return F.expr(f"cast((20000 * {part} + {whole}) div (2 * {whole}) AS double) / 100")


def text_drift(lines: DataFrame, star: Star) -> DataFrame:
    """Half the sum of the differences between a value's share in the file and in the store, over all values.

    Only values of the file are joined: what the store holds besides is the rest of its rows.
    """
    stored = _stored_counts(star, TEXTS, T.StringType()).toDF("attribute", "stored_value", "m")
    rows = stored.groupBy("attribute").agg(F.sum("m").alias("stored_rows"))
    sizes = lines.groupBy("source_file").agg(F.count("*").alias("lines"))
    same = (F.col("f.attribute") == F.col("s.attribute")) & F.col("value").eqNullSafe(F.col("stored_value"))
    both = (_value_counts(lines, TEXTS, T.StringType(), "source_file").alias("f").join(stored.alias("s"), same, "left")
            .select("source_file", "f.attribute", "value", "n", "m").join(sizes, "source_file").join(rows, "attribute", "left"))
    apart = F.expr(f"abs({_product('n', 'stored_rows')} - {_product('coalesce(m, 0)', 'lines')})")
    sums = both.groupBy("source_file", "attribute", "lines", "stored_rows").agg(
        F.sum(apart).alias("apart"), F.sum(F.coalesce("m", F.lit(0))).alias("met"), F.sum(F.when(F.col("m").isNull() & F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("unseen_lines"))
    part = f"(apart + {_product('(stored_rows - met)', 'lines')})"
    return sums.select("source_file", "attribute", _percent(part, f"(2 * {_product('lines', 'stored_rows')})").alias("drift_pct"), "unseen_lines")


def _up_to(counts: DataFrame, n: str, total: str, *group: str) -> DataFrame:
    """``counts`` with ``upto``, the sum of ``n`` up to each value within its group, and the group's ``total``."""
    summed = global_running_sum(counts, [F.col(c) for c in (*group, "value")], n, "upto")
    # The sum runs on over all groups, so that one large group is still shared by many tasks.
    starts = summed.groupBy(*group).agg(F.min(F.col("upto") - F.col(n)).alias("start"), F.sum(n).alias(total))
    return summed.join(starts, list(group)).withColumn("upto", F.col("upto") - F.col("start")).drop("start")


def number_drift(lines: DataFrame, star: Star) -> DataFrame:
    """The largest difference between the shares of values up to x in the file and in the store, over all x.

    Between two values of the file only the stored share grows, so the largest difference lies at or just before one of them.
    """
    counts = materialize(_value_counts(lines, NUMBERS, RAW_NUMERIC, "source_file"))
    asked = counts.where("value IS NOT NULL")
    # Values that only files hold take part with no rows, to learn how many stored values precede them.
    stored = (_stored_counts(star, NUMBERS, RAW_NUMERIC).where("value IS NOT NULL").unionByName(asked.select("attribute", "value", F.lit(0).cast("long").alias("n")))
              .groupBy("attribute", "value").agg(F.sum("n").alias("m")))
    both = (_up_to(asked, "n", "values", "source_file", "attribute")
            .join(_up_to(stored, "m", "stored_values", "attribute").withColumnRenamed("upto", "stored_upto"), ["attribute", "value"]))
    at = f"abs({_product('upto', 'stored_values')} - {_product('stored_upto', 'values')})"
    before = f"abs({_product('(upto - n)', 'stored_values')} - {_product('(stored_upto - m)', 'values')})"
    largest = (both.where("stored_values > 0").groupBy("source_file", "attribute", "values", "stored_values")
                   .agg(F.max(F.expr(f"greatest({at}, {before})")).alias("apart")))
    drift = largest.select("source_file", "attribute", _percent("apart", f"({_product('values', 'stored_values')})").alias("drift_pct"))
    return (counts.select("source_file", "attribute").distinct().join(drift, ["source_file", "attribute"], "left")
                  .withColumn("unseen_lines", F.lit(None).cast("long")))


def extract_drift(extract: DataFrame, star: Star) -> DataFrame:
    """drift_pct (0: alike, 100: nothing in common) of each file and attribute, and its lines with a text the store lacks.

    Lines ingested twice count once, and ``?`` counts as NULL. NULL is a value of its own for texts and left out for numbers.
    drift_pct is NULL where the file or the store has no value to compare.
    """
    values = [parse_text(F.nullif(F.col(c), F.lit(PLACEHOLDER)), t).alias(c) for c, t in EXTRACT_COLUMNS if c in TEXTS + NUMBERS]
    lines = dedupe_lines(extract).select("source_file", *values)
    return text_drift(lines, star).unionByName(number_drift(lines, star))
