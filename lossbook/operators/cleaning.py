"""Typing and cleaning of raw claim extract rows.

Two loaders exist and their rules differ:

* the documented loader (profile ``etl``) reads the CSV text, turns pandas-style
  null tokens into NULL, nulls the ``?`` placeholder in three columns, maps
  ``YES``/``NO`` flags and refuses any fraud flag other than ``Y``/``N``;
* the SQL loader (profile ``staging``) starts from typed staging rows, nulls
  ``?`` in four columns, keeps the text ``None`` and treats any fraud flag
  other than ``Y`` as not fraudulent.

All steps are column projections: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossbook.functions.measures import APPROVED, DENIED
from lossbook.schema import EXTRACT_COLUMNS, JUNK_COLUMN, LINE_KEY

# Text values that the documented loader's CSV reader treats as missing
# (the default NA markers of the pandas CSV reader); the empty string too.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

PLACEHOLDER = "?"
ETL_PLACEHOLDER_COLUMNS = ("collision_type", "property_damage", "police_report_available")
STAGING_PLACEHOLDER_COLUMNS = ETL_PLACEHOLDER_COLUMNS + ("authorities_contacted",)
YES_NO_COLUMNS = ("property_damage", "police_report_available")
AMOUNT_COLUMNS = ("total_claim_amount", "injury_claim", "property_claim", "vehicle_claim")

CLEAN_MONEY = T.DecimalType(12, 2)
CLEAN_PREMIUM = T.DecimalType(10, 2)


def null_tokens(value: Column) -> Column:
    """NULL for an empty value or a null token; the text unchanged otherwise."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def iso_day(text: Column) -> Column:
    """The date part of an ISO date or date-time text (time after ``T`` or a space dropped)."""
    return F.regexp_replace(F.trim(text), "[T ].*$", "")


def parse_text(value: Column, dtype: T.DataType) -> Column:
    """Typed value of extract text.  Under ANSI mode a malformed literal fails the job.

    Dates keep only the ISO date before any time of day.
    """
    v = null_tokens(value)
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.DateType):
        return F.to_date(iso_day(v), "yyyy-MM-dd")
    return F.trim(v).cast(dtype)


def stage_extract(extract: DataFrame, provenance: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Landed extract lines in the typed 40-column staging shape (junk column dropped).

    Copies of a line are kept; the ``provenance`` columns come first.
    """
    keep = [c for c in provenance if c in extract.columns]
    cols = [parse_text(F.col(n), t).alias(n) for n, t in EXTRACT_COLUMNS]
    return extract.drop(JUNK_COLUMN).select(*keep, *cols)


def apply_defaults(df: DataFrame, load_ts) -> DataFrame:
    """Fill columns a delivery omitted: capital gains and loss with 0, created_at with the load time.

    A column that is present keeps its values, NULLs included.
    """
    defaults = {"capital_gains": F.lit(0), "capital_loss": F.lit(0),
                "created_at": F.lit(load_ts).cast("timestamp_ntz")}
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def yes_no(value: Column) -> Column:
    """``YES`` true, ``NO`` false, anything else NULL (case matters)."""
    return F.when(value == "YES", F.lit(True)).when(value == "NO", F.lit(False))


def fraud_flag(value: Column, strict: bool) -> Column:
    """``Y`` true and ``N`` false; otherwise the job fails (strict) or NULL."""
    out = F.when(value == "Y", F.lit(True)).when(value == "N", F.lit(False))
    if strict:
        out = out.otherwise(F.raise_error(F.concat(
            F.lit("fraud_reported must be 'Y' or 'N', got: "), F.coalesce(value, F.lit("NULL")))))
    return out


def claim_status_of(fraud: Column) -> Column:
    """``Denied`` for a fraudulent claim, else ``Approved`` (NULL flag included)."""
    return F.when(fraud == F.lit(True), F.lit(DENIED)).otherwise(F.lit(APPROVED))


def to_cents(value: Column, dtype: T.DecimalType, strict: bool = False) -> Column:
    """Round half away from zero to cents.

    A value that does not fit ``dtype`` becomes NULL, which the loaders then reject; ``strict`` fails instead.
    """
    cents = F.round(value, 2).try_cast(dtype)
    if not strict:
        return cents
    too_large = F.raise_error(F.concat(F.lit("amount out of range: "), value.cast("string"))).cast(dtype)
    return F.when(cents.isNull() & value.isNotNull(), too_large).otherwise(cents)


def clean_staged(staged: DataFrame, strict: bool = True) -> DataFrame:
    """Apply the documented loader's cleaning to staged extract rows.

    ``?`` becomes NULL in three columns, YES/NO flags become booleans, the
    fraud flag becomes a boolean, the claim status is derived, and money is
    rounded to cents.  ``strict`` fails on any other flag and on money out of range.  Nothing is
    imputed and no row is removed.
    """
    out = staged
    changes: dict[str, Column] = {}
    for c in ETL_PLACEHOLDER_COLUMNS:
        changes[c] = F.nullif(F.col(c), F.lit(PLACEHOLDER))
    out = out.withColumns(changes)
    fraud = fraud_flag(F.col("fraud_reported"), strict)
    out = out.withColumns({
        **{c: yes_no(F.col(c)) for c in YES_NO_COLUMNS},
        "fraud_reported": fraud,
        "policy_annual_premium": to_cents(F.col("policy_annual_premium"), CLEAN_PREMIUM, strict),
        **{c: to_cents(F.col(c), CLEAN_MONEY, strict) for c in AMOUNT_COLUMNS},
    })
    return out.withColumn("claim_status", claim_status_of(F.col("fraud_reported")))


def clean_staging_profile(staged: DataFrame) -> DataFrame:
    """Apply the SQL loader's cleaning to typed staging rows.

    ``?`` or NULL becomes NULL in four columns (the text ``None`` is kept),
    flags map as YES/NO, and a fraud flag other than exactly ``Y`` is false
    and ``Approved``.
    """
    out = staged.drop(JUNK_COLUMN)
    out = out.withColumns({c: F.nullif(F.col(c), F.lit(PLACEHOLDER)) for c in STAGING_PLACEHOLDER_COLUMNS})
    fraud = F.coalesce(F.col("fraud_reported") == "Y", F.lit(False))
    out = out.withColumns({
        **{c: yes_no(F.col(c)) for c in YES_NO_COLUMNS},
        "fraud_reported": fraud,
        "policy_annual_premium": to_cents(F.col("policy_annual_premium"), CLEAN_PREMIUM),
        **{c: to_cents(F.col(c), CLEAN_MONEY) for c in AMOUNT_COLUMNS},
    })
    return out.withColumn("claim_status", claim_status_of(F.col("fraud_reported")))


QUALITY_METRICS = (
    "collision_type_placeholders_nulled",
    "property_damage_placeholders_nulled",
    "police_report_available_placeholders_nulled",
    "negative_umbrella_limit_rows",
    "claim_sum_mismatches",
    "age_out_of_range_rows",
    "duplicate_policy_numbers",
)


def additive_quality_counters() -> dict[str, Column]:
    """The six findings that are plain row counts (they add up across batches)."""
    parts = F.col("injury_claim") + F.col("property_claim") + F.col("vehicle_claim")
    mismatch = F.abs(F.col("total_claim_amount") - parts) > F.lit(0.01).cast("decimal(3,2)")
    age = F.col("age")
    return {
        QUALITY_METRICS[0]: F.count_if(F.col("collision_type") == PLACEHOLDER),
        QUALITY_METRICS[1]: F.count_if(F.col("property_damage") == PLACEHOLDER),
        QUALITY_METRICS[2]: F.count_if(F.col("police_report_available") == PLACEHOLDER),
        QUALITY_METRICS[3]: F.count_if(F.col("umbrella_limit") < 0),
        QUALITY_METRICS[4]: F.count_if(mismatch),
        QUALITY_METRICS[5]: F.count_if(age.isNull() | ~age.between(16, 100)),
    }


def quality_counters(staged: DataFrame) -> list[Column]:
    """Aggregate columns of the seven warning-level findings of staged extract rows.

    ``duplicate_policy_numbers`` needs the distinct count, which Spark
    computes with a two-phase aggregate (partial counts per key first).
    """
    distinct_numbers = (F.count_distinct("policy_number")
                        + F.max(F.col("policy_number").isNull().cast("int")))
    return [c.alias(n) for n, c in additive_quality_counters().items()] + [
        (F.count("*") - F.coalesce(distinct_numbers, F.lit(0))).alias(QUALITY_METRICS[6])]


def metrics_to_rows(wide: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """One (metric, value) row per named column of a one-row aggregate, in order."""
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (metric, value)")


def quality_report(staged: DataFrame) -> DataFrame:
    """The seven warning-level data-quality counts of staged extract rows."""
    return metrics_to_rows(staged.agg(*quality_counters(staged)), QUALITY_METRICS)


def dedupe_lines(extract: DataFrame) -> DataFrame:
    """Each landed line once; copies from repeated ingestion share their line key."""
    return extract.dropDuplicates(list(LINE_KEY))


def extract_policy_numbers(extract: DataFrame) -> DataFrame:
    """Policy number of each landed line read as a number (null tokens are NULL)."""
    return extract.select(*LINE_KEY, parse_text(F.col("policy_number"), T.LongType()).alias("policy_number"))

