"""Jobs over the raw claim extract and the typed staging batch, before any load.

The raw extract (``claim_extract``) holds every CSV value as text plus the
line's provenance (``source_file``, ``source_line``, ``received_at``); a line
ingested twice appears twice, identical.  The staging batch
(``staged_claims``) is already typed and carries no provenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossbook.operators import cleaning as C
from lossbook.operators.ordering import global_row_number
from lossbook.schema import EXTRACT_COLUMNS, LINE_KEY, LOAD_ORDER, PRIMARY_KEYS, Star

SOURCE_ORDER = ("received_at", "source_file", "source_line")


def stage_claim_extract(extract: DataFrame) -> DataFrame:
    """Extract lines typed into the 40-column staging shape, null tokens as NULL."""
    return C.stage_extract(extract)


def clean_claim_extract(extract: DataFrame) -> DataFrame:
    """Staged extract lines cleaned with the documented loader's rules (fails on a bad fraud flag)."""
    return C.clean_staged(C.stage_extract(extract), strict=True)


def claim_extract_quality_report(extract: DataFrame) -> DataFrame:
    """Seven warning-level quality counts of the extract, copies of lines included."""
    return C.quality_report(C.stage_extract(extract))


def duplicate_extract_policies(extract: DataFrame, policies: DataFrame) -> DataFrame:
    """Policy numbers on more than one extract row, and whether the star already holds them."""
    numbers = C.extract_policy_numbers(extract).where(F.col("policy_number").isNotNull())
    dup = (numbers.groupBy("policy_number")
           .agg(F.count("*").alias("rows"),
                F.count_distinct(*LINE_KEY).alias("distinct_lines"))
           .where(F.col("rows") > 1))
    known = policies.select("policy_number").distinct().withColumn("in_history", F.lit(True))
    return (dup.join(known, "policy_number", "left")
            .select("policy_number", "rows", "distinct_lines",
                    F.coalesce("in_history", F.lit(False)).alias("in_history")))


def dedupe_claim_extract(extract: DataFrame) -> DataFrame:
    """Each extract line once, values exactly as landed."""
    return C.dedupe_lines(extract)


def source_order(extract: DataFrame) -> list:
    return [F.col(c).asc_nulls_last() for c in SOURCE_ORDER]


def extract_surrogate_keys(extract: DataFrame, offset: int = 0) -> DataFrame:
    """Gap-free keys offset+1..offset+N in source order; copies of a line take consecutive keys."""
    keyed = global_row_number(extract.select(*SOURCE_ORDER), source_order(extract), "row_key", offset)
    return keyed.select("source_file", "source_line", "row_key")


def staged_order(staged: DataFrame) -> list:
    """policy_number ascending, NULLs last; a row hash spreads equal numbers over partitions."""
    return [F.col("policy_number").asc_nulls_last(), F.xxhash64(*staged.columns).asc()]


def staged_surrogate_keys(staged: DataFrame, offset: int = 0) -> DataFrame:
    """Gap-free keys in policy number order, as the SQL loader assigns them."""
    keyed = global_row_number(staged, staged_order(staged), "row_key", offset)
    return keyed.select("policy_number", "row_key")


def link_policies_by_age_zip(staged: DataFrame) -> DataFrame:
    """Each staged policy matched to every staged customer with its age and zip.

    This is the SQL loader's lookup: an equi-join on (age, insured_zip), so a
    pair shared by n rows yields n x n rows, and NULL matches nothing.
    """
    s = staged.select("policy_number", "age", "insured_zip")
    t = staged.select(F.col("policy_number").alias("customer_policy_number"), "age", "insured_zip")
    return (s.join(t, ["age", "insured_zip"])
            .select("policy_number", "customer_policy_number", "age", "insured_zip"))


def link_claims_by_incident_policy(staged: DataFrame) -> DataFrame:
    """Each staged claim matched to every staged incident of its policy number (k x k)."""
    s = staged.select("policy_number", C.to_cents(F.col("total_claim_amount"), C.CLEAN_MONEY)
                      .alias("total_claim_amount"))
    t = staged.select("policy_number", "incident_date", "incident_state")
    return s.join(t, "policy_number").select("policy_number", "total_claim_amount",
                                             "incident_date", "incident_state")


def append_batch_keys(extract: DataFrame, star: Star) -> DataFrame:
    """Key range each star table gives a batch of every extract row."""
    n = extract.agg(F.count("*").alias("rows"))
    frames = []
    for table in LOAD_ORDER:
        key = PRIMARY_KEYS[table]
        frames.append(star.table(table).agg(
            F.lit(table).alias("table_name"), F.coalesce(F.max(key), F.lit(0)).cast("long").alias("existing_max")))
    maxima = frames[0]
    for f in frames[1:]:
        maxima = maxima.unionByName(f)
    return (maxima.crossJoin(F.broadcast(n))
            .select("table_name", "existing_max", (F.col("existing_max") + 1).alias("first_key"),
                    (F.col("existing_max") + F.col("rows")).alias("last_key"), "rows"))


# --- check SQL ------------------------------------------------------------

_TOKENS = ", ".join("''" if t == "" else "'" + t.replace("'", "''") + "'" for t in C.NULL_TOKENS)


def _sql_parse(col: str, dtype: T.DataType) -> str:
    v = f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.DateType):
        return f"CAST(regexp_replace(trim({v}), '[T ].*$', '') AS DATE)"
    duck = {"int": "INTEGER", "bigint": "BIGINT"}.get(dtype.simpleString(), dtype.simpleString().upper())
    return f"CAST(trim({v}) AS {duck})"


_STAGED_SELECT = ",\n       ".join(f"{_sql_parse(n, t)} AS {n}" for n, t in EXTRACT_COLUMNS)

STAGE_CLAIM_EXTRACT_SQL = f"""
SELECT source_file, source_line,
       {_STAGED_SELECT}
FROM claim_extract
"""


def _clean_expr(n: str) -> str:
    if n in C.ETL_PLACEHOLDER_COLUMNS and n not in C.YES_NO_COLUMNS:
        return f"NULLIF({n}, '?') AS {n}"
    if n in C.YES_NO_COLUMNS:
        return f"CASE {n} WHEN 'YES' THEN TRUE WHEN 'NO' THEN FALSE END AS {n}"
    if n == "fraud_reported":
        return ("CASE fraud_reported WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE "
                "ELSE error('bad fraud flag') END AS fraud_reported")
    if n == "policy_annual_premium":
        return "CAST(ROUND(policy_annual_premium, 2) AS DECIMAL(10,2)) AS policy_annual_premium"
    if n in C.AMOUNT_COLUMNS:
        return f"CAST(ROUND({n}, 2) AS DECIMAL(12,2)) AS {n}"
    return n


_CLEAN_SELECT = ",\n       ".join(_clean_expr(n) for n, _ in EXTRACT_COLUMNS)

CLEAN_CLAIM_EXTRACT_SQL = f"""
WITH s AS ({STAGE_CLAIM_EXTRACT_SQL})
SELECT source_file, source_line,
       {_CLEAN_SELECT},
       CASE WHEN fraud_reported = 'Y' THEN 'Denied' ELSE 'Approved' END AS claim_status
FROM s
"""

CLAIM_EXTRACT_QUALITY_REPORT_SQL = f"""
WITH s AS ({STAGE_CLAIM_EXTRACT_SQL}),
a AS (
  SELECT COUNT(*) FILTER (WHERE collision_type = '?') AS m1,
         COUNT(*) FILTER (WHERE property_damage = '?') AS m2,
         COUNT(*) FILTER (WHERE police_report_available = '?') AS m3,
         COUNT(*) FILTER (WHERE umbrella_limit < 0) AS m4,
         COUNT(*) FILTER (WHERE abs(total_claim_amount - (injury_claim + property_claim + vehicle_claim)) > 0.01) AS m5,
         COUNT(*) FILTER (WHERE age IS NULL OR age < 16 OR age > 100) AS m6,
         COUNT(*) - COUNT(DISTINCT policy_number) - MAX(CASE WHEN policy_number IS NULL THEN 1 ELSE 0 END) AS m7
  FROM s)
SELECT metric, value FROM (
  SELECT 1 AS o, 'collision_type_placeholders_nulled' AS metric, CAST(m1 AS BIGINT) AS value FROM a UNION ALL
  SELECT 2, 'property_damage_placeholders_nulled', m2 FROM a UNION ALL
  SELECT 3, 'police_report_available_placeholders_nulled', m3 FROM a UNION ALL
  SELECT 4, 'negative_umbrella_limit_rows', m4 FROM a UNION ALL
  SELECT 5, 'claim_sum_mismatches', m5 FROM a UNION ALL
  SELECT 6, 'age_out_of_range_rows', m6 FROM a UNION ALL
  SELECT 7, 'duplicate_policy_numbers', m7 FROM a) ORDER BY o
"""

DUPLICATE_EXTRACT_POLICIES_SQL = f"""
WITH s AS (SELECT source_file, source_line, {_sql_parse('policy_number', T.LongType())} AS policy_number
           FROM claim_extract)
SELECT s.policy_number, COUNT(*) AS rows, COUNT(DISTINCT (s.source_file, s.source_line)) AS distinct_lines,
       EXISTS (SELECT 1 FROM dim_policies p WHERE p.policy_number = s.policy_number) AS in_history
FROM s WHERE s.policy_number IS NOT NULL
GROUP BY s.policy_number HAVING COUNT(*) > 1
"""

DEDUPE_CLAIM_EXTRACT_SQL = "SELECT DISTINCT * FROM claim_extract"

EXTRACT_SURROGATE_KEYS_SQL = """
SELECT source_file, source_line,
       ROW_NUMBER() OVER (ORDER BY received_at, source_file, source_line) AS row_key
FROM claim_extract
"""

STAGED_SURROGATE_KEYS_SQL = """
SELECT policy_number, ROW_NUMBER() OVER (ORDER BY policy_number NULLS LAST) AS row_key
FROM staged_claims
"""

LINK_POLICIES_BY_AGE_ZIP_SQL = """
SELECT s.policy_number, t.policy_number AS customer_policy_number, s.age, s.insured_zip
FROM staged_claims s JOIN staged_claims t ON s.age = t.age AND s.insured_zip = t.insured_zip
"""

LINK_CLAIMS_BY_INCIDENT_POLICY_SQL = """
SELECT s.policy_number, CAST(ROUND(s.total_claim_amount, 2) AS DECIMAL(12,2)) AS total_claim_amount,
       t.incident_date, t.incident_state
FROM staged_claims s JOIN staged_claims t ON s.policy_number = t.policy_number
"""

APPEND_BATCH_KEYS_SQL = """
WITH n AS (SELECT COUNT(*) AS rows FROM claim_extract),
m AS (
  SELECT 'dim_customers' AS table_name, COALESCE(MAX(customer_id), 0) AS existing_max FROM dim_customers UNION ALL
  SELECT 'dim_policies', COALESCE(MAX(policy_id), 0) FROM dim_policies UNION ALL
  SELECT 'dim_vehicles', COALESCE(MAX(vehicle_id), 0) FROM dim_vehicles UNION ALL
  SELECT 'fact_incidents', COALESCE(MAX(incident_id), 0) FROM fact_incidents UNION ALL
  SELECT 'fact_claims', COALESCE(MAX(claim_id), 0) FROM fact_claims)
SELECT table_name, existing_max, existing_max + 1 AS first_key, existing_max + rows AS last_key, rows
FROM m, n
"""

