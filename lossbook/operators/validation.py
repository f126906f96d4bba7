"""Integrity checks of the star tables: NULLs, lengths, CHECK rules, keys, references.

Parquet enforces none of the star schema's constraints, so these checks run
before every write and on demand.  Each returns a small DataFrame of counts;
the caller decides whether a non-zero count is fatal.  Every check is one
aggregate per table (or one anti join per reference), never a collect.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossbook.functions.measures import claim_status_expected
from lossbook.schema import (
    CHECK_RULES, FOREIGN_KEYS, LOAD_ORDER, NULLABLE_COLUMNS, STAR_TABLES, STRING_LIMITS, UNIQUE_KEYS,
    Star,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_columns(table: str) -> list[str]:
    nullable = set(NULLABLE_COLUMNS.get(table, ()))
    return [c for c in STAR_TABLES[table].fieldNames() if c not in nullable]


def check_not_null(star: Star) -> DataFrame:
    """NULL count of every column declared NOT NULL: (table_name, column_name, null_rows)."""
    frames = []
    for table in LOAD_ORDER:
        cols = not_null_columns(table)
        wide = star.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
        frames.append(wide.selectExpr(f"'{table}' AS table_name",
                                      f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    return _union(frames)


def check_type_limits(star: Star) -> DataFrame:
    """Values longer than their declared length: (table_name, column_name, max_length, violations)."""
    frames = []
    for table in LOAD_ORDER:
        limits = [(c, n) for t, c, n in STRING_LIMITS if t == table]
        if not limits:
            continue
        wide = star.table(table).agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in limits])
        stack = ", ".join(f"'{c}', {n}, CAST(`{c}` AS BIGINT)" for c, n in limits)
        frames.append(wide.selectExpr(f"'{table}' AS table_name",
                                      f"stack({len(limits)}, {stack}) AS (column_name, max_length, violations)"))
    return _union(frames)


def check_constraints(star: Star) -> DataFrame:
    """Violations of each declared CHECK rule: (rule, violations).  NULL passes."""
    frames = []
    for table in LOAD_ORDER:
        rules = [(name, pred) for t, name, pred in CHECK_RULES if t == table]
        wide = star.table(table).agg(*[F.count_if(~F.expr(pred)).alias(f"r{i}") for i, (_, pred) in enumerate(rules)])
        stack = ", ".join(f"'{name}', CAST(r{i} AS BIGINT)" for i, (name, _) in enumerate(rules))
        frames.append(wide.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)"))
    return _union(frames)


def check_unique_keys(star: Star) -> DataFrame:
    """Repeated key values: (key_column, repeated_values, excess_rows); NULL keys are ignored."""
    frames = []
    for table, col in UNIQUE_KEYS:
        per_key = star.table(table).where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
        frames.append(per_key.agg(
            F.lit(f"{table}.{col}").alias("key_column"),
            F.count_if(F.col("_n") > 1).alias("repeated_values"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("excess_rows")))
    return _union(frames)


def check_foreign_keys(star: Star) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent: (child_column, parent_column, unresolved_rows)."""
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        # Rows per referenced value first: partial aggregation collapses a hot
        # value (the fleet policy) before the shuffle, and the anti join then
        # works on distinct values in the same partitioning.
        refs = (star.table(child).where(F.col(ccol).isNotNull())
                .groupBy(F.col(ccol).alias("_k")).agg(F.count("*").alias("_rows")))
        keys = star.table(parent).select(F.col(pcol).alias("_k"))
        frames.append(refs.join(keys, "_k", "left_anti").agg(
            F.lit(f"{child}.{ccol}").alias("child_column"),
            F.lit(f"{parent}.{pcol}").alias("parent_column"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("unresolved_rows")))
    return _union(frames)


def star_row_counts(star: Star) -> DataFrame:
    """Row count of each star table: (table_name, rows)."""
    return _union([star.table(t).agg(F.lit(t).alias("table_name"), F.count("*").alias("rows"))
                   for t in LOAD_ORDER])


def reconcile_row_counts(star: Star, expected: Mapping[str, int] | DataFrame) -> DataFrame:
    """Each table's row count against the expected one: OK or MISMATCH."""
    spark = star.claims.sparkSession
    if not isinstance(expected, DataFrame):
        expected = spark.createDataFrame([(t, int(expected[t])) for t in LOAD_ORDER],
                                         "table_name string, expected_rows bigint")
    actual = star_row_counts(star).withColumnRenamed("rows", "actual_rows")
    return (expected.join(actual, "table_name")
            .select("table_name", "expected_rows", "actual_rows",
                    F.when(F.col("expected_rows") == F.col("actual_rows"), "OK")
                    .otherwise("MISMATCH").alias("status")))


def reconcile_deliveries(extract: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines received of each extract file against the sender's manifest, for files in either table.

    A line ingested twice counts once.  A file is unannounced, complete, missing, truncated or in excess.
    """
    received = (extract.select("source_file", "source_line").distinct()
                .groupBy("source_file").agg(F.count("source_line").alias("received_lines")))
    lines, expected = F.coalesce("received_lines", F.lit(0)), F.col("expected_lines")
    status = (F.when(~F.coalesce("announced", F.lit(False)), "unannounced").when(lines == expected, "complete")
              .when(lines == 0, "missing").when(lines < expected, "truncated").otherwise("excess"))
    announced = manifest.select("source_file", "announced_at", "expected_lines", F.lit(True).alias("announced"))
    return (received.join(announced, "source_file", "full")
            .select("source_file", "announced_at", "expected_lines", lines.cast("long").alias("received_lines"),
                    status.alias("status")))


def orphan_claims(star: Star) -> DataFrame:
    """One row: claims whose incident does not exist."""
    refs = star.claims.groupBy("incident_id").agg(F.count("*").alias("_rows"))
    return (refs.join(star.incidents.select("incident_id"), "incident_id", "left_anti")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_claims")))


def claim_status_mismatches(star: Star) -> DataFrame:
    """Claims whose stored status is NULL or differs from the one the fraud flag implies."""
    expected = claim_status_expected(F.col("fraud_reported"))
    return (star.claims.where(~F.col("claim_status").eqNullSafe(expected))
            .select("claim_id", "fraud_reported", "claim_status", expected.alias("expected_status")))


def fits(value: Column, dtype: T.DataType) -> Column:
    """True when a non-NULL value survives a cast to ``dtype`` (range and precision)."""
    return value.isNull() | value.try_cast(dtype).isNotNull()


def row_rule_failures(table: str, df: DataFrame) -> Column:
    """A boolean Column: this candidate row of ``table`` breaks a declared rule.

    Covers NOT NULL, string lengths, the range of small integers and
    two-place decimals (values not yet narrowed), and the CHECK rules.
    """
    schema = STAR_TABLES[table]
    bad = F.lit(False)
    for c in not_null_columns(table):
        if c in df.columns:
            bad = bad | F.col(c).isNull()
    for t, c, n in STRING_LIMITS:
        if t == table and c in df.columns:
            bad = bad | F.coalesce(F.char_length(c) > n, F.lit(False))
    for field in schema.fields:
        if field.name in df.columns and isinstance(field.dataType, (T.ShortType, T.DecimalType, T.IntegerType)):
            bad = bad | ~fits(F.col(field.name), field.dataType)
    for t, _, pred in CHECK_RULES:
        if t == table:
            bad = bad | F.coalesce(~F.expr(pred), F.lit(False))
    return bad


# --- check SQL ------------------------------------------------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_STAR_NOT_NULL_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t in LOAD_ORDER for c in not_null_columns(t)])

CHECK_STAR_TYPE_LIMITS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_length, "
    f"CAST(COUNT(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {t}"
    for t, c, n in STRING_LIMITS])

CHECK_STAR_CONSTRAINTS_SQL = _sql_union([
    f"SELECT '{name}' AS rule, CAST(COUNT(*) FILTER (WHERE NOT ({pred})) AS BIGINT) AS violations FROM {t}"
    for t, name, pred in CHECK_RULES])

CHECK_STAR_UNIQUE_KEYS_SQL = _sql_union([
    f"SELECT '{t}.{c}' AS key_column, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_values, "
    f"CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows "
    f"FROM (SELECT {c}, COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})"
    for t, c in UNIQUE_KEYS])

CHECK_STAR_FOREIGN_KEYS_SQL = _sql_union([
    f"SELECT '{ct}.{cc}' AS child_column, '{pt}.{pc}' AS parent_column, CAST(COUNT(*) AS BIGINT) AS unresolved_rows "
    f"FROM {ct} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} y WHERE y.{pc} = x.{cc})"
    for ct, cc, pt, pc in FOREIGN_KEYS])

ORPHAN_CLAIMS_SQL = """
SELECT COUNT(*) AS orphan_claims FROM fact_claims c
WHERE NOT EXISTS (SELECT 1 FROM fact_incidents i WHERE i.incident_id = c.incident_id)
"""

CLAIM_STATUS_MISMATCHES_SQL = """
SELECT claim_id, fraud_reported, claim_status,
       CASE WHEN fraud_reported THEN 'Denied' ELSE 'Approved' END AS expected_status
FROM fact_claims
WHERE claim_status IS DISTINCT FROM (CASE WHEN fraud_reported THEN 'Denied' ELSE 'Approved' END)
"""
