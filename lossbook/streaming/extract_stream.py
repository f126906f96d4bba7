"""Continuous jobs over extract files as they land, with Structured Streaming.

Extract files arrive in a landing folder as Parquet (one row per CSV line with
its provenance).  A file-source stream reads them oldest first; copies of a
line (the same ``source_file`` and ``source_line``) are dropped by Spark's
streaming de-duplication, whose state lives in the query checkpoint.  Each
micro-batch is handled in ``foreachBatch`` and its results are published to
a :class:`~lossbook.sources.lake.Lake` in one commit together with the batch
id; a batch replayed after a failure finds its id already committed and is
skipped, so restarts never apply a batch twice.  No watermark is used:
lateness never drops a line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossbook.operators import cleaning as C
from lossbook.plans import extract as X
from lossbook.plans import loading as L
from lossbook.schema import EXTRACT_NAMES, JUNK_COLUMN, LINE_KEY
from lossbook.sources.lake import Lake, lake_maxima

EXTRACT_FILE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), True),
     T.StructField("source_line", T.LongType(), True),
     T.StructField("received_at", T.TimestampNTZType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in EXTRACT_NAMES]
    + [T.StructField(JUNK_COLUMN, T.StringType(), True)])


def read_extract_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream of extract rows from Parquet files landing under ``landing`` (a path or glob path).

    Files are read oldest first.  With ``max_files_per_trigger`` None, everything that has landed is
    one batch, whose lines are then judged in delivery order however they are spread over files.
    """
    reader = spark.readStream.schema(EXTRACT_FILE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing)


def _batch_seen(lake: Lake, batch_id: int) -> tuple[bool, int | None]:
    """Whether the batch is already committed, and the base version of the stream."""
    batches = lake.read_or_empty("stream_batches").collect()  # one row per processed micro-batch
    base = min((r.base_version for r in batches), default=None)
    return any(r.batch_id == batch_id for r in batches), base


def _batch_record(lake: Lake, batch_id: int, base_version: int) -> str:
    rec = lake.spark.createDataFrame([(batch_id, base_version)], "batch_id bigint, base_version bigint")
    return lake.write_segment("stream_batches", rec)


def run_stream(lines: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               once: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Run ``handler`` on each micro-batch.

    With ``once`` the query processes every file that has landed and stops
    before this returns; otherwise it keeps polling every ``interval`` and the
    running query is returned for the caller to watch or stop.
    """
    writer = lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# --- continuous load with quarantine ----------------------------------------

def load_batch(lake: Lake, batch: DataFrame, batch_id: int, load_ts: dt.datetime) -> None:
    """Judge the first reading of each line in a micro-batch and publish it in one commit.

    A line's number is a duplicate when dim_policies held it at the start of
    the stream or an earlier-read line carried it (whatever that line's
    outcome); within the batch, earlier means earlier in
    (received_at, source_file, source_line) order.
    """
    seen, base = _batch_seen(lake, batch_id)
    if seen:
        return
    version = lake.version()
    base = version if base is None else base
    staged = L.materialize(C.stage_extract(batch, L.PROVENANCE))
    known = (lake.star(base).policies.select("policy_number")
             .unionByName(lake.read_or_empty("seen_policies", version)))
    judged = L.materialize(L.judge_lines(staged, known, keep_first=True))
    numbers = judged.select("policy_number").where(F.col("policy_number").isNotNull()).distinct()
    extra = {"seen_policies": [lake.write_segment("seen_policies", numbers)],
             "stream_batches": [_batch_record(lake, batch_id, base)]}
    maxima = lake_maxima(lake, version)
    L._load_judged(lake, judged, maxima, load_ts, version + 1, extra_append=extra, expect_version=version)


def start_extract_load(lines: DataFrame, lake: Lake, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start loading extract lines into ``lake`` as they land."""
    load_ts = L.now_utc()
    first_reads = lines.dropDuplicates(list(LINE_KEY))
    return run_stream(first_reads, lambda df, i: load_batch(lake, df, i, load_ts), checkpoint, once)


def line_outcomes_of(lake: Lake) -> DataFrame:
    return lake.read_or_empty("line_outcomes").select(*LINE_KEY, "outcome", "reason")


def stream_extract_load(lines: DataFrame, lake: Lake, checkpoint: str) -> DataFrame:
    """Load every landed extract line into ``lake``; returns every line's outcome so far."""
    start_extract_load(lines, lake, checkpoint, once=True)
    return line_outcomes_of(lake)


# --- running quality counters -----------------------------------------------

ADDITIVE = C.QUALITY_METRICS[:-1]  # the six plain row counts; the last needs a distinct count


def quality_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Publish one micro-batch's partial quality counts and policy-number tally."""
    seen, base = _batch_seen(lake, batch_id)
    if seen:
        return
    version = lake.version()
    staged = C.stage_extract(batch)
    counters = [c.alias(n) for n, c in C.additive_quality_counters().items()]
    wide = staged.agg(*counters, F.count("*").alias("rows"))
    partial = C.metrics_to_rows(wide, list(ADDITIVE) + ["rows"])
    tally = staged.groupBy("policy_number").agg(F.count("*").alias("rows"))
    lake.commit(append={"quality_partials": [lake.write_segment("quality_partials", partial)],
                        "policy_tally": [lake.write_segment("policy_tally", tally)],
                        "stream_batches": [_batch_record(lake, batch_id, version if base is None else base)]},
                expect_version=version)


def quality_report_of(lake: Lake) -> DataFrame:
    """The seven counters over everything the stream has read so far."""
    sums = lake.read_or_empty("quality_partials").groupBy().pivot("metric", list(ADDITIVE) + ["rows"]).sum("value")
    tally = lake.read_or_empty("policy_tally").agg(
        (F.count_distinct("policy_number") + F.coalesce(F.max(F.col("policy_number").isNull().cast("int")), F.lit(0)))
        .alias("_distinct"))
    wide = sums.crossJoin(F.broadcast(tally)).select(
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in ADDITIVE],
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_distinct")).alias(C.QUALITY_METRICS[-1]))
    return C.metrics_to_rows(wide, C.QUALITY_METRICS)


def start_extract_quality_report(lines: DataFrame, lake: Lake, checkpoint: str,
                                 once: bool = True) -> StreamingQuery:
    """Start keeping the extract quality counters current as rows stream in."""
    return run_stream(lines, lambda df, i: quality_batch(lake, df, i), checkpoint, once)


def stream_extract_quality_report(lines: DataFrame, lake: Lake, checkpoint: str) -> DataFrame:
    """The quality counters over every landed row (copies counted as the batch report does)."""
    start_extract_quality_report(lines, lake, checkpoint, once=True)
    return quality_report_of(lake)


# --- running monthly claim counts -------------------------------------------

def incident_month_of(text: Column) -> Column:
    """First day of the incident month of an ISO date text; NULL if it is not one."""
    day = C.iso_day(C.null_tokens(text))
    return F.trunc(F.try_to_date(day, "yyyy-MM-dd"), "month")


def monthly_counts_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    seen, base = _batch_seen(lake, batch_id)
    if seen:
        return
    version = lake.version()
    counts = (batch.select(incident_month_of(F.col("incident_date")).alias("claim_month"), "incident_state",
                           (F.col("fraud_reported") == "Y").alias("_fraud"))
              .where(F.col("claim_month").isNotNull())
              .groupBy("claim_month", "incident_state")
              .agg(F.count("*").alias("claims"), F.count_if(F.col("_fraud")).alias("fraud_claims")))
    lake.commit(append={"monthly_counts": [lake.write_segment("monthly_counts", counts)],
                        "stream_batches": [_batch_record(lake, batch_id, version if base is None else base)]},
                expect_version=version)


def monthly_counts_of(lake: Lake) -> DataFrame:
    return (lake.read_or_empty("monthly_counts").groupBy("claim_month", "incident_state")
            .agg(F.sum("claims").cast("long").alias("claims"), F.sum("fraud_claims").cast("long").alias("fraud_claims"))
            .orderBy("claim_month", "incident_state"))


def start_monthly_claim_counts(lines: DataFrame, lake: Lake, checkpoint: str,
                               once: bool = True) -> StreamingQuery:
    """Start counting claims and fraud flags per incident month and state as lines land."""
    first_reads = lines.dropDuplicates(list(LINE_KEY))
    return run_stream(first_reads, lambda df, i: monthly_counts_batch(lake, df, i), checkpoint, once)


def stream_monthly_claim_counts(lines: DataFrame, lake: Lake, checkpoint: str) -> DataFrame:
    """Claims and fraud flags per incident month and state over every landed line, each once."""
    start_monthly_claim_counts(lines, lake, checkpoint, once=True)
    return monthly_counts_of(lake)


# --- check SQL ------------------------------------------------------------------
# The streamed counters must end equal to these batch statements over the table.

STREAM_EXTRACT_QUALITY_REPORT_SQL = X.CLAIM_EXTRACT_QUALITY_REPORT_SQL

STREAM_MONTHLY_CLAIM_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (source_file, source_line) * FROM claim_extract),
d AS (SELECT TRY_STRPTIME(regexp_replace(trim(CASE WHEN incident_date IN ({X._TOKENS}) THEN NULL
                                                  ELSE incident_date END), '[T ].*$', ''), '%Y-%m-%d') AS day,
             incident_state, fraud_reported FROM lines)
SELECT CAST(date_trunc('month', day) AS DATE) AS claim_month, incident_state, COUNT(*) AS claims,
       COUNT(*) FILTER (WHERE fraud_reported = 'Y') AS fraud_claims
FROM d WHERE day IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_EXTRACT_LOAD_SQL = f"""
WITH s AS ({L._STAGED_WITH_RECEIPT}),
{L._judged_sql('s', keep_first=True)}
SELECT source_file, source_line, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome, reason
FROM jd
"""
