"""Continuous correction of claim statuses as claims arrive.

Each claim is corrected on its own, so the stream keeps no state and lateness does not matter.
Corrected claims go to a Parquet folder through Spark's file sink, whose log lists the files of
finished batches only: a batch repeated after a stop is never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lossbook.plans.loading import refresh_claim_status


def read_claim_stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    """Stream of claims from the Parquet files under ``landing`` (a path or glob path)."""
    return spark.readStream.schema(schema).parquet(landing)


def start_claim_status_refresh(claims: DataFrame, target: str, checkpoint: str, once: bool = True,
                               interval: str = "10 seconds") -> StreamingQuery:
    """Write arriving claims with corrected status and the flag ``changed`` to ``target``.

    With ``once`` the query takes all that has arrived and stops; otherwise it looks for more every ``interval``.
    """
    writer = (refresh_claim_status(claims).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)).start()
    if once:
        query.awaitTermination()
    return query


def stream_claim_status_refresh(claims: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Correct every claim that has arrived; returns all claims corrected so far."""
    start_claim_status_refresh(claims, target, checkpoint)
    return claims.sparkSession.read.schema(refresh_claim_status(claims).schema).parquet(target)
