"""Read the star tables and the two raw inputs from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  The star tables are read with
their declared schemas, so a drifted file fails at the scan instead of
silently changing query types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossbook.schema import STAR_TABLES, Star


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = STAR_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str) -> Star:
    """The five star tables of ``folder`` as lazy DataFrames."""
    return Star.of({name: read_table(spark, folder, name) for name in STAR_TABLES})


def read_claim_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Landed extract lines: every CSV value as text plus provenance columns."""
    return spark.read.parquet(table_path(folder, "claim_extract"))


def read_staged_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staging batch the SQL loader starts from."""
    return spark.read.parquet(table_path(folder, "staged_claims"))
