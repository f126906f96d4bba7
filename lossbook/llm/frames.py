"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lossbook.session import fresh_work_dir

#: Text handed to vectorised code at once; a single longer text still goes as a whole.
SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet below the cluster's shared folder, and read back.

    Cuts the lineage: later jobs, and tasks repeated after a lost executor, read the files.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = batch.column(column)
        if texts.nbytes <= limit:
            yield batch
            continue
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        first, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        yield batch.slice(first)


#: White space as an SQL string; SQL strings have no escape \f for the form feed.
SPACES = r"' \t\n\u000B\u000C\r'"


def words_sql(text: str) -> str:
    """SQL for the array of words of column ``text``; empty for null and blank texts."""
    trimmed = f"btrim(coalesce({text}, ''), {SPACES})"
    return f"if({trimmed} = '', array(), split({trimmed}, '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+'))"
