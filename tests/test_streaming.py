"""Streaming jobs over a landing folder: restarts, copies and equality with batch results."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lossbook import jobs
from lossbook.schema import STAR_TABLES
from lossbook.sources.tables import read_claim_extract, read_table, table_path


def land_files(folder: str, landing: str, files: list[str] | None = None) -> list[str]:
    """Copy the extract's source files one by one into ``landing``, oldest delivery first."""
    table = pq.read_table(table_path(folder, "claim_extract"))
    frame = table.to_pandas()
    order = (frame.groupby("source_file")["received_at"].min().sort_values().index.tolist())
    os.makedirs(landing, exist_ok=True)
    for name in order if files is None else files:
        part = frame[frame["source_file"] == name]
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False),
                       os.path.join(landing, f"{name}.parquet"))
    return order


def test_registered_streams_read_a_table_of_shuffled_part_files_in_full(spark, sf0001, scratch):
    """The same extract as one file and as a folder of part files, where later lines may come first."""
    names = ("stream_extract_load", "stream_extract_quality_report", "stream_monthly_claim_counts")
    whole = {n: sorted(map(str, getattr(jobs, n)(spark, sf0001).collect())) for n in names}
    folder = os.path.join(scratch, "tables")
    for table in STAR_TABLES:
        read_table(spark, sf0001, table).write.parquet(table_path(folder, table))
    read_claim_extract(spark, sf0001).orderBy(F.rand(3)).repartition(5).write.parquet(table_path(folder, "claim_extract"))
    for name in names:
        assert whole[name] and sorted(map(str, getattr(jobs, name)(spark, folder).collect())) == whole[name], name
