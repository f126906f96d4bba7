"""CSV source round trip, load defaults and the SQL table functions."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pyarrow.parquet as pq

from lossbook.operators import cleaning as C
from lossbook.schema import EXTRACT_NAMES
from lossbook.sources.csv import read_claims_csv
from lossbook.sources.tables import read_claim_extract, table_path


def write_delivery_csv(folder: str, out_dir: str) -> str:
    """Write each source file of the landed extract back as the CSV it came from."""
    frame = pq.read_table(table_path(folder, "claim_extract")).to_pandas()
    header = [{"capital_gains": "capital-gains", "capital_loss": "capital-loss"}.get(c, c) for c in EXTRACT_NAMES]
    os.makedirs(out_dir, exist_ok=True)
    for name, part in frame.drop_duplicates(["source_file", "source_line"]).groupby("source_file"):
        with open(os.path.join(out_dir, name), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(header + [""])
            for _, row in part.sort_values("source_line").iterrows():
                w.writerow(["" if row[c] is None else row[c] for c in EXTRACT_NAMES] + [""])
    return out_dir


def test_csv_round_trip_keeps_values_and_lines(spark, sf0001, scratch):
    path = write_delivery_csv(sf0001, os.path.join(scratch, "csv"))
    got = read_claims_csv(spark, path)
    assert got.columns[:3] == ["source_file", "source_line", "received_at"]
    want = read_claim_extract(spark, sf0001).dropDuplicates(["source_file", "source_line"])
    cols = ["source_file", "source_line"] + list(EXTRACT_NAMES)
    # the source lines in the landed table are the CSV line numbers, so they must match
    g = sorted(map(tuple, got.select(*cols).collect()), key=repr)
    w = sorted(map(tuple, want.select(*cols).collect()), key=repr)
    assert g == w


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "age int, capital_gains int")
    row = C.apply_defaults(df, dt.datetime(2021, 1, 4)).first()
    assert row.capital_gains is None and row.capital_loss == 0
    assert row.created_at == dt.datetime(2021, 1, 4)


def test_csv_quoting_and_null_tokens(spark, scratch):
    # a made-up two-line delivery: quoted comma and quote in the location, null tokens, blank last header
    header = [{"capital_gains": "capital-gains", "capital_loss": "capital-loss"}.get(c, c) for c in EXTRACT_NAMES]
    values = {c: "1" for c in EXTRACT_NAMES}
    values.update({"incident_location": '12 Main St, "Unit 4"', "incident_city": "NA", "auto_make": "None",
                   "incident_date": "2015-01-05", "policy_bind_date": "2010-01-01 00:00:00"})
    path = os.path.join(scratch, "one")
    os.makedirs(path)
    with open(os.path.join(path, "delivery.csv"), "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header + [""])
        w.writerow([values[c] for c in EXTRACT_NAMES] + [""])
        w.writerow([values[c] for c in EXTRACT_NAMES] + [""])
    rows = C.stage_extract(read_claims_csv(spark, path)).orderBy("source_line").collect()
    assert [r.source_line for r in rows] == [2, 3]
    assert rows[0].incident_location == '12 Main St, "Unit 4"'
    assert rows[0].incident_city is None and rows[0].auto_make is None
    assert rows[0].policy_bind_date == dt.date(2010, 1, 1) and rows[0].capital_gains == 1
