"""Rebuilding from CSV files with different headers, and merging renewals and new claims."""

from __future__ import annotations

import csv
import os

import pytest
from lossbook.schema import EXTRACT_NAMES
from lossbook.sources.csv import read_delivered_csv
from lossbook.sources.tables import read_claim_extract


def write_csv(path, rows, names):
    """``rows`` under a header of ``names``; capital columns get the hyphens that deliveries have."""
    with open(path, "w", newline="") as out:
        writer = csv.writer(out)
        writer.writerow([n.replace("capital_", "capital-") for n in names])
        writer.writerows([["" if r[n] is None else r[n] for n in names] for r in rows])


def test_headers_are_searched_once_per_file(spark, scratch):
    """Lines (made up) take their values from known places; no line searches its file's header."""
    write_csv(f"{scratch}/a.csv", [dict.fromkeys(EXTRACT_NAMES, "7")] * 3, EXTRACT_NAMES)
    lines = read_delivered_csv(spark, f"{scratch}/a.csv")
    per_line, per_file = lines._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    assert "array_position" in per_file and "array_position" not in per_line
    assert [tuple(r)[3:] for r in lines.collect()] == [("7",) * len(EXTRACT_NAMES)] * 3
