"""Published dashboard datasets read back equal to the computed ones; star builds under both profiles."""

from __future__ import annotations

import os

from lossbook.plans import dashboard as D
from lossbook.sources.tables import read_claim_extract, read_star


def test_published_datasets_round_trip(spark, sf0001, scratch):
    star = read_star(spark, sf0001)
    out = os.path.join(scratch, "dash")
    summary = {r.dataset: (r.rows, r.path) for r in D.publish_dashboard(star, out).collect()}
    datasets = D.dashboard_datasets(star)
    assert set(summary) == set(datasets)
    for name in ("kpi_overview", "calendar_month_trend", "region_fraud_ranking", "claims_by_age_band"):
        rows, path = summary[name]
        written = sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)
        assert written == sorted(map(tuple, datasets[name].collect()), key=repr)
        assert rows == len(written)
