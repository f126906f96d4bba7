"""Six hand-checked claims: tier boundaries, rank ties, a month without claims.

The rows are made up for the test.  Expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from lossbook.operators.ordering import global_row_number
from lossbook.plans import dashboard as D
from lossbook.schema import STAR_TABLES, Star

D0 = decimal.Decimal
TS = dt.datetime(2021, 1, 1)

# (policy_number, incident_date, incident_state, total_claim_amount, fraud)
CLAIMS = [
    (105, dt.date(2015, 1, 5), "OH", D0("4999.99"), False),
    (101, dt.date(2015, 1, 31), "OH", D0("5000.00"), True),
    (104, dt.date(2015, 2, 1), "OH", D0("30000.00"), True),
    (102, dt.date(2015, 2, 10), "WV", D0("29999.99"), False),
    (106, dt.date(2015, 2, 28), "OH", D0("30000.00"), False),
    (103, dt.date(2015, 4, 1), "WV", D0("80000.00"), False),
]


@pytest.fixture(scope="module")
def star(spark):
    rows = {t: [] for t in STAR_TABLES}
    for i, (pn, day, state, amount, fraud) in enumerate(CLAIMS, start=1):
        rows["dim_customers"].append((i, 40, "MALE", "College", "clerk", "chess", "spouse", 0, 0, "400001", TS))
        rows["dim_policies"].append((i, pn, i, 10, dt.date(2010, 1, 1), "OH", "250/500", 500, D0("1000.00"), 0, TS))
        rows["dim_vehicles"].append((i, pn, "Make", "Model", 2010, TS))
        rows["fact_incidents"].append((i, pn, day, "Theft", None, "Minor Damage", None, state, "City", "1 Main St",
                                       10, 1, None, 0, 0, None, TS))
        rows["fact_claims"].append((i, pn, i, amount, D0("0.00"), D0("0.00"), amount, fraud,
                                    "Denied" if fraud else "Approved", TS))
    return Star.of({t: spark.createDataFrame(r, STAR_TABLES[t]) for t, r in rows.items()})


def test_rag_statuses(star):
    rag = D.kpi_rag_status(star).first()
    assert (rag.fraud_rate_status, rag.approval_rate_status, rag.avg_claim_status) == ("Red", "Amber", "Green")
    assert D.overall_book_rag(star).first().overall_status == "Red"


def test_calendar_trend_fills_the_missing_month(star):
    rows = D.calendar_month_trend(star).collect()
    assert [r.claim_count for r in rows] == [2, 3, 0, 1]
    assert [r.mom_volume_change_pct for r in rows] == [None, 50.0, -100.0, None]
    assert [r.moving_avg_3mo for r in rows] == [2.0, 2.5, 1.67, 1.33]
    assert [r.fraud_rate_change_pp for r in rows] == [None, -16.67, None, None]
    assert [r.ytd_claims for r in D.ytd_claims(star).collect()] == [2, 5, 5, 6]


def test_surrogate_keys_follow_order(star):
    keyed = global_row_number(star.claims, [F.col("policy_number").asc()], "k")
    assert [r.k for r in keyed.orderBy("claim_id").collect()] == [5, 1, 4, 2, 6, 3]


def test_running_sum_skips_nulls(spark):
    from lossbook.operators.ordering import global_running_sum
    df = spark.createDataFrame([(1, 5), (2, None), (3, 7)], "k long, v long")
    out = global_running_sum(df, [F.col("k")], "v", "run", partitions=2).orderBy("k").collect()
    assert [r.run for r in out] == [5, 5, 12]


def test_ordering_operators_accept_empty_input(spark):
    from lossbook.operators.ordering import global_running_sum
    empty = spark.createDataFrame([], "k long, v long")
    assert global_row_number(empty, [F.col("k")], "n").count() == 0
    assert global_running_sum(empty, [F.col("k")], "v", "run").count() == 0
