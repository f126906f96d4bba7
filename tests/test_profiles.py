"""The two loader profiles on small made-up rows: flags, shared pairs and rule violations."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from lossbook.operators import cleaning as C
from lossbook.schema import EXTRACT_COLUMNS

D0 = decimal.Decimal


def staged_rows(spark, rows):
    """Typed staging rows (values made up for the test) with overrides per row."""
    base = {"months_as_customer": 10, "age": 40, "policy_bind_date": dt.date(2010, 1, 1), "policy_state": "OH",
            "policy_csl": "250/500", "policy_deductable": 500, "policy_annual_premium": D0("1000.004"),
            "umbrella_limit": 0, "insured_zip": "400001", "insured_sex": "MALE", "insured_education_level": "PhD",
            "insured_occupation": "clerk", "insured_hobbies": "chess", "insured_relationship": "spouse",
            "capital_gains": 0, "capital_loss": 0, "incident_date": dt.date(2015, 1, 5), "incident_type": "Theft",
            "collision_type": "?", "incident_severity": "Minor Damage", "authorities_contacted": "None",
            "incident_state": "OH", "incident_city": "City 1", "incident_location": "1 Main St",
            "incident_hour_of_the_day": 10, "number_of_vehicles_involved": 1, "property_damage": "YES",
            "bodily_injuries": 0, "witnesses": 0, "police_report_available": "?", "total_claim_amount": D0("100"),
            "injury_claim": D0("10"), "property_claim": D0("20"), "vehicle_claim": D0("70"), "auto_make": "Make",
            "auto_model": "Model", "auto_year": 2010, "fraud_reported": "N"}
    data = []
    for i, over in enumerate(rows):
        r = dict(base, policy_number=1000 + i, insured_zip=f"40{i:04d}")
        r.update(over)
        data.append(tuple(r[n] for n, _ in EXTRACT_COLUMNS) + (None,))
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in EXTRACT_COLUMNS) + ", c39 string"
    return spark.createDataFrame(data, schema)


def test_staging_profile_keeps_none_and_accepts_any_flag(spark):
    rows = C.clean_staging_profile(staged_rows(spark, [{"fraud_reported": "y"}, {"fraud_reported": None},
                                                       {"fraud_reported": "Y"}])).collect()
    assert [(r.fraud_reported, r.claim_status) for r in rows] == [
        (False, "Approved"), (False, "Approved"), (True, "Denied")]
    assert rows[0].authorities_contacted == "None" and rows[0].collision_type is None
    assert rows[0].police_report_available is None and rows[0].property_damage is True
    assert rows[0].policy_annual_premium == D0("1000.00")


def _extract_rows(spark, overrides):
    cols = ["source_file", "source_line", "received_at"] + [n for n, _ in EXTRACT_COLUMNS] + ["c39"]
    base = {"months_as_customer": "10", "age": "40", "policy_bind_date": "2010-01-01", "policy_state": "OH",
            "policy_csl": "250/500", "policy_deductable": "500", "policy_annual_premium": "1000.5",
            "umbrella_limit": "0", "insured_zip": "400001", "insured_sex": "MALE", "insured_education_level": "PhD",
            "insured_occupation": "clerk", "insured_hobbies": "chess", "insured_relationship": "spouse",
            "capital_gains": "0", "capital_loss": "0", "incident_date": "2015-01-05", "incident_type": "Theft",
            "collision_type": "?", "incident_severity": "Minor Damage", "authorities_contacted": "Police",
            "incident_state": "OH", "incident_city": "City", "incident_location": "1 Main St",
            "incident_hour_of_the_day": "10", "number_of_vehicles_involved": "1", "property_damage": "NO",
            "bodily_injuries": "0", "witnesses": "0", "police_report_available": "YES",
            "total_claim_amount": "100", "injury_claim": "10", "property_claim": "20", "vehicle_claim": "70",
            "auto_make": "Make", "auto_model": "Model", "auto_year": "2010", "fraud_reported": "N", "c39": None}
    data = []
    for i, over in enumerate(overrides):
        r = dict(base, source_file="f.csv", source_line=i + 2, received_at=dt.datetime(2021, 1, 4),
                 policy_number=str(5000 + i))
        r.update(over)
        data.append(tuple(r[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'source_line' else 'timestamp_ntz' if c == 'received_at' else 'string'}"
                       for c in cols)
    return spark.createDataFrame(data, schema)
