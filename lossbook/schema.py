"""Table schemas and declared rules of the motor-claims star schema.

The star schema has five tables keyed by surrogate ids, with policies joined
everywhere on the natural key ``policy_number``.  The rules below are the
schema's declared constraints; Parquet cannot enforce them, so the validation
jobs in :mod:`lossbook.operators.validation` check them before any write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
PREMIUM = T.DecimalType(10, 2)
RAW_NUMERIC = T.DecimalType(20, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_CUSTOMERS = _struct(
    ("customer_id", LONG), ("age", SHORT), ("insured_sex", STR),
    ("insured_education_level", STR), ("insured_occupation", STR),
    ("insured_hobbies", STR), ("insured_relationship", STR),
    ("capital_gains", INT), ("capital_loss", INT), ("insured_zip", STR),
    ("created_at", TS),
)

DIM_POLICIES = _struct(
    ("policy_id", LONG), ("policy_number", LONG), ("customer_id", LONG),
    ("months_as_customer", INT), ("policy_bind_date", DATE), ("policy_state", STR),
    ("policy_csl", STR), ("policy_deductable", INT),
    ("policy_annual_premium", PREMIUM), ("umbrella_limit", LONG), ("created_at", TS),
)

DIM_VEHICLES = _struct(
    ("vehicle_id", LONG), ("policy_number", LONG), ("auto_make", STR),
    ("auto_model", STR), ("auto_year", SHORT), ("created_at", TS),
)

FACT_INCIDENTS = _struct(
    ("incident_id", LONG), ("policy_number", LONG), ("incident_date", DATE),
    ("incident_type", STR), ("collision_type", STR), ("incident_severity", STR),
    ("authorities_contacted", STR), ("incident_state", STR), ("incident_city", STR),
    ("incident_location", STR), ("incident_hour_of_the_day", SHORT),
    ("number_of_vehicles_involved", SHORT), ("property_damage", BOOL),
    ("bodily_injuries", SHORT), ("witnesses", SHORT),
    ("police_report_available", BOOL), ("created_at", TS),
)

FACT_CLAIMS = _struct(
    ("claim_id", LONG), ("policy_number", LONG), ("incident_id", LONG),
    ("total_claim_amount", MONEY), ("injury_claim", MONEY), ("property_claim", MONEY),
    ("vehicle_claim", MONEY), ("fraud_reported", BOOL), ("claim_status", STR),
    ("created_at", TS),
)

STAR_TABLES: dict[str, T.StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_policies": DIM_POLICIES,
    "dim_vehicles": DIM_VEHICLES,
    "fact_incidents": FACT_INCIDENTS,
    "fact_claims": FACT_CLAIMS,
}

# Load order of the star tables: parents before children.
LOAD_ORDER = ("dim_customers", "dim_policies", "dim_vehicles", "fact_incidents", "fact_claims")

# Surrogate key column of each star table.
PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_policies": "policy_id",
    "dim_vehicles": "vehicle_id",
    "fact_incidents": "incident_id",
    "fact_claims": "claim_id",
}

# The only columns of the star schema that may hold NULL.
NULLABLE_COLUMNS = {
    "fact_incidents": ("collision_type", "authorities_contacted", "property_damage",
                       "police_report_available"),
}

# Declared maximum string lengths, in characters.
STRING_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("dim_customers", "insured_sex", 10),
    ("dim_customers", "insured_education_level", 50),
    ("dim_customers", "insured_occupation", 50),
    ("dim_customers", "insured_hobbies", 50),
    ("dim_customers", "insured_relationship", 50),
    ("dim_customers", "insured_zip", 10),
    ("dim_policies", "policy_state", 2),
    ("dim_policies", "policy_csl", 20),
    ("dim_vehicles", "auto_make", 50),
    ("dim_vehicles", "auto_model", 50),
    ("fact_incidents", "incident_type", 50),
    ("fact_incidents", "collision_type", 50),
    ("fact_incidents", "incident_severity", 50),
    ("fact_incidents", "authorities_contacted", 50),
    ("fact_incidents", "incident_state", 2),
    ("fact_incidents", "incident_city", 50),
    ("fact_incidents", "incident_location", 200),
    ("fact_claims", "claim_status", 10),
)

# Declared CHECK rules as (table, rule name, SQL predicate).  A predicate that
# evaluates to NULL passes, as in SQL.
CHECK_RULES: tuple[tuple[str, str, str], ...] = (
    ("dim_customers", "dim_customers.age", "age BETWEEN 16 AND 100"),
    ("dim_customers", "dim_customers.insured_sex", "insured_sex IN ('MALE', 'FEMALE')"),
    ("dim_policies", "dim_policies.months_as_customer", "months_as_customer >= 0"),
    ("dim_policies", "dim_policies.policy_deductable", "policy_deductable >= 0"),
    ("dim_policies", "dim_policies.policy_annual_premium", "policy_annual_premium >= 0"),
    ("dim_vehicles", "dim_vehicles.auto_year", "auto_year BETWEEN 1980 AND 2030"),
    ("fact_incidents", "fact_incidents.incident_hour_of_the_day",
     "incident_hour_of_the_day BETWEEN 0 AND 23"),
    ("fact_incidents", "fact_incidents.number_of_vehicles_involved",
     "number_of_vehicles_involved >= 0"),
    ("fact_incidents", "fact_incidents.bodily_injuries", "bodily_injuries >= 0"),
    ("fact_incidents", "fact_incidents.witnesses", "witnesses >= 0"),
    ("fact_claims", "fact_claims.total_claim_amount", "total_claim_amount >= 0"),
    ("fact_claims", "fact_claims.injury_claim", "injury_claim >= 0"),
    ("fact_claims", "fact_claims.property_claim", "property_claim >= 0"),
    ("fact_claims", "fact_claims.vehicle_claim", "vehicle_claim >= 0"),
    ("fact_claims", "fact_claims.claim_status", "claim_status IN ('Approved', 'Denied')"),
    ("fact_claims", "fact_claims.claim_sum",
     "total_claim_amount = injury_claim + property_claim + vehicle_claim"),
)

# References between star tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_policies", "customer_id", "dim_customers", "customer_id"),
    ("dim_vehicles", "policy_number", "dim_policies", "policy_number"),
    ("fact_incidents", "policy_number", "dim_policies", "policy_number"),
    ("fact_claims", "policy_number", "dim_policies", "policy_number"),
    ("fact_claims", "incident_id", "fact_incidents", "incident_id"),
)

# Unique keys: the five surrogate keys and the policy natural key.
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("dim_customers", "customer_id"),
    ("dim_policies", "policy_id"),
    ("dim_policies", "policy_number"),
    ("dim_vehicles", "vehicle_id"),
    ("fact_incidents", "incident_id"),
    ("fact_claims", "claim_id"),
)

# The 40 columns of the flat claim extract, in file order, with their staging
# types.  The 40th field has a blank header and carries nothing.
EXTRACT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("months_as_customer", INT), ("age", INT), ("policy_number", LONG),
    ("policy_bind_date", DATE), ("policy_state", STR), ("policy_csl", STR),
    ("policy_deductable", INT), ("policy_annual_premium", RAW_NUMERIC),
    ("umbrella_limit", LONG), ("insured_zip", STR), ("insured_sex", STR),
    ("insured_education_level", STR), ("insured_occupation", STR),
    ("insured_hobbies", STR), ("insured_relationship", STR), ("capital_gains", INT),
    ("capital_loss", INT), ("incident_date", DATE), ("incident_type", STR),
    ("collision_type", STR), ("incident_severity", STR), ("authorities_contacted", STR),
    ("incident_state", STR), ("incident_city", STR), ("incident_location", STR),
    ("incident_hour_of_the_day", INT), ("number_of_vehicles_involved", INT),
    ("property_damage", STR), ("bodily_injuries", INT), ("witnesses", INT),
    ("police_report_available", STR), ("total_claim_amount", RAW_NUMERIC),
    ("injury_claim", RAW_NUMERIC), ("property_claim", RAW_NUMERIC),
    ("vehicle_claim", RAW_NUMERIC), ("auto_make", STR), ("auto_model", STR),
    ("auto_year", INT), ("fraud_reported", STR),
)
EXTRACT_NAMES = tuple(n for n, _ in EXTRACT_COLUMNS)
JUNK_COLUMN = "c39"

# Provenance columns carried by landed extract rows.
LINE_KEY = ("source_file", "source_line")

# Monthly KPI summary stored by the summary job; unique on claim_month.
MONTHLY_SUMMARY = T.StructType([
    T.StructField("claim_month", DATE, True),
    T.StructField("total_claims", LONG, True),
    T.StructField("avg_claim_amount", T.DoubleType(), True),
    T.StructField("fraud_rate_pct", T.DoubleType(), True),
    T.StructField("approval_rate_pct", T.DoubleType(), True),
])


@dataclass(frozen=True)
class Star:
    """The five star tables as DataFrames."""

    customers: DataFrame
    policies: DataFrame
    vehicles: DataFrame
    incidents: DataFrame
    claims: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            "dim_customers": self.customers,
            "dim_policies": self.policies,
            "dim_vehicles": self.vehicles,
            "fact_incidents": self.incidents,
            "fact_claims": self.claims,
        }[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOAD_ORDER}

    @staticmethod
    def of(tables: dict[str, DataFrame]) -> "Star":
        return Star(
            customers=tables["dim_customers"],
            policies=tables["dim_policies"],
            vehicles=tables["dim_vehicles"],
            incidents=tables["fact_incidents"],
            claims=tables["fact_claims"],
        )
