"""Declared schemas of the raw clinic tables.

Keys and foreign keys are ``bigint``, dates ``date``, money ``decimal(10,2)``,
visit length ``int``, arrival times ``timestamp``; every other column is a
string.  Columns are nullable: the export does not enforce its constraints,
and the audits are what report violations.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENTS = _struct(
    ("patient_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("date_of_birth", _D),
    ("gender", _S),
    ("city", _S),
    ("insurance_type", _S),
    ("referral_source", _S),
    ("intake_date", _D),
    ("discharge_date", _D),
    ("discharge_reason", _S),
)

PROVIDERS = _struct(
    ("provider_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("role", _S),
    ("specialty", _S),
    ("department", _S),
    ("hire_date", _D),
)

ENCOUNTERS = _struct(
    ("encounter_id", _L),
    ("patient_id", _L),
    ("provider_id", _L),
    ("visit_date", _D),
    ("visit_type", _S),
    ("department", _S),
    ("duration_minutes", T.IntegerType()),
    ("show_status", _S),
    ("recorded_at", T.TimestampType()),
)

DIAGNOSES = _struct(
    ("patient_id", _L),
    ("icd_code", _S),
)

BILLING = _struct(
    ("billing_id", _L),
    ("encounter_id", _L),
    ("insurance_type", _S),
    ("amount_billed", _MONEY),
    ("amount_paid", _MONEY),
    ("payment_status", _S),
    ("recorded_at", T.TimestampType()),
)

PROVIDER_SCHEDULES = _struct(
    ("schedule_id", _L),
    ("provider_id", _L),
    ("valid_from", _D),
    ("valid_to", _D),
    ("weekly_hours", T.DecimalType(5, 2)),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "encounters": ENCOUNTERS,
    "diagnoses": DIAGNOSES,
    "billing": BILLING,
    "provider_schedules": PROVIDER_SCHEDULES,
}

# Staged tables keep the raw columns except the arrival time.
STG_PATIENTS_COLUMNS = [f.name for f in PATIENTS.fields]
STG_ENCOUNTERS_COLUMNS = [f.name for f in ENCOUNTERS.fields if f.name != "recorded_at"]
STG_BILLING_COLUMNS = [f.name for f in BILLING.fields if f.name != "recorded_at"]

# Single-column keys of the raw tables; diagnoses has none.
PRIMARY_KEYS = {
    "patients": "patient_id",
    "providers": "provider_id",
    "encounters": "encounter_id",
    "billing": "billing_id",
}

# Grouping key that identifies one visit: import copies and double bookings share it.
VISIT_KEY = ["patient_id", "provider_id", "visit_date"]
