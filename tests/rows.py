"""Builders for small raw tables with the declared schemas.

All names, places and amounts in the tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carepulse.sources.schemas import RAW_SCHEMAS

D = dt.date
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


_DEFAULTS = {
    "patients": dict(first_name="Ana", last_name="Lopez", date_of_birth=D(1980, 1, 1),
                     gender="Female", city="Alder Bay", insurance_type="Private",
                     referral_source="Self-Referral", intake_date=D(2021, 1, 1),
                     discharge_date=None, discharge_reason=None),
    "providers": dict(first_name="Ben", last_name="Ng", role="Therapist", specialty=None,
                      department="Clinical", hire_date=D(2010, 1, 1)),
    "encounters": dict(provider_id=1, visit_date=D(2023, 1, 10), visit_type="Individual Therapy",
                       department="Clinical", duration_minutes=50, show_status="Show",
                       recorded_at=TS),
    "diagnoses": dict(icd_code="F10.0"),
    "billing": dict(insurance_type="Private", amount_billed=money(100), amount_paid=money(80),
                    payment_status="Paid", recorded_at=TS),
    "provider_schedules": dict(provider_id=1, valid_from=D(2023, 1, 1), valid_to=None, weekly_hours=money(35)),
}


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of raw table ``name``; unspecified columns take neutral defaults."""
    schema = RAW_SCHEMAS[name]
    full = []
    for r in rows:
        merged = {**_DEFAULTS[name], **r}
        for k in ("amount_billed", "amount_paid"):
            if k in merged and not isinstance(merged[k], (Decimal, type(None))):
                merged[k] = money(merged[k])
        full.append(tuple(merged.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
