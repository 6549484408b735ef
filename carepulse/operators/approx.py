"""Approximate distinct-patient counts for dashboards.

Each count is a HyperLogLog sketch merged map-side, so no task ever holds a set
of patient ids, and visits go into the sketch as they are, without an exact
``distinct`` first.  With 2^14 registers the relative standard error is 0.8%,
and small groups are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.revenue import billed_visits

LOG_REGISTERS = 14


def _approx(col: str = "patient_id") -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(LOG_REGISTERS))).cast("double")


def approx_patients_by_city(s_patients: DataFrame, s_encounters: DataFrame,
                            s_billing: DataFrame) -> DataFrame:
    """Estimated distinct billed patients per standardized city."""
    billed = billed_visits(s_encounters, s_billing).select("patient_id")
    return (billed.join(s_patients.select("patient_id", "city"), "patient_id")
            .groupBy("city").agg(_approx().alias("approx_patient_count"))
            .orderBy("city"))


def approx_patients_by_referral(s_patients: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """Estimated distinct visiting patients per referral source."""
    return (s_encounters.select("patient_id")
            .join(s_patients.select("patient_id", "referral_source"), "patient_id")
            .groupBy("referral_source").agg(_approx().alias("approx_patients"))
            .orderBy("referral_source"))


def approx_patients_by_diagnosis(diagnoses: DataFrame, s_encounters: DataFrame,
                                 s_billing: DataFrame) -> DataFrame:
    """Estimated distinct billed patients per diagnosis code as stored."""
    billed_patients = billed_visits(s_encounters, s_billing).select("patient_id")
    return (diagnoses.select("patient_id", "icd_code")
            .join(billed_patients, "patient_id", "left_semi")
            .groupBy("icd_code").agg(_approx().alias("approx_patient_count"))
            .orderBy("icd_code"))


def approx_monthly_active_patients(s_encounters: DataFrame) -> DataFrame:
    """Estimated distinct patients with a staged visit per calendar month."""
    return (s_encounters
            .groupBy(F.year("visit_date").alias("year"), F.month("visit_date").alias("month"))
            .agg(_approx().alias("approx_active_patients"))
            .orderBy("year", "month"))
