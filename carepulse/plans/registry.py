"""Name → job for every query the library runs over a raw export folder.

Each job takes ``(spark, path)`` and returns a DataFrame; see the README for
what each one computes.  Used by the command line entry point and the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carepulse.plans import jobs, queries
from carepulse.plans import prediction_job

Job = Callable[[SparkSession, str], DataFrame]

_QUERY_NAMES = [
    "stg_patients", "stg_encounters", "stg_billing", "staging_row_counts",
    "encounter_quarantine", "billing_quarantine", "staging_reconciliation",
    "dq_missing_provider", "dq_visit_before_intake", "dq_duplicate_encounters",
    "dq_overpayments", "dq_orphan_billing", "dq_city_raw", "dq_city_standardized",
    "dq_city_collated", "dq_payer_mismatch", "city_spelling_map", "check_constraints",
    "quality_audit",
    "yearly_performance", "revenue_by_payer_year", "revenue_per_visit_by_payer_year",
    "revenue_yoy_change", "payer_revenue_yoy", "monthly_running_revenue",
    "monthly_revenue_change", "monthly_revenue_all_years", "monthly_kpis",
    "revenue_by_city", "revenue_by_diagnosis",
    "provider_scorecard", "provider_scorecard_all_years", "provider_revenue_share",
    "provider_cadence", "provider_cadence_all_years",
    "patient_retention", "retention_cohort_matrix", "top_patients", "no_show_by_referral",
    "no_show_by_payer", "discharge_breakdown", "discharge_share_of_discharged",
    "city_payer_mix", "patient_risk", "risk_tier_counts", "high_utilizers",
    "high_utilizer_payer_mix", "patient_summary",
    "approx_patients_by_city", "approx_patients_by_referral", "approx_patients_by_diagnosis",
    "approx_monthly_active_patients",
    "payer_denial_rate", "provider_monthly_minutes", "dq_visit_after_discharge",
    "duration_outliers_by_visit_type", "charge_capture_audit", "revenue_change_drivers",
    "provider_capacity_utilization", "provider_adjusted_performance", "discharge_incidence",
    "data_dictionary", "revenue_completion_estimate",
]

QUERIES: dict[str, Job] = {name: getattr(queries, name) for name in _QUERY_NAMES}
QUERIES.update({
    "raw_load": jobs.raw_load,
    "staging_build": jobs.staging_build,
    "stg_diagnoses": jobs.stg_diagnoses,
    "report_suite": jobs.report_suite,
    "deidentified_release": jobs.deidentified_release,
    "dashboard_mart_build": jobs.dashboard_mart_build,
    "report_reconciliation": jobs.report_reconciliation,
    "no_show_prediction": prediction_job.no_show_prediction,
    "patient_attrition_prediction": prediction_job.patient_attrition_prediction,
})
