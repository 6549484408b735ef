"""Jobs over a folder of raw clinic tables.

Each job takes a session and the folder holding the raw export (one Parquet
file or folder per table), stages the raw tables in the same plan and runs
one operator.  Staging is expressed lazily, so Catalyst prunes the columns
and pushes the filters each report needs down to the scans.  Reporting
parameters are keyword arguments with the clinic's defaults.  Reports over the
staging layer also take ``staging``, the folder of a published one to read instead.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import approx, capacity, casemix, charges, completion, dictionary, outcomes
from carepulse.operators import patients as pt, providers as pv, quality as q
from carepulse.operators import quarantine as qt, revenue as rv, staging as st
from carepulse.session import run_folder
from carepulse.sources import tables
from carepulse.sources.raw import TABLE_NAMES, load_raw_tables

DEFAULT_YEAR = 2023
# Fixed reporting clock for risk scoring: the day after the export's last visit date.
DEFAULT_AS_OF = _dt.date(2024, 7, 1)
# Clock of the revenue estimate: the last moment whose later records the export also holds.
DEFAULT_RECORDED_BY = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
DEFAULT_TOP_K = 10
DEFAULT_UTILIZER_K = 1.5
STAGING_NAMES = ("stg_patients", "stg_encounters", "stg_billing")


class Staged:
    """The staging layer of one export, beside its raw tables.

    With ``staging``, a folder that :func:`carepulse.plans.jobs.staging_build`
    published, the staged tables are read from there.  Without it they are built
    from the raw tables inside the plan that uses them.

    ``visit_bills`` are the bills with valid amounts.  Paired with staged
    encounters on encounter id they give exactly the billed visits of the
    staged bills: a staged bill is a valid bill whose encounter id exists in
    the raw encounters, and every staged encounter is a raw encounter.  Using
    them in reports saves the shuffle of all raw encounter ids that the
    existence check costs.
    """

    def __init__(self, spark: SparkSession, path: str, staging: str | None = None):
        self.raw = load_raw_tables(spark, path)
        self._published = tables.read_table_set(spark, staging, STAGING_NAMES) if staging else {}

    @cached_property
    def patients(self) -> DataFrame:
        if self._published:
            return self._published["stg_patients"]
        return st.stg_patients(self.raw.patients)

    @cached_property
    def encounters(self) -> DataFrame:
        if self._published:
            return self._published["stg_encounters"]
        return st.stg_encounters(self.raw.encounters, self.raw.patients)

    @cached_property
    def billing(self) -> DataFrame:
        if self._published:
            return self._published["stg_billing"]
        return st.stg_billing(self.raw.billing, self.raw.encounters)

    @cached_property
    def visit_bills(self) -> DataFrame:
        return self.billing if self._published else st.valid_bills(self.raw.billing)


# Staging ----------------------------------------------------------------------

def _publish(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Publish ``df`` as table ``name`` under ``out`` (a new run folder by default), read back."""
    out = out or run_folder(spark, name)
    tables.write_table(df, out, name)
    return tables.read_table(spark, out, name)


def stg_patients(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the staged patients table and return it."""
    return _publish(spark, Staged(spark, path).patients, "stg_patients", out)


def stg_encounters(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the staged encounters table and return it."""
    return _publish(spark, Staged(spark, path).encounters, "stg_encounters", out)


def stg_billing(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the staged billing table and return it."""
    return _publish(spark, Staged(spark, path).billing, "stg_billing", out)


def staging_row_counts(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return st.staging_row_counts(s.patients, s.encounters, s.billing)


def encounter_quarantine(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the encounter quarantine table and return it; raw tables are only read."""
    raw = load_raw_tables(spark, path)
    return _publish(spark, qt.encounter_quarantine(raw.encounters, raw.patients),
                    "encounter_quarantine", out)


def billing_quarantine(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the bill quarantine table and return it; raw tables are only read."""
    raw = load_raw_tables(spark, path)
    return _publish(spark, qt.billing_quarantine(raw.billing, raw.encounters),
                    "billing_quarantine", out)


def staging_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    s = Staged(spark, path)
    return qt.staging_reconciliation(s.raw.patients, s.raw.encounters, s.raw.billing)


# Audits -----------------------------------------------------------------------

def dq_missing_provider(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_missing_provider(load_raw_tables(spark, path).encounters)


def dq_visit_before_intake(spark: SparkSession, path: str) -> DataFrame:
    raw = load_raw_tables(spark, path)
    return q.dq_visit_before_intake(raw.patients, raw.encounters)


def dq_duplicate_encounters(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_duplicate_encounters(load_raw_tables(spark, path).encounters)


def dq_overpayments(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_overpayments(load_raw_tables(spark, path).billing)


def dq_orphan_billing(spark: SparkSession, path: str) -> DataFrame:
    raw = load_raw_tables(spark, path)
    return q.dq_orphan_billing(raw.billing, raw.encounters)


def dq_city_raw(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_city_raw(load_raw_tables(spark, path).patients)


def dq_city_standardized(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_city_standardized(load_raw_tables(spark, path).patients)


def dq_city_collated(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_city_collated(load_raw_tables(spark, path).patients)


def dq_payer_mismatch(spark: SparkSession, path: str) -> DataFrame:
    raw = load_raw_tables(spark, path)
    return q.dq_payer_mismatch(raw.billing, raw.encounters, raw.patients)


def city_spelling_map(spark: SparkSession, path: str) -> DataFrame:
    return q.city_spelling_map(load_raw_tables(spark, path).patients)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    raw = load_raw_tables(spark, path)
    return q.check_constraints(raw.patients, raw.providers, raw.encounters, raw.diagnoses,
                               raw.billing)


def quality_audit(spark: SparkSession, path: str) -> DataFrame:
    raw = load_raw_tables(spark, path)
    return q.quality_audit(raw.patients, raw.encounters, raw.billing).summary


# Revenue reports --------------------------------------------------------------

def yearly_performance(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.yearly_performance(s.encounters, s.visit_bills)


def revenue_by_payer_year(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.revenue_by_payer_year(s.encounters, s.visit_bills)


def revenue_per_visit_by_payer_year(spark: SparkSession, path: str,
                                    staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.revenue_per_visit_by_payer_year(s.encounters, s.visit_bills)


def revenue_yoy_change(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.revenue_yoy_change(s.encounters, s.visit_bills)


def payer_revenue_yoy(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.payer_revenue_yoy(s.encounters, s.visit_bills)


def monthly_running_revenue(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                            staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.monthly_running_revenue(s.encounters, s.visit_bills, year)


def monthly_revenue_change(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                           staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.monthly_revenue_change(s.encounters, s.visit_bills, year)


def monthly_revenue_all_years(spark: SparkSession, path: str,
                              staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.monthly_revenue_all_years(s.encounters, s.visit_bills)


def monthly_kpis(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.monthly_kpis(s.encounters, s.visit_bills)


def revenue_by_city(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.revenue_by_city(s.patients, s.encounters, s.visit_bills)


def revenue_by_diagnosis(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.revenue_by_diagnosis(s.raw.diagnoses, s.encounters, s.visit_bills)


# Provider reports -------------------------------------------------------------

def provider_scorecard(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                       staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pv.provider_scorecard(s.raw.providers, s.encounters, s.visit_bills, year)


def provider_scorecard_all_years(spark: SparkSession, path: str,
                                 staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pv.provider_scorecard_all_years(s.raw.providers, s.encounters, s.visit_bills)


def provider_revenue_share(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                           staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pv.provider_revenue_share(s.raw.providers, s.encounters, s.visit_bills, year)


def provider_cadence(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                     staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pv.provider_cadence(s.raw.providers, s.encounters, year)


def provider_cadence_all_years(spark: SparkSession, path: str,
                               staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pv.provider_cadence_all_years(s.raw.providers, s.encounters)


# Patient reports --------------------------------------------------------------

def patient_retention(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.patient_retention(s.patients, s.encounters)


def retention_cohort_matrix(spark: SparkSession, path: str,
                            staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.retention_cohort_matrix(s.patients, s.encounters)


def top_patients(spark: SparkSession, path: str, k: int = DEFAULT_TOP_K,
                 staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.top_patients(s.patients, s.encounters, s.visit_bills, k)


def no_show_by_referral(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.no_show_by_referral(s.patients, s.encounters)


def no_show_by_payer(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.no_show_by_payer(s.patients, s.encounters)


def discharge_breakdown(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    return pt.discharge_breakdown(Staged(spark, path, staging).patients)


def discharge_share_of_discharged(spark: SparkSession, path: str,
                                  staging: str | None = None) -> DataFrame:
    return pt.discharge_share_of_discharged(Staged(spark, path, staging).patients)


def city_payer_mix(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    return pt.city_payer_mix(Staged(spark, path, staging).patients)


def patient_risk(spark: SparkSession, path: str, as_of: _dt.date = DEFAULT_AS_OF,
                 staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.patient_risk(s.patients, s.encounters, as_of)


def risk_tier_counts(spark: SparkSession, path: str, as_of: _dt.date = DEFAULT_AS_OF,
                     staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.risk_tier_counts(s.patients, s.encounters, as_of)


def high_utilizers(spark: SparkSession, path: str, k: float = DEFAULT_UTILIZER_K,
                   staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.high_utilizers(s.patients, s.encounters, s.raw.diagnoses, k)


def high_utilizer_payer_mix(spark: SparkSession, path: str,
                            k: float = DEFAULT_UTILIZER_K, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.high_utilizer_payer_mix(s.patients, s.encounters, s.raw.diagnoses, k)


def patient_summary(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pt.patient_summary(s.patients, s.encounters, s.visit_bills, s.raw.diagnoses)


# Approximate dashboard counts -------------------------------------------------

def approx_patients_by_city(spark: SparkSession, path: str,
                            staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return approx.approx_patients_by_city(s.patients, s.encounters, s.visit_bills)


def approx_patients_by_referral(spark: SparkSession, path: str,
                                staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return approx.approx_patients_by_referral(s.patients, s.encounters)


def approx_patients_by_diagnosis(spark: SparkSession, path: str,
                                 staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return approx.approx_patients_by_diagnosis(s.raw.diagnoses, s.encounters, s.visit_bills)


def approx_monthly_active_patients(spark: SparkSession, path: str,
                                   staging: str | None = None) -> DataFrame:
    return approx.approx_monthly_active_patients(Staged(spark, path, staging).encounters)


# Further clinic reports --------------------------------------------------------

def payer_denial_rate(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.payer_denial_rate(s.encounters, s.visit_bills)


def provider_monthly_minutes(spark: SparkSession, path: str,
                             staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return pv.provider_monthly_minutes(s.raw.providers, s.encounters)


def dq_visit_after_discharge(spark: SparkSession, path: str) -> DataFrame:
    raw = load_raw_tables(spark, path)
    return q.dq_visit_after_discharge(raw.patients, raw.encounters)


def duration_outliers_by_visit_type(spark: SparkSession, path: str, factor: float = 2.0,
                                    staging: str | None = None) -> DataFrame:
    return pv.duration_outliers_by_visit_type(Staged(spark, path, staging).encounters, factor)


def charge_capture_audit(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return charges.charge_capture_audit(s.encounters, s.raw.encounters, s.raw.billing)


def revenue_change_drivers(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return rv.revenue_change_drivers(s.encounters, s.visit_bills)


def provider_capacity_utilization(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return capacity.provider_capacity_utilization(s.raw.providers, s.encounters, s.raw.provider_schedules)


def provider_adjusted_performance(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    s = Staged(spark, path, staging)
    return casemix.provider_adjusted_performance(s.raw.providers, s.patients, s.encounters, s.visit_bills)


def discharge_incidence(spark: SparkSession, path: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return outcomes.discharge_incidence(load_raw_tables(spark, path).patients, as_of)


def data_dictionary(spark: SparkSession, path: str, staging: str | None = None) -> DataFrame:
    """Every column of the raw and the staged tables, described from their rows.

    Without ``staging`` the staged tables are written first, since each of their columns is read by itself.
    """
    s = Staged(spark, path, staging)
    if not staging:
        staging = run_folder(spark, "described-staging")
        tables.write_table_set(
            {"stg_patients": s.patients, "stg_encounters": s.encounters, "stg_billing": s.billing}, staging)
        s = Staged(spark, path, staging)
    raw = {name: getattr(s.raw, name) for name in (*TABLE_NAMES, "provider_schedules")}
    return dictionary.data_dictionary(
        raw | {"stg_patients": s.patients, "stg_encounters": s.encounters, "stg_billing": s.billing})


def revenue_completion_estimate(spark: SparkSession, path: str,
                                as_of: _dt.datetime = DEFAULT_RECORDED_BY) -> DataFrame:
    """Stages only what was recorded before ``as_of`` and estimates from that."""
    raw = load_raw_tables(spark, path)
    on_record = F.col("recorded_at") < F.lit(as_of)
    encounters, bills = raw.encounters.filter(on_record), raw.billing.filter(on_record)
    visits = st.stg_encounters(encounters, raw.patients)
    recorded = encounters.groupBy("encounter_id").agg(F.min("recorded_at").alias("_visit_known"))
    billed = (bills.filter(st.amount_valid())
              .select("encounter_id", "amount_paid", F.col("recorded_at").alias("_bill_known"))
              .join(visits.select("encounter_id", "visit_date"), "encounter_id").join(recorded, "encounter_id")
              .select("visit_date", "amount_paid", F.greatest("_visit_known", "_bill_known").alias("known_at")))
    return completion.revenue_completion_estimate(billed, visits, as_of)
