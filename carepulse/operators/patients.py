"""Patient reports: retention, utilization, attendance, discharge and risk.

Visits are reduced to one row per patient before any join with the patient
table, so joins carry at most one row per patient whatever the visit volume.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.expressions import (
    full_name,
    is_no_show,
    percent,
    round_ratio,
    zero_money,
)
from carepulse.operators.revenue import billed_visits


def _share(df: DataFrame, count_col: str, out: str, partition: list[str] | None = None) -> DataFrame:
    """Add ``out`` = 100 × count / total of count within ``partition`` (all rows if None).

    Used on already-aggregated rows, whose number is bounded by the category
    domain, so the window is small.
    """
    w = Window.partitionBy(*(partition or []))
    return df.withColumn(out, percent(count_col, F.sum(count_col).over(w), 1))


def _visit_years(s_encounters: DataFrame) -> DataFrame:
    """(patient_id, first_year, years) with the distinct calendar years of the patient's visits.

    The set of years per patient is bounded by the calendar span of the data.
    Staged encounters only hold known patients, so no patient join is needed.
    """
    return (s_encounters.groupBy("patient_id")
            .agg(F.min(F.year("visit_date")).alias("first_year"),
                 F.collect_set(F.year("visit_date")).alias("years")))


def patient_retention(s_patients: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """New and returning active patients per calendar year and the returning share."""
    active = (_visit_years(s_encounters)
              .select("patient_id", "first_year", F.explode("years").alias("year")))
    return (active.groupBy("year")
            .agg(F.count_if(F.col("first_year") == F.col("year")).alias("new_patients"),
                 F.count_if(F.col("first_year") < F.col("year")).alias("returning_patients"),
                 F.count(F.lit(1)).alias("_active"))
            .select("year", "new_patients", "returning_patients",
                    percent("returning_patients", "_active", 1).alias("retention_rate"))
            .orderBy("year"))


def retention_cohort_matrix(s_patients: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """Of the patients first seen in each year, how many are active in each later year."""
    active = (_visit_years(s_encounters)
              .select(F.col("first_year").alias("cohort_year"),
                      F.explode("years").alias("active_year")))
    cells = active.groupBy("cohort_year", "active_year").agg(
        F.count(F.lit(1)).alias("active_patients"))
    w = Window.partitionBy("cohort_year")
    size = F.max(F.when(F.col("active_year") == F.col("cohort_year"),
                        F.col("active_patients"))).over(w)
    return (cells.withColumn("cohort_size", size)
            .select(F.col("cohort_year").cast("int"), F.col("active_year").cast("int"),
                    "cohort_size", "active_patients",
                    percent("active_patients", "cohort_size", 1).alias("pct_of_cohort"))
            .orderBy("cohort_year", "active_year"))


def _billed_per_patient(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    return (billed_visits(s_encounters, s_billing)
            .groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_paid").alias("_rev"),
                 F.count_if(is_no_show()).alias("_ns")))


def top_patients(s_patients: DataFrame, s_encounters: DataFrame, s_billing: DataFrame,
                 k: int = 10) -> DataFrame:
    """The k name-and-payer groups with the most billed visits across all years.

    Ties break by name, then payer, ascending by code point with NULLs last.
    """
    people = s_patients.select("patient_id", full_name().alias("patient_name"),
                               "insurance_type")
    return (_billed_per_patient(s_encounters, s_billing)
            .join(people, "patient_id")
            .groupBy("patient_name", "insurance_type")
            .agg(F.sum("_n").alias("total_encounters"),
                 F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"),
                 F.sum("_ns").alias("_no_shows"))
            .select("patient_name", "insurance_type", "total_encounters", "total_revenue",
                    percent("_no_shows", "total_encounters", 1).alias("no_show_rate"))
            .orderBy(F.desc("total_encounters"), F.asc_nulls_last("patient_name"),
                     F.asc_nulls_last("insurance_type"))
            .limit(k))


def _visits_per_patient(s_encounters: DataFrame) -> DataFrame:
    return (s_encounters.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("_visits"),
                 F.count_if(is_no_show()).alias("_no_shows"),
                 F.max("visit_date").alias("_last_visit")))


def _no_show_by(s_patients: DataFrame, s_encounters: DataFrame, attribute: str) -> DataFrame:
    return (_visits_per_patient(s_encounters)
            .join(s_patients.select("patient_id", attribute), "patient_id")
            .groupBy(attribute)
            .agg(F.sum("_no_shows").alias("_ns"), F.sum("_visits").alias("total_visits"),
                 F.count(F.lit(1)).alias("total_patients"))
            .withColumn("no_show_rate", percent("_ns", "total_visits", 1)))


def no_show_by_referral(s_patients: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """Visit-weighted no-show rate and visiting patients per referral source."""
    return (_no_show_by(s_patients, s_encounters, "referral_source")
            .select("referral_source", "no_show_rate", "total_patients")
            .orderBy(F.desc("no_show_rate"), "referral_source"))


def no_show_by_payer(s_patients: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """Visit-weighted no-show rate, visiting patients and visits per patient payer."""
    return (_no_show_by(s_patients, s_encounters, "insurance_type")
            .select("insurance_type", "no_show_rate", "total_patients", "total_visits")
            .orderBy(F.desc("no_show_rate"), "insurance_type"))


def discharge_breakdown(s_patients: DataFrame) -> DataFrame:
    """Patients per discharge reason, NULL shown as 'Still Active', as a share of all patients."""
    counts = (s_patients.groupBy("discharge_reason")
              .agg(F.count(F.lit(1)).alias("patient_count")))
    return (_share(counts, "patient_count", "pct_of_total")
            .select(F.coalesce("discharge_reason", F.lit("Still Active"))
                    .alias("discharge_status"), "patient_count", "pct_of_total")
            .orderBy(F.desc("patient_count"), "discharge_status"))


def discharge_share_of_discharged(s_patients: DataFrame) -> DataFrame:
    """Share of each discharge reason among patients that have one."""
    counts = (s_patients.filter(F.col("discharge_reason").isNotNull())
              .groupBy("discharge_reason")
              .agg(F.count(F.lit(1)).alias("patient_count")))
    return (_share(counts, "patient_count", "pct_of_discharged")
            .orderBy(F.desc("patient_count"), "discharge_reason"))


def city_payer_mix(s_patients: DataFrame) -> DataFrame:
    """Registered patients per standardized city and payer, as a share of the city."""
    counts = (s_patients.groupBy("city", "insurance_type")
              .agg(F.count(F.lit(1)).alias("patient_count")))
    return (_share(counts, "patient_count", "pct_of_city", ["city"])
            .orderBy("city", F.desc("patient_count"), "insurance_type"))


RISK_ORDER = ["High Risk", "Medium Risk", "Low Risk"]


def patient_risk(s_patients: DataFrame, s_encounters: DataFrame,
                 as_of: _dt.date | str | None = None,
                 high: tuple[float, int] = (30, 500),
                 medium: tuple[float, int] = (15, 300)) -> DataFrame:
    """Risk tier per visiting patient from the rounded no-show rate and days since last visit.

    ``as_of`` defaults to today's date; pass a fixed date for reproducible
    results.  Comparisons are strict.
    """
    clock = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    people = s_patients.select("patient_id", full_name().alias("patient_name"),
                               "insurance_type")
    scored = (_visits_per_patient(s_encounters)
              .join(people, "patient_id")
              .select("patient_id", "patient_name", "insurance_type",
                      F.col("_visits").alias("total_encounters"),
                      F.datediff(clock, "_last_visit").alias("days_since_last_visit"),
                      percent("_no_shows", "_visits", 1).alias("no_show_rate")))
    rate, days = F.col("no_show_rate"), F.col("days_since_last_visit")
    tier = (F.when((rate > high[0]) | (days > high[1]), F.lit("High Risk"))
            .when((rate > medium[0]) | (days > medium[1]), F.lit("Medium Risk"))
            .otherwise(F.lit("Low Risk")))
    rank = (F.when(F.col("risk_classification") == "High Risk", 1)
            .when(F.col("risk_classification") == "Medium Risk", 2).otherwise(3))
    return (scored.withColumn("risk_classification", tier)
            .orderBy(rank, F.desc("days_since_last_visit"), "patient_id"))


def risk_tier_counts(s_patients: DataFrame, s_encounters: DataFrame,
                     as_of: _dt.date | str | None = None,
                     high: tuple[float, int] = (30, 500),
                     medium: tuple[float, int] = (15, 300)) -> DataFrame:
    """Visiting patients per risk tier and their share of all visiting patients."""
    risk = patient_risk(s_patients, s_encounters, as_of, high, medium)
    counts = risk.groupBy("risk_classification").agg(
        F.count(F.lit(1)).alias("patient_count"))
    rank = (F.when(F.col("risk_classification") == "High Risk", 1)
            .when(F.col("risk_classification") == "Medium Risk", 2).otherwise(3))
    return _share(counts, "patient_count", "pct_of_patients").orderBy(rank)


def high_utilizers(s_patients: DataFrame, s_encounters: DataFrame, diagnoses: DataFrame,
                   k: float = 1.5) -> DataFrame:
    """Patients whose visit count exceeds mean + k population standard deviations.

    The mean and deviation are taken over all visiting patients, before the
    diagnosis join; they come from one scalar subquery, so the statistics are
    computed once and no rows are paired.  Kept patients need
    at least one diagnosis row; their primary diagnosis is the smallest code.
    """
    counts = (s_encounters.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_encounters")))
    stats = counts.agg(F.sum("total_encounters").alias("s"), F.count(F.lit(1)).alias("n"),
                       F.stddev_pop(F.col("total_encounters").cast("double")).alias("sd"))
    figures = stats.select(F.struct(
        round_ratio("s", "n", 1).alias("mean"),
        (F.col("s").cast("double") / F.col("n") + F.lit(float(k)) * F.col("sd")).alias("threshold"))).scalar()
    mean_exact, threshold = figures["mean"], figures["threshold"]
    people = s_patients.select("patient_id", full_name().alias("patient_name"),
                               "insurance_type")
    outliers = counts.filter(F.col("total_encounters") > threshold)
    return (outliers.join(diagnoses.select("patient_id", "icd_code"), "patient_id")
            .join(people, "patient_id")
            .groupBy("patient_name", "insurance_type", "total_encounters")
            .agg(F.min("icd_code").alias("primary_diagnosis"))
            .select("patient_name", "insurance_type", "total_encounters", "primary_diagnosis",
                    mean_exact.alias("clinic_avg"),
                    F.round(threshold, 1).alias("high_utilizer_threshold"))
            .orderBy(F.desc("total_encounters"), F.asc_nulls_last("patient_name"),
                     F.asc_nulls_last("insurance_type")))


def high_utilizer_payer_mix(s_patients: DataFrame, s_encounters: DataFrame,
                            diagnoses: DataFrame, k: float = 1.5) -> DataFrame:
    """Payer mix of the high-utilizer rows."""
    rows = high_utilizers(s_patients, s_encounters, diagnoses, k)
    counts = rows.groupBy("insurance_type").agg(F.count(F.lit(1)).alias("utilizer_rows"))
    return (_share(counts, "utilizer_rows", "pct_of_utilizers")
            .orderBy(F.desc("utilizer_rows"), "insurance_type"))


def patient_summary(s_patients: DataFrame, s_encounters: DataFrame, s_billing: DataFrame,
                    diagnoses: DataFrame) -> DataFrame:
    """One row per staged patient: visit span, attendance, billed revenue, diagnosis count.

    Bills are reduced to one row per encounter and joined onto the staged
    encounters once, so visit and billing figures come from a single pass
    over the encounters.
    """
    per_encounter = (s_billing.groupBy("encounter_id")
                     .agg(F.count(F.lit(1)).alias("_bills"), F.sum("amount_paid").alias("_rev")))
    visits = (s_encounters.join(per_encounter, "encounter_id", "left")
              .groupBy("patient_id")
              .agg(F.min("visit_date").alias("first_visit"),
                   F.max("visit_date").alias("last_visit"),
                   F.count(F.lit(1)).alias("total_encounters"),
                   F.count_if(is_no_show()).alias("no_shows"),
                   F.sum("_bills").alias("billed_visits"),
                   F.sum("_rev").cast("decimal(20,2)").alias("total_revenue")))
    codes = (diagnoses.groupBy("patient_id")
             .agg(F.countDistinct("icd_code").alias("diagnosis_codes")))
    base = s_patients.select("patient_id", full_name().alias("patient_name"),
                             "insurance_type", "city")
    return (base.join(visits, "patient_id", "left")
            .join(codes, "patient_id", "left")
            .select("patient_id", "patient_name", "insurance_type", "city",
                    "first_visit", "last_visit",
                    F.coalesce("total_encounters", F.lit(0)).cast("long").alias("total_encounters"),
                    F.coalesce("no_shows", F.lit(0)).cast("long").alias("no_shows"),
                    F.coalesce("billed_visits", F.lit(0)).cast("long").alias("billed_visits"),
                    F.coalesce("total_revenue", zero_money()).alias("total_revenue"),
                    F.coalesce("diagnosis_codes", F.lit(0)).cast("long").alias("diagnosis_codes")))
