"""Data-quality audits of the raw tables.

Each audit returns the offending rows, groups or values and blocks nothing
downstream.  The rules are the same predicates the staging layer applies.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.expressions import full_name, standardize_city
from carepulse.operators.staging import has_provider
from carepulse.sources.schemas import PRIMARY_KEYS, VISIT_KEY


def dq_missing_provider(encounters: DataFrame) -> DataFrame:
    """Raw encounter rows without a provider, each delivered copy listed."""
    return (encounters.filter(~has_provider())
            .select("encounter_id", "patient_id", "visit_date", "visit_type"))


def dq_visit_before_intake(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Raw visits dated strictly before the patient's intake date."""
    people = patients.select("patient_id", full_name().alias("patient_name"), "intake_date")
    return (encounters.select("encounter_id", "patient_id", "visit_date")
            .join(people, "patient_id")
            .filter(F.col("visit_date") < F.col("intake_date"))
            .select("patient_name", "encounter_id", "visit_date", "intake_date"))


def dq_duplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Visit keys (patient, provider, date) held by more than one raw row; NULLs group together."""
    return (encounters.groupBy(*VISIT_KEY)
            .agg(F.count(F.lit(1)).alias("occurrence_count"))
            .filter(F.col("occurrence_count") > 1))


def dq_overpayments(billing: DataFrame) -> DataFrame:
    """Raw bills paid more than billed, with the exact excess."""
    return (billing.filter(F.col("amount_paid") > F.col("amount_billed"))
            .select("billing_id", "encounter_id", "insurance_type", "amount_billed",
                    "amount_paid",
                    (F.col("amount_paid") - F.col("amount_billed")).alias("overpayment_amount")))


def dq_orphan_billing(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Raw bills whose encounter id matches no raw encounter, NULL ids included."""
    return (billing.join(encounters.select("encounter_id"), "encounter_id", "left_anti")
            .select("billing_id", "encounter_id", "insurance_type", "amount_billed",
                    "amount_paid"))


def dq_city_raw(patients: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct raw city spellings, ascending.

    By default spellings compare exactly by code point.  With a Spark
    collation name such as ``"UTF8_LCASE"`` or ``"UNICODE_CI_AI"`` they compare
    as that collation does, and each class shows its smallest exact spelling.
    """
    if collation is None:
        return patients.select("city").distinct().orderBy("city")
    return (patients.groupBy(F.collate("city", collation).alias("_class"))
            .agg(F.min("city").alias("city"))
            .select("city").orderBy("city"))


def dq_city_standardized(patients: DataFrame) -> DataFrame:
    """Distinct city values after the staging standardization."""
    return (patients.select(standardize_city("city").alias("city_standardized"))
            .distinct().orderBy("city_standardized"))


def collation_key(city: str | None) -> str | None:
    """Case- and accent-insensitive comparison key: case folding, canonical
    decomposition, combining marks removed.  Spaces, tabs and no-break spaces
    are kept, so they still distinguish spellings."""
    if city is None:
        return None
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", city).casefold())
    return "".join(ch for ch in folded if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _collation_key_udf(cities: pd.Series) -> pd.Series:
    return cities.map(collation_key, na_action="ignore")


def dq_city_collated(patients: DataFrame) -> DataFrame:
    """Raw spellings grouped as a case- and accent-insensitive collation sees them.

    Rows are first reduced to distinct spellings with their counts, so the
    Python key function sees each spelling once per task, not once per row.
    """
    spellings = patients.groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn(
        "_key", F.when(F.col("city").isNotNull(), _collation_key_udf("city")))
    return (keyed.groupBy("_key")
            .agg(F.min("city").alias("city"), F.count(F.lit(1)).alias("spellings"),
                 F.sum("_n").alias("patient_count"))
            .select("city", "spellings", "patient_count")
            .orderBy("city"))


def city_spelling_map(patients: DataFrame) -> DataFrame:
    """Each non-NULL raw spelling with its standardized form, patient count and whether it
    is the canonical (most frequent, then smallest) spelling of its standardized city."""
    counts = (patients.filter(F.col("city").isNotNull())
              .groupBy(F.col("city").alias("city_raw"))
              .agg(F.count(F.lit(1)).alias("patient_count"))
              .withColumn("city_standardized", standardize_city("city_raw")))
    w = Window.partitionBy("city_standardized").orderBy(F.desc("patient_count"), "city_raw")
    return (counts
            .withColumn("changed", F.col("city_standardized") != F.col("city_raw"))
            .withColumn("canonical", F.row_number().over(w) == 1)
            .select("city_raw", "city_standardized", "patient_count", "changed", "canonical")
            .orderBy("city_standardized", "city_raw"))


def dq_payer_mismatch(billing: DataFrame, encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Bills whose payer differs from the linked patient's recorded payer.

    Encounters are reduced to one row per id first: repeated rows are
    identical copies and must link a bill once.
    """
    links = encounters.select("encounter_id", "patient_id").dropDuplicates(["encounter_id"])
    payer = patients.select("patient_id", F.col("insurance_type").alias("patient_insurance_type"))
    return (billing.filter(F.col("insurance_type").isNotNull())
            .select("billing_id", "encounter_id",
                    F.col("insurance_type").alias("bill_insurance_type"))
            .join(links, "encounter_id")
            .join(payer, "patient_id")
            .filter(F.col("patient_insurance_type").isNotNull()
                    & (F.col("bill_insurance_type") != F.col("patient_insurance_type")))
            .select("billing_id", "encounter_id", "patient_id", "bill_insurance_type",
                    "patient_insurance_type"))


def _key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows with a NULL key plus every row whose key value occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
        "violations")


def _orphan_patients(df: DataFrame, table: str, patients: DataFrame) -> DataFrame:
    """Rows with a non-NULL patient id that names no patient."""
    missing = (df.select("patient_id").filter(F.col("patient_id").isNotNull())
               .join(patients.select("patient_id"), "patient_id", "left_anti"))
    return missing.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("foreign_key_patient").alias("constraint_name"),
        "violations")


def check_constraints(patients: DataFrame, providers: DataFrame, encounters: DataFrame,
                      diagnoses: DataFrame, billing: DataFrame) -> DataFrame:
    """Violations of the four declared primary keys and two patient foreign keys."""
    tables = {"patients": patients, "providers": providers, "encounters": encounters,
              "billing": billing}
    parts = [_key_violations(tables[t], t, k) for t, k in PRIMARY_KEYS.items()]
    parts += [_orphan_patients(encounters, "encounters", patients),
              _orphan_patients(diagnoses, "diagnoses", patients)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def city_formatting_count(patients: DataFrame) -> DataFrame:
    """Patients rows whose non-NULL city is not the canonical spelling of its place."""
    return (city_spelling_map(patients)
            .agg(F.coalesce(F.sum(F.when(~F.col("canonical"), F.col("patient_count"))),
                            F.lit(0)).cast("long").alias("affected_count")))


@dataclass(frozen=True)
class AuditReport:
    """The audit summary with the detail rows behind each count."""
    summary: DataFrame
    missing_provider: DataFrame
    visit_before_intake: DataFrame
    duplicate_encounters: DataFrame
    overpayments: DataFrame
    orphan_billing: DataFrame
    city_raw: DataFrame
    city_standardized: DataFrame
    city_spellings: DataFrame


def quality_audit(patients: DataFrame, encounters: DataFrame, billing: DataFrame) -> AuditReport:
    """Run the six raw-data checks; the summary has one count per issue, zeros included."""
    details = {
        "missing_provider": dq_missing_provider(encounters),
        "visit_before_intake": dq_visit_before_intake(patients, encounters),
        "duplicate_encounter_groups": dq_duplicate_encounters(encounters),
        "overpayment": dq_overpayments(billing),
        "orphan_billing": dq_orphan_billing(billing, encounters),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("affected_count"))
             .select(F.lit(issue).alias("issue"), "affected_count")
             for issue, df in details.items()]
    parts.append(city_formatting_count(patients)
                 .select(F.lit("city_formatting").alias("issue"), "affected_count"))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return AuditReport(
        summary=summary,
        missing_provider=details["missing_provider"],
        visit_before_intake=details["visit_before_intake"],
        duplicate_encounters=details["duplicate_encounter_groups"],
        overpayments=details["overpayment"],
        orphan_billing=details["orphan_billing"],
        city_raw=dq_city_raw(patients),
        city_standardized=dq_city_standardized(patients),
        city_spellings=city_spelling_map(patients),
    )


def dq_visit_after_discharge(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Raw visits dated after the patient's discharge date, with the discharge reason."""
    people = patients.select("patient_id", full_name().alias("patient_name"),
                             "discharge_date", "discharge_reason")
    return (encounters.select("encounter_id", "patient_id", "visit_date")
            .join(people, "patient_id")
            .filter(F.col("visit_date") > F.col("discharge_date"))
            .select("patient_name", "encounter_id", "visit_date", "discharge_date",
                    "discharge_reason"))
