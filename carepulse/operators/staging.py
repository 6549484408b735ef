"""The cleaned staging layer, built from raw tables only.

* ``stg_patients`` keeps every patient and standardizes the city spelling.
* ``stg_encounters`` drops visits without a provider, of unknown patients,
  dated before intake, and duplicates of a visit (same patient, provider and
  date), keeping the lowest encounter id of each visit.
* ``stg_billing`` drops bills paid more than billed (or with a NULL amount)
  and bills whose encounter id is absent from the **raw** encounters.
* ``stg_diagnoses`` writes each code in one way and keeps it once per known patient.

Each rule is a predicate defined once and shared with the quarantine jobs, so
kept rows plus rejected rows always give back the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.expressions import standardize_city
from carepulse.sources.schemas import (
    STG_BILLING_COLUMNS,
    STG_ENCOUNTERS_COLUMNS,
    STG_PATIENTS_COLUMNS,
    VISIT_KEY,
)


def stg_patients(patients: DataFrame) -> DataFrame:
    """Every raw patient, city standardized, other columns unchanged."""
    return patients.select(
        *[standardize_city("city").alias("city") if c == "city" else F.col(c)
          for c in STG_PATIENTS_COLUMNS]
    )


def has_provider() -> Column:
    """The encounter names a provider."""
    return F.col("provider_id").isNotNull()


def on_or_after_intake() -> Column:
    """The visit is on or after the patient's intake date; a NULL on either side fails."""
    return F.coalesce(F.col("visit_date") >= F.col("intake_date"), F.lit(False))


def amount_valid(bill_alias: str | None = None) -> Column:
    """Paid does not exceed billed; a NULL on either side fails."""
    p = f"{bill_alias}." if bill_alias else ""
    return F.coalesce(F.col(f"{p}amount_paid") <= F.col(f"{p}amount_billed"), F.lit(False))


def lowest_id_per_visit(encounters: DataFrame) -> DataFrame:
    """One row per visit key: the row with the lowest encounter id.

    Rows sharing an encounter id are identical copies, so any one of them is
    the answer.  ``row_number() == 1`` is planned with a partial group limit
    before the shuffle, so each task forwards at most one row per visit key
    even when one key holds a large share of the rows.
    """
    w = Window.partitionBy(*VISIT_KEY).orderBy(F.col("encounter_id"))
    return (encounters.withColumn("_visit_rank", F.row_number().over(w))
            .filter(F.col("_visit_rank") == 1).drop("_visit_rank"))


def stg_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Raw encounters that have a provider, a known patient, a date on or after intake,
    and the lowest id of their visit key.

    The intake and patient checks depend only on the visit key, so removing
    duplicates before the patient join yields the same rows while the join
    sees one row per visit.
    """
    with_provider = encounters.filter(has_provider())
    first_of_visit = lowest_id_per_visit(with_provider)
    intake = patients.select("patient_id", "intake_date")
    return (first_of_visit.join(intake, "patient_id", "inner")
            .filter(on_or_after_intake())
            .select(*STG_ENCOUNTERS_COLUMNS))


def valid_bills(billing: DataFrame) -> DataFrame:
    """Bills whose paid amount does not exceed the billed amount, staged columns only."""
    return billing.filter(amount_valid()).select(*STG_BILLING_COLUMNS)


def stg_billing(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Bills with valid amounts whose encounter id appears in the raw encounters."""
    known = encounters.select("encounter_id")
    return (billing.filter(amount_valid())
            .join(known, "encounter_id", "left_semi")
            .select(*STG_BILLING_COLUMNS))


def standardize_code(code: str = "icd_code") -> Column:
    """A diagnosis code without white space, a-z in upper case, with its dot after the third character."""
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.regexp_replace(code, r"\p{IsWhite_Space}+", ""), lower, upper)
    return F.when(plain.contains("."), plain).otherwise(F.regexp_replace(plain, r"^(.{3})(.+)$", "$1.$2"))


def code_valid(standard_code: str) -> Column:
    """A letter, a digit, a letter or digit, then nothing or a dot and up to four letters or digits."""
    return F.coalesce(F.col(standard_code).rlike(r"^[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?$"), F.lit(False))


def stg_diagnoses(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Each valid code of each known patient once, in its standard spelling."""
    codes = diagnoses.select("patient_id", standardize_code().alias("icd_code"))
    return (codes.filter(code_valid("icd_code")).distinct()
            .join(patients.select("patient_id"), "patient_id", "left_semi"))


def stage_all(patients: DataFrame, encounters: DataFrame,
              billing: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three staging tables, each from raw inputs only."""
    return (stg_patients(patients), stg_encounters(encounters, patients),
            stg_billing(billing, encounters))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named DataFrame, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_row_counts(s_patients: DataFrame, s_encounters: DataFrame,
                       s_billing: DataFrame) -> DataFrame:
    """One labelled row count per staging table."""
    return row_counts({"stg_patients": s_patients, "stg_encounters": s_encounters,
                       "stg_billing": s_billing})
