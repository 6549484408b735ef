"""Clinic data de-identified for analysis outside the care team.

Patients and visits get random codes that no value in the tables leads to.  The
crosswalk from ids to codes is a table of its own that stays inside the clinic;
the released tables are linked by the codes alone.  They hold no names, places,
original ids or dates finer than a year, and ages of 90 and more are all 90.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources import tables

OLDEST_AGE = 90


def extend_crosswalk(spark: SparkSession, ids: DataFrame, base: str, code: str) -> DataFrame:
    """The published crosswalk ``code`` under ``base``, after giving a random code to every new id.

    ``ids`` has one column.  Codes are drawn once and stored before anything
    uses them, so a task that runs again never gives an id a second code, and
    later releases keep the codes of earlier ones.
    """
    key = ids.columns[0]
    ids = ids.filter(F.col(key).isNotNull()).distinct()
    if tables.latest_version(spark, base, code):
        known = tables.read_table(spark, base, code)
        new = ids.join(known, key, "left_anti").withColumn(code, F.expr("uuid()"))
        tables.write_table(known.unionByName(new), base, code)
    else:
        tables.write_table(ids.withColumn(code, F.expr("uuid()")), base, code)
    return tables.read_table(spark, base, code)


def packed(code: str) -> Column:
    """The 16 bytes that a code spells, for joins: less than half as much to shuffle."""
    return F.unhex(F.replace(F.col(code), F.lit("-"), F.lit(""))).alias(code)


def spelled(code: str) -> Column:
    """The code as the crosswalk spells it."""
    return F.regexp_replace(F.lower(F.hex(code)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5").alias(code)


def completed_years(birth: str, date: str) -> Column:
    """Age on a date, 90 for all older; NULL without a birth date or before it.

    Who is born on 29 February turns a year older on 1 March in other years.
    """
    day = lambda c: 100 * F.month(c) + F.dayofmonth(c)
    years = F.year(date) - F.year(birth) - F.when(day(date) < day(birth), 1).otherwise(0)
    return F.when(F.col(birth) <= F.col(date), F.least(years, F.lit(OLDEST_AGE))).cast("int")


def released_tables(patients: DataFrame, providers: DataFrame, encounters: DataFrame, billing: DataFrame,
                    diagnoses: DataFrame, patient_codes: DataFrame, visit_codes: DataFrame) -> dict[str, DataFrame]:
    """The four released tables from staged ones, raw providers and diagnoses, and the crosswalks.

    Bills of visits that staging drops, and diagnoses of unknown patients, are
    not released.  Rows are put in the order of their codes, since that of the
    export would tell when they were recorded.
    """
    patient_codes = patient_codes.select("patient_id", packed("patient_code"))
    visit_codes = visit_codes.select("encounter_id", packed("visit_code"))
    paid = billing.groupBy("encounter_id").agg(F.sum("amount_paid").cast("decimal(20,2)").alias("amount_paid"))
    of_patient = patients.select("patient_id", "date_of_birth", "gender", "insurance_type", "referral_source")
    visits = (
        encounters.join(of_patient, "patient_id").join(patient_codes, "patient_id").join(visit_codes, "encounter_id")
        .join(providers.select("provider_id", F.col("role").alias("provider_role")), "provider_id", "left")
        .join(paid, "encounter_id", "left")
        .select("visit_code", "patient_code", F.year("visit_date").alias("visit_year"),
                completed_years("date_of_birth", "visit_date").alias("age_at_visit"), "gender", "insurance_type",
                "referral_source", "provider_role", "visit_type", "department", "duration_minutes", "show_status",
                "amount_paid"))
    released = {
        "patients": patients.join(patient_codes, "patient_id").select(
            "patient_code", "gender", "insurance_type", "referral_source", F.year("intake_date").alias("intake_year"),
            F.year("discharge_date").alias("discharge_year"), "discharge_reason"),
        "visits": visits,
        "bills": billing.join(visit_codes, "encounter_id").select(
            "visit_code", "insurance_type", "amount_billed", "amount_paid", "payment_status"),
        "diagnoses": diagnoses.join(patient_codes, "patient_id").select("patient_code", "icd_code"),
    }
    return {name: df.repartitionByRange(df.columns[0]).sortWithinPartitions(*df.columns).select(
        [spelled(c) if c in ("patient_code", "visit_code") else c for c in df.columns]) for name, df in released.items()}
