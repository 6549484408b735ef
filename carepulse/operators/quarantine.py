"""Quarantine of raw rows that staging rejects, and the raw-to-staged reconciliation.

Every raw row is either kept by staging or set aside here with the first
reason that applies, so kept plus quarantined rows give back the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.staging import (
    amount_valid,
    code_valid,
    has_provider,
    on_or_after_intake,
    standardize_code,
)
from carepulse.sources.schemas import BILLING, ENCOUNTERS, VISIT_KEY

ENCOUNTER_REASONS = ["missing_provider", "unknown_patient", "before_intake", "duplicate"]
BILLING_REASONS = ["amount_invalid", "orphan"]


def encounter_outcomes(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct raw encounter rows with their copy count and staging outcome.

    Identical copies are first collapsed into one row with a copy count, so a
    record delivered many times costs one row through the joins.  ``_reason``
    is the first failed rule, or NULL for rows that pass them all;
    ``_rejected_copies`` is how many of the row's copies staging rejects
    (all of them for a failed rule or a higher id; all but one for the row
    staging keeps).  The lowest id of each visit comes from an aggregate
    joined back on the visit key, which adaptive execution can split when one
    key is hot.
    """
    cols = [f.name for f in ENCOUNTERS.fields]
    distinct_rows = encounters.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    intake = patients.select("patient_id", "intake_date", F.lit(True).alias("_known"))
    labelled = (distinct_rows.join(intake, "patient_id", "left")
                .withColumn("_reason",
                            F.when(~has_provider(), F.lit("missing_provider"))
                            .when(F.col("_known").isNull(), F.lit("unknown_patient"))
                            .when(~on_or_after_intake(), F.lit("before_intake"))))
    lowest = (labelled.filter(F.col("_reason").isNull())
              .groupBy(*VISIT_KEY).agg(F.min("encounter_id").alias("_lowest")))
    return (labelled.join(lowest, VISIT_KEY, "left")
            .withColumn("_reason", F.coalesce(
                F.col("_reason"),
                F.when(F.col("encounter_id") != F.col("_lowest"), F.lit("duplicate"))))
            .withColumn("_rejected_copies",
                        F.when(F.col("_reason").isNotNull(), F.col("_copies"))
                        .otherwise(F.col("_copies") - 1))
            .select(*cols, "_reason", "_copies", "_rejected_copies"))


def encounter_quarantine(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Each raw encounter row not kept by staging, with its reject reason.

    Every copy of a rejected row is written out, and every copy but one of a
    kept row (as 'duplicate'), so kept plus quarantined rows give back the raw
    rows exactly.
    """
    cols = [f.name for f in ENCOUNTERS.fields]
    rejected = encounter_outcomes(encounters, patients).filter(F.col("_rejected_copies") > 0)
    return (rejected
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rejected_copies"))))
            .select(*cols, F.coalesce(F.col("_reason"), F.lit("duplicate"))
                    .alias("reject_reason")))


def bill_outcomes(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each raw bill with its staging outcome: 'kept', 'amount_invalid' or 'orphan'."""
    known = (encounters.select("encounter_id").distinct()
             .withColumn("_known", F.lit(True)))
    return (billing.join(known, "encounter_id", "left")
            .withColumn("outcome",
                        F.when(~amount_valid(), F.lit("amount_invalid"))
                        .when(F.col("_known").isNull(), F.lit("orphan"))
                        .otherwise(F.lit("kept")))
            .drop("_known"))


def billing_quarantine(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each raw bill not kept by staging, with the first reason that applies."""
    cols = [f.name for f in BILLING.fields]
    return (bill_outcomes(billing, encounters).filter(F.col("outcome") != "kept")
            .select(*cols, F.col("outcome").alias("reject_reason")))


def diagnosis_quarantine(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Each raw diagnosis row of an unknown patient or without a valid code, with the first reason that applies.

    Repeats of a row that staging keeps are not rejects: staging holds what they say.
    """
    known = patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    return (diagnoses.withColumn("_code", standardize_code()).join(known, "patient_id", "left")
            .withColumn("reject_reason", F.when(F.col("_known").isNull(), F.lit("unknown_patient"))
                        .when(~code_valid("_code"), F.lit("invalid_code")))
            .filter("reject_reason is not null").select(*diagnoses.columns, "reject_reason"))


def staging_reconciliation(patients: DataFrame, encounters: DataFrame,
                           billing: DataFrame) -> DataFrame:
    """Raw rows per staging table and outcome: 'kept' or a reject reason.

    One labelling pass per table, using the same rules as staging, yields
    every outcome count, so the kept counts equal the staging tables' sizes
    and all counts of a table sum to its raw row count.
    """
    kept_patients = patients.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("stg_patients").alias("table_name"), F.lit("kept").alias("outcome"), "row_count")
    per_row = encounter_outcomes(encounters, patients).select(
        F.explode(F.array(
            F.struct(F.coalesce("_reason", F.lit("kept")).alias("outcome"),
                     F.when(F.col("_reason").isNotNull(), F.col("_copies"))
                     .otherwise(F.lit(1)).alias("n")),
            F.struct(F.lit("duplicate").alias("outcome"),
                     F.when(F.col("_reason").isNull(), F.col("_copies") - 1)
                     .otherwise(F.lit(0)).alias("n")))).alias("o"))
    enc = (per_row.groupBy(F.col("o.outcome").alias("outcome"))
           .agg(F.sum("o.n").alias("row_count"))
           .select(F.lit("stg_encounters").alias("table_name"), "outcome", "row_count"))
    bills = (bill_outcomes(billing, encounters).groupBy("outcome")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit("stg_billing").alias("table_name"), "outcome", "row_count"))
    return kept_patients.unionByName(enc).unionByName(bills).filter(F.col("row_count") > 0)
