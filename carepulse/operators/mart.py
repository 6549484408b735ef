"""Star schema for the leadership dashboard: visit facts and their dimensions.

Facts hold one row for each staged visit and bill, and one for a visit without
bills.  ``visit_count`` is 1 on just one row of each visit, so visits can be summed
like money.  Every key of the facts is found in its dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.schemas import PROVIDERS, STG_ENCOUNTERS_COLUMNS


def visit_facts(encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Staged visits with their staged bills, if any."""
    bills = billing.withColumnRenamed("insurance_type", "payer")
    first = F.row_number().over(Window.partitionBy("encounter_id").orderBy("billing_id")) == 1
    return encounters.join(bills, "encounter_id", "left").select(
        *STG_ENCOUNTERS_COLUMNS, "billing_id", "payer", "amount_billed", "amount_paid", "payment_status",
        F.when(first, 1).otherwise(0).alias("visit_count"))


def provider_dimension(providers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every provider, and a placeholder without details for each id that only visits name."""
    missing = encounters.select("provider_id").distinct().join(providers, "provider_id", "left_anti")
    known = providers.select(*PROVIDERS.names, F.lit(False).alias("is_placeholder"))
    return known.unionByName(missing.withColumn("is_placeholder", F.lit(True)), allowMissingColumns=True)


def date_dimension(encounters: DataFrame) -> DataFrame:
    """Every day from the first visit to the last."""
    span = encounters.agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last")).filter("first is not null")
    return span.select(F.explode(F.sequence("first", "last")).alias("visit_date")).select(
        "visit_date", F.year("visit_date").alias("year"), F.quarter("visit_date").alias("quarter"),
        F.month("visit_date").alias("month"), F.date_format("visit_date", "EEEE").alias("weekday"))


def patient_diagnoses(diagnoses: DataFrame, patients: DataFrame) -> DataFrame:
    """Each code of each patient once; codes of unknown patients are left out."""
    return diagnoses.filter("icd_code is not null").distinct().join(patients.select("patient_id"), "patient_id", "left_semi")
