"""Charge capture: do the bills of each visit fit its attendance?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.expressions import is_no_show, zero_money
from carepulse.sources.schemas import VISIT_KEY


def charge_capture_audit(s_encounters: DataFrame, raw_encounters: DataFrame, billing: DataFrame) -> DataFrame:
    """Visits attended but not billed, billed repeatedly, or paid for although missed.

    A visit may have been recorded under several encounter ids, of which staging
    keeps one.  Bills on any of them count for the visit, each bill once.  They
    are summed per encounter id first, so a busy provider or day moves no more
    rows than others.
    """
    charges = billing.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum("amount_billed").alias("billed"), F.sum("amount_paid").alias("paid"))
    copies = raw_encounters.select(F.col("encounter_id").alias("copy_id"), *VISIT_KEY).distinct()
    of_visit = (
        copies.join(charges, F.col("copy_id") == F.col("encounter_id")).groupBy(*VISIT_KEY).agg(
            F.sum("bills").alias("bills"), F.sum("billed").alias("billed"), F.sum("paid").alias("paid")))
    amount = lambda c: F.coalesce(F.col(c).cast("decimal(20,2)"), zero_money())
    audited = s_encounters.join(of_visit, VISIT_KEY, "left").withColumns(
        {"bills": F.coalesce("bills", F.lit(0)), "amount_billed": amount("billed"), "amount_paid": amount("paid")})
    findings = F.array_compact(F.array(
        F.when((F.col("show_status") == "Show") & (F.col("bills") == 0), F.lit("not_billed")),
        F.when(F.col("bills") > 1, F.lit("billed_repeatedly")),
        F.when(is_no_show() & (F.col("amount_paid") > 0), F.lit("paid_without_attendance"))))
    return audited.withColumn("finding", F.explode(findings)).select(
        "encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "show_status", "finding",
        "bills", "amount_billed", "amount_paid")
