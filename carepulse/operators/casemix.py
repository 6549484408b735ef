"""Provider performance measured against what their caseload leads one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.expressions import full_name, is_no_show
from carepulse.operators.revenue import billed_visits

CASE = ["year", "bill_insurance_type", "visit_type", "referral_source"]


def provider_adjusted_performance(providers: DataFrame, patients: DataFrame, s_encounters: DataFrame,
                                  s_billing: DataFrame) -> DataFrame:
    """No-shows and revenue per provider and year beside their expected values.

    Visits of one year, payer, visit type and referral source form a case group,
    NULL being a value.  A provider is expected to do as the clinic does in each
    group, so a year's expected values add up to its actual totals.  Billed visits
    are reduced to one row per provider and group, and everything else is derived
    from those rows.
    """
    cells = (billed_visits(s_encounters, s_billing)
             .join(patients.select("patient_id", "referral_source"), "patient_id")
             .groupBy("provider_id", F.year("visit_date").alias("year"), *CASE[1:])
             .agg(F.count(F.lit(1)).alias("_visits"), F.count_if(is_no_show()).alias("_no_shows"),
                  F.sum("amount_paid").cast("decimal(20,2)").alias("_revenue")))
    usual = cells.groupBy(*[F.col(c).alias(f"_{c}") for c in CASE]).agg(
        (F.sum("_no_shows") / F.sum("_visits")).alias("_no_show_share"),
        (F.sum("_revenue").cast("double") / F.sum("_visits")).alias("_mean_paid"))
    same_case = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CASE]
    measured = cells.join(usual, same_case).groupBy("year", "provider_id").agg(
        F.sum("_visits").alias("billed_visits"),
        F.sum("_no_shows").alias("no_shows"),
        F.sum(F.col("_visits") * F.col("_no_show_share")).alias("expected_no_shows"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum(F.col("_visits") * F.col("_mean_paid")).alias("expected_revenue"))
    ratio = lambda actual, expected: F.when(F.col(expected) != 0, F.col(actual).cast("double") / F.col(expected))
    names = providers.select("provider_id", full_name().alias("provider_name"))
    return measured.join(names, "provider_id", "left").select(
        "year", "provider_id", "provider_name", "billed_visits", "no_shows", "expected_no_shows",
        ratio("no_shows", "expected_no_shows").alias("no_show_ratio"), "total_revenue", "expected_revenue",
        ratio("total_revenue", "expected_revenue").alias("revenue_ratio"))
