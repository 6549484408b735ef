"""Revenue reports over billed visits.

A **billed visit** is a pair of a staged encounter and a staged bill with the
same encounter id: a visit with two bills counts twice, a visit without a
staged bill is absent, and no-shows stay in at the amount paid on them.
Revenue is always the sum of ``amount_paid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.expressions import (
    cents,
    is_no_show,
    money_change_percent,
    money_per,
    percent,
    round_ratio,
    year_range,
    zero_money,
)


def billed_visits(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Staged encounters paired with their staged bills on encounter id.

    The bill's payer is kept as ``bill_insurance_type`` so that it is never
    confused with the patient's payer.
    """
    bills = s_billing.select(
        "encounter_id",
        "billing_id",
        F.col("insurance_type").alias("bill_insurance_type"),
        "amount_paid",
    )
    return s_encounters.join(bills, "encounter_id", "inner")


def _year(c: str = "visit_date"):
    return F.year(c).alias("year")


def _trend(change: str = "monthly_change"):
    return (F.when(F.col(change) > 0, F.lit("Increase"))
            .when(F.col(change) < 0, F.lit("Decrease"))
            .otherwise(F.lit("No Change")))


def yearly_performance(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Billed visits, revenue and mean payment (1 place) per calendar year."""
    return (billed_visits(s_encounters, s_billing)
            .groupBy(_year())
            .agg(F.count(F.lit(1)).alias("total_encounters"),
                 F.sum("amount_paid").alias("total_revenue"))
            .select("year", "total_encounters", "total_revenue",
                    money_per("total_revenue", "total_encounters", 1)
                    .alias("avg_revenue_per_encounter"))
            .orderBy("year"))


def revenue_by_payer_year(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Revenue per calendar year and the bill's payer (NULL its own group)."""
    return (billed_visits(s_encounters, s_billing)
            .groupBy(_year(), F.col("bill_insurance_type").alias("insurance_type"))
            .agg(F.sum("amount_paid").alias("total_revenue"))
            .orderBy("year", F.desc("total_revenue")))


def revenue_per_visit_by_payer_year(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Billed visits, revenue and revenue per visit (2 places) per year and bill payer."""
    return (billed_visits(s_encounters, s_billing)
            .groupBy(_year(), F.col("bill_insurance_type").alias("insurance_type"))
            .agg(F.count(F.lit(1)).alias("billed_visits"),
                 F.sum("amount_paid").alias("total_revenue"))
            .select("year", "insurance_type", "billed_visits", "total_revenue",
                    money_per("total_revenue", "billed_visits", 2).alias("revenue_per_visit"))
            .orderBy("year", "insurance_type"))


def _previous_year(value: str, partition: list[str] | None = None):
    """``value`` of the row for the immediately preceding calendar year, else NULL.

    Applied to yearly aggregates (one row per year and partition key), so the
    window is bounded by the calendar span.
    """
    w = Window.partitionBy(*(partition or [])).orderBy("year")
    return F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(value).over(w))


def revenue_yoy_change(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Yearly performance with percent changes against the immediately preceding year."""
    yearly = yearly_performance(s_encounters, s_billing).drop("avg_revenue_per_encounter")
    return (yearly
            .withColumn("_prev_n", _previous_year("total_encounters"))
            .withColumn("_prev_rev", _previous_year("total_revenue"))
            .select("year", "total_encounters", "total_revenue",
                    round_ratio((F.col("total_encounters") - F.col("_prev_n")) * 100,
                                "_prev_n", 1).alias("encounter_change_pct"),
                    money_change_percent("total_revenue", "_prev_rev", 1)
                    .alias("revenue_change_pct"))
            .orderBy("year"))


def payer_revenue_yoy(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Revenue per bill payer and year against the same payer's previous calendar year.

    A NULL payer is its own partition, so it is compared with the NULL payer.
    """
    cur = revenue_by_payer_year(s_encounters, s_billing)
    return (cur.withColumn("previous_revenue", _previous_year("total_revenue", ["insurance_type"]))
            .select("year", "insurance_type", "total_revenue", "previous_revenue",
                    (F.col("total_revenue") - F.col("previous_revenue")).alias("revenue_change"),
                    money_change_percent("total_revenue", "previous_revenue", 1)
                    .alias("revenue_change_pct"))
            .orderBy("year", "insurance_type"))


def monthly_revenue(billed: DataFrame) -> DataFrame:
    """(year, month, total_revenue) over billed visits; months without visits are absent."""
    return (billed.groupBy(_year(), F.month("visit_date").alias("month"))
            .agg(F.sum("amount_paid").alias("total_revenue")))


def monthly_revenue_all_years(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Monthly revenue with year-to-date total and change from the previous month present."""
    monthly = monthly_revenue(billed_visits(s_encounters, s_billing))
    by_year = Window.partitionBy("year").orderBy("month")
    running = by_year.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly
            .withColumn("running_total",
                        F.sum("total_revenue").over(running).cast("decimal(20,2)"))
            .withColumn("monthly_change",
                        F.col("total_revenue") - F.lag("total_revenue").over(by_year))
            .withColumn("trend", _trend())
            .select("year", "month", "total_revenue", "running_total", "monthly_change", "trend")
            .orderBy("year", "month"))


def _one_year_monthly(s_encounters: DataFrame, s_billing: DataFrame, year: int) -> DataFrame:
    in_year = s_encounters.filter(year_range("visit_date", year))
    return monthly_revenue(billed_visits(in_year, s_billing))


def monthly_running_revenue(s_encounters: DataFrame, s_billing: DataFrame,
                            year: int = 2023) -> DataFrame:
    """Monthly revenue and year-to-date running total for one calendar year."""
    w = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (_one_year_monthly(s_encounters, s_billing, year)
            .select("month", "total_revenue",
                    F.sum("total_revenue").over(w).cast("decimal(20,2)").alias("running_total"))
            .orderBy("month"))


def monthly_revenue_change(s_encounters: DataFrame, s_billing: DataFrame,
                           year: int = 2023) -> DataFrame:
    """Month-over-month change for one year, against the nearest earlier month present."""
    w = Window.orderBy("month")
    return (_one_year_monthly(s_encounters, s_billing, year)
            .withColumn("monthly_change",
                        F.col("total_revenue") - F.lag("total_revenue").over(w))
            .select("month", "total_revenue", "monthly_change", _trend().alias("trend"))
            .orderBy("month"))


def revenue_by_city(s_patients: DataFrame, s_encounters: DataFrame,
                    s_billing: DataFrame) -> DataFrame:
    """Billed patients, revenue and mean payment per standardized city.

    Visits are first reduced to one row per patient, so the join to patients
    carries one row per billed patient instead of one per visit.
    """
    per_patient = (billed_visits(s_encounters, s_billing)
                   .groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_paid").alias("_rev")))
    return (per_patient.join(s_patients.select("patient_id", "city"), "patient_id")
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("patient_count"),
                 F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"),
                 F.sum("_n").alias("_visits"))
            .select("city", "patient_count", "total_revenue",
                    money_per("total_revenue", "_visits", 1).alias("avg_revenue_per_encounter"))
            .orderBy(F.desc("avg_revenue_per_encounter"), "city"))


def revenue_by_diagnosis(diagnoses: DataFrame, s_encounters: DataFrame,
                         s_billing: DataFrame) -> DataFrame:
    """Each diagnosis code credited with all billed revenue of its patients.

    Revenue is summed per patient before the join, so the many-to-many link
    through the patient multiplies patient rows, not visit rows.  Repeated
    diagnosis rows credit the patient again, as the definition requires.
    """
    per_patient = (billed_visits(s_encounters, s_billing)
                   .groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_paid").alias("_rev")))
    return (diagnoses.select("patient_id", "icd_code")
            .join(per_patient, "patient_id")
            .groupBy("icd_code")
            .agg(F.countDistinct("patient_id").alias("patient_count"),
                 F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"),
                 F.sum("_n").alias("_visits"))
            .select("icd_code", "patient_count", "total_revenue",
                    money_per("total_revenue", "_visits", 1).alias("avg_revenue_per_encounter"))
            .orderBy(F.desc("total_revenue"), "icd_code"))


def monthly_kpis(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Visits, no-show rate, active patients, billed visits and revenue per month.

    Bills are reduced to one row per encounter before the join, so every
    staged visit is counted once whatever its number of bills.
    """
    per_encounter = (s_billing.groupBy("encounter_id")
                     .agg(F.count(F.lit(1)).alias("_bills"),
                          F.sum("amount_paid").alias("_rev")))
    visits = s_encounters.join(per_encounter, "encounter_id", "left")
    return (visits.groupBy(_year(), F.month("visit_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.count_if(is_no_show()).alias("_no_shows"),
                 F.countDistinct("patient_id").alias("active_patients"),
                 F.coalesce(F.sum("_bills"), F.lit(0)).cast("long").alias("billed_visits"),
                 F.coalesce(F.sum("_rev").cast("decimal(20,2)"), zero_money())
                 .alias("revenue"))
            .select("year", "month", "encounters",
                    percent("_no_shows", "encounters", 1).alias("no_show_rate"),
                    "active_patients", "billed_visits", "revenue")
            .orderBy("year", "month"))


DENIED = "Denied"


def payer_denial_rate(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """Denied bills among billed visits per year and bill payer, with the billed amount at stake."""
    denied = F.col("payment_status") == F.lit(DENIED)
    bills = s_billing.select("encounter_id", F.col("insurance_type").alias("bill_insurance_type"),
                             "payment_status", "amount_billed")
    return (s_encounters.select("encounter_id", "visit_date").join(bills, "encounter_id")
            .groupBy(_year(), F.col("bill_insurance_type").alias("insurance_type"))
            .agg(F.count(F.lit(1)).alias("billed_visits"),
                 F.count_if(denied).alias("denied_bills"),
                 F.coalesce(F.sum(F.when(denied, F.col("amount_billed"))), zero_money())
                 .cast("decimal(20,2)").alias("denied_amount_billed"))
            .select("year", "insurance_type", "billed_visits", "denied_bills",
                    percent("denied_bills", "billed_visits", 1).alias("denial_rate"),
                    "denied_amount_billed")
            .orderBy("year", "insurance_type"))


def revenue_change_drivers(s_encounters: DataFrame, s_billing: DataFrame) -> DataFrame:
    """What changed each segment's revenue from one year to the next: volume, rate or mix.

    A segment is a bill's payer with a visit type.  The volume effect is what
    the segment would have gained had it grown like the whole clinic, the rate
    effect what its own change in payment per visit brought, and the mix effect
    the rest; they add up to the change to the cent.  Years whose year before
    has no billed visits are left out.
    """
    whole = "decimal(19,0)"
    by_year = billed_visits(s_encounters, s_billing).groupBy(
        _year(), F.col("bill_insurance_type").alias("insurance_type"), "visit_type").agg(
        F.count(F.lit(1)).cast(whole).alias("n"), F.coalesce(cents(F.sum("amount_paid")), F.lit(0)).cast(whole).alias("paid"))
    none = F.lit(0).cast(whole)
    segment = ["year", "insurance_type", "visit_type"]
    # Each year's figures also serve the next year as those of the year before.
    both = by_year.select(*segment, "n", "paid", none.alias("n_before"), none.alias("paid_before")).unionByName(
        by_year.select((F.col("year") + 1).alias("year"), *segment[1:], none.alias("n"), none.alias("paid"),
                       F.col("n").alias("n_before"), F.col("paid").alias("paid_before")))
    figures = ["n", "paid", "n_before", "paid_before"]
    both = both.groupBy(*segment).agg(*[F.sum(c).cast(whole).alias(c) for c in figures])
    clinic = both.groupBy("year").agg(F.sum("n").cast(whole).alias("all_n"), F.sum("n_before").cast(whole).alias("all_before")).filter(
        "all_n > 0 and all_before > 0")
    volume = round_ratio(F.col("paid_before") * (F.col("all_n") - F.col("all_before")), "all_before", 0)
    rate = F.when((F.col("n") > 0) & (F.col("n_before") > 0), round_ratio(
        F.col("paid") * F.col("n_before") - F.col("n") * F.col("paid_before"), "n_before", 0)).otherwise(0)
    money = lambda c: (c.cast(whole) / 100).cast("decimal(20,2)")
    return both.join(clinic, "year").select(
        *segment, money(F.col("paid") - F.col("paid_before")).alias("revenue_change"),
        money(volume).alias("volume_effect"), money(rate).alias("rate_effect")).withColumn(
        "mix_effect", (F.col("revenue_change") - F.col("volume_effect") - F.col("rate_effect")).cast("decimal(20,2)"))
