"""Provider reports: scorecard, revenue concentration and visit cadence.

Providers are grouped by display name (first name, one space, last name) and
role, so namesakes sharing a role merge.  Measures are first aggregated per
``provider_id`` and only then joined to the provider list, so a provider who
holds a large share of all visits is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.expressions import (
    cents,
    full_name,
    is_no_show,
    money_per,
    percent,
    round_ratio,
    year_range,
)
from carepulse.operators.revenue import billed_visits
from carepulse.session import checkpoint_dir


def _provider_names(providers: DataFrame) -> DataFrame:
    return providers.select("provider_id",
                            full_name().alias("provider_name"), "role")


def _scorecard(billed: DataFrame, providers: DataFrame, by_year: bool) -> DataFrame:
    keys = ["provider_id"] + (["year"] if by_year else [])
    src = billed.withColumn("year", F.year("visit_date")) if by_year else billed
    per_provider = (src.groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.sum("amount_paid").alias("_rev"),
                         F.count_if(is_no_show()).alias("_ns")))
    group = (["year"] if by_year else []) + ["provider_name", "role"]
    return (per_provider.join(_provider_names(providers), "provider_id")
            .groupBy(*group)
            .agg(F.sum("_n").alias("total_encounters"),
                 F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"),
                 F.sum("_ns").alias("_no_shows"))
            .select(*group, "total_encounters", "total_revenue",
                    money_per("total_revenue", "total_encounters", 2)
                    .alias("revenue_per_encounter"),
                    percent("_no_shows", "total_encounters", 1).alias("no_show_rate")))


def provider_scorecard(providers: DataFrame, s_encounters: DataFrame, s_billing: DataFrame,
                       year: int = 2023) -> DataFrame:
    """One year's billed visits, revenue, revenue per visit and no-show rate per provider."""
    in_year = s_encounters.filter(year_range("visit_date", year))
    return (_scorecard(billed_visits(in_year, s_billing), providers, by_year=False)
            .orderBy(F.desc("total_revenue"), "provider_name", "role"))


def provider_scorecard_all_years(providers: DataFrame, s_encounters: DataFrame,
                                 s_billing: DataFrame) -> DataFrame:
    """The provider scorecard for every calendar year at once."""
    return (_scorecard(billed_visits(s_encounters, s_billing), providers, by_year=True)
            .orderBy("year", F.desc("total_revenue"), "provider_name", "role"))


def provider_revenue_share(providers: DataFrame, s_encounters: DataFrame,
                           s_billing: DataFrame, year: int = 2023) -> DataFrame:
    """Share, rank and cumulative share of one year's provider revenue.

    Providers are dealt into ranges of revenue.  Ranks and running sums are
    taken inside each range and moved up by what the ranges before it hold, so
    no task sees all providers.
    """
    checkpoint_dir(providers.sparkSession)
    ranged = (provider_scorecard(providers, s_encounters, s_billing, year)
              .select("provider_name", "role", "total_revenue", cents("total_revenue").alias("_cents"))
              .repartitionByRange(F.desc("total_revenue"))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("_range")
              .agg(F.sum("_cents").alias("_held"), F.count(F.lit(1)).alias("_providers"))
              .select("_range", F.sum("_held").over(Window.partitionBy()).alias("_total"),
                      F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_held_before"),
                      F.coalesce(F.sum("_providers").over(earlier), F.lit(0)).alias("_providers_before")))
    by_revenue = Window.partitionBy("_range").orderBy(F.desc("total_revenue"))
    with_ties = by_revenue.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(ranges, "_range")
            .select("provider_name", "role", "total_revenue",
                    percent("_cents", "_total").alias("revenue_share_pct"),
                    (F.rank().over(by_revenue) + F.col("_providers_before")).cast("int").alias("revenue_rank"),
                    percent(F.sum("_cents").over(with_ties) + F.col("_held_before"), "_total")
                    .alias("cumulative_share_pct"))
            .orderBy("revenue_rank", "provider_name", "role"))


def _cadence(s_encounters: DataFrame, providers: DataFrame, by_year: bool) -> DataFrame:
    """Mean gap between a provider's consecutive visit dates.

    Sorted gaps telescope: their sum is last date minus first date and their
    number is visits minus one, so the mean needs only min, max and count
    per provider, which aggregate map-side and never sort one provider's
    visits in a single task.
    """
    keys = ["provider_id"] + (["year"] if by_year else [])
    src = s_encounters.withColumn("year", F.year("visit_date")) if by_year else s_encounters
    spans = (src.groupBy(*keys)
             .agg(F.min("visit_date").alias("_first"), F.max("visit_date").alias("_last"),
                  F.count(F.lit(1)).alias("_visits"))
             .filter(F.col("_visits") > 1)
             .select(*keys, F.datediff("_last", "_first").cast("long").alias("_days"),
                     (F.col("_visits") - 1).alias("_gaps")))
    group = (["year"] if by_year else []) + ["provider_name"]
    names = providers.select("provider_id", full_name().alias("provider_name"))
    return (spans.join(names, "provider_id")
            .groupBy(*group)
            .agg(F.sum("_days").alias("_days"), F.sum("_gaps").alias("_gaps"))
            .select(*group, round_ratio("_days", "_gaps", 1).alias("avg_days_between_visits")))


def provider_cadence(providers: DataFrame, s_encounters: DataFrame,
                     year: int = 2023) -> DataFrame:
    """Average days between consecutive visits per provider name in one year, no-shows included."""
    in_year = s_encounters.filter(year_range("visit_date", year))
    return (_cadence(in_year, providers, by_year=False)
            .orderBy("avg_days_between_visits", "provider_name"))


def provider_cadence_all_years(providers: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """Average days between consecutive visits per provider name, within each calendar year."""
    return (_cadence(s_encounters, providers, by_year=True)
            .orderBy("year", "avg_days_between_visits", "provider_name"))


SHOW = "Show"
# Visit lengths outside this range (minutes) are flagged as implausible entries.
PLAUSIBLE_MINUTES = (15, 180)


def provider_monthly_minutes(providers: DataFrame, s_encounters: DataFrame) -> DataFrame:
    """Booked visits, attended visits and attended minutes per provider name, role and month,
    with the number of visits whose recorded length is implausible."""
    lo, hi = PLAUSIBLE_MINUTES
    attended = F.col("show_status") == F.lit(SHOW)
    minutes = F.col("duration_minutes")
    per_provider = (s_encounters
                    .groupBy("provider_id", F.year("visit_date").alias("year"),
                             F.month("visit_date").alias("month"))
                    .agg(F.count(F.lit(1)).alias("_visits"),
                         F.count_if(attended).alias("_attended"),
                         F.sum(F.when(attended, minutes)).alias("_minutes"),
                         F.count_if((minutes < lo) | (minutes > hi)).alias("_odd")))
    return (per_provider.join(_provider_names(providers), "provider_id")
            .groupBy("year", "month", "provider_name", "role")
            .agg(F.sum("_visits").alias("visits"),
                 F.sum("_attended").alias("attended_visits"),
                 F.coalesce(F.sum("_minutes"), F.lit(0)).cast("long").alias("attended_minutes"),
                 F.sum("_odd").alias("implausible_durations"))
            .orderBy("year", "month", "provider_name", "role"))


def duration_outliers_by_visit_type(s_encounters: DataFrame, factor: float = 2.0) -> DataFrame:
    """Visits more than ``factor`` times shorter or longer than is usual for their type.

    The usual length is the exact median of the type, NULL being a type of its
    own.  Spark merges counts of each distinct length for it, so a type that
    holds most visits is never sorted in one task.  ``provider_outliers`` and
    ``provider_visits`` count the provider's outliers and visits with a length.
    """
    timed = s_encounters.filter(F.col("duration_minutes").isNotNull())
    usual = timed.groupBy(F.col("visit_type").alias("_type")).agg(
        F.percentile("duration_minutes", F.lit(0.5)).alias("usual_minutes"))
    judged = timed.join(usual, F.col("visit_type").eqNullSafe(F.col("_type"))).withColumn(
        "_far", (F.col("duration_minutes") < F.col("usual_minutes") / factor)
        | (F.col("duration_minutes") > F.col("usual_minutes") * factor))
    by_provider = judged.groupBy("provider_id").agg(
        F.count_if("_far").alias("provider_outliers"), F.count(F.lit(1)).alias("provider_visits"))
    return judged.filter("_far").join(by_provider, "provider_id").select(
        "encounter_id", "provider_id", "visit_date", "visit_type", "duration_minutes",
        "usual_minutes", "provider_outliers", "provider_visits")
