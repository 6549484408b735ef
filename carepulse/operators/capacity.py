"""Capacity: attended time of each provider against the hours scheduled for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.expressions import cents, full_name, round_ratio
from carepulse.session import checkpoint_dir

def scheduled_months(schedules: DataFrame, first_month, last_month) -> DataFrame:
    """Each schedule row split into the months it touches: provider_id, _month, _hour_days.

    ``_hour_days`` is the weekly hours times the days of the month that the row
    covers; a seventh of it is the month's hours.  Periods without an end run to
    the end of ``last_month``.  Rows without hours or a start, or that end
    before they start, cover no day.
    """
    begin = F.greatest("valid_from", first_month)
    end = F.least("valid_to", F.last_day(last_month))
    month_end = F.last_day("_month")
    days = F.datediff(F.least("_end", month_end), F.greatest("_begin", "_month")) + 1
    return (schedules.filter("valid_from is not null and weekly_hours is not null and provider_id is not null")
            .filter("valid_to is null or valid_to >= valid_from")
            .select("provider_id", "weekly_hours", begin.alias("_begin"), end.alias("_end"))
            .withColumn("_month", F.explode(F.when(
                F.col("_begin") <= F.col("_end"),
                F.sequence(F.trunc("_begin", "month"), F.col("_end"), F.expr("interval 1 month")))))
            .select("provider_id", "_month", (F.col("weekly_hours") * days).alias("_hour_days")))


def provider_capacity_utilization(providers: DataFrame, s_encounters: DataFrame,
                                  schedules: DataFrame) -> DataFrame:
    """Attended minutes, scheduled hours and their ratio per provider and month.

    Only months in which the clinic has a visit count.  Hours of periods that
    overlap add up, so a second site comes on top.  Visits are reduced to one
    row per provider and month first, and that small table is written once: it
    gives the clinic's months as well as the minutes.
    """
    checkpoint_dir(s_encounters.sparkSession)
    attended = F.col("show_status") == "Show"
    visits = s_encounters.groupBy("provider_id", F.trunc("visit_date", "month").alias("_month")).agg(
        F.count_if(attended).alias("_attended"),
        F.sum(F.when(attended, F.col("duration_minutes"))).alias("_minutes")).checkpoint()
    bounds = visits.agg(F.min("_month").alias("first"), F.max("_month").alias("last"))
    scheduled = scheduled_months(schedules, bounds.select("first").scalar(), bounds.select("last").scalar())
    hours = (scheduled.groupBy("provider_id", "_month").agg(F.sum("_hour_days").alias("_hour_days"))
             .join(visits.select("_month").distinct(), "_month", "left_semi"))
    measured = visits.filter("_attended > 0").join(hours, ["provider_id", "_month"], "full_outer")
    names = providers.select("provider_id", full_name().alias("provider_name"))
    minutes = F.coalesce("_minutes", F.lit(0)).cast("long")
    hour_cents = cents(F.coalesce("_hour_days", F.lit(0)))
    return measured.join(names, "provider_id").select(
        "provider_id", "provider_name", F.year("_month").alias("year"), F.month("_month").alias("month"),
        minutes.alias("attended_minutes"),
        round_ratio(hour_cents, F.lit(7 * 100), 2).alias("scheduled_hours"),
        F.when(hour_cents > 0, round_ratio(minutes * F.lit(7 * 100 * 100), hour_cents * 60, 1))
        .alias("utilization_pct"))
