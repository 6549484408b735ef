"""Staged tables and dashboards kept current while raw files stream in.

Each micro-batch is merged into tables that are kept by month, as a delivery of
:mod:`carepulse.operators.incremental`: a lower-id copy replaces its visit
however late it comes, and a bill waits in a small table of its own until its
encounter arrives.  Nothing is held in streaming state, so a stream costs what
arrives and the months that this changes, however long it has been running.

A merge is published as a whole and changes nothing when it is repeated, so the
batch that Spark replays after a restart is neither lost nor doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions.expressions import is_no_show
from carepulse.operators.incremental import STATE, StagingMerge
from carepulse.sources.monthly import Change, MonthlyTables, month_of

RESULTS = {
    "daily_activity": T.StructType().add("visit_date", "date").add("encounters", "long")
    .add("no_shows", "long").add("unique_patients", "long"),
    "monthly_revenue": T.StructType().add("year", "integer").add("month", "integer")
    .add("billed_visits", "long").add("total_revenue", "decimal(20,2)"),
}


def bills_and_encounters(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    """Both streams in one, so that one query merges them; only bills have a billing_id."""
    return billing.unionByName(encounters, allowMissingColumns=True)


def split_events(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bills and the encounters of a micro-batch of :func:`bills_and_encounters`."""
    return batch.filter("billing_id is not null"), batch.filter("billing_id is null")


def daily_activity(staged: DataFrame) -> DataFrame:
    """Staged visits, exact 'No Show' rows and distinct patients per visit date."""
    return (staged.groupBy("visit_date")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.count_if(is_no_show()).alias("no_shows"),
                 F.countDistinct("patient_id").alias("unique_patients")))


def monthly_revenue(staged: DataFrame, bills: DataFrame) -> DataFrame:
    """Billed visits and revenue per month of the visit."""
    return (staged.select("encounter_id", "visit_date").join(bills.select("encounter_id", "amount_paid"), "encounter_id")
            .groupBy(F.year("visit_date").alias("year"), F.month("visit_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("billed_visits"),
                 F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue")))


def refresh_daily_activity(merge: StagingMerge) -> None:
    """Count the days anew in every month whose visits the merge changes."""
    change = merge.changes["stg_encounters"]
    merge.changes["daily_activity"] = Change(
        daily_activity(change.all_rows()).withColumn("in_month", month_of("visit_date")), change.months)


def refresh_monthly_revenue(merge: StagingMerge) -> None:
    """Sum up anew every month whose visits or bills the merge changes."""
    months = sorted({*merge.changes["stg_encounters"].months, *merge.changes["stg_billing"].months})
    figures = monthly_revenue(merge.current("stg_encounters", months), merge.current("stg_billing", months))
    merge.changes["monthly_revenue"] = Change(
        figures.withColumn("in_month", month_of(F.make_date("year", "month", F.lit(1)))), months)


def start_merging(events: DataFrame, out: str, checkpoint: str, step: Callable[[StagingMerge, DataFrame], None],
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that merges each micro-batch of ``events`` into the tables under ``out``.

    ``step`` takes the merge and the batch.  By default the stream ends once
    all that has arrived is merged.
    """
    held = MonthlyTables(events.sparkSession, out)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge = StagingMerge(held)
        step(merge, batch)
        merge.publish()

    return (events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_maintained(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A staged table or dashboard as last published under ``out``."""
    return MonthlyTables(spark, out).read(name, (STATE | RESULTS)[name]).drop("in_month")
