"""Runnable streaming jobs over a landing folder of arriving raw files.

``landing`` holds one sub-folder per streamed table (``encounters``,
``billing``) into which new Parquet files arrive; patients are read as a
table from ``raw``.  ``out`` keeps the maintained tables and the stream's
checkpoint, one folder for each job, so calling a job again resumes where the
last run stopped.  By default each call processes everything that has arrived
and returns the maintained result; with ``trigger={"processingTime": "1 minute"}``
use :func:`carepulse.streaming.staging.start_merging` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.incremental import StagingMerge
from carepulse.sources.raw import read_table
from carepulse.streaming import staging
from carepulse.streaming.sources import table_stream


def _stream(spark: SparkSession, landing: str, name: str, max_files: int | None) -> DataFrame:
    return table_stream(spark, f"{landing.rstrip('/')}/{name}", name, max_files)


def _maintain(events: DataFrame, out: str, name: str, step) -> DataFrame:
    staging.start_merging(events, out, f"{out}/_checkpoint", step).awaitTermination()
    return staging.read_maintained(events.sparkSession, out, name)


def encounters_stream_staging(spark: SparkSession, landing: str, raw: str, out: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage streamed encounters; returns the staged encounters maintained under ``out``."""
    patients = read_table(spark, raw, "patients")
    return _maintain(_stream(spark, landing, "encounters", max_files_per_trigger), out, "stg_encounters",
                     lambda merge, batch: merge.encounters(batch, patients))


def billing_stream_staging(spark: SparkSession, landing: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage streamed bills against streamed encounters; returns the staged bills."""
    events = staging.bills_and_encounters(_stream(spark, landing, "billing", max_files_per_trigger),
                                          _stream(spark, landing, "encounters", max_files_per_trigger))
    return _maintain(events, out, "stg_billing", lambda merge, batch: merge.bills(*staging.split_events(batch)))


def daily_activity_stream(spark: SparkSession, landing: str, raw: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day visit, no-show and patient counts kept current from streamed encounters."""
    patients = read_table(spark, raw, "patients")

    def step(merge: StagingMerge, batch: DataFrame) -> None:
        merge.encounters(batch, patients)
        staging.refresh_daily_activity(merge)

    return _maintain(_stream(spark, landing, "encounters", max_files_per_trigger), out, "daily_activity",
                     step).orderBy("visit_date")


def monthly_revenue_stream(spark: SparkSession, landing: str, raw: str, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly billed visits and revenue kept current from streamed encounters and bills."""
    patients = read_table(spark, raw, "patients")
    events = staging.bills_and_encounters(_stream(spark, landing, "billing", max_files_per_trigger),
                                          _stream(spark, landing, "encounters", max_files_per_trigger))

    def step(merge: StagingMerge, batch: DataFrame) -> None:
        bills, encounters = staging.split_events(batch)
        merge.encounters(encounters, patients)
        merge.bills(bills, encounters)
        staging.refresh_monthly_revenue(merge)

    return _maintain(events, out, "monthly_revenue", step).orderBy("year", "month")
