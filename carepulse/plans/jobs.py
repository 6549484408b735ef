"""Jobs that write: the raw layer, the staging layer and the report suite.

Output goes under a folder given by the caller, or else a new run folder in
the session's shared checkpoint folder.  Tables are published with
:mod:`carepulse.sources.tables`, so a rerun replaces earlier output for every
reader and an interrupted run leaves nothing half-written in view.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import mart, patients as pt, providers as pv, quality as q, release
from carepulse.operators import quarantine as qt, revenue as rv, staging as st
from carepulse.plans.queries import (
    DEFAULT_AS_OF,
    DEFAULT_TOP_K,
    DEFAULT_UTILIZER_K,
    DEFAULT_YEAR,
    STAGING_NAMES,
    Staged,
)
from carepulse.session import checkpoint_dir, run_folder
from carepulse.sources import tables
from carepulse.sources.raw import TABLE_NAMES, load_raw_tables


def _counts(spark: SparkSession, base: str, names) -> DataFrame:
    return st.row_counts({n: tables.read_table(spark, base, n) for n in names})


def write_raw_layer(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> str:
    """Read the five raw tables with their declared schemas and publish them unchanged."""
    raw = load_raw_tables(spark, source, fmt, every_file=True)
    run_id = tables.new_run_id()
    for name, df in raw.as_dict().items():
        tables.write_table(df, out, name, run_id)
    return out


def raw_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load the raw export into the raw layer; one row count per table read."""
    out = out or run_folder(spark, "raw-layer")
    write_raw_layer(spark, path, out)
    return _counts(spark, out, TABLE_NAMES)


def staging_folder(spark: SparkSession, source: str) -> str:
    """Where the staging layer of the export in ``source`` is published by default."""
    export = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/staging-{export}"


def write_staging(spark: SparkSession, source: str, out: str) -> str:
    """Build the three staging tables from the raw tables in ``source``.

    They are published together: a reader of ``out`` sees all three of the last
    complete run, whatever happened to a later one.
    """
    s = Staged(spark, source)
    tables.write_table_set({"stg_patients": s.patients, "stg_encounters": s.encounters,
                            "stg_billing": s.billing}, out)
    return out


def staging_build(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build and publish the staging layer; row count of each table written.

    A rerun replaces the earlier output.  Reports read it when they are given
    the folder as ``staging``.
    """
    out = write_staging(spark, path, out or staging_folder(spark, path))
    return st.row_counts(tables.read_table_set(spark, out, STAGING_NAMES))


def write_quarantine(spark: SparkSession, source: str, out: str) -> str:
    """Publish the encounter and bill quarantine tables; raw tables are only read."""
    raw = load_raw_tables(spark, source)
    run_id = tables.new_run_id()
    tables.write_table(qt.encounter_quarantine(raw.encounters, raw.patients), out,
                       "encounter_quarantine", run_id)
    tables.write_table(qt.billing_quarantine(raw.billing, raw.encounters), out,
                       "billing_quarantine", run_id)
    return out


def stg_diagnoses(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish the staged diagnoses together with the rejected rows; returns the staged ones.

    A rerun replaces both tables; the raw diagnoses are only read.
    """
    out = out or staging_folder(spark, path).replace("/staging-", "/diagnoses-")
    raw = load_raw_tables(spark, path)
    tables.write_table_set({
        "stg_diagnoses": st.stg_diagnoses(raw.diagnoses, raw.patients),
        "diagnosis_quarantine": qt.diagnosis_quarantine(raw.diagnoses, raw.patients),
    }, out)
    return tables.read_table_set(spark, out, ["stg_diagnoses"])["stg_diagnoses"]


def write_bucketed_staging(spark: SparkSession, source: str, out: str,
                           buckets: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the staging layer for a report run and return it read back.

    Staged encounters and bills are written as tables bucketed and sorted by
    ``encounter_id`` with the same bucket count, so every billed-visit join
    over them reads matching buckets side by side with no shuffle.  The
    tables are external tables at ``out`` under run-specific names.  There are
    as many buckets as shuffle partitions, up to the most that Spark allows,
    and one file in each.
    """
    s = Staged(spark, source)
    buckets = buckets or min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                             int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    suffix = tables.new_run_id().replace("-", "_")
    tables.write_table(s.patients, out, "stg_patients", suffix)
    read_back = [tables.read_table(spark, out, "stg_patients")]
    for name, df in (("stg_encounters", s.encounters), ("stg_billing", s.billing)):
        table_name = f"{name}_{suffix}"
        (df.repartition(buckets, "encounter_id")
         .write.mode("errorifexists").bucketBy(buckets, "encounter_id").sortBy("encounter_id")
         .option("path", f"{out.rstrip('/')}/{name}").saveAsTable(table_name))
        read_back.append(spark.table(table_name))
    return tuple(read_back)


@dataclass(frozen=True)
class ReportSuite:
    summary: DataFrame
    reports: dict[str, DataFrame]


def run_report_suite(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                     as_of: _dt.date = DEFAULT_AS_OF, top_k: int = DEFAULT_TOP_K,
                     utilizer_k: float = DEFAULT_UTILIZER_K,
                     staging_out: str | None = None, out: str | None = None) -> ReportSuite:
    """Stage once, then run the fourteen reports over that and publish them under ``out``.

    The staging tables are written and read back, so the reports share one
    staging computation.  The reports are published together and returned as
    written; the summary counts those rows.
    """
    staging_out = staging_out or run_folder(spark, "report-suite-staging")
    s_pat, s_enc, s_bill = write_bucketed_staging(spark, path, staging_out)
    raw = load_raw_tables(spark, path)
    reports = {
        "yearly_performance": rv.yearly_performance(s_enc, s_bill),
        "revenue_by_payer_year": rv.revenue_by_payer_year(s_enc, s_bill),
        "provider_scorecard": pv.provider_scorecard(raw.providers, s_enc, s_bill, year),
        "patient_retention": pt.patient_retention(s_pat, s_enc),
        "top_patients": pt.top_patients(s_pat, s_enc, s_bill, top_k),
        "no_show_by_referral": pt.no_show_by_referral(s_pat, s_enc),
        "provider_cadence": pv.provider_cadence(raw.providers, s_enc, year),
        "discharge_breakdown": pt.discharge_breakdown(s_pat),
        "monthly_running_revenue": rv.monthly_running_revenue(s_enc, s_bill, year),
        "revenue_by_city": rv.revenue_by_city(s_pat, s_enc, s_bill),
        "revenue_by_diagnosis": rv.revenue_by_diagnosis(raw.diagnoses, s_enc, s_bill),
        "monthly_revenue_change": rv.monthly_revenue_change(s_enc, s_bill, year),
        "patient_risk": pt.patient_risk(s_pat, s_enc, as_of),
        "high_utilizers": pt.high_utilizers(s_pat, s_enc, raw.diagnoses, utilizer_k),
    }
    out = out or run_folder(spark, "report-suite")
    tables.write_table_set(reports, out)
    published = tables.read_table_set(spark, out, reports)
    return ReportSuite(summary=st.row_counts(published).withColumnRenamed("table_name", "report_name"),
                       reports=published)


def report_suite(spark: SparkSession, path: str, year: int = DEFAULT_YEAR,
                 as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row count of each of the fourteen published reports."""
    return run_report_suite(spark, path, year, as_of).summary


def report_reconciliation(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four cross-checks between reports and staging; each row says whether it passed.

    The staging layer is written first, so all checks share one computation of it.
    """
    s = Staged(spark, path, write_staging(spark, path, run_folder(spark, "reconciled-staging")))
    yearly = rv.yearly_performance(s.encounters, s.visit_bills).select(
        "year", F.col("total_revenue").alias("_y"))
    by_payer = (rv.revenue_by_payer_year(s.encounters, s.visit_bills)
                .groupBy("year").agg(F.sum("total_revenue").alias("_p")))
    payer_ok = (yearly.join(by_payer, "year", "full_outer")
                .agg(F.count_if(~F.col("_y").eqNullSafe(F.col("_p"))) == 0))
    last_running = (rv.monthly_running_revenue(s.encounters, s.visit_bills, year)
                    .agg(F.max_by("running_total", "month")))
    year_total = yearly.filter(F.col("year") == year).agg(F.max("_y"))
    new_total = (pt.patient_retention(s.patients, s.encounters)
                 .agg(F.coalesce(F.sum("new_patients"), F.lit(0))))
    visitors = s.encounters.agg(F.countDistinct("patient_id"))
    stray_enc = (s.encounters.select("encounter_id")
                 .join(s.raw.encounters.select("encounter_id"), "encounter_id", "left_anti")
                 .agg(F.count(F.lit(1))))
    stray_bill = (s.billing.select("billing_id")
                  .join(s.raw.billing.select("billing_id"), "billing_id", "left_anti")
                  .agg(F.count(F.lit(1))))
    one = spark.range(1)
    checks = [
        ("payer_sums_match_yearly", payer_ok.scalar()),
        ("running_total_matches_yearly", last_running.scalar().eqNullSafe(year_total.scalar())),
        ("new_patients_match_visitors", new_total.scalar() == visitors.scalar()),
        ("staging_within_raw", (stray_enc.scalar() + stray_bill.scalar()) == 0),
    ]
    parts = [one.select(F.lit(name).alias("check_name"), cond.alias("passed"))
             for name, cond in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_audit_report(spark: SparkSession, path: str) -> q.AuditReport:
    """The audit summary with all detail rows, for review screens."""
    raw = load_raw_tables(spark, path)
    return q.quality_audit(raw.patients, raw.encounters, raw.billing)


def deidentified_release(spark: SparkSession, path: str, out: str | None = None,
                         crosswalk: str | None = None) -> DataFrame:
    """Publish the de-identified patients, visits, bills and diagnoses under ``out``; returns the visits.

    The folder ``crosswalk`` leads from ids to codes and must stay inside the
    clinic.  By default each export has its own, which later releases extend.
    """
    out = out or run_folder(spark, "release")
    crosswalk = crosswalk or staging_folder(spark, path).replace("/staging-", "/crosswalk-")
    s = Staged(spark, path)
    released = release.released_tables(
        s.patients, s.raw.providers, s.encounters, s.billing, s.raw.diagnoses,
        release.extend_crosswalk(spark, s.raw.patients.select("patient_id"), crosswalk, "patient_code"),
        release.extend_crosswalk(spark, s.raw.encounters.select("encounter_id"), crosswalk, "visit_code"))
    tables.write_table_set(released, out)
    return tables.read_table_set(spark, out, ["visits"])["visits"]


def dashboard_mart_build(spark: SparkSession, path: str, out: str | None = None,
                         staging: str | None = None) -> DataFrame:
    """Publish staging, then the star schema built from it, under ``out``; returns the visit facts.

    A rerun replaces the whole mart: readers see all tables of one run.
    """
    out = out or staging_folder(spark, path).replace("/staging-", "/mart-")
    s = Staged(spark, path, write_staging(spark, path, staging or staging_folder(spark, path)))
    tables.write_table_set({
        "visit_facts": mart.visit_facts(s.encounters, s.billing),
        "patients": s.patients,
        "providers": mart.provider_dimension(s.raw.providers, s.encounters),
        "dates": mart.date_dimension(s.encounters),
        "patient_diagnoses": mart.patient_diagnoses(s.raw.diagnoses, s.patients),
    }, out)
    return tables.read_table_set(spark, out, ["visit_facts"])["visit_facts"]
