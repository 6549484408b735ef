"""Results stay exact when one patient, provider or copied record dominates the input.

The input is generated: one patient holds a third of all visits, one provider
most of them, and one record is delivered thousands of times.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from carepulse.operators import patients as pt, providers as pv, quarantine, staging
from carepulse.sources.schemas import ENCOUNTERS, PATIENTS
from rows import table

N = 30_000


def _skewed(spark):
    ids = spark.range(N)
    hot = F.col("id") % 3 == 0
    enc = ids.select(
        (F.col("id") + 1).alias("encounter_id"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("long").alias("patient_id"),
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 40).cast("long")
        .alias("provider_id"),
        F.date_add(F.lit(dt.date(2021, 1, 1)), (F.col("id") % 1200).cast("int")).alias("visit_date"),
        F.lit("Individual Therapy").alias("visit_type"),
        F.lit("Clinical").alias("department"),
        F.lit(50).alias("duration_minutes"),
        F.when(F.col("id") % 7 == 0, F.lit("No Show")).otherwise(F.lit("Show")).alias("show_status"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("recorded_at"))
    # One record delivered 3000 more times: the copies are an explode of one row.
    repeated = (enc.filter(F.col("encounter_id") == 4)
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(3000))))
                .drop("_copy"))
    enc = enc.unionByName(repeated)
    enc = spark.createDataFrame(enc.rdd, ENCOUNTERS)
    pats = spark.range(1, 503).select(
        F.col("id").alias("patient_id"), F.lit("P").alias("first_name"),
        F.col("id").cast("string").alias("last_name"), F.lit(None).cast("date").alias("date_of_birth"),
        F.lit("Female").alias("gender"), F.lit("Alder Bay").alias("city"),
        F.lit("Private").alias("insurance_type"), F.lit("Self-Referral").alias("referral_source"),
        F.lit(dt.date(2021, 3, 1)).alias("intake_date"), F.lit(None).cast("date").alias("discharge_date"),
        F.lit(None).cast("string").alias("discharge_reason"))
    return enc, spark.createDataFrame(pats.rdd, PATIENTS)


def _brute_force_staging(enc: pd.DataFrame, pat: pd.DataFrame) -> pd.DataFrame:
    e = enc[enc.provider_id.notna()].merge(pat[["patient_id", "intake_date"]], on="patient_id")
    e = e[e.visit_date >= e.intake_date]
    e = e.sort_values("encounter_id").drop_duplicates(["patient_id", "provider_id", "visit_date"])
    return e


def test_staging_and_reports_with_hot_keys(spark):
    enc, pat = _skewed(spark)
    assert enc.count() == N + 3000
    staged = staging.stg_encounters(enc, pat)
    want = _brute_force_staging(enc.toPandas(), pat.toPandas())
    got = staged.toPandas()
    assert sorted(got.encounter_id) == sorted(want.encounter_id)

    summary = {r.patient_id: (r.total_encounters, r.no_shows) for r in pt.patient_summary(
        staging.stg_patients(pat), staged, table(spark, "billing", []).limit(0),
        table(spark, "diagnoses", []).limit(0)).collect()}
    per_patient = want.groupby("patient_id").agg(
        n=("encounter_id", "size"), ns=("show_status", lambda s: int((s == "No Show").sum())))
    for pid, row in per_patient.iterrows():
        assert summary[pid] == (row.n, row.ns)

    prov = spark.createDataFrame([(i, "Dr", str(i), "Therapist", None, "Clinical", None)
                                  for i in range(40)], table(spark, "providers", []).schema)
    cadence = {r.provider_name: r.avg_days_between_visits
               for r in pv.provider_cadence(prov, staged, 2023).collect()}
    hot = want[(want.provider_id == 7) & (pd.to_datetime(want.visit_date).dt.year == 2023)]
    days = sorted(pd.to_datetime(hot.visit_date))
    gaps = [(b - a).days for a, b in zip(days, days[1:])]
    mean = (Decimal(sum(gaps)) / Decimal(len(gaps))).quantize(Decimal("0.1"), ROUND_HALF_UP)
    assert cadence["Dr 7"] == float(mean)

    outcomes = {(r.table_name, r.outcome): r.row_count for r in quarantine.staging_reconciliation(
        pat, enc, table(spark, "billing", []).limit(0)).collect()}
    assert outcomes[("stg_encounters", "kept")] == len(want)
    assert sum(v for (t, _), v in outcomes.items() if t == "stg_encounters") == N + 3000
