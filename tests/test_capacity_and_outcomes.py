"""Scheduled hours, staged diagnoses, outcomes, case mix, column descriptions and estimates.

All patients, providers and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carepulse.operators import attrition, capacity, casemix, dictionary, outcomes, quarantine
from carepulse.operators import staging as st
from carepulse.plans import jobs, prediction_job, queries
from carepulse.plans.queries import Staged
from conftest import data_dir
from rows import D, money, table


def test_scheduled_hours_of_part_months_overlaps_and_open_ends(spark):
    visits = [{"encounter_id": 1, "patient_id": 1, "provider_id": 1, "visit_date": D(2023, 1, 5), "duration_minutes": 600},
              {"encounter_id": 2, "patient_id": 1, "provider_id": 1, "visit_date": D(2023, 1, 6), "duration_minutes": None},
              {"encounter_id": 3, "patient_id": 1, "provider_id": 2, "visit_date": D(2023, 3, 5), "show_status": "No Show"},
              {"encounter_id": 4, "patient_id": 1, "provider_id": 3, "visit_date": D(2023, 3, 6), "duration_minutes": 60}]
    periods = [
        dict(provider_id=1, valid_from=D(2022, 5, 1), valid_to=D(2023, 1, 14), weekly_hours=money(7)),
        dict(provider_id=1, valid_from=D(2023, 1, 11), valid_to=None, weekly_hours=money("3.50")),  # overlaps, no end
        dict(provider_id=2, valid_from=D(2023, 3, 31), valid_to=D(2023, 3, 31), weekly_hours=money(10)),
        dict(provider_id=2, valid_from=D(2023, 3, 9), valid_to=D(2023, 3, 8), weekly_hours=money(40)),  # ends first
        dict(provider_id=2, valid_from=None, weekly_hours=money(40)), dict(provider_id=2, weekly_hours=None),
        dict(provider_id=None), dict(provider_id=9)]
    providers = table(spark, "providers", [{"provider_id": 1}, {"provider_id": 2, "last_name": None}, {"provider_id": 3}])
    got = {(r.provider_id, r.year, r.month): tuple(r)[4:] for r in capacity.provider_capacity_utilization(
        providers, table(spark, "encounters", visits), table(spark, "provider_schedules", periods)).collect()}
    assert got == {
        (1, 2023, 1): (600, 24.5, 40.8),    # 14 days of 1 hour and 21 of half an hour; February has no visit
        (1, 2023, 3): (0, 15.5, 0.0),
        (2, 2023, 3): (0, 1.43, 0.0),
        (3, 2023, 3): (60, 0.0, None)}


def test_diagnosis_spellings_are_staged_once_and_rejects_are_kept_as_delivered(spark):
    codes = ["F15.0", "f150 ", "F15 0", "\tF15.0 ", "F15", "z72.8", "F15.", "15F", "F15.01234", "", None, "F.150", "ß15"]
    raw = table(spark, "diagnoses", [{"patient_id": 1, "icd_code": c} for c in codes]
                + [{"patient_id": 2, "icd_code": "F15.0"}] * 2)
    patients = table(spark, "patients", [{"patient_id": 1}])
    staged = st.stg_diagnoses(raw, patients)
    assert sorted(tuple(r) for r in staged.collect()) == [(1, "F15"), (1, "F15.0"), (1, "Z72.8")]
    assert sorted(st.stg_diagnoses(staged, patients).collect()) == sorted(staged.collect())
    rejected = sorted(map(str, (tuple(r) for r in quarantine.diagnosis_quarantine(raw, patients).collect())))
    assert rejected == sorted(map(str, [(1, c, "invalid_code") for c in codes[6:]] + [(2, "F15.0", "unknown_patient")] * 2))


def test_diagnosis_job_replaces_both_tables(spark, tmp_path):
    out = str(tmp_path / "diagnoses")
    first = jobs.stg_diagnoses(spark, data_dir("odd"), out).count()
    assert jobs.stg_diagnoses(spark, data_dir("odd"), out).count() == first > 0
    rejected = jobs.tables.read_table_set(spark, out, ["diagnosis_quarantine"])["diagnosis_quarantine"]
    assert {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()} == {"unknown_patient", "invalid_code"}


def test_incidence_counts_active_patients_as_long_as_they_are_observed(spark):
    day = lambda n: D(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(10, "AMA"), (10, "Transferred"), (20, "AMA"), (None, None), (30, None)]
    people = [dict(patient_id=k, intake_date=day(0), discharge_date=None if end is None else day(end), discharge_reason=why)
              for k, (end, why) in enumerate(rows)]
    people += [dict(patient_id=10, intake_date=day(85)),                                     # observed for 15 days only
               dict(patient_id=11, intake_date=day(5), discharge_date=day(1), discharge_reason="AMA"),
               dict(patient_id=12, intake_date=day(0), discharge_reason="AMA"),              # no date
               dict(patient_id=13, intake_date=day(100)), dict(patient_id=14, intake_date=None)]
    got = {(r.discharge_reason, r.day): (r.at_risk, r.discharges, round(r.cumulative_pct, 6))
           for r in outcomes.discharge_incidence(table(spark, "patients", people), day(100)).collect()}
    # Six are observed at first; two of them leave on day 10, and one is last seen on day 15.
    assert got == {("AMA", 10): (6, 1, round(100 / 6, 6)), ("Transferred", 10): (6, 1, round(100 / 6, 6)),
                   ("AMA", 20): (3, 1, round(100 / 6 + 100 * (4 / 6) / 3, 6)),
                   (None, 30): (2, 1, round(100 * (4 / 6) * (2 / 3) / 2, 6))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_values_add_up_to_each_years_totals(spark, folder):
    by_year = queries.provider_adjusted_performance(spark, data_dir(folder)).groupBy("year").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("no_shows", "expected_no_shows", "total_revenue", "expected_revenue")])
    for r in by_year.collect():
        assert r.expected_no_shows == pytest.approx(r.no_shows) and r.expected_revenue == pytest.approx(r.total_revenue)


def test_expected_values_follow_the_caseload(spark):
    enc = [dict(encounter_id=k, patient_id=1, provider_id=1 + k % 2, visit_date=D(2023, 1, 1 + k), visit_type=None,
                show_status="No Show" if k < 2 else "Show") for k in range(6)]
    enc.append(dict(encounter_id=9, patient_id=1, provider_id=5, visit_date=D(2023, 2, 1), visit_type="Group Therapy"))
    bills = [dict(billing_id=e["encounter_id"], encounter_id=e["encounter_id"], amount_paid=money(10 * e["encounter_id"]))
             for e in enc]
    got = {r.provider_id: r for r in casemix.provider_adjusted_performance(
        table(spark, "providers", [{"provider_id": 1}]), table(spark, "patients", [{"patient_id": 1}]),
        table(spark, "encounters", enc), table(spark, "billing", bills)).collect()}
    assert (got[1].no_shows, got[1].expected_no_shows, got[1].no_show_ratio) == (1, pytest.approx(1), pytest.approx(1))
    assert (got[1].total_revenue, got[1].expected_revenue) == (Decimal("60.00"), pytest.approx(75))
    assert got[5].provider_name is None and got[5].no_show_ratio is None and got[5].revenue_ratio == pytest.approx(1)


def test_columns_are_described_by_value(spark):
    rows = [(2, "b", dt.datetime(2024, 1, 31, 8, 5), Decimal("9.50")), (10, "", None, Decimal("120.50")), (10, "é", None, None)]
    df = spark.createDataFrame(rows, "n bigint, s string, at timestamp, paid decimal(10,2)")
    got = {r.column_name: tuple(r)[2:] for r in dictionary.describe_columns("t", df).collect()}
    assert got["n"] == ("bigint", 3, 0, 2, "2", "10")
    assert got["s"] == ("string", 3, 0, 3, "", "é")
    assert got["at"][1:4] == (3, 2, 1) and got["at"][4] == df.select(F.expr("date_format(max(at), 'yyyy-MM-dd HH:mm:ss')")).first()[0] + ".000000"
    assert got["paid"] == ("decimal(10,2)", 3, 1, 2, "9.50", "120.50")
    empty = {r.column_name: tuple(r)[3:] for r in dictionary.describe_columns("t", df.limit(0)).collect()}
    assert empty["n"] == (0, 0, 0, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attrition_model_beats_days_since_the_last_visit(spark, folder):
    s, cutoff = Staged(spark, data_dir(folder)), attrition.DEFAULT_CUTOFF
    end = cutoff + dt.timedelta(days=attrition.DEFAULT_HORIZON)
    facts = s.encounters.groupBy("patient_id").agg(
        F.datediff(F.lit(cutoff), F.max(F.when(F.col("visit_date") < cutoff, F.col("visit_date")))).cast("double").alias("away"),
        F.when(F.count_if((F.col("visit_date") >= cutoff) & (F.col("visit_date") < end)) == 0, 1.0).otherwise(0.0).alias("lost"))
    current = facts.filter("away is not null").join(
        s.patients.filter(F.col("discharge_date").isNull() | (F.col("discharge_date") >= cutoff)), "patient_id", "left_semi")
    scored = prediction_job.patient_attrition_prediction(spark, data_dir(folder))
    both = current.join(scored, "patient_id").cache()
    assert both.count() == current.count() == scored.count()
    assert both.filter("attrition_probability between 0 and 1").count() == both.count()
    auc = lambda c: BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="lost").evaluate(both)
    assert auc("attrition_probability") > auc("away")


def test_snapshots_match_a_plain_count(spark):
    rng, cutoff = random.Random(5), D(2024, 1, 1)
    rows = [(p, D(2022, 1, 1) + dt.timedelta(days=rng.randrange(729)), rng.choice([0, 0, 5, 200]), rng.choice(["Show", "No Show"]))
            for p in range(6) for _ in range(1 if p == 5 else 25)]
    rows = [(p, d, dt.datetime.combine(d, dt.time(9)) + dt.timedelta(days=late), s) for p, d, late, s in rows]
    rows = [r for r in rows if r[2] < dt.datetime(2024, 1, 1)]
    got = {(r.patient_id, r.snapshot): (r.visits, r.days_since_visit, r.visits_90, r.attrition) for r in attrition.patient_snapshots(
        spark.createDataFrame(rows, "patient_id long, visit_date date, recorded_at timestamp, show_status string"), cutoff, 60).collect()}
    want, of = {}, defaultdict(list)
    for p, d, at, _ in rows:
        of[p].append((d, at.date()))
    for p, visits in of.items():
        for t in attrition.snapshot_dates(cutoff, 60):
            ages = [(t - d).days for d, at in visits if d < t and at < t]
            if ages:
                lost = not any(0 <= (d - t).days < 60 for d, _ in visits)
                want[p, t] = (len(ages), min(ages), sum(a <= 90 for a in ages), float(lost))
    assert got == want
