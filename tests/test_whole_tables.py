"""Checks over whole test tables: partitions of raw rows, approximations, invariants."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carepulse.operators import approx, quality, quarantine, staging
from carepulse.operators import patients as pt, revenue as rv
from carepulse.plans.queries import Staged
from carepulse.sources.schemas import STG_BILLING_COLUMNS, STG_ENCOUNTERS_COLUMNS
from conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_kept_plus_quarantined_gives_back_raw(spark, folder):
    s = Staged(spark, data_dir(folder))
    raw_enc = s.raw.encounters
    q_enc = quarantine.encounter_quarantine(raw_enc, s.raw.patients)
    kept = (raw_enc.join(s.encounters.select("encounter_id"), "encounter_id", "left_semi")
            .dropDuplicates(["encounter_id"]))
    back = Counter(tuple(r) for r in kept.collect()) + Counter(
        tuple(r) for r in q_enc.drop("reject_reason").collect())
    assert back == Counter(tuple(r) for r in raw_enc.collect())
    assert set(r[0] for r in q_enc.select("reject_reason").distinct().collect()) <= set(
        quarantine.ENCOUNTER_REASONS)
    q_bill = quarantine.billing_quarantine(s.raw.billing, raw_enc)
    kept_b = s.raw.billing.join(s.billing.select("billing_id"), "billing_id", "left_semi")
    back_b = Counter(tuple(r) for r in kept_b.collect()) + Counter(
        tuple(r) for r in q_bill.drop("reject_reason").collect())
    assert back_b == Counter(tuple(r) for r in s.raw.billing.collect())
    recon = {(r.table_name, r.outcome): r.row_count for r in quarantine.staging_reconciliation(
        s.raw.patients, raw_enc, s.raw.billing).collect()}
    assert recon[("stg_encounters", "kept")] == s.encounters.count()
    assert recon[("stg_billing", "kept")] == s.billing.count()
    assert sum(v for (t, _), v in recon.items() if t == "stg_encounters") == raw_enc.count()
    assert sum(v for (t, _), v in recon.items() if t == "stg_billing") == s.raw.billing.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_staged_tables_are_unique_and_pass_the_audits(spark, folder):
    s = Staged(spark, data_dir(folder))
    enc = s.encounters.select(*STG_ENCOUNTERS_COLUMNS)
    assert enc.count() == enc.select("encounter_id").distinct().count()
    assert enc.count() == enc.select("patient_id", "provider_id", "visit_date").distinct().count()
    assert s.billing.select(*STG_BILLING_COLUMNS).count() == \
        s.billing.select("billing_id").distinct().count()
    assert quality.dq_missing_provider(enc).count() == 0
    assert quality.dq_duplicate_encounters(enc).count() == 0
    assert quality.dq_visit_before_intake(s.raw.patients, enc).count() == 0
    assert quality.dq_overpayments(s.billing).count() == 0


def _fold(city):
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", city).casefold())
    return "".join(c for c in folded if not unicodedata.combining(c))


@pytest.mark.parametrize("folder", FOLDERS)
def test_collated_cities_match_a_python_grouping(spark, folder):
    cities = [r.city for r in spark.read.parquet(f"{data_dir(folder)}/patients.parquet")
              .select("city").collect()]
    groups: dict = {}
    for c in cities:
        groups.setdefault(None if c is None else _fold(c), []).append(c)
    want = Counter()
    for members in groups.values():
        present = [m for m in members if m is not None]
        smallest = min(present) if present else None
        want[(smallest, len(set(members)), len(members))] += 1
    got = Counter(tuple(r) for r in quality.dq_city_collated(
        spark.read.parquet(f"{data_dir(folder)}/patients.parquet")).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts_stay_within_five_percent(spark, folder):
    s = Staged(spark, data_dir(folder))
    billed = rv.billed_visits(s.encounters, s.billing).join(
        s.patients.select("patient_id", "city", "referral_source"), "patient_id")
    exact_city = {r[0]: r[1] for r in billed.groupBy("city").agg(
        F.countDistinct("patient_id")).collect()}
    got_city = {r[0]: r[1] for r in approx.approx_patients_by_city(
        s.patients, s.encounters, s.billing).collect()}
    assert set(got_city) == set(exact_city)
    assert all(abs(got_city[k] - v) <= 0.05 * v for k, v in exact_city.items())
    exact_month = {(r[0], r[1]): r[2] for r in s.encounters.groupBy(
        F.year("visit_date"), F.month("visit_date")).agg(F.countDistinct("patient_id")).collect()}
    got_month = {(r[0], r[1]): r[2] for r in approx.approx_monthly_active_patients(
        s.encounters).collect()}
    assert set(got_month) == set(exact_month)
    assert all(abs(got_month[k] - v) <= 0.05 * v for k, v in exact_month.items())
    exact_dx = {r.icd_code: r.patient_count for r in rv.revenue_by_diagnosis(
        s.raw.diagnoses, s.encounters, s.billing).collect()}
    got_dx = {r[0]: r[1] for r in approx.approx_patients_by_diagnosis(
        s.raw.diagnoses, s.encounters, s.billing).collect()}
    assert set(got_dx) == set(exact_dx)
    assert all(abs(got_dx[k] - v) <= 0.05 * v for k, v in exact_dx.items())
    exact_ref = {r.referral_source: r.total_patients for r in pt.no_show_by_referral(
        s.patients, s.encounters).collect()}
    got_ref = {r[0]: r[1] for r in approx.approx_patients_by_referral(
        s.patients, s.encounters).collect()}
    assert set(got_ref) == set(exact_ref)
    assert all(abs(got_ref[k] - v) <= 0.05 * v for k, v in exact_ref.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_agree_with_each_other(spark, folder):
    s = Staged(spark, data_dir(folder))
    yearly = {r.year: r.total_revenue for r in rv.yearly_performance(s.encounters, s.billing).collect()}
    payer: dict = {}
    for r in rv.revenue_by_payer_year(s.encounters, s.billing).collect():
        payer[r.year] = payer.get(r.year, 0) + r.total_revenue
    assert payer == yearly
    for year, total in yearly.items():
        running = rv.monthly_running_revenue(s.encounters, s.billing, year).collect()
        assert running[-1].running_total == total
    new = sum(r.new_patients for r in pt.patient_retention(s.patients, s.encounters).collect())
    assert new == s.encounters.select("patient_id").distinct().count()
    tiers = pt.risk_tier_counts(s.patients, s.encounters, "2024-07-01").collect()
    assert sum(r.patient_count for r in tiers) == new


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            s = Staged(spark, folder)
            runs.append((Counter(tuple(r) for r in s.encounters.collect()),
                         Counter(tuple(r) for r in pt.patient_summary(
                             s.patients, s.encounters, s.billing, s.raw.diagnoses).collect())))
        assert runs[0] == runs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
