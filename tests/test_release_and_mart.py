"""De-identified releases, the dashboard mart, charge capture and revenue drivers."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from carepulse.operators import charges, release, revenue
from carepulse.plans import jobs, queries
from carepulse.plans.queries import Staged
from carepulse.sources import tables
from conftest import data_dir
from rows import D, table


def test_released_visits_keep_codes_and_hide_ids(spark):
    folder, crosswalk, out = data_dir("odd"), *(tempfile.mkdtemp(prefix="carepulse-release-") for _ in range(2))
    visits = jobs.deidentified_release(spark, folder, out, crosswalk)
    staged = Staged(spark, folder)
    codes = tables.read_table(spark, crosswalk, "visit_code")
    linked = visits.join(codes, "visit_code").join(staged.encounters.select(
        "encounter_id", "patient_id", "visit_date", F.col("show_status").alias("status")), "encounter_id").collect()
    assert len(linked) == visits.count() == staged.encounters.count() == visits.select("visit_code").distinct().count()
    assert all(r.visit_year == r.visit_date.year and r.show_status == r.status for r in linked)
    pairs = {(r.patient_id, r.patient_code) for r in linked}
    assert len(pairs) == len({p for p, _ in pairs}) == len({c for _, c in pairs})
    paid = staged.billing.join(staged.encounters, "encounter_id").agg(F.sum("amount_paid")).first()[0]
    assert visits.agg(F.sum("amount_paid")).first()[0] == paid
    # No released value is an id, a name or a city, and a second release keeps the codes.
    secret = {str(v) for r in staged.raw.patients.select("patient_id", "first_name", "last_name", "city").collect()
              for v in r if v} | {str(r.encounter_id) for r in linked}
    for name in ("patients", "visits", "bills", "diagnoses"):
        released = tables.read_table_set(spark, out, [name])[name]
        assert "date" not in dict(released.dtypes).values() and released.count() > 0
        texts = [c for c, kind in released.dtypes if kind in ("string", "bigint")]
        assert not secret & {str(v) for r in released.select(texts).distinct().collect() for v in r}
    again = jobs.deidentified_release(spark, folder, tempfile.mkdtemp(prefix="carepulse-release-"), crosswalk)
    assert Counter(again.collect()) == Counter(visits.collect())


def test_age_in_completed_years(spark):
    dates = [(D(1980, 5, 2), D(2020, 5, 1), 39), (D(1980, 5, 2), D(2020, 5, 2), 40), (D(2000, 2, 29), D(2021, 2, 28), 20),
             (D(2000, 2, 29), D(2021, 3, 1), 21), (D(2000, 2, 29), D(2020, 2, 29), 20), (D(1920, 1, 1), D(2020, 1, 1), 90),
             (None, D(2020, 1, 1), None), (D(2021, 1, 1), D(2020, 1, 1), None), (D(2020, 1, 1), D(2020, 1, 1), 0)]
    df = spark.createDataFrame(dates, "birth date, visit date, age int")
    assert all(r.age == r.found for r in df.withColumn("found", release.completed_years("birth", "visit")).collect())


def test_mart_is_complete_and_agrees_with_the_reports(spark):
    folder, out = data_dir("odd"), tempfile.mkdtemp(prefix="carepulse-mart-")
    facts = jobs.dashboard_mart_build(spark, folder, out, tempfile.mkdtemp(prefix="carepulse-stg-"))
    assert facts.agg(F.sum("visit_count")).first()[0] == Staged(spark, folder).encounters.count()
    revenue_by_year = {r.year: r.paid for r in facts.groupBy(F.year("visit_date").alias("year")).agg(
        F.sum("amount_paid").alias("paid")).collect()}
    assert revenue_by_year == {r.year: r.total_revenue for r in queries.yearly_performance(spark, folder).collect()}
    dims = tables.read_table_set(spark, out, ["patients", "providers", "dates", "patient_diagnoses"])
    for name, key in (("patients", "patient_id"), ("providers", "provider_id"), ("dates", "visit_date")):
        assert facts.join(dims[name], key, "left_anti").count() == 0
        assert dims[name].count() == dims[name].select(key).distinct().count()
    assert dims["providers"].filter("is_placeholder").count() > 0
    again = jobs.dashboard_mart_build(spark, folder, out, tempfile.mkdtemp(prefix="carepulse-stg-"))
    assert Counter(again.collect()) == Counter(facts.collect())


def test_bills_on_import_copies_count_once_for_the_kept_visit(spark):
    visit = {"patient_id": 1, "visit_date": D(2023, 5, 2)}
    raw = table(spark, "encounters", [
        {**visit, "encounter_id": 10}, {**visit, "encounter_id": 20}, {**visit, "encounter_id": 20},
        {"encounter_id": 30, "patient_id": 2}, {"encounter_id": 40, "patient_id": 3, "show_status": "No Show"},
        {"encounter_id": 50, "patient_id": 4, "show_status": "Cancelled"}])
    bills = table(spark, "billing", [
        {"billing_id": 1, "encounter_id": 10}, {"billing_id": 2, "encounter_id": 20, "amount_paid": None},
        {"billing_id": 3, "encounter_id": 40, "amount_billed": None, "amount_paid": 5},
        {"billing_id": 4, "encounter_id": 40, "amount_paid": 1}, {"billing_id": 5, "encounter_id": None}])
    staged = raw.filter("encounter_id <> 20").drop("recorded_at")
    found = {(r.encounter_id, r.finding): (r.bills, r.amount_billed, r.amount_paid)
             for r in charges.charge_capture_audit(staged, raw, bills).collect()}
    assert found == {
        (10, "billed_repeatedly"): (2, Decimal(200), Decimal(80)), (30, "not_billed"): (0, Decimal(0), Decimal(0)),
        (40, "billed_repeatedly"): (2, Decimal(100), Decimal(6)), (40, "paid_without_attendance"): (2, Decimal(100), Decimal(6))}


def test_revenue_drivers_of_hand_written_years(spark):
    rows = [(2021, "Private", 100), (2021, "Private", 50), (2021, "Medicare", 30),  # the clinic grows from 3 visits to 4
            (2022, "Private", 80), (2022, None, 7), (2022, None, 0), (2022, "Medicare", 31), (2024, "Private", 9)]
    visits = table(spark, "encounters", [{"encounter_id": k, "patient_id": k, "visit_date": D(y, 3, 1)}
                                         for k, (y, _, _) in enumerate(rows)]).drop("recorded_at")
    bills = table(spark, "billing", [{"billing_id": k, "encounter_id": k, "insurance_type": payer, "amount_paid": paid}
                                     for k, (_, payer, paid) in enumerate(rows)])
    found = {(r.year, r.insurance_type): tuple(map(float, tuple(r)[3:]))
             for r in revenue.revenue_change_drivers(visits, bills).collect()}
    assert found == {(2022, "Private"): (-70, 50, 5, -125), (2022, "Medicare"): (1, 10, 1, -10), (2022, None): (7, 0, 0, 7)}


def test_revenue_effects_add_up_to_the_yearly_change(spark):
    folder = data_dir("sf0.01")
    yearly = {r.year: r.total_revenue for r in queries.yearly_performance(spark, folder).collect()}
    drivers = queries.revenue_change_drivers(spark, folder)
    change = {r.year: (r.change, r.effects) for r in drivers.groupBy("year").agg(
        F.sum("revenue_change").alias("change"),
        F.sum(F.col("volume_effect") + F.col("rate_effect") + F.col("mix_effect")).alias("effects")).collect()}
    assert change == {y: (yearly[y] - yearly[y - 1],) * 2 for y in yearly if y - 1 in yearly}
