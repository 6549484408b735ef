"""Report semantics on hand-built rows: rounding, windows, ties, thresholds."""

from __future__ import annotations

import datetime as dt

import pytest

from carepulse.functions.expressions import money_per, percent, round_ratio
from carepulse.operators import patients as pt, providers as pv, revenue as rv, staging as st
from rows import D, table


def _enc(spark, rows):
    return st.stg_encounters(table(spark, "encounters", rows),
                             table(spark, "patients", [{"patient_id": p} for p in
                                                       sorted({r["patient_id"] for r in rows})]))


def test_half_away_from_zero_rounding(spark):
    df = spark.createDataFrame([(1, 16, 201, 2, -5, 200), (1, 8, 1, 40, 5, -200)],
                               "a long, b long, c long, n long, x long, y long")
    r = df.select(percent("a", "b").alias("p"), round_ratio("x", "y", 2).alias("q")).collect()
    assert r[0].p == 6.3 and r[1].p == 12.5
    assert r[0].q == -0.03 and r[1].q == -0.03
    cents = spark.createDataFrame([("2.01", 2), ("0.05", 2), ("1.00", 0)], "m string, n long")
    got = cents.select(money_per(cents.m.cast("decimal(20,2)"), "n", 2).alias("v")).collect()
    assert [g.v for g in got] == [1.01, 0.03, None]


def test_population_standard_deviation_threshold(spark):
    rows = []
    eid = 0
    for pid, n in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 10)]:
        for i in range(n):
            eid += 1
            rows.append({"encounter_id": eid, "patient_id": pid, "visit_date": D(2023, 1, 1 + i)})
    pat = table(spark, "patients", [{"patient_id": p, "first_name": f"P{p}"} for p in range(1, 6)])
    enc = st.stg_encounters(table(spark, "encounters", rows), pat)
    dx = table(spark, "diagnoses", [{"patient_id": 5, "icd_code": "F2"},
                                    {"patient_id": 5, "icd_code": "F1"},
                                    {"patient_id": 5, "icd_code": None}])
    out = pt.high_utilizers(st.stg_patients(pat), enc, dx, k=1.5).collect()
    # mean 4.0, population sd sqrt(10) = 3.162..., threshold 8.74
    assert len(out) == 1
    assert out[0].total_encounters == 10 and out[0].primary_diagnosis == "F1"
    assert out[0].clinic_avg == 4.0 and out[0].high_utilizer_threshold == 8.7
    no_dx = table(spark, "diagnoses", [{"patient_id": 1, "icd_code": "F1"}])
    assert pt.high_utilizers(st.stg_patients(pat), enc, no_dx).count() == 0


def test_retention_counts_skipped_years_as_returning(spark):
    enc = _enc(spark, [
        {"encounter_id": 1, "patient_id": 1, "visit_date": D(2021, 3, 1)},
        {"encounter_id": 2, "patient_id": 1, "visit_date": D(2023, 3, 1)},
        {"encounter_id": 3, "patient_id": 2, "visit_date": D(2023, 4, 1), "show_status": "No Show"},
    ])
    pat = table(spark, "patients", [{"patient_id": 1}, {"patient_id": 2}])
    got = {r.year: (r.new_patients, r.returning_patients, r.retention_rate)
           for r in pt.patient_retention(st.stg_patients(pat), enc).collect()}
    assert got == {2021: (1, 0, 0.0), 2023: (1, 1, 50.0)}
    cohort = {(r.cohort_year, r.active_year): (r.cohort_size, r.pct_of_cohort)
              for r in pt.retention_cohort_matrix(st.stg_patients(pat), enc).collect()}
    assert cohort == {(2021, 2021): (1, 100.0), (2021, 2023): (1, 100.0), (2023, 2023): (1, 100.0)}


def test_cadence_pools_gaps_within_the_year(spark):
    prov = table(spark, "providers", [{"provider_id": 1}, {"provider_id": 2, "first_name": "Solo"}])
    enc = _enc(spark, [
        {"encounter_id": 1, "patient_id": 1, "visit_date": D(2022, 12, 20)},
        {"encounter_id": 2, "patient_id": 1, "visit_date": D(2023, 1, 1)},
        {"encounter_id": 3, "patient_id": 2, "visit_date": D(2023, 1, 1)},
        {"encounter_id": 4, "patient_id": 3, "visit_date": D(2023, 1, 4), "show_status": "No Show"},
        {"encounter_id": 5, "patient_id": 1, "provider_id": 2, "visit_date": D(2023, 5, 1)},
    ])
    got = [(r.provider_name, r.avg_days_between_visits)
           for r in pv.provider_cadence(prov, enc, 2023).collect()]
    assert got == [("Ben Ng", 1.5)]
    years = {(r.year, r.provider_name): r.avg_days_between_visits
             for r in pv.provider_cadence_all_years(prov, enc).collect()}
    assert years == {(2023, "Ben Ng"): 1.5}


def test_top_patients_breaks_ties_by_name_then_payer_nulls_last(spark):
    pats = [{"patient_id": i, "first_name": f"N{i:02d}", "last_name": "X"} for i in range(1, 12)]
    pats.append({"patient_id": 12, "first_name": None})
    pat = table(spark, "patients", pats)
    enc_rows = [{"encounter_id": i, "patient_id": i} for i in range(1, 13)]
    enc = st.stg_encounters(table(spark, "encounters", enc_rows), pat)
    bill = st.stg_billing(table(spark, "billing", [{"billing_id": i, "encounter_id": i}
                                                   for i in range(1, 13)]),
                          table(spark, "encounters", enc_rows))
    top = pt.top_patients(st.stg_patients(pat), enc, bill, k=10).collect()
    assert [r.patient_name for r in top] == [f"N{i:02d} X" for i in range(1, 11)]


def test_monthly_change_skips_missing_months(spark):
    enc_rows = [{"encounter_id": 1, "patient_id": 1, "visit_date": D(2023, 1, 5)},
                {"encounter_id": 2, "patient_id": 1, "visit_date": D(2023, 3, 5)},
                {"encounter_id": 3, "patient_id": 1, "visit_date": D(2022, 12, 5)}]
    enc = _enc(spark, enc_rows)
    bill = st.stg_billing(table(spark, "billing", [
        {"billing_id": 1, "encounter_id": 1, "amount_paid": 50},
        {"billing_id": 2, "encounter_id": 2, "amount_paid": 70},
        {"billing_id": 3, "encounter_id": 3, "amount_paid": 10},
    ]), table(spark, "encounters", enc_rows))
    got = [(r.month, str(r.monthly_change), r.trend)
           for r in rv.monthly_revenue_change(enc, bill, 2023).collect()]
    assert got == [(1, "None", "No Change"), (3, "20.00", "Increase")]
    run = [(r.month, str(r.running_total)) for r in rv.monthly_running_revenue(enc, bill, 2023).collect()]
    assert run == [(1, "50.00"), (3, "120.00")]
    yoy = {r.year: (r.encounter_change_pct, r.revenue_change_pct)
           for r in rv.revenue_yoy_change(enc, bill).collect()}
    assert yoy == {2022: (None, None), 2023: (100.0, 1100.0)}


def test_diagnosis_revenue_credits_every_code_and_repeat(spark):
    enc_rows = [{"encounter_id": 1, "patient_id": 1}]
    enc = _enc(spark, enc_rows)
    bill = st.stg_billing(table(spark, "billing", [{"billing_id": 1, "encounter_id": 1,
                                                    "amount_paid": 100}]),
                          table(spark, "encounters", enc_rows))
    dx = table(spark, "diagnoses", [{"patient_id": 1, "icd_code": "A"},
                                    {"patient_id": 1, "icd_code": "B"},
                                    {"patient_id": 1, "icd_code": "B"}])
    got = {r.icd_code: (r.patient_count, str(r.total_revenue))
           for r in rv.revenue_by_diagnosis(dx, enc, bill).collect()}
    assert got == {"A": (1, "100.00"), "B": (1, "200.00")}


@pytest.mark.parametrize("no_shows,visits,days,tier", [
    (3, 10, 500, "Medium Risk"),    # rate 30.0 is not above 30; 500 days is not above 500
    (3, 20, 300, "Low Risk"),       # rate 15.0, 300 days
    (0, 1, 501, "High Risk"),
    (1, 3, 10, "High Risk"),        # 33.3
])
def test_risk_thresholds_are_strict(spark, no_shows, visits, days, tier):
    as_of = dt.date(2024, 7, 1)
    last = as_of - dt.timedelta(days=days)
    rows = [{"encounter_id": i, "patient_id": 1, "visit_date": last - dt.timedelta(days=i),
             "show_status": "No Show" if i < no_shows else "Show"} for i in range(visits)]
    pat = table(spark, "patients", [{"patient_id": 1, "intake_date": D(2000, 1, 1)}])
    enc = st.stg_encounters(table(spark, "encounters", rows), pat)
    r = pt.patient_risk(st.stg_patients(pat), enc, as_of).collect()[0]
    assert (r.days_since_last_visit, r.risk_classification) == (days, tier)


def test_discharge_shares_use_all_patients(spark):
    pat = st.stg_patients(table(spark, "patients", [
        {"patient_id": 1}, {"patient_id": 2}, {"patient_id": 3, "discharge_date": D(2023, 1, 1)},
        {"patient_id": 4, "discharge_reason": "AMA"}]))
    got = {r.discharge_status: (r.patient_count, r.pct_of_total)
           for r in pt.discharge_breakdown(pat).collect()}
    assert got == {"Still Active": (3, 75.0), "AMA": (1, 25.0)}
    share = {r.discharge_reason: r.pct_of_discharged
             for r in pt.discharge_share_of_discharged(pat).collect()}
    assert share == {"AMA": 100.0}


def test_duration_outliers_are_far_from_the_median_of_their_type(spark):
    minutes = {1: 50, 2: 50, 3: 60, 4: 24, 5: 100, 6: 101, 7: None}
    visits = table(spark, "encounters", [
        {"encounter_id": i, "patient_id": i, "provider_id": 1 + i % 2, "duration_minutes": m}
        for i, m in minutes.items()] + [
        {"encounter_id": 8, "patient_id": 8, "visit_type": None, "duration_minutes": 10},
        {"encounter_id": 9, "patient_id": 9, "visit_type": None, "duration_minutes": 90}])
    found = pv.duration_outliers_by_visit_type(visits)
    # Medians: 55 minutes for the named type, 50 for visits without a type.
    assert sorted(tuple(r)[:2] + tuple(r)[4:] for r in found.collect()) == [
        (4, 1, 24, 55.0, 2, 5), (8, 1, 10, 50.0, 2, 5)]


def test_revenue_share_ranks_ties_together_across_ranges(spark):
    paid = [100, 400, 100, 300, 100]
    ids = range(1, len(paid) + 1)
    providers = table(spark, "providers", [{"provider_id": i, "last_name": f"N{i}"} for i in ids])
    visits = table(spark, "encounters", [{"encounter_id": i, "patient_id": i, "provider_id": i} for i in ids])
    bills = table(spark, "billing", [{"billing_id": i, "encounter_id": i, "amount_billed": 500, "amount_paid": p}
                                     for i, p in zip(ids, paid)])
    share = pv.provider_revenue_share(providers, visits, bills)
    assert [tuple(r)[3:] for r in share.collect()] == [
        (40.0, 1, 40.0), (30.0, 2, 70.0), (10.0, 3, 100.0), (10.0, 3, 100.0), (10.0, 3, 100.0)]
