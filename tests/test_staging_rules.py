"""Staging rules on hand-built rows, including NULLs and repeated rows."""

from __future__ import annotations

from carepulse.operators import quality, staging
from rows import D, table


def test_lowest_id_per_visit_wins_and_copies_collapse(spark):
    pat = table(spark, "patients", [{"patient_id": 1, "intake_date": D(2023, 1, 5)}])
    enc = table(spark, "encounters", [
        {"encounter_id": 12, "patient_id": 1, "visit_date": D(2023, 2, 1), "visit_type": "A"},
        {"encounter_id": 10, "patient_id": 1, "visit_date": D(2023, 2, 1), "visit_type": "B"},
        {"encounter_id": 11, "patient_id": 1, "visit_date": D(2023, 2, 1), "show_status": "No Show"},
        {"encounter_id": 20, "patient_id": 1, "visit_date": D(2023, 1, 5)},   # on intake day
        {"encounter_id": 20, "patient_id": 1, "visit_date": D(2023, 1, 5)},   # delivered twice
        {"encounter_id": 30, "patient_id": 1, "visit_date": D(2023, 1, 4)},   # before intake
        {"encounter_id": 40, "patient_id": 1, "provider_id": None},
        {"encounter_id": 50, "patient_id": 9},                                 # unknown patient
        {"encounter_id": 60, "patient_id": 1, "visit_date": None},
    ])
    got = {(r.encounter_id, r.visit_type)
           for r in staging.stg_encounters(enc, pat).collect()}
    assert got == {(10, "B"), (20, "Individual Therapy")}
    assert staging.stg_encounters(enc, pat).count() == 2


def test_billing_checks_raw_encounters_and_amounts(spark):
    enc = table(spark, "encounters", [
        {"encounter_id": 1, "patient_id": 1, "provider_id": None},
        {"encounter_id": 2, "patient_id": 1},
        {"encounter_id": 2, "patient_id": 1},
    ])
    bill = table(spark, "billing", [
        {"billing_id": 100, "encounter_id": 1},                                   # provider-less visit
        {"billing_id": 101, "encounter_id": 2, "amount_billed": 50, "amount_paid": 50},
        {"billing_id": 102, "encounter_id": 2, "amount_paid": None},
        {"billing_id": 103, "encounter_id": None},
        {"billing_id": 104, "encounter_id": 2, "amount_billed": 50, "amount_paid": 50.01},
        {"billing_id": 105, "encounter_id": 2, "amount_billed": None},
    ])
    kept = sorted(r.billing_id for r in staging.stg_billing(bill, enc).collect())
    assert kept == [100, 101]
    assert [r.billing_id for r in quality.dq_overpayments(bill).collect()] == [104]
    assert [r.billing_id for r in quality.dq_orphan_billing(bill, enc).collect()] == [103]
    over = quality.dq_overpayments(bill).collect()[0]
    assert str(over.overpayment_amount) == "0.01"


def test_city_standardization_is_one_literal_pass(spark):
    pat = table(spark, "patients", [
        {"patient_id": 1, "city": "Alder   Bay"},
        {"patient_id": 2, "city": "Alder    Bay"},
        {"patient_id": 3, "city": "\tAlder Bay"},
        {"patient_id": 4, "city": "Alder Bay "},
        {"patient_id": 5, "city": None},
        {"patient_id": 6, "city": "  alder bay "},
        {"patient_id": 7, "city": "Santa Lucı́a"},
    ])
    got = {r.patient_id: r.city for r in staging.stg_patients(pat).collect()}
    assert got[1] == "ALDER  BAY"
    assert got[2] == "ALDER  BAY"
    assert got[3] == "\tALDER BAY"
    assert got[4] == "ALDER BAY "
    assert got[5] is None
    assert got[6] == "ALDER BAY"
    assert got[7] == "SANTA LUCÍA"
    assert staging.stg_patients(pat).count() == 7


def test_city_audits_compare_exactly(spark):
    pat = table(spark, "patients", [
        {"patient_id": 1, "city": "Alpha"},
        {"patient_id": 2, "city": "alpha"},
        {"patient_id": 3, "city": "Alpha "},
        {"patient_id": 4, "city": "Alpha"},
    ])
    assert [r.city for r in quality.dq_city_raw(pat).collect()] == ["Alpha", "Alpha ", "alpha"]
    assert [r.city_standardized for r in quality.dq_city_standardized(pat).collect()] == ["ALPHA"]
    spell = {r.city_raw: (r.canonical, r.changed) for r in quality.city_spelling_map(pat).collect()}
    assert spell == {"Alpha": (True, True), "alpha": (False, True), "Alpha ": (False, True)}
    assert quality.city_formatting_count(pat).collect()[0].affected_count == 2


def test_duplicate_groups_count_nulls_and_copies(spark):
    enc = table(spark, "encounters", [
        {"encounter_id": 1, "patient_id": 1, "provider_id": None},
        {"encounter_id": 2, "patient_id": 1, "provider_id": None},
        {"encounter_id": 3, "patient_id": 2},
        {"encounter_id": 3, "patient_id": 2},
        {"encounter_id": 4, "patient_id": 3},
    ])
    got = {(r.patient_id, r.provider_id, r.occurrence_count)
           for r in quality.dq_duplicate_encounters(enc).collect()}
    assert got == {(1, None, 2), (2, 1, 2)}
    assert quality.dq_missing_provider(enc).count() == 2


def test_city_audit_with_a_case_and_accent_insensitive_collation(spark):
    pat = table(spark, "patients", [
        {"patient_id": 1, "city": "Alpha"},
        {"patient_id": 2, "city": "alpha"},
        {"patient_id": 3, "city": "Álpha"},
        {"patient_id": 4, "city": "Beta"},
    ])
    got = [r.city for r in quality.dq_city_raw(pat, "UNICODE_CI_AI").collect()]
    assert got == ["Alpha", "Beta"]
    assert [r.city for r in quality.dq_city_raw(pat, "UTF8_LCASE").collect()] == [
        "Alpha", "Beta", "Álpha"]


def test_constraint_check_counts_planted_violations(spark):
    pat = table(spark, "patients", [{"patient_id": 1}, {"patient_id": 1}, {"patient_id": None},
                                    {"patient_id": 2}])
    prov = table(spark, "providers", [{"provider_id": 1}, {"provider_id": 2}])
    enc = table(spark, "encounters", [
        {"encounter_id": 5, "patient_id": 1}, {"encounter_id": 5, "patient_id": 1},
        {"encounter_id": 6, "patient_id": 9}, {"encounter_id": 7, "patient_id": None}])
    dx = table(spark, "diagnoses", [{"patient_id": 2}, {"patient_id": 8}, {"patient_id": 8}])
    bill = table(spark, "billing", [{"billing_id": 1, "encounter_id": 5}])
    got = {(r.table_name, r.constraint_name): r.violations
           for r in quality.check_constraints(pat, prov, enc, dx, bill).collect()}
    assert got == {("patients", "primary_key"): 3, ("providers", "primary_key"): 0,
                   ("encounters", "primary_key"): 2, ("billing", "primary_key"): 0,
                   ("encounters", "foreign_key_patient"): 1,
                   ("diagnoses", "foreign_key_patient"): 2}
