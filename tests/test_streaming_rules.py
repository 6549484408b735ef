"""Streaming staging and dashboards on hand-built arrivals.

Files land one by one; each trigger reads one file, so every file is its own
micro-batch.
"""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter
from decimal import Decimal

from carepulse.streaming import jobs, staging
from rows import D, table


def _land(df, folder: str, name: str, order: int) -> None:
    target = os.path.join(folder, name, f"batch={order:03d}")
    df.coalesce(1).write.parquet(target)
    stamp = time.time() - 10_000 + order
    for f in os.listdir(target):
        os.utime(os.path.join(target, f), (stamp, stamp))


def test_late_lower_id_copy_and_early_bill(spark):
    raw = tempfile.mkdtemp(prefix="carepulse-stream-raw-")
    landing = tempfile.mkdtemp(prefix="carepulse-stream-landing-")
    out = tempfile.mkdtemp(prefix="carepulse-stream-out-")
    table(spark, "patients", [{"patient_id": 1, "intake_date": D(2022, 1, 1)}]).write.parquet(
        f"{raw}/patients.parquet")
    visit = {"patient_id": 1, "visit_date": D(2023, 5, 2)}
    _land(table(spark, "encounters", [{**visit, "encounter_id": 20, "show_status": "Show"},
                                      {"encounter_id": 30, "patient_id": 1,
                                       "visit_date": D(2023, 6, 1)}]), landing, "encounters", 1)
    _land(table(spark, "billing", [{"billing_id": 1, "encounter_id": 20, "amount_paid": 80},
                                   {"billing_id": 2, "encounter_id": 10, "amount_paid": 5},
                                   {"billing_id": 3, "encounter_id": 40, "amount_paid": 7}]),
          landing, "billing", 1)
    # Later: a lower-id copy of the May visit with another status, the June visit again,
    # and the encounter that bill 3 was waiting for.
    _land(table(spark, "encounters", [{**visit, "encounter_id": 10, "show_status": "No Show"},
                                      {"encounter_id": 30, "patient_id": 1,
                                       "visit_date": D(2023, 6, 1)},
                                      {"encounter_id": 40, "patient_id": 1,
                                       "visit_date": D(2023, 6, 9)}]), landing, "encounters", 2)

    staged = jobs.encounters_stream_staging(spark, landing, raw, out, 1)
    assert sorted(r.encounter_id for r in staged.collect()) == [10, 30, 40]
    bills = jobs.billing_stream_staging(spark, landing, out + "-bills", 1)
    assert sorted(r.billing_id for r in bills.collect()) == [1, 2, 3]

    daily = {r.visit_date: (r.encounters, r.no_shows, r.unique_patients)
             for r in jobs.daily_activity_stream(spark, landing, raw,
                                                 tempfile.mkdtemp(prefix="carepulse-daily-"),
                                                 1).collect()}
    assert daily == {D(2023, 5, 2): (1, 1, 1), D(2023, 6, 1): (1, 0, 1), D(2023, 6, 9): (1, 0, 1)}

    monthly = Counter(tuple(r) for r in jobs.monthly_revenue_stream(
        spark, landing, raw, tempfile.mkdtemp(prefix="carepulse-monthly-"), 1).collect())
    # May: only bill 2 belongs to the surviving encounter 10; June: bill 3 for encounter 40.
    assert monthly == Counter({(2023, 5, 1, Decimal("5.00")): 1, (2023, 6, 1, Decimal("7.00")): 1})


def test_replaced_files_and_matched_bills_do_not_pile_up(spark):
    landing = tempfile.mkdtemp(prefix="carepulse-stream-landing-")
    out = tempfile.mkdtemp(prefix="carepulse-stream-out-")
    for k in range(6):  # each bill arrives a file before its encounter
        _land(table(spark, "encounters", [{"encounter_id": k, "patient_id": k}]), landing, "encounters", k)
        _land(table(spark, "billing", [{"billing_id": k, "encounter_id": k + 1}]), landing, "billing", k)
    bills = jobs.billing_stream_staging(spark, landing, out, 1)
    assert sorted(r.billing_id for r in bills.collect()) == [0, 1, 2, 3, 4]
    assert [r.billing_id for r in staging.read_maintained(spark, out, "pending_bills").collect()] == [5]
    for name in ("stg_billing", "encounter_ids", "pending_bills"):
        months = os.path.join(out, name)
        assert all(len(os.listdir(os.path.join(months, m))) <= 2 for m in os.listdir(months) if m.startswith("in_month"))
