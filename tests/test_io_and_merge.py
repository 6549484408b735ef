"""Typed ingest, published writes, and incremental staging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators import incremental
from carepulse.plans import jobs
from carepulse.plans.queries import Staged
from carepulse.plans.registry import QUERIES
from carepulse.sources import tables
from carepulse.sources.monthly import SMALL_FILES, Change, MonthlyTables
from carepulse.sources.raw import SchemaMismatch, load_raw_tables, read_table
from conftest import data_dir
from rows import D, table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_reader_rejects_a_changed_schema(spark):
    folder = tempfile.mkdtemp(prefix="carepulse-schema-")
    bad = spark.read.parquet(f"{data_dir('sf0.001')}/billing.parquet").withColumn(
        "amount_paid", F.col("amount_paid").cast("double"))
    bad.write.parquet(f"{folder}/billing.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "billing")
    extra = spark.read.parquet(f"{data_dir('sf0.001')}/providers.parquet").withColumn("x", F.lit(1))
    extra.write.parquet(f"{folder}/providers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "providers")


def test_raw_layer_keeps_every_row_unchanged(spark):
    out = tempfile.mkdtemp(prefix="carepulse-raw-")
    counts = {r.table_name: r.row_count for r in jobs.raw_load(spark, data_dir("odd"), out).collect()}
    raw = load_raw_tables(spark, data_dir("odd"))
    for name, df in raw.as_dict().items():
        assert counts[name] == df.count()
        assert _rows(tables.read_table(spark, out, name)) == _rows(df)


def test_staging_rerun_replaces_output_and_partial_runs_stay_invisible(spark):
    out = tempfile.mkdtemp(prefix="carepulse-stg-")
    first = sorted(tuple(r) for r in jobs.staging_build(spark, data_dir("sf0.001"), out).collect())
    second = sorted(tuple(r) for r in jobs.staging_build(spark, data_dir("sf0.001"), out).collect())
    assert first == second
    published = tables.latest_set(spark, out)
    # A run that stopped between two tables is not seen by readers.
    s = Staged(spark, data_dir("sf0.001"))
    s.patients.limit(3).write.parquet(f"{out}/version=99999999999999999999-x/stg_patients")
    assert tables.latest_set(spark, out) == published
    again = Staged(spark, data_dir("sf0.001"), out)
    assert _rows(again.patients) == _rows(s.patients)
    assert _rows(again.encounters) == _rows(s.encounters)


def test_staging_has_one_default_folder_for_each_export(spark):
    jobs.staging_build(spark, data_dir("sf0.001"))
    folder = jobs.staging_folder(spark, data_dir("sf0.001"))
    first = tables.latest_set(spark, folder)
    jobs.staging_build(spark, data_dir("sf0.001") + "/")
    assert tables.latest_set(spark, folder) > first
    assert jobs.staging_folder(spark, data_dir("odd")) != folder


def test_reports_read_the_published_staging_layer(spark):
    out = jobs.write_staging(spark, data_dir("odd"), tempfile.mkdtemp(prefix="carepulse-stg-"))
    for name in ("yearly_performance", "top_patients", "revenue_by_diagnosis", "high_utilizers"):
        report = QUERIES[name](spark, data_dir("odd"), staging=out)
        assert _rows(report) == _rows(QUERIES[name](spark, data_dir("odd")))
        assert not [f for f in report.inputFiles() if f.endswith(("/encounters.parquet", "/billing.parquet"))]


def test_report_suite_publishes_what_each_report_returns(spark):
    suite = jobs.run_report_suite(spark, data_dir("odd"))
    counts = {r.report_name: r.row_count for r in suite.summary.collect()}
    assert len(counts) == 14
    for name, published in suite.reports.items():
        want = _rows(QUERIES[name](spark, data_dir("odd")))
        assert _rows(published) == want, name
        assert counts[name] == sum(want.values())


def test_load_rejects_one_changed_file_among_many(spark):
    good = spark.read.parquet(f"{data_dir('sf0.001')}/providers.parquet")
    for changed in (good.withColumnRenamed("role", "job"), good.withColumn("role", F.lit(1)),
                    good.drop("role"), good.drop("specialty")):
        folder = tempfile.mkdtemp(prefix="carepulse-drift-")
        good.write.parquet(f"{folder}/providers.parquet")
        changed.write.mode("append").parquet(f"{folder}/providers.parquet")
        with pytest.raises(SchemaMismatch):
            read_table(spark, folder, "providers", every_file=True)


def test_load_accepts_a_file_whose_column_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="carepulse-empty-column-")
    good = spark.read.parquet(f"{data_dir('sf0.001')}/providers.parquet")
    good.write.parquet(f"{folder}/providers.parquet")
    good.withColumn("specialty", F.lit(None).cast("string")).write.mode("append").parquet(f"{folder}/providers.parquet")
    assert read_table(spark, folder, "providers", every_file=True).count() == 2 * good.count()


def test_load_rejects_changed_text_exports(spark):
    good = spark.read.parquet(f"{data_dir('sf0.001')}/providers.parquet")
    names = good.columns
    swapped = good.select(names[0], names[2], names[1], *names[3:])
    unparsable = good.withColumn("hire_date", F.lit("soon"))
    for changed, why in ((swapped, "CSV header does not conform"), (unparsable, "MALFORMED_RECORD")):
        folder = tempfile.mkdtemp(prefix="carepulse-drift-")
        changed.write.option("header", "true").csv(f"{folder}/providers.csv")
        with pytest.raises((PySparkException, Py4JJavaError), match=why):
            read_table(spark, folder, "providers", "csv").collect()
    folder = tempfile.mkdtemp(prefix="carepulse-drift-")
    good.withColumnRenamed("role", "job").write.json(f"{folder}/providers.json")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "providers", "json", every_file=True)


def _merge_equals_rebuild(spark, first, second):
    base = tempfile.mkdtemp(prefix="carepulse-merge-")
    incremental.merge_into(spark, base, *first)
    incremental.merge_into(spark, base, *second)
    again = incremental.merge_into(spark, base, *second)
    state = incremental.load_state(spark, base)
    full = [a.unionByName(b) for a, b in zip(first, second)]
    # A repeated patient id carries identical values; the raw table holds it once.
    full[0] = full[0].dropDuplicates(["patient_id"])
    from carepulse.operators import staging
    rebuilt = staging.stage_all(*full)
    assert _rows(state.stg_patients) == _rows(rebuilt[0].dropDuplicates(["patient_id"]))
    assert _rows(state.stg_encounters) == _rows(rebuilt[1])
    assert _rows(state.stg_billing) == _rows(rebuilt[2].dropDuplicates(["billing_id"]))
    return {r.table_name: r.row_count for r in again.collect()}


def test_merge_handles_late_lower_ids_late_patients_and_late_encounters(spark):
    p1 = table(spark, "patients", [{"patient_id": 1}])
    e1 = table(spark, "encounters", [
        {"encounter_id": 20, "patient_id": 1, "visit_date": D(2023, 2, 1), "show_status": "No Show"},
        {"encounter_id": 30, "patient_id": 2, "visit_date": D(2023, 3, 1)},   # patient arrives later
    ])
    b1 = table(spark, "billing", [
        {"billing_id": 1, "encounter_id": 20},
        {"billing_id": 2, "encounter_id": 40},                                # encounter arrives later
        {"billing_id": 3, "encounter_id": 20, "amount_paid": 500},            # overpaid
    ])
    p2 = table(spark, "patients", [{"patient_id": 2}, {"patient_id": 1}])
    e2 = table(spark, "encounters", [
        {"encounter_id": 10, "patient_id": 1, "visit_date": D(2023, 2, 1)},   # lower-id copy
        {"encounter_id": 40, "patient_id": 9},
        {"encounter_id": 20, "patient_id": 1, "visit_date": D(2023, 2, 1), "show_status": "No Show"},
    ])
    b2 = table(spark, "billing", [{"billing_id": 1, "encounter_id": 20}])
    counts = _merge_equals_rebuild(spark, (p1, e1, b1), (p2, e2, b2))
    assert counts == {"stg_patients": 2, "stg_encounters": 2, "stg_billing": 2}


def test_merge_of_a_split_export_equals_a_full_build(spark):
    raw = load_raw_tables(spark, data_dir("odd"))
    cut = F.lit("2022-09-01").cast("timestamp")
    early = F.coalesce(F.col("intake_date") < F.lit(D(2022, 3, 1)), F.lit(True))
    first = (raw.patients.filter(early), raw.encounters.filter(F.col("recorded_at") < cut),
             raw.billing.filter(F.col("recorded_at") < cut))
    second = (raw.patients.filter(~early), raw.encounters.filter(F.col("recorded_at") >= cut),
              raw.billing.filter(F.col("recorded_at") >= cut))
    _merge_equals_rebuild(spark, first, second)


def _files(base):
    return {os.path.join(folder, name) for folder, _, names in os.walk(base) for name in names
            if name.endswith(".parquet") and "manifest" not in folder}


def test_a_delivery_rewrites_only_the_months_it_changes(spark):
    base = tempfile.mkdtemp(prefix="carepulse-months-")
    raw = load_raw_tables(spark, data_dir("odd"))
    incremental.merge_into(spark, base, raw.patients, raw.encounters, raw.billing)
    before, visits = _files(base), _rows(incremental.load_state(spark, base).stg_encounters)
    # The same rows again change nothing.
    incremental.merge_into(spark, base, raw.patients, raw.encounters, raw.billing)
    assert not [f for f in _files(base) - before if "/pending_" not in f]
    # One late visit of a known patient, with its bill, touches one month of each table.
    patient = raw.patients.filter("intake_date < '2022-01-01'").first().patient_id
    late = table(spark, "encounters", [{"encounter_id": 10 ** 9, "patient_id": patient, "provider_id": 77,
                                        "visit_date": D(2022, 5, 3), "recorded_at": dt.datetime(2024, 3, 5)}])
    bill = table(spark, "billing", [{"billing_id": 10 ** 9, "encounter_id": 10 ** 9,
                                     "recorded_at": dt.datetime(2024, 4, 9)}])
    before = _files(base)
    incremental.merge_into(spark, base, raw.patients.limit(0), late, bill)
    new = {f.split(base + "/")[1].split("/version=")[0] for f in _files(base) - before if "/pending_" not in f}
    assert new == {"stg_encounters/in_month=2022-05", "encounter_ids/in_month=2024-03", "stg_billing/in_month=2022-05"}
    after = _rows(incremental.load_state(spark, base).stg_encounters)
    assert after - visits == _rows(late.drop("recorded_at")) and not visits - after


def test_rows_that_stay_in_a_month_are_copied_until_their_files_get_too_many(spark):
    held = MonthlyTables(spark, tempfile.mkdtemp(prefix="carepulse-copied-"))
    schema, files = T.StructType().add("id", "long"), []
    for k in range(SMALL_FILES + 2):
        new = spark.createDataFrame([(k, "2023-05")], "id long, in_month string")
        held.publish({"visits": Change(new, ["2023-05"], held.read("visits", schema, ["2023-05"]))})
        rows = held.read("visits", schema)
        assert sorted(r.id for r in rows.collect()) == list(range(k + 1))
        files.append(len(rows.inputFiles()))
    assert files[1] == 2  # the first row was not shuffled into one file with the second
    assert files[-1] == 1


def test_a_merge_that_stops_changes_nothing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="carepulse-stop-")
    raw = load_raw_tables(spark, data_dir("odd"))
    early = raw.encounters.filter("recorded_at < '2022-06-01'")
    incremental.merge_into(spark, base, raw.patients, early, raw.billing)
    before = _rows(incremental.load_state(spark, base).stg_encounters)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the manifest")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_table", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_into(spark, base, raw.patients, raw.encounters, raw.billing, "run-2")
    assert _rows(incremental.load_state(spark, base).stg_encounters) == before
    incremental.merge_into(spark, base, raw.patients, raw.encounters, raw.billing, "run-2")
    assert _rows(incremental.load_state(spark, base).stg_encounters) == _rows(Staged(spark, data_dir("odd")).encounters)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_exports_read_with_the_declared_schema(spark, fmt):
    folder = tempfile.mkdtemp(prefix=f"carepulse-{fmt}-")
    raw = load_raw_tables(spark, data_dir("odd"))
    for name, df in raw.as_dict().items():
        writer = df.write
        if fmt == "csv":
            writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                      .option("ignoreTrailingWhiteSpace", "false"))
        writer.format(fmt).save(f"{folder}/{name}.{fmt}")
    again = load_raw_tables(spark, folder, fmt)
    for name, df in raw.as_dict().items():
        assert again.as_dict()[name].schema == df.schema
        assert _rows(again.as_dict()[name]) == _rows(df)
