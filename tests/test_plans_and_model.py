"""Physical plans stay on the JVM and prune; the no-show model beats its baseline."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carepulse.functions.expressions import money_change_percent, round_ratio
from carepulse.operators import approx, prediction
from carepulse.plans.queries import Staged
from carepulse.plans.registry import QUERIES
from conftest import data_dir

WRITING = {"raw_load", "staging_build", "report_suite", "no_show_prediction"}
PYTHON_ALLOWED = {"dq_city_collated"}


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITING))
def test_plans_have_no_cartesian_products_or_row_python(spark, name):
    text = plan_of(QUERIES[name](spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in text


def test_year_filter_reaches_the_scan(spark):
    text = plan_of(QUERIES["provider_scorecard"](spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(visit_date,2023-01-01)" in text
    assert "LessThan(visit_date,2024-01-01)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_of(QUERIES["yearly_performance"](spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and not any("recorded_at" in s or "duration_minutes" in s for s in schemas)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_show_model_beats_referral_baseline(spark, folder):
    s = Staged(spark, data_dir(folder))
    scored = prediction.no_show_prediction(s.patients, s.encounters, s.raw.encounters)
    eligible = s.encounters.filter(
        (F.col("visit_date") >= F.lit(prediction.DEFAULT_CUTOFF))
        & F.col("show_status").isin(prediction.LABELLED))
    assert scored.count() == eligible.count() == scored.select("encounter_id").distinct().count()
    bounds = scored.agg(F.min("no_show_probability"), F.max("no_show_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    labels = eligible.select("encounter_id", F.when(
        F.col("show_status") == "No Show", 1.0).otherwise(0.0).alias("label"))
    base = prediction.referral_baseline(s.patients, s.encounters, s.raw.encounters)
    assert prediction.roc_auc(scored, labels) >= prediction.roc_auc(base, labels)


def test_attendance_recorded_late_does_not_change_earlier_predictions(spark):
    import datetime as dt

    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(days=n)
    rows = [(1, 7, 1, day(0), "t", "No Show", day(400)), (2, 7, 1, day(10), "t", "Show", day(10)),
            (3, 7, 1, day(20), "t", "Show", day(20)), (4, 7, 1, day(900), "t", "Show", day(900))]
    enc = spark.createDataFrame(rows, "encounter_id long, patient_id long, provider_id long, visit_date date,"
                                      " visit_type string, show_status string, recorded_at date")
    pat = spark.createDataFrame([(7, "r")], "patient_id long, referral_source string")
    out = {r.encounter_id: r for r in prediction.no_show_features(pat, enc, enc, day(15)).collect()}
    assert 1 not in out  # held before the cutoff, recorded after it
    assert [round(math.expm1(out[k].prior_visits_log)) for k in (2, 3, 4)] == [0, 1, 3]
    assert [round(math.expm1(out[k].days_since_previous)) for k in (2, 3, 4)] == [0, 10, 880]


def test_ratios_are_exact_at_large_sums(spark):
    row = spark.range(1).select(
        money_change_percent(F.lit("166700000000000.00").cast("decimal(20,2)"),
                             F.lit("100000000000000.00").cast("decimal(20,2)")).alias("change"),
        round_ratio(F.lit(10 ** 17) * 1, F.lit(3 * 10 ** 17), 3).alias("third"),
        round_ratio(F.lit(-5), F.lit(1000), 2).alias("half"), round_ratio(F.lit(1), F.lit(0), 1).alias("none")).first()
    assert tuple(row) == (66.7, 0.333, -0.01, None)


def test_approximate_counts_of_small_groups(spark):
    groups = spark.range(3000).select(F.col("id").alias("g"), F.explode(F.sequence(F.lit(0), F.col("id") % 19 + 1)).alias("k"))
    off = (groups.withColumn("patient_id", F.xxhash64("g", "k")).groupBy("g")
           .agg(approx._approx().alias("n"), F.count("*").alias("exact"))
           .filter(F.abs(F.col("n") - F.col("exact")) > 0.05 * F.col("exact")))
    assert off.count() == 0
