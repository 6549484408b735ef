"""Attrition: which current patients are likely to stop coming.

A model learns from the past what it then does for the present.  At several
earlier dates it sees each patient as known on that date (visits held and
recorded before it) and whether a visit followed within the horizon.  The same
features on the cutoff date give each current patient's probability.  Spark ML
fits the trees on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import checkpoint_dir

DEFAULT_CUTOFF = _dt.date(2024, 1, 1)
DEFAULT_HORIZON = 180
SNAPSHOTS = 6           # earlier dates to learn from
SNAPSHOT_STEP = 60      # days between them
RECENT_DAYS = (30, 90, 180)
FEATURES = ["days_since_visit", "days_since_first", "visits", "usual_gap", "gaps_missed", "no_show_share",
            "cancelled_share", *(f"visits_{d}" for d in RECENT_DAYS)]


def snapshot_dates(cutoff: _dt.date, horizon: int) -> list[_dt.date]:
    """The cutoff, then earlier dates whose horizon ends by the cutoff."""
    return [cutoff] + [cutoff - _dt.timedelta(days=horizon + k * SNAPSHOT_STEP) for k in range(SNAPSHOTS)]


def patient_snapshots(known_visits: DataFrame, cutoff: _dt.date, horizon: int) -> DataFrame:
    """One row per patient and snapshot date by which the patient had visited.

    ``known_visits`` has patient_id, visit_date, recorded_at and show_status of
    visits held and recorded before the cutoff.  ``attrition`` is 1 when none of
    them lies within the horizon after the snapshot; on the cutoff it has no meaning.
    Each visit is counted once per snapshot before anything is shuffled, so a
    patient with very many visits costs no more than others.
    """
    snapshot = F.explode(F.array(*[F.lit(d) for d in snapshot_dates(cutoff, horizon)])).alias("snapshot")
    rows = known_visits.select("patient_id", "visit_date", "recorded_at", "show_status", snapshot)
    seen = (F.col("visit_date") < F.col("snapshot")) & (F.col("recorded_at") < F.col("snapshot").cast("timestamp"))
    age = F.datediff("snapshot", "visit_date")
    counts = rows.filter(seen | (age <= 0) & (age > -horizon)).groupBy("patient_id", "snapshot").agg(
        F.count_if(seen).cast("double").alias("visits"),
        F.min(F.when(seen, age)).cast("double").alias("days_since_visit"),
        F.max(F.when(seen, age)).cast("double").alias("days_since_first"),
        F.count_if(seen & (F.col("show_status") == "No Show")).alias("_missed"),
        F.count_if(seen & (F.col("show_status") == "Cancelled")).alias("_cancelled"),
        *[F.count_if(seen & (age <= d)).cast("double").alias(f"visits_{d}") for d in RECENT_DAYS],
        F.when(F.count_if(age <= 0) == 0, 1.0).otherwise(0.0).alias("attrition")).filter("visits > 0")
    # A single visit has no gap; its patient counts as coming about once a month.
    gap = (F.col("days_since_first") - F.col("days_since_visit") + 30) / F.col("visits")
    return counts.withColumn("usual_gap", gap).withColumns({
        "gaps_missed": F.col("days_since_visit") / (F.col("usual_gap") + 1),
        "no_show_share": F.col("_missed") / F.col("visits"),
        "cancelled_share": F.col("_cancelled") / F.col("visits")}).drop("_missed", "_cancelled")


def patient_attrition_prediction(patients: DataFrame, s_encounters: DataFrame, known_visits: DataFrame,
                                 cutoff: _dt.date = DEFAULT_CUTOFF,
                                 horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """(patient_id, attrition_probability) for every patient who is current on ``cutoff``.

    Current patients have a staged visit before the cutoff and are not discharged
    by then.  Where all their visits were recorded later, nothing is known of
    them, and they get the average probability.  The model sees no discharge at
    all but to leave out, on each earlier date, the patients already gone by it.
    """
    checkpoint_dir(patients.sparkSession)
    gone = patients.select("patient_id", F.when(F.col("discharge_date") < F.lit(cutoff), F.col("discharge_date"))
                           .alias("_gone"))
    # Written once to the shared checkpoint folder: fitting reads the rows many times.
    snapshots = patient_snapshots(known_visits, cutoff, horizon).join(gone, "patient_id").filter(
        F.col("_gone").isNull() | (F.col("_gone") >= F.col("snapshot"))).checkpoint()
    past = snapshots.filter(F.col("snapshot") < F.lit(cutoff))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="attrition", maxIter=30, maxDepth=4, stepSize=0.1, subsamplingRate=0.7, seed=7),
    ]).fit(past)
    scored = model.transform(snapshots.filter(F.col("snapshot") == F.lit(cutoff))).select(
        "patient_id", vector_to_array("probability")[1].alias("_probability"))
    current = (s_encounters.filter(F.col("visit_date") < F.lit(cutoff)).select("patient_id").distinct()
               .join(gone.filter("_gone is null").select("patient_id"), "patient_id"))
    return current.join(scored, "patient_id", "left").select(
        "patient_id", F.coalesce("_probability", past.agg(F.avg("attrition")).scalar()).alias("attrition_probability"))
