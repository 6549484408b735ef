"""No-show prediction for upcoming visits.

Training rows are staged visits before the cutoff whose status is 'Show'
(label 0) or 'No Show' (label 1).  Every feature of a visit uses only what is
known by its visit date:

* the patient's earlier attendance: visits and no-shows on strictly earlier
  dates, shrunk toward the referral-source rate when the history is short;
* days since the patient's previous visit and the number of earlier visits;
* no-show rates of the referral source, provider and visit type among the
  training visits (unseen values fall back to the overall training rate).

A patient's history is accumulated over one row per (patient, visit date),
so a patient with very many visits costs at most one row per calendar day in
the window.  The model is Spark ML logistic regression, trained with
distributed gradient aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import checkpoint_dir

DEFAULT_CUTOFF = _dt.date(2024, 1, 1)
LABELLED = ["Show", "No Show"]
HISTORY_PRIOR = 3.0      # pseudo-visits that pull a short history toward its referral rate
CATEGORY_PRIOR = 20.0    # pseudo-visits that pull a rare provider or visit type toward the mean
FEATURES = ["referral_rate", "patient_rate", "prior_visits_log", "provider_rate",
            "visit_type_rate", "days_since_previous", "first_visit"]


def _label() -> Column:
    return (F.when(F.col("show_status") == "No Show", F.lit(1.0))
            .when(F.col("show_status") == "Show", F.lit(0.0)))


def _rate_table(train: DataFrame, key: str, overall: Column, prior: float,
                out: str) -> DataFrame:
    """Smoothed training no-show rate per value of ``key`` (NULL is a value)."""
    return (train.groupBy(key)
            .agg(F.sum("label").alias("_ns"), F.count(F.lit(1)).alias("_n"))
            .select(F.col(key).alias(f"_{out}_key"),
                    ((F.col("_ns") + F.lit(prior) * overall) / (F.col("_n") + F.lit(prior)))
                    .alias(out)))


def no_show_features(s_patients: DataFrame, s_encounters: DataFrame, recorded: DataFrame,
                     cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per labelled staged visit with its features, label and a train/score flag.

    ``recorded`` has encounter_id and recorded_at of the raw encounters: a visit
    uses, and the model learns from, only attendance recorded before it.
    """
    visits = (s_encounters.select("encounter_id", "patient_id", "provider_id", "visit_date",
                                  "visit_type", "show_status")
              .withColumn("label", _label()))
    # Attendance counts from the day after the visit was both held and recorded.
    known = recorded.groupBy("encounter_id").agg(F.to_date(F.min("recorded_at")).alias("_recorded"))
    visits = visits.join(known, "encounter_id").withColumn(
        "_known", F.greatest("visit_date", "_recorded"))
    day = lambda date: F.datediff(F.col(date), F.lit(_dt.date(1970, 1, 1)))
    nothing = F.lit(None).cast("long")
    timeline = (
        visits.filter(F.col("label").isNotNull())
        .select("patient_id", day("_known").alias("_day"), "label", day("visit_date").alias("_held"),
                nothing.alias("encounter_id"))
        .unionByName(visits.select(
            "patient_id", day("visit_date").alias("_day"), F.lit(None).cast("double").alias("label"),
            F.lit(None).cast("int").alias("_held"), "encounter_id")))
    before = (Window.partitionBy("patient_id").orderBy("_day")
              .rangeBetween(Window.unboundedPreceding, -1))
    history = timeline.select(
        "encounter_id",
        F.count("label").over(before).cast("double").alias("_prior_n"),
        F.coalesce(F.sum("label").over(before), F.lit(0.0)).alias("_prior_ns"),
        (F.col("_day") - F.max("_held").over(before)).alias("_gap"),
    ).filter(F.col("encounter_id").isNotNull())
    labelled = (visits.filter(F.col("label").isNotNull())
                .join(history, "encounter_id")
                .join(s_patients.select("patient_id", "referral_source"), "patient_id")
                .withColumn("is_train", F.col("_known") < F.lit(cutoff))
                .filter(F.col("is_train") | (F.col("visit_date") >= F.lit(cutoff))))
    train = labelled.filter("is_train")
    overall = train.agg(F.avg("label")).scalar()
    ref = _rate_table(train, "referral_source", overall, 0.0, "referral_rate")
    prov = _rate_table(train, "provider_id", overall, CATEGORY_PRIOR, "provider_rate")
    vtype = _rate_table(train, "visit_type", overall, CATEGORY_PRIOR, "visit_type_rate")
    out = (labelled
           .join(ref, F.col("referral_source").eqNullSafe(F.col("_referral_rate_key")), "left")
           .join(prov, F.col("provider_id").eqNullSafe(F.col("_provider_rate_key")), "left")
           .join(vtype, F.col("visit_type").eqNullSafe(F.col("_visit_type_rate_key")), "left"))
    ref_rate = F.coalesce(F.col("referral_rate"), overall)
    return out.select(
        "encounter_id", "visit_date", "label", "is_train",
        ref_rate.alias("referral_rate"),
        ((F.col("_prior_ns") + F.lit(HISTORY_PRIOR) * ref_rate)
         / (F.col("_prior_n") + F.lit(HISTORY_PRIOR))).alias("patient_rate"),
        F.log1p("_prior_n").alias("prior_visits_log"),
        F.coalesce(F.col("provider_rate"), overall).alias("provider_rate"),
        F.coalesce(F.col("visit_type_rate"), overall).alias("visit_type_rate"),
        F.log1p(F.coalesce(F.col("_gap"), F.lit(0)).cast("double"))
        .alias("days_since_previous"),
        F.when(F.col("_prior_n") == 0, 1.0).otherwise(0.0).alias("first_visit"))


def no_show_prediction(s_patients: DataFrame, s_encounters: DataFrame, recorded: DataFrame,
                       cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """(encounter_id, no_show_probability) for labelled staged visits on or after ``cutoff``."""
    checkpoint_dir(s_encounters.sparkSession)
    # Written once to the shared checkpoint folder: the model reads the
    # training rows once per iteration and scoring reads the rest.
    feats = no_show_features(s_patients, s_encounters, recorded, cutoff).checkpoint(eager=True)
    train = feats.filter("is_train")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=1e-4, standardization=True),
    ]).fit(train)
    scored = model.transform(feats.filter(~F.col("is_train")))
    return scored.select("encounter_id",
                         vector_to_array("probability")[1].alias("no_show_probability"))


def referral_baseline(s_patients: DataFrame, s_encounters: DataFrame, recorded: DataFrame,
                      cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The baseline score: each visit's referral-source no-show rate among training visits."""
    feats = no_show_features(s_patients, s_encounters, recorded, cutoff)
    return feats.filter(~F.col("is_train")).select(
        "encounter_id", F.col("referral_rate").alias("no_show_probability"))


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``no_show_probability`` against ``label``, ties averaged."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scores.join(labels.select("encounter_id", "label"), "encounter_id")
    return BinaryClassificationEvaluator(rawPredictionCol="no_show_probability",
                                         labelCol="label",
                                         metricName="areaUnderROC").evaluate(joined)
