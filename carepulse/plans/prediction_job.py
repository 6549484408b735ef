"""Predictions over a raw export folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import attrition, prediction, staging as st
from carepulse.plans.queries import Staged


def no_show_prediction(spark: SparkSession, path: str,
                       cutoff: _dt.date = prediction.DEFAULT_CUTOFF) -> DataFrame:
    s = Staged(spark, path)
    return prediction.no_show_prediction(s.patients, s.encounters, s.raw.encounters, cutoff)


def patient_attrition_prediction(spark: SparkSession, path: str, cutoff: _dt.date = attrition.DEFAULT_CUTOFF,
                                 horizon: int = attrition.DEFAULT_HORIZON) -> DataFrame:
    """The model learns from visits staged out of what was held and recorded before ``cutoff``."""
    s = Staged(spark, path)
    known = s.raw.encounters.filter((F.col("visit_date") < F.lit(cutoff))
                                    & (F.col("recorded_at") < F.lit(cutoff).cast("timestamp")))
    recorded = known.groupBy("encounter_id").agg(F.min("recorded_at").alias("recorded_at"))
    visits = st.stg_encounters(known, s.raw.patients).join(recorded, "encounter_id")
    return attrition.patient_attrition_prediction(s.raw.patients, s.encounters, visits, cutoff, horizon)
