"""How treatment ends over time, with patients who are still active counted properly."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discharge_incidence(patients: DataFrame, as_of: _dt.date) -> DataFrame:
    """Cumulative incidence of each discharge reason by length of stay, per payer.

    Patients not discharged before ``as_of`` count as at risk for as long as they
    have been observed (the Aalen-Johansen estimator), so recent intakes don't
    make discharges look rare.  Patients discharged before their intake, or with
    a reason but no date, are left out.  They are counted per payer and day of
    stay first; the running sums see those days only.
    """
    left = F.coalesce(F.col("discharge_date") < F.lit(as_of), F.lit(False))
    contradictory = (F.coalesce(F.col("discharge_date") < F.col("intake_date"), F.lit(False))
                     | F.col("discharge_date").isNull() & F.col("discharge_reason").isNotNull())
    stay = F.datediff(F.when(left, F.col("discharge_date")).otherwise(F.lit(as_of)), "intake_date")
    per_reason = (patients.filter((F.col("intake_date") < F.lit(as_of)) & ~contradictory)
                  .groupBy("insurance_type", stay.alias("day"), left.alias("_left"),
                           F.when(left, F.col("discharge_reason")).alias("discharge_reason"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    per_day = per_reason.groupBy("insurance_type", "day").agg(
        F.sum("_n").alias("_ended"),
        F.coalesce(F.sum(F.when(F.col("_left"), F.col("_n"))), F.lit(0)).alias("_discharged"),
        F.collect_list(F.when(F.col("_left"), F.struct("discharge_reason", F.col("_n").alias("discharges"))))
        .alias("_reasons"))
    payer = Window.partitionBy("insurance_type")
    earlier = payer.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("insurance_type", "discharge_reason").orderBy("day")
    return (per_day
            .withColumn("at_risk", F.sum("_ended").over(payer.orderBy(F.desc("day"))))
            .withColumn("_remaining", F.coalesce(
                F.product(1 - F.col("_discharged") / F.col("at_risk")).over(earlier), F.lit(1.0)))
            .select("insurance_type", "day", "at_risk", "_remaining", F.inline("_reasons"))
            .select("insurance_type", "discharge_reason", "day", "at_risk", "discharges",
                    (100 * F.sum(F.col("_remaining") * F.col("discharges") / F.col("at_risk")).over(so_far))
                    .alias("cumulative_pct")))
