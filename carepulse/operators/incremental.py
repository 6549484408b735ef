"""Incremental maintenance of the staging layer from new raw deliveries.

A delivery may repeat earlier rows, add import copies and late rows, and add
patients or encounters that earlier rows referred to.  Raw keys are never
updated in place, so a repeated patient or bill id carries identical values.

Besides the three staged tables the state keeps what later rows can change:

* ``pending_encounters``: rows with a provider whose patient has not been
  delivered yet; they are retried when that patient arrives;
* ``encounter_ids``: the distinct raw encounter ids seen so far, which decide
  whether a bill's encounter exists;
* ``pending_bills``: bills with valid amounts whose encounter id has not been
  seen yet.

Every table is kept by month: patients by intake, encounters and their bills by
visit, ids by the time they were recorded.  All copies of a row share its month,
so a merge compares a delivery with the months it falls into, and rewrites only
those in which something changes.  Other months are read, if at all, for two
narrow lookups: intake dates of patients and ids of encounters.  Merging the
same delivery twice changes nothing, and the result equals a full rebuild over
all rows delivered so far.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.staging import (
    amount_valid,
    has_provider,
    lowest_id_per_visit,
    on_or_after_intake,
    staging_row_counts,
    stg_patients,
)
from carepulse.sources.monthly import Change, MonthlyTables, month_of, months_in
from carepulse.sources.schemas import (
    BILLING,
    ENCOUNTERS,
    PATIENTS,
    STG_BILLING_COLUMNS,
    STG_ENCOUNTERS_COLUMNS,
    VISIT_KEY,
)

_STG_ENCOUNTERS = T.StructType([ENCOUNTERS[c] for c in STG_ENCOUNTERS_COLUMNS])
_STG_BILLING = T.StructType([BILLING[c] for c in STG_BILLING_COLUMNS])
STATE = {
    "stg_patients": PATIENTS,
    "stg_encounters": _STG_ENCOUNTERS,
    "stg_billing": _STG_BILLING,
    "pending_encounters": _STG_ENCOUNTERS,
    "encounter_ids": T.StructType([ENCOUNTERS["encounter_id"], T.StructField("visit_month", T.StringType())]),
    "pending_bills": _STG_BILLING,
}


@dataclass(frozen=True)
class StagingState:
    stg_patients: DataFrame
    stg_encounters: DataFrame
    stg_billing: DataFrame

    def row_counts(self) -> DataFrame:
        return staging_row_counts(self.stg_patients, self.stg_encounters, self.stg_billing)


class StagingMerge:
    """One delivery on its way into the tables; nothing shows before :meth:`publish`.

    ``changes`` has what happens to each table merged so far.
    """

    def __init__(self, held: MonthlyTables):
        self.held = held
        self.changes: dict[str, Change] = {}
        self._kept: list[DataFrame] = []

    def read(self, name: str, months: list[str] | None = None) -> DataFrame:
        """Rows of a table before this merge."""
        return self.held.read(name, STATE[name], months)

    def current(self, name: str, months: list[str]) -> DataFrame:
        """Rows of a table in some months, with what this merge changes."""
        change = self.changes[name]
        return self.read(name, [m for m in months if m not in change.months]).unionByName(
            change.all_rows().filter(F.col("in_month").isin(months)))

    def _keep(self, df: DataFrame) -> DataFrame:
        """Hold rows of the delivery that several steps use."""
        self._kept.append(df.persist())
        return self._kept[-1]

    def _add(self, name: str, key: str, rows: DataFrame) -> DataFrame:
        """Append one row for each key that its month does not hold yet, and return them."""
        earlier = self.read(name, months_in(rows)).select(key)
        return self._append(name, rows.dropDuplicates([key]).join(earlier, key, "left_anti"))

    def _append(self, name: str, rows: DataFrame) -> DataFrame:
        new = self._keep(rows.select(*STATE[name].names, "in_month"))
        months = months_in(new)
        self.changes[name] = Change(new, months, self.read(name, months))
        return new

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table of waiting rows, which is small, as a whole."""
        rows = self._keep(rows.withColumn("in_month", F.lit("none")))
        months = ["none"] if name in self.held.versions or not rows.isEmpty() else []
        self.changes[name] = Change(rows, months)

    def patients(self, patients: DataFrame) -> DataFrame:
        """Stage patients; returns all that are known now."""
        new = self._add("stg_patients", "patient_id", stg_patients(patients).withColumn(
            "in_month", month_of("intake_date")))
        return self.read("stg_patients").unionByName(new)

    def encounters(self, encounters: DataFrame, patients: DataFrame) -> None:
        """Stage delivered visits, and waiting ones whose patient is among ``patients`` by now."""
        arrived = encounters.filter(has_provider() & F.col("patient_id").isNotNull()).select(*STG_ENCOUNTERS_COLUMNS)
        waiting = self.read("pending_encounters").select(*STG_ENCOUNTERS_COLUMNS)
        intake = patients.select("patient_id", "intake_date", F.lit(True).alias("_known"))
        tagged = self._keep(arrived.unionByName(waiting).join(intake, "patient_id", "left")
                            .withColumn("in_month", month_of("visit_date")))
        self._replace("pending_encounters", tagged.filter("_known is null").select(*STG_ENCOUNTERS_COLUMNS)
                      .dropDuplicates(["encounter_id"]))

        valid = tagged.filter(on_or_after_intake())
        earlier = self.read("stg_encounters", months_in(valid)).select(*VISIT_KEY, F.col("encounter_id").alias("_held"))
        better = self._keep(lowest_id_per_visit(valid).join(earlier, VISIT_KEY, "left")
                            .filter("_held is null or encounter_id < _held")
                            .select(*STG_ENCOUNTERS_COLUMNS, "in_month", "_held"))
        months = months_in(better)
        # Counted first, so that Spark knows how few they are and need not shuffle the visits that stay.
        replaced = self._keep(better.filter("_held is not null").select(F.col("_held").alias("encounter_id")))
        stay = self.read("stg_encounters", months)
        if replaced.count():
            stay = stay.join(replaced, "encounter_id", "left_anti").select(*STG_ENCOUNTERS_COLUMNS, "in_month")
        self.changes["stg_encounters"] = Change(better.drop("_held"), months, stay)

    def bills(self, billing: DataFrame, encounters: DataFrame) -> None:
        """Stage delivered bills, and waiting ones, whose encounter has been delivered by now."""
        new_ids = self._add("encounter_ids", "encounter_id", encounters.filter("encounter_id is not null").select(
            "encounter_id", month_of("visit_date").alias("visit_month"), month_of("recorded_at")))
        ids = self.read("encounter_ids").unionByName(new_ids).select("encounter_id", "visit_month")
        waiting = self.read("pending_bills").select(*STG_BILLING_COLUMNS)
        fresh = (billing.filter(amount_valid() & F.col("encounter_id").isNotNull()).select(*STG_BILLING_COLUMNS)
                 .unionByName(waiting))
        # Copies of a bill name the same encounter, so all steps share one shuffle by encounter.
        found = self._keep(fresh.join(ids, "encounter_id", "left").dropDuplicates(["encounter_id", "billing_id"]))
        ready = found.filter("visit_month is not null").withColumnRenamed("visit_month", "in_month")
        earlier = (self.read("stg_billing", months_in(ready)).groupBy("encounter_id")
                   .agg(F.collect_set("billing_id").alias("_held")))
        self._append("stg_billing", ready.join(earlier, "encounter_id", "left")
                     .filter("_held is null or not array_contains(_held, billing_id)"))
        self._replace("pending_bills", found.filter("visit_month is null").select(*STG_BILLING_COLUMNS))

    def publish(self, run_id: str | None = None) -> None:
        """Write the changed months and show them to readers, all at once."""
        self.held.publish(self.changes, run_id)
        for df in self._kept:
            df.unpersist()


def load_state(spark: SparkSession, base: str) -> StagingState:
    """The staged tables as last published under ``base``."""
    held = MonthlyTables(spark, base)
    if not held.versions:
        raise FileNotFoundError(f"no published staging state under {base}")
    return StagingState(**{f.name: held.read(f.name, STATE[f.name]).drop("in_month") for f in fields(StagingState)})


def merge_into(spark: SparkSession, base: str, patients: DataFrame, encounters: DataFrame,
               billing: DataFrame, run_id: str | None = None) -> DataFrame:
    """Merge a delivery into the tables published under ``base`` (or start them), publish
    the months that change, and return the staged tables' row counts."""
    merge = StagingMerge(MonthlyTables(spark, base))
    merge.encounters(encounters, merge.patients(patients))
    merge.bills(billing, encounters)
    merge.publish(run_id)
    return load_state(spark, base).row_counts()
