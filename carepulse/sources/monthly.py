"""Tables kept month by month, of which a run rewrites only the months it changes.

Rows of one month and one run lie in ``<base>/<table>/in_month=<month>/version=<run id>``.
A small published manifest names the version that holds each month, so readers
see all changes of a run at once, and a run that stopped part-way changes
nothing.  Months that a run leaves alone keep pointing to their old files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.session import TASK_BYTES
from carepulse.sources import tables

#: Files that a month may have, however small, before they are put together.
SMALL_FILES = 8
MANIFEST = "manifest"
_MANIFEST_COLUMNS = "table_name string, in_month string, version string"


def month_of(column: str) -> Column:
    """Month of a date or time as text, ``none`` for NULL."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none")).alias("in_month")


def months_in(df: DataFrame) -> list[str]:
    """The distinct months of ``df``; a few hundred at most."""
    return sorted(r.in_month for r in df.select("in_month").distinct().collect())


@dataclass(frozen=True)
class Change:
    """New rows of a table, the months that are written anew, and the held rows that stay in them."""
    rows: DataFrame
    months: list[str]
    stay: DataFrame | None = None

    def all_rows(self) -> DataFrame:
        return self.rows if self.stay is None else self.stay.unionByName(self.rows)


class MonthlyTables:
    """The tables under ``base`` as of the newest published manifest.

    An object that publishes many times, as a stream does, removes the files
    that it wrote itself and has replaced, one publication later: readers that
    started with the manifest before still find theirs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.versions: dict[str, dict[str, str]] = {}
        self._own_runs: set[str] = set()
        self._replaced: list[str] = []
        if tables.latest_version(spark, self.base, MANIFEST):
            for r in tables.read_table(spark, self.base, MANIFEST).collect():
                self.versions.setdefault(r.table_name, {})[r.in_month] = r.version

    def _folder(self, name: str, month: str, version: str) -> str:
        return f"{self.base}/{name}/in_month={month}/version={version}"

    def read(self, name: str, schema: T.StructType, months: list[str] | None = None) -> DataFrame:
        """Rows of ``name`` in the given months, or in all, with in_month as last column."""
        schema = T.StructType([*schema.fields, T.StructField("in_month", T.StringType())])
        held = self.versions.get(name, {})
        folders = [self._folder(name, m, held[m]) for m in (held if months is None else months) if m in held]
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        return (self.spark.read.schema(stored).option("basePath", f"{self.base}/{name}")
                .parquet(*folders).select(schema.names))

    def publish(self, changes: dict[str, Change], run_id: str | None = None) -> None:
        """Replace months of several tables at once; a month without rows leaves its table."""
        run_id = run_id or tables.new_run_id()
        changes = {name: change for name, change in changes.items() if change.months}
        with ThreadPoolExecutor() as pool:  # the tables are independent of each other
            filled = dict(zip(changes, pool.map(lambda name: self._write(name, changes[name], run_id), changes)))
        versions = {name: dict(held) for name, held in self.versions.items()}
        replaced = []
        for name, months in ((name, change.months) for name, change in changes.items()):
            old = versions.get(name, {})
            replaced += [self._folder(name, m, old[m]) for m in months if old.get(m) in self._own_runs]
            versions[name] = ({m: v for m, v in old.items() if m not in months}
                              | {m: run_id for m in months if m in filled[name]})
        rows = [(name, month, version) for name, held in versions.items() for month, version in held.items()]
        tables.write_table(self.spark.createDataFrame(rows, _MANIFEST_COLUMNS).coalesce(1), self.base, MANIFEST, run_id)
        tables.remove(self.spark, self._replaced)
        self.versions, self._replaced = versions, replaced
        self._own_runs.add(run_id)

    def _scattered(self, name: str, months: list[str]) -> list[str]:
        """Months that are held in many small files."""
        held = self.versions.get(name, {})
        sizes = {m: tables.files_and_bytes(self.spark, self._folder(name, m, held[m])) for m in months if m in held}
        return [m for m, (files, size) in sizes.items() if files > SMALL_FILES and size < files * TASK_BYTES // 4]

    def _write(self, name: str, change: Change, run_id: str) -> set[str]:
        """Write a change as a new version of its months, and return the months that have any rows."""
        # Rebalancing gives each month few files and still spreads a large one.  Rows that stay
        # lie by month already and are copied without a shuffle, until their files get too many.
        rows = change.rows
        if change.stay is None:
            rows = rows.hint("rebalance", "in_month")
        else:
            scattered = F.col("in_month").isin(self._scattered(name, change.months))
            rows = (change.stay.filter(~scattered)
                    .unionByName(rows.unionByName(change.stay.filter(scattered)).hint("rebalance", "in_month")))
        (rows.withColumn("version", F.lit(run_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("in_month", "version").parquet(f"{self.base}/{name}", compression="zstd"))
        written = tables.folders(self.spark, self._folder(name, "*", run_id))
        return {folder.rsplit("/in_month=", 1)[1].split("/")[0] for folder in written}
