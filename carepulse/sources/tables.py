"""Written tables that readers only see once they are complete.

A write never replaces files in place.  Each run writes a new version folder
``<base>/<name>/version=<run id>``; only after Spark's job commit succeeds is a
marker ``<base>/<name>/_commits/<run id>`` created.  Readers pick the newest
version that has a marker, so a run that stopped part-way is invisible, a
rerun replaces the previous output for every reader, and nothing already
written is ever deleted.  Old versions stay until an operator prunes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system it names."""
    fs, hpath = _fs(spark, pattern)
    return [str(status.getPath().toString()) for status in fs.globStatus(hpath) or []]


def files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """How many files a folder holds, and their total size."""
    fs, hpath = _fs(spark, folder)
    summary = fs.getContentSummary(hpath)
    return int(summary.getFileCount()), int(summary.getLength())


def remove(spark: SparkSession, written: list[str]) -> None:
    """Remove folders that the caller has written itself in this run."""
    for folder in written:
        fs, hpath = _fs(spark, folder)
        fs.delete(hpath, True)


def version_path(base: str, name: str, run_id: str) -> str:
    return f"{base.rstrip('/')}/{name}/version={run_id}"


def write_table(df: DataFrame, base: str, name: str, run_id: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``base`` and publish it.

    Returns the version folder.  Writing the same ``run_id`` again (a retried
    run) overwrites only that unpublished or identical version.
    """
    run_id = run_id or new_run_id()
    target = version_path(base, name, run_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target, compression="zstd")
    spark = df.sparkSession
    fs, marker = _fs(spark, f"{base.rstrip('/')}/{name}/{COMMITS}/{run_id}")
    fs.create(marker, True).close()
    return target


def latest_version(spark: SparkSession, base: str, name: str) -> str | None:
    """Folder of the newest published version of ``name``, or None."""
    fs, commits = _fs(spark, f"{base.rstrip('/')}/{name}/{COMMITS}")
    if not fs.exists(commits):
        return None
    ids = sorted(str(st.getPath().getName()) for st in fs.listStatus(commits))
    if not ids:
        return None
    return version_path(base, name, ids[-1])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the newest published version of ``name``."""
    location = latest_version(spark, base, name)
    if location is None:
        raise FileNotFoundError(f"no published version of {name} under {base}")
    return spark.read.parquet(location)


def write_table_set(dfs: dict[str, DataFrame], base: str, run_id: str | None = None) -> str:
    """Write several tables as one version and publish them together with one marker.

    A reader of the set sees either every table of a version or none of it,
    so a job stopped between two table writes leaves the previous set in view.
    """
    run_id = run_id or new_run_id()
    root = f"{base.rstrip('/')}/version={run_id}"
    spark = None
    for name, df in dfs.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}", compression="zstd")
        spark = df.sparkSession
    fs, marker = _fs(spark, f"{base.rstrip('/')}/{COMMITS}/{run_id}")
    fs.create(marker, True).close()
    return root


def latest_set(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest published table set under ``base``, or None."""
    fs, commits = _fs(spark, f"{base.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return None
    ids = sorted(str(st.getPath().getName()) for st in fs.listStatus(commits))
    return f"{base.rstrip('/')}/version={ids[-1]}" if ids else None


def read_table_set(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    """The named tables of the newest published set under ``base``."""
    root = latest_set(spark, base)
    if root is None:
        raise FileNotFoundError(f"no published table set under {base}")
    return {name: spark.read.parquet(f"{root}/{name}") for name in names}
