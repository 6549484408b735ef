"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carepulse.session import run_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    What follows neither repeats the work after a lost executor nor guesses the
    table's size: Spark broadcasts it in a join only if its files are small.
    The shuffle files behind the table go once it is written, so that a job of
    many such steps takes the disk of its largest step and not of all together.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
