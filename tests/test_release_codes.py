"""Codes of released patients and visits."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators import release


def test_codes_are_joined_as_bytes_and_released_as_text(spark):
    codes = spark.range(20).select(F.expr("uuid()").alias("code")).localCheckpoint()
    packed = codes.select("code", release.packed("code").alias("short"))
    assert packed.filter("length(short) <> 16").count() == 0
    assert packed.filter(release.spelled("short") != F.col("code")).count() == 0
