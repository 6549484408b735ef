"""Written intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from carepulse.llm.stored import stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffles()
    table = stored(spark.range(1000).groupBy(F.col("id") % 7).count(), "sevenths")
    end = time.time() + 5
    while shuffles() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == 7
