"""What keeps tasks small when tables grow."""

from __future__ import annotations

from carepulse import session
from carepulse.session import run_folder


def test_larger_tables_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(name) for name in names]
    folder = run_folder(spark, "sized")
    spark.range(10_000).write.parquet(folder)
    try:
        session.fit_shuffles(spark, folder)
        assert spark.conf.get(names[0]) == before[0]
        monkeypatch.setattr(session, "TASK_BYTES", 1000)
        session.fit_shuffles(spark, folder)
        assert int(spark.conf.get(names[0])) >= session.export_bytes(spark, folder) / 1000
        assert spark.conf.get(names[1]) == "1000"
        assert spark.conf.get(names[2]) == "1000"
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
