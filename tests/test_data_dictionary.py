"""Descriptions of the columns of a table."""

from __future__ import annotations

from carepulse.operators import dictionary


def test_columns_are_described_without_a_copy_of_each_row_for_each_column(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (None, "b")], "k long, word string")
    described = dictionary.describe_columns("t", rows)
    assert "Expand" not in described._jdf.queryExecution().toString()
    assert [(r.row_count, r.null_count, r.distinct_count, r.min_value, r.max_value) for r in described.collect()] == [
        (4, 1, 2, "1", "2"), (4, 1, 2, "a", "b")]
