"""A data dictionary computed from the data: what each column holds and how complete it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(value: Column, data_type: T.DataType) -> Column:
    """A value in one fixed spelling: timestamps in UTC with microseconds, the rest as Spark casts it."""
    if isinstance(data_type, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def describe_columns(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``, which is read once for all columns and once for each.

    Distinct values are counted exactly and column by column: Spark removes
    repeats in every task and shuffles what is left by value, so that no row
    carries the other columns along.  A table that takes work to compute
    should be stored before it is described.
    """
    fields = table.schema.fields
    measures = [F.count(F.lit(1)).alias("rows")]
    for k, f in enumerate(fields):
        measures += [F.count(f.name).alias(f"filled_{k}"), F.min(f.name).alias(f"min_{k}"),
                     F.max(f.name).alias(f"max_{k}")]
    distinct = [table.select(f.name).distinct().agg(F.count(f.name)).scalar() for f in fields]
    rows = [F.struct(
        F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"filled_{k}")).alias("null_count"), distinct[k].alias("distinct_count"),
        as_text(F.col(f"min_{k}"), f.dataType).alias("min_value"),
        as_text(F.col(f"max_{k}"), f.dataType).alias("max_value")) for k, f in enumerate(fields)]
    return table.agg(*measures).select(F.inline(F.array(*rows)))


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """The column descriptions of all named tables."""
    return reduce(DataFrame.unionByName, [describe_columns(name, df) for name, df in tables.items()])
