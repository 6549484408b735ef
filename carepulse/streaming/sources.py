"""Streaming readers for raw tables delivered as files into a landing folder.

Files are picked up in arrival order (modification time), each read with the
table's declared schema; ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.schemas import RAW_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files of raw table ``name`` under ``folder``."""
    reader = (spark.readStream.schema(RAW_SCHEMAS[name])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
