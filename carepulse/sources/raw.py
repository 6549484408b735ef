"""Typed ingest of the raw clinic export.

Each table is read with its declared schema, never inferred.  Before a table
is read, the file's own schema is compared with the declared one and any
missing, extra or retyped column is rejected, so a changed export fails
loudly instead of turning into NULLs.  Rows are kept exactly as delivered:
defective, NULL and repeated rows all survive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.session import fit_shuffles
from carepulse.sources.schemas import RAW_SCHEMAS

TABLE_NAMES = ("patients", "providers", "encounters", "diagnoses", "billing")


class SchemaMismatch(ValueError):
    """The delivered table's columns or types differ from the declared schema."""


class RawTables:
    """The raw tables of one export; each is opened when it is first used.

    ``provider_schedules`` comes from the scheduling system and is not part of
    the raw layer, so exports without it serve every report but those on hours.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table

    @cached_property
    def patients(self) -> DataFrame:
        return self._open("patients")

    @cached_property
    def providers(self) -> DataFrame:
        return self._open("providers")

    @cached_property
    def encounters(self) -> DataFrame:
        return self._open("encounters")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self._open("diagnoses")

    @cached_property
    def billing(self) -> DataFrame:
        return self._open("billing")

    @cached_property
    def provider_schedules(self) -> DataFrame:
        return self._open("provider_schedules")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table inside an export folder."""
    suffix = {"parquet": ".parquet", "csv": ".csv", "json": ".json", "orc": ".orc"}.get(fmt, "")
    return f"{path.rstrip('/')}/{name}{suffix}"


def _normalise(dt: T.DataType) -> T.DataType:
    # Parquet written without time zone information reads as TIMESTAMP_NTZ;
    # the export stores UTC instants, which are TIMESTAMP in Spark.
    if isinstance(dt, T.TimestampNTZType):
        return T.TimestampType()
    return dt


def validate_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has the declared columns and types."""
    got = {f.name: _normalise(f.dataType) for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = [c for c in want if c not in got]
    extra = [c for c in got if c not in want]
    retyped = [f"{c}: {got[c].simpleString()} != {want[c].simpleString()}"
               for c in want if c in got and got[c] != want[c]]
    if missing or extra or retyped:
        raise SchemaMismatch(
            f"{name}: missing={missing} extra={extra} retyped={retyped}"
        )


def _delivered_schema(spark: SparkSession, location: str, fmt: str, every_file: bool) -> T.StructType:
    """Columns and types that the files themselves state."""
    reader = spark.read.format(fmt).option("mergeSchema", str(every_file).lower())
    try:
        return reader.load(location).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{location}: files differ in the type of a column") from error


def _reject_files_without_a_column(name: str, rows: DataFrame, fmt: str) -> None:
    """Raise :class:`SchemaMismatch` if some file of a table lacks a column that others have.

    Read with the declared schema, such a file shows NULLs.  One distributed
    pass finds the files in which a column has no value; those few, rightly
    empty columns among them, are then asked for their own schema.
    """
    has_values = [F.max(F.col(c).isNotNull()).alias(c) for c in rows.columns]
    per_file = rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(*has_values)
    doubtful = per_file.filter(~reduce(Column.__and__, [F.col(c) for c in rows.columns])).select("_file")
    for r in doubtful.toLocalIterator():
        own = rows.sparkSession.read.format(fmt).load(r["_file"]).schema
        validate_schema(f"{name} ({r['_file']})", own, RAW_SCHEMAS[name])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               validate: bool = True, every_file: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet and ORC state their columns and types, which are checked first: in
    one file of the table, or with ``every_file`` in all of them, as a load
    should.  CSV headers must name the declared columns in order, and a CSV or
    JSON value that does not parse fails the job that reads it.  JSON leaves
    NULL fields out, so ``every_file`` there looks for undeclared fields only.
    """
    declared = RAW_SCHEMAS[name]
    location = table_path(path, name, fmt)
    if validate and fmt in ("parquet", "orc"):
        validate_schema(name, _delivered_schema(spark, location, fmt, every_file), declared)
    if validate and every_file and fmt == "json":
        delivered = spark.read.option("primitivesAsString", "true").json(location).columns
        if extra := sorted(set(delivered) - set(declared.names)):
            raise SchemaMismatch(f"{name}: extra={extra}")
    reader = spark.read.schema(declared).format(fmt)
    if validate and fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        # Raw values are kept exactly: leading and trailing spaces are data here.
        reader = (reader.option("header", "true")
                  .option("enforceSchema", str(not validate).lower())
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
    fit_shuffles(spark, location)
    rows = reader.load(location)
    if validate and every_file and fmt in ("parquet", "orc"):
        _reject_files_without_a_column(name, rows, fmt)
    return rows


def load_raw_tables(spark: SparkSession, path: str, fmt: str = "parquet",
                    validate: bool = True, every_file: bool = False) -> RawTables:
    """The raw tables under ``path`` (one file or folder per table), read lazily."""
    return RawTables(lambda name: read_table(spark, path, name, fmt, validate, every_file))
