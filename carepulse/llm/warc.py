"""Web archive whose payload bytes are stored once.

An archive folder holds two tables.  ``payloads`` has every distinct payload
under its SHA-256 digest; ``headers`` has the exact header bytes of every
record and the digest of its payload.  A join of the two gives back the WARC
records: a ``response`` with its payload, or a ``revisit`` that names the
response with the same payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CRLF = "\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line; a null value leaves the line out, and line breaks in a value are escaped."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def header_field(header: Column, name: str) -> Column:
    """Value of one header line of a record, or null."""
    found = F.regexp_extract(header.cast("string"), f"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``.

    Of the records with equal payloads of at least ``min_revisit_bytes``, the
    one with the largest page_id is the response and the others revisit it;
    rows that repeat that page_id are all responses.  Shorter payloads are
    always responses.  A null html is an empty payload, a null url leaves out
    the target line, and a null page_id leaves out the record id.  The tables
    carry no fetch time, so all records share ``captured_at``.  Both tables
    replace what a run that stopped left in ``folder``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", F.coalesce("page_id", F.lit(-(2 ** 63))).alias("key"), "url",
        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    keepers = rows.groupBy("digest").agg(F.max("key").alias("keeper"))
    described = rows.select("page_id", "key", "url", "digest", F.sha1("payload").alias("sha1"),
                            F.octet_length("payload").alias("bytes"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & (F.col("key") < F.col("keeper"))
    kind = F.when(revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("keeper")))),
        _field("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit(CRLF))
    (described.join(keepers, "digest")
     .select("page_id", "digest", header.cast("binary").alias("header"))
     .write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/headers"))

    # Only the keeper's row carries its bytes into the store, once if the row is repeated.
    (rows.join(keepers.withColumnRenamed("keeper", "key"), ["key", "digest"], "left_semi")
     .dropDuplicates(["key", "digest"])
     .select("digest", "payload")
     .write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: page_id, header, payload and record, its exact WARC bytes.

    ``payload`` is the full payload, for a revisit that of its response.  A
    stored payload that does not match its digest stops the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    payloads = stored.select("digest", verified.alias("payload"))
    headers = spark.read.parquet(f"{folder}/headers")
    block = F.when(header_field(F.col("header"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(
        F.col("payload"))
    return headers.join(payloads, "digest").select(
        "page_id", "header", "payload",
        F.concat("header", block, F.lit(f"{CRLF}{CRLF}".encode())).alias("record"))


def archive_index(records: DataFrame) -> DataFrame:
    """What each record says: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    header = F.col("header")
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        F.regexp_extract(header_field(header, "WARC-Refers-To"), r"page:(-?\d+)", 1)
        .cast("long").alias("refers_to"))
