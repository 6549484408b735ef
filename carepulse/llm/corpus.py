"""Jobs over a folder of corpus tables: ``documents``, ``pages`` and ``benchmark``.

Each job takes ``(spark, folder)`` and returns one row per document, page or
piece, with checksums where the operator's own output would be bulky.
Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR`` unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from carepulse.llm import (byte_pairs, decontamination, importance, jaccard_join, language, line_quality, packing,
                           periodic_runs, secret_ledger, sharding, token_count, warc)
from carepulse.session import checkpoint_dir, run_folder


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def leaked_items(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, four fifths of it at least."""
    return decontamination.find_leaks(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are held out."""
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language.train_model(docs.filter(~held_out))
    return language.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return jaccard_join.similar_groups(_table(spark, path, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept without boilerplate."""
    return line_quality.score_documents(_table(spark, path, "documents")).drop("text")


def document_tokens(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4,096 tokens."""
    return token_count.count_tokens(
        _table(spark, path, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 16 shards of equal row counts.

    size (UTF-8 bytes of the text plus one) and text_crc32 are taken from the
    documents as they lie in the shards; a null text counts as no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_rows(_table(spark, path, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secret_ledger_folder(spark: SparkSession) -> str:
    """Where the jobs keep their ledger from one run to the next."""
    return f"{checkpoint_dir(spark)}/secret-ledger"


def document_secrets(spark: SparkSession, path: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each kind, and where.

    Texts that the folder ``ledger`` knows from earlier runs are not scanned again.
    """
    docs = _table(spark, path, "documents").select("doc_id", "text")
    ledger = secret_ledger.update_ledger(docs, ledger or secret_ledger_folder(spark))
    found = secret_ledger.findings_by_document(docs, ledger)
    kind = lambda f: F.substring_index(f["rule"], "@", 1)
    count = lambda name: F.size(F.filter("findings", lambda f: kind(f) == name)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(
        ":", kind(f), f["start"], f["end"])), ",")
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secret_ledger.RULES],
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def packed_sequences(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Every token of every document in sequences of a power-of-two length up to 2,048."""
    packed = packing.pack_documents(
        _table(spark, path, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def page_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archive every page with equal payloads stored once, then read the archive back."""
    folder = run_folder(spark, "web-archive")
    warc.write_archive(_table(spark, path, "pages"), folder)
    return warc.archive_index(warc.read_archive(spark, folder))


def resampled_documents(spark: SparkSession, path: str) -> DataFrame:
    """Importance of every document for the benchmark's domain, and the rank of the five percent drawn."""
    scored = importance.score_documents(
        _table(spark, path, "documents").select("doc_id", "text"), _table(spark, path, "benchmark"))
    return importance.draw_documents(scored.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (doc_id, text): their number, the strongest, and digests.

    runs_sha256 is taken of a line ``start,length,period`` for each run, and
    collapsed_sha256 of the text with only the first period of each.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return periodic_runs.collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest_run.*",
        F.expr("1000 * strongest_run.length div strongest_run.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def encoded_documents(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-pair tokens, and the digest of the text they decode to."""
    tokenizer = _tokenizer("byte_bpe_50k.json", tokenizers)
    encoded = byte_pairs.encode_texts(_table(spark, path, "documents").select("doc_id", "text"), tokenizer)
    return byte_pairs.decode_ids(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
