"""Quality rules for documents, with boilerplate found by line frequency.

Two kinds of rule decide whether a document is kept.  Counts within the text
reject fragments and texts that mostly repeat themselves.  Across documents,
every normalised line is counted once per document of its host; lines held by
too large a share of them are boilerplate and are removed everywhere but in
the first document that has them, and a document left with too little text is
rejected.  Only Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Characters that separate words: space and the ASCII control range tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` plus counts within each text: words, their characters, symbols and repeats.

    n_repeat_words counts the words that lie in a three-word window found
    twice or more in the text, its first place included.  Windows are compared
    by sorting their hashes within the document.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    window = lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    twin = lambda w, i: (
        (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"]))
    # Repeated windows cover at most three new words each, fewer where they overlap the last.
    covered = F.aggregate(
        "repeated", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"),
                                 at.alias("last")),
        lambda acc: acc["n"])
    return (
        docs.withColumn("words", words(text)).withColumn("lines", lines)
        .withColumn("windows", F.sort_array(F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window)))
        .withColumn("repeated", F.sort_array(F.transform(
            F.filter("windows", twin), lambda w: w["at"])))
        .withColumns({
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": covered.cast("long"),
        })
        .drop("words", "lines", "windows", "repeated")
    )


def _line_hashes(docs: DataFrame) -> DataFrame:
    """doc_id, host, version (hash of host and text) and the lines with words: place, hash with the host."""
    text = F.coalesce("text", F.lit(""))
    normal = F.transform(F.split(F.lower(text), "\n"),
                         lambda line: F.trim(F.regexp_replace(line, SPACE, " ")))
    lines = F.transform(normal, lambda line, i: F.struct(
        F.xxhash64("source", line).alias("hash"), i.alias("place"), (line == "").alias("blank")))
    return docs.select("doc_id", F.xxhash64("source").alias("host"),
                       F.xxhash64("source", "text").alias("version"),
                       F.filter(lines, lambda line: ~line["blank"]).alias("lines"))


def boilerplate_lines(docs: DataFrame, max_percent: float, least_documents: int) -> DataFrame:
    """Lines held by over ``max_percent`` percent of a host's documents: hash, first_doc.

    Lines in fewer than ``least_documents`` documents are never among them.
    """
    hosts = docs.groupBy(F.xxhash64("source").alias("host")).agg(F.count("*").alias("host_documents"))
    return (
        _line_hashes(docs)
        .select("doc_id", "host", F.explode(F.array_distinct(F.transform("lines", lambda x: x["hash"])))
                .alias("hash"))
        .groupBy("host", "hash").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))
        .filter(F.col("documents") >= least_documents)
        .join(hosts, "host")
        .filter(100 * F.col("documents") > max_percent * F.col("host_documents"))
        .select("hash", "first_doc")
    )


def score_documents(
    docs: DataFrame,
    max_percent: float = 5,
    least_documents: int = 5,
    least_words: int = 50,
    most_repeated_percent: int = 50,
    least_left_percent: int = 30,
) -> DataFrame:
    """Quality counts and verdict for every row of ``docs`` (doc_id, text, source).

    Returns doc_id, text without its boilerplate lines, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    n_boilerplate_words.  The counts are those of the whole text.  ``base_failed``
    means fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` percent of them in repeated windows.  ``kept``
    also needs ``least_words`` words and ``least_left_percent`` percent of the
    text once boilerplate is removed.  A line is boilerplate if more than
    ``max_percent`` percent of its host's documents hold it, and at least
    ``least_documents``; both hold for hosts of any size.

    A null text has no words and fails.  A null source is a host of its own.
    Repeated rows count as documents and get equal verdicts; of rows without
    an id none counts as the first.  An empty table gives an empty result and
    other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "source")
    hit = (
        _line_hashes(docs).select("doc_id", "version", F.inline("lines"))
        .join(boilerplate_lines(docs, max_percent, least_documents), "hash")
        .filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")) | F.col("doc_id").isNull())
        .groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))
        .select(F.col("doc_id").alias("hit_doc"), F.col("version").alias("hit_version"), "places")
    )
    counted = text_counts(docs.withColumn("version", F.xxhash64("source", "text"))).drop("source")
    hit_only = lambda value: F.when(F.col("places").isNotNull(), value)
    other_places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    n, left = F.col("n_words"), F.col("n_left")
    failed = (n < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * n)
    enough = (left >= least_words) & (100 * left >= least_left_percent * n)
    return (
        counted.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_doc"))
                     & (F.col("version") == F.col("hit_version")), "left")
        .withColumn("lines", hit_only(F.split("text", "\n")))
        .withColumn("text", hit_only(F.array_join(
            F.transform(other_places, lambda i: F.get("lines", i)), "\n")).otherwise(F.col("text")))
        .withColumn("n_left", hit_only(F.size(words(F.col("text"))).cast("long")).otherwise(n))
        .select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                failed.alias("base_failed"), (~failed & enough).alias("kept"),
                (n - left).alias("n_boilerplate_words"))
    )
