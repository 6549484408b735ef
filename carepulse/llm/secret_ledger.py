"""Secret scans that look at every text once for each version of a rule.

Texts are addressed by their SHA-256 digest.  A ledger remembers which rule
versions have scanned which digest and what they found, so a new delivery, or
a changed rule, costs only the pairs not seen before.  Findings are joined
back to every document that holds the text.  Only Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern``, kept if ``group`` is long enough."""

    kind: str
    version: int
    pattern: str
    group: int
    least_chars: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which kinds that start at one place are listed.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", 1, "AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", 1, "[0-9a-f]{16,}", 0, 16),
)

FINDINGS = "array<struct<start:long,rank:int,end:long,rule:string>>"


def content_digest(text: Column) -> Column:
    """Address of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule, rank: int) -> Column:
    """Matches of one rule with the text before each; empty unless the rule is due and matches."""
    pieces = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("secret"))
    rows = F.transform(F.filter(pieces, lambda p: p["found"].isNotNull()), lambda p, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(rule.key).alias("rule"), i.alias("place"),
        F.length(p["gap"]).cast("long").alias("before"),
        F.length(p["found"]).cast("long").alias("chars"),
        (F.length(p["secret"]) >= rule.least_chars).alias("real")))
    due = F.array_contains("due", rule.key) & F.col("text").rlike(rule.pattern)
    return F.when(due, rows).otherwise(F.array())


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for ``docs`` (doc_id, text): digest, rules, findings.

    One row for each distinct text that some rule version has not scanned yet,
    with those rules and what they found.  Append the rows to the ledger.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", content_digest(F.col("text")))
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = texts.groupBy("digest").agg(F.min("doc_id").alias("holder"))
    if ledger is None:
        unseen = blobs.withColumn("due", keys)
    else:
        seen = ledger.select("digest", F.explode("rules").alias("rule")).groupBy("digest").agg(
            F.collect_set("rule").alias("seen"))
        unseen = blobs.join(seen, "digest", "left").withColumn(
            "due", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>")))
        ).filter(F.size("due") > 0).drop("seen")

    # One holder brings the text; matching on its id first spreads copies evenly.
    due = unseen.withColumnRenamed("digest", "due_digest")
    found = (
        texts.join(due, texts["doc_id"].eqNullSafe(due["holder"])
                   & (texts["digest"] == due["due_digest"]))
        .select("digest", F.flatten(F.array(*[_matches(r, k) for k, r in enumerate(rules)]))
                .alias("matches"))
        .select("digest", F.inline("matches")).dropDuplicates(["digest", "rank", "place"])
    )
    end = F.sum(F.col("before") + F.col("chars")).over(
        Window.partitionBy("digest", "rank").orderBy("place"))
    findings = (
        found.withColumn("end", end).filter("real")
        .groupBy("digest").agg(F.array_sort(F.collect_list(F.struct(
            (F.col("end") - F.col("chars")).alias("start"), "rank", "end", "rule"))).alias("findings"))
    )
    return unseen.join(findings, "digest", "left").select(
        "digest", F.col("due").alias("rules"),
        F.coalesce("findings", F.array().cast(FINDINGS))
        .alias("findings"))


def update_ledger(docs: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger kept in ``folder``, after adding what ``docs`` (doc_id, text) holds that it has not seen.

    The first run creates the folder; later ones only scan new texts, and old
    ones for new rule versions.  A run that fails adds nothing.
    """
    spark = docs.sparkSession
    empty = spark.range(0).select(F.lit("").alias("digest"), F.array(F.lit("")).alias("rules"),
                                  F.array().cast(FINDINGS).alias("findings"))
    empty.write.mode("ignore").parquet(folder)
    ledger = lambda: spark.read.schema(empty.schema).parquet(folder)
    scan_unseen(docs, ledger(), rules).write.mode("append").parquet(folder)
    return ledger()


def findings_by_document(docs: DataFrame, ledger: DataFrame,
                         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` plus findings (replacing such a column): the spans that the current rule versions found in its text.

    A span is (start, rank, end, rule) in code points, the end exclusive,
    sorted by start and then by the order of the rules.  Every document of a
    text gets its findings, repeated rows and rows without an id too.
    """
    current = F.array(*[F.lit(r.key) for r in rules])
    hits = (
        ledger.select(F.col("digest").alias("found_digest"), F.explode("findings").alias("f"))
        .filter(F.array_contains(current, F.col("f.rule")))
        .groupBy("found_digest").agg(F.array_sort(F.collect_set("f")).alias("findings"))
    )
    # The digest is a column before the join, so a query that needs no texts does not shuffle them.
    docs = docs.drop("findings", "found_digest").withColumn("_text_digest", content_digest(F.col("text")))
    return docs.join(hits, F.col("_text_digest") == F.col("found_digest"), "left").drop(
        "found_digest", "_text_digest").withColumn("findings", F.coalesce(
            "findings", F.array().cast(FINDINGS)))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace each found span of ``text`` by ``mask`` and drop the findings.

    Overlapping spans are merged first.  Texts without findings are unchanged.
    """
    # Pieces of text before each span that no earlier span covers, then the rest.
    reach = F.aggregate(
        "findings", F.struct(F.lit(0).cast("long").alias("end"), F.lit("").alias("out")),
        lambda acc, f: F.struct(
            F.greatest(acc["end"], f["end"]).alias("end"),
            F.when(f["start"] < acc["end"], acc["out"]).otherwise(F.concat(
                acc["out"],
                F.substring(F.col("text"), (acc["end"] + 1).cast("int"),
                            (f["start"] - acc["end"]).cast("int")),
                F.lit(mask))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(
            F.col("text"), (acc["end"] + 1).cast("int"), F.lit(2 ** 31 - 1))))
    return docs.withColumn("text", F.when(F.size("findings") > 0, reach).otherwise(
        F.col("text"))).drop("findings")
