"""Chat transcripts as training text, reversibly, in Spark expressions alone.

A conversation becomes one string of blocks, one block for each run of turns
with the same role:

    <|turn|>user<|text|>Hello.<|next|>Are you there?<|end|>

Texts that hold a control string, of this template or of those in
``RESERVED``, get one backslash after its first character; texts that already
hold the escaped form get one more.  So a text can never open or close a turn,
and removing one backslash restores it exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: Control strings of common chat tokenizers, which must not act inside a text either.
RESERVED = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _control_tail(reserved: tuple[str, ...]) -> str:
    """Pattern of what follows the first character (and any backslashes) of a control string."""
    return "(?=" + "|".join(re.escape(s[1:]) for s in ("<|", *reserved)) + ")"


def escape(text: Column, reserved: tuple[str, ...] = RESERVED) -> Column:
    """``text`` with every control string disarmed."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _control_tail(reserved), r"$1\\$2")


def unescape(text: Column, reserved: tuple[str, ...] = RESERVED) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _control_tail(reserved), "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, n_blocks.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by turn
    number, rows with equal numbers by role and text, and rows without a
    number come first.  A null text or role counts as empty.  Repeated rows
    are kept as turns of their own.  Neighbouring turns of one role share a
    block.  A conversation is one output value, so its own turns meet in one
    task; their number does not depend on the size of the table.  An empty
    table gives an empty result; other columns are ignored.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(2 ** 63))).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        # Merging by neighbours keeps the work linear in the length of a conversation.
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.when(before.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(
            F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
        closing = F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(END))
        return F.concat(opening, escape(turn["text"]), closing)

    blocks = F.aggregate(
        "turns", F.struct(F.lit(0).alias("n"), F.lit(None).cast("string").alias("role")),
        lambda acc, turn: F.struct(
            (acc["n"] + F.when(acc["role"].eqNullSafe(turn["role"]), 0).otherwise(1)).alias("n"),
            turn["role"].alias("role")),
        lambda acc: acc["n"])
    return ordered.select(
        "conv_id", F.array_join(F.transform("turns", piece), "").alias("formatted"),
        blocks.alias("n_blocks"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read turns back: ``formatted`` plus turns, an array of (role, text) in order."""
    blocks = F.filter(F.split("formatted", re.escape(TURN)), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.length(role) + len(TEXT) + 1,
                           F.length(block) - F.length(role) - len(TEXT + END))
        return F.transform(F.split(body, re.escape(NEXT)), lambda text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")))

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns_of)))


def training_digest(formatted: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Checksums of what a formatted conversation holds once it is read back.

    The loss mask covers the texts of ``learned_role``.  Returns conv_id,
    n_turns, turns_sha256 (role, line feed, text, line feed for each turn),
    loss_chars, loss_sha256, formatted_chars and n_blocks.
    """
    learned = F.array_join(F.transform(
        F.filter("turns", lambda t: t["role"] == learned_role), lambda t: t["text"]), "")
    return (
        parse_conversations(formatted).withColumn("learned", learned)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            F.col("n_blocks").cast("long").alias("n_blocks"))
    )
