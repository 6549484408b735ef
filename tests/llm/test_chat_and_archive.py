"""Round trips: formatted conversations and archived pages are read back exactly."""

from __future__ import annotations

import hashlib
import uuid

import pytest

from carepulse.llm import chat, warc
from carepulse.session import run_folder
from conftest import data_dir

TURNS = "conv_id long, turn long, role string, text string, turns string, formatted string"
#: Made-up chat turns that hold control strings, escaped ones too.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>hi", "<\\|end|> <\\\\|x", "<", "|end|>", "\\", "", "a\nb"]


def digest(turns):
    return hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()


def test_conversations_round_trip(spark):
    rows = [(1, k, "user" if k % 3 else "assistant", t, "x", "y") for k, t in enumerate(TRICKY)]
    rows += [(2, None, None, None, None, None), (2, 3, "assistant", "b", None, None),
             (2, 3, "assistant", "a", None, None), (2, 3, "assistant", "a", None, None),
             (2, 1, "<|text|>odd\nrole", "t", None, None)]
    rows += [(3, k, "user", f"t{k}", None, None) for k in range(3000)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS).repartition(4))
    out = {r.conv_id: r for r in chat.training_digest(formatted).collect()}
    own = [(r[2], r[3]) for r in rows[:len(TRICKY)]]
    assert out[1].turns_sha256 == digest(own)
    assert out[1].loss_sha256 == hashlib.sha256(
        "".join(t for role, t in own if role == "assistant").encode()).hexdigest()
    assert out[2].turns_sha256 == digest([("", ""), ("<|text|>odd\nrole", "t"), ("assistant", "a"),
                                          ("assistant", "a"), ("assistant", "b")])
    assert (out[2].n_turns, out[2].n_blocks, out[2].loss_chars) == (5, 3, 3)
    assert (out[3].n_turns, out[3].n_blocks, out[3].loss_chars) == (3000, 1, 0)


def test_neighbours_of_one_role_share_a_block(spark):
    rows = [(1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "assistant", "</s>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == (
        "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>assistant<|text|><\\/s><|end|>")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_sample_conversations_round_trip(spark):
    turns = spark.read.parquet(f"{data_dir('sf0.01')}/conversations.parquet")
    out = {r.conv_id: r.turns_sha256
           for r in chat.training_digest(chat.format_conversations(turns)).collect()}
    by_conversation = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        by_conversation.setdefault(r.conv_id, []).append((r.role, r.text))
    assert out == {k: digest(v) for k, v in by_conversation.items()}


PAGES = "page_id long, url string, html string, digest string, payload string"


def test_archive_round_trip(spark):
    same, short = "é" * 700, "s" * 20
    rows = [(1, "http://a.example/", same, "x", "y"), (5, None, same, None, None), (3, "u\r\nX: 1", same, None, None),
            (7, "u", short, None, None), (8, "u", short, None, None), (9, "u", None, None, None), (10, "u", "", None, None),
            (5, None, same, None, None), (None, "u", same, None, None), (None, "v", "z" * 2000, None, None),
            (11, "u", "long " * 50_000, None, None)]
    folder = run_folder(spark, f"archive-test-{uuid.uuid4().hex[:6]}")
    warc.write_archive(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({r[2] or "" for r in rows})
    records = warc.read_archive(spark, folder)
    out = warc.archive_index(records).collect()
    assert len(out) == len(rows)
    refers = {r.page_id: (r.record_type, r.refers_to) for r in out if r.page_id is not None}
    assert refers == {1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 7: ("response", None),
                      8: ("response", None), 9: ("response", None), 10: ("response", None), 11: ("response", None)}
    assert sorted((r.record_type, r.refers_to or 0) for r in out if r.page_id is None) == [("response", 0), ("revisit", 5)]
    by_id = {r[0]: (r[2] or "").encode() for r in rows if r[0]}
    for r in out:
        if r.page_id:
            assert (r.payload_bytes, r.payload_digest) == (len(by_id[r.page_id]), hashlib.sha1(by_id[r.page_id]).hexdigest())
    for r in records.filter("page_id in (3, 11)").collect():
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        length = int([h for h in head.decode().split("\r\n") if h.startswith("Content-Length")][0].split(": ")[1])
        assert body == (by_id[11] if r.page_id == 11 else b"") + b"\r\n\r\n" and length == len(body) - 4
        assert b"\r\nX: 1" not in head


def test_damaged_payload_stops_the_read(spark):
    folder = run_folder(spark, "damaged-archive")
    pages = spark.createDataFrame([(1, "u", "text", None, None)], PAGES)
    warc.write_archive(pages, folder)
    spark.createDataFrame([(spark.read.parquet(f"{folder}/headers").first().digest, bytearray(b"other"))],
                          "digest string, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, folder).collect()
    empty = run_folder(spark, "empty-archive")
    warc.write_archive(pages.limit(0), empty)
    assert warc.read_archive(spark, empty).count() == 0
