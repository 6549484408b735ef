"""Columns of the document and page jobs, against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from carepulse.llm import corpus
from conftest import data_dir


def rows(spark, folder, name):
    return spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_token_counts(spark, folder):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = [(d.doc_id, len((d.text or "").encode()), len(library.encode(d.text or "")))
              for d in rows(spark, folder, "documents")]
    assert Counter(map(tuple, corpus.document_tokens(spark, data_dir(folder)).collect())) == Counter(
        (*c, c[2] > 4096) for c in counts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packed_pieces(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    packed = corpus.packed_sequences(spark, data_dir(folder)).collect()
    for r in packed:
        pieces.setdefault(r.doc_id, []).append(r)
    docs = rows(spark, folder, "documents")
    assert len({r.sequence_id for r in packed}) == len(packed) and pieces.keys() == {d.doc_id for d in docs}
    for d in docs:
        ids, at = [*library.encode(d.text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[d.doc_id], key=lambda r: r.start):
            own = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens, r.offset) == (at, zlib.crc32(own), len(ids), 0)
            at += r.length
        assert at == len(ids)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in rows(spark, folder, "pages")}
    last = {}
    for page_id, payload in sorted(pages.items()):
        last[payload] = page_id
    expected = set()
    for page_id, payload in pages.items():
        again = len(payload) >= 1000 and last[payload] != page_id
        expected.add((page_id, len(payload), hashlib.sha1(payload).hexdigest(),
                      "revisit" if again else "response", last[payload] if again else None))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    got = corpus.page_archive(spark, data_dir(folder)).select(columns).collect()
    assert len(got) == len(pages) and set(map(tuple, got)) == expected


def test_documents_held_out_by_their_ids(spark):
    docs = {d.doc_id: d for d in rows(spark, "sf0.01", "documents")}
    found = corpus.document_languages(spark, data_dir("sf0.01")).collect()
    assert {r.doc_id for r in found} == docs.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    tested = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang]
    assert sum(tested) > 0.97 * len(tested)
