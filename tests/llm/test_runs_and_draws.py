"""Periodic runs, importance resampling and byte pairs, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carepulse.llm import byte_pairs, corpus, importance, periodic_runs
from conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tables(*names):
    """Documents of the given samples as (folder, [(doc_id, text)])."""
    import pyarrow.parquet as pq

    for name in names:
        table = pq.read_table(f"{data_dir(name)}/documents.parquet", columns=["doc_id", "text"])
        yield data_dir(name), list(zip(*(column.to_pylist() for column in table.columns)))


def sha(data):
    return hashlib.sha256(data).hexdigest()


# Periodic runs


def expected_runs(words):
    """All runs by trying every period at every word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run, length = words[start:end + period], end + period - start
            if end > start and length >= max(6, 4 * period) and all(
                    run[:-p] != run[p:] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force_on_small_alphabets():
    rng = random.Random(4)

    def text():
        letters, out = "abcde"[:rng.choice([1, 2, 2, 3, 5])], []
        for _ in range(rng.randint(0, 4)):
            root = rng.choices(letters, k=rng.randint(1, 13))
            out += (root * 10)[:rng.randint(0, 9 * len(root))] + rng.choices(letters, k=rng.randint(0, 5))
        return out

    for _ in range(300):
        texts = [text() for _ in range(rng.randint(0, 6))]
        assert [list(map(tuple, own)) for own in periodic_runs.find_runs(texts)] == list(map(expected_runs, texts))


def test_a_long_text_of_one_word_is_one_run():
    words = ["x"] * 200_000
    assert periodic_runs.find_runs([words, words[:5]]) == [[(0, 200_000, 1)], []]


def test_range_queries_of_the_wavelet_tree():
    rng = np.random.default_rng(2)
    for n in (1, 2, 63, 64, 65, 1000):
        values = rng.permutation(n)
        tree = periodic_runs.WaveletTree(values)
        begin = rng.integers(0, n, 200)
        end = begin + 1 + rng.integers(0, n - begin)
        limit = rng.integers(0, n, 200)
        below = tree.count_below(begin, end, limit)
        assert below.tolist() == [(values[a:b] < x).sum() for a, b, x in zip(begin, end, limit)]
        nth = rng.integers(0, end - begin)
        assert tree.nth(begin, end, nth).tolist() == [sorted(values[a:b])[k] for a, b, k in zip(begin, end, nth)]


def test_run_job_on_whole_texts(spark):
    folder, docs = next(tables("sf0.001"))
    docs = [(i, " ".join((WORD.findall(t or "") * 5)[:900]) if i % 3 == 0 else t) for i, t in docs]  # made to repeat
    rows = {r.doc_id: r for r in corpus.repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        words = WORD.findall(text or "")
        if len(words) > 1500:
            continue  # trying every period takes too long
        runs, row = expected_runs(words), rows[doc_id]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert tuple(row) == (
            doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()), sha(" ".join(kept).encode()))


# Importance resampling


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = TERM.findall(lower)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected_draw(docs, target, buckets=10_000, percent=5):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    own = [(i, *features(t)) for i, t in docs]
    s = Counter(bucket(f) for _, _, fs in own for f in fs)
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in s}
    rows = []
    for i, n, fs in own:
        weight = sum(gain[bucket(f)] for f in fs)
        h = int(sha(f"42:{'' if i is None else i}".encode())[:8], 16)
        rows.append((i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n))
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: k for k, r in enumerate(fit[:percent * len(fit) // 100], 1)}
    return Counter((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_draw_job_equals_plain_counts(spark, name):
    folder, docs = next(tables(name))
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert Counter(map(tuple, corpus.resampled_documents(spark, folder).collect())) == expected_draw(docs, target)


def test_hashes_equal_the_library_and_equal_hashes_are_verified(monkeypatch):
    rng = np.random.default_rng(5)
    data = rng.integers(0, 4, 5000, dtype=np.uint8).tobytes()
    start = rng.integers(0, 4900, 4000)
    strings = importance.Strings(data, start, rng.integers(1, 70, 4000))
    assert strings.hashes().tolist() == [xxhash.xxh64_intdigest(strings[k]) for k in range(4000)]
    assert strings.checksums(np.arange(0, 4000, 2))[::2].tolist() == [zlib.crc32(strings[k]) for k in range(0, 4000, 2)]
    for collide in (False, True):
        if collide:
            monkeypatch.setattr(strings, "hashes", lambda: np.full(4000, 9, dtype=np.uint64))
        slots, holder = importance.intern(strings)
        assert [strings[holder[slot]] for slot in slots] == [strings[k] for k in range(4000)]
        assert len(set(slots.tolist())) == len({strings[k] for k in range(4000)})


# Byte pairs


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library(tokenizer):
    from tokenizers import Tokenizer

    library, pairs = Tokenizer.from_file(tokenizer), byte_pairs.BytePairs(tokenizer)
    encoder, rng = byte_pairs.Encoder(pairs), random.Random(1)
    parts = [*"      \n\t\x1c\x85　\xa0'aB1²٣é日🙂_\0́​", "'s", "'ll", "<|endoftext|>", "the", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + ["ab" * 20_000]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        cut = ids[:4 * rng.randint(0, len(want))]
        assert pairs.decode(ids) == text
        assert pairs.decode(cut) == library.decode(np.frombuffer(cut, "<u4").tolist(), skip_special_tokens=False)


def test_a_full_memory_starts_afresh(tokenizer, monkeypatch):
    pairs = byte_pairs.BytePairs(tokenizer)
    want = byte_pairs.Encoder(pairs).encode("some words and some more words")
    monkeypatch.setattr(byte_pairs, "REMEMBERED_CHARS", 3)
    encoder = byte_pairs.Encoder(pairs)
    assert [encoder.encode("some words and some more words") for _ in range(3)] == [want] * 3


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_encoding_job_equals_the_library(spark, name, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    folder, docs = next(tables(name))
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in docs]
    assert Counter(map(tuple, corpus.encoded_documents(spark, folder).collect())) == Counter(
        (i, len(own), sha(np.array(own, "<u4").tobytes()), sha((t or "").encode())) for (i, t), own in zip(docs, ids))
