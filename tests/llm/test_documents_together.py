"""Similar documents, benchmark leaks and languages, against brute force and held-out texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepulse.llm import decontamination, jaccard_join, language
from carepulse.llm.components import connected_components
from conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text, n, word=WORD, short=True):
    words = word.findall(lower(text))
    if len(words) < n:
        return {tuple(words)} if words and short else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def components(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def expected_groups(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            sets.setdefault(doc_id, []).append(shingles(text, n))
    flat = [(d, s) for d, own in sets.items() for s in own]
    edges = [(d, d) for d in sets]
    for i, (d, s) in enumerate(flat):
        for e, t in flat[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                edges.append((d, e))
    return components(edges)


def near_copies(seed=4):
    """Texts with planted copies at all distances from the threshold, many of them in one group."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 5)))
    rows, doc_id = [], 0
    for size in (3, 4, 5, 9, 30, 30, 120, 400):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 9):
            own = list(base)
            for _ in range(min(changes, size)):
                own[rng.randrange(len(own))] = word()
            rows.append((doc_id, " ".join(own).upper() if changes == 1 else "\n".join(own)))
            doc_id += 1
    base = [word() for _ in range(90)]
    for _ in range(150):
        own = list(base)
        own[rng.randrange(90)] = word()
        own[rng.randrange(90)] = word()
        rows.append((doc_id, " ".join(own)))
        doc_id += 1
    return rows


@pytest.mark.parametrize("block_shingles", [4_000_000, 2_000])
@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_groups_lose_no_link(spark, monkeypatch, block_shingles, n, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_groups(docs, n, percent).collect()}
    groups = expected_groups(rows, n, percent)
    assert out == {d: (len(shingles(t, n)), groups[d]) for d, t in rows}
    assert len(set(groups.values())) < len(groups)


def test_similar_groups_of_an_id_that_also_has_an_empty_text(spark):
    words = [f"word{k}" for k in range(100)]
    rows = [(1, " ".join(words)), (1, None), (1, " \n"), (2, " ".join(words[1:]))]
    out = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out)) == [(1, 0, 1), (1, 0, 1), (1, 96, 1), (2, 95, 1)]


def test_similar_groups_joined_by_a_repeated_id(spark):
    rows = [(3, "a b c d e f"), (5, "g h i j k l"), (7, "a b c d e f"), (7, "g h i j k l"), (8, "a b c d e f g h")]
    out = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in out) == [(3, 3), (5, 3), (7, 3), (7, 3), (8, 8)]


def test_one_text_in_a_third_of_all_rows_emits_its_bands_once(spark, monkeypatch):
    rows = near_copies()
    copies = [(1000 + k, rows[30][1]) for k in range(len(rows) // 2)]
    emitted = []
    plain = jaccard_join.connected_components

    def counted(edges, **kwargs):
        emitted.append(edges.count())
        return plain(edges, **kwargs)

    monkeypatch.setattr(jaccard_join, "connected_components", counted)
    groups = lambda data: {r.doc_id: r.component_id for r in jaccard_join.similar_groups(
        spark.createDataFrame(data, "doc_id long, text string").repartition(4)).collect()}
    alone, n = groups(rows), len(emitted)
    crowded = groups(rows + copies)
    assert emitted[n:] == emitted[:n]
    assert crowded == alone | {k: alone[rows[30][0]] for k, _ in copies}


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1200)] + [(5, 5), (7000, 7000)]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(4))
    assert {r.node: r.component for r in found.collect()} == components([e for e in edges if e[0] != e[1]])


LETTERS = re.compile("[a-z0-9\x80-\U0010ffff]+")


def test_leaks_equal_exact_containment(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir('sf0.01')}/benchmark.parquet")
    items = {r.item_id: shingles(r.text, 5, LETTERS, False) for r in benchmark.collect()}
    expected = set()
    for r in docs.collect():
        own = shingles(r.text, 5, LETTERS, False)
        expected |= {(r.doc_id, i, len(s), len(s & own)) for i, s in items.items()
                     if s and 100 * len(s & own) >= 80 * len(s)}
    assert expected and {tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()} == expected


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_model(docs.filter(~held_out))
    rows = language.identify_languages(docs.filter(held_out), model).collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    texts = {r.lang: " ".join(r.text.split()[:60]) for r in rows if len(r.text.split()) > 60}
    mixed = model.identify([f"{texts['en']} {texts['de']} {texts['en']}", texts["fr"]])
    assert mixed[0][0] == "en" and 0.5 < mixed[0][1] < 0.9 < mixed[1][1]


def test_blocks_give_the_plain_forward_pass():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 64, 65, 200, 170])
    fit, change = np.exp(rng.normal(size=(500, 3)) * 3), np.exp(rng.normal(size=(3, 3)))
    got, at = language.forward(fit, change, lengths), 0
    for n in lengths:
        state = fit[at] / fit[at].sum()
        for k in range(n):
            if k:
                state = (state @ change) * fit[at + k]
                state /= state.sum()
            assert np.allclose(got[at + k], state)
        at += n




def test_comparing_a_group_takes_little_more_memory_than_its_shingles():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(1 << 30)}" for _ in range(300)) for _ in range(3000)]
    ids = pa.array(range(len(texts)), pa.int64())
    group = pa.table({"doc_id": ids, "label": ids, "text": texts})
    compare = jaccard_join._tree_links(5, 80)
    compare(group.slice(0, 1))  # what a worker makes once for all groups
    tracemalloc.start()
    try:
        assert compare(group).num_rows == 0
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 9 * 8 * 296 * len(texts)
