"""Exact n-gram Jaccard self-join of documents with signature trees.

Texts are compared as sets of word shingles.  The work is split so that no
pair above the threshold is lost and no group has to fit into one task:

1.  *Bands.*  Sets of similar size differ in at most d shingles when they are
    similar enough.  Shingles are dealt by hash into more than d parts, so two
    similar sets agree in at least one whole part.  Each part's checksum is a
    band; documents of one size class that share bands form candidate groups.
2.  *Trees.*  In each group, a tree over the documents holds in every node the
    OR of their shingle bitmaps and the range of their sizes.  Walking the tree
    against itself drops pairs of nodes whose largest possible overlap is too
    small, and pairs that are connected already.  What is left is compared
    exactly.
3.  *Blocks.*  A group too large for one task is cut into blocks that share some
    pivot documents.  Documents that this leaves outside the group's main
    cluster then meet all of that cluster and each other.

Documents with equal sets are represented by one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carepulse.llm.components import connected_components
from carepulse.llm.stored import stored
from carepulse.llm.word_hashes import WordHasher, mix, shingle_hashes, text_slices

#: Shingles that the documents of one tree hold together, about.
BLOCK_SHINGLES = 4_000_000
PIVOTS = 16
#: Times that shingles are dealt anew for a document most of whose parts are empty.
DEALS = 4
#: Bits by which a set's first checksum is cut, to shuffle less.
NODE_SHIFT = 24
LEAF, FANOUT, MOST_BITS = 16, 8, 1 << 14


@cache
def _hasher() -> WordHasher:
    """One hasher for all small groups that a Python worker compares."""
    return WordHasher()


def shingle_sets(hasher: WordHasher, texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes, begin = hasher(texts)
    sets = []
    for a, b in zip(begin.tolist(), begin[1:].tolist()):
        n = min(words, b - a)
        sets.append(np.unique(shingle_hashes(hashes[a:b], n) + np.uint64(n)) if n else hashes[:0])
    return sets


def _sums(shingles: np.ndarray) -> tuple[int, int]:
    """Two checksums that, with its size, tell a set from others."""
    return tuple(int(mix(shingles + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2))


def _node(sum_1: int) -> int:
    """Number of a set among the candidates.  Sets that share one by chance are compared, so a short one will do."""
    return sum_1 % (1 << 64) >> NODE_SHIFT


class Bands:
    """Checksums of the parts of a set, for one threshold in percent."""

    def __init__(self, percent: int):
        self.percent, self._least = percent, [1]

    def size_class(self, size: int) -> int:
        """Classes are as wide as similar sets can differ in size, so partners are in neighbours."""
        while self._least[-1] <= size:
            self._least.append(self._least[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self._least, size, side="right")) - 1

    def of_class(self, shingles: np.ndarray, size_class: int) -> np.ndarray:
        """Bands of a set among those of one size class; it needs them for its own class and the next."""
        while len(self._least) < size_class + 2:
            self._least.append(self._least[-1] * 100 // self.percent + 1)
        largest = self._least[size_class + 1] - 1
        differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
        parts = differ + 1 + (differ > 0) + differ // 16
        out = []
        for deal in range(DEALS):
            order = shingles if not deal else np.sort(mix(shingles + np.uint64(deal)))
            edges = (np.arange(parts) * (2.0 ** 64 / parts)).astype(np.uint64)
            at = np.append(np.searchsorted(order, edges), len(order))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(order))])
            full = at[1:] > at[:-1]
            name = mix(np.arange(parts, dtype=np.uint64) + np.uint64((size_class * DEALS + deal) << 32))
            out.append(mix((total[at[1:]] - total[at[:-1]] + name)[full]))
            if parts - full.sum() < parts - differ:  # a similar set must agree in a part that is not empty
                return np.concatenate(out)
        return np.append(np.concatenate(out), mix(np.array([size_class], dtype=np.uint64)))


class SignatureTree:
    """Documents of one group under nodes of OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, percent: int):
        order = sorted(range(len(sets)), key=lambda k: (labels[k], sets[k][0], len(sets[k])))
        self.order, self.sets, self.percent = order, [sets[k] for k in order], percent
        self.label = np.unique(labels[order], return_inverse=True)[1]
        self.size = np.array([len(s) for s in self.sets])
        bits = min(MOST_BITS, max(64, 1 << int(16 * np.median(self.size)).bit_length()))
        maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
        for row, own in zip(maps, self.sets):
            flags = np.zeros(bits, dtype=bool)
            flags[(own >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)] = True
            row[:] = np.packbits(flags)
        maps = maps.view(np.uint64)
        # Shingles of a document beyond its bits: so many more may two documents share than bits.
        hidden = self.size - np.bitwise_count(maps).sum(axis=1)
        level = (np.arange(len(sets)), np.arange(1, len(sets) + 1), maps, self.size, self.size, hidden)
        self.levels, width = [level], LEAF
        while len(level[0]) > 1:
            at = np.arange(0, len(level[0]), width)
            begin, end, maps, least, most, hidden = level
            level = (begin[at], end[np.append(at[1:], len(end)) - 1], np.bitwise_or.reduceat(maps, at),
                     np.minimum.reduceat(least, at), np.maximum.reduceat(most, at),
                     np.maximum.reduceat(hidden, at))
            self.levels.append(level)
            width = FANOUT

    def _may_link(self, depth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each node of ``a`` and ``b``: whether some pair below them could be similar enough."""
        _, _, maps, least, most, hidden = self.levels[depth]
        shared = np.bitwise_count(maps[a][:, None] & maps[b][None]).sum(axis=2, dtype=np.int64)
        overlap = shared + np.minimum(hidden[a][:, None], hidden[b][None])
        overlap = np.minimum(overlap, np.minimum(most[a][:, None], most[b][None]))
        return (100 + self.percent) * overlap >= self.percent * (least[a][:, None] + least[b][None])

    def _connected(self, depth: int, a: int, b: int) -> bool:
        begin, end = self.levels[depth][:2]
        label = self.label
        first = label[begin[a]]
        return bool((label[begin[a]:end[a]] == first).all() and (label[begin[b]:end[b]] == first).all())

    def connect(self) -> np.ndarray:
        """Label of each document in the order given; equal labels are linked by similar pairs."""
        top = len(self.levels) - 1
        stack = [(top, 0, 0)]
        while stack:
            depth, a, b = stack.pop()
            if self._connected(depth, a, b):
                continue
            if not depth:
                self._compare(a, b)
                continue
            width = LEAF if depth == 1 else FANOUT
            below = len(self.levels[depth - 1][0])
            left = np.arange(a * width, min((a + 1) * width, below))
            right = np.arange(b * width, min((b + 1) * width, below))
            rows, columns = np.nonzero(self._may_link(depth - 1, left, right))
            pairs = [(int(left[r]), int(right[c])) for r, c in zip(rows, columns)
                     if a != b or left[r] < right[c] or depth > 1 and left[r] == right[c]]
            # Nodes against themselves come off the stack first and connect most documents.
            pairs.sort(key=lambda p: p[0] - p[1])
            stack.extend((depth - 1, *p) for p in pairs)
        out = np.empty(len(self.order), dtype=np.int64)
        out[self.order] = self.label
        return out

    def _compare(self, a: int, b: int) -> None:
        x, y = self.sets[a], self.sets[b]
        shared = len(np.intersect1d(x, y, assume_unique=True))
        if (100 + self.percent) * shared >= self.percent * (len(x) + len(y)):
            self.label[self.label == self.label[b]] = self.label[a]


def _edges_in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link neighbours in rows sorted by band; a run may go on over several batches."""
    last = (None, None)
    for batch in batches:
        if not batch.num_rows:
            continue
        band, node, size_class = (np.asarray(column) for column in batch.columns)
        same = np.flatnonzero(band[1:] == band[:-1])
        pairs = np.stack([node[same], node[same + 1], size_class[same]], axis=1)
        if last[0] == band[0]:
            pairs = np.vstack([pairs, [[last[1], node[0], size_class[0]]]])
        last = (band[-1], node[-1])
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs.T], names=["a", "b", "size_class"])


def _tree_links(words: int, percent: int):
    def links(group: pa.Table) -> pa.Table:
        ids, labels = (np.asarray(group.column(c).combine_chunks()) for c in ("doc_id", "label"))
        # Texts are hashed a few MB at a time, so that a task holds little more than its group.
        sets = [s for _, own in text_slices(group.select(["text"]).to_batches())
                for s in shingle_sets(_hasher(), own, words)]
        full = np.array([len(s) > 0 for s in sets])  # a repeated id may also have a row without words
        ids, labels, sets = ids[full], labels[full], [s for s in sets if len(s)]
        found = SignatureTree(sets, labels, percent).connect()
        order = np.lexsort((ids, found))
        first = np.r_[True, found[order][1:] != found[order][:-1]]
        roots = ids[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        return pa.table({"a": ids[order][~first], "b": roots[~first]})

    return links


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) linked by shingle sets of Jaccard ``percent`` or more.

    Returns doc_id, n_shingles (distinct runs of ``words`` words, ASCII letters
    in lower case; a text with fewer words is one shingle) and component_id,
    the smallest doc_id that similar pairs lead to, the row's own included.

    A null text, or one without words, has no shingles and links with nothing.
    Rows without an id get no component.  Rows that repeat an id are one
    document for links, and each is returned.  An empty table gives an empty
    result, and other columns are ignored.  No pair of different texts is
    missed, except where two of their 64-bit hashes are equal by chance.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, band = WordHasher(), Bands(percent)
        for part, own in text_slices(batches):
            sets = shingle_sets(hasher, own, words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([band.size_class(len(s)) for s in sets], pa.int32()),
                 *(pa.array(column, pa.int64()) for column in zip(*map(_sums, sets)))],
                names=["doc_id", "n_shingles", "own_class", "sum_1", "sum_2"])

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, band, met = WordHasher(), Bands(percent), set()
        for part, own in text_slices(batches):
            found = []
            for s in shingle_sets(hasher, own, words):
                # Equal sets have equal bands, so each task emits those of one document for all.
                if not len(s) or (same := (len(s), *_sums(s))) in met:
                    continue
                met.add(same)
                found += [(_node(same[1]), c, band.of_class(s, c)) for c in (band.size_class(len(s)), band.size_class(len(s)) + 1)]
            if found:
                ids, classes, rows = zip(*found)
                counts = [len(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows).view(np.int64)), pa.array(np.repeat(np.array(ids), counts)),
                     pa.array(np.repeat(np.array(classes), counts))], names=["band", "node", "size_class"])

    same_set = ["n_shingles", "sum_1", "sum_2"]
    summary = stored(texts.mapInArrow(
        summaries, "doc_id long, n_shingles long, own_class int, sum_1 long, sum_2 long"), "set-sums")
    known = summary.filter("doc_id is not null and n_shingles > 0")
    holders = stored(known.groupBy(*same_set).agg(
        F.min("doc_id").alias("holder"), F.first("own_class").alias("own_class")), "set-holders")

    candidates = connected_components(
        texts.filter("doc_id is not null")
        .mapInArrow(bands, "band long, node long, size_class long")
        .repartition("band").sortWithinPartitions("band", "node")
        .mapInArrow(_edges_in_runs, "a long, b long, size_class long").distinct(), within=("size_class",))
    members = candidates.join(holders.withColumn("node", F.shiftrightunsigned("sum_1", NODE_SHIFT)), "node").filter(
        "size_class - own_class in (0, 1)").select(
        F.col("holder").alias("doc_id"), F.col("component").alias("group"), "size_class", "own_class", "n_shingles")
    key = ["group", "size_class"]
    groups = members.groupBy(*key).agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("n"),
        F.max("own_class").alias("largest"),
        F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(PIVOTS)]).alias("pivots"))
    # Documents that are all of the class below are compared there.
    groups = groups.filter("n > 1 and largest = size_class")
    members = stored(members.join(groups, key).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "candidates")

    def linked(tasks: DataFrame) -> DataFrame:
        needed = stored(tasks.select("doc_id").distinct(), "candidate-ids")
        return texts.join(needed, "doc_id", "left_semi").join(tasks, "doc_id").groupBy(
            *key, "block", "visit").applyInArrow(_tree_links(words, percent), "a long, b long")

    own = members.select("doc_id", *key, "block", F.lit(0).alias("visit"), F.col("doc_id").alias("label"))
    large = members.filter("blocks > 1")
    pivots = large.filter(F.array_contains("pivots", F.col("doc_id"))).select(
        "doc_id", *key, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(0).alias("visit"), F.col("doc_id").alias("label"))
    # An id with several texts joins the groups of them all.
    several = known.groupBy("doc_id").agg(F.min("sum_1").alias("least"), F.max("sum_1").alias("most")).filter("least <> most")
    by_id = known.join(several, "doc_id", "left_semi").join(holders, same_set).filter("doc_id <> holder").select(
        F.col("doc_id").alias("a"), F.col("holder").alias("b")).distinct()
    links = stored(linked(own.unionByName(pivots).distinct()).unionByName(by_id), "links")
    components = connected_components(links)
    if not large.isEmpty():
        links = links.unionByName(linked(_visits(large, components, key)))
        components = connected_components(links)

    linked_to = F.coalesce("component", F.col("holder"))
    found = holders.join(components, F.col("holder") == F.col("node"), "left").select(
        *same_set, linked_to.alias("component"))
    return summary.join(found, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def _visits(large: DataFrame, components: DataFrame, key: list[str]) -> DataFrame:
    """Second comparison of groups in several blocks.

    The main cluster and the documents outside it are each dealt into parts of
    about a block's size.  Every outer part meets every part of the cluster,
    and every other outer part, in a task of its own; documents of the cluster
    are connected and need not meet again.
    """
    labelled = large.join(components, F.col("doc_id") == F.col("node"), "left").withColumn(
        "label", F.coalesce("component", "doc_id")).drop("node", "component")
    main = labelled.groupBy(*key, "label").agg(F.count("*").alias("held")).groupBy(*key).agg(
        F.max_by("label", F.struct("held", "label")).alias("main"))
    labelled = labelled.join(main, key).withColumn("inside", F.col("label") == F.col("main"))
    parts = lambda inside: F.ceil(
        F.sum(F.when(F.col("inside") == inside, F.col("n_shingles"))) / BLOCK_SHINGLES).cast("int")
    counts = labelled.groupBy(*key).agg(parts(True).alias("inner"), parts(False).alias("outer")).filter("outer > 0")
    dealt = stored(labelled.join(counts, key).select(
        "doc_id", *key, "label", "inside", "inner", "outer",
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.when(F.col("inside"), F.col("inner")).otherwise(F.col("outer")))
        .cast("int").alias("part")), "dealt")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["doc_id", *key, "block", "visit", "label"]
    cluster = dealt.filter("inside").withColumn("block", F.col("part")).withColumn("visit", each("outer"))
    visitors = dealt.filter("not inside").withColumn("visit", F.col("part")).withColumn("block", each("inner"))
    # Tasks of two outer parts have negative block numbers.
    others = dealt.filter("not inside").withColumn("other", each("outer")).filter("other <> part").withColumn(
        "block", -1 - F.least("part", "other")).withColumn("visit", F.greatest("part", "other"))
    return cluster.select(columns).unionByName(visitors.select(columns)).unionByName(others.select(columns))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of every group of similar texts; rows without an id stay."""
    dropped = similar_groups(docs, words, percent).filter("component_id <> doc_id").select("doc_id")
    return docs.join(stored(dropped, "near-copies"), "doc_id", "left_anti")
