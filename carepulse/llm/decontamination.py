"""Benchmark items inside documents, found by size-partitioned MinHash search.

An item is short and a document may be long, so their Jaccard similarity says
little.  Items are therefore partitioned by size, and for each partition the
documents are read through overlapping windows just longer than its items: an
item that a document contains resembles one of the windows, and shares some
minimum hash with it almost surely.  Each candidate is then verified by the
exact share of the item's shingles that the document holds.  An item shorter
than a shingle is looked up as one run of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carepulse.llm.stored import stored
from carepulse.llm.word_hashes import PUNCTUATION, WordHasher, shingle_hashes, text_slices

#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
#: Minimum hashes.  A window shares at least a third of its shingles with an item it holds,
#: so that all of them differ with a probability of 3 in a million.
HASHES = 32
FACTORS = np.random.default_rng(29).integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


@dataclass(frozen=True)
class Partition:
    """Items of more than ``longest / 2`` and up to ``longest`` shingles."""

    longest: int
    items: np.ndarray  # positions in the index
    minima: np.ndarray  # sorted, one row for each hash
    owners: np.ndarray  # the item of each minimum
    seen: np.ndarray  # for each hash, whether some minimum ends in these 16 bits

    @property
    def block(self) -> int:
        return max(1, self.longest // 8)


class ItemIndex:
    """Shingle sets of benchmark items and their minimum hashes, partitioned by size."""

    def __init__(self, items: list[tuple[int | None, str | None]], words: int):
        hasher, self.words = WordHasher(PUNCTUATION), words
        hashes, begin = hasher([text for _, text in items])
        sets = [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(begin, begin[1:])]
        self.short: dict[int, dict[int, list]] = {}  # by number of words and hash: ids of the items
        for (item, _), a, b in zip(items, begin.tolist(), begin[1:].tolist()):
            if 0 < b - a < words:
                own = int(shingle_hashes(hashes[a:b], b - a)[0])
                self.short.setdefault(b - a, {}).setdefault(own, []).append(item)
        found = [k for k, s in enumerate(sets) if len(s)]
        self.ids, self.sets = [items[k][0] for k in found], [sets[k] for k in found]
        by_size: dict[int, list[int]] = {}
        for k, own in enumerate(self.sets):
            by_size.setdefault(1 << (len(own) - 1).bit_length(), []).append(k)
        self.partitions = [self._partition(u, np.array(own)) for u, own in sorted(by_size.items())]

    def _partition(self, longest: int, own: np.ndarray) -> Partition:
        minima = np.array([[(_short(self.sets[k]) * f).min() for k in own] for f in FACTORS], dtype=np.uint32)
        order = np.argsort(minima, axis=1, kind="stable")
        seen = np.zeros((HASHES, 1 << 16), dtype=bool)
        np.put_along_axis(seen, (minima & np.uint32(0xFFFF)).astype(np.int64), True, axis=1)
        return Partition(longest, own, np.take_along_axis(minima, order, 1), own[order], seen)

    def candidates(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a run of shingles and items that share a minimum hash with a window there."""
        places, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        short = _short(shingles)
        for k, factor in enumerate(FACTORS):
            level, size = short * factor, 1
            for part in self.partitions:
                while size < part.block:  # minima of twice as long blocks
                    if len(level) % 2:
                        level = np.append(level, level[-1])
                    level, size = np.minimum(level[::2], level[1::2]), 2 * size
                window = _sliding_minimum(level, part.longest // size + 1)
                hit = np.flatnonzero(part.seen[k][window.astype(np.uint16)])
                first = np.searchsorted(part.minima[k], window[hit])
                last = np.searchsorted(part.minima[k], window[hit], side="right")
                times = last - first
                places.append(np.repeat(hit * size, times))
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                items.append(part.owners[k][np.repeat(first, times) + step])
        return np.concatenate(places), np.concatenate(items)


    def short_items(self, hashes: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int | None]]:
        """Texts and the items of fewer words than a shingle in them; texts begin at ``begin`` in ``hashes``."""
        for n, items in self.short.items():
            runs = shingle_hashes(hashes, n)
            places = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
            texts = np.searchsorted(begin[1:], places, side="right")
            whole = places + n <= begin[texts + 1]
            for text, run in sorted(set(zip(texts[whole].tolist(), runs[places[whole]].tolist()))):
                yield from ((text, item) for item in items[run])


def _short(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours; shorter at the end."""
    padded = np.concatenate([values, np.full(width - 1, 0xFFFFFFFF, dtype=values.dtype)])
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        padded = np.minimum(padded[:len(padded) - step], padded[step:])
        reach += step
    return padded


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, least_percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Words are
    runs of letters, digits and non-ASCII characters in either case.  Returns
    doc_id, item_id, n_shingles (distinct runs of ``words`` words in the item)
    and n_found, for every pair with at least ``least_percent`` percent of
    them anywhere in the document.  An item of fewer words counts as one run,
    which the document must hold as it is.

    Null texts and texts without words match nothing.
    Repeated rows of either table give repeated pairs, rows without an id take
    part like others, and empty tables give an empty result.  Other columns
    are ignored.  Documents are not shuffled.
    """
    spark = docs.sparkSession
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    items = benchmark.select(F.col("item_id").cast("long"), "text",
                             F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("pass"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for k in range(passes):
        rows = items.filter(F.col("pass") == k).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], words))
        pairs = texts.mapInArrow(_search(index, words, least_percent),
                                 "doc_id long, item_id long, n_shingles long, n_found long")
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _search(broadcast, words: int, least_percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, hasher = broadcast.value, WordHasher(PUNCTUATION)
        for part, texts in text_slices(batches):
            hashes, begin = hasher(texts)
            shingles = shingle_hashes(hashes, words)
            places, items = index.candidates(shingles)
            # A window may reach over several short documents; each is checked.
            reach = np.array([2 * len(s) + 2 * words + 2 for s in index.sets], dtype=np.int64)
            first = np.searchsorted(begin[1:], places, side="right")
            last = np.searchsorted(begin[1:], places + reach[items], side="right") if len(items) else first
            pairs = {(d, i) for a, b, i in set(zip(first.tolist(), last.tolist(), items.tolist()))
                     for d in range(a, min(b, len(texts) - 1) + 1)}
            ids, rows = part.column("doc_id"), []
            for d, i in sorted(pairs):
                own = shingles[begin[d]:max(begin[d], begin[d + 1] - words + 1)]
                n, hit = len(index.sets[i]), int(np.isin(index.sets[i], own).sum())
                if 100 * hit >= least_percent * n:
                    rows.append((ids[d].as_py(), index.ids[i], n, hit))
            rows += [(ids[d].as_py(), item, 1, 1) for d, item in index.short_items(hashes, begin)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "n_shingles", "n_found"])

    return search


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id stay."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(stored(leaked, "leaks"), "doc_id", "left_anti")
