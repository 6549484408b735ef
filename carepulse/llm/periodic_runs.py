"""Stretches of text that repeat a passage over and over, found by internal pattern matching.

A run with period q holds a block of m words, m being the largest power of two up
to 2q, that starts at a multiple of m and occurs again q words before or after.
So the texts are cut into blocks of 2, 4, 8... words, and each block looks up its
nearest occurrences in the windows beside it; they form an arithmetic progression
whose step is the only candidate period.  Occurrences of a block are a range of
the suffix array, and a wavelet tree over the array gives the nearest ones in it.
Candidates are then extended word by word, which makes the result exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from carepulse.llm.word_hashes import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes of text that share one suffix array; a longer text has its own.
SLICE_BYTES = 1_000_000
RUN = StructType().add("start", "long").add("length", "long").add("period", "long")


class Run(NamedTuple):
    start: int
    length: int
    period: int


class WaveletTree:
    """Ranks and order statistics in any range of an array of distinct numbers.

    Level by level, values are parted by their bits from the highest on; each
    level is a packed bit map with a running count for every 64 bits.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            zeros = len(ones) - int(ones.sum())
            self._levels.append((bit, packed, before, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(level, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        _, packed, before, _ = level
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & below)

    def count_below(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than its limit."""
        out = np.zeros(len(begin), dtype=np.int64)
        for level in self._levels:
            bit, _, _, zeros = level
            first, last = self._ones(level, begin), self._ones(level, end)
            up = (limit >> bit & 1).astype(bool)
            out += np.where(up, (end - last) - (begin - first), 0)
            begin, end = np.where(up, zeros + first, begin - first), np.where(up, zeros + last, end - last)
        return out

    def nth(self, begin: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with exactly ``n`` smaller ones in each range."""
        out = np.zeros(len(begin), dtype=np.int64)
        for level in self._levels:
            bit, _, _, zeros = level
            first, last = self._ones(level, begin), self._ones(level, end)
            small = (end - last) - (begin - first)
            up = n >= small
            out += np.where(up, 1 << bit, 0)
            n = np.where(up, n - small, n)
            begin, end = np.where(up, zeros + first, begin - first), np.where(up, zeros + last, end - last)
        return out


def suffix_blocks(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Suffix array by prefix doubling, and the repeated blocks of each length on the way.

    ``words`` are numbers that tell the words of each ``text`` apart; suffixes are
    ordered by text first, so a block only ever meets its own text.  For every
    block length m there is a tuple (m, places, begin, end): the multiples of m
    whose m words occur again in their text, and their ranges of the suffix array.
    """
    n = len(words)
    key = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(heads, np.diff(np.r_[heads, n]))
    text_end = np.searchsorted(text, text, side="right")
    size = np.bincount(rank, minlength=n)
    active, length, blocks = np.flatnonzero(size[rank] > 1), 1, []
    while len(active):
        # Suffixes that agree in `length` words are told apart by as many words more.
        ahead = active + length
        inside = ahead < text_end[active]
        following = np.where(inside, rank[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.lexsort((following, rank[active]))
        active, following, old = active[order], following[order], rank[active][order]
        new_old = np.r_[True, np.diff(old) != 0]
        new = new_old | np.r_[True, np.diff(following) != 0]
        place = np.arange(len(active))
        first_old = np.maximum.accumulate(np.where(new_old, place, 0))
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank[active] = old + first - first_old
        length *= 2
        size = np.bincount(first, minlength=len(active))[first]
        active, size = active[size > 1], size[size > 1]
        at = active % length == 0
        blocks.append((length, active[at], rank[active[at]], rank[active[at]] + size[at]))
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes, blocks


def _candidates(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(period, begin, end): every word from begin up to end equals the one a period later."""
    suffixes, blocks = suffix_blocks(words, text)
    if not any(len(places) for _, places, _, _ in blocks):
        return
    tree = WaveletTree(suffixes)
    length = np.concatenate([np.full(len(places), m) for m, places, _, _ in blocks])
    place, begin, end = (np.concatenate([b[k] for b in blocks]) for k in (1, 2, 3))
    smaller = tree.count_below(begin, end, place)
    found = []
    for side in (-1, 1):  # the nearest occurrence before, then after
        own = np.flatnonzero((smaller > 0) if side < 0 else (smaller + 1 < end - begin))
        other = tree.nth(begin[own], end[own], smaller[own] + side)
        period = np.abs(other - place[own])
        near = (period < length[own]) & (2 * period >= length[own])
        own, first = own[near], np.minimum(other, place[own])[near]
        found.append(np.stack([period[near], first, first + length[own]]))
    periods, firsts, lasts = np.concatenate(found, axis=1)
    order = np.lexsort((firsts, periods))
    current = None
    for period, first, last in zip(periods[order].tolist(), firsts[order].tolist(), lasts[order].tolist()):
        if current and current[0] == period and first <= current[2]:
            current[2] = max(current[2], last)
        else:
            if current:
                yield tuple(current)
            current = [period, first, last]
    if current:
        yield tuple(current)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays of equal length."""
    step, at = 16, 0
    while at < len(a):
        differ = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(a)


def find_runs(texts: list[list[str]], least_words: int = 6, least_repeats: int = 4) -> list[list[Run]]:
    """All maximal runs of each text, given as lists of words, by start and period.

    A run is a stretch whose smallest period fits ``least_repeats`` times, that has
    ``least_words`` words and that no neighbouring word extends.  ``least_repeats``
    is 4 or more.
    """
    if least_repeats < 4:
        raise ValueError("runs of fewer than four repeats may be missed")
    out: list[list[Run]] = [[] for _ in texts]
    number: dict[str, int] = {}
    words = np.array([number.setdefault(w, len(number)) for own in texts for w in own], dtype=np.int64)
    ends = np.cumsum([len(own) for own in texts])
    text = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    found = set()
    for period, begin, end in _candidates(words, text):
        k = int(text[begin])
        low, high = int(ends[k]) - len(texts[k]), int(ends[k])
        end += _agree(words[end:high - period], words[end + period:high])
        begin -= _agree(words[low:begin][::-1], words[low + period:begin + period][::-1])
        length = end + period - begin
        if length >= max(least_words, least_repeats * period):
            found.add((k, Run(begin - low, length, period)))
    for k, run in sorted(found, key=lambda f: (f[0], f[1].start, f[1].period)):
        out[k].append(run)
    return out


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most repeats; of equals the first, then the one of shortest period."""
    return min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period), default=None)


def collapse(words: list[str], runs: list[Run]) -> list[str]:
    """``words`` with only the first period of every run."""
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        dropped[run.start + run.period] += 1
        dropped[run.start + run.length] -= 1
    return [w for w, hidden in zip(words, np.cumsum(dropped).tolist()) if not hidden] if runs else words


def collapse_runs(docs: DataFrame, least_repeats: int = 4) -> DataFrame:
    """``docs`` with text collapsed to the first period of every run, plus runs and strongest_run.

    Texts are compared word by word, exactly, and come back with one space
    between words.  ``runs`` holds (start, length, period) in words, by start
    and period; ``strongest_run`` is the one with the most repeats, null
    without any.  A null or empty text gives an empty one without runs.
    Columns of ``docs`` with the new names are replaced and all others are
    kept.  Repeated rows get equal results, an empty table gives an empty
    result, and nothing is shuffled.
    """
    docs = docs.drop("runs", "strongest_run")
    schema = StructType([*docs.schema.fields]).add("runs", ArrayType(RUN)).add("strongest_run", RUN)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = pa.struct([(name, pa.int64()) for name in Run._fields])
        for part, texts in text_slices(batches, SLICE_BYTES):
            words = [WORD.findall(text or "") for text in texts]
            runs = find_runs(words, least_repeats=least_repeats)
            new = {"text": pa.array([" ".join(collapse(w, r)) for w, r in zip(words, runs)], pa.string()),
                   "runs": pa.array([[r._asdict() for r in own] for own in runs], pa.list_(one)),
                   "strongest_run": pa.array([(r := strongest(own)) and r._asdict() for own in runs], one)}
            kept = dict(zip(part.schema.names, part.columns)) | new
            yield pa.RecordBatch.from_arrays(list(kept.values()), names=list(kept))

    return docs.mapInArrow(collapsed, schema)
