"""Hashes of the words and word shingles of many texts at once, in numpy.

Texts are laid out as one run of bytes.  A word's hash is a difference of
prefix sums over it, so there is no work per word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
#: Bytes hashed at a time; a longer word makes a longer stretch.
STRETCH = 1 << 20
_FACTOR = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Word hashes with ASCII letters lower-cased and words parted by ``separators``."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        codes = np.random.default_rng(11).integers(1, 1 << 64, 256, dtype=np.uint64)
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        self._in_word = np.ones(256, dtype=bool)
        self._in_word[list(separators)] = False
        self._codes = np.where(self._in_word, codes, np.uint64(0))
        self._grow(STRETCH)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_FACTOR, n + 1), _powers(pow(_FACTOR, -1, 1 << 64), n + 1)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin, plus the end."""
        raw = [text.encode() if text else b"" for text in texts]
        data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
        hashes, starts, at = [], [], 0
        while at < len(data):
            end = min(at + STRETCH, len(data))
            while end < len(data) and self._in_word[data[end - 1]]:  # go on to the end of the word
                ahead = np.flatnonzero(~self._in_word[data[end:end + STRETCH]])
                end = end + int(ahead[0]) + 1 if len(ahead) else min(end + STRETCH, len(data))
            words, begins = self._stretch(data[at:end])
            hashes.append(words)
            starts.append(begins + at)
            at = end
        begin = np.cumsum([0, *(len(r) + 1 for r in raw)])
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begin)

    def _stretch(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) >= len(self._up):
            self._grow(len(data))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], self._in_word[data], [False])).view(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[data] * self._up[:len(data)], out=total[1:])
        return mix((total[ends] - total[begins]) * self._down[begins]), begins


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by its first word."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out += words[k:k + count] * np.uint64(2 * k + 3) ** np.uint64(7)
    return mix(out)


def text_slices(batches: Iterator[pa.RecordBatch], least_bytes: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut Arrow batches with a ``text`` column into slices of a few MB; a long text is its own slice.

    Memory that Arrow keeps for later goes back to the system after each batch,
    since a Python worker outlives its task.
    """
    for batch in batches:
        sizes = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0)))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + least_bytes)))
            part = batch.slice(at, end - at)
            yield part, part.column("text").to_pylist()
            at = end
        part = None
        pa.default_memory_pool().release_unused()
