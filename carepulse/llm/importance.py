"""Draw the documents of a corpus that most resemble a target collection.

Texts are seen as bags of n-grams in hashed buckets.  A bucket gains by how much
more frequent it is in the target than in the corpus; a document's weight is the
sum over its n-grams, and Gumbel noise turns the best scores into a draw without
replacement in proportion to the weights.

N-grams are interned in an open-addressed table for each batch of texts, so that
a bucket is worked out once for each distinct one.  Equal hashes are verified
byte by byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepulse.llm.stored import stored
from carepulse.llm.word_hashes import PUNCTUATION, text_slices

LONGEST = 3
#: Bytes of text whose n-grams share one table.
SLICE_BYTES = 250_000
#: Separators become spaces and A to Z lower-case; other characters are part of words.
NORMAL = bytes(32 if c in PUNCTUATION else c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in range(256))
P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                     0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))  # the primes of xxHash64


#: CRC-32 of each further byte, worked out from those of single bytes.
CRC_STEP = np.array([zlib.crc32(bytes([255 - b])) ^ 0xFF000000 for b in range(256)], dtype=np.uint32)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


class Strings:
    """Stretches of one run of bytes, hashed and compared eight bytes at a time."""

    def __init__(self, data: bytes, start: np.ndarray, length: np.ndarray):
        self.data, self.start, self.length = data, start, length
        padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
        self._bytes = padded
        self._fours = np.ndarray(len(data) + 5, "<u4", padded, strides=(1,))
        self._eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def __getitem__(self, k: int) -> bytes:
        return self.data[self.start[k]:self.start[k] + self.length[k]]

    def hashes(self) -> np.ndarray:
        """The xxHash64 of each; those of 32 bytes and more by the library."""
        h = P5 + self.length.astype(np.uint64)
        at = self.start.copy()
        for k in range(1, 4):
            own = np.flatnonzero(self.length >= 8 * k)
            lane = _rotate(self._eights[at[own]] * P2, 31) * P1
            h[own] = _rotate(h[own] ^ lane, 27) * P1 + P4
            at[own] += 8
        own = np.flatnonzero(self.length & 4)
        h[own] = _rotate(h[own] ^ self._fours[at[own]] * P1, 23) * P2 + P3
        at[own] += 4
        for k in range(1, 4):
            own = np.flatnonzero((self.length & 3) >= k)
            h[own] = _rotate(h[own] ^ self._bytes[at[own]] * P5, 11) * P1
            at[own] += 1
        h = (h ^ h >> np.uint64(33)) * P2
        h = (h ^ h >> np.uint64(29)) * P3
        h ^= h >> np.uint64(32)
        for k in np.flatnonzero(self.length >= 32).tolist():
            h[k] = xxhash.xxh64_intdigest(self[k])
        return h

    def checksums(self, which: np.ndarray) -> np.ndarray:
        """The CRC-32 of some of them; those of 32 bytes and more by the library."""
        which = which[np.argsort(-np.minimum(self.length[which], 32).astype(np.int16), kind="stable")]
        start, length = self.start[which], self.length[which]
        crc = np.full(len(which), 0xFFFFFFFF, dtype=np.uint32)
        for k in range(31):
            n = np.count_nonzero(length > k)  # the longest come first
            own = crc[:n]
            crc[:n] = CRC_STEP[(own ^ self._bytes[start[:n] + k]) & np.uint32(255)] ^ own >> np.uint32(8)
        crc = ~crc
        for k in range(np.count_nonzero(length >= 32)):
            crc[k] = zlib.crc32(self[which[k]])
        out = np.zeros(len(self.length), dtype=np.int64)
        out[which] = crc
        return out

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each of ``a`` has the bytes of its partner in ``b``."""
        same = self.length[a] == self.length[b]
        own, done = np.flatnonzero(same), 0
        while len(own):
            left = np.minimum(self.length[a[own]] - done, 8)
            differ = self._eights[self.start[a[own]] + done] ^ self._eights[self.start[b[own]] + done]
            equal = differ << (np.uint64(64) - np.uint64(8) * left.astype(np.uint64)) == 0
            same[own[~equal]] = False
            done += 8
            own = own[equal & (self.length[a[own]] > done)]
        return same


def intern(strings: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Table slot of each string, equal ones in one slot, and the string that each slot holds (-1: none)."""
    keys = strings.hashes()
    size = 1 << (2 * len(keys)).bit_length()
    holder = np.full(size, -1, dtype=np.int64)
    slots = np.empty(len(keys), dtype=np.int64)
    pending, at = np.arange(len(keys)), (keys & np.uint64(size - 1)).astype(np.int64)
    while len(pending):
        free = holder[at] < 0
        holder[at[free]] = pending[free]  # of several strings for one slot the last stays
        held = holder[at]
        found = keys[held] == keys[pending]
        other = np.flatnonzero(found & (held != pending))
        found[other] = strings.same(held[other], pending[other])
        slots[pending[found]] = at[found]
        pending, at = pending[~found], (at[~found] + 1) & (size - 1)
    return slots, holder


class Features:
    """Runs of one to three words of each text, with a bucket and a count in each table slot."""

    def __init__(self, texts: list[str | None], buckets: int):
        normal = [b" ".join(text.encode().translate(NORMAL).split()) if text else b"" for text in texts]
        self.n_words = np.array([text.count(b" ") + 1 if text else 0 for text in normal], dtype=np.int64)
        data = b" ".join(filter(None, normal))
        spaces = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
        words = int(self.n_words.sum())
        begin, end = np.r_[0, spaces + 1][:words], np.r_[spaces, len(data)][:words]
        text_of = np.repeat(np.arange(len(texts)), self.n_words)
        first = [np.flatnonzero(text_of[:max(0, words - n)] == text_of[n:]) for n in range(LONGEST)]
        start = np.concatenate([begin[own] for own in first])
        length = np.concatenate([end[own + n] for n, own in enumerate(first)]) - start
        strings = Strings(data, start, length)
        self.text_of = text_of[np.concatenate(first)]
        self.slots, holder = intern(strings)
        used = np.flatnonzero(holder >= 0)
        self.count = np.bincount(self.slots, minlength=len(holder))
        self.bucket = np.zeros(len(holder), dtype=np.int64)
        self.bucket[used] = strings.checksums(holder[used])[holder[used]] % buckets
        self.n_features = np.bincount(self.text_of, minlength=len(texts))

    def bucket_counts(self, buckets: int) -> np.ndarray:
        return np.bincount(self.bucket, self.count, buckets).astype(np.int64)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """Sum of the gains of each text's features."""
        gain = gains[self.bucket]
        return np.bincount(self.text_of, gain[self.slots], len(self.n_features)).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of the column text fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, own in text_slices(batches, SLICE_BYTES):
            total += Features(own, buckets).bucket_counts(buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():  # a row for each bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to each count."""
    n, of_corpus, of_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (of_corpus + n) / ((s + 1) * (of_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def score_documents(docs: DataFrame, target: DataFrame, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, n_features, weight and score against the texts of ``target``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z
    lower-cased.  ``weight`` is in thousandths of a log ratio, and ``score`` adds
    noise that depends on seed and doc_id alone.

    A null text, or one without words, has weight 0.  Rows that repeat an id
    get the same noise, as do all rows without one.  Columns of ``docs`` with
    the new names are replaced and all others are kept.  Either table may be
    empty.  Only the bucket counts pass through the driver.
    """
    new = ["n_words", "n_features", "weight"]
    docs = docs.drop(*new, "score")
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, SLICE_BYTES):
            found = Features(texts, buckets)
            columns = [found.n_words, found.n_features, found.sums(gains.value)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *map(pa.array, columns)], names=[*part.schema.names, *new])

    schema = StructType([*docs.schema.fields, *(StructField(name, LongType()) for name in new)])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return docs.mapInArrow(weighed, schema).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def draw_documents(scored: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """``scored`` with rank: 1, 2, 3... for the ``percent`` percent of best scores, null for the others.

    Only documents of ``least_words`` words and more count and are drawn; ties
    go to the smaller doc_id.  Rows are dealt into ranges of scores and ranked
    inside each, so no task sees all of them.  ``scored`` is stored once.
    """
    scored = stored(scored.drop("rank").withColumn("_row", F.monotonically_increasing_id()), "scored")
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_row")]
    fit = scored.filter(F.col("n_words") >= least_words).select("score", "doc_id", "_row")
    ranged = stored(fit.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "score-ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.count("*").alias("_held")).select(
        "_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.floor(percent * F.sum("_held").over(Window.partitionBy()) / 100).alias("_drawn"))
    # Ranges that lie wholly beyond the draw need no ranks.
    ranked = (
        ranged.join(ranges.filter("_before < _drawn"), "_range")
        .withColumn("rank", F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
        .filter("rank <= _drawn").select("_row", "rank"))
    return scored.join(ranked, "_row", "left").drop("_row")
