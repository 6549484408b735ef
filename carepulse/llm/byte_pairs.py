"""Byte-pair encoding and decoding of whole texts.

A pre-token starts as a doubly linked list of single bytes.  A priority queue
holds the rank of every pair of neighbours that the vocabulary can merge; the
best one, the leftmost of equals, is merged until none is left.  Entries whose
symbols have changed since are skipped when they come up.  Decoding joins the
bytes that the tokens stand for.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from carepulse.llm.packing import split_words
from carepulse.llm.word_hashes import text_slices

#: Characters of the words that one partition remembers before it starts afresh (about 100 MB).
REMEMBERED_CHARS = 4_000_000
#: How byte-level vocabularies cut a text before they merge bytes.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the file: printable ones themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


class BytePairs:
    """Vocabulary and merges of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        cut = content["pre_tokenizer"]
        if content["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
            raise ValueError(f"{path}: only byte-level vocabularies that keep texts as they are can be used")
        number, merges = content["model"]["vocab"], content["model"]["merges"]
        characters = byte_characters()
        byte = {c: b for b, c in enumerate(characters)}
        self._special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes = {k: bytes(map(byte.__getitem__, token)) for token, k in number.items()
                            if token not in self._special}
        self.token_bytes |= {k: token.encode() for token, k in self._special.items()}
        self._first = [number[c] for c in characters]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self._made = [number[left + right] for left, right in pairs]
        # For each symbol, the rank of its merge with each right neighbour; the last is of no symbol.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(number.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[number[left]][number[right]] = rank
        self._cut_special = regex.compile("|".join(map(regex.escape, self._special))) if self._special else None

    def merge(self, pre_token: bytes) -> list[int]:
        """Token ids of one pre-token."""
        symbols = [self._first[b] for b in pre_token]
        end, ranks, gone = len(symbols), self._ranks, len(self._ranks) - 1
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry holds a rank above the place of the pair's left symbol.
        queue = [ranks[left][right] << 32 | at for at, (left, right) in enumerate(zip(symbols, symbols[1:]))
                 if right in ranks[left]]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            if right == end or ranks[symbols[at]].get(symbols[right]) != rank:
                continue  # one of the two has been merged since
            made = symbols[at] = self._made[rank]
            symbols[right] = gone
            beyond = after[at] = after[right]
            if beyond < end:
                before[beyond] = at
                if symbols[beyond] in ranks[made]:
                    heappush(queue, ranks[made][symbols[beyond]] << 32 | at)
            left = before[at]
            if left >= 0 and made in ranks[symbols[left]]:
                heappush(queue, ranks[symbols[left]][made] << 32 | left)
        return [s for s in symbols if s != gone]

    def decode(self, ids: bytes) -> str:
        """Text of token ids given as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


class Encoder:
    """Encodes texts and remembers the ids of the words and pre-tokens it has seen."""

    def __init__(self, pairs: BytePairs):
        self._pairs = pairs
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, bytes] = {}
        self._pre_tokens: dict[str, bytes] = {}
        self._chars = 0

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        special, out, at = self._pairs._cut_special, [], 0
        for match in special.finditer(text) if special else ():
            out += [self._plain(text[at:match.start()]), array("I", [self._pairs._special[match[0]]]).tobytes()]
            at = match.end()
        return b"".join([*out, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        if self._chars > REMEMBERED_CHARS:
            self._forget()
        known, words = self._words, split_words(text)
        for word in {w for w in words if w not in known}:
            known[word] = b"".join(map(self._pre_token, PRE_TOKEN.findall(word)))
            self._chars += len(word)
        return b"".join(map(known.__getitem__, words))

    def _pre_token(self, pre_token: str) -> bytes:
        ids = self._pre_tokens.get(pre_token)
        if ids is None:
            ids = self._pre_tokens[pre_token] = array("I", self._pairs.merge(pre_token.encode())).tobytes()
        return ids


@lru_cache(maxsize=1)
def _byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` plus ids, the tokens of its column text as little-endian unsigned 32-bit integers.

    Ids equal those of the ``tokenizers`` library without added special
    tokens; the string of a special token inside a text is that token, as
    there.  A null or empty text has no tokens.  A column ids of ``docs`` is
    replaced, all others are kept.  Repeated rows and rows without an id are
    encoded like others, and an empty table gives an empty result.  Nothing is
    shuffled.
    """
    docs = docs.drop("ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_byte_pairs(tokenizer_path))
        for part, texts in text_slices(batches):
            ids = pa.array([encoder.encode(text or "") for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, StructField("ids", BinaryType())]))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with its column text set to what its column ids stands for.

    Bytes that are no UTF-8, as in a cut sequence, become the replacement
    character.  Null ids give a null text; other columns are kept.
    """
    encoded = encoded.drop("text")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [None if ids is None else pairs.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(decoded, StructType([*encoded.schema.fields, StructField("text", StringType())]))
