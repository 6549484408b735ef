"""Training sequences of power-of-two length that never cross documents.

A document of n tokens is cut by the binary digits of n: as many pieces of the
longest length as fit, then one piece for each binary digit of the rest.  Every
piece is a sequence of its own, so nothing is padded and no attention mask is
needed; a trainer reads one length at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carepulse.llm.word_hashes import text_slices

#: Words whose ids are remembered within a partition before the memory starts afresh (about 100 MB).
REMEMBERED = 400_000
#: Bytes of text that are encoded together.
SLICE_BYTES = 1_000_000
#: Bytes of ids that one output batch gathers.
BATCH_BYTES = 4_000_000

#: Characters beyond which a word is tokenized by itself.
LONG_WORD = 2_000
#: How byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
_BY_ITSELF = re.compile(r" (?=\S)")
_UNUSUAL_SPACE = re.compile(r" (?=\s)| $")


def split_words(text: str) -> list[str]:
    """Cut before each space that leads a word, where byte-level BPE always cuts as well.

    Joining the parts gives back the text.
    """
    if _UNUSUAL_SPACE.search(text):
        cuts = [0, *(m.start() for m in _BY_ITSELF.finditer(text) if m.start()), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by the bytes they stand for.

    Byte-level vocabularies write each byte as one character: a printable one as
    itself, the others as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, token)): k for token, k in vocabulary.items()}


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Each distinct word is tokenized once and remembered.  New words are encoded
    as one text, and the bytes that each token stands for tell where a word's
    ids end.  ``tiktoken`` gives the same ids as ``tokenizers`` for byte-level
    vocabularies several times faster; very long words go to the latter, which
    has no limit on them.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        model = json.loads(self._tokenizer.to_str())["model"]
        made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError(f"{path}: token ids must follow the order of merges")
        special = {t.content: k for k, t in self._tokenizer.get_added_tokens_decoder().items()}
        ranks = _token_bytes({t: k for t, k in model["vocab"].items() if t not in special})
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = np.zeros(self._tokenizer.get_vocab_size(), dtype=np.int64)
        for token, k in [*ranks.items(), *((t.encode(), k) for t, k in special.items())]:
            self._bytes[k] = len(token)
        self.forget()

    def forget(self) -> None:
        """Drop the words remembered so far."""
        self._known: dict[str, bytes] = {"": b""}

    def _alone(self, word: str) -> bytes:
        if len(word) > LONG_WORD:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        else:
            ids = self._encoding.encode(word, allowed_special="all")
        return np.asarray(ids, dtype="<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        split = [split_words(text) if text else [] for text in texts]
        if len(self._known) > REMEMBERED:
            self.forget()
        known = self._known
        new = {word for words in split for word in words if word not in known}
        later = [word for word in new if word[0] == " " and len(word) <= LONG_WORD]
        known.update((word, self._alone(word)) for word in new.difference(later))
        if later:
            ids = np.asarray(self._encoding.encode_to_numpy("".join(later), allowed_special="all"), dtype="<u4")
            ends = np.cumsum([len(word.encode()) for word in later])
            cuts = 4 * (np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1)
            packed = ids.tobytes()
            known.update((word, packed[a:b]) for word, a, b in zip(
                later, [0, *cuts.tolist()], cuts.tolist()))
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces, longest first; each is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Every token of ``docs`` (doc_id, text) in sequences of a power-of-two length.

    Returns one row per piece, which is a whole sequence: doc_id, start (tokens
    of the document before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset, always 0.  ``end_id`` follows each
    document's own ids.  Sequence ids are unique and ordered by length, so
    that a range of ids holds sequences of one length.

    A null or empty text is the end id alone.  Repeated rows and rows without
    an id are packed like others.  An empty table gives an empty result, and
    other columns are ignored.  Every partition, and so every file written from
    it, holds sequences of one length; a length is spread over many partitions.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64())])
        rows: list[tuple] = []
        size = 0
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        encoder = _tokenizer(tokenizer_path)
        for part, texts in text_slices(batches, SLICE_BYTES):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids += end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
                size += len(ids)
                if size > BATCH_BYTES:
                    yield flush()
                    rows, size = [], 0
        encoder.forget()
        if rows:
            yield flush()

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)
    # The upper bits hold the power of two, the lower ones a number unique to the piece.
    power = F.log2("length").cast("long")
    packed = packed.withColumns({
        "sequence_id": F.shiftleft(power, 58).bitwiseOR(F.monotonically_increasing_id()),
        "offset": F.lit(0).cast("long"),
    })
    # Partitions of each length: in proportion to it, but enough for the many rows of short ones.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [max(1, partitions * max(1 << k, longest // 8) // longest) for k in range(longest.bit_length())]
    firsts = [sum(shares[:k]) for k in range(len(shares))]
    of_length = lambda values: F.get(F.array(*map(F.lit, values)), power.cast("int"))
    partition = of_length(firsts) + F.pmod(F.xxhash64("doc_id", "start", "ids"), of_length(shares))
    return packed.repartitionById(sum(shares), partition.cast("int"))
