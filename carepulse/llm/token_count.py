"""Token counts of a SentencePiece BPE vocabulary by array merging.

Many pre-tokens are encoded at once.  Their symbols lie one after another in
flat numpy arrays; in every step each pre-token applies its best-ranked pair,
and what remains when no pair is left is the number of tokens.  A character
outside the vocabulary counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carepulse.llm.word_hashes import text_slices

#: Pre-tokens whose counts are remembered within a partition before the memory starts afresh (about 60 MB).
REMEMBERED = 500_000
#: Characters that one merging pass holds in arrays; a longer pre-token gets its own pass.
PASS_CHARS = 1_000_000
SPACE = "▁"  # the vocabulary writes a space as this character
NONE = np.int64(1 << 40)


class Vocabulary:
    """Merges of a SentencePiece BPE model as sorted arrays over symbol numbers."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" a  b") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b":
            raise ValueError(f"{path}: only vocabularies that keep texts as they are can be counted")
        ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                         or model.is_unused(i))}
        self._plain = not any(a != SPACE and b == SPACE or "\n" in p and len(p) > 1
                              for p in ranks for a, b in zip(p, p[1:]))
        self._number = {piece: k for k, piece in enumerate(ranks)}
        rank = np.fromiter(ranks.values(), dtype=np.float64)
        # Every way to make a piece from two others, by the pair of their numbers.
        merges = [(self._number[p[:k]] * len(ranks) + self._number[p[k:]], self._number[p])
                  for p in ranks for k in range(1, len(p))
                  if p[:k] in self._number and p[k:] in self._number]
        pairs = np.array(sorted(merges), dtype=np.int64).reshape(-1, 2)
        self._pairs, self._made = pairs[:, 0], pairs[:, 1]
        order = np.argsort(rank, kind="stable")
        self._rank = np.empty(len(rank), dtype=np.int64)
        self._rank[order] = np.arange(len(rank))
        self._piece_at = order
        # A merge may be applied everywhere at once unless its piece can go on to one of better rank.
        self._alone = np.zeros(len(rank) + 1, dtype=bool)
        for side in (self._pairs // len(ranks), self._pairs % len(ranks)):
            self._alone[side[self._rank[side] > self._rank[self._made]]] = True
        self._size = len(ranks)
        self._chars = {c: k for c, k in self._number.items() if len(c) == 1}
        self.pattern = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+" if self._plain else "(?s).+")
        self.forget()

    def forget(self) -> None:
        """Drop the pre-tokens remembered so far."""
        self._known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of one text, without begin or end tokens."""
        return self.count_all([text])[0]

    def count_all(self, texts: list[str | None]) -> list[int]:
        if len(self._known) > REMEMBERED:
            self.forget()
        known = self._known
        # The model puts a space before every text that is not empty.
        split = [self.pattern.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list({word for words in split for word in words if word not in known})
        at = 0
        while at < len(new):
            chars, stop = 0, at
            while stop < len(new) and (stop == at or chars + len(new[stop]) <= PASS_CHARS):
                chars += len(new[stop])
                stop += 1
            known.update(zip(new[at:stop], self._merge(new[at:stop])))
            at = stop
        return [sum(map(known.__getitem__, words)) for words in split]

    def _merge(self, words: list[str]) -> list[int]:
        """Symbols left of each word once no pair of neighbours can merge."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        letters, inverse = np.unique(points, return_inverse=True)
        known = np.array([self._chars.get(chr(c), -1) for c in letters], dtype=np.int64)
        width = np.array([1 if k >= 0 else len(chr(c).encode("utf-8", "replace"))
                          for k, c in zip(known, letters)], dtype=np.int64)
        symbols, owner = known[inverse], np.repeat(np.arange(len(words)), lengths)
        counts = np.bincount(owner, weights=width[inverse], minlength=len(words)).astype(np.int64)
        ranks, made = self._look_up(symbols, owner)
        while True:
            # Words without a pair leave the arrays; the rest find their best rank.
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
            if not len(heads):
                return counts.tolist()
            best = np.minimum.reduceat(ranks, heads)
            sizes = np.diff(np.r_[heads, len(owner)])
            active = best < NONE
            if not active.all():
                keep = np.repeat(active, sizes)
                symbols, owner, ranks, made = symbols[keep], owner[keep], ranks[keep], made[keep]
                best, sizes = best[active], sizes[active]
                if not len(owner):
                    return counts.tolist()
            chosen = np.flatnonzero(ranks == np.repeat(best, sizes))
            chosen = self._apart(chosen, owner, ranks)
            counts -= np.bincount(owner[chosen], minlength=len(counts))
            symbols[chosen] = made[chosen]
            keep = np.ones(len(symbols), dtype=bool)
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
            ranks, made = self._look_up(symbols, owner)

    def _apart(self, chosen: np.ndarray, owner: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The pairs among ``chosen`` that are merged in this step.

        Of overlapping pairs every second one from the left; where the new
        piece might merge on before the others do, the leftmost alone.
        """
        run = np.flatnonzero(np.r_[True, np.diff(chosen) != 1])
        place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
        leftmost = np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]
        alone = self._alone[self._piece_at[ranks[chosen]]]
        return chosen[np.where(alone, leftmost, place % 2 == 0)]

    def _look_up(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each symbol merged with its right neighbour; NONE where it can't be."""
        ranks, made = np.full(len(symbols), NONE), np.zeros(len(symbols), dtype=np.int64)
        left, right = symbols[:-1], symbols[1:]
        near = np.flatnonzero((owner[:-1] == owner[1:]) & (left >= 0) & (right >= 0))
        pairs = left[near] * self._size + right[near]
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        hit = self._pairs[at] == pairs
        made[near[hit]] = self._made[at[hit]]
        ranks[near[hit]] = self._rank[self._made[at[hit]]]
        return ranks, made


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Size of every text of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Counts equal those of the SentencePiece library without begin or end
    tokens; control strings inside a text are ordinary text.  A null or empty
    text has no bytes and no tokens.  Repeated rows and rows without an id are
    counted like others, an empty table gives an empty result, and other
    columns are ignored.  Nothing is shuffled.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"), pa.array(vocabulary.count_all(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])
        vocabulary.forget()

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                    "text")
        .mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
