"""Language of each document from a conditional random field over its words.

Every word is labelled: its affixes, letter n-grams and itself, looked up in a
hashed lexicon, say how well it fits each language, and learned transitions say
how likely the language changes between two words.  Forward-backward gives each
word's probabilities, also where a text switches languages, and a document's
language is the one that most of its words are in.

Training texts carry one language each.  Code-switched sequences are made from
them by splicing stretches of different texts, which teaches the transitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from carepulse.llm.word_hashes import text_slices

FEATURES = 1 << 17
#: Words remembered within a partition before the memory starts afresh.
REMEMBERED = 300_000
BLOCK = 64
UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and where each word's begin."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    begin = np.cumsum(lengths) - lengths
    parts, owners = [], []
    rolling = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, 5):  # with the marks at both ends, n-grams there are the affixes
        count = max(0, len(codes) - n + 1)
        rolling = rolling[:count] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(n)
        whole = np.flatnonzero(word[:count] == word[n - 1:])
        parts.append(rolling[whole])
        owners.append(word[whole])
    # The lexicon feature is the word itself.
    total = np.add.reduceat((codes + np.uint64(7)) * np.multiply.accumulate(
        np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))[np.arange(len(codes)) - begin[word]], begin)
    parts.append(total)
    owners.append(np.arange(len(words)))
    hashes, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    spread = (hashes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - 17)
    counts = np.bincount(owner, minlength=len(words))
    return spread[order].astype(np.int64), np.cumsum(counts) - counts


def forward(fit: np.ndarray, change: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Forward probabilities, up to a factor, of each word of many sequences in a row.

    Sequences are cut into blocks that are worked through side by side: first
    what each block does to any start, then the starts, then every word.
    """
    languages = fit.shape[1]
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = (np.cumsum(lengths) - lengths)[owner] + BLOCK * place
    own = np.minimum(BLOCK, lengths[owner] - BLOCK * place)
    at = begin[:, None] + np.minimum(np.arange(BLOCK), own[:, None] - 1)
    first = np.where((place == 0)[:, None, None], np.eye(languages), change)
    effect = first * fit[at[:, 0]][:, None]
    for t in range(1, BLOCK):
        effect = (effect @ change) * fit[at[:, t]][:, None]
    start = np.ones((len(owner), languages))
    head = np.cumsum(blocks) - blocks
    for k in range(1, int(blocks.max(initial=0))):
        now = head[blocks > k] + k
        state = np.einsum("bi,bij->bj", start[now - 1], effect[now - 1])
        start[now] = state / state.sum(axis=1, keepdims=True)
    out = np.empty_like(fit)
    state = np.einsum("bi,bij->bj", start, first) * fit[at[:, 0]]
    for t in range(BLOCK):
        if t:
            state = (state @ change) * fit[at[:, t]]
        state /= state.sum(axis=1, keepdims=True)
        within = own > t
        out[at[within, t]] = state[within]
    return out


def marginals(scores: np.ndarray, change: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each language for each word, with the forward and backward passes."""
    fit = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0))
    ahead = forward(fit, change, lengths)
    back = forward(fit[::-1], change.T, lengths[::-1])[::-1]
    both = ahead * back / fit
    return both / both.sum(axis=1, keepdims=True), ahead, back


class LanguageModel:
    """Weights of the random field; trained on one machine from a bounded sample."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((FEATURES, len(languages)), dtype=np.float32)
        self.change = np.zeros((len(languages), len(languages)))
        self.forget()

    def forget(self) -> None:
        """Drop the words remembered so far."""
        self._known: dict[str, int] = {}
        self._scores = np.zeros((0, len(self.languages)))

    def train(self, texts: list[tuple[list[str], str]], epochs: int = 3, seed: int = 3) -> None:
        """Fit to (words, language) pairs by stochastic gradient steps on spliced sequences."""
        rng = np.random.default_rng(seed)
        number: dict[str, int] = {}
        coded = [(np.array([number.setdefault(w, len(number)) for w in words]), self.languages.index(lang))
                 for words, lang in texts if words]
        if not coded:
            return
        features, begin = word_features(list(number))
        end = np.append(begin[1:], len(features))
        squares, change_squares = np.full_like(self.weights, 1e-2), np.full_like(self.change, 1e-2)
        for _ in range(epochs):
            stretches = []
            for words, lang in coded:
                cuts = np.cumsum(rng.integers(4, 80, len(words) // 4 + 1))
                stretches += [(s, lang) for s in np.split(words, cuts[cuts < len(words)])]
            order = rng.permutation(len(stretches))
            words = np.concatenate([stretches[k][0] for k in order])
            truth = np.concatenate([np.full(len(stretches[k][0]), stretches[k][1]) for k in order])
            for at in range(0, len(words), 4096):
                self._step(words[at:at + 4096], truth[at:at + 4096], features, begin, end, squares, change_squares)

    def _step(self, words, truth, features, begin, end, squares, change_squares) -> None:
        own, inverse = np.unique(words, return_inverse=True)
        sizes = end[own] - begin[own]
        flat = np.repeat(begin[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        used = features[flat]
        scores = np.add.reduceat(self.weights[used], np.cumsum(sizes) - sizes).astype(np.float64)[inverse]
        lengths = np.full(-(-len(words) // 128), 128)
        lengths[-1] = len(words) - 128 * (len(lengths) - 1)
        change = np.exp(self.change)
        found, ahead, back = marginals(scores, change, lengths)
        wrong = -found
        wrong[np.arange(len(words)), truth] += 1
        by_word = np.stack([np.bincount(inverse, wrong[:, k], len(own)) for k in range(len(self.languages))], axis=1)
        touched, places = np.unique(used, return_inverse=True)
        push = np.repeat(by_word, sizes, axis=0)
        gradient = np.stack([np.bincount(places, push[:, k], len(touched)) for k in range(len(self.languages))], axis=1)
        squares[touched] += gradient ** 2
        self.weights[touched] += 0.1 * gradient / np.sqrt(squares[touched])
        inner = np.ones(len(words), dtype=bool)
        inner[np.cumsum(lengths) - 1] = False
        pair = ahead[inner][:, :, None] * change * back[1:][inner[:-1]][:, None, :]
        step = -(pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        np.add.at(step, (truth[inner[:len(truth)]], truth[1:][inner[:-1]]), 1)
        change_squares += step ** 2
        self.change = np.clip(self.change + 0.1 * step / np.sqrt(change_squares), -6, 3)

    def _word_numbers(self, texts: list[list[str]]) -> list[list[int]]:
        if len(self._known) > REMEMBERED:
            self.forget()
        known = self._known
        new = list({w for words in texts for w in words if w not in known})
        if new:
            features, begin = word_features(new)
            fits = np.concatenate([
                np.add.reduceat(self.weights[features[a:b]], begin[k:k + 20_000] - a)
                for k in range(0, len(new), 20_000)
                for a, b in [(begin[k], begin[k + 20_000] if k + 20_000 < len(new) else len(features))]])
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._scores = np.concatenate([self._scores, fits])
        return [list(map(known.__getitem__, words)) for words in texts]

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and share of words in it for each text."""
        words = [_WORD.findall(text.lower()) if text else [] for text in texts]
        words = [own if any(c.isalpha() for w in own for c in w) else [] for own in words]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        held = [k for k, own in enumerate(words) if own]
        if not held or not self.languages:
            return out
        numbers = self._word_numbers([words[k] for k in held])
        lengths = np.array([len(n) for n in numbers])
        found, _, _ = marginals(self._scores[np.concatenate(numbers)], np.exp(self.change), lengths)
        share = np.add.reduceat(found, np.cumsum(lengths) - lengths) / lengths[:, None]
        for k, best, score in zip(held, share.argmax(axis=1).tolist(), share.max(axis=1).tolist()):
            out[k] = (self.languages[best], min(1.0, score))
        return out


def train_model(labelled: DataFrame, rows_per_language: int = 300, most_words: int = 1000) -> LanguageModel:
    """Train on a sample of ``labelled`` (text, lang), of about ``rows_per_language`` texts each.

    Texts are drawn by a hash, so that the sample does not depend on
    partitioning, and each gives up to ``most_words`` words in a row from
    anywhere in it.  Copies of a text count once.  Rows with a null text or language teach nothing; without
    any others the model knows no language.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).filter(
        "text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
    drawn = F.pmod("hash", F.lit(1_000_003)) / 1_000_003 < share[F.col("lang")]
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.size("words") - most_words, F.lit(1)))
    sample = labelled.filter(drawn).withColumn("words", words).select(
        F.slice("words", start.cast("int") + 1, most_words).alias("words"), "lang", "hash").groupBy("lang", "hash").agg(
        F.first("words").alias("words")).collect()
    model = LanguageModel(sorted(counts))
    model.train(sorted((list(r.words), r.lang) for r in sample))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus lang_pred and score, the share of the text's words in that language.

    Columns of ``docs`` with those names are replaced, all others are kept.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    the model knows no language.  Texts are read whole.  Repeated rows get
    equal answers and an empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = held.value.identify(texts)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*part.schema.names, "lang_pred", "score"])
        held.value.forget()

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return docs.mapInArrow(identify, schema)
