"""Language identification word by word with a linear-chain conditional random field.

Every word is labelled in its context, so texts that switch language are read
right; a document's language is the one its words most probably have.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 15
SPAN_WORDS = 30
UNKNOWN = "und"


def text_words(text: str | None) -> list[str]:
    """Words in lower case; runs of signs such as ``½`` have no letter and are none."""
    return [w for w in _WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def chain(emit: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences laid end to end.

    ``emit`` holds each word's log potentials, ``first`` marks sequence starts,
    ``moves`` the log potentials of transitions.  Returns each word's label
    probabilities and the expected number of each transition.  The words are
    cut into about as many rows as a row has words: all rows step together, and
    only the rows' own transfer matrices are chained one by one.
    """
    size, labels = emit.shape
    wide = max(1, int(size ** 0.5))
    rows = -(-size // wide)
    local = np.ones((rows * wide, labels))
    local[:size] = np.exp(emit - emit.max(axis=1, keepdims=True))
    fresh = np.ones(rows * wide, bool)
    fresh[:size] = first
    local, fresh = local.reshape(rows, wide, labels), fresh.reshape(rows, wide)
    step = np.exp(moves - moves.max())

    def onward(state: np.ndarray, at: int) -> np.ndarray:
        new = fresh[:, at].reshape(-1, *[1] * (state.ndim - 1))
        state = np.where(new, state.sum(axis=-1, keepdims=True), state @ step)
        state = state * (local[:, at] if state.ndim == 2 else local[:, at, None])
        return state / state.max(axis=tuple(range(1, state.ndim)), keepdims=True)

    across = np.tile(np.eye(labels), (rows, 1, 1))
    for at in range(wide):
        across = onward(across, at)
    into, out = np.ones((rows, labels)), np.ones((rows, labels))
    for row in range(1, rows):
        into[row] = into[row - 1] @ across[row - 1]
        into[row] /= into[row].max()
    for row in range(rows - 2, -1, -1):
        out[row] = across[row + 1] @ out[row + 1]
        out[row] /= out[row].max()
    ahead, behind = np.empty_like(local), np.empty_like(local)
    state = into
    for at in range(wide):
        ahead[:, at] = state = onward(state, at)
    for at in range(wide - 1, -1, -1):
        behind[:, at] = out
        out = local[:, at] * out
        out = np.where(fresh[:, at, None], out.sum(axis=1, keepdims=True), out @ step.T)
        out = out / out.max(axis=1, keepdims=True)
    ahead, behind = ahead.reshape(-1, labels)[:size], behind.reshape(-1, labels)[:size]
    chance = ahead * behind
    chance /= chance.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~first)
    to = local.reshape(-1, labels)[inner] * behind[inner]
    to /= ((ahead[inner - 1] @ step) * to).sum(axis=1, keepdims=True)
    return chance, step * (ahead[inner - 1].T @ to)


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % BUCKETS


class _Grams(dict):
    """Buckets of letter n-grams: there are few, and every new word has many."""

    def __missing__(self, gram: str) -> int:
        self[gram] = found = _bucket(f"_{gram}")
        return found


class LanguageModel:
    """Feature weights, transitions and the lexicon, with a cache of words already seen."""

    def __init__(self, languages: list[str], lexicon: dict[str, tuple[int, ...]]):
        self.languages, self.lexicon = languages, lexicon
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)
        self.moves = np.zeros((len(languages), len(languages)))
        self._index: dict[str, int] = {}
        self._grams = _Grams()
        self._known = np.zeros((0, len(languages)), np.float32)

    def features(self, word: str) -> list[int]:
        """Hashed affixes, letter n-grams and the languages whose lexicon has the word."""
        edged = f"<{word}>"
        names = [edged[:n] for n in (2, 3, 4)] + [f"-{edged[-n:]}" for n in (2, 3, 4)]
        names += [f"={i}" for i in self.lexicon.get(word, (-1,))]
        grams = [word[i:i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)]
        return [*map(_bucket, names), *map(self._grams.__getitem__, grams)]

    def emissions(self, words: list[str]) -> np.ndarray:
        """Log potentials of words; features are worked out once per word and process."""
        at = np.fromiter(map(self._index.get, words, repeat(-1)), np.int64, len(words))
        if (at < 0).any():
            if len(self._index) > 500_000:
                self._index, self._known = {}, self._known[:0]
                self._grams.clear()
            new = [w for w in dict.fromkeys(words) if w not in self._index]
            found = [self.features(w) for w in new]
            starts = np.cumsum([0, *map(len, found[:-1])])
            added = np.add.reduceat(self.weights[np.concatenate(found)], starts, axis=0)
            self._index.update(zip(new, range(len(self._index), len(self._index) + len(new)),
                                   strict=True))
            self._known = np.concatenate([self._known, added])
            at = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        return self._known[at]

    def label(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        """Per list of words, the language most of its words have and how probable it is on average."""
        lengths = np.array([len(t) for t in texts])
        words = [w for t in texts for w in t]
        if not words or not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        starts = np.cumsum(lengths) - lengths
        first = np.zeros(len(words), bool)
        first[starts[lengths > 0]] = True
        chance, _ = chain(self.emissions(words).astype(float), first, self.moves)
        means = np.add.reduceat(chance, starts[lengths > 0], axis=0) / lengths[lengths > 0, None]
        found = iter(zip(means.argmax(axis=1), means.max(axis=1), strict=True))
        return [(self.languages[(best := next(found))[0]], min(1.0, float(best[1])))
                if n else (UNKNOWN, 0.0) for n in lengths]


def excerpt(text: str | None, seed: int, spans: int = 24) -> tuple[list[str], list[str]]:
    """What is learned from a text: all its distinct words, and spans from all over it."""
    words, rng = text_words(text), np.random.default_rng(seed)
    starts = rng.integers(len(words), size=min(spans, len(words))) if words else []
    return list(dict.fromkeys(words)), [" ".join(words[i:i + SPAN_WORDS]) for i in starts]


def fit(excerpts: list[tuple[list[str], list[str]]], languages: list[str], sequences: int = 3000,
        rounds: int = 30, seed: int = 7) -> LanguageModel:
    """Fit by gradient on code-switched sequences.

    Each sequence joins spans of 3 to 30 words from one to three texts of any
    language; every word carries its text's language, so transitions are
    learned along with the words' features.
    """
    names = sorted(set(languages))
    known = [([s.split(" ") for s in spans], names.index(lang))
             for (_, spans), lang in zip(excerpts, languages, strict=True) if spans]
    common: dict[str, Counter] = defaultdict(Counter)
    for (words, _), lang in zip(excerpts, languages, strict=True):
        for word in words:
            common[word][names.index(lang)] += 1
    lexicon = {w: tuple(lang for lang, n in c.items() if n >= 3 and 4 * n >= c.total())
               for w, c in common.items() if max(c.values()) >= 3}
    model = LanguageModel(names, {w: found for w, found in lexicon.items() if found})
    if not known or len(names) < 2:
        return model
    by_language = [[w for w, lang in known if lang == i] for i in range(len(names))]
    by_language = [(i, group) for i, group in enumerate(by_language) if group]
    rng, words, gold, first = np.random.default_rng(seed), [], [], []
    for _ in range(sequences):
        first.append(len(words))
        for _ in range(rng.integers(1, 4)):
            lang, group = by_language[rng.integers(len(by_language))]
            spans = group[rng.integers(len(group))]
            span = spans[rng.integers(len(spans))][:rng.integers(3, SPAN_WORDS + 1)]
            words += span
            gold += [lang] * len(span)
    starts = np.zeros(len(words), bool)
    starts[first] = True
    gold = np.array(gold)
    kinds = {w: i for i, w in enumerate(dict.fromkeys(words))}
    which = np.array([kinds[w] for w in words])
    found = [model.features(w) for w in kinds]
    flat, bounds = np.concatenate(found), np.cumsum([0, *map(len, found[:-1])])
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    right = np.eye(len(names))[gold]
    inner = np.flatnonzero(~starts)
    seen = right[inner - 1].T @ right[inner]
    size_w, size_m = np.full(model.weights.shape, 1e-6), np.full(model.moves.shape, 1e-6)
    for _ in range(rounds):
        emit = np.add.reduceat(model.weights[flat], bounds, axis=0)[which].astype(float)
        chance, moved = chain(emit, starts, model.moves)
        wrong = chance - right
        slope = np.stack([np.bincount(flat, np.bincount(which, wrong[:, k], len(found))[owner],
                                      BUCKETS) for k in range(len(names))], axis=1) / len(words)
        slope += 1e-6 * model.weights
        move = (moved - seen) / len(words) + 1e-4 * model.moves
        size_w += slope ** 2
        size_m += move ** 2
        model.weights -= (0.3 * slope / np.sqrt(size_w)).astype(np.float32)
        model.moves -= 0.3 * move / np.sqrt(size_m)
    return model


def train(docs: DataFrame, texts: int = 3000, least: int = 100, **options) -> LanguageModel:
    """Fit on a bounded number of documents of every language, those of the smallest id hashes.

    Languages share ``texts`` documents equally, but each may have ``least``, so
    that none is left out however rare it is.  Whole texts are read where they
    lie; only their distinct words and some spans come to the driver.
    """
    known = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang")
    share = max(least, texts // max(1, known.select("lang").distinct().count()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.filter("doc_id is not null").withColumn("_place", place).filter(
        F.col("_place") <= share).select("doc_id", "lang").distinct()

    @F.pandas_udf("words array<string>, spans array<string>")
    def excerpts(texts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([excerpt(t, abs(s)) for t, s in zip(texts, seeds, strict=True)],
                            columns=["words", "spans"])

    # Of rows that share an id, one is learned from, so what is collected stays bounded.
    whole = docs.join(F.broadcast(picked), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(
        F.min("text").alias("text"))
    rows = whole.select("doc_id", "lang", excerpts("text", F.xxhash64("doc_id", "text")).alias("e")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], r["e"]["words"]))
    return fit([(r["e"]["words"], r["e"]["spans"]) for r in rows], [r["lang"] for r in rows], **options)


def identify(text: Column, model: LanguageModel, spark, words_at_once: int = 1 << 18) -> Column:
    """``struct<lang, score>`` per text: ``und`` and 0 for null and texts without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def labels(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, waiting, words = [], [], 0
            for text in texts:
                waiting.append(text_words(text))
                words += len(waiting[-1])
                if words >= words_at_once:
                    found += shared.value.label(waiting)
                    waiting, words = [], 0
            found += shared.value.label(waiting)
            yield pd.DataFrame(found, columns=["lang", "score"])

    return labels(text)
