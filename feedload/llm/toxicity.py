"""Toxicity classifier that doesn't hold the mention of a group against a text.

A logistic model over words and their beginnings, fitted on labelled texts.
For every labelled text that mentions a group, a twin with the terms swapped is
scored too, and the fit is penalised for any change of score between the two;
terms that the labels happen to blame so end with almost no weight.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.each_value import each_value

# Neutral names of groups, each list interchangeable.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)
_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """A word and its beginnings of three letters and more."""
    return [word, *(f"{word[:n]}*" for n in range(3, min(len(word), 9)))]


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class ToxicityModel:
    """Weights of features; a text's score depends on which words it holds."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._words: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "_words": {}}

    def _word(self, word: str) -> float:
        if word not in self._words:
            if len(self._words) > 500_000:
                self._words.clear()
            self._words[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return self._words[word]

    def score(self, text: str | None) -> float:
        total = self.bias + math.fsum(map(self._word, text_words(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _twin(found: set[str], groups: tuple[tuple[str, ...], ...]) -> set[str] | None:
    """The words with every group term replaced by the next of its list; None without any."""
    swaps = {w: g[(i + 1) % len(g)] for g in groups for i, w in enumerate(g) if w in found}
    return {swaps.get(w, w) for w in found} if swaps else None


def fit(texts: list[str | None], labels: list[int], groups=IDENTITY_TERMS, fairness: float = 10.0,
        least: int = 3, ridge: float = 1e-3, sparse: float = 2e-4, rounds: int = 400) -> ToxicityModel:
    """Fit on texts labelled 1 (toxic) or 0.

    Features must occur in ``least`` texts, more often in toxic ones than in
    others.  ``fairness`` weighs the squared change of the log-odds between a
    text and its twin.
    """
    found = [text_words(t) for t in texts]
    y = np.array(labels, float)
    in_toxic, in_all = Counter(), Counter()
    for words, label in zip(found, labels, strict=True):
        names = {f for w in words for f in features(w)}
        in_all.update(names)
        if label:
            in_toxic.update(names)
    share = max(y.mean(), 1e-9) if len(y) else 1
    terms = {t for g in groups for t in g}
    names = [f for f, n in in_all.items() if n >= least and (
        f in terms or in_toxic[f] - n * share > 3 * math.sqrt(n * share * (1 - share)))]
    column = {f: i for i, f in enumerate(names)}

    def rows(texts_words: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        pairs = [(r, column[f]) for r, words in enumerate(texts_words) for w in words
                 for f in features(w) if f in column]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    twins = [(i, t) for i, words in enumerate(found) if (t := _twin(words, groups))]
    row, col = rows(found)
    own = np.array([i for i, _ in twins], np.int64)
    twin_row, twin_col = rows([t for _, t in twins])
    weights, bias = np.zeros(len(names)), math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    step_w, step_b = np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):
        odds = np.bincount(row, weights[col], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) / max(len(y), 1)
        pull = error.copy()
        grad = ridge * weights
        if len(own):
            change = odds[own] - bias - np.bincount(twin_row, weights[twin_col], len(own))
            change *= fairness / len(y)
            np.add.at(pull, own, change)
            grad -= np.bincount(twin_col, change[twin_row], len(names))
        grad += np.bincount(col, pull[row], len(names))
        step_w += grad ** 2
        step_b += error.sum() ** 2
        rate = 0.5 / np.sqrt(step_w)
        weights = weights - rate * grad
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparse, 0)
        bias -= 0.5 / math.sqrt(step_b) * error.sum()
    return ToxicityModel({f: w for f, w in zip(names, weights.tolist(), strict=True) if w}, bias)


def train(docs: DataFrame, labels: DataFrame, texts: int = 6000, **options) -> ToxicityModel:
    """Fit on at most ``texts`` labelled documents, those of the smallest id hashes.

    Up to half of them are toxic; the scores are then set right for the share
    that toxic texts have among all labelled ones.  Whole texts are learned
    from; only their distinct words are collected.  Of several texts with one
    id, whose label can't be told apart, one is learned from.
    """
    distinct_words = each_value(lambda t: " ".join(sorted(text_words(t))), "string")
    known = docs.select("doc_id").join(
        labels.select("doc_id", F.col("toxic").alias("_y")).filter("_y in (0, 1)"), "doc_id",
    ).distinct()
    counts = {r["_y"]: r["count"] for r in known.groupBy("_y").count().collect()}
    picked = [known.filter(F.col("_y") == y).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(texts // 2) for y in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select("doc_id", "_y", distinct_words("text").alias("_t"))
            .groupBy("doc_id", "_y").agg(F.min("_t").alias("_t")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["_y"], r["_t"] or ""))
    model = fit([r["_t"] for r in rows], [r["_y"] for r in rows], **options)
    toxic = sum(r["_y"] for r in rows)
    if 0 < toxic < len(rows):
        model.bias += math.log(counts[1] / counts[0]) - math.log(toxic / (len(rows) - toxic))
    return model


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """Each text's score from 0 to 1; null and empty texts score as texts without words."""
    shared = spark.sparkContext.broadcast(model)
    return each_value(lambda t: shared.value.score(t), "double")(text)
