"""Importance resampling against counts and a ranking in plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from feedload.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text: str | None, length: int, size: int) -> list[int]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) % size
            for n in range(1, length + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("length", [1, 2, 3])
def test_weights_and_ranks_are_those_of_plain_counts(spark, length):
    rng, size = random.Random(length), 50
    lines = ["Sign in | Help", "", "oak", "ÉLAN Élan", "a b c d e f g h", " x\ty", "1 2 3"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9))) for _ in range(60)] + [None, "", "\n"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, weight string, place int").repartition(3)
    target = spark.createDataFrame([("a b c\noak",), (None,), ("sign in",)], "text string")
    corpus, wanted = Counter(), Counter()
    for text in texts:
        corpus.update(buckets(text, length, size))
    for text in ("a b c\noak", "sign in"):
        wanted.update(buckets(text, length, size))
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + size) / ((corpus[b] + 1) * (t + size))))
            for b in range(size)]
    want = {}
    for i, text in enumerate(texts):
        found = buckets(text, length, size)
        draw = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        want[i] = [len(buckets(text, 1, size)), len(found), weight, weight + noise, None]
    able = sorted((i for i, w in want.items() if w[0] >= 5), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(able[:30 * len(able) // 100], 1):
        want[i][4] = rank
    drawn = importance.draw(importance.weigh(docs, target, length, size), 30, 5, 7)
    got = {r["doc_id"]: [r[c] for c in ("n_words", "n_features", "weight", "score", "rank")]
           for r in drawn.collect()}
    assert got == want


def test_equal_scores_go_by_id_and_nothing_is_lost(spark):
    rows = [(i % 4 if i % 5 else None, 30, 5) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, n_words long, weight long")
    ranks = sorted(r["rank"] for r in importance.draw(docs, 50, 20, 1).collect() if r["rank"])
    assert ranks == list(range(1, 21)) and importance.draw(docs, 50, 20, 1).count() == 40
    assert importance.draw(docs, 50, 31, 1).filter("rank is not null").count() == 0
    assert importance.draw(docs.limit(0), 50, 20, 1).count() == 0
