"""Encoding by tree concatenation against the tokenizer's own way, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedload.llm import bpe


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_halves_of_words_join_exactly(tokenizer):
    own, rng = bpe.encoder(tokenizer), random.Random(8)
    parts = ["the", "in", "ation", "aaaa", "haha", "er", "st", "nation", "Ġ", "Ã©"]
    for _ in range(4000):
        word = "".join(rng.choice(parts if rng.random() < .5 else "abehn") for _ in range(rng.randint(2, 40)))
        size = rng.randint(1, 20)
        pieces = [own.word(word[i:i + size]) for i in range(0, len(word), size)]
        assert own.concatenate(pieces).tolist() == own.word(word).tolist(), (word, size)


def test_texts_are_encoded_and_decoded_as_by_the_tokenizer(spark, tokenizer):
    rng = random.Random(2)
    prose = " ".join(rng.choice(["Oak's", "élan", "字字", "x<|endoftext|>y", "3.14", " ", "İJ̌"])
                     for _ in range(400))
    unbroken = "".join(rng.choice(["station", "ing", "é", "字", "ΣΑΣ", "7"]) for _ in range(300))
    letters = "".join(rng.choice("aehinorst") for _ in range(3000))
    texts = [None, "", " \n", "It's plain.", prose, unbroken, letters, f"{prose}\n{letters}<|endoftext|>{unbroken}!",
             letters, "x" * 1000, "<|endoftext|>" * 60]
    docs = spark.createDataFrame([(i if i else None, t, b"x", "k") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids binary, text_key string")
    plain = Tokenizer.from_file(tokenizer)
    want = Counter()
    for text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want[(text, tuple(ids), plain.decode(ids, skip_special_tokens=False))] += 1
    for piece in (50, 1 << 15):
        encoded = bpe.encode(docs, tokenizer, piece)
        assert sorted(encoded.columns) == sorted(docs.columns)
        rows = encoded.withColumn("back", bpe.decode(F.col("ids"), tokenizer)).collect()
        assert Counter((r["text"], tuple(np.frombuffer(r["ids"], bpe.ID).tolist()), r["back"])
                       for r in rows) == want
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0
