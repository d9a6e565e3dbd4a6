"""Byte-pair encoding and decoding of whole texts, however long, by tree concatenation.

A long text is cut into pieces that Spark encodes side by side.  Neighbouring
pieces are then joined, two by two, until one is left.  A cut at white space
needs no more than that.  Where a text runs on without any, a single word may
have to be cut: then a window around the join is encoded anew and grows until
its ids agree with those on both sides.  Ids in which every two neighbours fit
together are what encoding the word in one go gives, so the result is exact.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.each_value import each_value
from feedload.llm.names import free_name
from feedload.llm.token_files import WordEncoder

ID = np.dtype("<u4")
WORD_END = "</w>"
# number: place in the text; word: which cut word a piece belongs to; spelt: already in byte letters
PIECES = "key string, number int, word int, spelt boolean, text string"
ENCODED = "key string, number int, word int, ids binary"


class RecentWords(WordEncoder):
    """Ids of the words met lately: at half the limit, those not met since the last time go."""

    earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if 2 * len(self) >= self.limit:
            self.earlier = dict(self)
            self.clear()
        if word in self.earlier:
            ids = self[word] = self.earlier[word]
            return ids
        return super().__missing__(word)


class Encoder:
    """Encodes texts, pieces of texts and pieces of words with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.words = RecentWords(path, ID, 200_000)
        self.tokenizer = self.words.tokenizer
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids("so it \n is, so.") != sum(map(ids, ["so", "it", "is,", "so."]), []):
            raise ValueError(f"{path}: this tokenizer joins text across white space")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))
                                  or r"(?!)")

    def text(self, text: str | None) -> bytes:
        """Ids of a text that no word runs out of."""
        return b"".join(map(self.words.__getitem__, (text or "").encode("utf-8", "replace").split()))

    def word(self, letters: str) -> np.ndarray:
        """Ids of one word, or several with blanks between, in the letters that stand for bytes."""
        return np.array([t.id for w in letters.split(" ") for t in self.tokenizer.model.tokenize(w)], ID)

    def letters(self, ids: np.ndarray) -> list[str]:
        return [self.tokenizer.id_to_token(i).removesuffix(WORD_END) for i in ids.tolist()]

    @cached_property
    def tokens(self) -> np.ndarray:
        size = self.tokenizer.get_vocab_size()
        return np.array([self.tokenizer.id_to_token(i) for i in range(size)], object)

    def decode(self, ids: np.ndarray) -> str:
        """Without a decoding step of its own, a tokenizer puts blanks between tokens."""
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[ids])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def cut(self, text: str, size: int) -> Iterator[tuple[int | None, bool, str]]:
        """Pieces of about ``size`` letters, as (cut word, spelt, text)."""
        at, word = 0, 0
        for run in re.finditer(rf"(?<![^\t-\r ])[^\t-\r ]{{{size},}}", text):
            yield from self._loose(text[at:run.start()], size)
            short: list[str] = []
            for spelt, part in self._spell(run[0]):
                if spelt and len(part) <= size:
                    short.append(part)
                if short and (len(part) > size or not spelt or len(short) >= size // 8):
                    yield None, True, " ".join(short)
                    short = []
                if not spelt:
                    yield None, False, part
                elif len(part) > size:
                    word += 1
                    for start in range(0, len(part), size):
                        yield word, True, part[start:start + size]
            if short:
                yield None, True, " ".join(short)
            at = run.end()
        yield from self._loose(text[at:], size)

    def _loose(self, text: str, size: int) -> Iterator[tuple[None, bool, str]]:
        for piece in re.finditer(rf"(?s).{{1,{size}}}[^\t-\r ]*", text):
            yield None, False, piece[0]

    def _spell(self, run: str) -> Iterator[tuple[bool, str]]:
        """The words in a run without white space, spelt in byte letters; special tokens as they are."""
        at = 0
        for special in [*self.special.finditer(run), None]:
            plain = run[at:special.start() if special else len(run)]
            if self.tokenizer.normalizer:
                plain = self.tokenizer.normalizer.normalize_str(plain)
            yield from ((True, word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
            if special:
                yield False, special[0]
                at = special.end()

    def join(self, left: np.ndarray, right: np.ndarray, size: int = 4) -> np.ndarray:
        """The ids of a word from those of its two halves, each encoded as a word of its own."""
        while True:
            before, after = self.letters(left[-size:]), self.letters(right[:size])
            ids = self.word("".join(before + after))
            ends = np.cumsum([len(x) for x in self.letters(ids)])
            if size >= len(left) or ids[0] == left[-size]:
                if size >= len(right):
                    return np.concatenate([left[:-size], ids])
                # The window's last id ends a word, which the text may not: agree on an earlier one.
                old = np.cumsum([len(x) for x in after]) + sum(map(len, before))
                _, new_at, old_at = np.intersect1d(ends[:-1], old[:-1], return_indices=True)
                same = np.flatnonzero(ids[new_at] == right[old_at])
                if len(same):
                    return np.concatenate([left[:-size], ids[:new_at[same[-1]] + 1],
                                           right[old_at[same[-1]] + 1:]])
            size *= 2

    def concatenate(self, pieces: list[np.ndarray]) -> np.ndarray:
        """One word's ids from those of its pieces, joined two by two."""
        while len(pieces) > 1:
            pieces = [self.join(*pieces[i:i + 2]) if i + 1 < len(pieces) else pieces[i]
                      for i in range(0, len(pieces), 2)]
        return pieces[0]


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(path)


def encode(docs: DataFrame, tokenizer: str, piece: int = 1 << 15) -> DataFrame:
    """All rows of ``docs`` with ``ids``: the tokens of ``text``, as little-endian 32-bit integers.

    Special tokens are recognised in a text, none are added.  A null or empty
    text has no ids.  Texts of more than ``piece`` bytes are encoded in
    pieces, equal ones only once.  A column ``ids`` of ``docs`` is replaced.
    ``tokenizer`` is a file that all executors can read.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                rows = [(key, i, *p) for i, p in enumerate(encoder(tokenizer).cut(text, piece))]
                yield pd.DataFrame(rows, columns=["key", "number", "word", "spelt", "text"]).astype(
                    {"word": "Int32"})

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(tokenizer)
        for batch in batches:
            batch["ids"] = [own.word(text).tobytes() if spelt else own.text(text)
                            for spelt, text in zip(batch["spelt"], batch["text"], strict=True)]
            yield batch[["key", "number", "word", "ids"]]

    def concatenate(pieces: pd.DataFrame) -> pd.DataFrame:
        own, done, pieces = encoder(tokenizer), [], pieces.sort_values("number")
        words = pieces["word"].astype("Int64").fillna(-1)
        for word, run in groupby(zip(words, pieces["ids"], strict=True), lambda row: row[0]):
            ids = [i for _, i in run]
            done += ids if word < 0 else [
                own.concatenate([np.frombuffer(i, ID) for i in ids]).tobytes()]
        return pd.DataFrame({"key": pieces["key"].iloc[:1], "ids": [b"".join(done)]})

    whole = each_value(lambda text: encoder(tokenizer).text(text), "binary")
    once = whole.asNondeterministic()  # or Spark encodes anew for each use of the ids
    docs, key = docs.drop("ids"), free_name(docs, "text_key")
    is_long = F.coalesce(F.octet_length("text") > piece, F.lit(False))
    long = docs.filter(is_long).withColumn(key, F.sha2("text", 256))
    encoded = (long.select(F.col(key).alias("key"), "text").dropDuplicates(["key"])
               .mapInPandas(cut, PIECES).repartition("key", "number")
               .mapInPandas(encode_pieces, ENCODED)
               .groupBy("key").applyInPandas(concatenate, "key string, ids binary")
               .withColumnRenamed("key", key))
    return docs.filter(~is_long).withColumn("ids", once("text")).unionByName(
        long.join(encoded, key).drop(key))


def decode(ids: Column, tokenizer: str) -> Column:
    """The text that the tokenizer makes of ids in the form of :func:`encode`; null has none."""
    return each_value(
        lambda b: encoder(tokenizer).decode(np.frombuffer(b or b"", ID)), "string")(ids)
