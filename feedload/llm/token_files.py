"""Token-id files: whole corpora as wavelet matrices, one per shard.

Documents are range-partitioned and sorted by id, encoded with a given
tokenizer, and written as shards of a few million ids.  A shard is one row of
a Parquet file: the ids and lengths of its documents, and the wavelet matrix
of all its token ids.  Readers can take a single token, count a token or find
its occurrences without decoding the rest.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedload.llm.wavelet import WaveletMatrix

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<bigint>, "
                "lengths array<bigint>, matrix binary")
DOCUMENT_SCHEMA = "doc_id long, part int, shard int, at long, n_tokens long, ids_crc32 long"

# Letters with plain punctuation after them: the tokenizer splits exactly between the two.
_PLAIN = re.compile(r"([^\W\d_]+)([.,;:!?|$%&*#]+)")


def _byte_letters() -> str:
    """The letter that stands for each byte in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return "".join(chr(b) if b in kept else chr(next(rest)) for b in range(256))


class WordEncoder(dict):
    """Token ids (as bytes) of words between white space, filled as words are met.

    For tokenizers that never join text across white space.  A word of letters
    alone goes straight to the tokenizer's merges; all others take its whole
    path.  The cache is emptied at ``limit`` words, so memory stays bounded.
    """

    def __init__(self, path: str, dtype: np.dtype, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.dtype, self.limit = Tokenizer.from_file(path), dtype, limit
        self.letters = dict(enumerate(_byte_letters()))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if word.isalpha():  # ASCII letters stand for themselves
            ids = self._packed([t.id for t in self.tokenizer.model.tokenize(word.decode().lower())])
        elif parts := _PLAIN.fullmatch(text := word.decode("utf-8", "replace")):
            letters = parts[1].lower() if parts[1].isascii() else parts[1]
            ids = self[letters.encode()] + self[parts[2].encode()]
        else:
            ids = self._packed(self._ids(text))
        self[word] = ids
        return ids

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _ids(self, text: str) -> list[int]:
        low = text.lower()
        if low.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            spelt = low.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.tokenizer.model.tokenize(spelt)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path, np.dtype("<u4"))
        if _encoders[path].tokenizer.get_vocab_size() <= 1 << 16:
            _encoders[path].dtype = np.dtype("<u2")
    return _encoders[path]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1,
                      shard_tokens: int = 1 << 21) -> None:
    """Encode ``text`` of every document and write the shards under ``path``.

    Order is ascending ``doc_id`` (null first, equal ids by a hash of their
    text).  Each document ends with ``end_id``; a null or empty text has that
    id alone.  A shard closes at ``shard_tokens`` ids; a longer document is a
    shard of its own.  ``tokenizer`` is a file all executors can read.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(tokenizer), None
        width = max(encoder.tokenizer.get_vocab_size(), end_id + 1).bit_length()
        end = np.array([end_id], encoder.dtype).tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        ids, encoded, size = [], [], 0

        def packed() -> pd.DataFrame:
            values = np.frombuffer(b"".join(encoded), encoder.dtype)
            lengths = [len(e) // encoder.dtype.itemsize for e in encoded]
            return pd.DataFrame({
                "part": [part], "shard": [shard], "n_tokens": [len(values)], "doc_ids": [ids],
                "lengths": [lengths], "matrix": [WaveletMatrix.build(values, width).to_bytes()]})

        for batch in batches:
            for doc_id, text in zip(batch["_id"], batch["_text"], strict=True):
                words = text.encode("utf-8", "replace").split() if text else []
                tokens = b"".join([*map(encoder.__getitem__, words), end])
                if encoded and size + len(tokens) > shard_tokens * encoder.dtype.itemsize:
                    yield packed()
                    shard, ids, encoded, size = shard + 1, [], [], 0
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                encoded.append(tokens)
                size += len(tokens)
        if encoded:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"),
                       F.xxhash64("text").alias("_tie"))
    (rows.repartitionByRange("_id", "_tie").sortWithinPartitions("_id", "_tie")
     .mapInPandas(encode, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                matrix = WaveletMatrix.from_bytes(row.matrix)
                small = np.uint16 if len(matrix.planes) <= 16 else np.uint32
                ids = matrix.decode(small).astype("<u4")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64") if None in row.doc_ids
                    else row.doc_ids, "part": row.part, "shard": row.shard, "at": starts,
                    "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]})

    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before),
                                                       F.lit(0)).alias("_before"))
    return (files.mapInPandas(decode, DOCUMENT_SCHEMA).join(offsets, ["part", "shard"])
            .select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens",
                    "ids_crc32"))


def read_matrices(spark: SparkSession, path: str) -> Iterator[WaveletMatrix]:
    """The shards' matrices one after another, for lookups without decoding."""
    rows = spark.read.schema(SHARD_SCHEMA).parquet(path).orderBy("part", "shard").select("matrix")
    return (WaveletMatrix.from_bytes(bytes(r.matrix)) for r in rows.toLocalIterator())
