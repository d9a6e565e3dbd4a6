"""Benchmark decontamination: find test passages in training texts and cut them out.

Each shard of training texts gets an FM-index, in which every window of the
benchmark's items is looked up.  Overlapping occurrences merge into spans.
Only stretches of words that all occur in the benchmark, long enough for a
window, are indexed: no other place can hold an occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.fm_index import FMIndex

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Lower-cases A-Z and blanks every other byte that is no word character.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
               for b in range(256))
REPORT = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class Windows:
    """The benchmark's windows of ``length`` words; a shorter item is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - length + 1) if ids else 0):
                owners[tuple(ids[i:i + length])].update([] if item is None else [str(item)])
        self.width = (len(self.ids) + 1).bit_length()
        sizes = sorted({len(w) for w in owners})
        self.shortest = sizes[0] if sizes else 0
        self.phrases = [np.array([w for w in owners if len(w) == n]) for n in sizes]
        self.owners = [[owners[w] for w in owners if len(w) == n] for n in sizes]

    def find(self, texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[set[str]]]:
        """Per text, which words are hit and which items have occurring windows."""
        lengths = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(lengths) - lengths
        ids = np.concatenate([np.zeros(0, np.int32), *(
            np.fromiter(map(self.ids.get, t, repeat(0)), np.int32, len(t)) for t in texts)])
        hit, items = np.zeros(len(ids) + 1, np.int64), [set() for _ in texts]
        known = np.concatenate([[False], ids > 0, [False]])
        cut = np.zeros(len(ids) + 1, bool)
        cut[starts] = True
        first = np.flatnonzero(known[1:] & (~known[:-1] | cut))
        last = np.flatnonzero(known[1:-1] & (~known[2:] | cut[1:])) + 1
        long = last - first >= self.shortest
        if self.phrases and long.any():
            first, size = first[long], (last - first)[long] + 1
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
            stretches = ids[np.minimum(at, len(ids) - 1)]
            stretches[np.cumsum(size) - 1] = 0
            index = FMIndex(stretches, self.width)
            for phrases, owners in zip(self.phrases, self.owners, strict=True):
                low, high = index.search(phrases)
                many = high - low
                which = np.repeat(np.arange(len(many)), many)
                rows = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
                places = at[index.locate(rows)]
                np.add.at(hit, places, 1)
                np.add.at(hit, places + phrases.shape[1], -1)
                text = np.searchsorted(starts, places, side="right") - 1
                for t, w in np.unique(np.stack([text, which], 1), axis=0).tolist():
                    items[t] |= owners[w]
        covered = np.cumsum(hit)[:-1] > 0
        return [covered[s:s + n] for s, n in zip(starts, lengths, strict=True)], items


def _char_spans(text: str, covered: np.ndarray) -> list[tuple[int, int]]:
    """Hit words as character spans, joined where neighbours are hit too."""
    data = text.encode("utf-8", "replace")
    at = [m.span() for m in WORD.finditer(data)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return [(len(data[:at[a][0]].decode("utf-8", "replace")),
             len(data[:at[b - 1][1]].decode("utf-8", "replace")))
            for a, b in edges.reshape(-1, 2)]


def find_benchmark(text: Column, benchmark: DataFrame, length: int = 10,
                   block_bytes: int = 1 << 26, shard_words: int = 1 << 21) -> Column:
    """A struct column: words, hit words, items found, and spans to remove (in characters).

    Words are runs of ASCII letters and digits and all other non-ASCII
    characters, A-Z lower-cased.  Items are broadcast in blocks of at most
    ``block_bytes`` of text; every block is searched, so a benchmark of any size
    is found whole.  Null texts have no words; null items match by text only.
    """
    context = benchmark.sparkSession.sparkContext
    blocks, items, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_bytes:
            blocks.append(context.broadcast(items))
            items, size = [], 0
    blocks.append(context.broadcast(items))

    @F.pandas_udf(REPORT)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        only = [Windows(b.value, length) for b in blocks[:1]] if len(blocks) == 1 else None
        for texts in batches:
            rows, shard, words = [], [], 0
            for text in texts:
                shard.append((text, words_of(text)))
                words += len(shard[-1][1])
                if words >= shard_words:
                    rows += _reports(shard, only or (Windows(b.value, length) for b in blocks))
                    shard, words = [], 0
            rows += _reports(shard, only or (Windows(b.value, length) for b in blocks))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "spans"])

    return report(text)


def _reports(shard: list[tuple[str | None, list[bytes]]],
             blocks: Iterable[Windows]) -> list[tuple]:
    covered = [np.zeros(len(words), bool) for _, words in shard]
    items: list[set[str]] = [set() for _ in shard]
    for windows in blocks:
        hits, found = windows.find([words for _, words in shard])
        covered = [a | b for a, b in zip(covered, hits, strict=True)]
        items = [a | b for a, b in zip(items, found, strict=True)]
    return [(len(words), int(hit.sum()), sorted(found),
             [{"start": a, "end": b} for a, b in _char_spans(text, hit)] if hit.any() else [])
            for (text, words), hit, found in zip(shard, covered, items, strict=True)]


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without its spans."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
