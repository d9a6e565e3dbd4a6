"""Hierarchical Pitman-Yor language model, sampled and applied as Spark jobs.

Words are dishes.  Every word of the corpus has a restaurant for what follows
it, and all share one parent restaurant.  A word's customers in a context sit at
tables; each table sends one customer to the parent.  Given the restaurants'
totals, words are independent, so Gibbs sweeps run for groups of words side by
side, and totals are renewed between rounds.

Words and contexts are dealt out by ranges of their hashes.  What goes from one
range to another is packed: a row holds whole arrays, not a single pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.session import new_run_dir, setting

END = b"\n"  # follows the last word of a text, and so comes before the first of the next
MIX = np.uint64(0x9E3779B97F4A7C15)
# A few contexts in a billion words share a restaurant; in return, pairs take much less space.
CONTEXT_BITS = ~np.uint64((1 << 24) - 1)
CHANCE_BITS = ~np.uint32((1 << 11) - 1)  # a chance is kept to about one part in 4,000
TOKENS_AT_ONCE = 1 << 21
KEYS_AT_ONCE = 1 << 18  # looked up together
FEW = 12  # pairs, seated one by one
RANGE_BYTES = 1 << 24  # of text, for each range of hashes
PAIRS = pa.schema([("home", pa.int32()), ("word", pa.binary()), ("context", pa.binary()),
                   ("n", pa.binary())])
MODEL = ("home int, word binary, context binary, n binary, tables binary, parent binary, "
         "chance binary, words long, ones long, twos long, total double")
TOTALS = pa.schema([("home", pa.int32()), ("origin", pa.int32()), ("context", pa.binary()),
                    ("n", pa.binary()), ("tables", pa.binary())])
PARTS = pa.schema([
    ("home", pa.int32()), ("origin", pa.int64()), ("at", pa.binary()), ("word", pa.binary()),
    ("context", pa.binary()), ("known", pa.binary()), ("base", pa.binary()), ("score", pa.binary()),
    ("ids", pa.list_(pa.int64())), ("sizes", pa.binary())])
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _sql(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names.get(f.type, 'array<long>')}" for f in schema)


def pack(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values together, then the second ones, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as out:
        out.write(planes.tobytes())
    return sink.getvalue().to_pybytes()


def unpack(column: pa.ChunkedArray | list, kind: type) -> np.ndarray:
    """The arrays of all rows, one after another."""
    rows = column if isinstance(column, list) else column.to_pylist()
    return np.concatenate([np.zeros(0, kind), *(
        np.ascontiguousarray(np.frombuffer(
            pa.CompressedInputStream(pa.BufferReader(r), "zstd").read(), np.uint8
        ).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for r in rows if r)])


def ranges(keys: np.ndarray, count: int) -> np.ndarray:
    """Bounds in sorted hashes of the ``count`` ranges that they are dealt to."""
    home = (keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    return np.searchsorted(home, np.arange(count + 1, dtype=np.uint64))


def pair_keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return word + context * MIX


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def rough_order(keys: np.ndarray) -> np.ndarray:
    """Places that bring hashes into order, but for few that share their first bits.

    Sorting numbers is many times faster than sorting places, so each place
    travels in the last bits of its hash.
    """
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~places
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= places
    return order.view(np.int64)


def in_order(keys: np.ndarray) -> np.ndarray:
    """Places that bring hashes into order; equal ones stay as they come."""
    order = rough_order(keys)
    ordered = keys[order]
    wrong = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(wrong):  # rare: different hashes that share their first bits
        ordered >>= np.uint64(len(keys).bit_length())
        alike = np.unique(ordered[wrong])
        for a, b in zip(*(np.searchsorted(ordered, alike, side) for side in ("left", "right")), strict=True):
            order[a:b] = order[a:b][np.argsort(keys[order[a:b]], kind="stable")]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and which of them each key is."""
    order = in_order(keys)
    ordered = keys[order]
    first, which = runs(ordered), np.empty(len(keys), np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    return ordered[first], which


def find(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key lies in ordered hashes; looked up in order, as memory is read faster so."""
    places = np.empty(len(keys), np.int64)
    for start in range(0, len(keys), KEYS_AT_ONCE):
        part = keys[start:start + KEYS_AT_ONCE]
        order = rough_order(part)
        places[start:start + KEYS_AT_ONCE][order] = np.searchsorted(hashes, part[order])
    return places


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """56-bit hashes of all words, 40-bit ones of those before them, and how many each text has."""
    import xxhash

    found, sizes = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        words.append(END)
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        sizes.append(len(words))
    words = np.concatenate([np.zeros(0, np.uint64), *found])
    del found
    words &= ~np.uint64(255)
    before = np.roll(words, 1)
    before &= CONTEXT_BITS
    return words, before, np.array(sizes)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in portions of about as many tokens as are handled at once."""
    for batch in batches:
        letters = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0))
        portion = letters // (6 * TOKENS_AT_ONCE)
        for start, end in zip(s := runs(portion), [*s[1:], len(portion)], strict=True):
            yield batch.slice(start, end - start)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of packed arrays, one at a time."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def add_up(word: np.ndarray, context: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct pairs with their sums (without ``n``: how often they come), by word and then in a fixed order."""
    pair = pair_keys(word, context)
    order = in_order(pair)
    first = runs(pair[order])
    del pair
    if n is None:
        n = np.diff(np.append(first, len(order)))
    elif len(first):
        n = np.add.reduceat(n[order], first)
    order = order[first]
    by_word = in_order(word[order])
    order = order[by_word]
    return word[order], context[order], n[by_word]


def count_pairs(docs: DataFrame, count: int) -> DataFrame:
    """How often each word follows each other in the whole corpus, a row for each range of words."""
    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        word, context, n = add_up(*tokens(batch["text"].to_pylist())[:2])
        at = ranges(word, count)
        return pa.RecordBatch.from_pylist([
            {"home": i, "word": pack(word[a:b]), "context": pack(context[a:b]), "n": pack(n[a:b])}
            for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a], PAIRS)

    def merge(table: pa.Table) -> pa.Table:
        word, context, n = add_up(unpack(table["word"], np.uint64), unpack(table["context"], np.uint64),
                                  unpack(table["n"], np.int64))
        return pa.table({"home": table["home"][:1], "word": [pack(word)], "context": [pack(context)],
                         "n": [pack(n)], "pairs": [len(n)], "tokens": [int(n.sum())],
                         "ones": [int((n == 1).sum())], "twos": [int((n == 2).sum())]})

    return docs.select("text").mapInArrow(
        lambda batches: map(deal, _portions(batches)), _sql(PAIRS)).groupBy("home").applyInArrow(
        merge, f"{_sql(PAIRS)}, pairs long, tokens long, ones long, twos long")


def find_frequent(word: np.ndarray, context: np.ndarray, at: np.ndarray, pairs: np.ndarray,
                  base: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens not among the ordered ``pairs``; for each text ``at``, how many are, and their sums."""
    rest, done = [np.zeros(0, np.int64)], np.zeros((3, at[-1] + 1 if len(at) else 0))
    for start in range(0, len(word), KEYS_AT_ONCE):
        part = slice(start, start + KEYS_AT_ONCE)
        asked, text = pair_keys(word[part], context[part]), at[part]
        near = np.minimum(find(pairs, asked), max(len(pairs) - 1, 0))
        found = pairs[near] == asked if len(pairs) else np.zeros(len(asked), bool)
        rest.append(np.flatnonzero(~found) + start)
        near, text = near[found], text[found]
        for total, values in zip(done, (np.ones(len(near)), base[near], score[near]), strict=True):
            total += np.bincount(text, values, len(total))
    return np.concatenate(rest), done


def seat(customers: np.ndarray, pull: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each word's customers one after another; ``pull`` is a new table's weight.

    How many customers come until one opens a table has a known distribution:
    geometric, with a chance that is itself beta-distributed.  So only those that
    do are drawn, which seats all of them exactly.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers), np.int64)
    waiting = np.flatnonzero(customers > 1)
    while len(waiting) > FEW:
        chance = rng.beta(pull[waiting], seated[waiting] - discount * tables[waiting])
        seated[waiting] += rng.geometric(np.maximum(chance, 1e-15))
        waiting = waiting[seated[waiting] <= customers[waiting]]
        tables[waiting] += 1
    # Frequent pairs open thousands of tables; for few of them, plain numbers are faster than arrays.
    rest = [(i, int(customers[i]), float(pull[i]), int(seated[i]), float(tables[i])) for i in waiting]
    while rest:
        chances = [rng.beta(new, here - discount * opened) for _, _, new, here, opened in rest]
        come = [rng.geometric(max(chance, 1e-15)) for chance in chances]
        still = []
        for (i, most, new, here, opened), more in zip(rest, come, strict=True):
            if here + more <= most:
                still.append((i, most, new, here + more, opened + 1))
            else:
                tables[i] = opened
        rest = still
    return tables


class _Tables:
    """Tables of one fit on shared storage; each takes the place of the last of its name."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root = spark, new_run_dir(spark, "language-model")
        self.latest: dict[str, str] = {}

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Store a table.  The one before is removed: nothing reads it once the new one is there."""
        path, old = f"{self.root}/{name}-{uuid4().hex[:8]}", self.latest.get(name)
        # Arrays are packed already; compressing them again would hold several copies outside the heap.
        table.write.option("compression", "none").parquet(path)
        self.latest[name] = path
        if old:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(table.schema).parquet(path)


class PitmanYor:
    """The fitted model: pairs by ranges of words, contexts by ranges, and totals."""

    def __init__(self, train: DataFrame, rounds: int = 2, sweeps: int = 4, seed: int = 11):
        # Spark drops a query's shuffle files at its end: what is needed again is stored.
        with setting(train.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            self._fit(train, rounds, sweeps, seed)

    def _fit(self, train: DataFrame, rounds: int, sweeps: int, seed: int) -> None:
        size = train.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        self.ranges = 1 + size // RANGE_BYTES
        tables = _Tables(train.sparkSession)
        pairs = tables.keep("pairs", count_pairs(train, self.ranges))
        self.tokens, ones, twos = (x or 0 for x in pairs.agg(
            F.sum("tokens"), F.sum("ones"), F.sum("twos")).first())
        self.discount = min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
        self.strength, self.root_discount, self.pairs = 1.0, 0.5, pairs
        for number in range(rounds):
            self.contexts = tables.keep("contexts", self._totals(self.pairs))
            all_tables = self.contexts.filter("origin is null").agg(F.sum("total")).first()[0] or 0.0
            sampler = self._sampler(sweeps, seed + number, all_tables, number + 1 == rounds)
            self.pairs = tables.keep("pairs", self.pairs.select("home", "word", "context", "n")
                                     .groupBy("home").cogroup(self.contexts.filter("origin is not null")
                                                              .groupBy("origin"))
                                     .applyInArrow(sampler, MODEL))
            self.words, ones, twos, total = (x or 0 for x in self.pairs.agg(
                F.sum("words"), F.sum("ones"), F.sum("twos"), F.sum("total")).first())
            self.root_discount = min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
        self.contexts = self.contexts.filter("origin is null")
        self.unseen = (self.strength + self.root_discount * self.words) / (self.strength + total)

    def _totals(self, pairs: DataFrame) -> DataFrame:
        """Customers and tables of each context: by its own range, and for each range of words that has it.

        The latter are in the order of the contexts' hashes and don't repeat them.
        """
        count, d, sampled = self.ranges, self.discount, "tables" in pairs.columns

        def ask(row: dict) -> pa.RecordBatch:
            n = unpack([row["n"]], np.int64)
            tables = unpack([row["tables"]], np.float32) if sampled else np.maximum(1, np.floor(n ** d))
            context, which = distinct(unpack([row["context"]], np.uint64))
            n = np.bincount(which, n).astype(np.int64)
            tables, at = np.bincount(which, tables).astype(np.float32), ranges(context, count)
            return pa.RecordBatch.from_pylist([
                {"home": i, "origin": row["home"], "context": pack(context[a:b]),
                 "n": pack(n[a:b]), "tables": pack(tables[a:b])}
                for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a], TOTALS)

        def answer(table: pa.Table) -> pa.Table:
            asked = [unpack([c], np.uint64) for c in table["context"].to_pylist()]
            context, which = distinct(np.concatenate(asked))
            n = np.bincount(which, unpack(table["n"], np.int64)).astype(np.int64)
            tables = np.bincount(which, unpack(table["tables"], np.float32)).astype(np.float32)
            parts = np.split(which, np.cumsum([len(a) for a in asked])[:-1])
            home, more = table["home"][0].as_py(), len(parts)
            return pa.table({
                "home": pa.array([home] * (more + 1), pa.int32()),
                "origin": pa.array([*table["origin"].to_pylist(), None], pa.int32()),
                "context": pa.array([None] * more + [pack(context)], pa.binary()),
                "n": [*(pack(n[p]) for p in parts), pack(n)],
                "tables": [*(pack(tables[p]) for p in parts), pack(tables)],
                "total": [0.0] * more + [float(tables.sum(dtype=float))]})

        columns = ["home", "context", "n", *["tables"] * sampled]
        return pairs.select(columns).mapInArrow(
            lambda batches: map(ask, _rows(batches)), _sql(TOTALS)).groupBy("home").applyInArrow(
            answer, f"{_sql(TOTALS)}, total double")

    def _sampler(self, sweeps: int, seed: int, all_tables: float, last: bool):
        """Gibbs sweeps over a range of words; averages over the later half: tables, or chances at last."""
        d, d0, strength = self.discount, self.root_discount, self.strength

        def sample(table: pa.Table, totals: pa.Table) -> pa.Table:
            n, totals = unpack(table["n"], np.int64), totals.sort_by("home")
            which = distinct(unpack(table["context"], np.uint64))[1]
            weight = strength + d * unpack(totals["tables"], np.float32)[which].astype(float)
            total, root = strength + unpack(totals["n"], np.int64)[which], strength + all_tables
            word = unpack(table["word"], np.uint64)
            first, rng = runs(word), np.random.default_rng([seed, int(word[0]) & 0xFFFFFFFF])
            which = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
            del word
            tables = np.maximum(1, np.floor(n ** d))
            kept, sums, parents, seated = 0, np.zeros(len(n)), np.zeros(len(first)), np.zeros(len(n))
            for sweep in range(sweeps):
                others = np.bincount(which, tables)[which] - tables
                pull = weight * np.maximum(others - d0, 1 - d0) / root
                tables = seat(n, pull, d, rng)
                if 2 * sweep >= sweeps:
                    parent = (np.bincount(which, tables) - d0) / root
                    sums += (n - d * tables + weight * parent[which]) / total
                    parents += parent
                    seated += tables
                    kept += 1
            of_word = np.bincount(which, seated / kept)
            return pa.table({
                "home": table["home"], "word": table["word"], "context": table["context"],
                "n": table["n"],
                "tables": pa.array([None if last else pack((seated / kept).astype(np.float32))], pa.binary()),
                "parent": pa.array([pack(parents / kept) if last else None], pa.binary()),
                "chance": pa.array([pack((sums / kept).astype(np.float32).view(np.uint32) & CHANCE_BITS)
                                    if last else None], pa.binary()),
                "words": [len(first)], "ones": [int((of_word < 1.5).sum())],
                "twos": [int(((of_word >= 1.5) & (of_word <= 2.5)).sum())],
                "total": [float(of_word.sum())]})

        return sample

    def score(self, docs: DataFrame, frequent: int = 1_000_000) -> DataFrame:
        """Per row of ``docs``: its tokens, the known ones, and two log10 probabilities.

        ``base_score`` is that of single words with one added to each count,
        ``score`` the model's.  About the ``frequent`` most frequent pairs are
        looked up in a broadcast table of that bound, all others where their
        word's range lies, and contexts of pairs never seen where theirs lies.
        """
        count, strength, d, unseen = self.ranges, self.strength, self.discount, self.unseen
        bottom, most = self.tokens + self.words + 1, -(-frequent // self.ranges)

        def known_words(word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first = runs(word)
            return first, np.log10(((np.add.reduceat(n, first) if len(first) else n) + 1) / bottom)

        def top(row: dict) -> pa.RecordBatch:
            word, n = unpack([row["word"]], np.uint64), unpack([row["n"]], np.int64)
            first, base = known_words(word, n)
            best = np.argsort(-n, kind="stable")[:most]
            pair = pair_keys(word[best], unpack([row["context"]], np.uint64)[best])
            return pa.RecordBatch.from_pydict({
                "pair": [pack(pair)],
                "base": [pack(base[np.searchsorted(first, best, side="right") - 1])],
                "score": [pack(np.log10(unpack([row["chance"]], np.float32)[best].astype(float)))]})

        table = self.pairs.select("word", "context", "n", "chance").mapInArrow(
            lambda batches: map(top, _rows(batches)), "pair binary, base binary, score binary").toArrow()
        pairs = unpack(table["pair"], np.uint64)
        order = np.argsort(pairs)
        shared = docs.sparkSession.sparkContext.broadcast((
            pairs[order], unpack(table["base"], float)[order], unpack(table["score"], float)[order]))

        def sums(at: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> dict:
            """Finished parts of the documents ``at``."""
            docs = np.flatnonzero(np.bincount(at))
            return {"at": pack(docs.astype(np.int32))} | {
                name: pack(np.bincount(at, v)[docs].astype(float))
                for name, v in (("known", known), ("base", base), ("score", score))}

        def look_up(batch: pa.RecordBatch, origin: int) -> pa.RecordBatch:
            word, context, sizes = tokens(batch["text"].to_pylist())
            at = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            rest, done = find_frequent(word, context, at, *shared.value)
            rows = [{"home": origin % count, "origin": origin, "ids": batch["doc_id"].to_pylist(),
                     "sizes": pack(sizes)} | sums(np.arange(len(sizes)), *done)]
            word = word[rest]
            order = in_order(word)
            word, rest = word[order], rest[order]
            context, at, cut = context[rest], at[rest], ranges(word, count)
            rows += [{"home": i, "origin": origin, "at": pack(at[a:b]), "word": pack(word[a:b]),
                      "context": pack(context[a:b])}
                     for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a]
            return pa.RecordBatch.from_pylist(rows, PARTS)

        def look_up_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(look_up, _portions(batches), itertools.count(TaskContext.get().partitionId() << 32))

        def by_word(parts: pa.Table, model: pa.Table) -> pa.Table:
            """Finds the words; of pairs never seen, the contexts go on."""
            word, n = unpack(model["word"], np.uint64), unpack(model["n"], np.int64)
            pair, chance = pair_keys(word, unpack(model["context"], np.uint64)), unpack(model["chance"], np.float32)
            first, base = known_words(word, n)
            words, parent = np.append(word[first], np.uint64(0)), np.append(unpack(model["parent"], float), unseen)
            base, order = np.append(base, np.log10(1 / bottom)), in_order(pair)
            pair, chance = np.append(pair[order], np.uint64(0)), np.append(chance[order], np.float32(1))
            done = []
            for row in parts.to_pylist():
                if row["word"] is None:
                    done.append(row)
                    continue
                word, context = unpack([row["word"]], np.uint64), unpack([row["context"]], np.uint64)
                at, asked = unpack([row["at"]], np.int32), pair_keys(word, context)
                near = np.searchsorted(words[:-1], word)
                known = (words[near] == word) & (near < len(words) - 1)
                near[~known] = len(words) - 1
                here = find(pair[:-1], asked)
                seen = (pair[here] == asked) & (here < len(pair) - 1)
                score = np.log10(np.where(seen, chance[here].astype(float), parent[near]))
                done.append({"home": row["origin"] % count, "origin": row["origin"]}
                            | sums(at, known, base[near], score))
                context, at = context[~seen], at[~seen]
                order = in_order(context)
                context, at = context[order], at[order]
                cut = ranges(context, count)
                done += [{"home": i, "origin": row["origin"], "at": pack(at[a:b]), "context": pack(context[a:b])}
                         for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a]
            return pa.Table.from_pylist(done, PARTS)

        def by_context(parts: pa.Table, totals: pa.Table) -> pa.Table:
            """What contexts leave to words never seen after them; all of it for unknown ones."""
            contexts = np.append(unpack(totals["context"], np.uint64), np.uint64(0))
            left = np.log10((strength + d * unpack(totals["tables"], np.float32).astype(float)) / (
                strength + unpack(totals["n"], np.int64)))
            left, done = np.append(left, 0.0), []
            ready = parts.filter(pc.is_null(parts["context"]))
            for origin in pc.unique(ready["origin"]).to_pylist():
                own = ready.filter(pc.equal(ready["origin"], origin))
                first = own.filter(pc.is_valid(own["sizes"])).to_pylist()
                done.append({"home": own["home"][0].as_py(), "origin": origin} | (first or [{}])[0] | sums(
                    unpack(own["at"], np.int32), *(unpack(own[c], float) for c in ("known", "base", "score"))))
            for row in parts.filter(pc.is_valid(parts["context"])).to_pylist():
                context, at = unpack([row["context"]], np.uint64), unpack([row["at"]], np.int32)
                near = np.searchsorted(contexts[:-1], context)
                near[contexts[near] != context] = len(contexts) - 1
                none = np.zeros(len(at))
                done.append({"home": row["home"], "origin": row["origin"]} | sums(at, none, none, left[near]))
            return pa.Table.from_pylist(done, PARTS)

        def finish(parts: pa.Table) -> pa.Table:
            ids = next(r for r in parts.select(["ids", "sizes"]).to_pylist() if r["ids"] is not None)
            at, size = unpack(parts["at"], np.int32), len(ids["ids"])
            total = lambda name: np.bincount(at, unpack(parts[name], float), size)
            return pa.table({
                "doc_id": pa.array(ids["ids"], pa.int64()), "n_tokens": unpack([ids["sizes"]], np.int64),
                "n_known": total("known").astype(np.int64), "base_score": total("base"),
                "score": total("score")})

        parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up_all, _sql(PARTS))
        words = self.pairs.select("home", "word", "context", "n", "parent", "chance")
        for table, answer in ((words, by_word), (self.contexts, by_context)):
            parts = parts.groupBy("home").cogroup(table.groupBy("home")).applyInArrow(answer, _sql(PARTS))
        return parts.groupBy("origin").applyInArrow(finish, SCORES)
