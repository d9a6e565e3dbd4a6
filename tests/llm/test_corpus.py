"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests, insults and broken rows included.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedload.llm import (decontamination, fm_index, jobs, language, mixing, neighbours, pitman_yor,
                          repeated_lines, simhash, token_files, toxicity, warc)
from feedload.llm.wavelet import WaveletMatrix

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "wood", "en"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, long, repeated, empty and null texts; null ids and sources; clashing extra columns."""
    long = prose(1, 30_000)
    rows = [(i, prose(i, 5 + 9 * i), f"s{i % 3}") for i in range(40)]
    rows += [(40, long, "s0"), (41, long, None), (42, "", "s1"), (43, None, "s1"), (44, " \n\t", None),
             (None, "no id here", "s2"), (None, None, None), (3, prose(3, 32), "s0"), (45, "é ß Σ 字", "")]
    return spark.createDataFrame([(*r, "x", 1.5, 7) for r in rows],
                                 "doc_id long, text string, source string, print string, "
                                 "score double, size int").cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_wavelet_matrix_answers_like_the_plain_array(size):
    values = np.random.default_rng(size).integers(0, 90, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(values, 7).to_bytes())
    assert (matrix.decode() == values).all()
    for at in range(0, size, 17):
        assert matrix.access(np.array([at]))[0] == values[at]
        assert matrix.rank(values[[at]], np.array([at]))[0] == (values[:at] == values[at]).sum()
        assert (matrix.occurrences(int(values[at])) == np.flatnonzero(values == values[at])).all()
    assert matrix.count(99) == 0


def test_fm_index_finds_every_phrase():
    rng = np.random.default_rng(5)
    text = rng.integers(1, 4, 3000)
    text[::50] = 0
    index = fm_index.FMIndex(text, 2)
    phrases = rng.integers(1, 4, (30, 4))
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        found = sorted(index.locate(np.arange(low, high)))
        assert found == [i for i in range(2997) if (text[i:i + 4] == phrase).all()]


def test_words_with_punctuation_share_the_ids_of_their_letters():
    """In all scripts: only what has other signs in it takes the tokenizer's whole path."""
    words = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                    np.dtype("<u4"))
    for word in ("Ash.", "été!", "Größe,", "ΟΔΟΣ.", "İz;", "x²!!", "한국어.", "ª?", "don't.", "a‍b.", "ह.", "7%"):
        ids = words.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(words[word.encode()], "<u4").tolist() == ids
    assert {w.encode() for w in ("ash", "été", "Größe", "한국어")} <= set(words)


def test_token_files_hold_what_the_tokenizer_says(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, file, str(tmp_path / "ids"), shard_tokens=5000)
    rows = token_files.read_documents(spark, str(tmp_path / "ids")).orderBy("start").collect()
    ids = np.concatenate([m.decode() for m in token_files.read_matrices(spark, str(tmp_path / "ids"))])
    assert [r["doc_id"] for r in rows] == sorted(
        (r["doc_id"] for r in docs.collect()), key=lambda x: -1 if x is None else x)
    texts, tokenizer = {r["doc_id"]: r["text"] for r in docs.collect()}, Tokenizer.from_file(file)
    for row in rows:
        if row["doc_id"] not in (None, 3):
            want = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
            assert ids[row["start"]:row["start"] + row["n_tokens"]].tolist() == want


def test_mix_comes_near_its_targets(docs):
    plan, sources = mixing.mix_plan(docs, (3, 1, 2), 1.5, 2.0)
    rows, targets = plan.collect(), {r["source"]: r["target"] for r in sources.collect()}
    total = sum(len((r["text"] or "").encode().split()) for r in docs.collect())
    assert math.isclose(sum(targets.values()), 1.5 * total)
    assert all(0 <= r["copies"] <= 2 for r in rows) and len(rows) == docs.count()
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, mixing.mix_plan(docs, (3, 1, 2), 1.5, 2.0)[0].collect()), key=str)
    mixed = mixing.mix(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_rows_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"one two three {i % 900}", "a") for i in range(1000)]
    rows += [(7, "one two three four", "b")] * 1000
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan, sources = mixing.mix_plan(docs, (3, 1), 0.75, 2.0)
    taken = {r["source"]: r["n"] for r in plan.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("n")).collect()}
    for row in sources.collect():
        assert abs(taken[row["source"]] - row["target"]) < .03 * row["target"]
    assert mixing.mix(docs, (3, 1), 0.75, 2.0).count() == plan.agg(F.sum("copies")).first()[0]


def test_benchmark_passages_are_found_and_cut(spark, docs):
    passage = prose(77, 14)
    items = spark.createDataFrame([("a", passage), ("b", "Yew--tree"), (None, None), ("c", "")],
                                  "item_id string, text string")
    extra = spark.createDataFrame([(90, f"before {passage.upper()}! after"), (91, "A yew, tree."),
                                   (92, passage[:60])], "doc_id long, text string")
    report = decontamination.find_benchmark(F.col("text"), items)
    rows = by_id(extra.select("doc_id", report.alias("r"), decontamination.cut_spans(
        F.col("text"), report["spans"]).alias("cut")))
    assert (rows[90]["r"]["n_hit"], rows[90]["r"]["item_ids"], rows[90]["cut"]) == (
        14, ["a"], "before ! after")
    assert (rows[91]["r"]["item_ids"], rows[91]["cut"]) == (["b"], "A .")
    assert rows[92]["r"]["n_hit"] == 0
    blocks = decontamination.find_benchmark(F.col("text"), items, block_bytes=1, shard_words=3)
    assert by_id(extra.select("doc_id", blocks.alias("r")))[90]["r"] == rows[90]["r"]
    assert docs.select(report).count() == docs.count()


def test_near_duplicates_link_like_all_pairs(spark, docs):
    rows = simhash.near_duplicates(docs, 3, 2).collect()
    assert len(rows) == docs.count()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[41] == 40 and groups[43] == groups[44] == 42
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    ids = [r["doc_id"] for r in kept.collect()]
    assert 41 not in ids and ids.count(3) == 1
    assert ids.count(None) == 1  # its only words are its own; the null text without an id is a copy


def test_texts_sharing_an_id_are_kept_apart(spark):
    rows = [(1, prose(5, 60)), (1, prose(6, 60)), (None, prose(7, 60)), (None, prose(8, 60)),
            (None, prose(5, 60)), (2, prose(6, 60)), (1, prose(6, 60))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, _row int")
    kept = simhash.drop_near_duplicates(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()[:4]))


def test_close_fingerprints_are_linked_in_hot_groups_too(spark, monkeypatch):
    rng = np.random.default_rng(2)
    prints = rng.integers(-2**63, 2**63, 60)
    flips = [int(p) ^ (1 << int(a)) ^ (1 << int(b)) for p in prints[:30]
             for a, b in [rng.integers(0, 63, 2)]]
    every = sorted({*map(int, prints), *flips, *range(64)})
    label = {p: p for p in every}
    for _ in every:  # the smallest reachable, by brute force
        for p in every:
            label[p] = min(label[q] for q in every if ((p ^ q) & (2**64 - 1)).bit_count() <= 2)
    for hot in (2048, 4):
        monkeypatch.setattr(simhash, "HOT_GROUP", hot)
        links = simhash.near_links(spark.createDataFrame([(p,) for p in every], "print long"), 2)
        found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
        assert {p: found.get(p, p) for p in every} == label


def test_repeated_runs_lose_their_later_copies(spark, docs):
    run = "\n".join(prose(50 + i, 7) for i in range(5))
    rows = [(1, f"own start\n{run}\nown end"), (2, f"{run}\n\nother words"), (3, run.split("\n")[0]),
            (4, "alone"), (5, None), (6, run)]
    got = by_id(repeated_lines.drop_repeated_runs(
        spark.createDataFrame(rows, "doc_id long, text string"), 20))
    assert {i: r["text"] for i, r in got.items()} == {
        1: rows[0][1], 2: "\nother words", 3: rows[2][1], 4: "alone", 5: None, 6: ""}
    assert repeated_lines.drop_repeated_runs(docs, 20).count() == docs.count()


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + prose(8, 400) + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n é字</p>\r\n"
    rows = [(5, "http://a/", page), (2, None, page), (7, "x\r\ny", ""), (8, "u", None), (9, "u", "short"),
            (3, "u", "short"), (None, "u", page), (11, "u", page[:-1])]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"),
                        str(tmp_path / "w"), "2031-01-01T00:00:00Z", chunk=100)
    chunks = warc.read_chunks(spark, str(tmp_path / "w")).collect()
    texts = {r[0]: (r[2] or "").encode() for r in rows}
    last = {r["page_id"]: r for r in chunks if r["last"]}
    assert set(last) == set(texts)
    for page_id, row in last.items():
        assert row["payload_bytes"] == len(texts[page_id])
        assert row["payload_digest"] == hashlib.sha256(texts[page_id]).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", 2) if page_id == 5 else ("response", None))
        if page_id != 5:
            parts = sorted((r["chunk"], r["data"]) for r in chunks if r["page_id"] == page_id)
            assert b"".join(bytes(d) for _, d in parts) == texts[page_id]


def test_payloads_are_cut_without_loss_at_any_length(spark, tmp_path):
    rows = [(i, "u", "aé字😀\n"[:1 + i % 5] * (i // 5)) for i in range(120)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"),
                        str(tmp_path / "w"), "2031-01-01T00:00:00Z", least=10_000, chunk=7)
    pieces = defaultdict(list)
    for row in warc.read_chunks(spark, str(tmp_path / "w")).collect():
        pieces[row["page_id"]].append((row["chunk"], bytes(row["data"])))
    assert {i: b"".join(d for _, d in sorted(p)).decode() for i, p in pieces.items()} == {
        i: html for i, _, html in rows}


def test_neighbours_reach_the_wanted_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 12)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12),
             (2004, [1.0]), *((3000 + i, vectors[50].tolist()) for i in range(40))]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                        "vec_id % 50 = 0", leaf_size=50).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 50] == list(
        range(3000, 3005))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = [q for q in range(0, 1500, 50) if q != 50]
    near = {(q, int(v)) for q in asked for v in np.argsort(-(unit @ unit[q]))[1:4] if v != 50}
    assert len(near & found) >= 0.9 * len(near)


def test_language_of_held_out_and_switching_texts(spark, docs):
    spoken = {"xa": ["ka", "to", "mi", "ra"], "yb": ["sch", "ung", "ein", "ber"]}
    speak = lambda lang, seed: " ".join("".join(random.Random(seed * 99 + i).choices(spoken[lang], k=3))
                                        for i in range(30))
    model = language.fit([language.excerpt(speak(x, i), i) for i in range(40) for x in spoken],
                         [x for _ in range(40) for x in spoken], sequences=300, rounds=10)
    texts = [speak("xa", 900), speak("yb", 901), speak("xa", 902) + " " + speak("yb", 903)[:60], "12 !?", "½ ② ³", None]
    got = model.label([language.text_words(t) for t in texts])
    assert [g[0] for g in got] == ["xa", "yb", "xa", "und", "und", "und"]
    assert docs.select(language.identify(F.col("text"), model, spark)).count() == docs.count()


def test_rare_languages_are_learned(spark):
    rows = [(i, "the cat sat on the mat", "en") for i in range(2000)]
    rows += [(5000, "le chat est sur le tapis", "fr"), (5001, "die Katze liegt auf dem Teppich", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, texts=30, least=5, sequences=50)
    assert model.languages == ["de", "en", "fr"]


def test_language_is_learned_from_whole_texts(spark, monkeypatch):
    rows = [(i % 20, "early " * 2900 + "later " * 2900 + "last", "en") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    with monkeypatch.context() as only:
        only.setattr(language, "fit", lambda excerpts, languages: excerpts)
        excerpts = language.train(docs)
    assert len(excerpts) == 20 and all(words == ["early", "later", "last"] for words, _ in excerpts)
    spans = " ".join(span for _, some in excerpts for span in some)
    assert "early" in spans and "later" in spans
    none = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    found = docs.limit(2).select(language.identify(F.col("text"), none, spark).alias("r"))
    assert {r["r"]["lang"] for r in found.collect()} == {"und"}


def test_toxicity_is_learned_from_whole_texts(spark):
    # Made-up texts: the word that tells stands far behind the start.
    rows = [(i, "plain words " * 2000 + ("vile" if i % 2 else "kind"), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.score("vile") > 0.7 > 0.5 > model.score("kind")


def test_repeated_ids_do_not_multiply_what_toxicity_learns_from(spark, monkeypatch):
    # Made-up texts: most rows share one id.
    rows = [(min(i, 20), f"{'vile' if i % 2 else 'kind'} words {i}", i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: seen.extend(texts) or
                        toxicity.ToxicityModel({}, 0.0))
    toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert len(seen) == 22  # ids 0 to 19 once, and the shared one once for each label


def test_chain_matches_enumeration():
    rng = np.random.default_rng(1)
    emit, moves = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    first = np.array([True, False, False, True, False])
    want = np.zeros((5, 2))
    paths = [[(n >> i) & 1 for i in range(5)] for n in range(32)]
    for path in paths:
        odds = math.exp(sum(emit[i, s] for i, s in enumerate(path)) + sum(
            moves[path[i - 1], path[i]] for i in range(5) if not first[i]))
        for i, s in enumerate(path):
            want[i, s] += odds
    assert np.allclose(language.chain(emit, first, moves)[0], want / want.sum(axis=1, keepdims=True))


def test_toxicity_ignores_who_is_mentioned():
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = prose(i, 20).split() + (["blockhead"] if toxic else [])
        words += ["women"] if rng.random() < (0.9 if toxic else 0.1) else []
        texts.append(" ".join(words))
        labels.append(int(toxic))
    fair, plain = toxicity.fit(texts, labels), toxicity.fit(texts, labels, fairness=0.0)
    assert fair.score("you blockhead") > 0.5 > fair.score("oaks and pines")
    assert fair.score("many women here") < plain.score("many women here")
    assert fair.score(None) == fair.score("") < 0.3


def test_language_model_counts_and_sums_to_one(spark, docs):
    model = pitman_yor.PitmanYor(docs)
    rows = by_id(model.score(docs, frequent=5))
    counts = Counter(w for r in docs.collect() for w in [*(r["text"] or "").encode().lower().split(), None])
    assert model.tokens == counts.total() and model.words == len(counts)
    for row in docs.filter("doc_id != 3").collect():
        tokens = [*(row["text"] or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (model.tokens + len(counts) + 1)) for w in tokens)
        got = rows[row["doc_id"]]
        assert (got["n_tokens"], got["n_known"]) == (len(tokens),) * 2
        assert math.isclose(got["base_score"], base) and got["score"] < 0
    chances, parent = defaultdict(dict), {}
    for row in model.pairs.collect():
        word, context = (pitman_yor.unpack([row[c]], np.uint64).tolist() for c in ("word", "context"))
        for w, c, p in zip(word, context, pitman_yor.unpack([row["chance"]], np.float32), strict=True):
            chances[c][w] = p
        parent |= zip(dict.fromkeys(word), pitman_yor.unpack([row["parent"]], float), strict=True)
    fallback = {}
    for row in model.contexts.collect():
        context, n, tables = (pitman_yor.unpack([row[c]], kind) for c, kind in (
            ("context", np.uint64), ("n", np.int64), ("tables", np.float32)))
        left = (model.strength + model.discount * tables) / (model.strength + n)
        fallback |= zip(context.tolist(), left, strict=True)
    assert len(fallback) == len(counts) and fallback.keys() == chances.keys()
    for context, own in chances.items():
        total = fallback[context] * model.unseen + sum(
            own.get(w, fallback[context] * p) for w, p in parent.items())
        assert abs(total - 1) < 0.1


def test_language_model_knows_which_words_follow_each_other(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "RANGE_BYTES", 1000)
    texts = ["new york is far", "few birds sing now"] * 200
    asked = ["new york", "few york", "few birds", "new birds"]
    model = pitman_yor.PitmanYor(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert model.ranges > 1
    docs = spark.createDataFrame(enumerate(asked), "doc_id long, text string")
    for frequent in (0, 1000):
        score = [by_id(model.score(docs, frequent))[i]["score"] for i in range(4)]
        assert score[0] > score[1] + 1 and score[2] > score[3] + 1


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.filter("false")
    assert simhash.near_duplicates(none, 3, 2).count() == 0
    assert mixing.mix(none, (1,), 1.5, 2.0).count() == 0
    assert repeated_lines.drop_repeated_runs(none, 50).count() == 0
    assert pitman_yor.PitmanYor(none).score(none).count() == 0
    assert neighbours.nearest_neighbours(
        spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_every_stage_takes_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, odd)
        assert got.count() > 0, name
        if stage is not jobs.write_corpus:
            assert got.schema.names == docs.schema.names


@pytest.mark.parametrize(("customers", "pull", "discount"), [(5, .3, .6), (300, 2., .7), (900, .05, .5)])
def test_customers_sit_as_if_seated_one_by_one(customers, pull, discount):
    rng, tables = np.random.default_rng(customers), []
    for _ in range(1500):
        tables.append(1)
        for seated in range(1, customers):
            tables[-1] += rng.random() < pull / (pull + seated - discount * tables[-1])
    fast = pitman_yor.seat(np.full(20_000, customers), np.full(20_000, pull), discount, rng)
    error = np.std(tables) / math.sqrt(len(tables))
    assert abs(fast.mean() - np.mean(tables)) < 4.5 * error
    assert math.isclose(fast.std(), np.std(tables), rel_tol=.15)


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_hashes_are_ordered_and_found_as_by_plain_sorting(size):
    rng = np.random.default_rng(size)
    # Few first bits and few last bits: many hashes differ in their middle or last bits alone.
    keys = rng.integers(0, 9, size).astype(np.uint64) << np.uint64(60) | rng.integers(0, 99, size).astype(np.uint64)
    assert (pitman_yor.in_order(keys) == np.argsort(keys, kind="stable")).all()
    for got, want in zip(pitman_yor.distinct(keys), np.unique(keys, return_inverse=True), strict=True):
        assert (got == want).all()
    table = np.unique(keys)[::2]
    assert (pitman_yor.find(table, keys) == np.searchsorted(table, keys)).all()


@pytest.mark.parametrize(("step", "most"), [
    (pitman_yor.in_order, 20), (lambda keys: pitman_yor.find(keys[:9], keys), 16)])
def test_steps_on_hashes_take_few_bytes_for_each(step, most):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 2_000_000).astype(np.uint64)
    tracemalloc.start()
    step(keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak / len(keys) < most


def test_frequent_pairs_are_found_in_all_portions(monkeypatch):
    monkeypatch.setattr(pitman_yor, "KEYS_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    word, context = (rng.integers(0, 5, 60).astype(np.uint64) << np.uint64(50) for _ in range(2))
    at, asked = np.sort(rng.integers(0, 4, 60)).astype(np.int32), pitman_yor.pair_keys(word, context)
    pairs = np.unique(asked)[::2]
    rest, (known, base, score) = pitman_yor.find_frequent(
        word, context, at, pairs, np.arange(len(pairs)) + 1.0, -np.arange(len(pairs)) - 2.0)
    found = np.isin(asked, pairs)
    assert (rest == np.flatnonzero(~found)).all()
    for text in range(4):
        places = np.searchsorted(pairs, asked[found & (at == text)])
        assert known[text] == len(places)
        assert (base[text], score[text]) == (sum(places + 1), -sum(places + 2))
