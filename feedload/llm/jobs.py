"""Runnable corpus jobs: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.llm import (bpe, decontamination, importance, language, mixing, neighbours,
                          pitman_yor, repeated_lines, simhash, token_files, toxicity, warc)
from feedload.session import new_run_dir
from feedload.sources.tables import read_table

# Weights that sources take in turn, the mix's size and the most a source repeats.
MIX = {"weights": (3, 1, 2), "total": 1.5, "most": 2.0}
SHINGLE_WORDS, MAX_BITS = 3, 2
TOXIC_FROM = 0.3
RUN_WORDS = 50
END_ID = 1


def _part(parts: int) -> Column:
    """Which of ``parts`` equal parts a document falls in, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of each document: target sizes 3 : 1 : 2, 1.5 times all words."""
    plan, _ = mixing.mix_plan(read_table(spark, folder, "documents"), **MIX)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, how much of each, and of which items."""
    docs = read_table(spark, folder, "documents")
    report = decontamination.find_benchmark(F.col("text"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", report.alias("r")).select(
        "doc_id", "r.n_words", "r.n_hit", F.size("r.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("r.item_ids", ","), 256).alias("items_sha256"),
        (F.col("r.n_hit") > 0).alias("contaminated"), "r.spans")


def _toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return toxicity.train(read_table(spark, folder, "documents").filter(_part(4) != 2),
                          read_table(spark, folder, "labels"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that a quarter of them took no part in."""
    score = toxicity.toxicity(F.col("text"), _toxicity_model(spark, folder), spark)
    return (read_table(spark, folder, "documents")
            .select("doc_id", (_part(4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token-id files, read them back, and list what they hold."""
    return _token_ids(spark, read_table(spark, folder, "documents"))


def _token_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(docs, tokenizer_file(), path, END_ID)
    return token_files.read_documents(spark, path)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labelled ones, lets pass."""
    return docs.filter(toxicity.toxicity(F.col("text"), _toxicity_model(spark, folder), spark)
                       < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages they share with the benchmark."""
    report = decontamination.find_benchmark(F.col("text"), read_table(spark, folder, "benchmark"))
    cut = docs.withColumn("_spans", report["spans"]).withColumn(
        "text", decontamination.cut_spans(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(
            F.size("_spans") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
            .cast(docs.schema["n_chars"].dataType))
    return cut.drop("_spans")


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix(docs, **MIX)


def write_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token-id files; returns what the files hold."""
    return _token_ids(spark, docs)


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that a quarter of them took no part in."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(F.col("text"), language.train(docs.filter(_part(4) != 2)), spark)
    return docs.select("doc_id", (_part(4) == 2).alias("held_out"), found.alias("r")).select(
        "doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model finds every document, one in seven of them unseen."""
    docs = read_table(spark, folder, "documents")
    model = pitman_yor.PitmanYor(docs.filter(_part(7) != 2))
    return model.score(docs).select(
        "doc_id", (_part(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list the records found."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path,
                        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return warc.read_chunks(spark, path, with_data=False).filter("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without runs of lines, 50 words or more, that an earlier document has."""
    return repeated_lines.drop_repeated_runs(
        read_table(spark, folder, "documents").select("doc_id", "text"), RUN_WORDS)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of all documents that is most like the benchmark, by importance resampling."""
    docs = importance.weigh(read_table(spark, folder, "documents").select("doc_id", "text"),
                            read_table(spark, folder, "benchmark"))
    return importance.draw(docs.drop("text").checkpoint(), 10, 20, 2024).select(
        "doc_id", "n_features", "weight", "score", "rank")


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with a byte-pair vocabulary and decode it again; digests of both."""
    docs = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokenizer_file()), 256).alias("decoded_sha256"))
