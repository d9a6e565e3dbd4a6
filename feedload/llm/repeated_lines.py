"""Remove runs of lines that an earlier document, or the same one, already has.

Lines become ids and every position in their sequence gets a rank, first by its
line, then by prefix doubling by its next 2, 4, 8, ... lines.  Positions of equal
rank are an interval of the suffix array whose members share that many lines.
Two ranks that overlap name any run of lines, and all copies of a run but the
first are deleted.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.operators.merge import count_before

def _doc() -> Column:
    """A document's id and text hash: tells documents apart even without an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("mark"))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: document, place among them, place in the text, words, id."""
    numbered = F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(
        at.alias("line"), F.regexp_count(line, F.lit(r"\S+")).alias("words"),
        F.xxhash64(line).alias("h1"), F.hash(line).alias("h2")))
    return docs.select(_doc().alias("doc"), F.posexplode(
        F.filter(numbered, lambda x: x["words"] > 0)).alias("at", "x")).select(
        "doc", "at", "x.line", "x.words", "x.h1", "x.h2")


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` by their rank: how many rows come before them in the keys' order."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    ranks = count_before(counts, [], keys, "_n").select(*keys, F.col("_before").alias(name))
    return rows.join(ranks, keys)


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines to delete: ``doc`` (a struct of id and text hash) and ``line``, from 0.

    A line goes if it lies in a run of ``min_words`` words or more, in whole
    lines, that also begins at an earlier place: in a smaller ``doc_id`` (null
    first), or further up in the same text.  Lines without words don't count.
    Rows equal in id and text are one document here.
    """
    lines = _lines(docs).checkpoint()
    often = lines.groupBy("h1", "h2").count().filter("count > 1").drop("count")
    # A line that occurs once ends every repeated run, so it parts the text into stretches.
    places = lines.join(often, ["h1", "h2"]).distinct()
    order = Window.partitionBy("doc").orderBy("at")
    stretch = ["doc", "part"]
    places = places.withColumn("part", F.col("at") - F.row_number().over(order)).withColumn(
        "_all", F.sum("words").over(Window.partitionBy(*stretch))).filter(
        F.col("_all") >= min_words)
    along = Window.partitionBy(*stretch).orderBy("at")
    places = places.withColumn("end", F.sum("words").over(along)).withColumn(
        "start", F.col("end") - F.col("words"))
    # The shortest runs of enough words from each line on, and back from each line.
    ahead = Window.partitionBy(*stretch).orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy(*stretch).orderBy("end").rangeBetween(1 - min_words, 0)
    places = (places.withColumn("_ahead", F.when(
        F.max("end").over(ahead) - F.col("start") >= min_words, F.count("*").over(ahead)))
        .withColumn("_back", F.when(
            F.col("end") - F.min("start").over(back) >= min_words, F.count("*").over(back)))
        .drop("_all", "words", "start", "end"))
    places = _ranked(places, ["h1", "h2"], "r0").drop("h1", "h2").checkpoint()
    longest = places.agg(F.max(F.greatest("_ahead", "_back"))).first()[0] or 0
    levels = max(1, longest.bit_length())
    for level in range(1, levels):
        after = F.coalesce(F.lead(f"r{level - 1}", 1 << (level - 1)).over(along), F.lit(-1))
        places = _ranked(places.withColumn("_after", after), [f"r{level - 1}", "_after"],
                         f"r{level}").drop("_after").checkpoint()
    runs = places.select("doc", F.explode(F.array(
        F.struct("at", F.col("_ahead").alias("n")),
        F.struct((F.col("at") - F.col("_back") + 1).alias("at"), F.col("_back").alias("n")))
    ).alias("x")).select("doc", "x.at", "x.n").filter("n is not null").distinct()
    # A run of n lines is named by the ranks of its first and its last 2 ** level lines.
    runs = runs.withColumn("level", F.length(F.bin("n")) - 1).withColumn(
        "last", F.expr("cast(at + n - shiftleft(1, level) as int)"))
    ranks = places.select("doc", "at", F.array(*[f"r{level}" for level in range(levels)]).alias("r"))
    runs = (runs.join(ranks, ["doc", "at"]).withColumn("head", F.get("r", F.col("level"))).drop("r")
            .join(ranks.withColumnRenamed("at", "last"), ["doc", "last"])
            .withColumn("tail", F.get("r", F.col("level"))).drop("r"))
    name, place = ["n", "head", "tail"], F.struct("doc", "at")
    first = runs.groupBy(*name).agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    copies = runs.join(first.filter("copies > 1"), name).filter(place != F.col("first"))
    gone = copies.select("doc", F.explode(F.expr("sequence(at, cast(at + n - 1 as int))")).alias(
        "at")).distinct()
    return gone.join(places.select("doc", "at", "line"), ["doc", "at"]).select("doc", "line")


def drop_repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` without the later copies of repeated runs, and ``removed_lines`` (their numbers).

    Texts that lose nothing stay as they are, null ones too; a text may end up empty.
    """
    gone = repeated_runs(docs, min_words).groupBy("doc").agg(
        F.array_sort(F.collect_list("line")).alias("_gone")).select(F.struct("*").alias("_cut"))
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut._gone"))
    text = F.when(F.col("_cut").isNull(), F.col("text")).when(F.size(kept) == 0, "").otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return docs.join(gone, _doc() == F.col("_cut.doc"), "left").select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns],
        F.coalesce("_cut._gone", F.array().cast("array<int>")).alias("removed_lines"))
