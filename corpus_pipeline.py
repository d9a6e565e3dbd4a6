"""From raw documents to token-id files: filter, deduplicate, decontaminate, mix, encode.

``run(spark, folder)`` takes the folder's documents through all stages.  Each
stage's result is written to the shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedload.llm import jobs
from feedload.session import new_run_dir
from feedload.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near duplicates", jobs.drop_near_copies),
    ("benchmark decontamination", jobs.cut_benchmark),
    ("source mixing", jobs.mix_documents),
    ("token ids", jobs.write_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents; returns what the token files hold."""
    docs, root = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
