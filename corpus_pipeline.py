"""A pipeline that turns raw documents into packed training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the folder with the other
tables.  :func:`run` applies the stages in order and writes what each returns to the shared scratch folder, so that a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpipe.llm import decontamination, packing, secret_scan, simhash, toxicity
from eventpipe.session import scratch_path
from eventpipe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the toxicity model, learned from the folder's labels, scores below one half."""
    return toxicity.remove_toxic(docs, toxicity.learned_model(spark, base))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over four words differ in at most four bits."""
    return simhash.keep_one_of_each_group(docs, words=4, bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, base, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep all documents, with a mark in place of each secret."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences of 2048 ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
