"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, redact and balance it.

Every stage takes ``(spark, docs, folder)``. ``docs`` is what the stage before it kept; ``folder``
holds the labels and the benchmark. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardfuse.llm import contamination, jobs, mixing, near_duplicates, secret_scan, toxicity
from cardfuse.session import staged
from cardfuse.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, folder, docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact_secrets(docs)


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target weights of sources, languages and topics."""
    return mixing.sample_to_weights(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("source mix", balanced),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus. Each stage's result is written below the shared checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
