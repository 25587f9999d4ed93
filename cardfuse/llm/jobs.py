"""The text jobs as functions of ``(spark, folder)``, where ``folder`` holds the corpus as Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfuse.llm import contamination, main_text, mixing, near_duplicates, quality, secret_scan, simhash, token_counts, toxicity, warc
from cardfuse.session import scratch_path
from cardfuse.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the same for every run and corpus size."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(read_table(spark, folder, "pages"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return contamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return simhash.fingerprint_report(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of the held-out fold are not learnt from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = quality.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality.quality(docs.select("doc_id", "text"), model, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model with the shared counts of ``docs``, learnt from the labels outside the held-out fold."""
    return toxicity.fit(docs, read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fold are not learnt from."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.toxicity(docs.select("doc_id", "text"), toxicity_model(spark, folder, docs), out="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def weighted_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to even out sources, languages and topics."""
    return mixing.sample_to_weights(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the tokenizer in ``$TOKENIZER_DIR``."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of every page say about it, read back from below the checkpoint folder."""
    archives = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "intact")
