"""Slowly changing dimensions, and tables that are kept up to date batch by batch.

:func:`merge_batch` unites the rows so far with a batch, keeps the latest row per key and writes the result as a
new Parquet table below a folder, from which the next batch goes on. Spark marks a table as finished when all of
it is written, so a merge that stops half way changes nothing, and merging the batch again completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfuse.operators.keys import latest_per_key
from cardfuse.session import staged


def _merged(spark: SparkSession, folder: str) -> dict[int, str]:
    """The finished tables below ``folder`` by the number of the last batch in them."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/batch-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    tables = [mark.getPath().getParent() for mark in found]
    return {int(t.getName().split("-")[1]): t.toString() for t in tables}


def current_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The table below ``folder`` after the last finished merge; empty before the first."""
    tables = _merged(spark, folder)
    return spark.read.schema(schema).parquet(tables[max(tables)]) if tables else spark.createDataFrame([], schema)


def merge_batch(batch: DataFrame, folder: str, number: int, key: str, order: str | Sequence[str]) -> bool:
    """Merge the batch with this number into the table below ``folder``; returns whether it was new.

    A row replaces the stored row of its key only when its ``order`` is later. Numbers rise with each batch; one
    that is not above the last merged number was merged before and is passed over. Tables of earlier batches stay
    until their owner removes them. Each merge writes the whole table, so batches should not be small next to it.

    Only keys are compared at first. Rows whose key stands once, mostly all of them, are copied as they are; the
    others are shuffled to find the latest.
    """
    spark = batch.sparkSession
    if number <= max(_merged(spark, folder), default=-1):
        return False
    rows = current_rows(spark, folder, batch.schema).unionByName(staged(batch, "batch"))
    repeated = staged(rows.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > 1).select("_key"), "repeated-keys")
    same = F.col(key).eqNullSafe(F.col("_key"))
    latest = latest_per_key(rows.join(repeated, same, "left_semi"), key, order)
    rows.join(repeated, same, "left_anti").unionByName(latest).write.parquet(f"{folder.rstrip('/')}/batch-{number:06d}-{uuid.uuid4().hex[:8]}")
    return True


def card_history_scd2(cards: DataFrame) -> DataFrame:
    """Card versions as validity intervals ``[valid_from, valid_to)`` with a current flag.

    Exact repeats collapse in a partial aggregation first, so the window only
    orders the distinct versions of each card.
    """
    versions = latest_per_key(cards.select("id", "updated_at", "user_id", "card_type", "credit_limit",
                                           "card_on_dark_web", "expires"), ["id", "updated_at"], "updated_at")
    w = Window.partitionBy("id").orderBy("updated_at")
    return versions.select(
        "id", "user_id", "card_type", "credit_limit", "card_on_dark_web", "expires",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def holder_history_scd2(users: DataFrame) -> DataFrame:
    """Card-holder versions as validity intervals ``[valid_from, valid_to)`` with a current flag."""
    versions = latest_per_key(users.select("id", "updated_at", "name", "address", "yearly_income", "credit_score"),
                              ["id", "updated_at"], "updated_at")
    w = Window.partitionBy("id").orderBy("updated_at")
    return versions.select(
        "id", "name", "address", "yearly_income", "credit_score",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
