"""Tables merged batch by batch: order-independent, unchanged by a replay, resumable after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardfuse.operators.keys import latest_per_key
from cardfuse.plans import dimensions
from cardfuse.plans.dimensions import card_history_scd2, current_rows, merge_batch
from cardfuse.sources.tables import Tables
from tests.conftest import scratch_dir
from tests.rows import assert_same_rows


def test_merge_in_any_order_with_replay(spark, sf001):
    cards = Tables(spark, sf001).cards
    parts = cards.randomSplit([1.0, 1.0, 1.0], seed=5)
    folder = f"{scratch_dir()}/cards"
    assert current_rows(spark, folder, cards.schema).count() == 0
    assert merge_batch(parts[2], folder, 0, "id", "updated_at")
    assert not merge_batch(parts[2], folder, 0, "id", "updated_at")
    assert merge_batch(parts[0], folder, 1, "id", "updated_at") and merge_batch(parts[1], folder, 2, "id", "updated_at")
    assert not merge_batch(parts[0], folder, 1, "id", "updated_at")
    # The same rows under a new number change nothing either.
    assert merge_batch(parts[0], folder, 3, "id", "updated_at")
    want = latest_per_key(cards, "id", "updated_at")
    assert_same_rows(current_rows(spark, folder, cards.schema).collect(), want.collect(), "cards")


def test_scd2_intervals_chain(spark, sf001):
    hist = card_history_scd2(Tables(spark, sf001).cards)
    assert hist.groupBy("id").agg(F.count_if("is_current").alias("c")).where("c <> 1").count() == 0
    chained = hist.alias("a").join(hist.alias("b"), (F.col("a.id") == F.col("b.id")) &
                                   (F.col("a.valid_to") == F.col("b.valid_from")))
    assert chained.count() == hist.where("valid_to IS NOT NULL").count()


def test_a_merge_that_stops_half_way_loses_nothing(spark):
    folder = f"{scratch_dir()}/table"
    first, second = (spark.createDataFrame([(i, at) for i in range(at, 30)], "id long, at long") for at in (0, 5))
    assert merge_batch(first, folder, 0, "id", "at")
    broken = second.withColumn("at", F.expr("IF(id = 20, raise_error('made up for the test'), at)").cast("long"))
    with pytest.raises(Exception, match="made up"):
        merge_batch(broken, folder, 1, "id", "at")
    assert sorted(map(tuple, current_rows(spark, folder, first.schema).collect())) == [(i, 0) for i in range(30)]
    assert merge_batch(second, folder, 1, "id", "at")
    assert sorted(map(tuple, current_rows(spark, folder, first.schema).collect())) == [(i, 5 if i >= 5 else 0) for i in range(30)]
    assert merge_batch(first.limit(0), folder, 2, "id", "at") and current_rows(spark, folder, first.schema).count() == 30


def test_only_rows_of_repeated_keys_are_shuffled(spark, monkeypatch):
    compared = []

    def recorded(rows, key, order):
        compared.extend(r.id for r in rows.collect())
        return latest_per_key(rows, key, order)

    monkeypatch.setattr(dimensions, "latest_per_key", recorded)
    folder, schema = f"{scratch_dir()}/table", "id long, at long, text string"
    merge_batch(spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (None, 0, "c"), (3, 5, "d")], schema), folder, 0, "id", "at")
    merge_batch(spark.createDataFrame([(2, 1, "e"), (None, 1, "f"), (3, 4, "g"), (4, 1, "h"), (4, 1, "h")], schema), folder, 1, "id", "at")
    rows = {tuple(r) for r in current_rows(spark, folder, spark.createDataFrame([], schema).schema).collect()}
    assert rows == {(1, 0, "a"), (2, 1, "e"), (None, 1, "f"), (3, 5, "d"), (4, 1, "h")}
    assert sorted(compared, key=str) == [2, 2, 3, 3, 4, 4, None, None]
