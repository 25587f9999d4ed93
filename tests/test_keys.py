"""The latest row per key: ties, and a key that holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardfuse.operators.keys import latest_per_key

ROWS, TASKS = 30_000, 8


def shuffled_rows(plan) -> list[int]:
    """Rows written by each exchange of an executed plan."""
    found = []
    if plan.nodeName().startswith("Exchange") or "ShuffleExchange" in plan.getClass().getName():
        found.append(plan.metrics().apply("shuffleRecordsWritten").value())
    children = plan.children()
    for i in range(children.size()):
        found += shuffled_rows(children.apply(i))
    return found


def test_a_hot_key_is_reduced_before_the_shuffle(spark):
    # Key 0 holds a third of all rows.
    rows = spark.range(0, ROWS, 1, TASKS).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 101 + 1).alias("key"), F.col("id").alias("at"),
        F.concat(F.lit("v"), "id").alias("value"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        latest = latest_per_key(rows, "key", "at")
        got = {r.key: (r.at, r.value) for r in latest.collect()}
        written = shuffled_rows(latest._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = {}
    for i in range(ROWS):
        want[0 if i % 3 == 0 else i % 101 + 1] = (i, f"v{i}")
    assert got == want
    assert len(written) == 1 and written[0] <= len(want) * TASKS
