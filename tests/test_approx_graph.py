"""Sketch error bounds against exact answers, and connected components against union-find."""

from __future__ import annotations

import logging
import math
import random

import pytest
from pyspark.sql import functions as F

from cardfuse import reports
from cardfuse.operators import graph
from cardfuse.operators.approx import approx_distinct_per_key
from cardfuse.operators.graph import connected_components
from cardfuse.plans.links import holder_edges
from cardfuse.sources.tables import Tables
from tests.conftest import duck


def test_distinct_cards_within_bound(spark, sf001):
    est = {r.merchant_id: r.est_cards for r in reports.approx_distinct_cards_per_merchant(spark, sf001).collect()}
    exact = dict(duck(sf001).sql(
        "SELECT merchant_id, count(DISTINCT card_id) FROM card_txns GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(1, 0.05 * n), (m, est[m], n)


def test_distinct_counts_of_many_small_keys(spark):
    rows = spark.range(4_000).select((F.col("id") % 2_000).alias("k"), F.when(F.col("id") % 4 != 0, F.col("id")).alias("v"))
    counted = approx_distinct_per_key(rows, "k", "v", "n")
    # Sketches are only built once the rows are dealt by key; else every task would hold one for every key.
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rindex("approx_count_distinct") < plan.index("Exchange")
    assert {(r.k % 4, r.n) for r in counted.collect()} == {(0, 0), (1, 2), (2, 2), (3, 2)}


def test_quantiles_within_rank_bound(spark, sf001):
    got = {r.mcc: r for r in reports.approx_amount_quantiles_by_mcc(spark, sf001).collect()}
    amounts = duck(sf001).sql(r"""
        WITH latest AS (SELECT * FROM card_txns
                        QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1)
        SELECT mcc, CAST(substr(trim(amount), 2) AS DOUBLE) AS a FROM latest
        WHERE mcc IS NOT NULL AND regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{2}')
          AND CAST(substr(trim(amount), 2) AS DOUBLE) > 0""").fetchall()
    per: dict[int, list[float]] = {}
    for mcc, a in amounts:
        per.setdefault(mcc, []).append(a)
    assert got.keys() == per.keys()
    for mcc, values in per.items():
        values.sort()
        n = len(values)
        assert got[mcc].n == n
        for q, est in ((0.5, got[mcc].p50), (0.9, got[mcc].p90), (0.99, got[mcc].p99)):
            exact_rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack, (mcc, q)


def test_heavy_merchants_bounds(spark, sf001):
    got = {r.merchant_id: r.est_rows for r in reports.approx_heavy_merchants(spark, sf001).collect()}
    con = duck(sf001)
    total = con.sql("SELECT count(*) FROM card_txns").fetchall()[0][0]
    exact = dict(con.sql("SELECT merchant_id, count(*) FROM card_txns GROUP BY 1").fetchall())
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got
        if n < 0.005 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * total


def _union_find(pairs):
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark, sf001):
    t = Tables(spark, sf001)
    edges = holder_edges(t.card_txns, t.cards)
    pairs = [(r.src, r.dst) for r in edges.collect()]
    want = _union_find(pairs)
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    for r in reports.user_link_components(spark, sf001).collect():
        assert r.component_id == want[r.user_id] and r.component_size == sizes[r.component_id]


@pytest.mark.parametrize("order", ["smallest_at_far_end", "shuffled"])
def test_components_of_a_long_chain(spark, caplog, order):
    ids = list(range(1000, 0, -1))
    if order == "shuffled":
        random.Random(5).shuffle(ids)
    # A path through 1,000 made-up nodes, a separate pair, a loop and edges without an end.
    pairs = [*zip(ids, ids[1:]), (2000, 2001), (7, 7), (None, 3), (4, None)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    with caplog.at_level(logging.INFO, logger="cardfuse"):
        got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in ids}, 2000: 2000, 2001: 2000}
    assert caplog.records[-1].args[0] <= 20


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_a_hub_is_spread_over_tasks(spark):
    leaves = 100_000
    # One node is linked to all others, next to many small components.
    edges = spark.range(1, leaves + 1).select(F.lit(0).cast("bigint").alias("lo"), F.col("id").alias("hi"))
    edges = edges.unionByName(spark.range(leaves + 1, 3 * leaves, 2).select(F.col("id").alias("lo"), (F.col("id") + 1).alias("hi")))
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        joined = both.join(graph._least_neighbours(both), "hi").groupBy(F.spark_partition_id()).count()
        tasks = sorted(r["count"] for r in joined.collect())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(tasks) == both.count() and tasks[-1] <= 4 * tasks[len(tasks) // 2]
