"""Results do not depend on how the input is split, and the one-row-per-transaction profiles keep the row count."""

from __future__ import annotations

import re

from cardfuse import reports
from cardfuse.operators.keys import latest_per_key
from cardfuse.plans import fusion
from cardfuse.sources.tables import Tables
from tests.rows import assert_same_rows


def test_overlay_independent_of_splits(spark, sf0001):
    t = Tables(spark, sf0001)
    one = fusion.fuse_overlay(t.card_txns.coalesce(1), t.label_files.coalesce(1), t.cards.coalesce(1),
                              t.users.coalesce(1), t.mcc_files, warn=False)
    many = fusion.fuse_overlay(t.card_txns.repartition(13), t.label_files.repartition(5), t.cards.repartition(7),
                               t.users.repartition(3), t.mcc_files, warn=False)
    assert_same_rows(one.collect(), many.collect(), "overlay")
    assert one.count() == t.card_txns.count()


def test_latest_per_key_independent_of_splits(spark, sf0001):
    cards = Tables(spark, sf0001).cards
    a = latest_per_key(cards.coalesce(1), "id", "updated_at")
    b = latest_per_key(cards.repartition(11, "updated_at"), "id", "updated_at")
    assert_same_rows(a.collect(), b.collect(), "latest_per_key")
    assert a.count() == cards.select("id").distinct().count()


def test_output_names_are_unique(spark, sf0001):
    t = Tables(spark, sf0001)
    for df in (fusion.fuse_wide(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files, warn=False),
               fusion.fuse_qualified(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files, warn=False),
               fusion.fuse_overlay(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files, warn=False),
               fusion.fuse_packed(t.card_txns, t.fraud_labels, t.cards, t.users)):
        assert len({c.lower() for c in df.columns}) == len(df.columns)


def test_latest_version_is_reduced_before_its_only_shuffle(spark, sf001):
    plan = reports.txn_dedup_latest(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # A plan lists what happens first last. Each side of the shuffle sorts once.
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max_by")
    assert len(re.findall(r"\bSort \[", plan)) == 2


def test_listing_output_columns_reads_no_label_files(spark, sf001):
    plan = reports.collision_rename(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "label_files" not in plan and "FileScan" not in plan
