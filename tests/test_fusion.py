"""The enrichment profiles on a five-transaction fixture worked out by hand, and invariants on the tables.

All names, ids and values in the fixture are made up for the test. Transaction
1 has a card with two versions, 2 a card whose holder is unknown, 3 a card
with an empty field and an unknown code, 4 an unknown card and 5 no keys.
"""

from __future__ import annotations

import datetime

import pytest

from cardfuse.operators import lookup as lk
from cardfuse.plans import fusion
from cardfuse.sources.tables import Tables

D1, D2 = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def fixture(spark):
    tx = spark.createDataFrame(
        [(1, 10, 5411, "t1"), (2, 11, 5812, "t2"), (3, 12, 9999, "t3"), (4, 77, 5411, "t4"), (5, None, None, "t5")],
        "id bigint, card_id bigint, mcc int, note string")
    cards = spark.createDataFrame(
        [(10, 100, "old", D1), (11, 999, "c11", D1), (12, 101, None, D1), (10, 100, "new", D2)],
        "id bigint, user_id bigint, note string, updated_at timestamp_ntz")
    users = spark.createDataFrame([(100, "Ada", D1), (101, "Lin", D1)],
                                  "id bigint, name string, updated_at timestamp_ntz")
    files = spark.createDataFrame(
        [(1, "labels/a.json", D1, '{"1": "No", "2": "Yes", "9": "No"}')],
        "file_id bigint, path string, received_at timestamp_ntz, body string")
    codes = spark.createDataFrame(
        [(1, "codes/mcc_codes.json", D1, '{"5411": "Grocery", "5812": "Dining"}')],
        "file_id bigint, path string, received_at timestamp_ntz, body string")
    labels_csv = spark.createDataFrame(
        [(1, "No", D1), (2, "Yes", D1), (9, "No", D1)], "transaction_id bigint, target string, labelled_at timestamp_ntz")
    return tx, cards, users, files, codes, labels_csv


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_wide(fixture):
    tx, cards, users, files, codes, _ = fixture
    out = fusion.fuse_wide(tx, files, cards, users, codes)
    assert out.columns == ["id", "card_id", "mcc", "note", "target", "user_id", "note_right", "updated_at",
                           "name", "updated_at_right", "mcc_description"]
    got = rows(out.select("id", "card_id", "mcc", "note", "target", "user_id", "note_right", "name",
                          "mcc_description"))
    assert got == rows(out.sparkSession.createDataFrame([
        (1, 10, 5411, "t1", "No", 100, "old", "Ada", "Grocery"),
        (1, 10, 5411, "t1", "No", 100, "new", "Ada", "Grocery"),
        (2, 11, 5812, "t2", "Yes", 999, "c11", None, "Dining"),
        (3, 12, 9999, "t3", None, 101, None, "Lin", None),
        (4, 77, 5411, "t4", None, None, None, None, "Grocery"),
        (5, None, None, "t5", None, None, None, None, None),
    ], out.select("id", "card_id", "mcc", "note", "target", "user_id", "note_right", "name",
                  "mcc_description").schema))


def test_qualified_keeps_keys(fixture):
    tx, cards, users, files, codes, _ = fixture
    out = fusion.fuse_qualified(tx, files, cards, users, codes)
    assert out.columns == ["id", "card_id", "mcc", "note", "transaction_id", "target", "cards_id", "user_id",
                           "cards_note", "updated_at", "users_id", "name", "users_updated_at", "mcc_mcc",
                           "mcc_description"]
    assert out.count() == 6
    assert out.where("mcc_mcc IS NOT NULL").count() == 4


@pytest.mark.parametrize("protect,ids", [(("id",), [1, 2, 3, 4, 5]), ((), [100, 11, 101, 4, 5])])
def test_overlay(fixture, protect, ids):
    tx, cards, users, files, codes, _ = fixture
    out = fusion.fuse_overlay(tx, files, cards, users, codes, protect=protect)
    assert out.columns == ["id", "card_id", "mcc", "note", "transaction_id", "target", "user_id", "updated_at",
                           "name", "mcc_description"]
    got = sorted((r.card_id or 0, r.id, r.note, r.transaction_id, r.target, r.user_id, r.name, r.mcc_description)
                 for r in out.collect())
    assert [g[1] for g in got] == sorted(ids, key=lambda i: {1: 10, 100: 10, 2: 11, 11: 11, 3: 12, 101: 12,
                                                             4: 77, 5: 0}[i])
    by_card = {g[0]: g[2:] for g in got}
    assert by_card[10] == ("new", 1, "No", 100, "Ada", "Grocery")
    assert by_card[11] == ("c11", 2, "Yes", 999, None, "Dining")
    assert by_card[12] == (None, None, None, 101, "Lin", None)
    assert by_card[77] == ("t4", None, None, None, None, "Grocery")
    assert by_card[0] == ("t5", None, None, None, None, None)


def test_packed(fixture):
    tx, cards, users, _, _, labels_csv = fixture
    out = fusion.fuse_packed(tx, labels_csv, cards, users)
    got = sorted((r.id, r.is_fraud, r.card_info, r.user_info) for r in out.collect())
    assert got == [
        (1, "No", "10|100|new|2021-01-01 00:00:00", "100|Ada|2020-01-01 00:00:00"),
        (2, "Yes", "11|999|c11|2020-01-01 00:00:00", "N/A"),
        (3, "0", "12|101||2020-01-01 00:00:00", "101|Lin|2020-01-01 00:00:00"),
        (4, "0", "N/A", "N/A"),
        (5, "0", "N/A", "N/A"),
    ]


def test_packed_resolves_keys_by_name(fixture):
    tx, cards, users, _, _, labels_csv = fixture
    renamed = cards.withColumnRenamed("id", " ID ")
    out = fusion.fuse_packed(tx, labels_csv, renamed, users)
    assert out.where("card_info <> 'N/A'").count() == 3


def test_empty_lookup_is_skipped(fixture, spark):
    tx, cards, users, files, codes, _ = fixture
    empty = spark.createDataFrame([], cards.schema)
    out = fusion.fuse_wide(tx, files, empty, users, codes)
    assert out.columns == ["id", "card_id", "mcc", "note", "target", "mcc_description"]
    assert out.count() == 5


def test_lookup_without_key_is_skipped(fixture):
    tx, cards, users, files, codes, _ = fixture
    out = fusion.fuse_wide(tx, files, cards.drop("id"), users, codes)
    assert "note_right" not in out.columns and "name" not in out.columns


def test_bad_code_key_fails(spark, fixture):
    tx, cards, users, files, _, _ = fixture
    bad = spark.createDataFrame([(1, "codes/mcc_codes.json", D1, '{"59XX": "Draft"}')],
                                "file_id bigint, path string, received_at timestamp_ntz, body string")
    with pytest.raises(Exception):
        fusion.fuse_wide(tx, files, cards, users, bad).collect()


def test_holder_joins_on_the_cards_user_id(spark):
    tx = spark.createDataFrame([(1, 10, 555)], "id bigint, card_id bigint, user_id bigint")
    cards = spark.createDataFrame([(10, 100)], "id bigint, user_id bigint")
    users = spark.createDataFrame([(100, "Ada"), (555, "Wrong")], "id bigint, name string")
    out = lk.enrich(tx, [lk.Lookup("cards", cards, "id", "card_id"),
                         lk.Lookup("users", users, "id", ("cards", "user_id"))], "suffix")
    assert [tuple(r) for r in out.collect()] == [(1, 10, 555, 100, "Ada")]


def test_profiles_on_the_sample_tables(spark, sf0001):
    t = Tables(spark, sf0001)
    n = t.card_txns.count()
    assert fusion.fuse_overlay(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files).count() == n
    assert fusion.fuse_packed(t.card_txns, t.fraud_labels, t.cards, t.users).count() == n
    wide = fusion.fuse_wide(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files)
    assert wide.count() >= n
    assert len({c.lower() for c in wide.columns}) == len(wide.columns)
    counts = {r.profile: r.fused_rows for r in
              fusion.fused_row_count(t.card_txns, t.label_files, t.fraud_labels, t.cards, t.users,
                                     t.mcc_files).collect()}
    assert counts["overlay"] == counts["packed"] == n
    assert counts["wide"] == counts["qualified"] == wide.count()


def test_plans_have_no_python_udf_or_cartesian(spark, sf0001):
    t = Tables(spark, sf0001)
    for df in (fusion.fuse_wide(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files, warn=False),
               fusion.fuse_overlay(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files, warn=False),
               fusion.fuse_packed(t.card_txns, t.fraud_labels, t.cards, t.users)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_match_rates_are_bounded(spark, sf0001):
    t = Tables(spark, sf0001)
    r = fusion.fusion_match_rates(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files).collect()[0]
    assert r.fused_rows == t.card_txns.count()
    assert max(r.with_label, r.with_card, r.with_user, r.with_description, r.fraud_yes) <= r.fused_rows
    assert r.with_user <= r.with_card and r.fraud_yes <= r.with_label
