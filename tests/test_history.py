"""Behaviour features of odd transactions; the rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from cardfuse.plans.history import fraud_history_features

T0 = datetime(2019, 1, 1)


def test_transactions_without_a_merchant_or_card_keep_their_row(spark):
    rows = [(i, card, shop, T0 + timedelta(hours=i), "$10.00", T0 + timedelta(days=9))
            for i, (card, shop) in enumerate([(1, 5), (1, None), (None, None), (1, None), (2, 5)])]
    txns = spark.createDataFrame(rows, "id long, card_id long, merchant_id long, txn_ts timestamp_ntz, amount string, ingest_ts timestamp_ntz")
    labels = spark.createDataFrame([(i, "Yes", T0 + timedelta(hours=i, minutes=1)) for i in range(5)],
                                   "transaction_id long, target string, labelled_at timestamp_ntz")
    got = {r.id: (r.txns_24h, r.merchant_labelled, r.merchant_frauds) for r in fraud_history_features(txns, labels).collect()}
    assert got == {0: (0, 0, 0), 1: (1, 0, 0), 2: (None, 0, 0), 3: (2, 0, 0), 4: (0, 1, 1)}
