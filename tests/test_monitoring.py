"""The merchant directory against SQL, and risks by association against a direct solution."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cardfuse import reports
from cardfuse.plans import monitoring
from cardfuse.plans.monitoring_sql import MERCHANT_DIRECTORY_SQL
from tests.conftest import duck
from tests.rows import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merchant_directory(spark, data_root, folder):
    got = reports.merchant_directory(spark, f"{data_root}/{folder}").collect()
    rel = duck(f"{data_root}/{folder}").sql(MERCHANT_DIRECTORY_SQL)
    assert_same_rows([tuple(r[c] for c in rel.columns) for r in got], rel.fetchall(), "merchant_directory")
    described = {r.mcc: r.mcc_description for r in reports.key_align(spark, f"{data_root}/{folder}").collect()}
    assert all(r.mcc_description == described.get(r.mcc) for r in got)


def risk_tables(spark, uses):
    day = datetime.datetime(2019, 1, 1)
    txns = spark.createDataFrame([(i, day, card, merchant) for i, (card, merchant, _) in enumerate(uses)],
                                 "id long, ingest_ts timestamp_ntz, card_id long, merchant_id long")
    labels = spark.createDataFrame([(i, target, day) for i, (_, _, target) in enumerate(uses) if target],
                                   "transaction_id long, target string, labelled_at timestamp_ntz")
    return txns, labels


def test_risks_solve_their_equations(spark):
    rng = np.random.default_rng(1)
    uses = [(int(c), int(m), [None, "Yes", "No", "No"][t]) for c, m, t in zip(rng.integers(0, 12, 90), rng.integers(0, 7, 90), rng.integers(0, 4, 90))]
    uses += [(50, 50, "No"), (50, 50, None), (None, 3, "Yes")]  # a pair on its own, with equal ids and no fraud
    got = {(r.node_type, r.node_id): r for r in monitoring.fraud_risk_network(*risk_tables(spark, uses)).collect()}
    known = [u for u in uses if u[0] is not None]
    names = sorted({("card", c) for c, _, _ in known} | {("merchant", m) for _, m, _ in known})
    at = {name: i for i, name in enumerate(names)}
    rate = lambda targets: targets.count("Yes") / (len(targets) - targets.count(None)) if any(targets) else None
    overall = rate([t for _, _, t in known])
    matrix, own = np.eye(len(names)), np.zeros(len(names))
    for (kind, key), i in at.items():
        mine = [u for u in known if u[kind == "merchant"] == key]
        found = rate([t for _, _, t in mine])
        own[i] = overall if found is None else found
        for c, m, _ in mine:
            matrix[i, at[("merchant", m) if kind == "card" else ("card", c)]] -= 0.5 / len(mine)
        assert got[kind, key].txn_count == len(mine)
    want = np.linalg.solve(matrix, own / 2)
    assert set(got) == set(names)
    np.testing.assert_allclose([got[n].own_rate for n in names], own)
    np.testing.assert_allclose([got[n].risk for n in names], want, rtol=0.001, atol=1e-15)


def test_no_transactions_and_no_frauds(spark):
    assert monitoring.fraud_risk_network(*risk_tables(spark, [])).count() == 0
    assert {r.risk for r in monitoring.fraud_risk_network(*risk_tables(spark, [(1, 1, "No"), (1, 2, None)])).collect()} == {0.0}
