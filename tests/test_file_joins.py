"""Jobs over the label and code files against DuckDB SQL on brute-force parsed label and code tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cardfuse import reports, schemas
from cardfuse.plans import analytics_sql
from cardfuse.sources.tables import read_table
from tests import brute
from tests.conftest import duck
from tests.rows import assert_same_rows

FOLDERS = ["sf0.01", "odd"]

USER_COLS = ("name, current_age, retirement_age, birth_year, birth_month, gender, address, latitude, longitude, "
             "per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards")
CARD_COLS = ("card_brand, card_type, card_number, expires, has_chip, num_cards_issued, credit_limit, "
             "acct_open_date, year_pin_last_changed, card_on_dark_web")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    if not os.path.exists(f"{folder}/label_files.parquet"):
        pytest.skip("no tables")
    con = duck(folder)
    labels, recs, codes = [], [], []
    for r in read_table(spark, folder, "label_files").collect():
        _, rows = brute.label_entries(r.path, r.body)
        labels += [(r.file_id, r.received_at, pos, tid, target) for pos, tid, target in rows]
        objs = brute.records(r.path, r.body)
        for pos, o in enumerate(objs or []):
            recs.append((r.file_id, pos, brute.text(brute.field(o, "transaction_id")[0]),
                         brute.text(brute.field(o, "id")[0]), brute.text(brute.field(o, "target")[0])))
    for r in read_table(spark, folder, "mcc_files").collect():
        for key, desc in brute.code_entries(r.path, r.body) or []:
            codes.append((r.file_id, r.path, r.received_at, key, desc))
    con.register("file_labels_df", pd.DataFrame(
        labels, columns=["file_id", "received_at", "pos", "transaction_id", "target"]).astype(
        {"transaction_id": "Int64"}))
    con.execute("CREATE TABLE file_labels AS SELECT * FROM file_labels_df")
    con.register("records_df", pd.DataFrame(recs, columns=["file_id", "pos", "transaction_id", "id", "target"]))
    con.execute("CREATE TABLE records AS SELECT file_id, CAST(pos AS INTEGER) AS pos, transaction_id, id, target "
                "FROM records_df")
    con.register("codes_df", pd.DataFrame(codes, columns=["file_id", "path", "received_at", "mcc",
                                                          "mcc_description"]))
    con.execute("CREATE TABLE code_rows AS SELECT * FROM codes_df")
    con.execute(f"""CREATE VIEW current_codes AS SELECT mcc, mcc_description FROM code_rows
                    WHERE path = '{schemas.CURRENT_CODE_LIST}'""")
    return folder, con


def check(spark, case, name, sql):
    folder, con = case
    df = getattr(reports, name)(spark, folder)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], (df.columns, rel.columns)
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall(), name)


WIDE_SQL = f"""
SELECT t.*, l.target, c.user_id AS user_id_right, {CARD_COLS}, c.updated_at, {USER_COLS},
       u.updated_at AS updated_at_right, m.mcc_description
FROM card_txns t
LEFT JOIN file_labels l ON t.id = l.transaction_id
LEFT JOIN cards c ON t.card_id = c.id
LEFT JOIN users u ON c.user_id = u.id
LEFT JOIN (SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes) m ON t.mcc = m.mcc
"""

QUALIFIED_SQL = f"""
SELECT t.*, l.transaction_id, l.target, c.id AS cards_id, c.user_id AS cards_user_id, {CARD_COLS}, c.updated_at,
       u.id AS users_id, {USER_COLS}, u.updated_at AS users_updated_at, m.mcc AS mcc_mcc, m.mcc_description
FROM card_txns t
LEFT JOIN (SELECT transaction_id, target FROM file_labels) l ON t.id = l.transaction_id
LEFT JOIN cards c ON t.card_id = c.id
LEFT JOIN users u ON c.user_id = u.id
LEFT JOIN (SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes) m ON t.mcc = m.mcc
"""

_OVERLAY_FROM = """
FROM card_txns t
LEFT JOIN (SELECT * FROM file_labels WHERE transaction_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, file_id DESC,
                                      pos DESC) = 1) l ON t.id = l.transaction_id
LEFT JOIN (SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) c
       ON t.card_id = c.id
LEFT JOIN (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) u
       ON c.user_id = u.id
LEFT JOIN (SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes) m ON t.mcc = m.mcc
"""


def overlay_sql(id_expr: str) -> str:
    cards = ", ".join(f"c.{x.strip()}" for x in CARD_COLS.split(","))
    users = ", ".join(f"u.{x.strip()}" for x in USER_COLS.split(","))
    return f"""
SELECT {id_expr} AS id, t.txn_ts,
       CASE WHEN c.id IS NOT NULL THEN c.user_id ELSE t.user_id END AS user_id,
       t.card_id, t.amount, t.use_chip, t.merchant_id, t.merchant_name, t.merchant_city, t.merchant_state,
       t.zip, t.mcc, t.errors, t.ingest_ts, l.transaction_id, l.target, {cards},
       CASE WHEN u.id IS NOT NULL THEN u.updated_at ELSE c.updated_at END AS updated_at, {users},
       m.mcc_description
{_OVERLAY_FROM}"""


def test_fuse_wide(spark, case):
    check(spark, case, "fuse_wide", WIDE_SQL)


def test_fuse_qualified(spark, case):
    check(spark, case, "fuse_qualified", QUALIFIED_SQL)


def test_fuse_overlay(spark, case):
    check(spark, case, "fuse_overlay", overlay_sql("t.id"))


def test_fuse_overlay_unprotected(spark, case):
    check(spark, case, "fuse_overlay_unprotected",
          overlay_sql("CASE WHEN u.id IS NOT NULL THEN u.id WHEN c.id IS NOT NULL THEN c.id ELSE t.id END"))


def test_fusion_match_rates(spark, case):
    check(spark, case, "fusion_match_rates", f"""
SELECT count(*) AS fused_rows, count(l.transaction_id) AS with_label, count(c.id) AS with_card,
       count(u.id) AS with_user, count(m.mcc) AS with_description,
       count(*) FILTER (WHERE lower(trim(l.target)) = 'yes') AS fraud_yes
{_OVERLAY_FROM}""")


def test_join_fraud(spark, case):
    check(spark, case, "join_fraud",
          "SELECT t.*, l.target FROM card_txns t LEFT JOIN file_labels l ON t.id = l.transaction_id")


def test_join_mcc(spark, case):
    check(spark, case, "join_mcc", """
SELECT t.id, t.ingest_ts, t.mcc, m.mcc_description FROM card_txns t
LEFT JOIN (SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes) m ON t.mcc = m.mcc""")


def test_join_optional(spark, case):
    folder, con = case
    from cardfuse.plans import fusion
    from cardfuse.sources.tables import Tables

    t = Tables(spark, folder)
    empty = spark.createDataFrame([], schemas.CARDS)
    df = fusion.fuse_wide(t.card_txns, t.label_files, empty, t.users, t.mcc_files, warn=False)
    rel = con.sql("""
SELECT t.*, l.target, m.mcc_description FROM card_txns t
LEFT JOIN file_labels l ON t.id = l.transaction_id
LEFT JOIN (SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes) m ON t.mcc = m.mcc""")
    assert df.columns == rel.columns
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall(), "join_optional")


def test_key_align(spark, case):
    check(spark, case, "key_align", "SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes")


def test_key_align_fails_on_the_draft(spark, case):
    folder, _ = case
    from cardfuse.operators.keys import key_align
    from cardfuse.sources.json_files import code_list

    draft = code_list(read_table(spark, folder, "mcc_files"), "codes/archive/mcc_codes_draft.json")
    with pytest.raises(Exception):
        key_align(draft, "mcc", "int").collect()


def test_json_map_scan(spark, case):
    check(spark, case, "json_map_scan", "SELECT file_id, mcc, mcc_description FROM code_rows")


def test_lookup_key_typing(spark, case):
    check(spark, case, "lookup_key_typing", r"""
SELECT file_id,
       CASE WHEN bool_and(regexp_full_match(mcc, '\s*[+-]?[0-9]+\s*')) THEN 'BIGINT' ELSE 'STRING' END AS key_type,
       count(DISTINCT mcc) AS codes
FROM code_rows GROUP BY file_id""")


def test_mcc_code_list_diff(spark, case):
    check(spark, case, "mcc_code_list_diff", """
WITH o AS (SELECT mcc, mcc_description FROM code_rows WHERE path = 'codes/archive/mcc_codes_2017.json'),
     n AS (SELECT mcc, mcc_description FROM current_codes)
SELECT coalesce(o.mcc, n.mcc) AS mcc, o.mcc_description AS old_description, n.mcc_description AS new_description,
       CASE WHEN o.mcc IS NULL THEN 'added' WHEN n.mcc IS NULL THEN 'removed'
            WHEN o.mcc_description IS DISTINCT FROM n.mcc_description THEN 'changed' ELSE 'same' END AS change
FROM o FULL OUTER JOIN n ON o.mcc = n.mcc""")


def test_unknown_mcc_codes(spark, case):
    check(spark, case, "unknown_mcc_codes", """
SELECT mcc, count(*) AS txn_rows FROM card_txns
WHERE mcc IS NOT NULL AND mcc NOT IN (SELECT CAST(mcc AS INTEGER) FROM current_codes)
GROUP BY mcc""")


def test_fraud_rate_by_mcc(spark, case):
    check(spark, case, "fraud_rate_by_mcc", analytics_sql._BASE + """
SELECT l.mcc, m.mcc_description, count(*) AS labelled, count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM labelled l
LEFT JOIN (SELECT CAST(mcc AS INTEGER) AS mcc, mcc_description FROM current_codes) m ON l.mcc = m.mcc
WHERE l.mcc IS NOT NULL
GROUP BY 1, 2""")


def test_duplicate_lookup_keys(spark, case):
    check(spark, case, "duplicate_lookup_keys", """
SELECT 'file_labels' AS source, transaction_id AS key, count(*) AS rows,
       count(DISTINCT (file_id, transaction_id, target)) AS versions
FROM file_labels WHERE transaction_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'fraud_labels', transaction_id, count(*), count(DISTINCT (transaction_id, target, labelled_at))
FROM fraud_labels GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'cards', id, count(*), count(DISTINCT cards) FROM cards GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'users', id, count(*), count(DISTINCT users) FROM users GROUP BY 2 HAVING count(*) >= 2""")


def test_join_fanout_by_transaction(spark, case):
    check(spark, case, "join_fanout_by_transaction", f"""
WITH w AS (SELECT id, count(*) AS wide_rows FROM ({WIDE_SQL}) GROUP BY id),
     f AS (SELECT id, count(*) AS fact_rows FROM card_txns GROUP BY id)
SELECT f.id, f.fact_rows, w.wide_rows FROM f JOIN w USING (id) WHERE w.wide_rows > f.fact_rows""")


def test_label_source_conflicts(spark, case):
    check(spark, case, "label_source_conflicts", """
WITH csv AS (
    SELECT transaction_id, CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag,
           labelled_at
    FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
),
fl AS (
    SELECT transaction_id, CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS flag, file_id
    FROM file_labels WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, file_id DESC, pos DESC) = 1
)
SELECT c.transaction_id, c.flag AS csv_is_fraud, f.flag AS file_is_fraud, c.labelled_at, f.file_id
FROM csv c JOIN fl f USING (transaction_id)
WHERE c.flag IS NOT NULL AND f.flag IS NOT NULL AND c.flag <> f.flag""")


def test_json_records_scan(spark, case):
    check(spark, case, "json_records_scan", "SELECT * FROM records")


def test_key_alias(spark, case):
    check(spark, case, "key_alias", """
SELECT file_id, pos,
       CASE WHEN max(CASE WHEN transaction_id IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY file_id) = 1
            THEN transaction_id ELSE id END AS transaction_id,
       target
FROM records""")


def test_collision_rename(spark, case):
    folder, _ = case
    got = [(r.policy, r.position, r.name, r.source) for r in reports.collision_rename(spark, folder).collect()]
    suffix = [r[2] for r in got if r[0] == "suffix"]
    qualify = [r[2] for r in got if r[0] == "qualify"]
    wide = reports.fuse_wide(spark, folder).columns
    assert suffix == wide
    assert qualify == reports.fuse_qualified(spark, folder).columns
    for names in (suffix, qualify):
        assert len({n.lower() for n in names}) == len(names)


def test_label_coverage_by_month(spark, case):
    check(spark, case, "label_coverage_by_month", """
WITH latest AS (SELECT id, CAST(date_trunc('month', txn_ts) AS DATE) AS month FROM card_txns
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1),
csv AS (SELECT transaction_id FROM fraud_labels
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
            AND lower(trim(target)) IN ('yes', 'no')),
fl AS (SELECT transaction_id FROM file_labels WHERE transaction_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, file_id DESC, pos DESC) = 1
           AND lower(trim(target)) IN ('yes', 'no'))
SELECT month, count(*) AS txns, count(c.transaction_id) AS with_csv_label, count(f.transaction_id) AS with_file_label,
       count(*) FILTER (WHERE c.transaction_id IS NOT NULL AND f.transaction_id IS NOT NULL) AS with_both,
       count(*) FILTER (WHERE c.transaction_id IS NULL AND f.transaction_id IS NULL) AS with_neither
FROM latest l LEFT JOIN csv c ON l.id = c.transaction_id LEFT JOIN fl f ON l.id = f.transaction_id
GROUP BY month""")


def test_fused_row_count(spark, case):
    folder, con = case
    wide = con.sql(f"SELECT count(*) FROM ({WIDE_SQL})").fetchall()[0][0]
    fact = con.sql("SELECT count(*) FROM card_txns").fetchall()[0][0]
    got = {r.profile: r.fused_rows for r in reports.fused_row_count(spark, folder).collect()}
    assert got == {"wide": wide, "qualified": wide, "overlay": fact, "packed": fact}
