"""Reference SQL (DuckDB dialect) of the jobs over past versions and past behaviour; test oracles."""

FLAG = "CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END"

FUSE_POINT_IN_TIME_SQL = f"""
WITH t AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1),
l AS (SELECT transaction_id, {FLAG} AS is_fraud FROM fraud_labels
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1),
c AS (SELECT t.id AS txn, c.* FROM t JOIN cards c ON c.id = t.card_id AND c.updated_at <= t.txn_ts
      QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY c.updated_at DESC) = 1),
u AS (SELECT t.id AS txn, u.* FROM t JOIN c ON c.txn = t.id JOIN users u ON u.id = c.user_id AND u.updated_at <= t.txn_ts
      QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY u.updated_at DESC) = 1)
SELECT t.*, l.is_fraud, c.user_id AS user_id_right, c.* EXCLUDE (txn, id, user_id),
       u.* EXCLUDE (txn, id, updated_at), u.updated_at AS updated_at_right
FROM t LEFT JOIN l ON l.transaction_id = t.id LEFT JOIN c ON c.txn = t.id LEFT JOIN u ON u.txn = t.id
"""


def _export(before: str) -> str:
    return f"""
SELECT t.*, l.is_fraud, c.user_id AS user_id_right, c.* EXCLUDE (id, user_id), u.* EXCLUDE (id, updated_at), u.updated_at AS updated_at_right
FROM (SELECT * FROM card_txns WHERE ingest_ts < {before} QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1) t
LEFT JOIN (SELECT transaction_id, {FLAG} AS is_fraud FROM fraud_labels WHERE labelled_at < {before}
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1) l ON l.transaction_id = t.id
LEFT JOIN (SELECT * FROM cards WHERE updated_at < {before} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) c ON c.id = t.card_id
LEFT JOIN (SELECT * FROM users WHERE updated_at < {before} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) u ON u.id = c.user_id
"""


FUSE_DELTA_EXPORT_SQL = f"""
WITH new AS ({_export("TIMESTAMP '9999-01-01'")}), old AS ({_export("TIMESTAMP '2019-10-01'")})
SELECT CASE WHEN id IN (SELECT id FROM old) THEN 'changed' ELSE 'added' END AS change, *
FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
"""

MERCHANT_COMPROMISE_SCAN_SQL = f"""
WITH l AS (SELECT transaction_id, {FLAG} AS is_fraud FROM fraud_labels
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1),
t AS (SELECT c.*, coalesce(l.is_fraud, false) AS fraud
      FROM (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1) c
      LEFT JOIN l ON l.transaction_id = c.id WHERE c.card_id IS NOT NULL),
f AS (SELECT merchant_id, card_id, min(txn_ts) AS first_use FROM t GROUP BY ALL),
h AS (SELECT DISTINCT f.merchant_id, f.card_id FROM f JOIN t ON t.card_id = f.card_id AND t.fraud
      AND t.merchant_id <> f.merchant_id AND t.txn_ts > f.first_use)
SELECT merchant_id, count(*) AS cards, count(h.card_id) AS cards_hit, count(h.card_id) / count(*) AS hit_rate
FROM f LEFT JOIN h USING (merchant_id, card_id) GROUP BY merchant_id
"""

FRAUD_HISTORY_FEATURES_SQL = rf"""
WITH t AS (SELECT id, card_id, merchant_id, txn_ts,
                  CASE WHEN regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{{2}}') THEN CAST(substr(trim(amount), 2) AS DECIMAL(12,2)) END AS usd
           FROM card_txns QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1),
by_card AS (
    SELECT t.id, count(*) FILTER (e.txn_ts >= t.txn_ts - INTERVAL 24 HOUR) AS txns_24h, max(e.txn_ts) AS last_ts,
           sum(e.usd) FILTER (e.usd > 0 AND e.txn_ts >= t.txn_ts - INTERVAL 720 HOUR) AS spent,
           bool_or(e.merchant_id = t.merchant_id) AS seen
    FROM t JOIN t e ON e.card_id = t.card_id AND e.txn_ts < t.txn_ts GROUP BY t.id),
judged AS (
    SELECT t.id AS txn, e.id, arg_max_null({FLAG}, l.labelled_at) AS fraud
    FROM t JOIN t e ON e.merchant_id = t.merchant_id AND e.txn_ts < t.txn_ts
    JOIN fraud_labels l ON l.transaction_id = e.id AND l.labelled_at < t.txn_ts GROUP BY ALL),
by_merchant AS (SELECT txn, count(fraud) AS labelled, count(*) FILTER (fraud) AS frauds FROM judged GROUP BY txn)
SELECT t.id, t.card_id, t.merchant_id, t.txn_ts, (epoch_us(t.txn_ts) - epoch_us(last_ts)) / 1e6 AS seconds_since_last,
       CASE WHEN t.card_id IS NOT NULL THEN coalesce(txns_24h, 0) END AS txns_24h,
       CASE WHEN t.card_id IS NOT NULL THEN coalesce(spent, 0) END AS purchases_30d_usd,
       CASE WHEN t.card_id IS NOT NULL THEN NOT coalesce(seen, false) END AS new_merchant,
       coalesce(labelled, 0) AS merchant_labelled, coalesce(frauds, 0) AS merchant_frauds
FROM t LEFT JOIN by_card b ON b.id = t.id LEFT JOIN by_merchant m ON m.txn = t.id
"""
