"""Reference SQL (DuckDB dialect) of the timeline jobs, written with plain per-card windows; test oracles."""

_LATEST = r"""
WITH latest AS (
    SELECT *, CASE WHEN regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{2}')
                   THEN CAST(substr(trim(amount), 2) AS DECIMAL(12,2)) END AS amt
    FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1
)
"""

CARD_VELOCITY_BURSTS_SQL = _LATEST + """
SELECT id, card_id, txn_ts, txns_10min FROM (
    SELECT id, card_id, txn_ts,
           count(*) OVER (PARTITION BY card_id ORDER BY txn_ts
                          RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS txns_10min
    FROM latest WHERE card_id IS NOT NULL
) WHERE txns_10min >= 3
"""

RUNNING_NET_PER_CARD_SQL = _LATEST + """
SELECT id, card_id, txn_ts,
       CAST(sum(coalesce(amt, 0)) OVER (PARTITION BY card_id ORDER BY txn_ts, id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
           AS running_net_usd
FROM latest WHERE card_id IS NOT NULL
"""

CARD_SESSIONS_SQL = _LATEST + """
, marked AS (
    SELECT *, CASE WHEN lag(txn_ts) OVER w IS NULL
                     OR epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS starts
    FROM latest WHERE card_id IS NOT NULL
    WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts, id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY card_id ORDER BY txn_ts, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marked
)
SELECT card_id, min(txn_ts) AS session_start, max(txn_ts) AS session_end, count(*) AS txn_count,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(22,2)) AS net_usd
FROM numbered GROUP BY card_id, session_no
"""

MERCHANT_DAILY_VOLUME_ROLLING_SQL = _LATEST + """
, daily AS (
    SELECT merchant_id, CAST(txn_ts AS DATE) AS day, count(*) AS txn_count FROM latest GROUP BY 1, 2
)
SELECT merchant_id, day, txn_count,
       CAST(sum(txn_count) OVER (PARTITION BY merchant_id ORDER BY day
                                 RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT)
           AS rolling_7d_count
FROM daily
"""

AMOUNT_OUTLIERS_PER_CARD_SQL = _LATEST + """
, p AS (SELECT id, card_id, amt AS amount_usd FROM latest WHERE card_id IS NOT NULL AND amt > 0),
s AS (
    SELECT card_id, avg(amount_usd::DOUBLE) AS card_mean, stddev_pop(amount_usd::DOUBLE) AS card_std
    FROM p GROUP BY card_id HAVING count(*) >= 10 AND stddev_pop(amount_usd::DOUBLE) > 0
)
SELECT p.id, p.card_id, p.amount_usd, s.card_mean, s.card_std,
       (p.amount_usd::DOUBLE - s.card_mean) / s.card_std AS z
FROM p JOIN s USING (card_id)
WHERE (p.amount_usd::DOUBLE - s.card_mean) / s.card_std > 3
"""

REFUND_TO_PURCHASE_MATCH_SQL = _LATEST + """
, refunds AS (SELECT * FROM latest WHERE amt < 0),
candidates AS (
    SELECT r.id AS refund_id, p.id AS purchase_id, p.txn_ts AS p_ts
    FROM refunds r JOIN latest p
      ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amt = -r.amt
     AND p.txn_ts < r.txn_ts AND epoch_us(r.txn_ts) - epoch_us(p.txn_ts) <= 7776000000000
),
best AS (
    SELECT refund_id, arg_max(purchase_id, (p_ts, purchase_id)) AS purchase_id, max(p_ts) AS p_ts
    FROM candidates GROUP BY refund_id
)
SELECT r.id AS refund_id, b.purchase_id, r.card_id, r.merchant_id, -r.amt AS refund_usd,
       (epoch_us(r.txn_ts) - epoch_us(b.p_ts)) / 86400000000.0 AS days_between
FROM refunds r LEFT JOIN best b ON r.id = b.refund_id
"""
