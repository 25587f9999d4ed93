"""Reference SQL (DuckDB dialect) of the monitoring jobs; test oracles."""

from cardfuse.plans import activity_sql, analytics_sql, quality_sql

_LATEST = r"""
WITH latest AS (
    SELECT *, CASE WHEN regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{2}')
                   THEN CAST(substr(trim(amount), 2) AS DECIMAL(12,2)) END AS amt
    FROM card_txns QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1
),
flags AS (
    SELECT transaction_id AS id, CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
    FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
)
"""

CLONED_CARD_SUSPECTS_SQL = _LATEST + """
SELECT * FROM (
    SELECT id, card_id, txn_ts, merchant_state, lag(id) OVER w AS previous_id, lag(txn_ts) OVER w AS previous_ts,
           lag(merchant_state) OVER w AS previous_state
    FROM latest
    WHERE card_id IS NOT NULL AND merchant_state IS NOT NULL AND use_chip <> 'Online' AND coalesce(amt >= 0, true)
    WINDOW w AS (PARTITION BY card_id ORDER BY txn_ts, id)
) WHERE merchant_state <> previous_state AND txn_ts - previous_ts <= INTERVAL 60 MINUTE
"""

MERCHANT_DIRECTORY_SQL = _LATEST + """
, names AS (
    SELECT merchant_id, merchant_name FROM latest GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, max((txn_ts, id)) DESC) = 1
), places AS (
    SELECT merchant_id, merchant_city, merchant_state, zip FROM latest GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, max((txn_ts, id)) DESC) = 1
), codes AS (
    SELECT merchant_id, mcc FROM latest WHERE mcc IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, max((txn_ts, id)) DESC) = 1
), spans AS (
    SELECT merchant_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS txn_count FROM latest GROUP BY 1
)
SELECT merchant_id, merchant_name, merchant_city, merchant_state, zip, mcc, first_ts, last_ts, txn_count
FROM spans JOIN names USING (merchant_id) JOIN places USING (merchant_id) LEFT JOIN codes USING (merchant_id)
"""

FRAUD_LOSSES_MONTHLY_SQL = _LATEST + f"""
, refunded AS (SELECT DISTINCT purchase_id FROM ({activity_sql.REFUND_TO_PURCHASE_MATCH_SQL}) WHERE purchase_id IS NOT NULL),
sums AS (
    SELECT CAST(date_trunc('month', txn_ts) AS DATE) AS month, use_chip, sum(amt) AS purchase_usd,
           coalesce(sum(amt) FILTER (is_fraud), 0) AS fraud_usd,
           coalesce(sum(amt) FILTER (is_fraud AND id IN (SELECT purchase_id FROM refunded)), 0) AS recovered_usd
    FROM latest JOIN flags USING (id) WHERE amt > 0 AND is_fraud IS NOT NULL GROUP BY 1, 2
)
SELECT *, fraud_usd - recovered_usd AS net_loss_usd, (fraud_usd - recovered_usd)::DOUBLE / purchase_usd::DOUBLE AS loss_rate FROM sums
"""

_DETECTORS = {
    "card_velocity_bursts": activity_sql.CARD_VELOCITY_BURSTS_SQL,
    "amount_outliers_per_card": activity_sql.AMOUNT_OUTLIERS_PER_CARD_SQL,
    "expired_card_usage": analytics_sql.EXPIRED_CARD_USAGE_SQL,
    "card_owner_mismatch": quality_sql.CARD_OWNER_MISMATCH_SQL,
    "cloned_card_suspects": CLONED_CARD_SUSPECTS_SQL,
}

ALERT_SCORECARD_SQL = _LATEST + f"""
, alerts AS ({" UNION ".join(f"SELECT '{name}' AS detector, id FROM ({sql})" for name, sql in _DETECTORS.items())}),
only_one AS (SELECT id FROM alerts GROUP BY id HAVING count(*) = 1),
named AS (SELECT * FROM alerts UNION SELECT 'any', id FROM alerts),
detectors AS (SELECT unnest({[*_DETECTORS, "any"]}) AS detector),
counts AS (
    SELECT detector, count(id) AS alerts, count(is_fraud) AS labelled, count(*) FILTER (is_fraud) AS frauds,
           count(*) FILTER (is_fraud AND id IN (SELECT id FROM only_one)) AS frauds_only_here,
           coalesce(sum(amt) FILTER (is_fraud AND amt > 0), 0) AS fraud_usd
    FROM detectors LEFT JOIN named USING (detector) LEFT JOIN flags USING (id) LEFT JOIN latest USING (id) GROUP BY 1
)
SELECT detector, alerts, labelled, frauds, frauds / nullif(labelled, 0) AS precision,
       frauds / nullif((SELECT count(*) FROM flags JOIN latest USING (id) WHERE is_fraud), 0) AS recall, frauds_only_here, fraud_usd
FROM counts
"""

FEATURE_DRIFT_MONTHLY_SQL = _LATEST + """
, periods AS (SELECT *, CASE WHEN txn_ts >= '2018-01-01' THEN CAST(date_trunc('month', txn_ts) AS DATE) END AS month FROM latest),
ranked AS (SELECT amt, rank() OVER (ORDER BY amt) - 1 + count(*) OVER (PARTITION BY amt) AS reached, count(*) OVER () AS total
           FROM periods WHERE month IS NULL AND amt IS NOT NULL),
deciles AS (SELECT i, min(amt) AS decile FROM ranked, range(1, 10) r(i) WHERE reached * 10 >= total * i GROUP BY i),
features AS (
    SELECT month, 'use_chip' AS feature, use_chip AS value FROM periods
    UNION ALL SELECT month, 'merchant_state', merchant_state FROM periods
    UNION ALL SELECT month, 'mcc', mcc::VARCHAR FROM periods
    UNION ALL SELECT month, 'errors', errors FROM periods
    UNION ALL SELECT month, 'hour', hour(txn_ts)::VARCHAR FROM periods
    UNION ALL SELECT month, 'amount_band', CASE WHEN amt IS NOT NULL THEN (SELECT count(*) FROM deciles WHERE decile < amt) END::VARCHAR FROM periods
),
counts AS (SELECT month, feature, coalesce(value, '(none)') AS value, count(*) AS n FROM features GROUP BY ALL),
months AS (SELECT month, feature, sum(n) AS total FROM counts WHERE month IS NOT NULL GROUP BY ALL),
training AS (SELECT feature, value, n, sum(n) OVER (PARTITION BY feature) AS total FROM counts WHERE month IS NULL),
both_sides AS (
    SELECT month, feature, value FROM counts WHERE month IS NOT NULL
    UNION SELECT month, feature, value FROM months JOIN training USING (feature)
),
shares AS (
    SELECT b.month, b.feature, m.total, count(*) OVER (PARTITION BY b.month, b.feature) AS k,
           (coalesce(c.n, 0) + 0.5::DOUBLE) / (m.total + 0.5::DOUBLE * k) AS now,
           (coalesce(t.n, 0) + 0.5::DOUBLE) / ((SELECT count(*) FROM periods WHERE month IS NULL) + 0.5::DOUBLE * k) AS before
    FROM both_sides b JOIN months m USING (month, feature) LEFT JOIN counts c USING (month, feature, value)
    LEFT JOIN training t ON t.feature = b.feature AND t.value = b.value
)
SELECT month, feature, total::BIGINT AS txn_count, sum((now - before) * ln(now / before)) AS psi FROM shares
WHERE EXISTS (FROM training) GROUP BY ALL
"""
