"""Reference SQL (DuckDB dialect) of the reporting jobs, over the tables as views of their names.

Each constant states what its job returns, written the direct way (window
functions, no partitioning concerns), and serves as the test oracle of the
DataFrame job of the same name.
"""

# Latest version of each transaction, latest CSV decision of each label, parsed amounts.
_BASE = r"""
WITH latest AS (
    SELECT * FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1
),
amounts AS (
    SELECT *, CASE WHEN regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{2}')
                   THEN CAST(substr(trim(amount), 2) AS DECIMAL(12,2)) END AS amt
    FROM latest
),
flags AS (
    SELECT transaction_id,
           CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud
    FROM fraud_labels
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
),
labelled AS (
    SELECT l.*, f.is_fraud FROM latest l JOIN flags f ON l.id = f.transaction_id
    WHERE f.is_fraud IS NOT NULL
),
latest_cards AS (
    SELECT * FROM cards
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
latest_users AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
"""

FRAUD_RATE_BY_CARD_TYPE_SQL = _BASE + """
SELECT c.card_brand, lower(trim(c.card_type)) AS card_type, count(*) AS labelled,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM labelled l JOIN latest_cards c ON l.card_id = c.id
GROUP BY 1, 2
"""

FRAUD_RATE_BY_CHANNEL_SQL = _BASE + """
SELECT use_chip, CAST(hour(txn_ts) AS INTEGER) AS hour, count(*) AS labelled,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM labelled
GROUP BY 1, 2
"""

MONTHLY_SPEND_BY_USER_SQL = _BASE + """
SELECT user_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month, count(*) AS txn_count,
       CAST(coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS DECIMAL(22,2)) AS purchase_usd,
       CAST(coalesce(sum(-amt) FILTER (WHERE amt < 0), 0) AS DECIMAL(22,2)) AS refund_usd,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(22,2)) AS net_usd
FROM amounts
GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_VOLUME_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY purchase_usd DESC, merchant_id) AS INTEGER) AS rank,
       merchant_id, purchase_usd, txn_count
FROM (
    SELECT merchant_id,
           CAST(coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS DECIMAL(22,2)) AS purchase_usd,
           count(*) AS txn_count
    FROM amounts GROUP BY 1
)
ORDER BY purchase_usd DESC, merchant_id
LIMIT 100
"""

MERCHANT_KEY_SKEW_SQL = """
SELECT merchant_id, count(*) AS rows, count(*)::DOUBLE / (SELECT count(*) FROM card_txns) AS share
FROM card_txns
GROUP BY 1
HAVING count(*)::DOUBLE / (SELECT count(*) FROM card_txns) >= 0.01
"""

SPEND_BY_MERCHANT_STATE_SQL = _BASE + """
SELECT merchant_state, CAST(year(txn_ts) AS INTEGER) AS year, count(*) AS txn_count,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(22,2)) AS net_usd
FROM amounts
GROUP BY 1, 2
"""

ERROR_CODE_COUNTS_SQL = _BASE + """
, parts AS (
    SELECT DISTINCT l.id, trim(p.error) AS error, f.is_fraud
    FROM latest l
    CROSS JOIN LATERAL (SELECT unnest(string_split(l.errors, ',')) AS error) p
    LEFT JOIN flags f ON l.id = f.transaction_id
    WHERE l.errors IS NOT NULL AND trim(p.error) <> ''
)
SELECT error, count(*) AS txn_count, count(is_fraud) AS labelled,
       count(*) FILTER (WHERE is_fraud) AS frauds
FROM parts
GROUP BY 1
"""

CARD_ACTIVITY_SPAN_SQL = _BASE + """
SELECT card_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS txn_count,
       count(DISTINCT merchant_id) AS distinct_merchants
FROM latest WHERE card_id IS NOT NULL
GROUP BY 1
"""

CREDIT_LIMIT_UTILIZATION_SQL = _BASE + """
, per AS (
    SELECT card_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month,
           CAST(coalesce(sum(amt), 0) AS DECIMAL(22,2)) AS net_usd
    FROM amounts WHERE card_id IS NOT NULL GROUP BY 1, 2
),
limits AS (
    SELECT id AS card_id,
           CASE WHEN regexp_full_match(trim(credit_limit), '\\$?[0-9]+')
                THEN CAST(regexp_replace(trim(credit_limit), '^\\$', '') AS BIGINT) END AS credit_limit
    FROM latest_cards
)
SELECT p.card_id, p.month, p.net_usd, l.credit_limit,
       CASE WHEN l.credit_limit <> 0 THEN p.net_usd::DOUBLE / l.credit_limit END AS utilization
FROM per p JOIN limits l ON p.card_id = l.card_id
"""

FRAUD_RATE_BY_CREDIT_SCORE_BAND_SQL = _BASE + """
SELECT CAST(floor(u.credit_score / 50) * 50 AS INTEGER) AS band_low, count(*) AS labelled,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM labelled l
JOIN latest_cards c ON l.card_id = c.id
JOIN latest_users u ON c.user_id = u.id
GROUP BY 1
"""

DARK_WEB_EXPOSURE_SQL = _BASE + """
SELECT c.card_on_dark_web, count(DISTINCT l.card_id) AS cards, count(*) AS labelled,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM labelled l JOIN latest_cards c ON l.card_id = c.id
GROUP BY 1
"""

EXPIRED_CARD_USAGE_SQL = _BASE + """
SELECT l.id, l.card_id, l.txn_ts, c.expires
FROM latest l JOIN latest_cards c ON l.card_id = c.id
WHERE regexp_full_match(c.expires, '(0[1-9]|1[0-2])/[0-9]{4}')
  AND l.txn_ts >= CAST(make_date(CAST(substr(c.expires, 4, 4) AS INTEGER),
                                 CAST(substr(c.expires, 1, 2) AS INTEGER), 1) + INTERVAL 1 MONTH AS TIMESTAMP)
"""

FRAUD_RATE_BY_MERCHANT_CITY_ONLINE_SQL = _BASE + """
SELECT l.merchant_city, l.use_chip = 'Online' AS online, count(*) AS txn_count, count(f.is_fraud) AS labelled,
       count(*) FILTER (WHERE f.is_fraud) AS frauds,
       (count(*) FILTER (WHERE f.is_fraud))::DOUBLE / count(f.is_fraud) AS fraud_rate
FROM latest l LEFT JOIN flags f ON l.id = f.transaction_id
GROUP BY 1, 2
HAVING count(f.is_fraud) > 0
"""
