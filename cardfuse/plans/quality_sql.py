"""Reference SQL (DuckDB dialect) of the data-quality, key and dimension jobs; test oracles."""

TXN_DEDUP_LATEST_SQL = """
SELECT * FROM card_txns
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1
"""

TXN_CORRECTIONS_SQL = """
SELECT id, count(DISTINCT ingest_ts) AS versions, min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS latest_ingest_ts, arg_min_null(amount, ingest_ts) AS first_amount,
       arg_max_null(amount, ingest_ts) AS latest_amount
FROM card_txns
GROUP BY id
HAVING count(DISTINCT ingest_ts) >= 2
"""

TXN_AMOUNT_PARSE_SQL = r"""
SELECT id, ingest_ts,
       CASE WHEN regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{2}')
            THEN CAST(substr(trim(amount), 2) AS DECIMAL(12,2)) END AS amount_usd,
       coalesce(regexp_full_match(trim(amount), '\$-?[0-9]+\.[0-9]{2}'), false) AS valid
FROM card_txns
"""

FRAUD_LABELS_CLEAN_SQL = """
SELECT transaction_id,
       CASE lower(trim(target)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_fraud,
       labelled_at,
       transaction_id IN (SELECT id FROM card_txns) AS known_txn
FROM fraud_labels
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
"""

CARD_OWNER_MISMATCH_SQL = """
WITH lc AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT DISTINCT t.id, t.ingest_ts, t.card_id, t.user_id AS txn_user_id, c.user_id AS card_user_id
FROM card_txns t JOIN lc c ON t.card_id = c.id
WHERE t.user_id IS NOT NULL AND c.user_id IS NOT NULL AND t.user_id <> c.user_id
"""

UNMATCHED_CARD_IDS_SQL = """
SELECT card_id, count(*) AS txn_rows, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM card_txns
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL)
GROUP BY card_id
"""

TXN_LATE_ARRIVALS_SQL = """
SELECT DISTINCT id, txn_ts, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(txn_ts)) / 1000000) AS BIGINT) AS lateness_seconds
FROM card_txns
WHERE epoch_us(ingest_ts) - epoch_us(txn_ts) > 86400000000
"""

CARD_HISTORY_SCD2_SQL = """
WITH v AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY updated_at) = 1
)
SELECT id, user_id, card_type, credit_limit, card_on_dark_web, expires, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

HOLDER_HISTORY_SCD2_SQL = """
WITH v AS (
    SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY updated_at) = 1
)
SELECT id, name, address, yearly_income, credit_score, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

LOOKUP_LAST_WINS_SQL = """
SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

HOLDER_LAST_WINS_SQL = """
SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

DROP_KEYLESS_SQL = """
SELECT * FROM cards WHERE user_id IS NOT NULL
"""

JOIN_CARDS_SQL = """
SELECT t.*, c.user_id AS user_id_right, c.card_brand, c.card_type, c.card_number, c.expires, c.has_chip,
       c.num_cards_issued, c.credit_limit, c.acct_open_date, c.year_pin_last_changed, c.card_on_dark_web,
       c.updated_at
FROM card_txns t LEFT JOIN cards c ON t.card_id = c.id
"""

JOIN_USERS_SQL = """
WITH lc AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT t.id, t.ingest_ts, t.card_id, t.user_id, c.user_id AS card_user_id, u.name, u.address,
       u.updated_at AS holder_updated_at
FROM card_txns t
LEFT JOIN lc c ON t.card_id = c.id
LEFT JOIN users u ON c.user_id = u.id
"""

OVERLAY_COLUMNS_SQL = """
WITH lc AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT t.id, t.ingest_ts, t.card_id,
       CASE WHEN c.id IS NOT NULL THEN c.user_id ELSE t.user_id END AS user_id,
       c.card_brand, c.card_on_dark_web, c.updated_at
FROM card_txns t LEFT JOIN lc c ON t.card_id = c.id
"""

# Text form of a timestamp: seconds, then '.' and the fraction without trailing zeros when non-zero.
_TS_TEXT = "regexp_replace(regexp_replace(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '[.]$', '')"


def _text(c: str, kind: str) -> str:
    if kind == "ts":
        return f"coalesce({_TS_TEXT.format(c=c)}, '')"
    return f"coalesce(CAST({c} AS VARCHAR), '')"


_CARD_COLS = [("id", "n"), ("user_id", "n"), ("card_brand", "s"), ("card_type", "s"), ("card_number", "s"),
              ("expires", "s"), ("has_chip", "s"), ("num_cards_issued", "n"), ("credit_limit", "s"),
              ("acct_open_date", "s"), ("year_pin_last_changed", "n"), ("card_on_dark_web", "s"),
              ("updated_at", "ts")]
_USER_COLS = [("id", "n"), ("name", "s"), ("current_age", "n"), ("retirement_age", "n"), ("birth_year", "n"),
              ("birth_month", "n"), ("gender", "s"), ("address", "s"), ("latitude", "n"), ("longitude", "n"),
              ("per_capita_income", "s"), ("yearly_income", "s"), ("total_debt", "s"), ("credit_score", "n"),
              ("num_credit_cards", "n"), ("updated_at", "ts")]


def _packed(alias: str, cols) -> str:
    return " || '|' || ".join(_text(f"{alias}.{c}", k) for c, k in cols)


PACK_RECORD_SQL = f"""
WITH lc AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT c.id, {_packed("c", _CARD_COLS)} AS card_info FROM lc c
"""

FUSE_PACKED_SQL = f"""
WITH lc AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
lu AS (
    SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
lf AS (
    SELECT * FROM fraud_labels WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
)
SELECT t.*,
       CASE WHEN f.transaction_id IS NULL THEN '0' ELSE coalesce(f.target, '') END AS is_fraud,
       CASE WHEN c.id IS NULL THEN 'N/A' ELSE {_packed("c", _CARD_COLS)} END AS card_info,
       CASE WHEN u.id IS NULL THEN 'N/A' ELSE {_packed("u", _USER_COLS)} END AS user_info
FROM card_txns t
LEFT JOIN lf f ON t.id = f.transaction_id
LEFT JOIN lc c ON t.card_id = c.id
LEFT JOIN lu u ON c.user_id = u.id
"""

MISS_DEFAULTS_SQL = """
WITH lc AS (
    SELECT * FROM cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
lu AS (
    SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
lf AS (
    SELECT * FROM fraud_labels WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY labelled_at DESC) = 1
)
SELECT t.id, t.ingest_ts,
       CASE WHEN f.transaction_id IS NULL THEN '0' ELSE coalesce(f.target, '') END AS is_fraud,
       CASE WHEN c.id IS NULL THEN 'N/A' ELSE c.card_brand END AS card_brand,
       CASE WHEN u.id IS NULL THEN 'N/A' ELSE u.name END AS holder_name
FROM card_txns t
LEFT JOIN lf f ON t.id = f.transaction_id
LEFT JOIN lc c ON t.card_id = c.id
LEFT JOIN lu u ON c.user_id = u.id
"""
