"""Declared schemas of the card-payment exports.

Sources are read with these schemas rather than inferred ones, so that text
such as zip codes with leading zeros or money like ``$12.05`` is never
reinterpreted, and so that an empty source still has its columns.
"""

from pyspark.sql import types as T

CARD_TXNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("errors", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

CARDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_brand", T.StringType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("expires", T.StringType()),
    T.StructField("has_chip", T.StringType()),
    T.StructField("num_cards_issued", T.IntegerType()),
    T.StructField("credit_limit", T.StringType()),
    T.StructField("acct_open_date", T.StringType()),
    T.StructField("year_pin_last_changed", T.IntegerType()),
    T.StructField("card_on_dark_web", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("current_age", T.IntegerType()),
    T.StructField("retirement_age", T.IntegerType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("birth_month", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("per_capita_income", T.StringType()),
    T.StructField("yearly_income", T.StringType()),
    T.StructField("total_debt", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("num_credit_cards", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

FRAUD_LABELS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
])

# label_files and mcc_files hold one raw JSON file per row.
RAW_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

BY_TABLE = {
    "card_txns": CARD_TXNS,
    "cards": CARDS,
    "users": USERS,
    "fraud_labels": FRAUD_LABELS,
    "label_files": RAW_FILES,
    "mcc_files": RAW_FILES,
}

# Path of the current merchant-category code list inside mcc_files.
CURRENT_CODE_LIST = "codes/mcc_codes.json"
# Path of the 2017 code list kept in the archive.
CODE_LIST_2017 = "codes/archive/mcc_codes_2017.json"
