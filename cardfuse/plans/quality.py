"""Data-quality jobs: versions, corrections, labels, orphans and key audits.

Aggregations run before joins wherever the result allows it, so a join only
sees one row per key instead of every transaction carrying that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardfuse import schemas
from cardfuse.functions.labels import fraud_flag
from cardfuse.functions.money import amount_usd
from cardfuse.operators.keys import latest_per_key
from cardfuse.plans.fusion import current_codes, latest_file_labels, wide_multiplicity
from cardfuse.sources.json_files import code_list, fraud_labels_scan

MICROS_PER_SECOND = 1_000_000
# A version is late when it arrived more than this many seconds after the event.
LATE_AFTER_SECONDS = 24 * 3600


def txn_dedup_latest(card_txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction id: its latest delivered version (greatest ingest_ts).

    With ``columns``, only those (plus ``id`` and ``ingest_ts``) are carried
    through the aggregation, so the scan reads just them; that is exact
    because rows equal in id and ingest_ts are copies.
    """
    if columns is None:
        return latest_per_key(card_txns, "id", "ingest_ts")
    keep = ["id", "ingest_ts"] + [c for c in columns if c not in ("id", "ingest_ts")]
    return latest_per_key(card_txns.select(*keep), "id", "ingest_ts")


def txn_corrections(card_txns: DataFrame) -> DataFrame:
    """Transactions delivered in two or more versions, with the first and latest amount text."""
    return (card_txns.groupBy("id")
            .agg(F.count_distinct("ingest_ts").alias("versions"),
                 F.min("ingest_ts").alias("first_ingest_ts"),
                 F.max("ingest_ts").alias("latest_ingest_ts"),
                 F.min_by("amount", "ingest_ts").alias("first_amount"),
                 F.max_by("amount", "ingest_ts").alias("latest_amount"))
            .where(F.col("versions") >= 2))


def txn_amount_parse(card_txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: signed amounts per row, and the whole rows whose amount is unreadable."""
    parsed = card_txns.select("id", "ingest_ts", amount_usd(F.col("amount")).alias("amount_usd"))
    parsed = parsed.withColumn("valid", F.col("amount_usd").isNotNull())
    quarantine = card_txns.where(amount_usd(F.col("amount")).isNull())
    return parsed, quarantine


def fraud_labels_clean(fraud_labels: DataFrame, card_txns: DataFrame) -> DataFrame:
    """One flag per labelled transaction from its latest decision, and whether the id is known."""
    latest = latest_per_key(fraud_labels.select("transaction_id", "target", "labelled_at"),
                            "transaction_id", "labelled_at")
    known = card_txns.select(F.col("id").alias("transaction_id")).distinct().withColumn("known_txn", F.lit(True))
    return (latest.join(known, "transaction_id", "left")
            .select("transaction_id", fraud_flag(F.col("target")).alias("is_fraud"), "labelled_at",
                    F.coalesce("known_txn", F.lit(False)).alias("known_txn")))


def label_flags(fraud_labels: DataFrame) -> DataFrame:
    """``transaction_id, is_fraud`` from the latest CSV decision; NULL flags dropped."""
    latest = latest_per_key(fraud_labels.select("transaction_id", "target", "labelled_at"),
                            "transaction_id", "labelled_at")
    return (latest.select("transaction_id", fraud_flag(F.col("target")).alias("is_fraud"))
            .where(F.col("is_fraud").isNotNull()))


def label_source_conflicts(fraud_labels: DataFrame, label_files: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Transactions whose CSV label and latest file label are both set and disagree."""
    csv = fraud_labels_clean(fraud_labels, card_txns).where(F.col("is_fraud").isNotNull())
    files = latest_file_labels(label_files, warn=False).select(
        "transaction_id", fraud_flag(F.col("target")).alias("file_is_fraud"), "file_id")
    return (csv.join(files, "transaction_id")
            .where(F.col("file_is_fraud").isNotNull() & (F.col("is_fraud") != F.col("file_is_fraud")))
            .select("transaction_id", F.col("is_fraud").alias("csv_is_fraud"), "file_is_fraud",
                    "labelled_at", "file_id"))


def card_owner_mismatch(card_txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions whose recorded holder differs from the holder of the card's latest version."""
    card_user = latest_per_key(cards.select("id", "user_id", "updated_at"), "id", "updated_at").select(
        F.col("id").alias("card_id"), F.col("user_id").alias("card_user_id"))
    rows = (card_txns.select("id", "ingest_ts", "card_id", F.col("user_id").alias("txn_user_id"))
            .where(F.col("card_id").isNotNull() & F.col("txn_user_id").isNotNull())
            .dropDuplicates(["id", "ingest_ts"]))
    return (rows.join(card_user, "card_id")
            .where(F.col("card_user_id").isNotNull() & (F.col("txn_user_id") != F.col("card_user_id")))
            .select("id", "ingest_ts", "card_id", "txn_user_id", "card_user_id"))


def unmatched_card_ids(card_txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Card ids used by transactions but absent from the card extract, with use counts and span."""
    used = (card_txns.where(F.col("card_id").isNotNull()).groupBy("card_id")
            .agg(F.count(F.lit(1)).alias("txn_rows"), F.min("txn_ts").alias("first_ts"),
                 F.max("txn_ts").alias("last_ts")))
    known = cards.select(F.col("id").alias("card_id")).where(F.col("card_id").isNotNull())
    return used.join(known, "card_id", "left_anti")


def unknown_mcc_codes(card_txns: DataFrame, mcc_files: DataFrame) -> DataFrame:
    """Category codes used by transactions but missing from the current code list."""
    used = card_txns.where(F.col("mcc").isNotNull()).groupBy("mcc").agg(F.count(F.lit(1)).alias("txn_rows"))
    codes = current_codes(mcc_files).select("mcc")
    return used.join(codes, "mcc", "left_anti")


def duplicate_lookup_keys(label_files: DataFrame, fraud_labels: DataFrame, cards: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Lookup keys held by two or more rows per source, with the number of distinct rows among them."""
    sources = [
        ("file_labels", fraud_labels_scan(label_files, warn=False), "transaction_id"),
        ("fraud_labels", fraud_labels, "transaction_id"),
        ("cards", cards, "id"),
        ("users", users, "id"),
    ]
    parts = []
    for name, df, key in sources:
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        parts.append(df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("versions"))
                     .where(F.col("rows") >= 2)
                     .select(F.lit(name).alias("source"), F.col("key").cast("bigint").alias("key"),
                             "rows", "versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_fanout_by_transaction(card_txns: DataFrame, label_files: DataFrame, cards: DataFrame,
                               users: DataFrame, mcc_files: DataFrame) -> DataFrame:
    """Transactions that the wide enrichment repeats beyond their repetition in the feed.

    The wide row count of each transaction row comes from per-key match
    counts (:func:`cardfuse.plans.fusion.wide_multiplicity`), so the fan-out
    is never materialised.
    """
    per_row = wide_multiplicity(card_txns, label_files, cards, users, mcc_files)
    return (per_row.groupBy("id").agg(F.count(F.lit(1)).alias("fact_rows"),
                                      F.sum("wide").cast("bigint").alias("wide_rows"))
            .where(F.col("wide_rows") > F.col("fact_rows")))


def txn_late_arrivals(card_txns: DataFrame) -> DataFrame:
    """Transaction versions that arrived more than a day after they happened, with lateness in seconds."""
    # timestamp_diff on TIMESTAMP_NTZ ignores the session time zone, so DST never shifts it.
    diff_micros = F.timestamp_diff("MICROSECOND", F.col("txn_ts"), F.col("ingest_ts"))
    lateness = F.timestamp_diff("SECOND", F.col("txn_ts"), F.col("ingest_ts"))
    return (card_txns.select("id", "txn_ts", "ingest_ts")
            .where(diff_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND)
            .dropDuplicates(["id", "ingest_ts"])
            .select("id", "txn_ts", "ingest_ts", lateness.cast("bigint").alias("lateness_seconds")))


def mcc_code_list_diff(mcc_files: DataFrame, old_path: str = schemas.CODE_LIST_2017,
                       new_path: str = schemas.CURRENT_CODE_LIST) -> DataFrame:
    """Codes added, removed, changed or the same between two code lists (keys compared as text)."""
    old = code_list(mcc_files, old_path).select("mcc", F.col("mcc_description").alias("old_description"),
                                                F.lit(True).alias("_in_old"))
    new = code_list(mcc_files, new_path).select("mcc", F.col("mcc_description").alias("new_description"),
                                                F.lit(True).alias("_in_new"))
    both = old.join(new, "mcc", "full")
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_description").eqNullSafe(F.col("new_description")), F.lit("changed"))
              .otherwise(F.lit("same")))
    return both.select("mcc", "old_description", "new_description", change.alias("change"))


def label_coverage_by_month(card_txns: DataFrame, fraud_labels: DataFrame, label_files: DataFrame) -> DataFrame:
    """Per month of txn_ts: transactions with a CSV label, a file label, both or neither.

    A label counts when its latest decision normalises to a flag (see
    :func:`fraud_labels_clean`); file labels take the last one per
    transaction. Shows gaps in either label delivery over time.
    """
    txns = txn_dedup_latest(card_txns, ["txn_ts"]).select("id", F.trunc(F.to_date("txn_ts"), "month").alias("month"))
    csv = label_flags(fraud_labels).select(F.col("transaction_id").alias("id"), F.lit(True).alias("csv"))
    files = (latest_file_labels(label_files, warn=False)
             .where(fraud_flag(F.col("target")).isNotNull())
             .select(F.col("transaction_id").alias("id"), F.lit(True).alias("file")))
    joined = txns.join(csv, "id", "left").join(files, "id", "left")
    has_csv, has_file = F.col("csv").isNotNull(), F.col("file").isNotNull()
    return (joined.groupBy("month")
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count_if(has_csv).alias("with_csv_label"),
                 F.count_if(has_file).alias("with_file_label"),
                 F.count_if(has_csv & has_file).alias("with_both"),
                 F.count_if(~has_csv & ~has_file).alias("with_neither")))
