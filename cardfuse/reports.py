"""Every job as a function of ``(spark, folder)``, where ``folder`` holds the exports as Parquet tables.

Each function reads the tables it needs (``<folder>/<table>.parquet``) with
their declared schemas and returns the result as a DataFrame, leaving the
action to the caller. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfuse.operators import keys
from cardfuse.operators.approx import approx_distinct_per_key, approx_quantiles_per_key, heavy_hitters
from cardfuse.plans import activity, analytics, dimensions, fusion, history, links, models, monitoring, quality
from cardfuse.sources import json_files
from cardfuse.session import scratch_path, staged
from cardfuse.sinks.csv import csv_sink
from cardfuse.sources.tables import Tables


# Moment of the export that a change export builds on, unless the caller names another.
PREVIOUS_EXPORT = datetime.datetime(2019, 10, 1)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- enrichment profiles

def fuse_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fuse_wide(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files)


def fuse_qualified(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fuse_qualified(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files)


def fuse_overlay(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fuse_overlay(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files)


def fuse_overlay_unprotected(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fuse_overlay(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files, protect=())


def fuse_packed(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fuse_packed(t.card_txns, t.fraud_labels, t.cards, t.users)


def fused_row_count(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fused_row_count(t.card_txns, t.label_files, t.fraud_labels, t.cards, t.users, t.mcc_files)


def fusion_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.fusion_match_rates(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files)


# ---------------------------------------------------------------- single lookups

def join_fraud(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    labels = fusion.file_labels(t.label_files, warn=False)
    return fusion.lk.enrich(t.card_txns, [fusion.lk.Lookup("labels", labels, "transaction_id", "id")], "suffix")


def join_cards(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.lk.enrich(t.card_txns, [fusion.lk.Lookup("cards", t.cards, "id", "card_id")], "suffix")


def join_users(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    card_rows = keys.latest_per_key(t.cards, "id", "updated_at").select("id", "user_id")
    holders = t.users.select("id", "name", "address", "updated_at")
    lookups = [
        fusion.lk.Lookup("cards", card_rows, "id", "card_id"),
        fusion.lk.Lookup("users", holders, "id", ("cards", "user_id")),
    ]
    out = fusion.lk.enrich(t.card_txns.select("id", "ingest_ts", "card_id", "user_id"), lookups, "suffix")
    return out.select("id", "ingest_ts", "card_id", "user_id", F.col("user_id_right").alias("card_user_id"),
                      "name", "address", F.col("updated_at").alias("holder_updated_at"))


def join_mcc(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    codes = fusion.current_codes(t.mcc_files)
    lookups = [fusion.lk.Lookup("mcc", codes, "mcc", "mcc")]
    return fusion.lk.enrich(t.card_txns.select("id", "ingest_ts", "mcc"), lookups, "suffix")


def overlay_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    card_rows = keys.latest_per_key(t.cards, "id", "updated_at")
    out = fusion.lk.enrich(t.card_txns, [fusion.lk.Lookup("cards", card_rows, "id", "card_id", protect=("id",))],
                           "overlay")
    return out.select("id", "ingest_ts", "card_id", "user_id", "card_brand", "card_on_dark_web", "updated_at")


def miss_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.miss_defaults(t.card_txns, t.fraud_labels, t.cards, t.users)


def pack_record(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    latest = keys.latest_per_key(t.cards, "id", "updated_at")
    return latest.select("id", fusion.packed(latest).alias("card_info"))


def drop_keyless(spark: SparkSession, folder: str) -> DataFrame:
    return keys.drop_keyless(_t(spark, folder).cards, "user_id")


def lookup_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    return keys.latest_per_key(_t(spark, folder).cards, "id", "updated_at")


def collision_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Output columns of the suffix and qualify policies for the four-lookup enrichment."""
    t = _t(spark, folder)
    labels = fusion.file_labels(t.label_files, warn=False)
    lookups = fusion.wide_lookups(labels, t.cards, t.users, t.mcc_files)
    names = {"fact": "card_txns", "labels": "labels", "cards": "cards", "users": "users", "mcc": "codes"}
    rows = []
    for policy in ("suffix", "qualify"):
        for pos, (name, source, _) in enumerate(fusion.lk.output_columns(t.card_txns.columns, lookups, policy), 1):
            rows.append((policy, pos, name, names[source]))
    schema = "policy string, position int, name string, source string"
    # The rows describe the plan's columns, a list fixed by the schemas, not table data.
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- label and code files

def fraud_labels_scan(spark: SparkSession, folder: str) -> DataFrame:
    return json_files.fraud_labels_scan(_t(spark, folder).label_files)


def json_records_scan(spark: SparkSession, folder: str) -> DataFrame:
    return json_files.json_records_scan(_t(spark, folder).label_files)


def key_alias(spark: SparkSession, folder: str) -> DataFrame:
    return json_files.key_alias(_t(spark, folder).label_files)


def json_map_scan(spark: SparkSession, folder: str) -> DataFrame:
    return json_files.json_map_scan(_t(spark, folder).mcc_files)


def label_file_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Per-file report; unusable files are written, whole, with their reason to ``quarantine``.

    Without a path the quarantine goes to a fresh folder below the cluster's
    checkpoint folder.
    """
    report, bad = json_files.label_file_validation(_t(spark, folder).label_files)
    bad.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "quarantine-label-files"))
    return report


def key_align(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return fusion.current_codes(t.mcc_files, t.card_txns.schema["mcc"].dataType)


def lookup_key_typing(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return keys.lookup_key_typing(json_files.object_keys(t.mcc_files), t.card_txns.schema["mcc"].dataType)


def mcc_code_list_diff(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mcc_code_list_diff(_t(spark, folder).mcc_files)


# ---------------------------------------------------------------- quality

def txn_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return quality.txn_dedup_latest(_t(spark, folder).card_txns)


def txn_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return quality.txn_corrections(_t(spark, folder).card_txns)


def txn_amount_parse(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Parsed amounts per row; rows with an unreadable amount are written, whole, to ``quarantine``."""
    parsed, bad = quality.txn_amount_parse(_t(spark, folder).card_txns)
    bad.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "quarantine-txn-amount"))
    return parsed


def fraud_labels_clean(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.fraud_labels_clean(t.fraud_labels, t.card_txns)


def label_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.label_source_conflicts(t.fraud_labels, t.label_files, t.card_txns)


def card_owner_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.card_owner_mismatch(t.card_txns, t.cards)


def unmatched_card_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.unmatched_card_ids(t.card_txns, t.cards)


def unknown_mcc_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.unknown_mcc_codes(t.card_txns, t.mcc_files)


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.duplicate_lookup_keys(t.label_files, t.fraud_labels, t.cards, t.users)


def join_fanout_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.join_fanout_by_transaction(t.card_txns, t.label_files, t.cards, t.users, t.mcc_files)


def txn_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.txn_late_arrivals(_t(spark, folder).card_txns)


def card_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.card_history_scd2(_t(spark, folder).cards)


def holder_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.holder_history_scd2(_t(spark, folder).users)


def label_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.label_coverage_by_month(t.card_txns, t.fraud_labels, t.label_files)


# ---------------------------------------------------------------- analytics

def fraud_rate_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.fraud_rate_by_mcc(t.card_txns, t.fraud_labels, t.mcc_files)


def fraud_rate_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.fraud_rate_by_card_type(t.card_txns, t.fraud_labels, t.cards)


def fraud_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.fraud_rate_by_channel(t.card_txns, t.fraud_labels)


def monthly_spend_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_spend_by_user(_t(spark, folder).card_txns)


def top_merchants_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_merchants_by_volume(_t(spark, folder).card_txns)


def merchant_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.merchant_key_skew(_t(spark, folder).card_txns)


def spend_by_merchant_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_by_merchant_state(_t(spark, folder).card_txns)


def error_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.error_code_counts(t.card_txns, t.fraud_labels)


def card_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.card_activity_span(_t(spark, folder).card_txns)


def credit_limit_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.credit_limit_utilization(t.card_txns, t.cards)


def fraud_rate_by_credit_score_band(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.fraud_rate_by_credit_score_band(t.card_txns, t.fraud_labels, t.cards, t.users)


def dark_web_exposure(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.dark_web_exposure(t.card_txns, t.fraud_labels, t.cards)


def fraud_rate_by_merchant_city_online(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.fraud_rate_by_merchant_city_online(t.card_txns, t.fraud_labels)


def expired_card_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return analytics.expired_card_usage(t.card_txns, t.cards)


def approx_distinct_cards_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_per_key(_t(spark, folder).card_txns, "merchant_id", "card_id", "est_cards")


def approx_amount_quantiles_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    txns = quality.txn_dedup_latest(_t(spark, folder).card_txns, ["mcc", "amount"])
    amounts = (txns.select("mcc", analytics.amount_usd(F.col("amount")).alias("amt"))
               .where(F.col("mcc").isNotNull() & (F.col("amt") > 0)))
    return approx_quantiles_per_key(amounts, "mcc", "amt", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_heavy_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(_t(spark, folder).card_txns, "merchant_id", 0.01)


# ---------------------------------------------------------------- timelines

def refund_to_purchase_match(spark: SparkSession, folder: str) -> DataFrame:
    return activity.refund_to_purchase_match(_t(spark, folder).card_txns)


def card_velocity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.card_velocity_bursts(_t(spark, folder).card_txns)


def amount_outliers_per_card(spark: SparkSession, folder: str) -> DataFrame:
    return activity.amount_outliers_per_card(_t(spark, folder).card_txns)


def card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.card_sessions(_t(spark, folder).card_txns)


def running_net_per_card(spark: SparkSession, folder: str) -> DataFrame:
    return activity.running_net_per_card(_t(spark, folder).card_txns)


def merchant_daily_volume_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return activity.merchant_daily_volume_rolling(_t(spark, folder).card_txns)


# ---------------------------------------------------------------- the past

def fuse_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.fuse_point_in_time(t.card_txns, t.fraud_labels, t.cards, t.users)


def fuse_delta_export(spark: SparkSession, folder: str, since: datetime.datetime = PREVIOUS_EXPORT,
                      output: str | None = None) -> DataFrame:
    """Rows that are new or changed since an export, also written as a header CSV folder when there are any.

    Without ``output`` the folder is a fresh one below the cluster's checkpoint folder.
    """
    t = _t(spark, folder)
    delta = staged(history.fuse_delta_export(t.card_txns, t.fraud_labels, t.cards, t.users, since), "delta")
    if not delta.isEmpty():
        csv_sink(delta, output or scratch_path(spark, "delta-export"))
    return delta


def merchant_compromise_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.merchant_compromise_scan(t.card_txns, t.fraud_labels)


def fraud_history_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return history.fraud_history_features(t.card_txns, t.fraud_labels)


# ---------------------------------------------------------------- monitoring

def cloned_card_suspects(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.cloned_card_suspects(_t(spark, folder).card_txns)


def merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monitoring.merchant_directory(t.card_txns, t.mcc_files)


def fraud_losses_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monitoring.fraud_losses_monthly(t.card_txns, t.fraud_labels)


def alert_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monitoring.alert_scorecard(t.card_txns, t.cards, t.fraud_labels)


def feature_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.feature_drift_monthly(_t(spark, folder).card_txns)


def fraud_risk_network(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return monitoring.fraud_risk_network(t.card_txns, t.fraud_labels)


# ---------------------------------------------------------------- graph and models

def user_link_components(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return links.user_link_components(t.card_txns, t.cards)


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    report, _ = models.fraud_classifier(t.card_txns, t.fraud_labels, t.cards, t.users, t.mcc_files,
                                        model_path=scratch_path(spark, "fraud-model"))
    return report


def fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return models.fraud_scores(t.card_txns, t.fraud_labels, t.cards, t.users, t.mcc_files)


def spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.spend_segments(_t(spark, folder).card_txns)
