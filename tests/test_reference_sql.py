"""Every job with reference SQL returns the same rows as that SQL, on the sample and the odd tables."""

from __future__ import annotations

import os

import pytest

from cardfuse import reports
from cardfuse.plans import activity_sql, analytics_sql, history_sql, monitoring_sql, quality_sql
from tests.conftest import duck
from tests.rows import assert_same_rows

CASES = {
    "fuse_packed": quality_sql.FUSE_PACKED_SQL,
    "miss_defaults": quality_sql.MISS_DEFAULTS_SQL,
    "pack_record": quality_sql.PACK_RECORD_SQL,
    "join_cards": quality_sql.JOIN_CARDS_SQL,
    "join_users": quality_sql.JOIN_USERS_SQL,
    "overlay_columns": quality_sql.OVERLAY_COLUMNS_SQL,
    "drop_keyless": quality_sql.DROP_KEYLESS_SQL,
    "lookup_last_wins": quality_sql.LOOKUP_LAST_WINS_SQL,
    "txn_dedup_latest": quality_sql.TXN_DEDUP_LATEST_SQL,
    "txn_corrections": quality_sql.TXN_CORRECTIONS_SQL,
    "txn_amount_parse": quality_sql.TXN_AMOUNT_PARSE_SQL,
    "fraud_labels_clean": quality_sql.FRAUD_LABELS_CLEAN_SQL,
    "card_owner_mismatch": quality_sql.CARD_OWNER_MISMATCH_SQL,
    "unmatched_card_ids": quality_sql.UNMATCHED_CARD_IDS_SQL,
    "txn_late_arrivals": quality_sql.TXN_LATE_ARRIVALS_SQL,
    "card_history_scd2": quality_sql.CARD_HISTORY_SCD2_SQL,
    "holder_history_scd2": quality_sql.HOLDER_HISTORY_SCD2_SQL,
    "fraud_rate_by_card_type": analytics_sql.FRAUD_RATE_BY_CARD_TYPE_SQL,
    "fraud_rate_by_channel": analytics_sql.FRAUD_RATE_BY_CHANNEL_SQL,
    "monthly_spend_by_user": analytics_sql.MONTHLY_SPEND_BY_USER_SQL,
    "top_merchants_by_volume": analytics_sql.TOP_MERCHANTS_BY_VOLUME_SQL,
    "merchant_key_skew": analytics_sql.MERCHANT_KEY_SKEW_SQL,
    "spend_by_merchant_state": analytics_sql.SPEND_BY_MERCHANT_STATE_SQL,
    "error_code_counts": analytics_sql.ERROR_CODE_COUNTS_SQL,
    "card_activity_span": analytics_sql.CARD_ACTIVITY_SPAN_SQL,
    "credit_limit_utilization": analytics_sql.CREDIT_LIMIT_UTILIZATION_SQL,
    "fraud_rate_by_credit_score_band": analytics_sql.FRAUD_RATE_BY_CREDIT_SCORE_BAND_SQL,
    "dark_web_exposure": analytics_sql.DARK_WEB_EXPOSURE_SQL,
    "expired_card_usage": analytics_sql.EXPIRED_CARD_USAGE_SQL,
    "fraud_rate_by_merchant_city_online": analytics_sql.FRAUD_RATE_BY_MERCHANT_CITY_ONLINE_SQL,
    "card_velocity_bursts": activity_sql.CARD_VELOCITY_BURSTS_SQL,
    "running_net_per_card": activity_sql.RUNNING_NET_PER_CARD_SQL,
    "card_sessions": activity_sql.CARD_SESSIONS_SQL,
    "merchant_daily_volume_rolling": activity_sql.MERCHANT_DAILY_VOLUME_ROLLING_SQL,
    "amount_outliers_per_card": activity_sql.AMOUNT_OUTLIERS_PER_CARD_SQL,
    "refund_to_purchase_match": activity_sql.REFUND_TO_PURCHASE_MATCH_SQL,
    "fuse_point_in_time": history_sql.FUSE_POINT_IN_TIME_SQL,
    "fuse_delta_export": history_sql.FUSE_DELTA_EXPORT_SQL,
    "merchant_compromise_scan": history_sql.MERCHANT_COMPROMISE_SCAN_SQL,
    "fraud_history_features": history_sql.FRAUD_HISTORY_FEATURES_SQL,
    "cloned_card_suspects": monitoring_sql.CLONED_CARD_SUSPECTS_SQL,
    "fraud_losses_monthly": monitoring_sql.FRAUD_LOSSES_MONTHLY_SQL,
    "alert_scorecard": monitoring_sql.ALERT_SCORECARD_SQL,
    "feature_drift_monthly": monitoring_sql.FEATURE_DRIFT_MONTHLY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    if not os.path.exists(f"{path}/card_txns.parquet"):
        pytest.skip(f"no {folder} tables")
    df = getattr(reports, name)(spark, path)
    rel = duck(path).sql(CASES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall(), name)
