"""Per-card and per-merchant timelines: refunds, bursts, outliers, sessions, running totals.

Ordered work uses :mod:`cardfuse.operators.timeline`, which partitions by
(key, day) so that a hot card or merchant is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardfuse.functions.money import SUM_TYPE, amount_usd, sum_usd
from cardfuse.operators.timeline import carry_last, running_total, sessionize, trailing_count
from cardfuse.plans.quality import txn_dedup_latest

# A refund reverses a purchase made at most this many days earlier.
REFUND_WINDOW_DAYS = 90
# A burst is this many uses of one card within BURST_SECONDS.
BURST_MIN_TXNS = 3
BURST_SECONDS = 600
# Outliers: at least this many purchases on the card and a z-score above the threshold.
OUTLIER_MIN_PURCHASES = 10
OUTLIER_Z = 3.0
# A new session starts after more than this many seconds without use.
SESSION_GAP_SECONDS = 30 * 60
# Trailing window of the merchant volume, in days including the day itself.
ROLLING_DAYS = 7

_MICROS_PER_DAY = 86_400_000_000


def _card_rows(card_txns: DataFrame, columns: list[str]) -> DataFrame:
    return txn_dedup_latest(card_txns, columns).where(F.col("card_id").isNotNull())


def refund_to_purchase_match(card_txns: DataFrame) -> DataFrame:
    """Each refund with the latest earlier purchase of the same card, merchant and absolute amount.

    An as-of join: refunds and purchases share one timeline per (card,
    merchant, amount), refunds ordered before purchases of the same instant,
    and each refund takes the last purchase before it. No pairs are formed.
    """
    txns = (txn_dedup_latest(card_txns, ["card_id", "merchant_id", "txn_ts", "amount"])
            .select("id", "card_id", "merchant_id", "txn_ts", amount_usd(F.col("amount")).alias("amt"))
            .where(F.col("amt").isNotNull() & (F.col("amt") != 0)))
    is_refund = F.col("amt") < 0
    timeline = txns.select(
        "id", "card_id", "merchant_id", "txn_ts",
        F.abs("amt").alias("abs_amt"),
        is_refund.alias("is_refund"),
        F.when(is_refund, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
    )
    purchase = F.when(~F.col("is_refund"), F.struct(F.col("txn_ts").alias("ts"), F.col("id").alias("pid")))
    keyed = timeline.where(F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull())
    matched = carry_last(keyed, ["card_id", "merchant_id", "abs_amt"], ["txn_ts", "kind", "id"], purchase, "last_p")
    gap = F.timestamp_diff("MICROSECOND", F.col("last_p.ts"), F.col("txn_ts"))
    within = F.col("last_p").isNotNull() & (gap > 0) & (gap <= REFUND_WINDOW_DAYS * _MICROS_PER_DAY)
    refunds = matched.where("is_refund").select(
        F.col("id").alias("refund_id"),
        F.when(within, F.col("last_p.pid")).alias("purchase_id"),
        "card_id", "merchant_id",
        F.col("abs_amt").alias("refund_usd"),
        F.when(within, gap / _MICROS_PER_DAY).alias("days_between"),
    )
    orphan = (timeline.where(F.col("is_refund") & (F.col("card_id").isNull() | F.col("merchant_id").isNull()))
              .select(F.col("id").alias("refund_id"), F.lit(None).cast("bigint").alias("purchase_id"),
                      "card_id", "merchant_id", F.col("abs_amt").alias("refund_usd"),
                      F.lit(None).cast("double").alias("days_between")))
    return refunds.unionByName(orphan)


def card_velocity_bursts(card_txns: DataFrame) -> DataFrame:
    """Transactions that complete three or more uses of one card within ten minutes."""
    txns = _card_rows(card_txns, ["card_id", "txn_ts"]).select("id", "card_id", "txn_ts")
    counted = trailing_count(txns, "card_id", "txn_ts", BURST_SECONDS, "txns_10min")
    return counted.where(F.col("txns_10min") >= BURST_MIN_TXNS).select("id", "card_id", "txn_ts", "txns_10min")


def amount_outliers_per_card(card_txns: DataFrame) -> DataFrame:
    """Purchases more than three population standard deviations above the card's mean."""
    txns = (_card_rows(card_txns, ["card_id", "amount"])
            .select("id", "card_id", amount_usd(F.col("amount")).alias("amount_usd"))
            .where(F.col("amount_usd") > 0))
    amt = F.col("amount_usd").cast("double")
    stats = (txns.groupBy("card_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(amt).alias("card_mean"), F.stddev_pop(amt).alias("card_std"))
             .where((F.col("n") >= OUTLIER_MIN_PURCHASES) & (F.col("card_std") > 0)))
    z = (amt - F.col("card_mean")) / F.col("card_std")
    return (txns.join(stats, "card_id").withColumn("z", z).where(F.col("z") > OUTLIER_Z)
            .select("id", "card_id", "amount_usd", "card_mean", "card_std", "z"))


def card_sessions(card_txns: DataFrame) -> DataFrame:
    """Sessions of each card separated by more than thirty minutes without use."""
    txns = (_card_rows(card_txns, ["card_id", "txn_ts", "amount"])
            .select("id", "card_id", "txn_ts", amount_usd(F.col("amount")).alias("amt")))
    sessions = sessionize(txns, "card_id", ["txn_ts", "id"], SESSION_GAP_SECONDS, "session_start")
    return (sessions.groupBy("card_id", "session_start")
            .agg(F.max("txn_ts").alias("session_end"), F.count(F.lit(1)).alias("txn_count"),
                 sum_usd(F.col("amt")).alias("net_usd")))


def running_net_per_card(card_txns: DataFrame) -> DataFrame:
    """Running net amount of each card in time order (then id); unreadable amounts add 0."""
    txns = (_card_rows(card_txns, ["card_id", "txn_ts", "amount"])
            .select("id", "card_id", "txn_ts", F.coalesce(amount_usd(F.col("amount")), F.lit(0)).alias("amt")))
    out = running_total(txns, "card_id", ["txn_ts", "id"], F.col("amt").cast(SUM_TYPE), "running_net_usd")
    return out.select("id", "card_id", "txn_ts", F.col("running_net_usd").cast(SUM_TYPE).alias("running_net_usd"))


def merchant_daily_volume_rolling(card_txns: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily transactions per merchant with the total of that day and the six before it.

    Rows are first reduced to one per (merchant, day); the trailing window then
    runs over at most one row per day of a merchant.
    """
    daily = (txn_dedup_latest(card_txns, ["merchant_id", "txn_ts"])
             .groupBy("merchant_id", F.to_date("txn_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("txn_count")))
    w = Window.partitionBy("merchant_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_7d_count", F.sum("txn_count").over(w).cast("bigint"))
