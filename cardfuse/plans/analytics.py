"""Reporting jobs over the de-duplicated transaction feed.

All of them work on one row per transaction id (its latest version), with
amounts parsed from money text and fraud flags from the latest CSV decision.
Group-bys aggregate partially on the map side, so a hot merchant or card
costs one partial row per task before the shuffle; lookups are reduced to one
row per key before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardfuse.functions.money import amount_usd, sum_usd, whole_dollars
from cardfuse.operators.keys import latest_per_key
from cardfuse.plans.fusion import current_codes
from cardfuse.plans.quality import label_flags, txn_dedup_latest

# Width of a credit-score band.
CREDIT_SCORE_BAND = 50
# Number of merchants in the purchase-volume ranking.
TOP_MERCHANTS = 100
# Share of stored rows from which a merchant counts as a hot key.
HOT_KEY_SHARE = 0.01


def labelled_txns(card_txns: DataFrame, fraud_labels: DataFrame, columns: list[str]) -> DataFrame:
    """Latest transaction versions that carry a non-NULL fraud flag, with ``is_fraud``."""
    txns = txn_dedup_latest(card_txns, columns).select("id", *columns)
    return txns.join(label_flags(fraud_labels).withColumnRenamed("transaction_id", "id"), "id")


def _rates(df: DataFrame, keys: list) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("is_fraud")).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("labelled")))


def latest_cards(cards: DataFrame, columns: list[str]) -> DataFrame:
    """One row per card id (latest version) with the given columns, keyed ``card_id``."""
    return (latest_per_key(cards.select("id", "updated_at", *columns), "id", "updated_at")
            .select(F.col("id").alias("card_id"), *columns))


def fraud_rate_by_mcc(card_txns: DataFrame, fraud_labels: DataFrame, mcc_files: DataFrame) -> DataFrame:
    """Fraud rate of labelled transactions per category code, with its current description."""
    rates = _rates(labelled_txns(card_txns, fraud_labels, ["mcc"]).where(F.col("mcc").isNotNull()), ["mcc"])
    codes = latest_per_key(current_codes(mcc_files), "mcc", "mcc_description")
    return (rates.join(codes, "mcc", "left")
            .select("mcc", "mcc_description", "labelled", "frauds", "fraud_rate"))


def fraud_rate_by_card_type(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame) -> DataFrame:
    """Fraud rate per card brand and normalised card type, over transactions with a known card."""
    txns = labelled_txns(card_txns, fraud_labels, ["card_id"])
    card_rows = latest_cards(cards, ["card_brand", "card_type"])
    joined = txns.join(card_rows, "card_id").withColumn("card_type", F.lower(F.trim("card_type")))
    return _rates(joined, ["card_brand", "card_type"])


def fraud_rate_by_channel(card_txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Fraud rate per entry channel and hour of day."""
    txns = labelled_txns(card_txns, fraud_labels, ["use_chip", "txn_ts"])
    return _rates(txns.withColumn("hour", F.hour("txn_ts")), ["use_chip", "hour"])


def _amounts(card_txns: DataFrame, columns: list[str]) -> DataFrame:
    return txn_dedup_latest(card_txns, [*columns, "amount"]).select(*columns, amount_usd(F.col("amount")).alias("amt"))


def monthly_spend_by_user(card_txns: DataFrame) -> DataFrame:
    """Monthly purchases, refunds and net spend per recorded card holder."""
    txns = _amounts(card_txns, ["user_id", "txn_ts"]).withColumn("month", F.trunc(F.to_date("txn_ts"), "month"))
    return (txns.groupBy("user_id", "month")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 sum_usd(F.when(F.col("amt") > 0, F.col("amt"))).alias("purchase_usd"),
                 sum_usd(F.when(F.col("amt") < 0, -F.col("amt"))).alias("refund_usd"),
                 sum_usd(F.col("amt")).alias("net_usd")))


def top_merchants_by_volume(card_txns: DataFrame, top: int = TOP_MERCHANTS) -> DataFrame:
    """The merchants with the largest purchase volume, ranked; ties go to the smaller id.

    The ranking is a global top-k: Spark keeps ``top`` rows per task and merges
    them (TakeOrderedAndProject), so no task sees all merchants.
    """
    per = (_amounts(card_txns, ["merchant_id"]).groupBy("merchant_id")
           .agg(sum_usd(F.when(F.col("amt") > 0, F.col("amt"))).alias("purchase_usd"),
                F.count(F.lit(1)).alias("txn_count")))
    ranked = per.orderBy(F.col("purchase_usd").desc(), F.col("merchant_id").asc()).limit(top)
    # The window numbers the at most ``top`` rows that are left.
    w = Window.orderBy(F.col("purchase_usd").desc(), F.col("merchant_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_id", "purchase_usd", "txn_count")


def merchant_key_skew(card_txns: DataFrame, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Merchants holding at least ``min_share`` of the stored rows (every row and repeat counted)."""
    per = card_txns.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("rows"))
    total = card_txns.agg(F.count(F.lit(1))).scalar()
    return (per.select("merchant_id", "rows", (F.col("rows") / total).alias("share"))
            .where(F.col("share") >= min_share))


def spend_by_merchant_state(card_txns: DataFrame) -> DataFrame:
    """Yearly transaction count and net amount per merchant state or country (NULL for online)."""
    txns = _amounts(card_txns, ["merchant_state", "txn_ts"]).withColumn("year", F.year("txn_ts"))
    return (txns.groupBy("merchant_state", "year")
            .agg(F.count(F.lit(1)).alias("txn_count"), sum_usd(F.col("amt")).alias("net_usd")))


def error_code_counts(card_txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Transactions per reported processing error, with the labelled and fraudulent among them."""
    txns = txn_dedup_latest(card_txns, ["errors"]).select("id", "errors").where(F.col("errors").isNotNull())
    parts = F.array_distinct(F.filter(F.transform(F.split("errors", ","), lambda p: F.trim(p)),
                                      lambda p: p != ""))
    flags = label_flags(fraud_labels).withColumnRenamed("transaction_id", "id")
    exploded = (txns.join(flags, "id", "left")
                .select(F.explode(parts).alias("error"), "is_fraud"))
    return (exploded.groupBy("error")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count("is_fraud").alias("labelled"),
                 F.count_if(F.col("is_fraud")).alias("frauds")))


def card_activity_span(card_txns: DataFrame) -> DataFrame:
    """First and last use, transaction count and distinct merchants per card."""
    return (txn_dedup_latest(card_txns, ["card_id", "txn_ts", "merchant_id"])
            .where(F.col("card_id").isNotNull()).groupBy("card_id")
            .agg(F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.count_distinct("merchant_id").alias("distinct_merchants")))


def credit_limit_utilization(card_txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Monthly net spend per card as a fraction of the card's credit limit."""
    txns = (_amounts(card_txns, ["card_id", "txn_ts"]).where(F.col("card_id").isNotNull())
            .withColumn("month", F.trunc(F.to_date("txn_ts"), "month")))
    per = txns.groupBy("card_id", "month").agg(sum_usd(F.col("amt")).alias("net_usd"))
    limits = latest_cards(cards, ["credit_limit"]).select("card_id", whole_dollars(F.col("credit_limit")).alias("credit_limit"))
    util = F.when(F.col("credit_limit") != 0, F.col("net_usd").cast("double") / F.col("credit_limit"))
    return (per.join(limits, "card_id")
            .select("card_id", "month", "net_usd", "credit_limit", util.alias("utilization")))


def fraud_rate_by_credit_score_band(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame,
                                    users: DataFrame) -> DataFrame:
    """Fraud rate per credit-score band of the holder reached through the card's latest version."""
    txns = labelled_txns(card_txns, fraud_labels, ["card_id"])
    holders = latest_per_key(users.select("id", "credit_score", "updated_at"), "id", "updated_at").select(
        F.col("id").alias("user_id"), "credit_score")
    card_holder = latest_cards(cards, ["user_id"]).join(holders, "user_id")
    band = (F.floor(F.col("credit_score") / CREDIT_SCORE_BAND) * CREDIT_SCORE_BAND).cast("int")
    joined = txns.join(card_holder, "card_id").withColumn("band_low", band)
    return _rates(joined, ["band_low"])


def dark_web_exposure(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame) -> DataFrame:
    """Fraud rate on cards flagged as exposed on the dark web versus the others."""
    txns = labelled_txns(card_txns, fraud_labels, ["card_id"])
    joined = txns.join(latest_cards(cards, ["card_on_dark_web"]), "card_id")
    return (joined.groupBy("card_on_dark_web")
            .agg(F.count_distinct("card_id").alias("cards"), F.count(F.lit(1)).alias("labelled"),
                 F.count_if(F.col("is_fraud")).alias("frauds"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("labelled")))


def month_after_expiry(expires: Column) -> Column:
    """Midnight starting the month after an ``MM/YYYY`` expiry; NULL for any other form."""
    valid = expires.rlike(r"^(0[1-9]|1[0-2])/[0-9]{4}$")
    first = F.make_date(F.substring(expires, 4, 4).try_cast("int"), F.substring(expires, 1, 2).try_cast("int"),
                        F.lit(1))
    return F.when(valid, F.add_months(first, 1).cast("timestamp_ntz"))


def expired_card_usage(card_txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions made after the end of the card's expiry month (``MM/YYYY``)."""
    card_rows = latest_cards(cards, ["expires"])
    after_month = F.col("txn_ts") >= month_after_expiry(F.col("expires"))
    txns = txn_dedup_latest(card_txns, ["card_id", "txn_ts"]).select("id", "card_id", "txn_ts")
    return (txns.join(card_rows, "card_id").where(after_month)
            .select("id", "card_id", "txn_ts", "expires"))


def fraud_rate_by_merchant_city_online(card_txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Fraud rate of labelled transactions per merchant city, split into online and in-person use.

    ``online`` is true for the ``Online`` entry channel; ``txn_count`` counts
    all of the city's transactions in that split, labelled or not.
    """
    txns = txn_dedup_latest(card_txns, ["merchant_city", "use_chip"]).select(
        "id", "merchant_city", (F.col("use_chip") == "Online").alias("online"))
    flags = label_flags(fraud_labels).withColumnRenamed("transaction_id", "id")
    return (txns.join(flags, "id", "left").groupBy("merchant_city", "online")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.count("is_fraud").alias("labelled"),
                 F.count_if(F.col("is_fraud")).alias("frauds"))
            .where(F.col("labelled") > 0)
            .withColumn("fraud_rate", F.col("frauds") / F.col("labelled")))
