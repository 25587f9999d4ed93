"""Fraud monitoring: cloned cards, losses, how detectors compare, model drift, and risk by association.

Also the directory of merchants, which no delivery contains. All jobs work on
the latest version of each transaction.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardfuse.functions.money import SUM_TYPE, amount_usd, sum_usd
from cardfuse.operators.keys import latest_per_key
from cardfuse.operators.timeline import previous_within
from cardfuse.plans.activity import amount_outliers_per_card, card_velocity_bursts, refund_to_purchase_match
from cardfuse.plans.analytics import expired_card_usage, labelled_txns
from cardfuse.plans.fusion import current_codes
from cardfuse.plans.quality import card_owner_mismatch, label_flags, txn_dedup_latest
from cardfuse.session import staged

# A card cannot be used in person in two states within this many seconds.
TRAVEL_SECONDS = 3600
# Transactions before this day are the training period of the fraud model.
TRAINING_ENDS = datetime.date(2018, 1, 1)
# Relative error up to which risks are computed.
RISK_ERROR = 0.0005


def cloned_card_suspects(card_txns: DataFrame) -> DataFrame:
    """Uses in person in another state or country than the card's use in person just before, within an hour.

    Refunds need no card and are left out; an unreadable amount is no refund.
    """
    amount = amount_usd(F.col("amount"))
    uses = (txn_dedup_latest(card_txns, ["card_id", "txn_ts", "merchant_state", "use_chip", "amount"])
            .where(F.col("card_id").isNotNull() & F.col("merchant_state").isNotNull() & (F.col("use_chip") != "Online")
                   & F.coalesce(amount >= 0, F.lit(True)))
            .select("id", "card_id", "txn_ts", "merchant_state"))
    paired = previous_within(uses, "card_id", ["txn_ts", "id"], TRAVEL_SECONDS, ["id", "txn_ts", "merchant_state"], "previous")
    return (paired.where(F.col("previous.merchant_state") != F.col("merchant_state"))
            .select("id", "card_id", "txn_ts", "merchant_state", F.col("previous.id").alias("previous_id"),
                    F.col("previous.txn_ts").alias("previous_ts"), F.col("previous.merchant_state").alias("previous_state")))


def merchant_directory(card_txns: DataFrame, mcc_files: DataFrame) -> DataFrame:
    """One row per merchant: its most frequent name, place and category code, and its activity.

    City, state and zip are chosen together. Of equally frequent values the one used last wins. Equal
    descriptions are counted before anything is grouped by merchant, so a merchant with a large part of
    all transactions costs its task one row per distinct description.
    """
    place = ["merchant_city", "merchant_state", "zip"]
    described = ["merchant_name", *place, "mcc"]
    use = F.struct("txn_ts", "id")
    counted = (txn_dedup_latest(card_txns, ["merchant_id", "txn_ts", *described])
               .groupBy("merchant_id", *described)
               .agg(F.count(F.lit(1)).alias("n"), F.max(use).alias("last"), F.min("txn_ts").alias("first_ts")))

    def only(kind: str, columns: list[str]) -> Column:
        return F.struct(F.lit(kind).alias("kind"), *(
            (F.col(c) if c in columns else F.lit(None).cast(counted.schema[c].dataType)).alias(c) for c in described))

    values = (counted.select("merchant_id", "n", "last", "first_ts", F.explode(F.array(
                  only("name", ["merchant_name"]), only("place", place), only("code", ["mcc"]))).alias("v"))
              .groupBy("merchant_id", "v")
              .agg(F.sum("n").alias("n"), F.max("last").alias("last"), F.min("first_ts").alias("first_ts")))

    def usual(value: Column, kind: str, where: Column = F.lit(True)) -> Column:
        return F.max_by(value, F.when((F.col("v.kind") == kind) & where, F.struct("n", "last")))

    merchants = values.groupBy("merchant_id").agg(
        usual(F.col("v.merchant_name"), "name").alias("merchant_name"),
        usual(F.struct(*(F.col(f"v.{c}").alias(c) for c in place)), "place").alias("place"),
        usual(F.col("v.mcc"), "code", F.col("v.mcc").isNotNull()).alias("mcc"),
        F.min("first_ts").alias("first_ts"), F.max("last.txn_ts").alias("last_ts"),
        F.sum(F.when(F.col("v.kind") == "name", F.col("n"))).alias("txn_count"))
    codes = latest_per_key(current_codes(mcc_files), "mcc", "mcc_description")
    return merchants.join(codes, "mcc", "left").select(
        "merchant_id", "merchant_name", "place.*", "mcc", "mcc_description", "first_ts", "last_ts", "txn_count")


def fraud_losses_monthly(card_txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Spending, fraud, refunded fraud and net loss per month and channel of the labelled purchases.

    A purchase counts as recovered once, in its own month, however many refunds name it.
    """
    purchases = (labelled_txns(card_txns, fraud_labels, ["txn_ts", "use_chip", "amount"])
                 .withColumn("usd", amount_usd(F.col("amount"))).where("usd > 0"))
    refunded = (refund_to_purchase_match(card_txns).select(F.col("purchase_id").alias("id"))
                .where("id IS NOT NULL").distinct().withColumn("refunded", F.lit(True)))
    fraud = F.when(F.col("is_fraud"), F.col("usd"))
    return (purchases.join(refunded, "id", "left")
            .groupBy(F.trunc(F.to_date("txn_ts"), "month").alias("month"), "use_chip")
            .agg(sum_usd(F.col("usd")).alias("purchase_usd"), sum_usd(fraud).alias("fraud_usd"),
                 sum_usd(F.when(F.col("refunded"), fraud)).alias("recovered_usd"))
            .withColumn("net_loss_usd", (F.col("fraud_usd") - F.col("recovered_usd")).cast(SUM_TYPE))
            .withColumn("loss_rate", F.col("net_loss_usd").cast("double") / F.col("purchase_usd").cast("double")))


def alert_scorecard(card_txns: DataFrame, cards: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Per fraud detector, and for all together (``any``): alerts, hits, precision, recall and money found.

    ``frauds_only_here`` counts frauds that one detector alone alerts. Every detector has a row, also
    without alerts.
    """
    detectors = {
        "card_velocity_bursts": card_velocity_bursts(card_txns),
        "amount_outliers_per_card": amount_outliers_per_card(card_txns),
        "expired_card_usage": expired_card_usage(card_txns, cards),
        "card_owner_mismatch": card_owner_mismatch(card_txns, cards),
        "cloned_card_suspects": cloned_card_suspects(card_txns),
    }
    alerts = None
    for name, found in detectors.items():
        ids = found.select("id", F.lit(name).alias("detector"))
        alerts = ids if alerts is None else alerts.unionByName(ids)
    alerts = alerts.groupBy("id").agg(F.collect_set("detector").alias("detectors"))
    txns = (txn_dedup_latest(card_txns, ["amount"]).select("id", amount_usd(F.col("amount")).alias("usd"))
            .join(label_flags(fraud_labels).withColumnRenamed("transaction_id", "id"), "id", "left")
            .join(alerts, "id", "left"))

    def counts(name: str) -> Column:
        alerted = F.col("detectors").isNotNull() if name == "any" else F.array_contains("detectors", name)
        fraud = alerted & F.col("is_fraud")
        return F.struct(
            F.lit(name).alias("detector"), F.count_if(alerted).alias("alerts"),
            F.count_if(alerted & F.col("is_fraud").isNotNull()).alias("labelled"), F.count_if(fraud).alias("frauds"),
            F.count_if(fraud & (F.size("detectors") == 1)).alias("frauds_only_here"),
            sum_usd(F.when(fraud & (F.col("usd") > 0), F.col("usd"))).alias("fraud_usd"))

    # One pass, and one row of counts, which an empty feed has as well.
    report = txns.agg(F.array(*(counts(name) for name in [*detectors, "any"])).alias("rows"),
                      F.count_if("is_fraud").alias("all_frauds"))
    return report.select("all_frauds", F.inline("rows")).select(
        "detector", "alerts", "labelled", "frauds",
        F.try_divide("frauds", "labelled").alias("precision"), F.try_divide("frauds", "all_frauds").alias("recall"),
        "frauds_only_here", "fraud_usd")


def training_deciles(amounts: DataFrame) -> list:
    """The nine deciles of the column ``usd``: the i-th is the least value with i tenths of all at or below it.

    Exact. Values are counted first and ranked within ranges of a hundred dollars, whose totals are few.
    """
    counted = amounts.where("usd IS NOT NULL").groupBy("usd").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.col("usd") / 100))
    below = counted.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    reached = F.col("below") + F.sum("n").over(Window.partitionBy("range").orderBy("usd"))
    ranked = counted.join(below, "range").select("usd", "total", reached.alias("reached"))
    row = ranked.agg(*(F.min(F.when(F.col("reached") * 10 >= F.col("total") * i, F.col("usd"))).alias(f"d{i}") for i in range(1, 10))).first()
    return [d for d in row if d is not None]


def feature_drift_monthly(card_txns: DataFrame, training_ends: datetime.date = TRAINING_ENDS) -> DataFrame:
    """Population stability index of each model input per month after the training period.

    NULL is a value like any other. Shares are smoothed by half a row per value that occurs in the month
    or in training. Without training rows there is nothing to compare with, and no output.
    """
    month = F.trunc(F.to_date("txn_ts"), "month")
    stored = ["use_chip", "merchant_state", "mcc", "errors"]
    txns = txn_dedup_latest(card_txns, ["txn_ts", "amount", *stored]).select(
        *stored, F.hour("txn_ts").alias("hour"), amount_usd(F.col("amount")).alias("usd"),
        F.when(F.to_date("txn_ts") >= F.lit(training_ends), month).alias("month"))
    deciles = training_deciles(txns.where("month IS NULL"))
    band = sum(((F.col("usd") > F.lit(d)).cast("int") for d in deciles), F.when(F.col("usd").isNotNull(), 0))
    features = {**{c: F.col(c) for c in [*stored, "hour"]}, "amount_band": band}
    counts = staged(
        txns.select("month", F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value"))
                                                 for name, value in features.items()))).alias("f"))
        .groupBy("month", "f").agg(F.count(F.lit(1)).alias("n")).select("month", "f.feature", "f.value", "n"), "feature-counts")
    # From here on the rows are distinct values and months, not transactions.
    training = counts.where("month IS NULL").groupBy("feature").agg(F.sum("n").alias("training_count"))
    months = (counts.where("month IS NOT NULL").groupBy("month", "feature").agg(F.sum("n").alias("txn_count")).join(training, "feature"))
    values = counts.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).alias("trained"),
        F.map_from_entries(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "n")))).alias("by_month"))
    compared = (months.join(values, "feature")
                .withColumn("n", F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)))
                .where("n > 0 OR trained > 0")
                .withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("month", "feature"))))
    now = (F.col("n") + 0.5) / (F.col("txn_count") + 0.5 * F.col("k"))
    then = (F.col("trained") + 0.5) / (F.col("training_count") + 0.5 * F.col("k"))
    return compared.groupBy("month", "feature", "txn_count").agg(F.sum((now - then) * F.ln(now / then)).alias("psi"))


def fraud_risk_network(card_txns: DataFrame, fraud_labels: DataFrame, error: float = RISK_ERROR) -> DataFrame:
    """Risk of every card and merchant: half its own fraud rate, half the mean risk of those it dealt with.

    Each sweep passes risks from cards to merchants and back, over one row per pair that dealt with each
    other, and leaves at most a quarter of the error. Sweeps end when the relative error is below ``error``
    for certain: a third of the last change bounds what is missing.
    """
    txns = (txn_dedup_latest(card_txns, ["card_id", "merchant_id"]).where("card_id IS NOT NULL AND merchant_id IS NOT NULL")
            .join(label_flags(fraud_labels).withColumnRenamed("transaction_id", "id"), "id", "left"))
    pairs = staged(txns.groupBy("card_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("is_fraud").alias("labelled"), F.count_if("is_fraud").alias("frauds")), "risk-pairs")
    overall = pairs.agg(F.try_divide(F.sum("frauds"), F.sum("labelled"))).first()[0] or 0.0

    def nodes(key: str) -> DataFrame:
        rate = F.coalesce(F.try_divide(F.sum("frauds"), F.sum("labelled")), F.lit(overall))
        return staged(pairs.groupBy(key).agg(F.sum("n").alias("txn_count"), rate.alias("own_rate")), f"risk-{key}")

    def passed(risks: DataFrame, source: str, to: DataFrame, key: str) -> DataFrame:
        """The nodes ``to`` with risks that follow from those of the other side."""
        met = (pairs.select("card_id", "merchant_id", "n").join(risks.select(source, "risk"), source)
               .groupBy(key).agg((F.sum(F.col("n") * F.col("risk")) / F.sum("n")).alias("met")))
        return to.join(met, key).select(key, "txn_count", "own_rate", (F.col("own_rate") / 2 + F.col("met") / 2).alias("risk"))

    cards, merchants = nodes("card_id"), nodes("merchant_id")
    risks = cards.withColumn("risk", F.col("own_rate"))
    while True:
        swept = passed(passed(risks, "card_id", merchants, "merchant_id"), "merchant_id", cards, "card_id")
        risks = staged(swept.join(risks.select("card_id", F.col("risk").alias("before")), "card_id"), "risks")
        # Risk reaches a card after some sweeps or never; once none is newly reached, none will be.
        end = risks.agg(F.max(F.abs(F.col("risk") - F.col("before"))).alias("change"), F.min(F.when(F.col("risk") > 0, F.col("risk"))).alias("least"),
                        F.count_if((F.col("risk") > 0) & (F.col("before") == 0)).alias("reached")).first()
        if not end.least or (end.reached == 0 and end.change / 3 <= error * end.least):
            break

    def rows(kind: str, key: str, of: DataFrame) -> DataFrame:
        return of.select(F.lit(kind).alias("node_type"), F.col(key).alias("node_id"), "txn_count", "own_rate", "risk")

    return rows("card", "card_id", risks).unionByName(rows("merchant", "merchant_id", passed(risks, "card_id", merchants, "merchant_id")))
