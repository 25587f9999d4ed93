"""Jobs that look at the data as it was at some moment: past versions, changes since an export, behaviour so far.

A fraud model may only learn from what was known when a transaction happened.
These jobs therefore join the versions valid at that time and count only
earlier events.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardfuse.functions.labels import fraud_flag
from cardfuse.functions.money import SUM_TYPE, amount_usd
from cardfuse.operators.keys import latest_per_key
from cardfuse.operators.timeline import MICROS_PER_SECOND, micros, totals_before
from cardfuse.plans.quality import label_flags, txn_dedup_latest
from cardfuse.session import staged

DAY = 86_400 * MICROS_PER_SECOND
SPEND_DAYS = 30


def _rows_as_struct(dim: DataFrame, name: str, key: str) -> list[Column]:
    """The dimension's key, version time and its other columns in one struct."""
    return [F.col("id").alias(key), F.col("updated_at").alias(f"{name}_from"),
            F.struct(*(c for c in dim.columns if c != "id")).alias(name)]


def _versions(dim: DataFrame, name: str, key: str) -> DataFrame:
    """Versions of a card or holder with the time the next one replaces them; an id has few."""
    order = Window.partitionBy(key).orderBy(f"{name}_from")
    return (dim.where("id IS NOT NULL").dropDuplicates(["id", "updated_at"]).select(_rows_as_struct(dim, name, key))
            .withColumn(f"{name}_until", F.lead(f"{name}_from").over(order)))


def _enriched_columns(card_txns: DataFrame, cards: DataFrame, users: DataFrame) -> list[Column]:
    """Transaction, flag, card and holder columns; a name already taken gets ``_right``."""
    out = [F.col(c) for c in card_txns.columns] + [F.col("is_fraud")]
    taken = set(card_txns.columns)
    for name, dim in (("card", cards), ("holder", users)):
        for c in dim.columns:
            if c != "id":
                out.append(F.col(f"{name}.{c}").alias(f"{c}_right" if c in taken else c))
                taken.add(c)
    return out


def fuse_point_in_time(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """One row per transaction with the card and holder versions that were valid when it happened.

    The holder is the one of that card version. Without a version dated at or before the transaction
    the columns are NULL. ``is_fraud`` is the latest decision, the outcome to learn.
    """
    def valid(name: str) -> Column:
        return (F.col(f"{name}_from") <= F.col("txn_ts")) & (F.col(f"{name}_until").isNull() | (F.col("txn_ts") < F.col(f"{name}_until")))

    card_rows, holder_rows = _versions(cards, "card", "card_key"), _versions(users, "holder", "holder_key")
    return (txn_dedup_latest(card_txns)
            .join(label_flags(fraud_labels).withColumnRenamed("transaction_id", "id"), "id", "left")
            .join(card_rows, (F.col("card_id") == F.col("card_key")) & valid("card"), "left")
            .join(holder_rows, (F.col("card.user_id") == F.col("holder_key")) & valid("holder"), "left")
            .select(_enriched_columns(card_txns, cards, users)))


def _latest_export(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """The latest row of each transaction with its flag, card and holder as structs, and their dates."""
    flags = latest_per_key(fraud_labels.select("transaction_id", "target", "labelled_at"), "transaction_id", "labelled_at").select(
        F.col("transaction_id").alias("id"), fraud_flag(F.col("target")).alias("is_fraud"), "labelled_at")
    card_rows = latest_per_key(cards, "id", "updated_at").select(_rows_as_struct(cards, "card", "card_key"))
    holder_rows = latest_per_key(users, "id", "updated_at").select(_rows_as_struct(users, "holder", "holder_key"))
    known = card_rows.join(holder_rows, F.col("card.user_id") == F.col("holder_key"), "left")
    return txn_dedup_latest(card_txns).join(flags, "id", "left").join(known, F.col("card_id") == F.col("card_key"), "left")


def fuse_delta_export(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame, users: DataFrame,
                      since: datetime.datetime) -> DataFrame:
    """Enriched rows that an export of everything dated before ``since`` lacks or holds with other values.

    ``change`` is ``added`` or ``changed``. Only rows that use something dated ``since`` or later can
    differ, so the previous export is rebuilt for those alone.
    """
    moment = F.lit(since).cast("timestamp_ntz")
    newest = F.greatest("ingest_ts", "labelled_at", "card_from", "holder_from")
    columns = _enriched_columns(card_txns, cards, users)
    touched = staged(_latest_export(card_txns, fraud_labels, cards, users).where(newest >= moment).select(columns), "touched")
    earlier = card_txns.where(F.col("ingest_ts") < moment).join(touched.select("id"), "id", "left_semi").select(card_txns.columns)
    before = _latest_export(earlier, fraud_labels.where(F.col("labelled_at") < moment), cards.where(F.col("updated_at") < moment),
                            users.where(F.col("updated_at") < moment)).select(columns)
    old = before.select(F.col("id"), F.struct(*before.columns).alias("old"))
    both = touched.join(old, "id", "left").withColumn("new", F.struct(*touched.columns))
    change = F.when(F.col("old").isNull(), "added").when(~F.col("new").eqNullSafe(F.col("old")), "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select("change", *touched.columns)


def merchant_compromise_scan(card_txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Per merchant: its cards, and those that suffered fraud elsewhere after their first use there.

    A card was hit when its last fraud at another merchant is later than that first use, so each card
    needs only its last fraud and the last one at any other merchant.
    """
    txns = txn_dedup_latest(card_txns, ["card_id", "merchant_id", "txn_ts"]).where("card_id IS NOT NULL")
    flagged = txns.join(label_flags(fraud_labels).withColumnRenamed("transaction_id", "id"), "id", "left")
    uses = staged(flagged.groupBy("card_id", "merchant_id").agg(
        F.min("txn_ts").alias("first_use"), F.max(F.when(F.col("is_fraud"), F.col("txn_ts"))).alias("fraud_ts")), "card-merchants")
    frauds = uses.where("fraud_ts IS NOT NULL").select("card_id", "merchant_id", "fraud_ts")
    last = frauds.groupBy("card_id").agg(F.max(F.struct("fraud_ts", "merchant_id")).alias("last"))
    other = (frauds.join(last, "card_id").where(~F.col("merchant_id").eqNullSafe(F.col("last.merchant_id")))
             .groupBy("card_id").agg(F.max("fraud_ts").alias("other_ts")))
    elsewhere = F.when(F.col("merchant_id").eqNullSafe(F.col("last.merchant_id")), F.col("other_ts")).otherwise(F.col("last.fraud_ts"))
    return (uses.join(last.join(other, "card_id", "left"), "card_id", "left")
            .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"), F.count_if(elsewhere > F.col("first_use")).alias("cards_hit"))
            .withColumn("hit_rate", F.col("cards_hit") / F.col("cards")))


def _decisions(txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """``merchant_id, at, labelled, frauds``: how each decision changes what is known of a merchant's past.

    A decision counts from its own date or the transaction's, whichever is later, and takes back the one before it.
    """
    order = Window.partitionBy("transaction_id").orderBy("labelled_at")
    flag = fraud_flag(F.col("target"))
    told = (fraud_labels.dropDuplicates(["transaction_id", "labelled_at"])
            .select("transaction_id", "labelled_at", flag.isNotNull().cast("int").alias("told"), F.coalesce(flag, F.lit(False)).cast("int").alias("fraud")))
    steps = told.select("transaction_id", "labelled_at", (F.col("told") - F.lag("told", 1, 0).over(order)).alias("labelled"),
                        (F.col("fraud") - F.lag("fraud", 1, 0).over(order)).alias("frauds"))
    return (steps.join(txns.select(F.col("id").alias("transaction_id"), "merchant_id", "txn_ts"), "transaction_id")
            .select("merchant_id", F.greatest("labelled_at", "txn_ts").alias("at"), "labelled", "frauds"))


def fraud_history_features(card_txns: DataFrame, fraud_labels: DataFrame) -> DataFrame:
    """Behaviour of the card and the merchant before each transaction.

    Simultaneous transactions do not see each other, and a fraud decision counts only once it is made.
    A card's rows fit one window, as a single card is used a bounded number of times a day; transactions
    without a card are kept apart from each other. A merchant's are summed by day first.
    """
    txns = staged(txn_dedup_latest(card_txns, ["card_id", "merchant_id", "txn_ts", "amount"])
                  .select("id", "card_id", "merchant_id", "txn_ts", amount_usd(F.col("amount")).alias("usd")), "features-txns")
    alone = F.when(F.col("card_id").isNull(), F.col("id"))
    rows = txns.withColumns({"alone": alone, "us": micros(F.col("txn_ts"))})
    card = Window.partitionBy("card_id", "alone").orderBy("us")
    shop = Window.partitionBy("card_id", "alone", "merchant_id").orderBy("us")
    last = F.max("us").over(card.rangeBetween(Window.unboundedPreceding, -1))
    spent = F.sum(F.when(F.col("usd") > 0, F.col("usd"))).over(card.rangeBetween(-SPEND_DAYS * DAY, -1))
    known = F.col("card_id").isNotNull()
    by_card = rows.select(
        "id", "card_id", "merchant_id", "txn_ts",
        F.when(known, (F.col("us") - last) / MICROS_PER_SECOND).alias("seconds_since_last"),
        F.when(known, F.count(F.lit(1)).over(card.rangeBetween(-DAY, -1))).alias("txns_24h"),
        F.when(known, F.coalesce(spent, F.lit(0)).cast(SUM_TYPE)).alias("purchases_30d_usd"),
        F.when(known, F.first("us").over(shop) == F.col("us")).alias("new_merchant"))
    # A transaction without a merchant has a past of its own, which is empty.
    nowhere = F.when(F.col("merchant_id").isNull(), F.col("id"))
    own = by_card.withColumns({"own": F.lit(True), "at": F.col("txn_ts"), "labelled": F.lit(0), "frauds": F.lit(0)})
    both = own.unionByName(_decisions(txns, fraud_labels).withColumn("own", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("shop", F.struct("merchant_id", nowhere.alias("id")))
    summed = totals_before(both, "shop", "at", {"merchant_labelled": F.col("labelled"), "merchant_frauds": F.col("frauds")})
    return summed.where("own").select(*by_card.columns, "merchant_labelled", "merchant_frauds")
