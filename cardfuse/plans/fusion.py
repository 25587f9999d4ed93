"""The enrichment profiles: every transaction with its label, card, holder and category.

Four profiles share the lookup join of :mod:`cardfuse.operators.lookup`:

* ``wide``: every matching lookup row gives a row; keys dropped; clashing
  names get ``_right``. Lookups that are empty or lack their key are skipped.
* ``qualified``: as ``wide`` but every lookup key is kept and clashing lookup
  columns are prefixed with their table.
* ``overlay``: one row per transaction; each lookup keeps its latest row per
  key and later lookups overwrite same-named columns.
* ``packed``: one row per transaction with its CSV label, and its card and
  holder each packed into one pipe-delimited field, sentinels for misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardfuse import schemas
from cardfuse.functions.text import packed
from cardfuse.operators import lookup as lk
from cardfuse.operators.keys import key_align, latest_per_key, resolved_column
from cardfuse.session import staged
from cardfuse.sources.json_files import code_list, fraud_labels_scan, scan_label_entries

# Sentinels of the packed profile for a missed label and a missed card or holder.
MISSED_LABEL = "0"
MISSED_RECORD = "N/A"


def file_labels(label_files: DataFrame, warn: bool = True) -> DataFrame:
    """All label rows of the label files: ``transaction_id, target``."""
    return fraud_labels_scan(label_files, warn).select("transaction_id", "target")


def parsed_labels(label_files: DataFrame, warn: bool = True) -> DataFrame:
    """:func:`file_labels`, parsed once although the test for labels and the join both read them.

    With ``warn`` the scan has already written its labels; without, they are written here.
    """
    labels = file_labels(label_files, warn)
    return labels if warn else staged(labels, "file-labels")


def latest_file_labels(label_files: DataFrame, warn: bool = True) -> DataFrame:
    """One file label per transaction: the last by received_at, then file_id, then position."""
    entries = scan_label_entries(label_files, warn).where(F.col("transaction_id").isNotNull())
    latest = latest_per_key(entries.select("transaction_id", "received_at", "file_id", "pos", "target"),
                            "transaction_id", ["received_at", "file_id", "pos"])
    return latest.select("transaction_id", "target", "file_id")


def current_codes(mcc_files: DataFrame, fact_key_type="int") -> DataFrame:
    """The current code list with its keys converted to the fact's code type (failing on bad keys)."""
    return key_align(code_list(mcc_files, schemas.CURRENT_CODE_LIST), "mcc", fact_key_type)


def wide_lookups(labels: DataFrame, cards: DataFrame, users: DataFrame, mcc_files: DataFrame) -> list[lk.Lookup]:
    """The four lookups of the wide profile; ``labels`` are :func:`file_labels`."""
    return [
        lk.Lookup("labels", labels, "transaction_id", "id", optional=True),
        lk.Lookup("cards", cards, "id", "card_id", optional=True),
        lk.Lookup("users", users, "id", ("cards", "user_id"), optional=True),
        lk.Lookup("mcc", code_list(mcc_files, schemas.CURRENT_CODE_LIST), "mcc", "mcc", optional=True),
    ]


def fuse_wide(card_txns: DataFrame, label_files: DataFrame, cards: DataFrame, users: DataFrame,
              mcc_files: DataFrame, warn: bool = True) -> DataFrame:
    """Wide enrichment; repeated lookup keys multiply rows, misses keep NULLs."""
    return lk.enrich(card_txns, wide_lookups(parsed_labels(label_files, warn), cards, users, mcc_files), "suffix")


def fuse_qualified(card_txns: DataFrame, label_files: DataFrame, cards: DataFrame, users: DataFrame,
                   mcc_files: DataFrame, warn: bool = True) -> DataFrame:
    """Wide enrichment keeping every lookup key; clashing lookup columns become ``<table>_<name>``."""
    lookups = wide_lookups(parsed_labels(label_files, warn), cards, users, mcc_files)
    return lk.enrich(card_txns, [lk.Lookup(x.name, x.table, x.right_key, x.on) for x in lookups], "qualify")


def overlay_lookups(label_files: DataFrame, cards: DataFrame, users: DataFrame, mcc_files: DataFrame,
                    protect: tuple[str, ...] = ("id",), warn: bool = True, code_type="int") -> list[lk.Lookup]:
    """The four lookups of the overlay profile, one row per key; ``code_type`` is the type of the fact's codes."""
    codes = current_codes(mcc_files, code_type)
    return [
        lk.Lookup("labels", latest_file_labels(label_files, warn).select("transaction_id", "target"),
                  "transaction_id", "id"),
        lk.Lookup("cards", latest_per_key(cards, "id", "updated_at"), "id", "card_id", protect=protect),
        lk.Lookup("users", latest_per_key(users, "id", "updated_at"), "id", ("cards", "user_id"),
                  protect=protect),
        lk.Lookup("mcc", latest_per_key(codes, "mcc", "mcc_description"), "mcc", "mcc"),
    ]


def fuse_overlay(card_txns: DataFrame, label_files: DataFrame, cards: DataFrame, users: DataFrame,
                 mcc_files: DataFrame, protect: tuple[str, ...] = ("id",), warn: bool = True,
                 skip_empty: bool = False) -> DataFrame:
    """One row per transaction; matched lookup values overwrite same-named columns.

    With ``protect=()`` the card's and then the holder's id overwrite the
    transaction id, as a naive dictionary merge does. A transaction feed may lack key columns: their
    joins are skipped, and with ``skip_empty`` those of empty tables too. Codes compare as text when
    the feed holds them as text.
    """
    code_type = card_txns.schema["mcc"].dataType if "mcc" in card_txns.columns else "int"
    lookups = overlay_lookups(label_files, cards, users, mcc_files, protect, warn, code_type)
    if skip_empty:
        tables = {"labels": label_files, "cards": cards, "users": users, "mcc": mcc_files}
        lookups = [x for x in lookups if not tables[x.name].isEmpty()]
    return lk.enrich(card_txns, lookups, "overlay")


def fusion_match_rates(card_txns: DataFrame, label_files: DataFrame, cards: DataFrame, users: DataFrame,
                       mcc_files: DataFrame) -> DataFrame:
    """How many overlay-fused rows found a label, a card, a holder and a description, and fraud among them."""
    lookups = overlay_lookups(label_files, cards, users, mcc_files, warn=False)
    joined = lk.attach(card_txns, lookups)
    hit = {x.name: F.col(lk.marker_column(i)).isNotNull() for i, x in enumerate(lookups)}
    target = F.col(lk.private_column(0, "target"))
    return joined.agg(
        F.count(F.lit(1)).alias("fused_rows"),
        F.count_if(hit["labels"]).alias("with_label"),
        F.count_if(hit["cards"]).alias("with_card"),
        F.count_if(hit["users"]).alias("with_user"),
        F.count_if(hit["mcc"]).alias("with_description"),
        F.count_if(hit["labels"] & (F.lower(F.trim(target)) == "yes")).alias("fraud_yes"),
    )


def fuse_packed(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions with ``is_fraud``, ``card_info`` and ``user_info``; '0' and 'N/A' for misses.

    Key columns are found by name (trimmed, case ignored). Cards and holders
    keep their latest version, are packed before the join, and the holder is
    joined to the card table first, so the fact is shuffled once for the card
    side and once for the label side.
    """
    tx_id, tx_card = resolved_column(card_txns, "id"), resolved_column(card_txns, "card_id")
    lb_id = resolved_column(fraud_labels, "transaction_id")
    cd_id, cd_user = resolved_column(cards, "id"), resolved_column(cards, "user_id")
    us_id = resolved_column(users, "id")

    labels = latest_per_key(fraud_labels.where(F.col(lb_id).isNotNull()), lb_id, "labelled_at")
    labels = labels.select(F.col(lb_id).alias("__lb"), F.coalesce("target", F.lit("")).alias("__is_fraud"))
    card_rows = latest_per_key(cards.where(F.col(cd_id).isNotNull()), cd_id, "updated_at")
    card_rows = card_rows.select(F.col(cd_id).alias("__cd"), F.col(cd_user).alias("__cu"),
                                 packed(card_rows).alias("__card_info"))
    holder_rows = latest_per_key(users.where(F.col(us_id).isNotNull()), us_id, "updated_at")
    holder_rows = holder_rows.select(F.col(us_id).alias("__us"), packed(holder_rows).alias("__user_info"))
    card_holder = card_rows.join(holder_rows, card_rows["__cu"] == holder_rows["__us"], "left")

    out = (card_txns.join(labels, card_txns[tx_id] == labels["__lb"], "left")
           .join(card_holder, card_txns[tx_card] == card_holder["__cd"], "left"))
    return out.select(
        *[F.col(f"`{c}`") for c in card_txns.columns],
        F.coalesce("__is_fraud", F.lit(MISSED_LABEL)).alias("is_fraud"),
        F.coalesce("__card_info", F.lit(MISSED_RECORD)).alias("card_info"),
        F.coalesce("__user_info", F.lit(MISSED_RECORD)).alias("user_info"),
    )


def miss_defaults(card_txns: DataFrame, fraud_labels: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Packed-profile lookups with sentinels: ``id, ingest_ts, is_fraud, card_brand, holder_name``."""
    labels = latest_per_key(fraud_labels.where(F.col("transaction_id").isNotNull()), "transaction_id", "labelled_at")
    card_rows = latest_per_key(cards, "id", "updated_at").select(
        F.col("id").alias("__cd"), F.col("user_id").alias("__cu"), F.col("card_brand").alias("__brand"))
    holder_rows = latest_per_key(users, "id", "updated_at").select(
        F.col("id").alias("__us"), F.col("name").alias("__name"), F.lit(True).alias("__hm"))
    card_holder = card_rows.join(holder_rows, card_rows["__cu"] == holder_rows["__us"], "left")
    lb = labels.select(F.col("transaction_id").alias("__lb"), F.coalesce("target", F.lit("")).alias("__t"))
    out = (card_txns.join(lb, card_txns["id"] == lb["__lb"], "left")
           .join(card_holder, card_txns["card_id"] == card_holder["__cd"], "left"))
    return out.select(
        "id", "ingest_ts",
        F.coalesce("__t", F.lit(MISSED_LABEL)).alias("is_fraud"),
        F.when(F.col("__cd").isNotNull(), F.col("__brand")).otherwise(F.lit(MISSED_RECORD)).alias("card_brand"),
        F.when(F.col("__hm").isNotNull(), F.col("__name")).otherwise(F.lit(MISSED_RECORD)).alias("holder_name"),
    )


def wide_multiplicity(card_txns: DataFrame, label_files: DataFrame, cards: DataFrame, users: DataFrame,
                      mcc_files: DataFrame) -> DataFrame:
    """Per transaction row, ``id`` and ``wide``: how many rows the wide profile makes of it.

    The product of its match counts: labels of its id, then each matching card
    row times that card's matching holder rows, then codes (a miss counts
    1). Computed from per-key counts, so the fan-out is never materialised.
    """
    labels = (file_labels(label_files, warn=False).where(F.col("transaction_id").isNotNull())
              .groupBy(F.col("transaction_id").alias("id")).agg(F.count(F.lit(1)).alias("n_labels")))
    holders = users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_holders"))
    card_rows = (cards.where(F.col("id").isNotNull()).select("id", "user_id")
                 .join(holders, "user_id", "left")
                 .groupBy(F.col("id").alias("card_id"))
                 .agg(F.sum(F.coalesce("n_holders", F.lit(1))).alias("n_cards")))
    codes = current_codes(mcc_files).groupBy("mcc").agg(F.count(F.lit(1)).alias("n_codes"))
    return (card_txns.select("id", "card_id", "mcc")
            .join(labels, "id", "left")
            .join(card_rows, "card_id", "left")
            .join(codes, "mcc", "left")
            .select("id", (F.coalesce("n_labels", F.lit(1)) * F.coalesce("n_cards", F.lit(1))
                           * F.coalesce("n_codes", F.lit(1))).cast("bigint").alias("wide")))


def fused_row_count(card_txns: DataFrame, label_files: DataFrame, fraud_labels: DataFrame, cards: DataFrame,
                    users: DataFrame, mcc_files: DataFrame) -> DataFrame:
    """Rows each profile writes: ``profile, fused_rows``, from one pass over the transactions.

    ``overlay`` and ``packed`` keep one row per transaction (every lookup is
    reduced to one row per key), so they write as many rows as the feed has;
    ``wide`` and ``qualified`` write the sum of :func:`wide_multiplicity`.
    """
    totals = wide_multiplicity(card_txns, label_files, cards, users, mcc_files).agg(
        F.count(F.lit(1)).alias("fact"), F.coalesce(F.sum("wide"), F.lit(0)).cast("bigint").alias("wide"))
    return totals.select(F.explode(F.array(
        F.struct(F.lit("wide").alias("profile"), F.col("wide").alias("fused_rows")),
        F.struct(F.lit("qualified").alias("profile"), F.col("wide").alias("fused_rows")),
        F.struct(F.lit("overlay").alias("profile"), F.col("fact").alias("fused_rows")),
        F.struct(F.lit("packed").alias("profile"), F.col("fact").alias("fused_rows")),
    )).alias("r")).select("r.profile", "r.fused_rows")
