"""Card holders linked through shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardfuse.operators.graph import connected_components
from cardfuse.plans.analytics import latest_cards


def holder_edges(card_txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct holder pairs: a transaction's recorded holder and the holder of its card's latest version."""
    card_user = latest_cards(cards, ["user_id"]).withColumnRenamed("user_id", "card_user_id")
    pairs = (card_txns.select("card_id", "user_id").where(F.col("card_id").isNotNull() & F.col("user_id").isNotNull())
             .distinct()
             .join(card_user, "card_id")
             .where(F.col("card_user_id").isNotNull() & (F.col("user_id") != F.col("card_user_id"))))
    return pairs.select(F.col("user_id").alias("src"), F.col("card_user_id").alias("dst")).distinct()


def user_link_components(card_txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Per linked holder: its component (smallest holder id in it) and the component's size."""
    comp = connected_components(holder_edges(card_txns, cards))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"))
