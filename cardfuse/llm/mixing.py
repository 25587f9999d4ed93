"""Sample documents so that tokens meet target shares of sources, languages and topics.

Iterative proportional fitting: documents are summed into cells, one for each
combination of levels. Each sweep scales the cells to the target shares of one
column after the other, until all of them hold. Targets that are not given are
the shares of one tempered table of cells, so they can all hold at once.

A cell's weight says how often each of its documents is wanted. Where that is less than once, documents are
drawn with that probability; where it is more, they are to be repeated. However small one source is, the sample
of the others therefore keeps its size.

Cells, shares and weights stay in DataFrames: there may be any number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfuse.session import staged

MARGINS = ("source", "lang", "topic")
# Tokens of a cell become their power: 1 keeps the mix, 0 evens the cells out.
TEMPER = 0.7
# Shares may be off by this part of themselves, which is less than chance adds when documents are drawn.
TOLERANCE = 0.01
# Sweeps after which contradictory targets are told from slow ones.
PATIENCE = 64


def token_estimate(text: Column) -> Column:
    """Pieces of text between single white-space characters; 0 for NULL and empty texts."""
    return F.when(F.length(text) > 0, F.length(text) - F.length(F.translate(text, " \n\t\r", "")) + 1).otherwise(0).cast("bigint")


def form_topic(text: Column) -> Column:
    """A coarse topic read from a text's form, for corpora without topic labels."""
    return (F.when(F.contains(text, F.lit(" | ")), "table").when(F.contains(text, F.lit("icense")), "licensed")
            .when(F.length(text) >= 4000, "long read").otherwise("short read"))


def _level(name: str) -> Column:
    """A level as text that is never NULL and keeps NULL apart from every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def tempered(cells: DataFrame, temper: float = TEMPER) -> DataFrame:
    """``cells`` with their tokens to the power ``temper``."""
    return cells.where("tokens > 0").withColumn("tokens", F.pow("tokens", F.lit(temper)))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE, patience: int = PATIENCE) -> DataFrame:
    """``cells`` (levels and ``tokens``) with a ``weight`` under which tokens meet the target shares.

    A target is ``level, share`` for one column; shares are normalised over the levels that occur.
    Levels without a target get no weight. Sweeps go on until all shares hold; when targets contradict each
    other, the shares stop coming closer, which raises an error.
    """
    goals = {}
    for name, target in targets.items():
        occurring = target.join(cells.where("tokens > 0").select(name).distinct(), name)
        total = occurring.agg(F.sum("share")).first()[0]
        if not total:
            return cells.limit(0).withColumn("weight", F.lit(0.0))
        goals[name] = staged(occurring.select(name, (F.col("share") / total).alias("goal")), "goal")
    fitted = cells.where("tokens > 0").withColumn("weight", F.lit(1.0))
    for name, goal in goals.items():
        fitted = fitted.join(goal.select(name), name)
    sweep, check, before = 0, patience, float("inf")
    while True:
        for name, goal in goals.items():
            held = fitted.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("held"))
            factor = held.join(goal, name).select(name, (F.col("goal") / F.col("held")).alias("factor"))
            fitted = fitted.join(factor, name).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        fitted = staged(fitted, "raked")
        off = [fitted.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("held")).join(goal, name)
               .select(F.abs(F.col("held") / F.col("goal") - 1).alias("off")) for name, goal in goals.items()]
        for more in off[1:]:
            off[0] = off[0].unionByName(more)
        worst, sweep = off[0].agg(F.max("off")).first()[0] or 0, sweep + 1
        if worst <= tolerance:
            return fitted
        if sweep == check:
            if worst > 0.9 * before:
                raise ValueError(f"the target shares contradict each other: one is off by {worst:.1%} after {sweep} sweeps")
            check, before = 2 * check, worst


def with_copies(docs: DataFrame, text_col: str = "text", margins: Sequence[str] = MARGINS, temper: float = TEMPER,
                targets: Mapping[str, DataFrame] | None = None, tokens: int | None = None, out: str = "copies") -> DataFrame:
    """``docs`` with ``out``: how often each document is wanted, which may be a fraction.

    ``targets`` gives ``level, share`` for a margin; others follow from the tempered corpus once it meets those.
    Raises an error when the given targets contradict each other. ``tokens`` is the wanted size of the sample, by
    default that of the corpus. NULL is a level of its own. Documents without text or without a target are wanted
    0 times.
    """
    keys = {name: f"_{out}_{name}" for name in margins}
    keyed = docs.withColumns({key: _level(name) for name, key in keys.items()})
    cells = staged(keyed.groupBy(*keys.values()).agg(F.sum(token_estimate(F.col(text_col))).alias("tokens")), "cells")
    given = {keys[name]: target.select(_level(name).alias(keys[name]), "share") for name, target in (targets or {}).items() if name in keys}
    aim = tempered(cells, temper)
    if given:
        aim = rake(aim, given).withColumn("tokens", F.col("tokens") * F.col("weight")).drop("weight")
    aim = staged(aim, "aim")
    fitted = rake(cells, {key: aim.groupBy(key).agg(F.sum("tokens").alias("share")) for key in keys.values()})
    held, whole = (fitted.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0] or 1.0, cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = fitted.select(*keys.values(), (F.col("weight") * (whole if tokens is None else tokens) / held).alias(out))
    empty = F.coalesce(F.length(text_col), F.lit(0)) == 0
    return (keyed.drop(out).join(wanted, list(keys.values()), "left").drop(*keys.values())
            .withColumn(out, F.when(empty, 0.0).otherwise(F.coalesce(out, F.lit(0.0)))))


def draw(probability: Column, *identity: Column) -> Column:
    """Whether a row is drawn: the same rows in every run, whatever their order."""
    return F.pmod(F.xxhash64(*identity, F.lit("draw")), F.lit(2 ** 40)) / F.lit(2.0 ** 40) < probability


def sample_to_weights(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokens: int | None = None,
                      targets: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The sampled documents with their ``topic`` and ``copies``, how often to use each.

    Counted that often, their tokens meet the targets and the wanted size in expectation (see :func:`with_copies`).
    A ``topic`` column is used if there is one, else a coarse topic is read from the text's form; a ``copies``
    column is replaced.
    """
    known = docs if "topic" in docs.columns else docs.withColumn("topic", form_topic(F.col(text_col)))
    whole = F.floor("copies")
    more = draw(F.col("copies") - whole, F.coalesce(F.col(id_col).cast("string"), F.col(text_col)))
    return (with_copies(known, text_col, targets=targets, tokens=tokens)
            .withColumn("copies", (whole + F.coalesce(more, F.lit(False)).cast("int")).cast("int")).where("copies > 0"))
