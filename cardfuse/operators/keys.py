"""Key handling for lookup joins: resolution, typing, alignment and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON key counts as an integer when, with surrounding spaces ignored, it is
# an optional sign followed by digits.
INTEGER_KEY_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def key_resolve(columns: Sequence[str], name: str) -> int:
    """Position of the column called ``name``, compared trimmed and ignoring case.

    The first match wins; with no match the key is column 0, as headerless
    exports put the key first.
    """
    wanted = name.strip().lower()
    for i, c in enumerate(columns):
        if c.strip().lower() == wanted:
            return i
    return 0


def resolved_column(df: DataFrame, name: str) -> str:
    """The actual column name that :func:`key_resolve` picks for ``name``."""
    return df.columns[key_resolve(df.columns, name)]


def key_align(dim: DataFrame, key: str, target_type: T.DataType | str) -> DataFrame:
    """Convert the lookup key to the fact key's type; a value that does not convert fails the job.

    Only the lookup side is converted, never the fact side, so the fact's
    partitioning and statistics stay as they are. The failure is explicit
    (``raise_error``), whatever the session's ANSI setting.
    """
    converted = F.col(key).try_cast(target_type)
    checked = F.when(F.col(key).isNotNull() & converted.isNull(),
                     F.raise_error(F.concat(F.lit(f"lookup key {key} does not convert: "), F.col(key))))
    return dim.withColumn(key, F.coalesce(checked.cast(target_type), converted))


def lookup_key_typing(file_keys: DataFrame, fact_key_type: T.DataType) -> DataFrame:
    """Per file of ``file_id, keys``: whether its keys become BIGINT or stay STRING.

    With an integer fact key the keys of a file become BIGINT when all of them
    are integer texts; otherwise, or with a text fact key, they stay STRING.
    Returns ``file_id, key_type, codes`` (number of keys); a file without keys has 0.
    """
    integers = F.lit(isinstance(fact_key_type, T.IntegralType)) & F.forall("keys", lambda k: k.rlike(INTEGER_KEY_PATTERN))
    return file_keys.select("file_id", F.when(integers, "BIGINT").otherwise("STRING").alias("key_type"),
                            F.size("keys").cast("bigint").alias("codes"))


def drop_keyless(dim: DataFrame, key: str) -> DataFrame:
    """Lookup rows that hold their key; rows with a NULL key can never match."""
    return dim.where(F.col(key).isNotNull())


def latest_per_key(dim: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    Aggregated in two steps: every task first reduces its own input to one row per key, and only those
    rows are shuffled. A key that holds a large part of all rows thus costs the receiving task one row
    per sending task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    payload = [c for c in dim.columns if c not in keys]
    order_col = F.struct(*[F.col(o) for o in orders]) if len(orders) > 1 else F.col(orders[0])
    if not payload:
        return dim.select(*keys).distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in payload])
    picked = dim.groupBy(*keys).agg(F.max_by(row, order_col).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*dim.columns)
