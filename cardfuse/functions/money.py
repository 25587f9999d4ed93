"""Money exported as text: ``$12.05``, ``$-3.10``; credit limits as whole dollars ``$24300``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is '$', an optional '-', one or more digits, '.', two digits.
AMOUNT_PATTERN = r"^\$(-?[0-9]+\.[0-9]{2})$"
# A whole-dollar figure is an optional '$' followed by digits.
WHOLE_DOLLARS_PATTERN = r"^\$?([0-9]+)$"

AMOUNT_TYPE = "decimal(12,2)"
SUM_TYPE = "decimal(22,2)"


def amount_usd(c: Column) -> Column:
    """Signed DECIMAL(12,2) of a money text with surrounding spaces removed; NULL when unreadable."""
    t = F.trim(c)
    digits = F.regexp_extract(t, AMOUNT_PATTERN, 1)
    return F.when(t.rlike(AMOUNT_PATTERN), digits.try_cast(AMOUNT_TYPE))


def whole_dollars(c: Column) -> Column:
    """BIGINT of a whole-dollar text such as ``$24300``; NULL when unreadable."""
    t = F.trim(c)
    return F.when(t.rlike(WHOLE_DOLLARS_PATTERN), F.regexp_extract(t, WHOLE_DOLLARS_PATTERN, 1).try_cast("bigint"))


def sum_usd(c: Column) -> Column:
    """Sum of amounts where unreadable ones add nothing and an empty sum is 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)
