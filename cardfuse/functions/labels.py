"""Fraud label text normalised to a flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraud_flag(target: Column) -> Column:
    """True for 'yes', false for 'no' (trimmed, case ignored), NULL for anything else."""
    t = F.lower(F.trim(target))
    return F.when(t == "yes", F.lit(True)).when(t == "no", F.lit(False))
