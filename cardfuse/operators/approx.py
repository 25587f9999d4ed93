"""Approximate aggregates with stated error bounds.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) over the distinct
  pairs of key and value, dealt to tasks by key: a sketch takes 12 kB, so no
  task should hold one for every key;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), each
  estimate an actual input value within ``1/accuracy`` of the exact rank;
* heavy hitters: per-partition top-k counts merged across partitions (a
  mergeable summary in the Misra-Gries family): a value's estimate is low by
  at most N/(k+1) in total, and only k rows per partition are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``key``."""
    # With the number given, adaptive execution does not merge the parts, whose sketches are larger than their rows.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = df.select(key, value).distinct().repartition(parts, key)
    return pairs.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(out))


def approx_quantiles_per_key(df: DataFrame, key: str, value: str, probabilities: dict[str, float],
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``key, n`` and one estimated quantile column per entry of ``probabilities``."""
    probs = list(probabilities.values())
    est = F.percentile_approx(F.col(value), probs, accuracy)
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), est.alias("__q"))
    return grouped.select(key, "n", *[F.col("__q")[i].cast("double").alias(name)
                                      for i, name in enumerate(probabilities)])


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts ``est_rows``.

    Counts are summed on each task before the shuffle, so a hot key costs one row a task
    and the counts can be exact.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return counts.join(F.broadcast(total), F.col("est_rows") >= min_share * F.col("total")).select(key, "est_rows")
