"""Periodic runs: stretches of text whose words repeat with a fixed period.

Generated and scraped text gets stuck in loops: a phrase, a menu or a table row repeated over and over.
A *run* is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are identical), at
least two periods long, that no neighbouring word extends.

Runs are found with a dictionary of basic factors: for every power of two ``m``, equal numbers name equal
stretches of ``m`` words. A run of period ``q`` holds a stretch that begins at a multiple of some ``m`` with
``m <= (q + 1) / 2`` and recurs exactly ``q`` words later, so it is enough to look, from those positions, at
the occurrences within four times ``m``. Occurrences that overlap form an arithmetic progression; its first
step proposes the progression's period, and further steps only multiples of it, which are passed over.
The numbers then serve to extend each proposal to both sides in a few comparisons, and proposals that extend
to the same stretch are one run.

Only stretches that recur inside their document are numbered, so ordinary prose costs little more than
splitting it into words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
# Bytes of text, about, that are numbered together, and proposals that are extended together.
PART_BYTES, PART_PROPOSALS = 1_000_000, 2_000_000

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def basic_factors(codes: np.ndarray) -> list[np.ndarray]:
    """Per power of two ``m``: a number per position, equal for equal stretches of ``m`` codes.

    Recurring stretches have numbers below ``len(codes)``; the others have one of their own above it. The
    last entry holds none that recurs.
    """
    n = len(codes)
    alone = np.arange(n, 2 * n)
    levels, at, keys, m = [], np.arange(n), codes, 1
    while True:
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[number] > 1
        names = alone.copy()
        names[at[again]] = number[again]
        levels.append(names)
        if not again.any():
            return levels
        at = at[again]
        at = at[at + m < n]
        at = at[names[at + m] < n]
        keys = names[at] * np.int64(n) + names[at + m]
        m *= 2


def _proposals(names: np.ndarray, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions that are multiples of ``m``, each with a later occurrence of its stretch of ``m`` words."""
    n, reach = len(names), 4 * m - 2
    at = np.flatnonzero(names < n)
    at = at[np.argsort(names[at], kind="stable")]
    name = names[at]
    if len(at) < 2:
        return
    step = np.where(name[1:] == name[:-1], at[1:] - at[:-1], reach + 1)
    # The last occurrence of the progression that begins at each occurrence and overlaps throughout.
    ends = np.flatnonzero(np.append(step[1:] != step[:-1], True))
    last = np.where(step <= m, ends[np.searchsorted(ends, np.arange(len(step)))] + 1, np.arange(len(step)) + 1)
    first = np.flatnonzero((at[:-1] % m == 0) & (step <= reach))
    yield at[first], at[first + 1]
    span = n + reach + 1
    order = name * np.int64(span) + at
    beyond = np.searchsorted(order, order[first] + reach, side="right")
    more = np.maximum(beyond - last[first] - 1, 0)
    first, more = first[more > 0], more[more > 0]
    while len(first):
        cut = max(1, int(np.searchsorted(np.cumsum(more), PART_PROPOSALS, side="right")))
        one, many = first[:cut], more[:cut]
        offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        yield np.repeat(at[one], many), at[np.repeat(last[one] + 1, many) + offset]
        first, more = first[cut:], more[cut:]


def _extended(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretch around ``a`` and ``b`` whose codes agree at that distance."""
    n = len(levels[0])
    left, right = a.copy(), b.copy()
    for k in range(len(levels) - 1, -1, -1):
        m, names = 1 << k, levels[k]
        ahead = right - (b - a)
        same = (right < n) & (names[ahead] == names[np.minimum(right, n - 1)])
        right += m * same
        behind = left - m
        same = (behind >= 0) & (names[np.maximum(behind, 0)] == names[np.maximum(behind, 0) + (b - a)])
        left -= m * same
    return left, right


def find_runs(codes: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows ``start, length, period`` of every run of at least ``shortest`` codes, by start, then period."""
    found = [np.empty((0, 3), dtype=np.int64)]
    if len(codes) > 1:
        levels = basic_factors(codes)
        # From five words on, single words need not be looked at: longer stretches recur in every run.
        for k in range(1 if shortest >= 5 else 0, len(levels) - 1):
            for a, b in _proposals(levels[k], 1 << k):
                start, end = _extended(levels, a, b)
                keep = end - start >= np.maximum(shortest, 2 * (b - a))
                found.append(np.unique(np.stack((start, end - start, b - a), axis=1)[keep], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also repeats with multiples of its period; the smallest comes first.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _of_texts(texts: list[bytes], shortest: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text, and the text without repetitions."""
    words, codes, ends = [], [], []
    numbered = 0
    for text in texts:
        # Splits at space, tab, line feed, vertical tab, form feed and carriage return only.
        own = text.split()
        seen: dict[bytes, int] = {}
        codes += [seen.setdefault(w, numbered + len(seen)) for w in own]
        numbered += len(seen)
        words.append(own)
        ends.append(len(codes))
    # Texts share no code, so no run crosses from one into the next.
    runs = find_runs(np.array(codes, dtype=np.int64), shortest)
    bounds = np.searchsorted(runs[:, 0], ends)
    start, low = 0, 0
    for own, end, high in zip(words, ends, bounds):
        mine = runs[low:high] - np.array([start, 0, 0])
        if len(mine):
            depth = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(depth, mine[:, 0] + mine[:, 2], 1)
            np.add.at(depth, mine[:, 0] + mine[:, 1], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield mine, b" ".join(own)
        start, low = end, high


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``<key>, runs, collapsed``: the runs of every text, and its words without the repetitions.

    ``runs`` holds ``start`` (number of the first word, from 0), ``length`` and ``period`` in words, by start,
    then period. ``collapsed`` keeps the words that no run repeats: of each run its first period, joined by one
    space. Words are separated by ASCII white space and compared byte by byte. A NULL or empty text has no
    runs and an empty ``collapsed``. Repeated rows each give a row; other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(texts):
                before = size[first - 1] if first else 0
                upto = max(first + 1, int(np.searchsorted(size, before + PART_BYTES, side="right")))
                found = list(_of_texts(texts[first:upto].to_pylist(), shortest))
                runs = np.concatenate([r for r, _ in found])
                offsets = np.cumsum([0] + [len(r) for r, _ in found]).astype(np.int32)
                columns = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [keys[first:upto], pa.ListArray.from_arrays(pa.array(offsets), columns),
                     pa.array([c for _, c in found], pa.binary()).cast(pa.string())], ["key", "runs", "collapsed"])
                first = upto

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def run_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per result of :func:`periodic_runs`: how many runs, the longest one, and digests to compare results by.

    The longest run is the one of greatest length, then smallest start, then period; without runs its columns
    are NULL. ``exponent_milli`` tells how often the period fits into the run, in thousandths. ``runs_sha256``
    covers a line ``start,length,period`` per run, ``collapsed_sha256`` the text without repetitions.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))), "")
    return (found.select(key, F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                         F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select(key, "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
