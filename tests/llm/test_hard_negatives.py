"""Hard negatives against a brute-force search over made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cardfuse.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, id string"


def brute(rows) -> set[tuple]:
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in known:
        if i % 10:
            continue
        ranked = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in known))
        for s, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            window = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            out |= {(i, j, k, n, -s, -t) for k, (t, n, _) in enumerate(window, 1)}
    return out


def vectors(kinds: int, spread: float, n: int = 600, dims: int = 8):
    rng = random.Random(kinds)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(kinds)]
    rows = []
    for i in range(n):
        c = rng.randrange(kinds)
        # Eighths are exact in every float type. One vector in three is the same.
        v = [round(8 * (x + rng.gauss(0, spread))) / 8 for x in centres[c]] if i % 3 else [0.5] * dims
        rows.append((i, v, c if rng.random() < 0.8 else rng.randrange(kinds + 2), "x"))
    return rows


@pytest.mark.parametrize("kinds,spread,piece", [(5, 0.1, hn.PIECE_ROWS), (5, 0.1, 40), (3, 1.0, 100), (90, 0.3, 100)])
def test_matches_brute_force(spark, monkeypatch, kinds, spread, piece):
    monkeypatch.setattr(hn, "PIECE_ROWS", piece)
    rows = vectors(kinds, spread)
    rows += [(610, None, 1, "x"), (620, [1.0] * 8, None, "x"), (630, [1.0] * 7 + [None], 1, "x"), (640, [math.nan] * 8, 1, "x"),
             (650, [math.inf] + [1.0] * 7, 1, "x"), (660, [0.0] * 8, 1, "x"), (670, [-1.0] * 8, 99, "x"), (680, [2.0, 1.0], 0, "x")]
    got = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows)


def test_cells_are_left_out_when_they_cannot_matter():
    import numpy as np

    first, second = np.array([5.0, 1.0, 3.0]), np.array([2.0, 4.0])
    seen = list(hn.visits(first, second, 5.0))
    assert seen[0] == (0, 1) and set(seen) == {(0, 1), (0, 0), (2, 1), (2, 0), (1, 1)}
    sums = [first[a] + second[b] for a, b in seen]
    assert sums == sorted(sums, reverse=True)


def test_repeated_rows_and_large_scores(spark):
    rows = [(0, [1e6, 1e6], 1, "x"), (1, [1e6, 1e6], 1, "x"), (2, [1e6, 999999.0], 2, "x"), (2, [1e6, 999999.0], 2, "x"), (3, [1e30, 0.0], 2, "x")]
    got = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()]
    assert got == [(0, 1, 1, 2, 2 * 256_000_000 ** 2, 256_000_000 * (256_000_000 + 255_999_744))]


def test_no_vectors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
    assert hn.hard_negatives(spark.createDataFrame([(1, [1.0], 1, "x")], ROWS), F.lit(None).cast("boolean")).collect() == []
