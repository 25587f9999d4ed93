"""Periodic runs against a brute-force search; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from cardfuse.llm.periodic_runs import find_runs, periodic_runs, run_report


def brute(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every run, from comparing all words at every distance."""
    period_of = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(shortest, 2 * q):
                period_of.setdefault((start, min(end, len(words)) - start), q)
            start = max(end - q + 1, start + 1)
    return sorted(((s, n, q) for (s, n), q in period_of.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random, n: int, kinds: int) -> list[int]:
    words = [rng.randrange(kinds) for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 2))
        for i in range(start, min(n, start + rng.randint(1, 6) * period)):
            words[i] = words[start + (i - start) % period]
    return words


@pytest.mark.parametrize("shortest", [2, 4, 5, 12])
def test_runs_match_brute_force(shortest):
    import numpy as np

    rng = random.Random(shortest)
    for _ in range(300):
        words = looping(rng, rng.randint(1, 110), rng.choice([1, 2, 3, 4, 30]))
        assert [tuple(r) for r in find_runs(np.array(words), shortest).tolist()] == brute(words, shortest), words


def test_documents_keep_one_period_of_each_run(spark):
    rng = random.Random(1)
    loop = "buy now and save " * 5
    texts = [None, "", " \n\t", "one", loop, loop, f"start here {loop}then \x0bstop", "a b " * 40_000,
             *(" ".join(map(str, looping(rng, 200, 4))) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)], "doc_id long, text string, key string, runs array<int>")
    found = {r.doc_id: r for r in periodic_runs(docs.repartition(3)).collect()}
    report = {r.doc_id: r for r in run_report(periodic_runs(docs)).collect()}
    assert len(found) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute(words, 12) if len(words) < 1000 else [(0, 80_000, 2)]
        kept = [w for j, w in enumerate(words) if not any(s + q <= j < s + n for s, n, q in runs)]
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == b" ".join(kept).decode()
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(report[i]) == (i, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                                    hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest())
    assert found[4].collapsed == "buy now and save"


def test_no_documents(spark):
    assert run_report(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
