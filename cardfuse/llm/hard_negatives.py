"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are searched through an inverted multi-index. Each half of the dimensions has a codebook of its
own, and a vector's cell is its pair of nearest codes, so few codes give many cells. The score of an anchor
with any row of a cell is at most the sum of its two half-scores with the codes, each widened by the code's
radius (the distance of its farthest row). A heap visits an anchor's cells in descending order of that
bound and stops where no cell left can change the result:

* for positives, below a score that enough rows of the anchor's label are certain to reach;
* for negatives, below the lowest score that any positive's window admits.

Results are therefore exact, whatever the codebooks look like; those decide only how many cells are visited.

Anchors travel to the cells they visit, and large cells are split over tasks. No task holds more than one
piece of a cell; the anchors that visit it pass by in batches.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardfuse.session import staged

# Components count in steps of 1/256, so that scores are whole numbers.
STEPS = 256
# Codebooks are fitted on this many vectors at most, chosen by the hash of their id.
SAMPLE, SWEEPS = 10_000, 10
# Codes per half: about this many rows a cell, within bounds.
CELL_ROWS, FEWEST_CODES, MOST_CODES = 1_000, 16, 256
# Rows of a cell that one task holds.
PIECE_ROWS = 20_000
# Cells per label that may vouch for a score.
VOUCHING_CELLS = 64
# Vectors longer than this, in steps, could have scores beyond a BIGINT.
LONGEST = 2.0 ** 31


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if all(len(v) == dims for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, dims))
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exactly."""
    largest = np.sqrt((anchors ** 2).sum(1).max(initial=0) * (rows ** 2).sum(1).max(initial=0))
    if largest < 2 ** 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def codebook(points: np.ndarray, codes: int) -> np.ndarray:
    """Centres of at most ``codes`` clusters of the points, by Lloyd's sweeps from a fixed start."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:codes]]
    for _ in range(SWEEPS):
        nearest = _nearest(points, centres)[0]
        held = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and how far it is."""
    nearest = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


class Index:
    """Codebooks of both halves with the radius of every code."""

    def __init__(self, centres: tuple[np.ndarray, np.ndarray], radii: tuple[np.ndarray, np.ndarray]):
        self.centres, self.radii = centres, radii
        self.cut = centres[0].shape[1]
        self.dims = self.cut + centres[1].shape[1]

    def bounds(self, anchors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per half the least and the greatest score of each anchor with the rows of each code."""
        low, high = [], []
        for part, centres, radii in zip((anchors[:, :self.cut], anchors[:, self.cut:]), self.centres, self.radii):
            middle = part @ centres.T
            # The margin covers rounding.
            spread = np.linalg.norm(part, axis=1)[:, None] * radii * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1e-3
            low.append(middle - spread)
            high.append(middle + spread)
        return low, high


def visits(first: np.ndarray, second: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Cells whose bounds sum to ``least`` or more, in descending order of the sum."""
    a, b = np.argsort(-first), np.argsort(-second)
    if not len(a) or not len(b):
        return
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        negative, i, j = heapq.heappop(heap)
        if -negative < least:
            return
        yield int(a[i]), int(b[j])
        # Every cell has one predecessor, so none is queued twice.
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


def best(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the ``wanted`` highest scores among the allowed ones; ties go to the smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > wanted:
        at = at[score[at] >= np.partition(score[at], -wanted)[-wanted]]
    return at[np.lexsort((ids[at], -score[at]))][:wanted]


def _prepared(vectors: DataFrame, anchor: Column, key: str, label: str, vector: str) -> DataFrame:
    """``id, label, asked, v`` of the rows that take part, one per id."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)) & ~F.isnan(x))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"),
                          F.coalesce(anchor, F.lit(False)).alias("asked"), F.when(finite, v).alias("v"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    steps = F.transform("v", lambda x: F.floor(F.when(F.abs(x) < LONGEST, x).otherwise(LONGEST) * STEPS).cast("double"))
    rows = rows.withColumn("v", steps).where(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) < LONGEST ** 2)
    return rows.groupBy("id").agg(F.min(F.struct("label", "v", "asked")).alias("r")).select("id", "r.label", "r.asked", "r.v")


def _fit(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codebooks of both halves; more rows get more codes."""
    n, dims = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    codes = min(MOST_CODES, max(FEWEST_CODES, math.ceil(math.sqrt(n / CELL_ROWS))))
    sample = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toPandas()["v"], dims)
    return codebook(sample[:, :dims // 2], codes), codebook(sample[:, dims // 2:], codes)


def _search(cells: DataFrame, rows: DataFrame, asked: DataFrame, find: Callable, dims: int, out: str) -> DataFrame:
    """``find(rows, scores, anchor)`` for every anchor of ``asked`` with every piece of the cells that it visits.

    ``asked`` has a row per visit: ``id, label, v, a, b, targets``.
    """
    pieces = rows.join(F.broadcast(cells), ["a", "b"]).select(
        "a", "b", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int").alias("piece"), F.lit(False).alias("asked"),
        "id", "label", "v", F.lit(None).cast("array<bigint>").alias("targets"))
    travelling = asked.join(F.broadcast(cells), ["a", "b"]).select(
        "a", "b", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.lit(True).alias("asked"),
        "id", "label", "v", "targets")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The number of tasks is given: adaptive execution would judge them by their size, not by their work.
    dealt = (pieces.unionByName(travelling).repartition(tasks, "a", "b", "piece")
             .sortWithinPartitions("a", "b", "piece", "asked"))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, parts, held = None, [], None
        for batch in batches:
            for place, part in batch.groupby(["a", "b", "piece"]):
                if place != here:
                    here, parts, held = place, [], None
                new, anchors = part[~part["asked"]], part[part["asked"]]
                if len(new):
                    parts.append(new[["id", "label", "v"]])
                if not len(anchors) or not parts:
                    continue
                if held is None:
                    known = pd.concat(parts)
                    numbers, names = pd.factorize(known["label"])
                    held = known["id"].to_numpy(), numbers, matrix(known["v"], dims)
                found = []
                for at in range(0, len(anchors), 200):
                    some = anchors.iloc[at:at + 200]
                    some = some.assign(label=names.get_indexer(some["label"]))
                    for score, anchor in zip(scores(matrix(some["v"], dims), held[2]), some.itertuples()):
                        found += find(held[0], held[1], score, anchor)
                yield pd.DataFrame(found, columns=[c.split()[0] for c in out.split(", ")])

    return dealt.mapInPandas(meet, out)


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within the positive's window.

    A score is the inner product of two vectors in steps of 1/256. Higher scores come first, ties by smaller key.
    An anchor's positives are the first ``positives`` other rows of its label. The window of a positive holds
    scores from ``percent`` percent of its own up to its own; one with a negative score has none. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL key, label, vector or component, or one that is not finite, take no part; nor do vectors so
    long that a score might not fit a BIGINT. Of rows that share a key the least one counts. Missing last
    components are zeros. An anchor without positives, or a positive with an empty window, gives no rows.
    """
    rows = staged(_prepared(vectors, anchor, key, label, vector), "vectors")
    centres = _fit(rows)
    cut, dims = centres[0].shape[1], centres[0].shape[1] + centres[1].shape[1]
    kept = rows.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = matrix(batch["v"], dims)
            (a, far_a), (b, far_b) = _nearest(v[:, :cut], kept.value[0]), _nearest(v[:, cut:], kept.value[1])
            yield batch.assign(a=a, b=b, far_a=far_a, far_b=far_b)

    rows = staged(rows.mapInPandas(assign, "id bigint, label string, asked boolean, v array<double>, a int, b int, far_a double, far_b double"),
                  "vector-index")
    held = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("far_a"), F.max("far_b")).collect()
    radii = tuple(np.zeros(len(c)) for c in centres)
    for a, b, _, far_a, far_b in held:
        radii[0][a], radii[1][b] = max(radii[0][a], far_a), max(radii[1][b], far_b)
    cells = rows.sparkSession.createDataFrame([(a, b, math.ceil(n / PIECE_ROWS)) for a, b, n, _, _ in held], "a int, b int, pieces int")
    index = rows.sparkSession.sparkContext.broadcast(Index(centres, radii))

    # Where each label's rows are: its fullest cells, and whether those are all.
    by_label = rows.groupBy("label", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    fullest = Window.partitionBy("label").orderBy(F.desc("n"), "a", "b")
    homes = staged(by_label.withColumn("rank", F.row_number().over(fullest)).where(F.col("rank") <= VOUCHING_CELLS + 1)
                   .groupBy("label").agg(F.collect_list("a").alias("home_a"), F.collect_list("b").alias("home_b"), F.collect_list("n").alias("home_n")),
                   "label-cells")
    visit = "id bigint, label string, v array<double>, a int, b int, targets array<bigint>"

    def seek_positives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = index.value.bounds(matrix(batch["v"], dims))
            out = []
            for i, r in enumerate(batch.itertuples()):
                home_a, home_b, count = np.array(r.home_a), np.array(r.home_b), np.array(r.home_n)
                certain = low[0][i][home_a] + low[1][i][home_b]
                count = count - ((home_a == r.a) & (home_b == r.b))
                order = np.argsort(-certain)
                enough = np.flatnonzero(np.cumsum(count[order]) >= positives)
                least = certain[order[enough[0]]] if len(enough) else -math.inf
                only = set(zip(r.home_a, r.home_b)) if len(count) <= VOUCHING_CELLS else None
                out += [(r.id, r.label, r.v, a, b, None) for a, b in visits(high[0][i], high[1][i], least) if only is None or (a, b) in only]
            yield pd.DataFrame(out, columns=["id", "label", "v", "a", "b", "targets"])

    def same_label(ids, labels, score, anchor):
        return [(anchor.id, int(ids[j]), int(score[j])) for j in best(score, ids, (labels == anchor.label) & (ids != anchor.id), positives)]

    asked = rows.where("asked").select("id", "label", "v", "a", "b")
    near = _search(cells, rows, asked.join(homes, "label").mapInPandas(seek_positives, visit), same_label, dims,
                   "anchor_id bigint, positive_id bigint, positive_score bigint")
    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = staged(near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= positives).drop("rank"), "positives")

    def lowest(score: int) -> int:
        return -(-percent * score // 100)

    def seek_negatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, high = index.value.bounds(matrix(batch["v"], dims))
            out = []
            for i, r in enumerate(batch.itertuples()):
                least, most = min(lowest(int(t)) for t in r.targets), max(r.targets)
                out += [(r.id, r.label, r.v, a, b, r.targets) for a, b in visits(high[0][i], high[1][i], least)
                        if low[0][i][a] + low[1][i][b] <= most]
            yield pd.DataFrame(out, columns=["id", "label", "v", "a", "b", "targets"])

    def other_label(ids, labels, score, anchor):
        other = labels != anchor.label
        return [(anchor.id, int(t), int(ids[j]), int(score[j])) for t in anchor.targets
                for j in best(score, ids, other & (score <= t) & (score >= lowest(int(t))), negatives)]

    # Positives of equal score share a window.
    targets = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("targets"))
    hard = _search(cells, rows, asked.join(targets, "id").mapInPandas(seek_negatives, visit), other_label, dims,
                   "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    ranked = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
