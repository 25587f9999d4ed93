"""Quality scores learnt from trusted good documents and unlabelled text.

Positive-unlabelled learning: a small network on measurements of a text's form
minimises the non-negative unbiased risk. Unlabelled text stands for both
classes; the estimated share of good documents (the class prior) takes their
part out of its risk, and an estimate that turns negative is pushed back
instead of followed, which keeps the network from memorising the positives.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfuse.session import staged

# Trusted positives and unlabelled documents that training uses, at most each.
SAMPLE = 20_000
# Labelled documents that set the class prior and the cut, at most.
CHECKED = 20_000
# A document counts as good from this score on.
CUT = 0.7
HIDDEN, STEPS, BATCH, RATE = 16, 3_000, 512, 0.01

# Groups of ASCII characters, by byte value.
UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
PLAIN = np.frombuffer(b" \t\r\n.,;:'\"()-_", np.uint8)


def measurements(text: str | None) -> list[float]:
    """Form of a text: length, kinds of characters, repetition of words and lines. Copes with any text."""
    text = text or ""
    tokens, lines = text.split(), text.split("\n")
    counts, n = Counter(tokens), len(tokens) + 1
    of = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256).tolist()
    upper, lower, digits, beyond = sum(of[UPPER]), sum(of[LOWER]), sum(of[DIGITS]), sum(of[192:])
    letters, size = upper + lower + beyond + 1, sum(of[:128]) + beyond + 1
    symbols = sum(of[:128]) - upper - lower - digits - sum(of[c] for c in PLAIN)
    return [
        np.log1p(n), letters / size, upper / (upper + lower + 1), symbols / n, digits / size,
        of[ord("|")] / n, of[ord(".")] / n, of[ord(",")] / n,
        len(counts) / n ** 0.8, max(counts.values(), default=0) / n, letters / n,
        sum(map(eq, tokens, tokens[1:])) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    shift: float = 0.0

    def logit(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        rows = rows[:, :len(w1)]
        x = np.clip((rows - self.centre) / self.spread, -6, 6)
        return np.tanh(x @ w1 + b1) @ w2 + b2[0] + self.shift

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.logit(np.array([measurements(t) for t in texts])), -30, 30)))


# Gives every text a score of one half.
UNDECIDED = QualityModel(np.zeros(1), np.ones(1), (np.zeros((1, 1)), np.zeros(1), np.zeros(1), np.zeros(1)))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 3) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss."""
    rng = np.random.default_rng(seed)
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    width = unlabelled.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    scaled = [np.clip((rows - centre) / spread, -6, 6) for rows in (positive, unlabelled)]
    for step in range(1, STEPS + 1):
        x = np.concatenate([rows[rng.integers(0, len(rows), BATCH)] for rows in scaled])
        hidden = np.tanh(x @ layers[0] + layers[1])
        p = 1 / (1 + np.exp(-(hidden @ layers[2] + layers[3][0])))
        slope = p * (1 - p) / BATCH
        negative_risk = p[BATCH:].mean() - prior * p[:BATCH].mean()
        # The loss of a positive is 1 - p, that of a negative p.
        slope[:BATCH] *= -2 * prior if negative_risk >= 0 else prior
        slope[BATCH:] *= 1 if negative_risk >= 0 else -1
        back = np.outer(slope, layers[2]) * (1 - hidden ** 2)
        for i, g in enumerate((x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, spread, tuple(layers))


def _best_cut(logit: np.ndarray, good: np.ndarray) -> float:
    """Between the two classes: the cut with the best mean of both classes' hit rates."""
    order = np.argsort(logit, kind="stable")
    logit, good = logit[order], good[order]
    bad_below, good_below = np.cumsum(~good), np.cumsum(good)
    gain = bad_below / max(1, bad_below[-1]) - good_below / max(1, good_below[-1])
    at = int(np.where(np.append(logit[1:] > logit[:-1], False), gain, -1).argmax())
    return float((logit[at] + logit[min(at + 1, len(logit) - 1)]) / 2)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def measured(text: pd.Series) -> pd.Series:
    return pd.Series([measurements(t) for t in text])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = SAMPLE, checked: int = CHECKED) -> QualityModel:
    """Train on at most ``sample`` trusted positives and as many documents of any kind.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1) of the documents that may be learnt from.
    The share of good ones among at most ``checked`` of them estimates the class prior, and the
    cut between the two classes is moved to a score of ``CUT``. Samples are chosen by a hash of the id. Without
    a trusted positive every score is one half.
    """
    order = F.xxhash64(F.col("id").cast("string"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = known.orderBy(order, "id").limit(checked).withColumn("part", F.lit("checked")).unionByName(
        known.where("label = 1").orderBy(order, "id").limit(sample).withColumn("part", F.lit("positive"))).unionByName(
        texts.select("id", F.lit(None).cast("int").alias("label"), F.lit("any").alias("part"))
        .where("id IS NOT NULL").orderBy(order, "id").limit(sample))
    wanted = staged(chosen.groupBy("id").agg(F.max("label").alias("label"), F.collect_set("part").alias("parts")), "quality-sample")
    # At most checked + 2 * sample rows of a few numbers each.
    rows = texts.join(F.broadcast(wanted), "id").select("label", "parts", measured("text").alias("x")).toPandas()
    if rows.empty:
        return UNDECIDED
    x = np.array(rows["x"].tolist())
    part = {name: np.array([name in p for p in rows["parts"]]) for name in ("checked", "positive", "any")}
    if not part["positive"].any():
        return UNDECIDED
    good = rows["label"].to_numpy() == 1
    prior = float(np.clip(good[part["checked"]].mean(), 0.05, 0.95))
    model = train(x[part["positive"]], x[part["any"]], prior)
    cut = _best_cut(model.logit(x[part["checked"]]), good[part["checked"]]) if not good[part["checked"]].all() else 0.0
    return QualityModel(model.centre, model.spread, model.layers, float(np.log(CUT / (1 - CUT))) - cut)


def quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``out``; NULL counts as the empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(text.tolist()), dtype="float64")
    return docs.withColumn(out, score(F.col(text_col)))
