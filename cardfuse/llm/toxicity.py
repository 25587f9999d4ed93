"""Toxicity scores from two Kneser-Ney models of word pairs, one of toxic and one of ordinary text.

A class model counts the different texts of that class that hold a pair of neighbouring words, so copies count
once, and takes a discount off each count. A word after another one that the class has rarely or never seen
backs off to the word alone, and a word alone to the whole corpus:

* what the discounts free goes to the pairs that the class should hold if it were like both classes together;
* a word alone is as likely as the number of different words that it follows in the class makes it, not as it
  is frequent: "Francisco" is frequent, but follows one word only;
* the rarer a word is in the whole corpus, the more its likelihood is the shared one, so a rare expression gets
  a ratio near one unless much speaks for it.

A toxic document is mostly ordinary text. Its likelihood is therefore that of a mixture, in which a small share
of the words comes from the toxic model. Every word adds the log ratio of that mixture to the ordinary model, for
or against, and the sum is divided by a power of the length. Strength of the backoff, share, power and the value
that becomes a score of one half are those that best separate the labelled documents when each is scored by a model
that was counted without it. When none separates them, no document scores one half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfuse.llm.naming import unused
from cardfuse.session import staged

# Labelled documents of each class that the class models are counted on, at most, and characters in all of them.
LABELLED_PER_CLASS, LABELLED_CHARACTERS = 8_000, 60_000_000
# Choices for the expected number of texts with a word at which half of its likelihood is the shared one.
BACKOFFS = (0.1, 0.3)
# Number of texts that speak for what both classes together say of a pair.
PAIR_BACKOFF = 30.0
# Choices for the share of a toxic document's words that the toxic model gives.
SHARES = (0.002, 0.01)
# Choices for the power by which a document's length enters its score.
LENGTH_POWERS = (0.5, 0.75, 1.0)
# Labelled texts are dealt into so many folds; each is scored by a model of the others.
FOLDS = 4
# A threshold separates the classes if so many of the texts above it are toxic, and it finds so many of the toxic ones.
PRECISION, RECALL = 0.8, 0.2
# How much more a toxic text that is found counts than an ordinary one that is spared.
RECALL_WEIGHT = 2.0
# Counted words or pairs that a Python worker holds before it passes them on.
HELD = 300_000

WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


class Vocabulary:
    """The known words. Their table is built where texts are scored; the Spark driver only passes the words on."""

    def __init__(self, known: pa.Array | pa.ChunkedArray):
        self.known = known

    def __len__(self) -> int:
        return len(self.known)

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {w: i for i, w in enumerate(self.known.to_pylist())}

    def at(self, tokens: list[str]) -> np.ndarray:
        """The number of each word of a text, -1 for unknown ones."""
        return np.array([self.numbers.get(w, -1) for w in tokens], dtype=np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """How much likelier toxic text makes each word, and each word after another one, than ordinary text does.

    ``after`` holds for known pairs, in the order of ``pairs``, by how much the word before changes the ratio of
    the second word. A pair is the number of its first word times the number of words, plus that of its second.
    """

    vocabulary: Vocabulary
    ratio: np.ndarray
    pairs: np.ndarray
    after: np.ndarray
    share: float = SHARES[0]
    power: float = 1.0
    half: float = math.inf

    def ratios(self, at: np.ndarray) -> np.ndarray:
        """The ratio of every word of a text, given by its numbers; 1 for unknown ones."""
        found = np.where(at >= 0, self.ratio[at], 1.0) if len(self.ratio) else np.ones(len(at))
        if len(self.pairs) and len(at) > 1:
            keys = at[:-1] * len(self.ratio) + at[1:]
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = (self.pairs[place] == keys) & (at[:-1] >= 0) & (at[1:] >= 0)
            found[1:] *= np.where(known, self.after[place], 1.0)
        return found

    def score(self, text: str | None) -> float:
        tokens = words(text)
        if not tokens or not len(self.vocabulary):
            return 0.0
        raw = float(np.log1p(self.share * (self.ratios(self.vocabulary.at(tokens)) - 1)).sum()) / (len(tokens) + 20) ** self.power
        return (1 + math.tanh(raw / self.half - 1)) / 2


# Gives every text a score of 0.
NOTHING_KNOWN = ToxicityModel(Vocabulary(pa.array([], pa.string())), np.ones(0), np.zeros(0, dtype=np.int64), np.ones(0))


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more."""
    n = [max(1, counts_of_counts.get(i, 0)) for i in range(5)]
    y = n[1] / (n[1] + 2 * n[2])
    return [0.0, *(min(float(i), max(0.1, i - (i + 1) * y * n[i + 1] / n[i])) for i in (1, 2, 3))]


def document_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``word, n_docs`` over the whole corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch["text"]:
                seen.update(set(words(text)))
                if len(seen) > HELD:
                    yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
                    seen.clear()
            if seen:
                yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n_docs")))


# The models: one counted on all labelled texts, and one without each fold.
PARTS = (-1, *range(FOLDS))


def _column(label: int, part: int) -> str:
    return f"n_{label}" if part < 0 else f"n_{label}_without_{part}"


def pair_counts(texts: DataFrame) -> DataFrame:
    """``before, word`` and, for each class and model, the number of texts that hold the word right after the other."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[tuple[str, str, int, int]] = Counter()
            for text, label, fold in zip(batch["text"], batch["label"], batch["fold"]):
                tokens = words(text)
                # The first word follows the beginning of the text.
                seen.update((a, b, label, fold) for a, b in set(zip(["", *tokens], tokens)))
                if len(seen) > HELD:
                    yield table(seen)
                    seen.clear()
            if seen:
                yield table(seen)

    def table(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["before", "word", "label", "fold", "n"])

    counted = [F.sum(F.when((F.col("label") == k) & (F.col("fold") != part), F.col("n")).otherwise(0)).alias(_column(k, part))
               for k in (0, 1) for part in PARTS]
    return (texts.select("text", "label", "fold").mapInPandas(count, "before string, word string, label int, fold int, n bigint")
            .groupBy("before", "word").agg(*counted))


def likelihood(contexts: np.ndarray, shared: np.ndarray, backoff: float) -> np.ndarray:
    """Likelihood of every word in a class, from the number of different words that it follows there."""
    off = np.array(discounts(Counter(contexts.tolist())))[np.minimum(contexts, 3)]
    total = max(1, contexts.sum())
    own = (contexts - off + off.sum() * shared) / total
    trust = total * shared / (total * shared + backoff)
    return trust * own + (1 - trust) * shared


def pair_likelihood(n_texts: np.ndarray, both: np.ndarray, total: int, off: list[float], backoff: float = PAIR_BACKOFF) -> np.ndarray:
    """How much likelier pairs are in a class than in both classes together, whose shares are ``both``.

    ``total`` and ``off`` are the class's number of pairs and its discounts. What a discount frees goes to the
    pairs that the class is expected to hold.
    """
    expected = total * both
    kept = n_texts - np.array(off)[np.minimum(n_texts, 3)] + off[1] * -np.expm1(-expected)
    return (kept + backoff) / (expected + backoff)


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int) -> DataFrame:
    """``label, text, fold`` of a bounded number of labelled documents, chosen by a hash of the id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL")
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = known.where("label = 1").orderBy(order, "id").limit(per_class).unionByName(
        known.where("label = 0").orderBy(order, "id").limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    before = Window.partitionBy("label").orderBy(order, "id").rowsBetween(Window.unboundedPreceding, -1)
    sized = texts.select("id", "label", F.length("text").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    fits = sized.where(F.col("before") <= LABELLED_CHARACTERS // 2).select("id").distinct()
    # Copies count once and share a fold.
    return staged(texts.join(fits, "id").select("label", "text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")).distinct(), "toxicity-sample")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", per_class: int = LABELLED_PER_CLASS) -> ToxicityModel:
    """Count both class models and set the threshold.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1) of the documents that may be learnt from.
    At most ``per_class`` of each class are used, and ``LABELLED_CHARACTERS`` in all, chosen by a hash of the id.
    The shared counts cover every document. Words that no labelled text holds speak for neither class, nor does a
    pair that a single text holds beyond its second word. Without labels of both classes every score is 0.
    """
    sample = _sample(docs, labels, id_col, text_col, label_col, per_class)
    pairs = staged(pair_counts(sample), "pair-counts")
    columns = [_column(k, part) for k in (0, 1) for part in PARTS]
    shared = staged(document_counts(docs, text_col), "document-counts")
    everywhere = float(shared.agg(F.sum("n_docs")).first()[0] or 1)
    contexts = pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).cast("int").alias(c) for c in columns))
    vocabulary = staged(contexts.join(shared, "word").withColumn("number", F.monotonically_increasing_id()), "vocabulary")
    # The words and pairs come from a bounded amount of labelled text; pairs reach the driver as numbers only.
    known = vocabulary.orderBy("number").toArrow()
    contexts = {c: known[c].to_numpy() for c in columns}
    if not contexts["n_0"].any() or not contexts["n_1"].any():
        return NOTHING_KNOWN
    terms = Vocabulary(known["word"].combine_chunks())
    base = known["n_docs"].to_numpy() / everywhere
    first = vocabulary.select(F.col("word").alias("before"), F.col("number").alias("first"))
    several = (pairs.where("n_0 + n_1 > 1").join(first, "before").join(vocabulary.select("word", F.col("number").alias("second")), "word")
               .select("first", "second", *(F.col(c).cast("smallint") for c in columns)).toArrow())
    first, second = (np.searchsorted(known["number"].to_numpy(), several[c].to_numpy()) for c in ("first", "second"))
    keys = first * np.int64(len(terms)) + second
    order = np.argsort(keys)
    keys, seen = keys[order], {c: several[c].to_numpy()[order] for c in columns}
    del known, several, first, second, order
    totals = pairs.agg(*(F.sum(c).alias(c) for c in columns), *(F.count_if(F.col(c) == i).alias(f"{c}_{i}") for c in columns for i in range(1, 5))).first()

    def ratio(part: int, backoff: float) -> np.ndarray:
        ordinary, toxic = (likelihood(contexts[_column(k, part)], base, backoff) for k in (0, 1))
        return (toxic / ordinary).astype(np.float32)

    def after(part: int) -> np.ndarray:
        names = [_column(k, part) for k in (0, 1)]
        both = (seen[names[0]].astype(np.int64) + seen[names[1]]) / max(1, totals[names[0]] + totals[names[1]])
        ordinary, toxic = (pair_likelihood(seen[c], both, totals[c], discounts({i: totals[f"{c}_{i}"] for i in range(1, 5)})) for c in names)
        return (toxic / ordinary).astype(np.float32)

    sent = docs.sparkSession.sparkContext.broadcast(
        (terms, keys, {part: ([ratio(part, backoff) for backoff in BACKOFFS], after(part)) for part in range(FOLDS)}))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def sums(text: pd.Series, fold: pd.Series) -> pd.Series:
        """Number of words, and the sum of their log ratios under each choice."""
        known, at, each = sent.value
        choices = {part: [ToxicityModel(known, ratio, at, after) for ratio in ratios] for part, (ratios, after) in each.items()}
        found = []
        for at_word, part in zip(map(known.at, map(words, text)), fold):
            ratios = [m.ratios(at_word) - 1 for m in choices[part]]
            found.append([float(len(at_word)), *(float(np.log1p(share * r).sum()) for r in ratios for share in SHARES)])
        return pd.Series(found)

    scored = sample.select("label", sums("text", "fold").alias("sums")).toArrow()
    summed, label = np.array(scored["sums"].to_pylist()), scored["label"].to_numpy()
    sent.destroy()
    # Arrow keeps freed memory for itself otherwise, and the Spark driver may have little.
    pa.default_memory_pool().release_unused()
    choices = list(product(enumerate(product(BACKOFFS, SHARES), 1), LENGTH_POWERS))
    found = [best_threshold(summed[:, i] / (summed[:, 0] + 20) ** power, label) for (i, _), power in choices]
    best = max(range(len(choices)), key=lambda i: found[i][:2])
    (_, (backoff, share)), power = choices[best]
    return ToxicityModel(terms, ratio(-1, backoff), keys, after(-1), share, power, found[best][2])


def best_threshold(raw: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """The largest F-measure, the gap it is cut in as a share of the threshold, and the threshold halfway across.

    Only thresholds that separate the classes count; without one it is infinite.
    """
    if not label.any():
        return 0.0, 0.0, math.inf
    order = np.argsort(-raw, kind="stable")
    raw, hits = raw[order], np.cumsum(label[order])
    above = np.arange(1, len(raw) + 1)
    ends = np.append(raw[:-1] > raw[1:], True) & (raw > 0) & (hits >= PRECISION * above) & (hits >= RECALL * label.sum())
    if not ends.any():
        return 0.0, 0.0, math.inf
    f = np.where(ends, (1 + RECALL_WEIGHT) * hits / (above + RECALL_WEIGHT * label.sum()), -1)
    at = int(f.argmax())
    below = max(raw[at + 1], 0.0) if at + 1 < len(raw) else 0.0
    half = (raw[at] + below) / 2
    return float(f[at]), float((raw[at] - below) / half), float(half)


def _scorer(docs: DataFrame, model: ToxicityModel):
    sent: Broadcast[ToxicityModel] = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in text], dtype="float64")
    return score


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``out``; 0 for NULL, empty and wordless texts."""
    return docs.withColumn(out, _scorer(docs, model)(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all others stay as they are, NULL and empty texts too."""
    score = unused(docs, "toxicity")
    return toxicity(docs, model, text_col, score).where(F.col(score) < threshold).drop(score)
