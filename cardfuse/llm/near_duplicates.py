"""Near-duplicate documents: a similarity join on the Jaccard index of word n-grams.

Documents whose words are equal form one *text*. MinHash signatures are cut
into bands; texts that agree on a whole band meet in a bucket. Each bucket
names one pivot, its most copied text, and buckets with the same pivot form one
group, so that texts which agree on many bands meet once. Groups are dealt into
blocks of a bounded size, and every two blocks of a group are compared in a
task of their own, on the full n-gram sets.

A task reports how many links each text has and one text that it is connected
with, never the pairs, so the output grows with the texts. Connected components
are the classes.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardfuse.operators.graph import connected_components
from cardfuse.session import staged

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.995
HASHES = 128
# Texts of one pivot, and their characters, that a block holds, about. A task compares two blocks.
BLOCK, BLOCK_CHARS = 400, 4_000_000
# Different n-grams that are compared at a time.
COLUMNS = 4_096
# Word hashes that a Python worker remembers.
REMEMBERED = 300_000

WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def ngrams(tokens: list[str], n: int = NGRAM) -> set[tuple[str, ...]]:
    """The set of ``n`` consecutive words; fewer words, but not none, are one shorter n-gram."""
    if len(tokens) < n:
        return {tuple(tokens)} if tokens else set()
    return set(zip(*(tokens[i:] for i in range(n))))


def jaccard(a: set, b: set) -> float:
    both = len(a & b)
    return both / (len(a) + len(b) - both) if both else 0.0


def banding(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows: the longest bands that still find a pair at ``threshold`` with ``recall``."""
    fit = [(b, r) for r in range(1, hashes + 1)
           if (b := math.ceil(math.log(1 - recall) / math.log(1 - threshold ** r))) * r <= hashes]
    if not fit:
        raise ValueError(f"{hashes} hashes cannot reach a recall of {recall} at {threshold}")
    return fit[-1]


class _WordHashes(dict):
    """64-bit hashes of words, remembered while a worker lives; emptied when it holds too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return value


_HASHES = _WordHashes()


def word_hashes(tokens: list[str]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, tokens), np.uint64, len(tokens))


def gram_hashes(tokens: list[str], n: int) -> np.ndarray:
    """64-bit hashes of the word n-grams; tokens must not be empty."""
    h = word_hashes(tokens)
    size = min(n, len(h))
    grams = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        grams = (grams ^ h[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return grams


def band_hashes(tokens: list[str], n: int, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of the word n-grams."""
    if not tokens:
        return np.empty(0, np.int64)
    # Multiplying by an odd number reorders the 32-bit hashes; rows of a block are reduced together.
    short = (gram_hashes(tokens, n) >> np.uint64(32)).astype(np.uint32)[:, None]
    factors = np.random.default_rng(7).integers(0, 2 ** 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    least = np.min([(short[i:i + 512] * factors).min(axis=0) for i in range(0, len(short), 512)], axis=0)
    least = least.astype(np.uint64).reshape(bands, rows)
    mixed = np.zeros(bands, np.uint64)
    for i in range(rows):
        mixed = (mixed ^ least[:, i]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # One text's words at a time: a batch's words take ten times the room of its texts.
            signed = [(hashlib.md5(" ".join(w).encode()).digest() if w else None, band_hashes(w, n, bands, rows))
                      for w in map(words, batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "text_key": [k for k, _ in signed], "bands": [b for _, b in signed]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(sign, f"id {kind}, text_key binary, bands array<bigint>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Values of a single set are shared with no other.
    owner, column = owner[owners[column] > 1], (np.cumsum(owners > 1) - 1)[column[owners[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int((owners > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[part], column[part] - first] = 1
        shared += holds @ holds.T
    return shared


def roots(linked: np.ndarray) -> np.ndarray:
    """The first row of the connected component of every row of a symmetric matrix."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i] if root[i] < 0 else [], int)
        while len(reached):
            root[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _links(members: DataFrame, texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """``id, near, n_links``: texts with links, one text that each is connected with, and its number of links.

    ``members`` has ``pivot, id``. Two texts may have several pivots in common; their link counts with
    the smallest of them. A text has a row for each comparison of blocks that finds links of it.
    """
    blocks = (members.join(texts.select("id", "chars"), "id").groupBy("pivot")
              .agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks")))
    pivots = members.groupBy("id").agg(F.collect_list("pivot").alias("pivots"))
    earlier = F.transform(F.filter("pivots", lambda p: p < F.col("pivot")), lambda p: F.xxhash64(p))
    dealt = (members.join(blocks, "pivot").join(pivots, "id").join(texts, "id")
             .select("pivot", "id", "text", earlier.alias("earlier"), "blocks",
                     F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pivot", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                     "block", "id", "text", "earlier"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.unique(gram_hashes(words(t), n)) for t in group["text"]]
        sizes, shared = np.array([len(s) for s in sets]), overlaps(sets)
        linked = (shared / (sizes[:, None] + sizes - shared) >= threshold) & (overlaps(group["earlier"].tolist()) == 0)
        np.fill_diagonal(linked, False)
        if group["a"].iloc[0] != group["b"].iloc[0]:
            block = group["block"].to_numpy()
            linked &= block[:, None] != block
        near = group["id"].to_numpy()[roots(linked)]
        found = pd.DataFrame({"id": group["id"].to_numpy(), "near": near, "n_links": linked.sum(axis=1)})
        return found[found["n_links"] > 0]

    kind = texts.schema["id"].dataType.simpleString()
    return dealt.groupBy("pivot", "a", "b").applyInPandas(compare, f"id {kind}, near {kind}, n_links bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``id_col, class_id, n_links, n_copies`` for every row of ``docs``.

    ``class_id`` is the smallest id among the documents reachable through links of
    ``threshold`` or more. ``n_links`` counts the other texts that are linked with the
    document's own, ``n_copies`` the documents with the same words.

    A document without words (NULL, empty or punctuation only) is a class of its own.
    Rows that share an id are one document and get the same class for the same text; a NULL
    id gets a NULL class unless its text has another document.
    """
    if ngram < 1 or not 0 < threshold < 1:
        raise ValueError("ngram must be positive and threshold between 0 and 1")
    bands, rows = banding(threshold, recall, HASHES)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = staged(_signatures(docs, ngram, bands, rows), "signatures")
    distinct = staged(signed.where("text_key IS NOT NULL").groupBy("text_key")
                      .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_copies"),
                           F.first("bands").alias("bands")), "texts")

    banded = distinct.select("id", "n_copies", F.posexplode("bands")).select(
        "id", "n_copies", F.xxhash64("pos", "col").alias("bucket"))
    buckets = (banded.groupBy("bucket")
               .agg(F.max(F.struct("n_copies", F.xxhash64("id").alias("tie"), "id")).alias("top"),
                    F.count(F.lit(1)).alias("size"))
               .where("size > 1").select("bucket", F.col("top.id").alias("pivot")))
    members = staged(banded.join(buckets, "bucket").select("pivot", "id").distinct(), "members")
    wanted = members.select("id").distinct()
    # The ids grow with the corpus, so they are never sent to every executor.
    texts = staged(docs.join(wanted.hint("merge"), "id", "left_semi").dropDuplicates(["id"])
                   .withColumn("chars", F.length("text")), "compared-texts")
    links = staged(_links(members, texts, ngram, threshold), "near-links")
    classes = connected_components(links, "id", "near")
    degree = links.groupBy(F.col("id").alias("node")).agg(F.sum("n_links").alias("n_links"))
    known = (distinct.select("text_key", F.col("id").alias("node"), "n_copies")
             .join(classes, "node", "left").join(degree, "node", "left")
             .select("text_key", "n_copies", F.coalesce("component", "node").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return (signed.select("id", "text_key").join(known, "text_key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of an earlier document: the smallest id of each class stays.

    Rows with a NULL id stay. Columns and their order do not change.
    """
    found = near_duplicates(docs, id_col, text_col)
    dropped = found.where(F.col("class_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
