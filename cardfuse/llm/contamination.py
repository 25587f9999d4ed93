"""Benchmark decontamination: find the words of documents that repeat a benchmark item.

Every item is cut into windows of 13 consecutive words. The windows are sent to
the executors as one hash table over word numbers; documents are scanned as
word numbers too, and only runs of benchmark words as long as a window are
looked up. The lookup compares the whole window, so a hit is exact.

The table's size is checked before it is sent: items beyond the bound are
dealt into several tables, and the documents are scanned once with each.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfuse.llm.naming import unused
from cardfuse.session import staged

WINDOW = 13
# Text of benchmark items that one broadcast table may hold.
TABLE_BYTES = 32_000_000

# Runs of digits, a-z and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SPANS = T.ArrayType(T.StructType().add("first", "integer").add("last", "integer"))
HITS = T.StructType().add("n_words", "long").add("spans", SPANS).add("items", T.ArrayType(T.StringType()))


def words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text, A-Z in lower case."""
    return WORD.findall(text.lower()) if text else []


class WindowIndex:
    """The windows of benchmark items, each a run of word numbers, with the ids of their items."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, list[str]]] = {}
        for item, text in items:
            tokens = words(text)
            if not tokens:
                continue
            size = min(window, len(tokens))
            run = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in tokens], np.int32).tobytes()
            table = self.windows.setdefault(size, {})
            for i in range(len(tokens) - size + 1):
                owners = table.setdefault(run[4 * i:4 * (i + size)], [])
                if item is not None and item not in owners:
                    owners.append(item)

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, spans of hit words (last one included) and the items found."""
        tokens = words(text)
        if not tokens or not self.windows:
            return len(tokens), [], []
        run = np.fromiter(map(self.numbers.get, tokens, [0] * len(tokens)), np.int32, len(tokens))
        breaks = np.flatnonzero(run == 0)
        starts, ends = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(run)]))
        long = ends - starts >= min(self.windows)
        raw, spans, items = run.tobytes(), [], set()
        for first, end in zip(starts[long].tolist(), ends[long].tolist()):
            for size, table in self.windows.items():
                for i in range(first, end - size + 1):
                    owners = table.get(raw[4 * i:4 * (i + size)])
                    if owners is not None:
                        spans.append((i, i + size - 1))
                        items.update(owners)
        return len(tokens), _merged(spans), sorted(items)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(a, b) for a, b in out]


def _scanner(index):
    @F.pandas_udf(HITS)
    def scan(text: pd.Series) -> pd.DataFrame:
        found = [index.value.scan(t) for t in text]
        return pd.DataFrame({
            "n_words": [n for n, _, _ in found],
            "spans": [[{"first": a, "last": b} for a, b in spans] for _, spans, _ in found],
            "items": [items for _, _, items in found],
        })
    return scan


@F.pandas_udf(SPANS)
def _united(spans: pd.Series) -> pd.Series:
    """Spans found with several tables, without overlaps."""
    return pd.Series([[{"first": a, "last": b} for a, b in _merged([(s["first"], s["last"]) for s in found])]
                      for found in spans])


def _hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def with_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW, table_bytes: int = TABLE_BYTES,
                       out: str = "contamination") -> DataFrame:
    """``docs`` with a struct ``out``: ``n_words, n_hit, spans, items, contaminated``.

    A word is hit when it lies in an occurrence of a window; an item of fewer than
    ``window`` words, but not none, is one window. A document is contaminated when
    at least one word and a twentieth of its words are hit. ``spans`` are word
    positions. NULL and empty texts have no words; items without an id count for
    hits but are not listed; repeated items count once.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tables = max(1, math.ceil(held / table_bytes))
    names = [f"{out}_hits_{k}" for k in range(tables)]
    for k, name in enumerate(names):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(tables)) == k).toLocalIterator()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([(r.item, r.text) for r in part], window))
        docs = docs.withColumn(name, _scanner(index)(F.col(text_col).cast("binary")))
        if k + 1 < tables:
            docs = staged(docs, "scanned")
    spans = F.col(names[0])["spans"] if tables == 1 else _united(F.flatten(F.array(*(F.col(n)["spans"] for n in names))))
    n_words, n_hit = F.col(names[0])["n_words"], _hit_words(F.col(f"{out}_spans"))
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n)["items"] for n in names)))))
    return (docs.withColumn(f"{out}_spans", spans)
            .withColumn(out, F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), F.col(f"{out}_spans").alias("spans"),
                                      found.alias("items"), ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated")))
            .drop(*names, f"{out}_spans"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, hit words, the number and a digest of the items found, and the verdict."""
    hit = F.col("contamination")
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ",").cast("binary"), 256).alias("items_sha256"),
        hit["contaminated"].alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all others stay as they are."""
    found = unused(docs, "contamination")
    return with_contamination(docs, benchmark, out=found).where(~F.col(found)["contaminated"]).drop(found)
