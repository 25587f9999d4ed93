"""Token counts of documents under a public tokenizer.

Only lengths leave the Python workers. Texts are cut where the tokenizer can
never join two tokens: at a space, tab or line break for tokenizers that drop
white space. The pieces of a batch are counted once each, in calls of a bounded
number of bytes, and a worker remembers them; a very long text is therefore no
larger a unit of work than a short one.

Other tokenizers of the same library encode whole texts, in calls of a bounded
number of bytes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LIMIT = 2048
CALL_BYTES = 1_000_000
REMEMBERED = 500_000

SPACES = re.compile(r"[ \t\n\r]+")


def drops_white_space(definition: str) -> bool:
    """Whether the tokenizer's first split keeps matches of a pattern that cannot hold white space."""
    pre = json.loads(definition).get("pre_tokenizer") or {}
    first = (pre.get("pretokenizers") or [pre])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    apart = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert", False)
    return bool(apart and r"[^\s" in pattern and " " not in pattern and r"\s+" not in pattern)


class Counter:
    """Counts tokens of texts with the tokenizer that a definition (the JSON text) describes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = drops_white_space(definition)
        self.known: dict[str, int] = {"": 0}

    def _lengths(self, texts: list[str]) -> Iterator[int]:
        batch, size = [], 0
        for text in texts:
            batch.append(text)
            size += len(text) + 16
            if size >= CALL_BYTES:
                yield from map(len, self.tokenizer.encode_batch(batch, add_special_tokens=False))
                batch, size = [], 0
        if batch:
            yield from map(len, self.tokenizer.encode_batch(batch, add_special_tokens=False))

    def count(self, texts: list[str | None]) -> list[int]:
        if not self.by_piece:
            return list(self._lengths([t or "" for t in texts]))
        out: list[int] = []
        for part in _by_size(texts):
            if len(self.known) > REMEMBERED:
                self.known = {"": 0}
            pieces = [SPACES.split(t) if t else [] for t in part]
            new = list(set().union(*pieces) - self.known.keys())
            self.known.update(zip(new, self._lengths(new)))
            out += [sum(map(self.known.__getitem__, p)) for p in pieces]
        return out


def _by_size(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts in lists of about ``CALL_BYTES`` characters."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= CALL_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


@lru_cache(maxsize=1)
def _counter(definition: str) -> Counter:
    return Counter(definition)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document; NULL texts count as empty.

    ``tokenizer_file`` is read once by the caller's process and sent along, so executors need no copy.
    Begin and end tokens are not added; special strings inside a text are handled as the tokenizer does by default.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("bigint")
    def n_tokens(text: pd.Series) -> pd.Series:
        return pd.Series(_counter(definition.value).count(text.tolist()), dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
