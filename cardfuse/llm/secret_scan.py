"""Secret scan: keywords first, patterns only where a keyword stands, checksums last.

An Aho-Corasick automaton finds the keywords of all kinds in one pass over the
lower-cased bytes. A kind's pattern is then tried only at its keywords, from
left to right and past the end of its previous match, which finds the same
matches as a search with the pattern over the whole text. Runs of hex digits
have no keyword and are searched for directly. Access tokens that carry a
checksum are reported only when it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfuse.llm.naming import unused

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked_token")
ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")
# Code-hosting and package-registry tokens: a prefix, 30 random characters and a checksum of six.
CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(random_part: bytes) -> str:
    """CRC-32 in base 62, six digits."""
    value, digits = zlib.crc32(random_part), ""
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = DIGITS[d] + digits
    return digits


def _matches(raw: bytes) -> list[tuple[int, int, int]]:
    """``start, kind, end`` in bytes."""
    starts: dict[str, list[int]] = {kind: [] for kind in KEYWORDS}
    # Latin-1 gives one character for each byte.
    for end, (kind, size) in _automaton().iter(raw.lower().decode("latin-1")):
        starts[kind].append(end - size + 1)
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(raw)]
    for kind, pattern in (("assign", ASSIGN), ("access", ACCESS), ("checked_token", CHECKED)):
        past = 0
        for start in sorted(starts[kind]):
            if start < past or not (m := pattern.match(raw, start)):
                continue
            past = m.end()
            if (kind == "assign" and len(m[2]) >= 12 or kind == "access" and past - start >= 18
                    or kind == "checked_token" and checksum(m[1]) == m[2].decode()):
                found.append((start, KINDS.index(kind), past))
    return sorted(found)


def secrets(text: bytes | None) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of every secret of UTF-8 text, in code points, by start and kind."""
    if not text:
        return []
    found = _matches(text)
    if not found or text.isascii():
        return [(KINDS[k], a, b) for a, k, b in found]
    # Every byte but a continuation byte begins a code point.
    at, seen, place = {}, 0, 0
    for p in sorted({p for a, _, b in found for p in (a, b)}):
        seen += len(text[place:p].decode())
        place = at[p] = p
        at[p] = seen
    return [(KINDS[k], at[a], at[b]) for a, k, b in found]


@F.pandas_udf(SPANS)
def secret_spans(text: pd.Series) -> pd.Series:
    """Secrets of a column of UTF-8 bytes; none for NULL."""
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secrets(t)] for t in text])


@F.pandas_udf(T.StringType())
def without_secrets(text: pd.Series) -> pd.Series:
    """Text with every secret replaced by ``[secret]``; overlapping ones by a single mark."""
    def clean(t: str | None) -> str | None:
        if not t:
            return t
        parts, past = [], 0
        for _, start, end in sorted(secrets(t.encode()), key=lambda s: s[1:]):
            if start >= past:
                parts += [t[past:start], "[secret]"]
            past = max(past, end)
        return "".join([*parts, t[past:]])
    return pd.Series([clean(t) for t in text])


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each base kind, a digest of the base spans and the text of all spans.

    A span reads ``kind:start:end`` in code points, the end not included. NULL and empty
    texts have none. Tokens with a checksum are listed in ``spans`` only.
    """
    found = docs.select("doc_id", secret_spans(F.col("text").cast("binary")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("found", lambda s: s["kind"] != "checked_token")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets replaced in ``text`` and ``n_chars`` brought up to date where a text changed."""
    name = unused(docs, "clean")
    clean = docs.withColumn(name, without_secrets("text"))
    if "n_chars" in docs.columns:
        length = F.length(name).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col(name) == F.col("text"), F.col("n_chars")).otherwise(length))
    return clean.withColumn("text", F.col(name)).select(docs.columns)
