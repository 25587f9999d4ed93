"""SimHash fingerprints of documents, and a search for fingerprints within a Hamming radius.

Every word and every pair of neighbouring words is a term. Each term's 64-bit
hash votes on the bits of the fingerprint with the logarithm of the term's count.
Texts that share most of their terms differ in few bits.

The search cuts fingerprints into blocks. Two of them within the radius agree on
all but ``radius`` blocks, so one table for each choice of the remaining blocks,
keyed by their bits, brings every such pair together; a join verifies the distance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfuse.llm.near_duplicates import word_hashes, words
from cardfuse.session import staged

BITS = 64
# Terms that vote at a time, which bounds the memory for texts with many different words.
VOTERS = 16_384
# Documents are near when their fingerprints differ in at most this many bits; those whose id is divisible by ASKED are searched for.
RADIUS, ASKED = 3, 20
# Documents that one bucket of the id order holds, about, and the most buckets.
BUCKET_ROWS, MOST_BUCKETS = 4_000, 10_000


def fingerprint(text: str | None) -> int:
    """64-bit SimHash of the text's words and word pairs; 0 without words."""
    h = word_hashes(words(text))
    if not len(h):
        return 0
    pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[1:] >> np.uint64(1))
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    terms, counts = np.unique(np.concatenate((h, pairs)), return_counts=True)
    weights, votes = 1 + np.log(counts), np.zeros(BITS)
    for at in range(0, len(terms), VOTERS):
        bits = np.unpackbits(terms[at:at + VOTERS].view(np.uint8).reshape(-1, 8), axis=1)
        votes += weights[at:at + VOTERS] @ (bits * 2.0 - 1)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little")


def likeness(a: int, b: int) -> float:
    """Share of equal bits."""
    return 1 - (a ^ b).bit_count() / BITS


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``bucket, guest, id, text``: the documents dealt into ranges of descending id.

    Within a bucket, sorted by ``guest`` and descending id, every document is followed by the next
    one of the whole order. A range ends with a guest: a copy of the first document of the next
    range, and after the last range of the very first. Only the bounds of the ranges and their first
    ids pass through the driver, ``MOST_BUCKETS`` at most.
    """
    n = docs.count()
    ranges = max(1, min(MOST_BUCKETS, math.ceil(n / BUCKET_ROWS)))
    bounds = sorted(set(docs.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    # NULL ids come last, with the smallest.
    bucket = F.size(F.filter(F.array(*(F.lit(b) for b in bounds)), lambda b: b <= F.col("id"))) if bounds else F.lit(0)
    dealt = docs.withColumn("bucket", F.when(F.col("id").isNull(), 0).otherwise(bucket).cast("int"))
    first = [(r.bucket, r.id) for r in dealt.groupBy("bucket").agg(F.max("id").alias("id")).orderBy("bucket").collect()]
    hosts = [(top, first[(i + 1) % len(first)][0]) for i, (_, top) in enumerate(first) if top is not None]
    guests = docs.sparkSession.createDataFrame(hosts, f"id {docs.schema['id'].dataType.simpleString()}, host int")
    copies = dealt.join(F.broadcast(guests), "id", "left")
    return (copies.withColumn("at", F.explode(F.when(F.col("host").isNull(), F.array(F.struct(F.col("bucket"), F.lit(False).alias("guest"))))
                                              .otherwise(F.array(F.struct(F.col("bucket"), F.lit(False).alias("guest")),
                                                                 F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest"))))))
            .select("at.bucket", "at.guest", "id", "text")
            .repartitionById(ranges, F.col("bucket")).sortWithinPartitions("bucket", "guest", F.desc("id"), "text"))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of the following one."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike they are.

    The edited version ends in the beginning of the next document by descending ``doc_id``; the
    last document is followed by the first. NULL texts count as empty. Fingerprints are 16 hex digits.
    Rows that share an id are ordered by text. ``n_near`` is the number of other documents within ``RADIUS``
    bits, searched for the documents whose id is divisible by ``ASKED`` and NULL for the rest.
    """
    rows = with_next(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for bucket, guest, key, text in zip(batch["bucket"], batch["guest"], batch["id"], batch["text"]):
                own = fingerprint(text)
                if last is not None and last[0] == bucket and not last[1]:
                    _, _, before, previous, known = last
                    changed = edited(previous, text)
                    altered = fingerprint(changed)
                    out.append((None if pd.isna(before) else int(before), len(previous), hashlib.sha256(changed.encode()).hexdigest(),
                                f"{known:016x}", f"{altered:016x}", likeness(known, altered), likeness(known, own)))
                last = bucket, guest, key, text, own
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                             "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    report = staged(rows.mapInPandas(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                              "edited_fingerprint string, near_edited double, near_next double"), "fingerprints")
    return report.join(near_counts(report, F.col("doc_id") % ASKED == 0), "doc_id", "left")


def near_counts(report: DataFrame, asked: Column) -> DataFrame:
    """``doc_id, n_near``: for each of the ``asked`` documents, how many others have a fingerprint within ``RADIUS`` bits.

    Documents with equal fingerprints are counted first and searched once.
    """
    signed = F.conv("fingerprint", 16, -10).cast("bigint")
    known = report.groupBy(signed.alias("fingerprint")).agg(F.count(F.lit(1)).alias("n"))
    queries = report.where(asked).select("doc_id", signed.alias("query")).distinct()
    near = (within_radius(queries.select(F.col("query").alias("fingerprint")), known, RADIUS).join(known, "fingerprint")
            .groupBy("query").agg((F.sum("n") - 1).alias("n_near")))
    return queries.join(near, "query").groupBy("doc_id").agg(F.max("n_near").alias("n_near"))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 3) -> DataFrame:
    """``query, fingerprint, distance``: all distinct fingerprints within ``radius`` bits of each query.

    Both inputs have a BIGINT column ``fingerprint``; equal ones are searched once, so copies cost
    nothing and join back by value. Fingerprints are cut into ``radius + spare`` blocks, and tables are
    keyed by ``spare`` of them: more blocks make longer keys and more tables.
    """
    blocks = radius + spare
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen) for chosen in combinations(range(blocks), spare)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed))).alias("table", "key")
    known = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    asked = queries.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (asked.select(F.col("fingerprint").alias("query"), keys).join(known.select("fingerprint", keys), ["table", "key"])
            .withColumn("distance", distance).where(F.col("distance") <= radius)
            .select("query", "fingerprint", "distance").distinct())
