"""WARC archives compressed record by record with a shared Zstandard dictionary.

Web pages are short and alike, so compressed one by one they shrink far less than together. A dictionary
built from some of the records makes up for that and still lets a reader unpack any single record. Each
archive carries the dictionary itself, in a skippable frame at its start, so it can be read without other
files. Every record is a Zstandard frame of its own.

Spark's text writer stores the archives, with its commit protocol and on any file system Spark can write to:
a line is one frame, and the line separator is an empty skippable frame, which readers pass over.

Records whose payload was archived already are *revisit* records: they name the earlier record and hold the
response's headers only.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfuse.session import staged

# Payloads from this size on are archived once.
REVISIT_BYTES = 1000
# Bytes of records, about, that one archive holds before compression.
ARCHIVE_BYTES = 64_000_000
# Bounds of the dictionary, and of the records that it is built from.
DICTIONARY_BYTES, SAMPLE_RECORDS, SAMPLE_RECORD_BYTES = 110_000, 1_000, 64_000
LEVEL = 3

# Magic numbers of skippable frames: that of the dictionary, and one without a meaning.
DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")
EMPTY_FRAME = bytes.fromhex("502a4d18") + bytes(4)

CHUNK = 1 << 14
RECORD = ("record_id string, record_type string, url string, date string, refers_to string, payload binary, "
          "payload_bytes bigint, payload_digest string, intact boolean")


def dictionary(payloads: DataFrame) -> bytes:
    """A Zstandard dictionary for records like these (``key, payload``); empty when they are too few to build one.

    It is built in one task from at most ``SAMPLE_RECORDS`` records of at most ``SAMPLE_RECORD_BYTES`` bytes,
    chosen by the hash of their key. Longer records gain little from a dictionary.
    """
    sample = (payloads.where(F.octet_length("payload").between(1, SAMPLE_RECORD_BYTES))
              .orderBy(F.xxhash64("key"), "key").limit(SAMPLE_RECORDS))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = [bytes(p) for batch in batches for p in batch["payload"]]
        try:
            built = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
        except (ValueError, zstandard.ZstdError):
            built = b""
        yield pd.DataFrame({"dictionary": [built]})

    return max((bytes(r.dictionary) for r in sample.select("payload").coalesce(1).mapInPandas(build, "dictionary binary").collect()),
               default=b"")


def earlier_copies(payloads: DataFrame) -> DataFrame:
    """``key, digest, refers_to`` for every payload that another row holds too, except the one of greatest key.

    ``payloads`` has ``key, bytes, digest``. The greatest key per payload is found before the shuffle, so a
    payload that very many rows share costs one row per task; it is then written, which lets Spark split
    the join by digest where one of them dominates.
    """
    large = payloads.where(F.col("bytes") >= REVISIT_BYTES)
    kept = staged(large.groupBy("digest", "bytes").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"), "archived-payloads")
    return large.join(kept, ["digest", "bytes"]).where("key < refers_to").select("key", "digest", "refers_to")


def _record(key: str | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record: its headers, the response's headers, and the payload unless it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:record:{quote(key or '')}>"),
              ("WARC-Date", date),
              # Characters that would end the line, or that addresses cannot hold, are percent-encoded.
              *([("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~"))] if url else []),
              ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:record:{quote(refers_to)}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html",
                   date: datetime.datetime | None = None) -> None:
    """Write a record for every row into archives below ``folder``, which must not exist yet.

    ``key`` names the records. The payload is the UTF-8 text of ``body``; NULL counts as empty. Rows with equal
    payloads of ``REVISIT_BYTES`` or more are archived once, by the row of greatest key; the others revisit it.
    Rows that share that key, or have none, are archived too. A NULL or empty ``url`` is left out. ``date`` is
    when the pages were fetched, by default now. Without rows no record is written.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(body), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload").alias("digest")
    sized = staged(rows.select("key", F.octet_length("payload").cast("bigint").alias("bytes"), digest), "payloads")
    archives = 1 + (sized.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES
    shared = spark.sparkContext.broadcast(dictionary(rows.select("key", "payload")))
    when = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = shared.value
        prepared = zstandard.ZstdCompressionDict(held) if held else None
        if prepared:
            prepared.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared)
        frames = [DICTIONARY_FRAME + len(held).to_bytes(4, "little") + held] if held else []
        copy = None
        for batch in batches:
            for k, address, payload, digest, refers_to in batch.itertuples(index=False, name=None):
                if payload is None:
                    copy = k, digest, refers_to
                    continue
                known = copy[2] if copy and copy[:2] == (k, digest) else None
                frames.append(compressor.compress(_record(k, address, when, bytes(payload), digest, known)))
            if len(batch):
                yield pd.DataFrame({"frame": frames})
                frames = []

    # Each revisit's row without a payload comes right before the pages that it is about, so one shuffle does.
    copies = earlier_copies(sized).select("key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                                          "digest", "refers_to").distinct()
    records = (rows.select("*", digest, F.lit(None).cast(copies.schema["refers_to"].dataType).alias("refers_to")).unionByName(copies)
               .repartition(archives, "key", "digest").sortWithinPartitions("key", "digest", F.col("payload").isNotNull())
               .select(F.col("key").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")))
    (records.mapInPandas(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME.decode()).text(folder))


def unpacked(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, each unpacked by itself; a leading dictionary frame is used for all of them."""
    view, at, held = memoryview(archive), 0, None
    if archive[:4] == DICTIONARY_FRAME:
        at = 8 + int.from_bytes(archive[4:8], "little")
        held = bytes(view[8:at])
        if held[:4] == zstandard.FRAME_HEADER:
            held = zstandard.ZstdDecompressor().decompress(held)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held) if held else None)
    while at < len(archive):
        if 0x50 <= archive[at] <= 0x5F and archive[at + 1:at + 4] == EMPTY_FRAME[1:4]:
            at += 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("archive ends inside a record")
            piece = view[at:at + CHUNK]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parsed(record: bytes) -> tuple:
    """The columns of :func:`read_archives` for one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([^:\r\n]+): *([^\r\n]*)", head.decode()))
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    intact = revisit or (len(payload) == length and hashlib.sha1(payload).hexdigest() == digest)

    def name(field: str) -> str | None:
        value = fields.get(field)
        return unquote(value.removeprefix("<urn:record:").removesuffix(">")) or None if value else None

    return (name("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"],
            name("WARC-Refers-To"), None if revisit else payload, length, digest, intact)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives below ``folder``.

    Columns: ``record_id`` (NULL when written without a key), ``record_type`` (``response`` or ``revisit``), ``url, date, refers_to`` (the record that a
    revisit repeats), ``payload`` (NULL for revisits), ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1)
    of the full payload, and ``intact``: whether an archived payload has the length and digest that its record states.
    A damaged archive fails the job.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in unpacked(bytes(archive)):
                    rows.append(parsed(record))
                    size += len(record)
                    if size > 16_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(records, RECORD)
