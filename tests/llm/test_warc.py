"""WARC archives: exact round trips of made-up pages, and the archives as other readers see them."""

from __future__ import annotations

import glob
import hashlib
import random

import pytest
import zstandard

from cardfuse.llm import warc
from tests.conftest import scratch_dir

PAGES = "page_id long, url string, html string, key string"


def page(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return "<html><body>" + "".join(f"<p class='text'>{rng.choice(['née', 'Zoë', 'plain'])} {rng.random()}</p>" for _ in range(n)) + "</body></html>"


@pytest.mark.parametrize("archive_bytes", [warc.ARCHIVE_BYTES, 50_000])
def test_round_trip(spark, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    # One page in three is a copy; the last rows are odd ones.
    rows = [(i, f"https://example.org/{i}", page(0 if i % 3 == 0 else i), "k") for i in range(240)]
    rows += [(300, None, None, None), (301, "", "", None), (302, "https://example.org/a b\r\nWARC-Type: x", "short", "k"),
             (303, "u", "short", "k"), (304, "u", page(1, 9000), "k"), (305, "u", "P*M\x18\0\0\0\0" * 300 + "\r\n\r\n", "k")]
    folder = f"{scratch_dir()}/archives"
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(5), folder)
    got = {int(r.record_id): r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for i, url, html, _ in rows:
        payload = (html or "").encode()
        same = [j for j, _, other, _ in rows if other == html] if len(payload) >= warc.REVISIT_BYTES else [i]
        r = got[i]
        assert (r.payload_bytes, r.payload_digest, r.intact) == (len(payload), hashlib.sha1(payload).hexdigest(), True)
        assert (r.record_type, r.refers_to) == (("response", None) if i == max(same) else ("revisit", str(max(same))))
        assert r.payload == (payload if i == max(same) else None)
    assert got[0].url == "https://example.org/0" and got[300].url is None
    assert got[302].url == "https://example.org/a%20b%0D%0AWARC-Type:%20x"


def test_archives_are_plain_zstandard_frames(spark):
    folder = f"{scratch_dir()}/archives"
    rows = [(i, "u", page(i), "k") for i in range(300)]
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder)
    archives = [open(f, "rb").read() for f in glob.glob(f"{folder}/part-*")]
    assert all(a[:4] == warc.DICTIONARY_FRAME for a in archives)
    held = archives[0][8:8 + int.from_bytes(archives[0][4:8], "little")]
    assert zstandard.ZstdCompressionDict(held).dict_id() != 0
    # The library's own reader passes over skippable frames and unpacks the records one after another.
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
    whole = b"".join(reader.stream_reader(a, read_across_frames=True).read() for a in archives)
    assert whole.count(b"WARC/1.1\r\n") == 300
    alone = sum(len(zstandard.compress(record)) for a in archives for record in warc.unpacked(a))
    assert sum(map(len, archives)) - len(held) * len(archives) < alone


def test_repeated_and_missing_keys_keep_their_payloads(spark):
    rows = [(1, "u", page(1), "k")] * 2 + [(1, "u", page(2), "k"), (2, "u", page(1), "k"), (None, "u", page(1), "k"), (None, "u", "x", "k")]
    folder = f"{scratch_dir()}/archives"
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder)
    got = sorted((r.record_id or "", r.record_type, r.refers_to or "", r.payload_bytes) for r in warc.read_archives(spark, folder).collect())
    long, other = len(page(1).encode()), len(page(2).encode())
    assert got == sorted([("1", "revisit", "2", long)] * 2 + [("1", "response", "", other), ("2", "response", "", long),
                                                              ("", "response", "", long), ("", "response", "", 1)])


def test_no_pages_and_damaged_archives(spark):
    folder = f"{scratch_dir()}/archives"
    warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(spark, folder).count() == 0
    record = zstandard.compress(b"WARC/1.1\r\n\r\n")
    assert list(warc.unpacked(record + warc.EMPTY_FRAME + record)) == [b"WARC/1.1\r\n\r\n"] * 2
    with pytest.raises(ValueError):
        list(warc.unpacked(record[:-2]))
