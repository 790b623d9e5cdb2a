"""Archives read back what was written, and damage is found. Pages are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from orderlens.llm import queries, warc

SCHEMA = "page_id long, url string, html string, payload string, digest string"


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    rng = random.Random(1)
    texts = ["<html>" + " ".join(rng.choice(("<p>", "wörd", "text", "</p>", "\r\n\r\n", "\0")) for _ in range(rng.randint(0, 400)))
             for _ in range(80)]
    texts += [None, "", texts[3], texts[3], texts[4], "P*M\x18\0\0\0\0", "x" * 500_000, "\U0001f600"]
    return [(i, None if i % 9 == 0 else f"http://a.test/ü?q={i}\r\nWARC-Type: x", t, "c", "d") for i, t in enumerate(texts)]


def expected(rows: list[tuple], least: int = 0) -> set[tuple]:
    last = {t or "": i for i, _, t, *_ in rows}
    return {(i, len((t or "").encode()), sha1(t), *(("response", None) if last[t or ""] == i or len((t or "").encode()) < least
             else ("revisit", last[t or ""]))) for i, _, t, *_ in rows}


@pytest.mark.parametrize("size, least", [(32_000_000, 0), (3_000, 0), (32_000_000, 2000)])
def test_records_come_back(spark, pages, tmp_path, monkeypatch, size, least):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", size)
    table, folder = spark.createDataFrame(pages, SCHEMA).repartition(3), str(tmp_path / "archives")
    warc.write_archives(table, folder, min_revisit_bytes=least)
    read = warc.read_archives(spark, folder)
    assert {tuple(r) for r in queries.archived_pages(read).drop("problem").collect()} == expected(pages, least)
    assert read.count() == len(pages) and read.where("problem IS NOT NULL").count() == 0
    payloads = {r.record_id: bytes(r.payload) for r in read.where("record_type = 'response'").collect()}
    texts = {f"urn:page:{i}": (t or "").encode() for i, _, t, *_ in pages}
    assert payloads == {name: texts[name] for name in payloads}


def test_other_tools_can_read_an_archive(spark, pages, tmp_path):
    """Decompressing the whole file at once, with the dictionary given, yields the records in order."""
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(1), folder)
    content = bytes(spark.read.format("binaryFile").load(folder).first().content)
    size = int.from_bytes(content[4:8], "little")
    assert content[:4] == b"\x5d\x2a\x4d\x18" and size > 0
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
    with decoder.stream_reader(content, read_across_frames=True) as stream:
        assert stream.read() == b"".join(warc.frames(content))


def test_damage_is_reported(pages):
    good = warc._record("urn:page:1", None, "http://a.test", "tëxt".encode(), "2020-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == "tëxt".encode()
    for old, new in ((b"WARC/1.1", b"HTTP/1.1"), (b"WARC-Date", b"Date"), (b"Content-Length: 5", b"Content-Length: 6"),
                     (b"WARC-Type: ", b"WARC-Type "), (b"t\xc3\xab", b"t\xc3\xac"), (b"xt\r\n", b"xt"), (b"\r\n\r\n", b"")):
        assert old in good
        with pytest.raises(ValueError):
            warc.parse_record(good.replace(old, new))
    frame = zstandard.ZstdCompressor().compress(good)
    assert [r.get("problem") for r in warc._records(frame * 2)] == [None, None]
    cut = list(warc._records(frame * 2 + frame[:-9]))
    assert [bool(r.get("problem")) for r in cut] == [False, False, True]
    assert list(warc._records(b"not an archive"))[0]["problem"].startswith("broken archive")


def test_odd_rows(spark, tmp_path):
    rows = [(None, "u", "same"), (1, "u", "same"), (1, "u", "same"), (1, "u", "other"), (2, None, "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = queries.archived_pages(warc.read_archives(spark, str(tmp_path / "a"))).select("page_id", "record_type", "refers_to")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (None, "response", None), (1, "revisit", 2), (1, "revisit", 2), (1, "response", None), (2, "response", None)]))
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).where(F.col("problem").isNull()).count() == 0
