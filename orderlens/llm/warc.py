"""Web archives (WARC 1.1) compressed with Zstandard, one frame for each record.

An archive starts with a skippable frame that holds the compression dictionary shared by its records,
so records as small as one page compress well and can still be read one by one. Payloads that
several pages share are stored once; the other records revisit that one.

Archives are written and read by Spark, so they may lie in any store that Spark reaches. Each is
closed once it holds ``ARCHIVE_BYTES``. Writing and reading need memory for one archive and one record
at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 32_000_000
DICTIONARY_BYTES = 65_536
SAMPLE_PAGES, SAMPLE_CHARS = 1000, 16_384   # what the dictionary is trained on

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAME = 0x184D2A50                # the last four bits are free
ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
#: An empty skippable frame. Spark ends each text it writes with a separator; this one leaves the
#: archive valid.
SEPARATOR = "P*M\x18\0\0\0\0"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_RECORDS = ("archive string, record_id string, record_type string, url string, date string, refers_to string, "
            "payload_bytes long, payload_digest string, payload binary, problem string")
_STEP = 1 << 16


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(name: str, refers_to: str | None, url: str | None, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _archives(batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str) -> Iterator[pa.RecordBatch]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=shared)
    opening = (DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary
               if dictionary else b"")
    frames, size = [opening], 0
    for batch in batches:
        for name, refers_to, url, payload in zip(*(batch[c] for c in ("name", "refers_to", "url", "payload"))):
            frames.append(compressor.compress(_record(
                name.as_py(), refers_to.as_py(), url.as_py(), payload.as_py(), date)))
            size += len(frames[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.record_batch({"archive": [b"".join(frames)]})
                frames, size = [opening], 0
    if size:
        yield pa.record_batch({"archive": [b"".join(frames)]})


def train_dictionary(pages: DataFrame, text_col: str = "html") -> bytes:
    """A compression dictionary from at most ``SAMPLE_PAGES`` pages; empty if these are too few to
    learn from. It affects the size of archives only."""
    sample = pages.select(F.substring(text_col, 1, SAMPLE_CHARS)).where(F.length(text_col) > 0).limit(SAMPLE_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in sample.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> None:
    """Writes a record for each row of ``pages`` into archives in the new folder ``folder``.

    The payload is the text in UTF-8, empty for NULL. Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest id is stored as a response and the others revisit
    it. Rows that repeat an id and a payload are treated alike. A NULL id is a response of its own. Record ids
    are ``urn:page:`` and the page's id; characters that a header can't hold are percent-encoded in
    addresses, and a NULL address is ``about:blank``. A table without rows gives an empty folder.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("payload"))
    # Copies are found by digest alone, so no text is moved for it.
    digests = rows.select("id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")).where(
        (F.col("size") >= min_revisit_bytes) & F.col("id").isNotNull())
    first = digests.groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("last")).where(
        "first > last").drop("last")
    revisits = digests.join(first, "digest").where("id < first").select("id", "digest", "first").distinct()
    named = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("name"),
        F.concat(F.lit("urn:page:"), F.col("first").cast("string")).alias("refers_to"), "url", "payload")
    archives = named.mapInArrow(partial(_archives, dictionary=train_dictionary(pages, text_col), date=date),
                                "archive binary")
    # One archive a file. Spark writes the bytes of a text as they are.
    archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1).option(
        "lineSep", SEPARATOR).option("compression", "none").text(folder)


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame, read with the dictionary of the leading skippable frame.
    Raises ``zstandard.ZstdError`` where a frame is broken or cut off."""
    view, at, shared = memoryview(archive), 0, None
    while at < len(view):
        magic, size = (int.from_bytes(view[k:k + 4], "little") for k in (at, at + 4))
        if magic & ~15 == SKIPPABLE_FRAME:
            if at + 8 + size > len(view):
                raise zstandard.ZstdError("skippable frame is cut off")
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(view[8:8 + size])
                if content.startswith(ZSTD_FRAME):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                shared = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=shared).decompressobj()
        parts = []
        while not decoder.eof:
            if at >= len(view):
                raise zstandard.ZstdError("frame is cut off")
            piece = view[at:at + _STEP]
            parts.append(decoder.decompress(piece))
            at += len(piece) - len(decoder.unused_data)
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    found = {}
    for line in re.sub(rb"\r\n[ \t]+", b" ", lines).decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]}")
        found[name.strip().lower()] = value.strip()
    return found


def parse_record(record: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` that says what is wrong with it.

    The version line, the required headers, the lengths of block and payload and the payload's digest are
    checked. A revisit has no payload; its length and digest are those that its headers state.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not gap or not re.fullmatch(rb"WARC/1\.\d", version):
        raise ValueError("no WARC header")
    headers = _headers(lines)
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        raise ValueError(f"missing {', '.join(missing)}")
    length = headers["content-length"]
    if not re.fullmatch("[0-9]+", length) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"block of {len(rest) - 4} bytes, {length[:20]} stated")
    block, kind = rest[:-4], headers["warc-type"]
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _headers(http.partition(b"\r\n")[2]).get("content-length") if b"\r\n" in http else None
        size = int(stated) if stated and re.fullmatch("[0-9]+", stated) else len(payload)
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"payload of {len(payload)} bytes, {size} stated")
    digest = headers.get("warc-payload-digest", "")
    algorithm, _, value = digest.partition(":")
    if kind != "revisit" and algorithm.lower() == "sha1" and value != _digest(payload):
        raise ValueError("payload differs from its digest")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": kind,
            "url": headers.get("warc-target-uri"), "date": headers["warc-date"],
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "payload_bytes": size,
            "payload_digest": value or None, "payload": None if kind == "revisit" else payload}


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            held, size = [], 0
            for record in _records(content.as_py()):
                held.append(record | {"archive": path.as_py()})
                size += len(record.get("payload") or b"")
                if size > ARCHIVE_BYTES or len(held) == 10_000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def _records(archive: bytes) -> Iterator[dict]:
    try:
        for frame in frames(archive):
            try:
                yield parse_record(frame)
            except ValueError as wrong:
                yield {"problem": str(wrong)}
    except zstandard.ZstdError as broken:  # what follows can't be told apart
        yield {"problem": f"broken archive: {broken}"}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: archive, record_id, record_type, url, date,
    refers_to, payload_bytes, payload_digest, payload and problem.

    A record that fails a check has ``problem`` alone, so that one broken record doesn't stop a crawl;
    for an archive that breaks off, this stands in place of all that follows.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _RECORDS.split(", "))])
    return files.mapInArrow(partial(_read, schema=schema), _RECORDS)
