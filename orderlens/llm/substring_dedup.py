"""Removing byte strings that an earlier document already holds.

A document loses every byte that lies in a ``LENGTH``-byte string which also starts in a
document with a smaller id. To find such strings without comparing all with all, each
``LENGTH``-byte window is dealt to a bucket by the smallest hash of its short substrings; equal
windows have the same one. Neighbouring windows mostly share it, so a document is cut into
few overlapping segments, which are sent compressed. A segment that an earlier document of
the same slice repeats whole is settled before the shuffle, so a passage that very many
documents share sends few copies to its bucket. In a bucket, a suffix sort with hashed
comparisons brings equal windows together (see ``suffixes``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.suffixes import HashedText, equal_prefixes, leading_bytes

LENGTH, SHORT = 50, 18
SLICE_BYTES = 3_000_000  # of documents cut at once
BUCKET_BYTES = 8_000_000  # of segments, on average

_SEGMENTS = "bucket long, ids binary, starts binary, sizes binary, keys binary, text binary, count long, bytes long"
_SPANS = "id long, start int, stop int"
_U = np.uint64


def pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).data, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type, count: int) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), kind) if count else np.zeros(0, kind)


def gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``text`` one after the other."""
    ends = np.cumsum(sizes)
    index = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    if len(index):
        index[0] = starts[0]
        index[ends[:-1]] = starts[1:] - (starts[:-1] + sizes[:-1] - 1)
        np.cumsum(index, out=index)
    return text[index]


def merged_spans(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of each id joined where they touch or overlap."""
    order = np.lexsort([starts, ids])
    ids, starts, stops = ids[order], starts[order].astype(np.int64), stops[order].astype(np.int64)
    if not len(ids):
        return ids, starts, stops
    group = np.cumsum(np.diff(ids, prepend=ids[0]) != 0) << 40  # keeps the documents apart
    reach = np.maximum.accumulate(stops + group)
    new = np.concatenate([[True], (starts + group)[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(ids) - 1)
    return ids[new], starts[new], (reach - group)[last]


def cut(text: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and bucket hash of the segments of ``text``; ``doc`` tells each byte's
    document. Every window inside a document lies in one segment."""
    count = len(text) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    lead = leading_bytes(text)
    least = (lead[:-10] * _U(0x9E3779B97F4A7C15)) ^ (lead[8:-2] * _U(0xC2B2AE3D27D4EB4F)) ^ (
        (lead[10:] >> _U(3)) * _U(0x165667B19E3779F9))
    least ^= least >> _U(32)
    least *= _U(0xD6E8FEB86659FD93)
    wide, width = LENGTH - SHORT + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (wide - width)], least[wide - width:])[:count]
    inside = np.flatnonzero(doc[:count] == doc[LENGTH - 1:])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    chosen = least[inside]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (np.diff(inside) != 1)])
    starts = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)]
    return starts, last - starts + LENGTH, chosen[new]


def _cut_documents(buckets: int):
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if text and i is not None and len(text) >= LENGTH:
                    ids.append(i)
                    texts.append(text)
                    size += len(text)
                if size >= SLICE_BYTES:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            order = sorted(range(len(ids)), key=ids.__getitem__)
            text = np.frombuffer(b"".join([texts[i] for i in order]), np.uint8)
            lengths = np.array([len(texts[i]) for i in order])
            names, begins = np.array([ids[i] for i in order], np.int64), np.cumsum(lengths) - lengths
            doc = np.repeat(np.arange(len(order), dtype=np.int32), lengths)
            starts, sizes, keys = cut(text, doc)
            owner = doc[starts]
            again = earlier_copies(names[owner], text, starts, sizes)
            at = starts[again] - begins[owner[again]]
            spans = merged_spans(names[owner[again]], at, at + sizes[again])
            yield _row(int(keys[0] % _U(buckets)) if len(keys) else 0, spans[0], spans[1],
                       spans[2] - spans[1], keys[:0], None)
            left = np.ones(len(starts), bool)
            left[again] = False
            starts, sizes, owner, keys = starts[left], sizes[left], owner[left], keys[left]
            bucket = (keys % _U(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                if len(part):
                    yield _row(int(bucket[part[0]]), names[owner[part]], starts[part] - begins[owner[part]],
                               sizes[part], keys[part], gather(text, starts[part], sizes[part]))
    return deal


def earlier_copies(ids: np.ndarray, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the segments of ``text`` that a segment of a smaller id equals, by hash and then
    by their bytes."""
    whole = HashedText(text).hashes(starts, sizes) + sizes.astype(np.uint64) * _U(0xC2B2AE3D27D4EB4F)
    order = np.lexsort([ids, whole])
    new = np.diff(whole[order], prepend=whole[order[:1]] + _U(1)) != 0
    source = np.empty(len(ids), np.int64)
    source[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again, raw = np.flatnonzero(ids[source] < ids), text.data
    same = [raw[a:a + n] == raw[b:b + n] for a, b, n in
            zip(starts[again].tolist(), starts[source[again]].tolist(), sizes[again].tolist())]
    return again[np.array(same, bool)]


def shared_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Indices of the segments whose key another id has too; no other can repeat."""
    order = np.lexsort([ids, keys])
    new = np.flatnonzero(np.diff(keys[order], prepend=-1))
    sizes = np.diff(np.append(new, len(order)))
    several = ids[order[new]] != ids[order[new + sizes - 1]]
    return np.sort(order[np.repeat(several, sizes)])


def _row(bucket: int, ids, starts, sizes, keys, text) -> pa.RecordBatch:
    """Segments of a bucket, or without ``text`` spans that are settled already. Of the keys,
    three bytes that the bucket number does not fix."""
    keys = (keys >> _U(40)).astype(np.uint32).view(np.uint8).reshape(-1, 4)[:, :3]
    data = [bucket, pack(ids.astype(np.int64)), pack(starts.astype(np.int32)), pack(sizes.astype(np.int32)), pack(keys),
            None if text is None else pack(text), len(ids), 0 if text is None else len(text)]
    kinds = [pa.int64(), *[pa.binary()] * 5, pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(data, kinds)],
                                      names=[c.split()[0] for c in _SEGMENTS.split(", ")])


def _search_bucket(table: pa.Table) -> pa.Table:
    """The spans of a bucket's segments that a document with a smaller id holds too."""
    done, parts = [], []
    for row in table.to_pylist():
        one = [unpack(row["ids"], np.int64, row["count"]), unpack(row["starts"], np.int32, row["count"]),
               unpack(row["sizes"], np.int32, row["count"])]
        if row["text"] is None:
            done.append((one[0], one[1], one[1] + one[2]))
        else:
            parts.append((*one, unpack(row["keys"], np.uint8, 3 * row["count"]).reshape(-1, 3),
                          unpack(row["text"], np.uint8, row["bytes"])))
    if parts:
        ids, at, sizes, keys, text = (np.concatenate(x) for x in zip(*parts))
        sizes = sizes.astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        left = shared_keys(keys.astype(np.int64) @ np.array([1, 1 << 8, 1 << 16]), ids)
        copies = left[earlier_copies(ids[left], text, starts[left], sizes[left])]
        done.append((ids[copies], at[copies], at[copies] + sizes[copies]))
        left = np.setdiff1d(left, copies, assume_unique=True)
        done.append(repeated_spans(ids[left], at[left], sizes[left], gather(text, starts[left], sizes[left])))
    spans = merged_spans(*[np.concatenate(x) for x in zip(*done)])
    return pa.table({"id": spans[0], "start": spans[1].astype(np.int32), "stop": spans[2].astype(np.int32)})


def repeated_spans(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, text: np.ndarray) -> tuple:
    """Spans (id, start, stop) of the segments one after the other in ``text``, of which each
    begins at ``at`` in document ``ids``, whose windows an earlier document holds."""
    begins = np.cumsum(sizes) - sizes
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(ids)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = begins[owner] + place
    hashes = HashedText(text).hashes(starts, LENGTH)
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return ids[:0], at[:0], at[:0]
    found = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    open_ = np.flatnonzero(twice[found] == hashes)  # only windows that may have an equal one
    classes = equal_prefixes(text, starts[open_], LENGTH)
    first = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, classes, ids[owner[open_]])
    hit = open_[ids[owner[open_]] > first[classes]]
    begin = at[owner[hit]] + place[hit]
    return merged_spans(ids[owner[hit]], begin, begin + LENGTH)


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans ``start`` to ``stop`` (bytes of the UTF-8 text) of document ``id`` that lie in strings
    which an earlier document holds. Spans of a document may overlap.

    Ids are integers. NULL or short texts and rows without an id have none and are no source.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = 256 + 4 * size // BUCKET_BYTES
    picked = docs.select(F.col(id_col).cast("long"), text_col)
    return picked.mapInArrow(_cut_documents(buckets), _SEGMENTS).groupBy("bucket").applyInArrow(
        _search_bucket, _SPANS)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` before, ``removed`` (array of start and stop)
    and ``kept`` (binary, since a cut may fall inside a character).

    A NULL text counts as empty. Rows that share an id count as versions of one document: they
    are no source for each other, and what goes from one goes at the same place from all.
    """
    spans = stored(repeated_strings(docs, id_col, text_col), "repeated-strings")
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = []
                for text, found in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                    text, gone, at, kept = text or b"", [], 0, []
                    for span in sorted((s["start"], s["stop"]) for s in found or ()):
                        start, stop = span[0], min(span[1], len(text))
                        if gone and start <= gone[-1]["stop"]:
                            gone[-1]["stop"] = max(gone[-1]["stop"], stop)
                        elif start < stop:
                            gone.append({"start": start, "stop": stop})
                    for span in gone:
                        kept.append(text[at:span["start"]])
                        at = span["stop"]
                    rows.append((len(text), gone, b"".join([*kept, text[at:]])))
                sizes, removed, kept = zip(*rows)
                span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)),
                     pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "removed", "kept"])

    return picked.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        drop, f"`{id_col}` long, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary")
