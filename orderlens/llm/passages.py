"""Finding passages that documents share, by MinHash banding of paragraphs.

Whole paragraphs (lines) are compared first. What then is left is cut further where the hash of
two neighbouring words is the least within a few words, so a passage is cut alike wherever it
stands, also in the middle of other text. Paragraphs that go are left out of this second
search, so that no piece counts as kept which went with its paragraph.

Each unit is a set of five-word shingles with one minimum for each of ``BANDS`` hash functions,
and those that share a minimum form a group. Equal units are found always,
and units of similarity 0.8 are missed with a chance of 3e-6; unrelated ones hardly ever share
five words. The exact Jaccard similarity is computed within each group, and the links are joined to
components. Near copies mostly share several minima, so a group is named by its members: however many
minima gather the same units, their texts are sent and compared once. Units with equal sets agree in
every minimum, so where only such units share one, they meet for the first hash function alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.graph import components
from orderlens.llm.storage import stored
from orderlens.llm.substring_dedup import BUCKET_BYTES, SLICE_BYTES, gather, pack, unpack
from orderlens.llm.suffixes import HashedText

BANDS, WIDTH = 8, 5
REACH = 5  # words on either side among which a cut has the least hash
LEAST_WORDS = 6  # shorter pieces repeat by chance
PERCENT = 80

_U = np.uint64
_FACTORS = [int(x) | 1 for x in np.random.default_rng(9).integers(1 << 62, 1 << 63, BANDS)]
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_PIECES = "bucket long, ids binary, starts binary, sizes binary, keys binary, text binary, count long, bytes long"
_KEYS = "bucket long, ids binary, starts binary, sizes binary, keys binary, sets binary, count long"
_MEMBER = np.dtype([("group", np.uint64), ("start", np.int32), ("size", np.int32)])
_LINKS = "a struct<id: long, start: int, stop: int>, b struct<id: long, start: int, stop: int>"


def _mix(values: np.ndarray, factor: int) -> np.ndarray:
    values = values * _U(factor)
    values ^= values >> _U(29)
    return values * _U(0xBF58476D1CE4E5B9)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row; the ends are padded with large ones."""
    padded = np.concatenate([values, np.full(width - 1, 2**64 - 1, np.uint64)])
    return np.lib.stride_tricks.sliding_window_view(padded, width).min(axis=1)


def _cuts(words: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each word. ``new`` marks the first word of each line; words of other lines
    have no say, so the cuts don't depend on what stands around a line."""
    pairs = _mix(words ^ np.roll(words, 1) * _U(3), 0xC2B2AE3D27D4EB4F)
    pairs[new] = 2**64 - 1
    place = np.arange(len(words)) + (REACH + 1) * np.cumsum(new)
    spread = np.full(place[-1] + 1, 2**64 - 1, np.uint64)
    spread[place] = pairs
    after, before = _least(spread, REACH + 1), _least(spread[::-1], REACH + 1)[::-1]
    return (pairs == after[place]) & (pairs < before[place - 1])


def units(text: np.ndarray, doc: np.ndarray, whole: bool) -> tuple[np.ndarray, ...]:
    """Start, size, one key for each band and a hash of all shingles of the paragraphs of ``text``, or of
    their pieces if not ``whole``; ``doc`` tells each byte's document."""
    space = _SPACE[text]
    edge = np.diff(doc, prepend=-1) != 0
    begins = np.flatnonzero(~space & (edge | np.concatenate([[True], space[:-1]])))
    ends = np.flatnonzero(~space & np.concatenate([edge[1:] | space[1:], [True]])) + 1
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((BANDS, 0), np.uint64), np.zeros(0, np.uint64)
    words = _mix(HashedText(text).hashes(begins, ends - begins) + (ends - begins).astype(np.uint64), 0x9E3779B97F4A7C15)
    lines = np.cumsum(text == 10)
    new = (np.diff(doc[begins], prepend=-1) != 0) | (np.diff(lines[begins], prepend=-1) != 0)
    if not whole:
        new |= _cuts(words, new)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(words)))
    shingle = words.copy()
    for i in range(1, WIDTH):
        shingle[:-i] = _mix(shingle[:-i] ^ words[i:], 0x9E3779B97F4A7C15)
    inner = np.arange(len(words)) - np.repeat(first, count) <= np.repeat(np.maximum(count - WIDTH, 0), count)
    keys = np.stack([np.minimum.reduceat(np.where(inner, _mix(shingle, factor), _U(2**64 - 1)), first)
                     for factor in _FACTORS])
    sets = np.add.reduceat(np.where(inner, shingle, _U(0)), first)
    long = count >= LEAST_WORDS
    last = first + count - 1
    return begins[first][long], (ends[last] - begins[first])[long], keys[:, long], sets[long]


def _blanked(text: bytes, spans: list | None) -> bytes:
    """``text`` in lower case, with blanks in place of ``spans``."""
    text = bytearray(text.lower())
    for span in spans or ():
        text[span["start"]:span["stop"]] = b" " * (min(span["stop"], len(text)) - span["start"])
    return bytes(text)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Ids, texts and the last column of about ``SLICE_BYTES`` of documents at a time."""
    ids, texts, members, size = [], [], [], 0
    for batch in batches:
        for i, text, gone, own in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                      *[batch.column(c).to_pylist() for c in (2, 3)]):
            if text and i is not None:
                ids.append(i)
                texts.append(_blanked(text, gone))
                members.append(b"".join(own or ()))
                size += len(text)
            if size >= SLICE_BYTES:
                yield ids, texts, members
                ids, texts, members, size = [], [], [], 0
    if ids:
        yield ids, texts, members


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places where it stands."""
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            yield int(bucket[part[0]]), part


def _batch(found: list[list], schema: str) -> pa.RecordBatch:
    columns = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.binary() if kind == "binary" else pa.int64())
         for values, (_, kind) in zip(zip(*found), columns)], names=[name for name, _ in columns])


def _deal_keys(buckets: int, whole: bool):
    """Deals the keys of all units."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in _slices(batches):
            lengths = np.array([len(t) for t in texts])
            doc, offset = np.repeat(np.arange(len(ids)), lengths), np.cumsum(lengths) - lengths
            starts, sizes, keys, sets = units(np.frombuffer(b"".join(texts), np.uint8), doc, whole)
            names, at = np.array(ids, np.int64)[doc[starts]], (starts - offset[doc[starts]]).astype(np.int32)
            sizes, sets = sizes.astype(np.int32), (sets >> _U(32)).astype(np.uint32)
            # One entry for each unit and band; the last bit of a key marks the first band.
            unit, bucket = np.tile(np.arange(len(starts)), BANDS), (keys % _U(buckets)).astype(np.int64).ravel()
            short = (keys >> _U(33) << _U(1)).astype(np.uint32)
            short[0] |= np.uint32(1)
            short = short.ravel()
            found = [[number, *[pack(column[unit[part]]) for column in (names, at, sizes)], pack(short[part]),
                      pack(sets[unit[part]]), len(part)] for number, part in _by_bucket(bucket)]
            if found:
                yield _batch(found, _KEYS)
    return deal


def _shared_keys(table: pa.Table) -> pa.Table:
    """The groups of units that share a key of a bucket, as each document's ``members`` of them. Where all
    units have equal sets, only the key of the first band counts. A group is named by its units."""
    rows = table.to_pylist()
    ids, starts, sizes, keys, sets = (np.concatenate([unpack(r[c], kind, r["count"]) for r in rows]) for c, kind in (
        ("ids", np.int64), ("starts", np.int32), ("sizes", np.int32), ("keys", np.uint32), ("sets", np.uint32)))
    order = np.lexsort([sets, keys])
    first = np.flatnonzero(np.diff(keys[order].astype(np.int64), prepend=-1))
    times = np.diff(np.append(first, len(keys)))
    differ = sets[order[first]] != sets[order[first + times - 1]]
    wanted = (times > 1) & (differ | (keys[order[first]] & np.uint32(1) == 1))
    names = _mix(_mix(ids.astype(np.uint64), 0x9E3779B97F4A7C15) ^ starts.astype(np.uint64), 0xC2B2AE3D27D4EB4F)
    several = np.repeat(wanted, times)
    members = np.empty(int(several.sum()), _MEMBER)
    members["group"] = np.repeat(np.add.reduceat(names[order], first), times)[several]
    several = order[several]
    members["start"], members["size"] = starts[several], sizes[several]
    by_id = np.argsort(ids[several], kind="stable")
    ids, members = ids[several][by_id], members[by_id]
    first = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return pa.table({"id": pa.array(ids[first], pa.int64()), "members": pa.array(
        [part.tobytes() for part in np.split(members, first[1:])][:len(first)], pa.binary())})


def _deal_members(buckets: int):
    """Deals the texts of the units in the last column, once to each of their groups."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, members in _slices(batches):
            lengths = np.array([len(t) for t in texts])
            doc = np.repeat(np.arange(len(ids)), [len(m) // _MEMBER.itemsize for m in members])
            members = np.frombuffer(b"".join(members), _MEMBER)
            group, start, size = (members[name] for name in _MEMBER.names)
            order = np.lexsort([size, start, doc, group])
            new = np.concatenate([[True], np.any([np.diff(c[order]) != 0 for c in (size, start, doc, group)], axis=0)])
            # Of rows that share an id, one may be too short for another's units.
            own = order[new[:len(order)] & ((start + size)[order] <= lengths[doc[order]])]
            doc, group, start, size = doc[own], group[own], start[own], size[own]
            text, offset, names = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, np.array(ids, np.int64)
            found = []
            for number, part in _by_bucket((group % _U(buckets)).astype(np.int64)):
                packed = gather(text, offset[doc[part]] + start[part], size[part].astype(np.int64))
                found.append([number, pack(names[doc[part]]), pack(start[part]), pack(size[part]),
                              pack((group[part] >> _U(32)).astype(np.uint32)), pack(packed), len(part), len(packed)])
            if found:
                yield _batch(found, _PIECES)
    return deal


def shingle_set(piece: bytes) -> frozenset:
    words = piece.split()
    return frozenset(zip(*[words[i:] for i in range(WIDTH)])) or frozenset([tuple(words)])


def similar_pairs(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Pairs of ``texts`` of similarity ``PERCENT`` or more, without those that others imply.

    A text is held against the members of each group so far only until one is similar."""
    numbers: dict[tuple, int] = {}
    sets = [frozenset([numbers.setdefault(s, len(numbers)) for s in shingle_set(t)]) for t in texts]
    groups: list[list[int]] = []
    for i, own in enumerate(sets):
        joined, apart = [], []
        for group in groups:
            for j in group:
                both = len(own) + len(sets[j])
                shared = len(own & sets[j])
                if 100 * shared >= PERCENT * (both - shared):
                    yield i, j
                    joined += group
                    break
            else:
                apart.append(group)
        groups = [*apart, [*joined, i]]


def _link(table: pa.Table) -> pa.Table:
    """Links between the pieces of a bucket: equal ones to the first, distinct ones by similarity."""
    parts = [(unpack(r["ids"], np.int64, r["count"]), unpack(r["starts"], np.int32, r["count"]),
              unpack(r["sizes"], np.int32, r["count"]), unpack(r["keys"], np.uint32, r["count"]),
              unpack(r["text"], np.uint8, r["bytes"])) for r in table.to_pylist()]
    ids, starts, sizes, keys, text = (np.concatenate(x) for x in zip(*parts))
    ends, raw, links = np.cumsum(sizes.astype(np.int64)), text.tobytes(), []
    order = np.lexsort([starts, ids, keys])
    for group in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(group) > 1:
            first: dict[bytes, int] = {}
            seen: dict[bytes, int] = {}
            for i in group.tolist():
                piece = raw[ends[i] - sizes[i]:ends[i]]
                head = seen.get(piece)
                if head is None:
                    head = seen[piece] = first.setdefault(b" ".join(piece.split()), i)
                if head != i:
                    links.append((i, head))
            heads = list(first.values())
            links += [(heads[i], heads[j]) for i, j in similar_pairs(list(first))] if len(first) > 1 else []
    sides = [np.array([pair[side] for pair in links], np.int64) for side in (0, 1)]
    return pa.table({name: pa.StructArray.from_arrays(
        [pa.array(ids[s]), pa.array(starts[s]), pa.array(starts[s] + sizes[s])], names=["id", "start", "stop"])
        for name, s in zip("ab", sides)})


def _repeated(docs: DataFrame, buckets: int, whole: bool) -> DataFrame:
    """The units of ``docs`` (id, text, gone) that stand elsewhere too, with their component."""
    members = (docs.withColumn("members", F.lit(None).cast("array<binary>")).mapInArrow(_deal_keys(buckets, whole), _KEYS)
               .groupBy("bucket").applyInArrow(_shared_keys, "id long, members binary"))
    members = stored(members, "passage-members").groupBy("id").agg(F.collect_list("members").alias("members"))
    links = (docs.join(members, "id").select("id", "text", "gone", "members").mapInArrow(_deal_members(buckets), _PIECES)
             .groupBy("bucket").applyInArrow(_link, _LINKS))
    return stored(components(stored(links, "passage-links"), "a", "b"), "passages")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every paragraph or piece of one that stands elsewhere too: ``id_col``, ``start`` and ``stop`` (bytes of
    the UTF-8 text), ``first_id`` and ``first_start`` (the first piece of its component) and
    ``removed`` (whether it is another than that).

    Ids are integers; the first piece is that of the smallest id. NULL texts, texts without
    words and rows without an id have no pieces; rows that share an id count as one text.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = 256 + 4 * size // BUCKET_BYTES
    spans = "array<struct<start: int, stop: int>>"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    paragraphs = _repeated(texts.withColumn("gone", F.lit(None).cast(spans)), buckets, True)
    gone = paragraphs.where("id <> component").groupBy(F.col("id.id").alias("id")).agg(
        F.collect_list(F.struct("id.start", "id.stop")).alias("gone"))
    pieces = _repeated(texts.join(gone, "id", "left").select("id", "text", "gone"), buckets, False)
    found = paragraphs.unionByName(pieces)
    return found.select(F.col("id.id").alias(id_col), "id.start", "id.stop",
                        F.col("component.id").alias("first_id"), F.col("component.start").alias("first_start"),
                        (F.col("id") != F.col("component")).alias("removed"))
