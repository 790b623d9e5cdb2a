"""Finding benchmark passages in documents by the q-gram lemma.

A text that differs from a passage of m characters by e edits still shares at least
m + 1 - q(e + 1) of its q-grams, all on diagonals within e of each other. So shared q-grams are
counted in overlapping bands of diagonals, regions that reach the bound are kept, and a
banded alignment measures their edit distance.

The benchmark is the stated query set: it is sent to the executors in blocks of bounded size,
and each block is held against all documents, which are read once a block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
SHORT_Q = 5  # for passages that may share no longer q-gram after the edits allowed
EDIT_RATE = 0.1  # edits allowed for each character of a passage
BLOCK_CHARS = 4_000_000  # of the benchmark in one broadcast
SLICE_CHARS = 1_000_000  # of documents looked up at once

_STEP, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def _grams(text: str, q: int) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    count = max(0, len(codes) - q + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(q):
        hashes = hashes * _STEP + codes[i:i + count]
    return hashes * _MIX


def edit_distance(passage: str, region: str, band: int, budget: int) -> int:
    """Least edits between ``passage`` and a part of ``region`` that begins in its first
    ``band`` characters and stays in that band of diagonals; over ``budget`` if there are more.
    """
    if passage in region:
        return 0
    codes = np.zeros(len(passage) + band, np.uint32)  # beyond the region nothing matches
    text = np.frombuffer(region[:len(codes)].encode("utf-32-le", "surrogatepass"), np.uint32)
    codes[:len(text)] = text
    at, row = np.arange(band), np.zeros(band, np.int64)
    for i, char in enumerate(passage):
        new = row + (codes[i:i + band] != ord(char))
        np.minimum(new[:-1], row[1:] + 1, out=new[:-1])
        row = np.minimum.accumulate(new - at) + at
        if row.min() > budget:
            return budget + 1
    return int(row.min())


def indexes(items: list[tuple]) -> list[PassageIndex]:
    """The passages with q-grams short enough that every copy with the edits allowed shares one."""
    parts: dict[int, list] = {}
    for item in items:
        size = len(normalized(item[1]))
        parts.setdefault(Q if size < Q or size >= Q * (int(size * EDIT_RATE) + 1) else SHORT_Q, []).append(item)
    return [PassageIndex(part, q) for q, part in parts.items()]


class PassageIndex:
    """The q-grams of a block of passages with their places."""

    def __init__(self, items: list[tuple], q: int = Q):
        self.q = q
        self.ids = [i for i, _ in items]
        self.passages = [normalized(t) for _, t in items]
        lengths = np.array([len(p) for p in self.passages], np.int64)
        self.budget = (lengths * EDIT_RATE).astype(np.int64)
        self.bound = np.maximum(1, lengths + 1 - q * (self.budget + 1))
        self.width = int(self.budget.max(initial=0)) + 1
        grams = [_grams(p, q) for p in self.passages]
        sizes = [len(g) for g in grams]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), sizes)[order]
        self.place = np.concatenate([*map(np.arange, sizes), np.zeros(0, np.int64)])[order]
        self.keys, self.first, self.count = np.unique(
            hashes[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)  # a quick test that most q-grams fail
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def regions(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(item, first, last diagonal) of the bands that hold enough shared q-grams. A
        diagonal is the place in ``text`` where the passage would begin."""
        hashes = _grams(text, self.q)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        found = np.searchsorted(self.keys, hashes[at])
        good = found < len(self.keys)
        good[good] = self.keys[found[good]] == hashes[at[good]]
        at, found = at[good], found[good]
        times = self.count[found]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[found], times) + nth
        item = self.item[entry]
        # Bands are twice as wide as the budget asks and begin at every width, so the
        # diagonals of one match lie together in at least one of them.
        band = (np.repeat(at, times) - self.place[entry] + (1 << 20)) // self.width
        both = np.concatenate([(item << 42) | band, (item << 42) | (band - 1)])
        keys, shared = np.unique(both, return_counts=True)
        for key in keys[shared >= self.bound[keys >> 42]].tolist():
            start = (key & ((1 << 42) - 1)) * self.width - (1 << 20)
            yield key >> 42, start, start + 2 * self.width

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, place) of each passage found, at its best place in a text."""
        plain = [normalized(t) for t in texts]
        starts = np.cumsum([0, *(len(t) + 1 for t in plain)])
        joined, best = "\0".join(plain), {}
        for item, low, high in self.regions(joined):
            passage, budget = self.passages[item], int(self.budget[item])
            first = int(np.searchsorted(starts, max(low - budget, 0), "right")) - 1
            last = int(np.searchsorted(starts, high + len(passage) + budget))
            for number in range(first, min(last, len(plain))):
                begin = max(low - budget, int(starts[number]))
                end = min(high + len(passage) + budget, int(starts[number + 1]) - 1)
                band = high + budget + 1 - begin  # not positive if none of it lies in this text
                if band <= 0 or end - begin < len(passage) - budget or best.get(
                        (number, item), (1,))[0] == 0:
                    continue
                edits = edit_distance(passage, joined[begin:end], band, budget)
                if edits <= budget:
                    found = edits, begin - int(starts[number])
                    best[number, item] = min(found, best.get((number, item), found))
        return ((text, item, *found) for (text, item), found in sorted(best.items()))


def contaminations(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """Passages of ``benchmark`` that ``docs`` hold: ``id_col``, ``item_col``, ``edits`` and
    ``near`` (about where, in the text with single spaces), one row for each pair of rows.

    Case and white space don't matter, and up to ``EDIT_RATE`` edits a character are allowed.
    NULL or empty texts hold nothing, and passages of under ``Q`` characters tell nothing and
    are left out. Ids may repeat or be NULL. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(item_col, item_text_col).where(F.length(item_text_col) >= Q)
    chars = items.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    kinds = (docs.schema[id_col].dataType.simpleString(),
             benchmark.schema[item_col].dataType.simpleString())
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits int, near int"
    picked, out = docs.select(id_col, text_col), None
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(blocks)) == number)
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()])
        found = picked.mapInArrow(_search(shared, id_col, item_col, docs.schema, benchmark.schema), schema)
        out = found if out is None else out.unionByName(found)
    return out


def _search(shared, id_col: str, item_col: str, docs_schema, items_schema):
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = to_arrow_type(docs_schema[id_col].dataType), to_arrow_type(items_schema[item_col].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = indexes(shared.value)

        def look(ids: list, texts: list) -> pa.RecordBatch:
            rows = [(ids[t], index.ids[i], edits, near) for index in blocks
                    for t, i, edits, near in index.search(texts)]
            columns = list(zip(*rows)) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (*kinds, pa.int32(), pa.int32()))],
                names=[id_col, item_col, "edits", "near"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc)
                texts.append(text)
                size += len(text or "")
                if size >= SLICE_CHARS:
                    yield look(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield look(ids, texts)
    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``. Rows without an id stay."""
    found = contaminations(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti")
