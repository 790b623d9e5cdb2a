"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Minima of many hash functions give bands,
and documents that agree in a band are candidates. Of each minimum only the low two bits are
kept, packed into a signature; the share of equal bit pairs, corrected for the quarter that
agree by chance, estimates the similarity of a candidate pair. What passes is confirmed on
the full sets, and confirmed links are joined to components.

Documents with equal sets are one vertex from the start. Within a band's group of documents,
however large, pairs are not listed: each member is first held against a few pivots. Where a
group still falls into several components, the members outside its largest component are
searched for further links. Small groups list these pairs. In large ones each member is
described by how its set differs from that of a hub, a central document of the largest
component: two members of which at most one is linked with the hub can only be similar if they
share enough of these differences, so that one of the rarest is among them (see
``pairs_by_difference``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.graph import components
from orderlens.llm.storage import stored

BANDS, ROWS = 40, 6  # two documents of similarity 0.8 share no band with a chance of 5e-6
HASHES = BANDS * ROWS
#: How far an estimate may lie below the threshold: five standard deviations at 0.8.
MARGIN = 0.15
PIVOTS = 4  # drawn from each band's group; a document is confirmed with its nearest three
SMALL_GROUP = 20  # most members of a band's group whose pairs are listed
SHARES = 16  # into which the members around a hub are dealt, since a hub may have very many

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = (np.random.default_rng(20).integers(1, 2**31, HASHES, dtype=np.int64) * 2 + 1
            ).astype(np.uint32)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of a UTF-8 text.

    Words are separated by ASCII white space and compared without regard to the case of A-Z.
    A shorter text is one shingle; one without words has none.
    """
    words = np.array((text or b"").lower().split(), object)
    if not len(words):
        return np.zeros(0, np.uint64)
    words = pd.util.hash_array(words, categorize=False)
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:len(words) - width + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low, small = np.full(HASHES, 2**32 - 1, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(small), 1024):
        values = small[start:start + 1024, None] * _FACTORS
        values ^= values >> np.uint32(15)
        np.minimum(low, values.min(axis=0), out=low)
    return low


def _signatures(width: int) -> Callable:
    salt = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                n = part.num_rows
                sizes, sets = np.zeros(n, np.int64), np.zeros(n, np.int64)
                bits, bands = np.zeros((n, 8), np.int64), np.zeros((n, BANDS), np.int64)
                for i, text in enumerate(part.column(1).cast(pa.binary()).to_pylist()):
                    found = shingles(text, width)
                    sizes[i] = len(found)
                    if not len(found):
                        continue
                    mixed = found * (found | np.uint64(1))
                    mixed ^= mixed >> np.uint64(31)
                    sets[i] = (np.bitwise_xor.reduce(mixed, keepdims=True)
                               + found.sum(keepdims=True) * _MIX).astype(np.int64)[0]
                    low = minima(found)
                    for half in (0, 1):
                        flags = np.zeros(256, np.uint8)
                        flags[:HASHES] = (low >> np.uint32(half)) & np.uint32(1)
                        bits[i, 4 * half:4 * half + 4] = np.packbits(flags).view(np.int64)
                    keys = salt.copy()
                    for row in low.reshape(BANDS, ROWS).T:
                        keys = (keys ^ row) * _MIX
                        keys ^= keys >> np.uint64(32)
                    bands[i] = keys.astype(np.int64)
                lists = [pa.ListArray.from_arrays(
                    np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), a.ravel())
                    for a in (bits, bands)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(sets), *lists],
                    names=["id", "n_shingles", "same", "bits", "bands"])
    return sign


def _confirm(width: int, percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = (None, None)  # pairs come sorted, so a pivot's set is made once
        for batch in batches:
            a, b, text_a, text_b = (batch.column(i) for i in range(4))
            text_a, text_b, good = text_a.cast(pa.binary()), text_b.cast(pa.binary()), []
            for i in range(batch.num_rows):
                if held[0] != b[i].as_py():
                    held = b[i].as_py(), shingles(text_b[i].as_py(), width)
                own, other = shingles(text_a[i].as_py(), width), held[1]
                both = len(own) + len(other)
                shared = both - len(np.union1d(own, other))
                good.append(100 * shared >= percent * (both - shared))
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(good))
    return confirm


def _differences(width: int) -> Callable:
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple = (None, None)
        for batch in batches:
            hub, text, hub_text = batch.column(0), *(batch.column(i).cast(pa.binary()) for i in (3, 4))
            for start in range(0, batch.num_rows, 500):
                sizes, hub_sizes, found = [], [], []
                for i in range(start, min(start + 500, batch.num_rows)):
                    if held[0] != hub[i].as_py():
                        held = hub[i].as_py(), shingles(hub_text[i].as_py(), width)
                    own = shingles(text[i].as_py(), width)
                    sizes.append(len(own))
                    hub_sizes.append(len(held[1]))
                    found.append(np.setxor1d(own, held[1], assume_unique=True).view(np.int64))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(sizes, pa.int64()), pa.array(hub_sizes, pa.int64()),
                     pa.ListArray.from_arrays(ends, np.concatenate(found))],
                    names=["hub", "id", "label", "size", "hub_size", "differences"])
    return differ


def pairs_by_difference(around: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members around the same hub that may be similar enough, none missing, except
    those within one ``label`` and those that are both linked with the hub.

    With x and y differences from the hub, two sets of sizes m and n differ in x + y shingles less twice
    the common differences, and are linked if that is at most c * (m + n), c = (100 - percent) / (100 +
    percent). So they need (x + y - c * (m + n)) / 2 common differences. If a is not linked with the hub this
    is above 0, and the first common one, rarest first, must stand early enough in both lists to leave
    room for the others. Differences of a single label come first and never match.
    """
    c, total = 100 - percent, 100 + percent
    sized = around.withColumn("count", F.size("differences").cast("long"))
    each = sized.select("hub", "id", "label", "size", "hub_size", "count", F.explode("differences").alias("shingle"))
    shared = each.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"),
                                                F.max("label").alias("high")).where("low <> high")
    lists = each.join(shared.select("hub", "shingle", "n"), ["hub", "shingle"]).groupBy(
        "hub", "id", "label", "size", "hub_size", "count").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("list"))
    # ``left`` counts the differences from this one to the end of the list.
    placed = lists.select("*", F.posexplode("list").alias("place", "one")).select(
        "hub", "one.shingle", "id", "label", "size", "hub_size", "count", (F.size("list") - F.col("place")).alias("left"))
    placed = stored(placed.where(f"""200 * left >= {total} * count - {c} * (size + hub_size)
                                     OR 2 * {total} * left > {total} * count - {c} * (size - hub_size)"""), "differences")
    a = placed.where(f"""{total} * count > {c} * (size + hub_size)
                         AND 200 * left >= {total} * count - {c} * (size + hub_size)""")
    b = placed.where(f"2 * {total} * left > {total} * count - {c} * (size - hub_size)")
    return a.alias("a").join(b.alias("b"), ["hub", "shingle"]).where(f"""a.label <> b.label AND
        2 * {total} * least(a.left, b.left) >= {total} * (a.count + b.count) - {c} * (a.size + b.size)""").select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``/100; ``component_id`` is the smallest id reachable over links, and the
    document of that id is the one ``kept``. A text that is NULL or has no words is linked
    with nothing. Rows without an id are kept, with a NULL ``component_id``; rows that share an
    id are one document with several texts. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(width), f"id {kind}, n_shingles long, same long, "
                                     "bits array<long>, bands array<long>"), "signatures")
    full = signed.where("n_shingles > 0 AND id IS NOT NULL")
    same = stored(full.groupBy("n_shingles", "same").agg(
        F.min(F.struct("id", "bits", "bands")).alias("one"))
        .select("n_shingles", "same", "one.*"), "distinct-sets")

    members = same.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    members = stored(members.join(shared.where("low <> high").select("band"), "band"), "bands")
    bits = same.join(members.select("id").distinct(), "id", "left_semi").select("id", "bits")
    near = stored(bits, "bits")
    texts = stored(texts.join(near.select("id"), "id", "left_semi"), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that the full sets confirm."""
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
        return both.select("a", "b", "text_a", "text_b").mapInArrow(
            _confirm(width, percent), f"a {kind}, b {kind}")

    def promising(pairs: DataFrame) -> DataFrame:
        """The pairs whose signatures let them reach the threshold, with the estimate."""
        joined = (pairs.join(near.select(F.col("id").alias("a"), F.col("bits").alias("x")), "a")
                  .join(near.select(F.col("id").alias("b"), F.col("bits").alias("y")), "b"))
        differ = sum(F.bit_count(F.col("x")[i].bitwiseXOR(F.col("y")[i]).bitwiseOR(
            F.col("x")[i + 4].bitwiseXOR(F.col("y")[i + 4]))) for i in range(4))
        return (joined.select("a", "b", (1 - differ / F.lit(HASHES * 0.75)).alias("estimate"))
                .where(F.col("estimate") >= percent / 100 - MARGIN))

    # First each document against the pivots of its bands that look most like it.
    pivots = members.groupBy("band").agg(*[F.min_by("id", F.xxhash64("id", "band", F.lit(i))).alias(f"p{i}")
                                           for i in range(PIVOTS)])
    pivots = pivots.select("band", F.explode(F.array_distinct(F.array(
        *[f"p{i}" for i in range(PIVOTS)]))).alias("b"))
    pairs = members.join(pivots, "band").where("id <> b").select(F.col("id").alias("a"), "b")
    best = promising(pairs.distinct()).groupBy("a").agg(F.slice(F.sort_array(
        F.collect_list(F.struct("estimate", "b")), asc=False), 1, 3).alias("best"))
    links = stored(linked(best.select("a", F.explode("best.b").alias("b"))), "pivot-links")
    labels = stored(components(links, "a", "b"), "labels")

    # Then, in bands that still hold several components, the smaller ones against all others.
    members = members.join(labels, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("label"))
    counts = members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    split = counts.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("most"),
                                       F.count(F.lit(1)).alias("labels"), F.sum("n").alias("members")).where("labels > 1")
    open_bands = stored(members.join(split, "band"), "open-bands")
    small = open_bands.where(F.col("members") <= SMALL_GROUP)
    rest = small.where("label <> most").select("band", F.col("id").alias("a"), F.col("label").alias("label_a"))
    pairs = (rest.join(small.withColumnRenamed("id", "b"), "band")
             .where("label_a <> label AND (label = most OR a < b)").select("a", "b"))

    # Central documents are the nearest pivot of many others.
    hubs = links.groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(labels, "id").groupBy(
        F.col("component").alias("most")).agg(F.max_by("id", F.struct("n", "id")).alias("hub"))
    around = open_bands.where(F.col("members") > SMALL_GROUP).select("most", "id", "label").distinct().join(
        hubs, "most", "left").select(F.coalesce("hub", "most").alias("hub"), "id", "label",
                                     F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share"))
    # One text for each hub, since differences only compare if they are from the same set.
    hub_texts = texts.join(around.select(F.col("hub").alias("id")).distinct(), "id", "left_semi").groupBy(
        F.col("id").alias("hub")).agg(F.min("text").alias("hub_text")).withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    around = around.join(texts, "id").join(hub_texts, ["hub", "share"]).select("hub", "id", "label", "text", "hub_text")
    around = stored(around.mapInArrow(_differences(width), f"hub {kind}, id {kind}, label {kind}, size long, "
                                      "hub_size long, differences array<long>"), "around-hubs")
    to_hub = around.where((100 + percent) * F.size("differences") <= (100 - percent) * (F.col("size") + F.col("hub_size")))
    pairs = pairs.unionByName(pairs_by_difference(around, percent)).distinct()
    more = linked(promising(pairs).select("a", "b")).unionByName(
        to_hub.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    groups = components(links.unionByName(more), "a", "b")

    whole = same.select("n_shingles", "same", F.col("id").alias("first")).join(
        groups.select(F.col("id").alias("first"), "component"), "first", "left").select(
        "n_shingles", "same", F.coalesce("component", "first").alias("component"))
    found = signed.select("id", "n_shingles", "same").join(
        whole, ["n_shingles", "same"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
