"""Phrases of two to four words that stand together more often than their parts would.

Every word opens one window: the word and the three that follow it in its piece of text, as four
lead columns, padded with NULL where the piece ends. Only these longest windows are counted; Spark's
ROLLUP then sums them over ever shorter prefixes, which gives the count of every shorter phrase,
so no phrase length needs a pass or a shuffle of its own.

Most windows of a large corpus occur once and cannot lead to a phrase worth reporting. A first pass
counts words, pairs and triples by hash value. Where such a value is rarer than ``min_count``, so are its
words and every phrase that holds them, and the window ends before them. Phrases that share a hash
value only make windows longer than needed, so counts from ``min_count`` on are exact. The flags of
frequent values, which every task gets, are of limited size; where they fill up, windows get longer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
COVERED = 80  # per cent of a phrase's occurrences inside a longer one that make it redundant
SCALE = 2_000_000
UNKNOWN = "und"

SLICE_BYTES = 1_000_000      # of text split into words at once
RUN_WORDS = 1_000_000        # counted at once
HASH_BITS = 40
FLAGS_PER_HASH = 64
MAX_FLAG_BITS = 30           # a broadcast of 128 MB at most

_DOT = bytes.maketrans(b",;:!?\n\v\f\r", b"." * 9)
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_ODD = np.uint64(0x9E3779B97F4A7C15)  # spreads hash values over all bits


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """(language, word numbers, words by number) of runs of whole pieces. Number 0 ends a piece."""
    held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    size = 0
    for lang, words in _words(batches):
        if lang not in held:
            known: dict[bytes, int] = defaultdict()
            known.default_factory = known.__len__
            known[b"."]  # takes number 0
            held[lang] = known, []
        known, parts = held[lang]
        parts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        size += len(words)
        if size > RUN_WORDS:
            yield from ((k, np.concatenate(parts), list(known)) for k, (known, parts) in held.items())
            held, size = {}, 0
    yield from ((k, np.concatenate(parts), list(known)) for k, (known, parts) in held.items())


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of some pieces of text at a time, with a dot at every end of a piece."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch["text"][row].as_buffer().to_pybytes().lower().translate(_DOT)
            start = 0
            while start < len(text):
                stop = text.find(b".", start + SLICE_BYTES)
                stop = len(text) if stop < 0 else stop
                yield batch["lang"][row].as_py(), (text[start:stop].replace(b".", b" . ") + b" .").split()
                start = stop


def _hashes(lang: str, numbers: np.ndarray, words: list[bytes]) -> list[np.ndarray]:
    """Hash values, from 1 on, of the words of a run, of its pairs and of its triples, by where they start;
    0 where a piece ends before."""
    *by_number, seed = pd.util.hash_array(np.array([*words, lang], object), categorize=False)
    own = np.array(by_number, np.uint64)[numbers]
    mixed, inside, out = np.full(len(numbers), seed, np.uint64), np.ones(len(numbers), bool), []
    for ahead in range(LONGEST - 1):
        mixed = (mixed ^ np.append(own[ahead:], own[:ahead])) * _ODD
        mixed ^= mixed >> np.uint64(32)
        inside = inside & np.append(numbers[ahead:] > 0, np.zeros(min(ahead, len(numbers)), bool))
        out.append(np.where(inside, (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64) + 1, 0))
    return out


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        for hashes in _hashes(*run):
            values, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"value": values[values > 0], "n": counts[values > 0]})


def _count_windows(batches: Iterator[pa.RecordBatch], bits: int, frequent) -> Iterator[pa.RecordBatch]:
    flags = np.frombuffer(frequent.value, np.uint8)
    for lang, numbers, words in _runs(batches):
        # Whether the word, pair and triple that start here may be frequent.
        may = []
        for hashes in _hashes(lang, numbers, words):
            place = (hashes - 1) >> (HASH_BITS - bits)
            may.append((hashes > 0) & (flags[place >> 3] >> (place & 7) & 1).astype(bool))
        columns, reached = [], numbers > 0
        for ahead in range(LONGEST):
            # A phrase goes on if its last three words may be frequent together.
            first = max(0, ahead - len(may) + 1)
            reached = reached & np.append(may[ahead - first][first:], np.zeros(min(first, len(numbers)), bool))
            columns.append(np.where(reached, np.append(numbers[ahead:], numbers[:ahead]), 0))
        table = pa.table([c[numbers > 0] for c in columns], _WORDS)
        found = table.group_by(_WORDS, use_threads=False).aggregate([([], "count_all")])
        names = pa.array([None, *words[1:]], pa.binary()).cast(pa.string())
        yield pa.record_batch({"lang": pa.repeat(lang, len(found)),
                               **{w: names.take(found[w].combine_chunks()) for w in _WORDS},
                               "n": found["count_all"].combine_chunks()})


def _frequent_hashes(texts: DataFrame, min_count: int) -> tuple[int, bytes]:
    """The leading bits of the hash values that occur ``min_count`` times: how many bits, and one flag
    for each number that they can make."""
    hashes = texts.mapInArrow(_count_hashes, "value long, n long")
    frequent = stored(hashes.groupBy("value").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "frequent-hashes")
    bits = min(MAX_FLAG_BITS, max(15, (frequent.count() * FLAGS_PER_HASH).bit_length()))
    leading = F.shiftright(F.col("value") - 1, HASH_BITS - bits) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(leading).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(leading)).alias("flags"))
    flags = bytearray(1 << bits >> 3)
    for block, part in blocks.toLocalIterator():
        flags[(block - 1) * 4096:block * 4096] = part
    return bits, bytes(flags)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Words and phrases of up to four words that occur ``min_count`` times in a language, and in a
    row without words the number of all words of the language: lang, words, n.

    Words are what spaces and tabs part, with A to Z in lower case. Phrases do not cross
    punctuation, line ends or documents; overlapping occurrences all count. A NULL text has no
    words, and a NULL language is ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where(F.length("text") > 0)
    bits, flags = _frequent_hashes(texts, min_count)
    windows = texts.mapInArrow(partial(_count_windows, bits=bits, frequent=spark.sparkContext.broadcast(flags)),
                               "lang string, w1 string, w2 string, w3 string, w4 string, n long")
    # ROLLUP repeats each row for every prefix, so equal windows are summed before it.
    windows = windows.groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    # A sum over all that follows k words counts a phrase only if there is a k-th word.
    lengths = [(F.col("summed") == (1 << LONGEST - k) - 1) & F.col(_WORDS[k - 1]).isNotNull()
               for k in range(1, LONGEST + 1)]
    is_phrase = reduce(lambda a, b: a | b, lengths) & (F.col("n") >= min_count)
    is_total = F.col("summed") == (1 << LONGEST) - 1
    return sums.where(is_phrase | is_total).select(
        "lang", F.array_compact(F.array(*_WORDS)).alias("words"), "n")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: l and r, the counts of the parts, and the score."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    both = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    wide = "CAST({} AS DECIMAL(19, 0))"  # the product may pass 64 bits
    score = F.expr(f"({wide.format('a')} * {SCALE}) DIV ({wide.format('l')} + {wide.format('r')})")
    weakest = both.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """For each phrase inside longer ones, the count of the most frequent of these."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: _joined(F.slice("words", start, size)))))
    longer = phrases.where(F.size("words") > 2)
    return longer.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how firmly they hold together:
    lang, rank, phrase, a, l, r, n, score.

    A phrase occurring a times is cut in two where it is weakest; with l and r occurrences of
    the parts its score is ``2,000,000 * a / (l + r)``, rounded down, so one million if neither part occurs
    elsewhere. Phrases found to 80 % or more inside one longer phrase are left out. Equal scores
    go by a, then by phrase. n is the number of words of the language. A table without phrases gives
    no rows.
    """
    counts = stored(phrase_counts(docs, min_count, text_col, lang_col), "phrase-counts").withColumn(
        "phrase", _joined(F.col("words")))
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    counts = counts.where(F.size("words") > 0)
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    kept = phrases.join(_covered(phrases), ["lang", "phrase"], "left").where(
        f"longer IS NULL OR CAST(longer AS DECIMAL(19, 0)) * 100 < CAST(a AS DECIMAL(19, 0)) * {COVERED}")
    ranked = kept.select("lang", "phrase", "a").join(_scored(phrases, counts), ["lang", "phrase"])
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each share of a language, so that no task gets all phrases of one.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = ranked.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return best.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).join(
        totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
