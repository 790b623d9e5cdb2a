"""Phrase scores against a plain count of all phrases, on made-up texts and a whole table."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import collocations


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    """lang, rank, phrase, a, l, r, n, score by counting every phrase of every text."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inside = {}
        for p, c in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(c, inside.get(p[i:i + k], 0))
        scored = []
        for p, a in phrases.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, n, -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["a", "B", "b", "É", "é", "\x1cx", " ", "the", "of", "n\x00", "\U0001f600", "or"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", " ,", "\r\n", "\v"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice((1, 5, 80)))) for _ in range(150)]
    texts += [None, "", " \n. ", "na " * 5000, "new york city hall. " * 40, "new york"] + ["copied line of words"] * 50
    return [(rng.choice(("en", "de", None)), t) for t in texts]


@pytest.mark.parametrize("min_count, top", [(1, 10_000), (5, 40), (30, 2000)])
def test_phrases_match_a_plain_count(spark, rows, min_count, top):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash")).repartition(5)
    found = collocations.collocations(docs, min_count=min_count, top=top)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, min_count, top))


def test_runs_and_hash_values_do_not_matter(spark, rows, monkeypatch):
    """Cutting texts into short runs, and all pairs sharing a few hash values, changes nothing."""
    batches = spark.createDataFrame([(lang or "", text or "") for lang, text in rows], "lang string, text string")
    table = batches.toArrow()
    monkeypatch.setattr(collocations, "SLICE_BYTES", 50)
    monkeypatch.setattr(collocations, "RUN_WORDS", 300)
    counts = Counter()
    for lang, numbers, words in collocations._runs(iter(table.to_batches())):
        counts.update((lang, words[i]) for i in numbers if i)
    expected = Counter()
    for lang, text in rows:
        expected.update((lang or "", w.encode()) for w in re.findall("[^ \t.,;:!?\n\v\f\r]+", lower(text or "")))
    assert counts == expected
    monkeypatch.setattr(collocations, "MAX_FLAG_BITS", 15)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {tuple(r) for r in collocations.collocations(docs, 5, 40).collect()} == plain(rows, 5, 40)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = collocations.collocations(docs, 10)
    assert {tuple(r) for r in found.collect()} == plain([tuple(r) for r in docs.select("lang", "text").collect()], 10, 2000)
