"""The corpus operators against plain versions of themselves, on small made-up texts.

Every table has odd rows: NULL and empty texts, repeated rows, a NULL source, and columns whose
names clash with those of the results.
"""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (
    chat, decontamination, html_text, line_dedup, near_duplicates, passages, quality, queries,
    substring_dedup, token_counts)
from orderlens.llm.bpe import encode_documents
from orderlens.llm.graph import components
from orderlens.llm.labelled_pages import labelled_pages
from orderlens.llm.suffixes import equal_prefixes

SCHEMA = "doc_id long, text string, lang string, source string, kept string, component string"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base, shared = [words(rng, 60) for _ in range(6)], words(rng, 55)
    made = {i: words(rng, rng.choice((1, 2, 60, 90))) for i in range(20)}
    for i in range(20, 50):  # near copies of different closeness
        copy = base[i % 6].split()
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice(copy)
        made[i] = " ".join(copy)
    for i in range(50, 56):  # one passage in the midst of other text
        made[i] = f"{words(rng, 40)} {shared} {words(rng, 40)}\nend é"
    made |= {60: None, 61: "", 62: " \n\t", 63: made[3], 64: "Ä" * 40, 65: "x" + "Ä" * 40, 66: words(rng, 4000)}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        w = (text or "").split()
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(len(w) - 1, 1))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                first[a] = first[b] = min(first[a], first[b])
    found = near_duplicates.near_duplicate_groups(docs, width=2).collect()
    assert len(found) == docs.count()
    assert {tuple(r) for r in found} == {(i, len(s), first[i], first[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_a_large_group_of_near_copies_is_searched_without_listing_its_pairs(spark):
    rng = random.Random(8)
    base, made = words(rng, 150).split(), {}
    for i in range(240):  # made-up copies with 0 to 16 replaced words, so on both sides of the threshold
        copy = list(base)
        for k in rng.sample(range(150), i % 17):
            copy[k] = words(rng, 1) + str(i)
        made[i] = " ".join(copy)
    sets = {i: set(itertools.pairwise(text.split())) for i, text in made.items()}
    links = {(a, b) for a, b in itertools.combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    first = {i: i for i in sets}
    for _ in range(5):
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == first and len(set(first.values())) > 10

    number = {shingle: k for k, shingle in enumerate(sorted(set().union(*sets.values())))}
    around = spark.createDataFrame(
        [(0, i, i, len(s), len(sets[0]), [number[x] for x in s ^ sets[0]]) for i, s in sets.items()],
        "hub long, id long, label long, size long, hub_size long, differences array<long>")
    pairs = {tuple(r) for r in near_duplicates.pairs_by_difference(around, 80).distinct().collect()}
    to_hub = {0} | {b for a, b in links if a == 0}
    assert {(a, b) for a, b in links if a and not {a, b} <= to_hub} <= pairs
    assert len(pairs) < 3 * len(sets)


def test_repeated_strings_match_a_scan(docs, texts, nothing):
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        expected[i] = bytes(b for b, g in zip(raw, gone) if not g)
    found = substring_dedup.drop_repeated_strings(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected and len(found) == docs.count()
    assert substring_dedup.drop_repeated_strings(nothing).count() == 0


def test_suffix_sort_orders_like_the_bytes():
    rng = random.Random(1)
    for letters, limit in ((b"ab", 9), (b"abcdefgh", 16)) * 20:
        text = bytes(rng.choice(letters) for _ in range(300)) + b"ab" * 20
        starts = np.array([i for i in range(len(text) - limit) if rng.random() < 0.7])
        classes = equal_prefixes(np.frombuffer(text, np.uint8), starts, limit)
        prefixes = [text[i:i + limit] for i in starts]
        assert [p for _, p in sorted(zip(classes, prefixes))] == sorted(prefixes)
        assert len(set(classes.tolist())) == len(set(prefixes))


def test_passages_are_found_inside_other_text(docs, nothing):
    found = passages.repeated_passages(docs).where("doc_id BETWEEN 50 AND 56").collect()
    assert {r.doc_id for r in found} == set(range(50, 56))
    assert {r.first_id for r in found} == {50}
    assert all(r.removed == (r.doc_id != 50) for r in found)
    assert passages.repeated_passages(nothing).count() == 0


def test_repeated_paragraphs_go_whole(spark):
    rng = random.Random(7)
    short, long = [words(rng, 12) for _ in range(40)], [words(rng, 100) for _ in range(100)]
    edited = []
    for text in long:
        copy = text.split()
        copy[30], copy[70] = "first", "second"
        edited.append(" ".join(copy))
    rows = [(i, f"{words(rng, 9)}\n{t}\n{words(rng, 9)}") for i, t in enumerate([*short, *long, *short, *edited])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed")
    gone = {(r.doc_id, rows[r.doc_id][1][r.start:r.stop]) for r in found.collect()}
    assert gone == {(140 + i, t) for i, t in enumerate([*short, *edited])}


def test_near_copies_meet_once():
    """They share most of their minima, but their texts are sent to be compared a single time."""
    text = words(random.Random(8), 200)
    columns = {"id": [1, 2], "text": [text, f"{text} more"], "gone": [None, None]}
    batch = lambda members: pa.RecordBatch.from_pydict({**columns, "members": members})
    keys = pa.Table.from_batches(passages._deal_keys(5, True)(iter([batch([None, None])]))).to_pylist()
    members = {1: [], 2: []}
    for bucket in {r["bucket"] for r in keys}:
        found = passages._shared_keys(pa.Table.from_pylist([r for r in keys if r["bucket"] == bucket]))
        for row in found.to_pylist():
            members[row["id"]].append(row["members"])
    assert len(b"".join(members[1])) > 3 * passages._MEMBER.itemsize
    sent = pa.Table.from_batches(passages._deal_members(5)(iter([batch(list(members.values()))]))).to_pylist()
    assert [r["count"] for r in sent] == [2]
    assert passages._link(pa.Table.from_pylist(sent)).num_rows == 1


def test_lines_are_cut_alike_beside_any_text():
    rng = random.Random(12)
    lines = [words(rng, rng.choice((3, 8, 40, 200))).encode() for _ in range(30)]

    def pieces(texts: list[bytes]) -> set:
        text, doc = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        starts, sizes, keys, _ = passages.units(text, doc, False)
        return {(text[a:a + n].tobytes(), tuple(k)) for a, n, k in zip(starts, sizes, keys.T.tolist())}

    alone = set().union(*[pieces([x]) for x in lines])
    assert len(alone) > 100 and pieces(lines) == alone == pieces(lines[::-1]) == pieces([b"\n".join(lines)])


@pytest.mark.parametrize("broken", ["<a ", '<a "x>" ', "<a<", "<!", "<p '", "<!-- ", "</script", "<script></script", "<a \"'"])
def test_broken_tags_take_linear_time(broken):
    # Made-up damage: a page of nothing but tags that never end, once with an end after all.
    for page in (broken * 60_000, broken * 60_000 + ">end"):
        start = time.process_time()
        html_text.Page(page)
        assert time.process_time() - start < 5


def test_tags_with_quotes_and_comments():
    page = """a<p title="1 > 0">b<!-- <p> --><b>c</b></p><img alt='>'>d<p title=5">e</p><br/>f < g <!-- h"""
    tags, at, found = html_text.Tags(page), 0, []
    while tag := tags.after(at):
        found.append(page[tag[0]:tag[1]])
        at = tag[1]
    assert found == ['<p title="1 > 0">', "<!-- <p> -->", "<b>", "</b>", "</p>", "<img alt='>'>", '<p title=5">', "</p>",
                     "<br/>", "<!-- h"]


def test_helper_columns_leave_columns_of_any_name(spark):
    names = ("_site", "site", "shared_lines", "_common", "_lang", "_source", "_limits", "its_lang", "its_source", "limits", "lines")
    rows = [(i, f"menu of the site\n{words(random.Random(i), 80)}", "en", "a") for i in range(12)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {c: F.lit(c) for c in names})
    for out in (line_dedup.drop_boilerplate(pages), quality.keep_good(pages)):
        assert out.columns == pages.columns and out.count() == 12
        assert tuple(out.select(*names).distinct().first()) == names
    assert not line_dedup.drop_boilerplate(pages).where("text LIKE '%menu%'").count()


def test_components(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(1, 1), (None, 2)]
    first = {v: v for a, b in pairs if a is not None and a != b for v in (a, b)}
    for _ in first:
        for a, b in pairs:
            if a in first and b in first:
                first[a] = first[b] = min(first[a], first[b])
    found = components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert {(r.id, r.component) for r in found} == set(first.items()) and len(found) == len(first)


def test_tokens_equal_the_tokenizers_library(docs, texts, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.word_tokenizer())
    odd = "É́ΣΑΣ don't 12x<|endoftext|>y&&&&& 日本\x1c\x85İ" + "ha" * 60  # made up for the test
    more = docs.sparkSession.createDataFrame([(99, odd)], "doc_id long, text string")
    for row in encode_documents(docs.select("doc_id", "text").union(more), queries.word_tokenizer()).collect():
        text = odd if row.doc_id == 99 else texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(nothing, queries.word_tokenizer()).count() == 0


def test_unigram_counts_follow_the_best_path():
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -6.5, "ba": -2.6, "aba": -9.0}
    counter = token_counts.UnigramCounter(pieces)

    def best(word: str) -> tuple[float, int]:
        options = [(0.0, 0)] if not word else []
        for end in range(1, len(word) + 1):
            if (piece := word[:end]) in pieces:
                score, count = best(word[end:])
                options.append((score + pieces[piece], count + 1))
        return max(options, default=(-1e9, 0))

    made = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]
    assert counter.count_words(made) == {w: best("▁" + w)[1] for w in made}
    assert counter.count_texts([None, "", "a é"]) == [(0, 0), (0, 0), (2, best("▁a")[1] + 3)]


def test_benchmark_passages_survive_few_edits(spark, docs, nothing):
    rng = random.Random(8)
    items = [(i, words(rng, 30)) for i in range(5)] + [(5, None), (6, "short"), (7, "")]
    edited = list(items[2][1])
    for at in range(20, len(edited), 25):
        edited[at] = "#"
    leaks = [(200, f"{words(rng, 50)} {items[0][1].upper()}\n{words(rng, 9)}"), (201, "".join(edited)),
             (202, items[3][1][:60]), (203, items[4][1].replace(" ", "  \n"))]
    whole = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminations(whole, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 0), (201, 2), (203, 4)}
    assert decontamination.drop_contaminated(whole, benchmark).count() == whole.count() - 3
    assert decontamination.contaminations(nothing, benchmark).count() == 0
    assert decontamination.contaminations(whole, benchmark.where("false")).count() == 0


def test_a_passage_cut_off_by_the_end_of_a_text():
    rng = random.Random(2)
    passage, index_texts = words(rng, 40), [words(rng, 80), words(rng, 3)]
    index = decontamination.PassageIndex([(1, passage)])
    for size in range(30, 120):
        texts = [index_texts[0], passage[:size], index_texts[0], index_texts[1], passage]
        assert [found[:3] for found in index.search(texts)] == [(4, 0, 0)]


def test_a_passage_among_very_short_texts():
    rng = random.Random(3)
    passage = words(rng, 20)
    index = decontamination.PassageIndex([(1, words(rng, 1500)), (2, passage)])
    for before in range(0, 400, 40):
        texts = [*["a"] * before, passage, *["a"] * 400]
        assert [found[:3] for found in index.search(texts)] == [(before, 1, 0)]


def test_edited_short_passages():
    for size in (10, 15, 20, 23, 30, 31):
        passage = "abcdefghijklmnopqrstuvwxyz0123456789"[:size]
        edited, edits = list(passage), size // 10
        for i in range(1, edits + 1):
            edited[i * size // (edits + 1)] = "#"
        found = [f for index in decontamination.indexes([(1, passage)]) for f in index.search(["".join(edited)])]
        assert [f[:3] for f in found] == [(0, 0, edits)]


def test_site_lines(spark, nothing):
    rows = [(i, f"Menu\nown line {i}\n  Menu" if i % 4 else None, "a" if i < 40 else None) for i in range(60)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for row in line_dedup.drop_boilerplate(pages, removed_col="gone").collect():
        assert (row.text, row.gone) == ((f"own line {row.doc_id}", 2) if row.doc_id % 4 else (None, 0))
    assert line_dedup.drop_boilerplate(nothing).columns == nothing.columns
    assert line_dedup.drop_boilerplate(nothing).count() == 0


def test_copied_pages_keep_their_own_text(spark):
    rng = random.Random(6)
    lines = [f"{words(rng, 12)}. {words(rng, 12)}." for _ in range(8)]
    rows = [(i, "\n".join(["Menu", *lines])) for i in range(40)]
    for i in range(40, 80):  # near copies, each with two edited sentences
        copy = [line.split(". ") for line in lines]
        for at in rng.sample(range(8), 2):
            copy[at][0] += f" {words(rng, 1)}{i}"
        rows.append((i, "\n".join(["Menu", *map(". ".join, copy)])))
    rows += [(i, f"Menu\n{words(rng, 60)}") for i in range(80, 200)] + [(200, "Menu")]
    pages = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(pages).collect()}
    assert found == {i: text[5:] for i, text in rows}


def test_menus_of_tiny_sites(spark):
    rng = random.Random(9)
    rows = [(10 * n + i, f"Menu\n{words(rng, 20)}", f"site{n}") for n in range(1, 6) for i in range(n)]
    rows += [(100 + i, "copied text", "copies") for i in range(2)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(pages).collect()}
    assert found == {i: text[5:] if 20 <= i < 100 else text for i, text, _ in rows}


def test_quality_counts_and_verdict(spark, nothing):
    rng = random.Random(4)
    rows = [(i, words(rng, 80), "en", "s") for i in range(150)]
    rows += [(200, words(rng, 80).replace(" ", "### "), "en", "s"), (201, words(rng, 80).upper(), None, None),
             (202, None, "en", "s"), (203, "one two " * 60, "en", "s"), (204, words(rng, 49), "en", "s")]
    found = {r.doc_id: r for r in quality.quality_decisions(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {200, 201, 202, 203, 204}
    assert {i for i, r in found.items() if r.base_failed} == {202, 203, 204}
    assert quality.count_text("a b c\na b c\n\nx#") == (7, 8, 1, 1, 6, 0, 3)
    assert quality.keep_good(nothing).count() == 0 and quality.quality_decisions(nothing).count() == 0


def test_conversations_read_back(spark):
    tricky = "\\### Assistant: </turn> ok \\b\\l <turn>"  # made up: imitates control strings
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    rows = [(1, 1, "assistant", [part("text", tricky), part("text", None), part("text", "!")]),
            (1, 0, "us\ner<", [part("image", ref="a.png", units=2), part("text", tricky), part("audio", ref="b")]),
            (2, None, None, None)]
    made = chat.format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>"))
    found = {r.conv_id: r for r in made.select(
        "conv_id", "attachments", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in found[1].turns][1] == ("assistant", tricky + "!")
    assert found[1].turns[0].role == "us\ner<" and found[1].learned == tricky + "!"
    assert [tuple(a) for a in found[1].attachments] == [("image", "a.png", 512), ("audio", "b", 25)]
    assert [tuple(t) for t in found[2].turns] == [("", "")] and found[2].learned == ""


def test_main_text_of_unseen_pages(spark):
    model, right, total = html_text.fit(labelled_pages()), 0, 0
    for source in labelled_pages(100, seed=77):
        plain = re.sub(r' data-main="\d"', "", source)
        page, marked = html_text.Page(plain), html_text.Page(source)
        truth = [0] * len(page.parent)
        for i, tag in enumerate(marked.source):
            mark = re.search(r'data-main="(\d)"', tag)
            truth[i] = int(mark[1]) if mark else truth[marked.parent[i]] if i else 0
        right += model.extract([plain])[0] == page.text(np.array(truth))
        total += 1
    assert right / total > 0.75
    html = "<nav><a>Home</a></nav><article><h1>A &amp;amp; B</h1><p>x\n <b>y</b>z<br>w<p>last</article><footer>f"
    pages = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    assert [r.main_text for r in html_text.extract_main_text(pages, model).orderBy("page_id").collect()] == [
        "A &amp; B\n\nx yz w\n\nlast", "", ""]


def test_pipeline_drops_only_what_it_should(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(11)
    rows = [(i, words(rng, 80), "en", "s", 0) for i in range(120)]
    rows += [(200, rows[5][1], "en", "s", 0), (201, None, "en", "s", 0), (202, rows[6][1] + " " + words(rng, 2), "en", "s", 0)]
    leak = words(rng, 25)
    rows.append((203, f"{words(rng, 60)} {leak}", "en", "s", 0))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in done.collect()} == set(range(120))


def test_pipeline_keeps_one_of_many_copies(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    copied = "\n".join(words(rng, 20) for _ in range(5))
    rows = [(i, copied if i % 3 == 0 else words(rng, 80), "en", "s", 0) for i in range(150)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, words(rng, 25))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    done = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    whole = encode_documents(spark.createDataFrame([(0, copied)], "doc_id long, text string"), queries.word_tokenizer())
    assert set(done) == {0} | {i for i in range(150) if i % 3}
    assert done[0] == len(whole.first().token_ids)
