"""Removing a site's boilerplate lines by how many of its pages hold them.

Copies of a page share every line, so a line that stands on many pages is not boilerplate by
that alone: most of the pages must differ otherwise. Sentences are counted first, and a page
that consists mostly of sentences which many pages of its site hold has no say in what is
boilerplate. Sentences tell copies with a few edits too, as an edit changes one of them only.
Such pages lose the lines that the other pages make boilerplate, and keep their own text.
Where hardly any page of a site has more text of its own than boilerplate, both look alike,
and the lines stay.

Only DataFrame functions are used. Lines are counted per site with partial counts before the
shuffle, so a site with a third of all pages is spread over all tasks. A site has few lines
above a given ratio (at most its mean number of lines a page, divided by the ratio), so they
are kept as one array a site and joined to the pages, which need no other shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import fresh_names, stored

BOILERPLATE_RATIO = 0.02
LEAST_PAGES = 5
SENTENCE_END = "[.!?\u3002\uff01\uff1f\n]+"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _parts(text_col: str, end: str) -> Column:
    return F.filter(F.split(text_col, end), lambda x: F.trim(x) != "")


def _frequent(pages: DataFrame, parts: Column, distinct: Column, ratio: float, least_pages: int,
              name: str) -> DataFrame:
    """Per ``site`` the keys of those ``parts`` that stand on at least ``least_pages`` pages and on
    more than ``ratio`` of them, both among all pages and among the ``distinct`` ones. Where that is
    fewer, two pages and more than half of them are enough."""
    none = F.array().cast("array<bigint>")
    keys = F.coalesce(F.array_distinct(F.transform(parts, _line_key)), none)
    # The NULL key stands for the page itself, so its counts are those of the site's pages.
    # Both columns are made before the explode, which would judge a page again for each key.
    keyed = pages.select("site", distinct.alias("distinct"),
                         F.concat(F.array(F.lit(None).cast("bigint")), keys).alias("keys"))
    counts = (keyed.select("site", "distinct", F.explode("keys").alias("key"))
              .groupBy("site", "key").agg(F.count(F.lit(1)).alias("on"), F.count_if("distinct").alias("on_distinct"))
              .where(F.col("key").isNull() | (F.col("on_distinct") > 1)))
    counts = stored(counts, f"{name}-counts")

    def enough(on: str, pages: str) -> Column:
        half = F.greatest(F.floor(F.col(pages) / 2) + 1, F.lit(2))
        return (F.col(on) > ratio * F.col(pages)) & (F.col(on) >= F.least(F.lit(least_pages), half))

    totals = counts.where("key IS NULL").select(
        F.col("site").alias("whole"), F.col("on").alias("pages"), F.col("on_distinct").alias("distinct_pages"))
    common = counts.where("key IS NOT NULL").join(totals, F.col("site").eqNullSafe(F.col("whole"))).where(
        enough("on", "pages") & enough("on_distinct", "distinct_pages"))
    return stored(common.groupBy("site").agg(F.collect_list("key").alias("lines")), name)


def boilerplate(pages: DataFrame, site_col: str, text_col: str, ratio: float = BOILERPLATE_RATIO,
                least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per site (``site``) the keys of its boilerplate lines, ``lines``.

    A line is boilerplate if it stands on at least ``least_pages`` pages of the site and on
    more than ``ratio`` of them, not counting pages that mostly repeat others. On a site of few
    pages it must stand on two and on more than half of them. Lines are
    compared without surrounding blanks; empty ones don't count, and a line counts once a page.
    """
    picked = pages.select(F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    sentences = _parts("text", SENTENCE_END)
    repeated = _frequent(picked, sentences, F.lit(True), ratio, least_pages, "repeated-sentences").select(
        F.col("site").alias("whole"), F.col("lines").alias("repeated"))
    joined = picked.join(repeated, F.col("site").eqNullSafe(F.col("whole")), "left")
    own = F.filter(sentences, lambda x: ~F.array_contains("repeated", _line_key(x)))
    size = lambda parts: F.length(F.array_join(parts, ""))
    distinct = F.coalesce(2 * size(own) >= size(sentences), F.lit(True))
    return _frequent(joined, _parts("text", "\n"), distinct, ratio, least_pages, "boilerplate")


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                     removed_col: str | None = None, ratio: float = BOILERPLATE_RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines of their site taken out of ``text_col``.

    ``removed_col``, if named, tells how many lines went, and replaces a column of that name.
    A NULL text stays NULL, and pages without a site form a site of their own. Rows are judged
    one by one, so copies of a row stay copies; a page of nothing but boilerplate is left with an
    empty text.
    """
    site, shared = fresh_names(pages, "site", "shared_lines")
    common = boilerplate(pages, site_col, text_col, ratio, least_pages).select(
        F.col("site").alias(site), F.col("lines").alias(shared))
    joined = pages.join(common, F.col(site_col).eqNullSafe(F.col(site)), "left")
    lines = F.split(text_col, "\n")
    left = F.filter(lines, lambda x: ~F.array_contains(shared, _line_key(x)))
    touched = F.col(shared).isNotNull()
    out = {text_col: F.when(touched, F.array_join(left, "\n")).otherwise(F.col(text_col))}
    if removed_col:
        out[removed_col] = F.coalesce(F.when(touched, F.size(lines) - F.size(left)), F.lit(0))
    return joined.withColumns(out).drop(site, shared)
