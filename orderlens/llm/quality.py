"""Quality rules whose thresholds adapt to each language and source.

Measures of every document go into quantile sketches: counts of values in buckets that grow by
a fixed factor. Such counts merge by addition, in any order, so a source's sketch, its
language's and that of all documents come from one pass. An upper limit for each measure is
set above the median by a multiple of the distance from the 10th percentile to the median.
Only the lower half of the values matters, so bad documents do not raise the limit as long as
they are fewer than half. The limits are then joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import fresh_names, stored

#: Characters that mark up or decorate text.
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words",
          "n_lines")
BASE_COUNTS = 5  # the first ones say how much text there is and how much of it repeats
#: Each measure with the least distance that is taken for that from percentile to median.
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.02),
    "dup_lines": ("n_dup_lines / n_lines", 0.08),
    "repeat_words": ("n_repeat_words / n_words", 0.08),
    "upper_words": ("n_upper_words / n_words", 0.04),
    "word_length": ("word_chars / n_words", 0.3),
}
WIDTH = 5.0  # a limit lies so many distances above the median
GROWTH = 1.02  # from bucket to bucket: a quantile is exact to 2 %
LEAST_DOCUMENTS = 100  # a smaller source is judged by its language, that by all documents


def repeat_words(words: list[bytes]) -> int:
    """How many words lie in a run of three that the text holds twice or more."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    seen: set[tuple] = set()
    again = {run for run in runs if run in seen or seen.add(run)}
    covered, until = 0, 0
    for i, run in enumerate(runs):
        if run in again:
            covered += i + 3 - max(i, until)
            until = i + 3
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one text. Words are runs of anything but ASCII white space; lines count if
    they hold a word; a duplicate line equals an earlier one."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, SPACE))
    return (len(words), len(text or "") - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeat_words(words), sum(map(bytes.isupper, words)),
            len(lines))


def with_counts(docs: DataFrame, text_col: str, counts_col: str) -> DataFrame:
    """``docs`` with a struct ``counts_col`` of the text's counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_text(t) for t in batch.column(at).to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [
                pa.array([], pa.int64()) for _ in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(columns, names=list(COUNTS))],
                names=[*batch.schema.names, counts_col])

    at = docs.columns.index(text_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    return docs.mapInArrow(count, f"{fields}, `{counts_col}` struct<{counts}>")


def failed_base(counts: str) -> Column:
    """Too short to judge (under 50 words), or more than half of it repeats."""
    return F.expr(f"{counts}.n_words < 50 OR 100 * {counts}.n_repeat_words > 50 * {counts}.n_words")


def _measure(name: str, counts: str) -> Column:
    above, below = MEASURES[name][0].split(" / ")
    return F.col(f"{counts}.{above}") / F.col(f"{counts}.{below}")


def adaptive_limits(counted: DataFrame, counts: str, lang_col: str, source_col: str) -> DataFrame:
    """The upper limit of each measure for each language and source (``lang``, ``source``).

    Only documents that pass the base rule are sketched. A group of under ``LEAST_DOCUMENTS``
    of them takes the limits of its language, and if that is as small, of all documents.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), _measure(m, counts).alias("value"))
                       for m in MEASURES])
    bucket = F.when(F.col("m.value") > 1e-4, F.floor(F.log(F.col("m.value")) / F.log(F.lit(GROWTH))))
    sketch = (counted.where(~failed_base(counts))
              .select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                      F.explode(values).alias("m"))
              .groupBy("lang", "source", "m.measure", bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")))
    sketch = stored(sketch, "quality-sketch")

    def limits(*by: str) -> DataFrame:
        merged = sketch.groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*by, "measure")
        upto = group.orderBy(F.col("bucket").asc_nulls_first())
        value = F.when(F.col("bucket").isNull(), 0.0).otherwise(F.pow(F.lit(GROWTH), "bucket"))
        ranked = merged.select(*by, "measure", value.alias("value"),
                               F.sum("n").over(upto).alias("upto"), F.sum("n").over(group).alias("all"))
        quantile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value")))
        found = ranked.where(F.col("all") >= (LEAST_DOCUMENTS if by else 0)).groupBy(
            *by, "measure").agg(quantile(0.1).alias("low"), quantile(0.5).alias("mid"))
        least = F.create_map(*[F.lit(x) for m, (_, d) in MEASURES.items() for x in (m, d)])
        limit = F.col("mid") + WIDTH * F.greatest(F.col("mid") - F.col("low"), least[F.col("measure")])
        return found.groupBy(*by).agg(F.map_from_entries(F.collect_list(
            F.struct("measure", limit))).alias("limits"))

    groups = sketch.select("lang", "source").distinct()
    own = limits("lang", "source").toDF("own_lang", "own_source", "own_limits")
    lang = limits("lang").toDF("its_lang", "lang_limits")
    joined = (groups.join(own, groups.lang.eqNullSafe(own.own_lang)
                          & groups.source.eqNullSafe(own.own_source), "left")
              .join(lang, groups.lang.eqNullSafe(lang.its_lang), "left")
              .withColumn("one", F.lit(1))
              .join(limits().toDF("all_limits").withColumn("one", F.lit(1)), "one", "left"))
    return stored(joined.select("lang", "source", F.coalesce(
        "own_limits", "lang_limits", "all_limits").alias("limits")), "quality-limits")


def judge(counted: DataFrame, counts: str, kept_col: str, lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """``counted`` with the verdict ``kept_col``: false if the base rule fails or a measure
    exceeds its limit for the document's language and source.

    NULL is a language and a source of its own. A text without words fails the base rule.
    """
    lang, source, limits = fresh_names(counted, "its_lang", "its_source", "limits")
    found = adaptive_limits(counted, counts, lang_col, source_col).toDF(lang, source, limits)
    joined = counted.join(found, F.col(lang_col).eqNullSafe(F.col(lang))
                          & F.col(source_col).eqNullSafe(F.col(source)), "left")
    within = F.lit(True)
    for name in MEASURES:
        within &= F.coalesce(_measure(name, counts) <= F.col(limits)[name], F.lit(True))
    verdict = F.when(failed_base(counts), False).otherwise(within)
    return joined.withColumn(kept_col, verdict).drop(lang, source, limits)


def quality_decisions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and verdict for every document: ``id_col``, the base counts, ``base_failed``, ``kept``
    and the other counts.

    Each row is judged by itself, so repeated or NULL ids do no harm.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    counted = stored(with_counts(picked, "text", "counts").drop("text"), "quality-counts")
    judged = judge(counted, "counts", "kept")
    base, more = ([f"counts.{c}" for c in names] for names in (COUNTS[:BASE_COUNTS], COUNTS[BASE_COUNTS:]))
    return judged.select(F.col("id").alias(id_col), *base, failed_base("counts").alias("base_failed"), "kept", *more)


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
              source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they were."""
    counts, kept = fresh_names(docs, "counts", "kept")
    counted = with_counts(docs, text_col, counts)
    return judge(counted, counts, kept, lang_col, source_col).where(F.col(kept)).select(*docs.columns)
