"""The operators applied to whole tables, by folder.

Each function takes a session and the folder of the Parquet tables. Where a result would
repeat whole texts, it gives their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe, chat, collocations, decontamination, html_text, line_dedup, near_duplicates, passages, quality,
    repair, substring_dedup, token_counts, warc)
from orderlens.llm.labelled_pages import labelled_pages
from orderlens.llm.storage import share_library, stored
from orderlens.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer() -> str:
    """The tokenizer definition used unless a caller names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the boilerplate lines of their source, and how many lines went."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs, removed_col="n_removed_lines")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain texts and digests what can be read back from them."""
    made = chat.format_conversations(turns.select(
        "conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    read_back = F.transform(chat.read_turns(F.col("formatted")),
                            lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    made = made.select("*", read_back.alias("turns"), chat.learned_text(
        F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, one row for each document and passage."""
    return decontamination.contaminations(read(spark, folder, "documents"),
                                          read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality.quality_decisions(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose two-word shingles overlap by 80 % or more."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), width=2)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded: number of tokens, digests of ids and decoded text."""
    coded = bpe.encode_documents(read(spark, folder, "documents"), word_tokenizer())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    done = substring_dedup.drop_repeated_strings(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, by a model trained on the labelled pages."""
    model = html_text.fit(labelled_pages())
    found = html_text.extract_main_text(read(spark, folder, "pages"), model, text_col="main_text")
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read(spark, folder, "documents"), token_counts.pieces_by_rank(model))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several places, with the first of each and what is removed."""
    return passages.repeated_passages(read(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, folder, "documents"))


def archived_pages(records: DataFrame) -> DataFrame:
    """For each archived page its payload's length and digest, and which page it revisits."""
    def page(name: str):
        return F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "problem")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all web pages into archives and reads these back."""
    archives = work_dir(spark, "llm-page-archives", fresh=True)
    warc.write_archives(read(spark, folder, "pages"), archives)
    return archived_pages(warc.read_archives(spark, archives))


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each of ``conversations`` (conv_id) what is wrong with its turns, the cheapest repair and a digest
    of the repaired turns. Conversations without turns need no repair."""
    numbered = stored(repair.numbered_turns(turns), "numbered-turns")
    plans = stored(repair.plan_repairs(numbered), "conversation-repairs")
    digests = repair.repaired_turns(numbered, plans).groupBy("conv_id").agg(F.sha2(F.expr(
        "listagg(role || ':' || text, '\n') WITHIN GROUP (ORDER BY step)"), 256).alias("repaired_sha256"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = conversations.select("conv_id").distinct().join(plans.drop("edits"), "conv_id", "left").join(
        digests, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
