"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it left and the folder of the tables, and its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from orderlens.llm.queries import read, word_tokenizer
from orderlens.llm.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the quality rules of their language and source."""
    return quality.keep_good(docs)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source's boilerplate lines out of its documents."""
    clean = line_dedup.drop_boilerplate(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates (five-word shingles)."""
    groups = near_duplicates.near_duplicate_groups(docs)
    gone = stored(groups.where("NOT kept").select("doc_id"), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    coded = bpe.encode_documents(docs, word_tokenizer())
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_site_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``, each stored before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
