"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The vertices of ``links`` as ``id`` with ``component``, the smallest id reachable.

    Vertices are tied to ever smaller neighbours in turn, once from the side of the larger and
    once from that of the smaller ones, until each component is a star around its smallest
    vertex. The number of links never grows. Minima are combined before each shuffle, and a
    vertex with very many links only meets them in a join, which Spark can split. Links with
    a NULL end or from a vertex to itself are ignored.
    """
    now = stored(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    mark = _fingerprint(now)
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        outer = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = outer.groupBy("u").agg(F.min("v").alias("low"))
        inner = outer.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = stored(_downward(inner.unionByName(low.withColumnRenamed("low", "v"))), "links")
        before, mark = mark, _fingerprint(now)
        if mark == before:
            break
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    return links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
