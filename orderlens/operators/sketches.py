"""Approximate and exact order statistics that stay distributed.

- :func:`monthly_unique_buyers`: HyperLogLog++ distinct persons per month; the sketch has a
  fixed size per group however many buyers there are.
- :func:`delivery_days_quantiles`: mergeable quantile summaries per state.
- :func:`top_sellers`: per-seller item counts from one pass; partial counts are combined
  map-side, so the hot seller costs no more than any other, and the top ``k`` is taken with a
  distributed top-k.
- :func:`exact_median_seconds`: an exact median of whole-second values without collecting
  the values: counts per value, then per day-wide bucket, locate the bucket holding the
  middle rank, and rank only the values inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import days_between, exactly
from orderlens.functions.timestamps import purchase_month
from orderlens.operators.cleaning import parse_order_timestamps

BUCKET_SECONDS = 86400


def exact_median_seconds(values: DataFrame, col: str) -> DataFrame:
    """One row, ``median``: the exact median of the non-NULL whole numbers in ``col``.

    With ``n`` values the median is the mean of the values at ranks ``(n + 1) div 2`` and
    ``n div 2 + 1`` (the same rank when ``n`` is odd); NULL when there are none.

    Work: one aggregation by value (its output is at most the number of distinct values),
    one by bucket (at most the span of the data in days); the running counts are windows over
    the bucket table and over the values of a single bucket, both bounded by the bucket width,
    never by the number of rows.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(
        F.count(F.lit(1)).alias("n"))
    buckets = counts.groupBy(F.floor(F.col("v") / BUCKET_SECONDS).alias("b")).agg(
        F.sum("n").alias("bn"))
    ordered = Window.orderBy("b")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = (buckets
           .withColumn("upto", F.sum("bn").over(running))
           .withColumn("total", F.sum("bn").over(everything))
           .withColumn("before", F.col("upto") - F.col("bn"))
           .withColumn("r1", ((F.col("total") + 1) / 2).cast("bigint"))
           .withColumn("r2", (F.floor(F.col("total") / 2) + 1).cast("bigint")))
    # The one or two buckets holding a middle rank, with the rows before each.
    hit = cum.where(
        ((F.col("r1") > F.col("before")) & (F.col("r1") <= F.col("upto")))
        | ((F.col("r2") > F.col("before")) & (F.col("r2") <= F.col("upto"))))
    inside = counts.withColumn("b", F.floor(F.col("v") / BUCKET_SECONDS)).join(
        F.broadcast(hit.select("b", "before", "r1", "r2")), "b")
    by_value = Window.partitionBy("b").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("upto_v", F.col("before") + F.sum("n").over(by_value)).withColumn(
        "from_v", F.col("upto_v") - F.col("n") + 1)

    def value_at(rank: str):
        covers = (F.col(rank) >= F.col("from_v")) & (F.col(rank) <= F.col("upto_v"))
        return F.max(F.when(covers, F.col("v")))

    picked = ranked.agg(value_at("r1").alias("v1"), value_at("r2").alias("v2"))
    return picked.select(((F.col("v1") + F.col("v2")) / 2.0).alias("median"))


def monthly_unique_buyers(orders: DataFrame, buyers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact order count and estimated distinct persons.

    Orders whose buyer record is missing or whose purchase time does not parse are left out.
    ``rsd`` is the sketch's relative standard deviation.
    """
    rows = (parse_order_timestamps(orders)
            .select("customer_id", purchase_month("order_purchase_timestamp")
                    .alias("purchase_month"))
            .where(F.col("purchase_month").isNotNull())
            .join(buyers.select("customer_id", "customer_unique_id"), "customer_id", "inner"))
    return rows.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("unique_buyers"),
    ).orderBy("purchase_month")


def delivery_days_quantiles(orders: DataFrame, buyers: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Per buyer state: delivered orders, approximate median and 90th percentile of delivery
    days. The rank error of each estimate is at most ``1 / accuracy`` of the group size."""
    parsed = parse_order_timestamps(orders).where(
        exactly("order_status", "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull())
    rows = parsed.join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"),
    ).select("customer_state", "orders", F.col("q")[0].alias("p50_delivery_days"),
             F.col("q")[1].alias("p90_delivery_days"))


def top_sellers(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with most item rows and their counts (ties by seller id).

    The counts come from one pass with map-side combining and are exact, which is within any
    error bound on estimates.
    """
    return (items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"))
            .orderBy(F.desc("items"), "seller_id").limit(k))
