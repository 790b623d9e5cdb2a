"""Approximate queries within their stated error, and the exact median, against brute force."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.operators.sketches import exact_median_seconds
from orderlens.plans import marts
from orderlens.sources.tables import load_dataset


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median(spark, n):
    rnd = random.Random(n)
    values = [rnd.randrange(0, 40 * 86400) for _ in range(n)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = exact_median_seconds(df, "v").first()["median"]
    assert got == pytest.approx(statistics.median([v for v in values if v is not None]))


def test_exact_median_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v long")
    assert exact_median_seconds(df, "v").first()["median"] is None


def test_monthly_unique_buyers_within_five_percent(spark, medium_dir):
    got = {r["purchase_month"]: (r["orders"], r["unique_buyers"])
           for r in q.approx_monthly_unique_buyers(spark, medium_dir).collect()}
    ds = load_dataset(spark, medium_dir)
    exact = (marts.review_order_mart(ds).where(F.col("customer_unique_id").isNotNull()
                                               & F.col("order_purchase_timestamp").isNotNull())
             .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("u"))
             .collect())
    assert len(got) == len(exact)
    for r in exact:
        orders, estimate = got[r["m"]]
        assert orders == r["n"]
        assert abs(estimate - r["u"]) <= 0.05 * r["u"]


def test_delivery_quantiles_rank_error(spark, medium_dir):
    got = {r["customer_state"]: r for r in q.approx_delivery_days_quantiles(spark, medium_dir)
           .collect()}
    timing = q.order_delivery_timing(spark, medium_dir)
    ds = load_dataset(spark, medium_dir)
    rows = (q.parse_order_timestamps(spark, medium_dir)
            .where((F.col("order_status") == "delivered")
                   & F.col("order_purchase_timestamp").isNotNull()
                   & F.col("order_delivered_customer_date").isNotNull())
            .join(ds.buyers.select("customer_id", "customer_state"), "customer_id", "left")
            .join(timing.select("order_id", "delivery_days"), "order_id").collect())
    by_state: dict = {}
    for r in rows:
        by_state.setdefault(r["customer_state"], []).append(r["delivery_days"])
    assert set(by_state) == set(got)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["orders"] == n
        for col, p in (("p50_delivery_days", 0.5), ("p90_delivery_days", 0.9)):
            value = got[state][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{state} {col} is not a value of the group"
            assert min(abs(rank - p * n) for rank in ranks) <= 0.01 * n + 1


def test_top_sellers_are_exact_heaviest(spark, medium_dir):
    got = [(r["seller_id"], r["items"]) for r in q.approx_top_sellers(spark, medium_dir).collect()]
    counts = (q.item_enrichment(spark, medium_dir).groupBy("seller_id").count()
              .orderBy(F.desc("count"), "seller_id").limit(20).collect())
    assert got == [(r["seller_id"], r["count"]) for r in counts]
