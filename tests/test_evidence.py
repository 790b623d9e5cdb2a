"""Confidence intervals and feature checks against direct computation, and the daily backlog worked out by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.plans.backlog import order_backlog_daily
from orderlens.plans.confidence import hypothesis_confidence
from orderlens.sources.schemas import TABLES

MART = ("delivered boolean, review_score double, late boolean, low_review boolean, cross_state boolean, "
        "sellers_count long, primary_category string, delivery_days double, freight double")


def _orders(n: int) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        late, score = rng.random() < 0.3, rng.choice((1, 2, 3, 4, 5, 5))
        rows.append((True, float(score), late, score <= 2, rng.random() < 0.6, 1, rng.choice(("a", "b", "c", None)),
                     None if rng.random() < 0.05 else rng.expovariate(0.1) + 9 * late, round(rng.expovariate(0.05), 2)))
    return rows


def test_bounds_agree_with_redrawing_the_orders(spark):
    rows = _orders(1500)
    mart = spark.createDataFrame(rows, MART)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in hypothesis_confidence(mart, k=2).collect()}
    again = hypothesis_confidence(mart.repartition(7).orderBy(F.rand(3)), k=2).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in again} == found
    assert len(found) == 3 * 2 + 4 * 2 + 4 * 2 + 3
    rng, days = np.random.default_rng(1), np.array([np.nan if r[7] is None else r[7] for r in rows])
    columns = {"avg_delivery_days": days, "avg_freight": np.array([r[8] for r in rows]),
               "low_review_rate": np.array([r[3] for r in rows], float)}
    shown = [k[1] for k in found if k[0] == "category_hotspots" and k[2] == "avg_freight"]
    cases = [("delay_review_impact", "late_delivery", np.array([r[2] for r in rows])),
             ("route_comparison", "cross_state", np.array([r[4] for r in rows])),
             *[("category_hotspots", c, np.array([r[6] == c for r in rows])) for c in shown]]
    for report, segment, own in cases:
        for measure, values in columns.items():
            if (report, segment, measure) not in found:
                continue
            value, others, difference, lower, upper = found[report, segment, measure]
            assert (value, others) == pytest.approx((np.nanmean(values[own]), np.nanmean(values[~own])))
            drawn = []
            for _ in range(3000):
                pick = rng.integers(0, len(rows), len(rows))
                drawn.append(np.nanmean(values[pick][own[pick]]) - np.nanmean(values[pick][~own[pick]]))
            low, high = np.quantile(drawn, [0.025, 0.975])
            assert abs(lower - low) < 0.1 * (high - low) and abs(upper - high) < 0.1 * (high - low)
    one, two = found["delay_review_impact", "late_delivery", "avg_review_score"], found[
        "delay_review_impact", "on_time_or_early", "avg_review_score"]
    assert one[2:] == pytest.approx((-two[2], -two[4], -two[3]))
    assert found["seller_complexity", "single_seller", "delay_rate"][1:] == (None,) * 4


def test_bounds_without_orders_or_values(spark):
    mart = spark.createDataFrame(_orders(3), MART)
    assert hypothesis_confidence(mart.limit(0)).count() == 0
    bare = hypothesis_confidence(mart.withColumn("delivery_days", F.lit(None).cast("double"))).where(
        "measure = 'avg_delivery_days'").collect()
    assert bare and all(tuple(r)[3:] == (None,) * 5 for r in bare)


def test_backlog_by_hand(spark):
    def order(status, *times):
        return ("o", "c", status, *[t and f"2018-01-{t:02d} 23:59:59" for t in times])

    rows = [order("delivered", 1, 2, 3, 5, 4), order("shipped", 2, None, 2, None, 9), order("created", 2, None, None, None, None),
            order("delivered", 1, 1, 1, None, 1), order("canceled", 1, 1, None, None, 1), order("created", None, 1, 1, 1, 1),
            order("created", 6, None, None, None, 2)]
    found = order_backlog_daily(spark.createDataFrame(rows, TABLES["shop_orders"])).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, 0, 0, 0), (1, 1, 1, 0), (1, 0, 2, 0), (1, 0, 2, 1), (1, 0, 1, 0), (2, 0, 1, 1)]
    assert [r.day.day for r in found] == [1, 2, 3, 4, 5, 6]
    assert order_backlog_daily(spark.createDataFrame([], TABLES["shop_orders"])).count() == 0
