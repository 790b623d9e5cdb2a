"""Whether the differences that the hypothesis reports show may be chance.

Redrawing all orders thousands of times would cost thousands of passes. Here one pass counts the orders
per report, segment, measure and value; averages are counted in steps of half a percent, each standing
for its exact mean. Redrawing orders then means redrawing these counts, so the work that follows depends
on how many different values there are, not on the number of orders.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.reports import (
    MIN_SUPPORT, TOP_K, late_segment, reviewed_deliveries, route_segment, sellers_segment)
from orderlens.session import work_dir

DRAWS = 2000
STEPS_PER_E = 200  # steps of an averaged value while it grows by the factor e
RATES = {"low_review_rate": "low_review", "delay_rate": "late"}
AVERAGES = {"avg_review_score": "review_score", "avg_delivery_days": "delivery_days", "avg_freight": "freight"}
#: Each report's measures, in the order of its columns.
REPORTS = {
    "delay_review_impact": ("low_review_rate", "avg_review_score", "avg_delivery_days"),
    "route_comparison": ("avg_delivery_days", "avg_freight", "delay_rate", "low_review_rate"),
    "category_hotspots": ("low_review_rate", "delay_rate", "avg_freight", "avg_delivery_days"),
    "seller_complexity": ("low_review_rate", "delay_rate", "avg_delivery_days"),
}
_OUT = ("report string, segment string, measure string, value double, others_value double, difference double, "
        "lower double, upper double")


def value_counts(ops_mart: DataFrame) -> DataFrame:
    """``report``, ``segment``, ``measure``, ``step``, ``orders`` and the exact ``total`` of their values."""
    segments = {"delay_review_impact": late_segment(), "route_comparison": route_segment(),
                "category_hotspots": F.col("primary_category"), "seller_complexity": sellers_segment()}
    values = {m: F.when(F.col(c), 1.0).otherwise(0.0) for m, c in RATES.items()}
    values |= {m: F.col(c).cast("double") for m, c in AVERAGES.items()}
    cells = F.array(*[F.struct(F.lit(report).alias("report"), segments[report].alias("segment"),
                               F.lit(measure).alias("measure"), values[measure].alias("value"))
                      for report, measures in REPORTS.items() for measure in measures])
    step = F.signum("value") * F.floor(F.log1p(F.abs("value")) * STEPS_PER_E)
    return reviewed_deliveries(ops_mart).select(F.inline(cells)).groupBy(
        "report", "segment", "measure", step.cast("int").alias("step")).agg(
        F.count("value").alias("orders"), F.sum(F.col("value").cast("decimal(28,9)")).alias("total"))


def _mean(total, orders):
    with np.errstate(invalid="ignore", divide="ignore"):
        return total / orders


def _number(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


def differences(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    """Every shown segment of one report and measure against all its other orders."""
    report, measure = key
    figures, drawn = {}, {}
    for (shown, segment), part in counts.groupby(["shown", "segment"], dropna=False):
        part = part[part.orders > 0].sort_values("step")
        segment = None if pd.isna(segment) else segment
        orders, total = part.orders.to_numpy(np.int64), part.total.astype(float).to_numpy()
        seed = zlib.crc32(repr((report, measure, shown, segment)).encode())
        again = np.random.default_rng(seed).poisson(orders, (DRAWS, len(orders)))
        figures[shown, segment] = np.array([total.sum(), orders.sum()])
        drawn[shown, segment] = np.stack([again @ _mean(total, orders), again.sum(axis=1)])
    rows = []
    for own in figures:
        if not own[0]:
            continue
        value = _mean(*figures[own])
        others = _mean(*sum((f for s, f in figures.items() if s != own), np.zeros(2)))
        apart = _mean(*drawn[own]) - _mean(*sum((d for s, d in drawn.items() if s != own), np.zeros((2, DRAWS))))
        apart = apart[~np.isnan(apart)]
        known = len(apart) and not np.isnan(value - others)
        lower, upper = np.quantile(apart, [0.025, 0.975]) if known else (np.nan, np.nan)
        rows.append((report, own[1], measure, *map(_number, (value, others, value - others, lower, upper))))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _OUT.split(", ")])


def hypothesis_confidence(ops_mart: DataFrame, min_orders: int = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """For each figure of the reports on delay, route, category and sellers: its ``difference`` from the same
    figure over all other orders, and the bounds of the middle 95 % of that difference if orders are redrawn.

    The same orders give the same bounds in any order. A difference is NULL where either side has no value,
    and so are its bounds. Categories are the ``k`` that the category report shows; the others count as one.
    """
    path = work_dir(ops_mart.sparkSession, "value-counts", fresh=True)
    counts = value_counts(ops_mart)
    counts.write.parquet(path)
    counts = ops_mart.sparkSession.read.schema(counts.schema).parquet(path)
    top = (counts.where("report = 'category_hotspots' AND measure = 'low_review_rate'")
           .groupBy("report", "segment").agg(F.sum("orders").alias("orders"), F.sum("total").alias("low"))
           .where(F.col("orders") >= min_orders).orderBy(F.desc("low"), F.asc_nulls_last("segment")).limit(k)
           .select(F.col("report").alias("its_report"), F.col("segment").alias("its_segment")))
    marked = counts.join(top, (F.col("report") == F.col("its_report"))
                         & F.col("segment").eqNullSafe(F.col("its_segment")), "left")
    shown = (F.col("report") != "category_hotspots") | F.col("its_report").isNotNull()
    # At most k + 1 segments and a few thousand steps meet in one group.
    few = marked.withColumn("shown", shown).groupBy(
        "report", "measure", "shown", F.when(F.col("shown"), F.col("segment")).alias("segment"), "step").agg(
        F.sum("orders").alias("orders"), F.sum("total").cast("double").alias("total"))
    return few.groupBy("report", "measure").applyInPandas(differences, _OUT)
