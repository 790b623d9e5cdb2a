"""Splitting orders by time: the latest purchases test what earlier ones taught."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.marts import PURCHASED


def _key(purchased: Column, order_id: Column) -> Column:
    return F.struct(purchased.alias("purchased"), order_id.alias("order_id"))


def bought_latest(orders: DataFrame, fraction: float, purchased: str = PURCHASED) -> Column:
    """Whether an order is among the ``ceil(fraction * n)`` of ``orders`` purchased last; of equal times the
    greater order id counts as later. ``orders`` needs ``order_id`` and a purchase time without NULLs.

    Instead of sorting all orders, it narrows the first of these down: to its day by the counts per
    day, to its second by the counts within that day, and then by id among the orders of that second.
    """
    per_day = {r.day: r.n for r in orders.groupBy(F.to_date(purchased).alias("day")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    left = math.ceil(Fraction(str(fraction)) * sum(per_day.values()))
    if not left:
        return F.lit(False)
    day, left = _narrow(per_day, left)
    in_day = orders.where(F.to_date(purchased) == F.lit(day))
    per_second = {r.second: r.n for r in in_day.groupBy(F.col(purchased).cast("string").alias("second")).agg(
        F.count(F.lit(1)).alias("n")).collect()}  # 86,400 at most
    second, left = _narrow(per_second, left)
    at = F.lit(second).cast("timestamp_ntz")
    first = in_day.where(F.col(purchased) == at).select("order_id").orderBy(F.desc("order_id")).limit(left).agg(
        F.min("order_id")).first()[0]
    return _key(F.col(purchased), F.col("order_id")) >= _key(at, F.lit(first))


def _narrow(counts: dict, left: int) -> tuple:
    """The latest key at which ``left`` orders are reached, and how many of them it must give."""
    for key in sorted(counts, reverse=True):
        if counts[key] >= left:
            return key, left
        left -= counts[key]
    raise ValueError("more orders wanted than there are")
